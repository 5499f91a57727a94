"""Every game compared with its peers: the other games of each of its genres.

A game stands on several measures, and on each only among the games that take part in it: a price of 0 means free, a
score of 0 unrated, a playtime of 0 inactive, and such games would only press the others up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.prefix import running_total
from playlens.plans.base import CATALOG_SQL, scoped

POSITIVE_MEASURES = ("price", "metacritic", "peak_ccu", "median_playtime", "estimated_revenue")


def measured(games: DataFrame) -> DataFrame:
    """One row per game, distinct genre and measure that the game takes part in."""
    reviews = F.col("positive") + F.col("negative")
    values = {c: F.when(F.col(c) > 0, F.col(c).cast("double")) for c in POSITIVE_MEASURES}
    values["positive_pct"] = F.when(reviews > 0, 100.0 * F.col("positive") / reviews).cast("double")
    rows = games.select("app_id", F.explode(F.array_distinct("genres")).alias("genre"), *[v.alias(c) for c, v in values.items()])
    # NaN is larger than every number in Spark's order, so it is left out by name.
    return rows.unpivot(["app_id", "genre"], list(values), "measure", "value").where("value is not null and not isnan(value)")


def compare_with_peers(rows: DataFrame) -> DataFrame:
    """Add the number of peers, their median and the game's percentile among them; equal values count half.

    Equal values are counted first and ranked by a running total over all groups at once, so a genre that holds most
    of the games is ranked by many tasks.
    """
    group = ["genre", "measure"]
    counts = rows.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_equal"))
    ranked = running_total(counts, [F.col(c) for c in (*group, "value")], "_equal", out="_upto")
    spans = ranked.groupBy(*group).agg(F.sum("_equal").alias("peers"), F.min(F.col("_upto") - F.col("_equal")).alias("_before"))
    ranked = ranked.join(spans, group).withColumn("_lower", F.col("_upto") - F.col("_equal") - F.col("_before"))

    def at(rank):
        return F.max(F.when((F.col("_lower") <= rank) & (rank < F.col("_lower") + F.col("_equal")), F.col("value")))

    medians = ranked.groupBy(*group).agg(((at(F.floor((F.col("peers") - 1) / 2)) + at(F.floor(F.col("peers") / 2))) / 2).alias("peer_median"))
    percentile = 100.0 * (F.col("_lower") + F.col("_equal") / 2) / F.col("peers")
    standings = ranked.join(medians, group).select(*group, "value", "peers", "peer_median", percentile.alias("percentile"))
    return rows.join(standings, [*group, "value"]).select("app_id", *group, "value", "peers", "peer_median", "percentile")


def game_benchmarks_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_with_peers(measured(scoped(spark, root)))


GAME_BENCHMARKS_SQL = CATALOG_SQL + """, genre_rows AS (
  SELECT * EXCLUDE genres, unnest(list_distinct(genres)) AS genre FROM scoped
), long AS (
""" + "  UNION ALL\n".join(
    f"  SELECT app_id, genre, '{c}' AS measure, {c}::DOUBLE AS value FROM genre_rows WHERE {c} > 0 AND NOT isnan({c}::DOUBLE)\n"
    for c in POSITIVE_MEASURES) + """
  UNION ALL
  SELECT app_id, genre, 'positive_pct', 100.0::DOUBLE * positive / (positive + negative) FROM genre_rows WHERE positive + negative > 0
), groups AS (
  SELECT genre, measure, count(*) AS peers, median(value) AS peer_median FROM long GROUP BY ALL
), ranks AS (
  SELECT *, rank() OVER (PARTITION BY genre, measure ORDER BY value) - 1 AS lower,
         count(*) OVER (PARTITION BY genre, measure, value) AS equal
  FROM long
)
SELECT app_id, genre, measure, value, peers, peer_median, 100.0::DOUBLE * (lower + equal / 2.0::DOUBLE) / peers AS percentile
FROM ranks JOIN groups USING (genre, measure)
"""
