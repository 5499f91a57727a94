"""Studio and market-concentration reports.

The dashboards treat the whole ``developers`` text as one studio (a joint
credit is its own studio).  Market tiers come from ``classify_tier``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens import defaults
from playlens.functions.stats import pct, round_half_even
from playlens.operators.classify import classify_tier
from playlens.operators.prefix import running_total
from playlens.operators.quantiles import exact_quantiles
from playlens.operators.relational import crosstab_counts, explode_members, keep_top_values, top_n, top_n_ranked
from playlens.plans.base import CATALOG_SQL, scoped

_MAJORS_SQL = " OR ".join(f"contains(lower(publishers), '{m}')" for m in defaults.MAJOR_PUBLISHERS)

TIER_SQL = CATALOG_SQL + f"""
, t0 AS (SELECT *, coalesce({_MAJORS_SQL}, false) AS major FROM scoped)
, t1 AS (SELECT *,
    (coalesce(price >= 50, false)::INT + coalesce(peak_ccu >= 50000, false)::INT + major::INT
     + coalesce(metacritic >= 70, false)::INT + coalesce(positive + negative >= 20000, false)::INT) AS aaa_points,
    (coalesce(price > 0 AND price < 20, false)::INT + (NOT major)::INT + coalesce(peak_ccu < 5000, false)::INT)
      AS indie_points FROM t0)
, tiers AS (SELECT *, CASE WHEN aaa_points >= 3 THEN 'AAA' WHEN indie_points >= 2 THEN 'Indie'
                           ELSE 'AA (Mid-tier)' END AS tier FROM t1)"""


def tiered(spark: SparkSession, root: str) -> DataFrame:
    return classify_tier(scoped(spark, root))


def classify_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return tiered(spark, root).select("app_id", "major", "aaa_points", "indie_points", "tier")


CLASSIFY_TIER_SQL = TIER_SQL + """
SELECT app_id, major, aaa_points, indie_points, tier FROM tiers
"""


def tier_share(tiers: DataFrame) -> DataFrame:
    per_tier = tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.coalesce("estimated_revenue", F.lit(0.0))).alias("revenue"))
    totals = per_tier.agg(F.sum("games").alias("_games"), F.sum("revenue").alias("_revenue"))
    joined = per_tier.crossJoin(F.broadcast(totals))  # one-row totals over at most three tiers
    return joined.select(
        "tier", "games", pct("games", "_games").alias("games_pct"), "revenue",
        pct("revenue", "_revenue").alias("revenue_pct"), (F.col("revenue") / F.col("games")).alias("revenue_per_game"),
    )


def tier_share_job(spark: SparkSession, root: str) -> DataFrame:
    return tier_share(tiered(spark, root))


TIER_SHARE_SQL = TIER_SQL + """
, p AS (SELECT tier, count(*) AS games, sum(coalesce(estimated_revenue, 0))::DOUBLE AS revenue FROM tiers GROUP BY tier)
SELECT tier, games, 100.0 * games / (SELECT sum(games) FROM p) AS games_pct, revenue,
       100.0 * revenue / nullif((SELECT sum(revenue) FROM p), 0) AS revenue_pct, revenue / games AS revenue_per_game
FROM p
"""


def tier_metrics(tiers: DataFrame) -> DataFrame:
    rated = F.col("metacritic") > 0
    stats = tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("games"),
        (F.sum(F.coalesce("estimated_revenue", F.lit(0.0))) / 1e9).alias("revenue_bn"),
        (F.avg("estimated_revenue") / 1e6).alias("mean_revenue_m"),
        F.avg("price").alias("mean_price"),
        F.coalesce(F.avg(F.when(rated, F.col("metacritic"))), F.lit(0.0)).alias("mean_rated_score"),
    )
    ccu = exact_quantiles(tiers, ["tier"], "peak_ccu", {"median_ccu": 0.5}).drop("n")
    play = exact_quantiles(tiers, ["tier"], "median_playtime", {"_mp": 0.5}).drop("n")
    joined = stats.join(ccu, "tier", "left").join(play, "tier", "left")
    return joined.select(
        "tier", "games", "revenue_bn", "mean_revenue_m", "mean_price", "mean_rated_score", "median_ccu",
        (F.col("_mp") / 60.0).alias("median_playtime_hours"),
    )


def tier_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return tier_metrics(tiered(spark, root))


TIER_METRICS_SQL = TIER_SQL + """
SELECT tier, count(*) AS games, sum(coalesce(estimated_revenue, 0)) / 1e9 AS revenue_bn,
       avg(estimated_revenue) / 1e6 AS mean_revenue_m, avg(price) AS mean_price,
       coalesce(avg(metacritic) FILTER (WHERE metacritic > 0), 0) AS mean_rated_score,
       median(peak_ccu)::DOUBLE AS median_ccu, median(median_playtime) / 60.0 AS median_playtime_hours
FROM tiers GROUP BY tier
"""


def _studios(games: DataFrame) -> DataFrame:
    return games.where(F.col("developers").isNotNull())


def studio_volume(games: DataFrame, n: int = 15) -> DataFrame:
    counts = _studios(games).groupBy("developers").agg(F.count(F.lit(1)).alias("games"))
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct_developers"))
    top = top_n_ranked(counts, n, [F.desc("games"), F.asc("developers")])
    return top.crossJoin(distinct).select("rank", "developers", "games", "distinct_developers")  # one-row count


def publisher_volume(games: DataFrame, n: int = 15) -> DataFrame:
    """The publishers with the most games; the whole publishers text is one publisher."""
    counts = games.where(F.col("publishers").isNotNull()).groupBy("publishers").agg(F.count(F.lit(1)).alias("games"))
    return top_n_ranked(counts, n, [F.desc("games"), F.asc("publishers")]).select("rank", "publishers", "games")


def publisher_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return publisher_volume(scoped(spark, root))


PUBLISHER_VOLUME_SQL = CATALOG_SQL + """
, c AS (SELECT publishers, count(*) AS games FROM scoped WHERE publishers IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY games DESC, publishers))::INT AS rank, publishers, games
FROM c ORDER BY games DESC, publishers LIMIT 15
"""


def studio_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return studio_volume(scoped(spark, root))


STUDIO_VOLUME_SQL = CATALOG_SQL + """
, c AS (SELECT developers, count(*) AS games FROM scoped WHERE developers IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY games DESC, developers))::INT AS rank, developers, games,
       (SELECT count(*) FROM c) AS distinct_developers
FROM c ORDER BY games DESC, developers LIMIT 15
"""


def developer_revenue(games: DataFrame) -> DataFrame:
    """Total estimated revenue per developers text (nulls as 0)."""
    return _studios(games).groupBy("developers").agg(
        F.sum(F.coalesce("estimated_revenue", F.lit(0.0))).alias("revenue"))


def studio_revenue(games: DataFrame, n: int = 10) -> DataFrame:
    top = top_n_ranked(developer_revenue(games), n, [F.desc("revenue"), F.asc("developers")])
    return top.select("rank", "developers", "revenue", round_half_even(F.col("revenue") / 1e9, 2).alias("revenue_bn"))


def studio_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return studio_revenue(scoped(spark, root))


DEV_REVENUE_SQL = CATALOG_SQL + """
, dev AS (SELECT developers, sum(coalesce(estimated_revenue, 0))::DOUBLE AS revenue FROM scoped
          WHERE developers IS NOT NULL GROUP BY 1)"""

STUDIO_REVENUE_SQL = DEV_REVENUE_SQL + """
SELECT (row_number() OVER (ORDER BY revenue DESC, developers))::INT AS rank, developers, revenue,
       round_even(revenue / 1e9 * 100, 0) / 100 AS revenue_bn
FROM dev ORDER BY revenue DESC, developers LIMIT 10
"""


def format_money(c, decimals: int = 2):
    """``$`` label with B, M or K scaling; negatives unscaled; null gives ``N/A``."""
    v = F.col(c) if isinstance(c, str) else c
    fmt = f"%.{decimals}f"

    def label(scaled, suffix):
        return F.concat(F.lit("$"), F.format_string(fmt, round_half_even(scaled, decimals)), F.lit(suffix))

    return (
        F.when(v.isNull(), F.lit("N/A"))
        .when(v >= 1e9, label(v / 1e9, "B"))
        .when(v >= 1e6, label(v / 1e6, "M"))
        .when(v >= 1e3, label(v / 1e3, "K"))
        .otherwise(label(v, ""))
    )


def revenue_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return studio_revenue(scoped(spark, root)).select("developers", format_money("revenue").alias("revenue_label"))


REVENUE_LABELS_SQL = DEV_REVENUE_SQL + """
, t AS (SELECT * FROM dev ORDER BY revenue DESC, developers LIMIT 10)
SELECT developers,
  CASE WHEN revenue IS NULL THEN 'N/A'
       WHEN revenue >= 1e9 THEN '$' || printf('%.2f', round_even(revenue / 1e9 * 100, 0) / 100) || 'B'
       WHEN revenue >= 1e6 THEN '$' || printf('%.2f', round_even(revenue / 1e6 * 100, 0) / 100) || 'M'
       WHEN revenue >= 1e3 THEN '$' || printf('%.2f', round_even(revenue / 1e3 * 100, 0) / 100) || 'K'
       ELSE '$' || printf('%.2f', round_even(revenue * 100, 0) / 100) END AS revenue_label
FROM t
"""


def developer_pareto(games: DataFrame, n: int = 100) -> DataFrame:
    """Cumulative revenue share of the top ``n`` developers."""
    revenue = developer_revenue(games)
    total = revenue.agg(F.sum("revenue").alias("_total"))
    top = top_n(revenue, n, [F.desc("revenue"), F.asc("developers")])
    # At most ``n`` rows: the running window stays small.
    w = Window.orderBy(F.desc("revenue"), F.asc("developers"))
    ranked = top.withColumns({
        "rank": F.row_number().over(w).cast("int"),
        "_cum": F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    return ranked.crossJoin(F.broadcast(total)).select(  # one-row total
        "rank", "developers", "revenue", pct("_cum", "_total").alias("cumulative_pct"))


def developer_pareto_job(spark: SparkSession, root: str) -> DataFrame:
    return developer_pareto(scoped(spark, root))


DEVELOPER_PARETO_SQL = DEV_REVENUE_SQL + """
, r AS (SELECT developers, revenue, row_number() OVER (ORDER BY revenue DESC, developers) AS rank,
               sum(revenue) OVER (ORDER BY revenue DESC, developers ROWS UNBOUNDED PRECEDING) AS cum FROM dev)
SELECT rank::INT AS rank, developers, revenue, 100.0 * cum / nullif((SELECT sum(revenue) FROM dev), 0) AS cumulative_pct
FROM r WHERE rank <= 100
"""


def revenue_concentration(games: DataFrame, threshold: float = 80.0) -> DataFrame:
    """How many developers make up ``threshold`` percent of revenue, and top-10 and top-1 shares."""
    revenue = developer_revenue(games)
    total = revenue.agg(F.count(F.lit(1)).alias("developers"), F.sum("revenue").alias("_total"))
    running = running_total(
        revenue, [F.desc("revenue"), F.asc("developers")], "revenue", out="_cum")
    within = running.crossJoin(F.broadcast(total)).agg(  # one-row total
        F.count_if(pct("_cum", "_total") <= threshold).alias("devs_to_80"))
    top_ten = top_n(revenue, 10, [F.desc("revenue"), F.asc("developers")]).agg(
        F.sum("revenue").alias("_top10"), F.max("revenue").alias("_top1"))
    row = total.crossJoin(within).crossJoin(top_ten)  # one-row aggregates
    return row.select(
        "developers", "devs_to_80", pct("devs_to_80", "developers").alias("devs_to_80_pct"),
        pct("_top10", "_total").alias("top_ten_pct"), pct("_top1", "_total").alias("top_one_pct"),
    )


def revenue_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_concentration(scoped(spark, root))


REVENUE_CONCENTRATION_SQL = DEV_REVENUE_SQL + """
, r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, developers) AS rank,
               100.0 * sum(revenue) OVER (ORDER BY revenue DESC, developers ROWS UNBOUNDED PRECEDING)
                 / nullif((SELECT sum(revenue) FROM dev), 0) AS cum_pct FROM dev)
SELECT count(*) AS developers, count(*) FILTER (WHERE cum_pct <= 80) AS devs_to_80,
       100.0 * count(*) FILTER (WHERE cum_pct <= 80) / nullif(count(*), 0) AS devs_to_80_pct,
       max(cum_pct) FILTER (WHERE rank = least(10, (SELECT count(*) FROM dev))) AS top_ten_pct,
       max(cum_pct) FILTER (WHERE rank = 1) AS top_one_pct
FROM r
"""


def studio_genre_matrix(games: DataFrame, studios: int = 10, genres: int = 15) -> DataFrame:
    """Zero-filled genre counts of the most prolific developers over their most frequent genres."""
    top_studios = studio_volume(games, studios).select("developers")
    theirs = keep_top_values(_studios(games), "developers", top_studios)
    members = explode_members(theirs.select("developers", "genres"), "genres", "genre", keep=("developers",))
    genre_counts = members.groupBy("genre").agg(F.count(F.lit(1)).alias("_occ"))
    top_genres = top_n(genre_counts, genres, [F.desc("_occ"), F.asc("genre")]).select("genre")
    # Both label lists are bounded by the report size (10 and 15 names).
    studio_names = [r["developers"] for r in top_studios.collect()]
    genre_names = [r["genre"] for r in top_genres.collect()]
    return crosstab_counts(members, "developers", "genre", studio_names, genre_names)


def studio_genre_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return studio_genre_matrix(scoped(spark, root))


STUDIO_GENRE_MATRIX_SQL = CATALOG_SQL + """
, s AS (SELECT developers FROM scoped WHERE developers IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, developers LIMIT 10)
, m AS (SELECT developers, unnest(genres) AS genre FROM scoped WHERE developers IN (SELECT developers FROM s))
, g AS (SELECT genre FROM m GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 15)
SELECT s.developers, g.genre, count(m.genre) AS games FROM s CROSS JOIN g
LEFT JOIN m ON m.developers = s.developers AND m.genre = g.genre GROUP BY 1, 2
"""
