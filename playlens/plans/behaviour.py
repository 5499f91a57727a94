"""Player behaviour and catalogue browsing reports.

Covers the market headline figures, playtime of active games (those with
``median_playtime > 0``), game modes, audience by genre, the facet filter the
dashboards offer, and a few catalogue listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import defaults
from playlens.functions.stats import guarded_corr
from playlens.operators.classify import game_mode
from playlens.operators.filters import filter_facets, scope_games_reported
from playlens.operators.quantiles import exact_median, exact_quantiles
from playlens.operators.relational import (
    explode_members, rows_at_extreme, sample_n, top_n, top_n_ranked, value_counts,
)
from playlens.plans.base import CATALOG_SQL, scoped
from playlens.sources.catalog import CATALOG_COLUMNS, load_catalog, load_game_catalog

# Facet choices of the dashboard flow: lower-case values compared as given.
DASHBOARD_GENRES = ("action", "rpg")
DASHBOARD_CATEGORIES = ("single-player",)
DASHBOARD_TAGS = ()


def _active(games: DataFrame) -> DataFrame:
    return games.where(F.col("median_playtime") > 0)


# --- catalogue and scope -------------------------------------------------

def load_game_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return load_game_catalog(spark, root)


def scope_games_job(spark: SparkSession, root: str) -> DataFrame:
    return scope_games_reported(load_catalog(spark, root))


LOAD_GAME_CATALOG_SQL = CATALOG_SQL + f"""
SELECT * REPLACE (CASE windows WHEN 1 THEN true WHEN 0 THEN false END AS windows,
                  CASE mac WHEN 1 THEN true WHEN 0 THEN false END AS mac,
                  CASE linux WHEN 1 THEN true WHEN 0 THEN false END AS linux)
FROM (SELECT {', '.join(CATALOG_COLUMNS)} FROM catalog)
"""

SCOPE_GAMES_SQL = CATALOG_SQL + """
SELECT app_id, name, genres, early_access FROM scoped
"""


# --- facet filters ----------------------------------------------------------

def filter_by_facets_job(spark: SparkSession, root: str) -> DataFrame:
    games = filter_facets(scoped(spark, root), DASHBOARD_GENRES, DASHBOARD_CATEGORIES, DASHBOARD_TAGS)
    return games.select("app_id", "name")


FILTER_BY_FACETS_SQL = CATALOG_SQL + """
SELECT app_id, name FROM scoped
WHERE len(list_intersect(genres_lower, ['action', 'rpg'])) > 0
  AND len(list_intersect(categories_lower, ['single-player'])) > 0
"""


def facet_values(games: DataFrame) -> DataFrame:
    """Distinct normalised members per facet, with the number of games holding each."""
    parts = []
    for facet in ("genres", "categories", "tags"):
        members = games.select(F.explode(F.array_distinct(F.col(f"{facet}_lower"))).alias("member"))
        parts.append(members.where(F.col("member") != "").groupBy("member").agg(
            F.count(F.lit(1)).alias("games")).select(F.lit(facet).alias("facet"), "member", "games"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def facet_values_job(spark: SparkSession, root: str) -> DataFrame:
    return facet_values(scoped(spark, root))


FACET_VALUES_SQL = CATALOG_SQL + """
, m AS (
  SELECT 'genres' AS facet, unnest(list_distinct(genres_lower)) AS member FROM scoped
  UNION ALL SELECT 'categories', unnest(list_distinct(categories_lower)) FROM scoped
  UNION ALL SELECT 'tags', unnest(list_distinct(tags_lower)) FROM scoped
)
SELECT facet, member, count(*) AS games FROM m WHERE member <> '' GROUP BY facet, member
"""


def market_kpis(games: DataFrame, genres=("action",), categories=(), tags=()) -> DataFrame:
    """Count, count change, revenue, mean and median price of the games a facet choice keeps."""
    kept = filter_facets(games, genres, categories, tags)
    totals = games.agg(F.count(F.lit(1)).alias("_all"))
    kpis = kept.agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("estimated_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.avg("price").alias("mean_price"),
    )
    median = exact_median(kept, [], "price", "median_price")
    # One-row aggregates combined side by side.
    row = kpis.crossJoin(totals).crossJoin(median)
    return row.select(
        "games", (F.col("games") - F.col("_all")).alias("delta"), "total_revenue", "mean_price", "median_price"
    )


def market_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return market_kpis(scoped(spark, root))


MARKET_KPIS_SQL = CATALOG_SQL + """
, kept AS (SELECT * FROM scoped WHERE len(list_intersect(genres_lower, ['action'])) > 0)
SELECT count(*) AS games, count(*) - (SELECT count(*) FROM scoped) AS delta,
       coalesce(sum(estimated_revenue), 0)::DOUBLE AS total_revenue, avg(price) AS mean_price,
       median(price) AS median_price
FROM kept
"""


def recommendation_revenue_corr(games: DataFrame) -> DataFrame:
    pairs = games.where((F.col("recommendations") > 0) & (F.col("estimated_revenue") > 0))
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), guarded_corr("recommendations", "estimated_revenue").alias("r"))


def recommendation_revenue_corr_job(spark: SparkSession, root: str) -> DataFrame:
    return recommendation_revenue_corr(scoped(spark, root))


RECOMMENDATION_REVENUE_CORR_SQL = CATALOG_SQL + """
, p AS (SELECT * FROM scoped WHERE recommendations > 0 AND estimated_revenue > 0)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(recommendations) > 0 AND stddev_samp(estimated_revenue) > 0
            THEN corr(recommendations, estimated_revenue) END AS r
FROM p
"""


def playtime_kpis(games: DataFrame) -> DataFrame:
    active = _active(games)
    stats = active.agg(F.count(F.lit(1)).alias("active_games"), F.avg("median_playtime").alias("mean_minutes"))
    median = exact_median(active, [], "median_playtime", "median_minutes")
    row = stats.crossJoin(median)  # one-row aggregates
    return row.select(
        "active_games", "median_minutes", "mean_minutes",
        (F.col("mean_minutes") - F.col("median_minutes")).alias("mean_minus_median"),
    )


def playtime_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return playtime_kpis(scoped(spark, root))


PLAYTIME_KPIS_SQL = CATALOG_SQL + """
SELECT count(*) AS active_games, median(median_playtime) AS median_minutes, avg(median_playtime) AS mean_minutes,
       avg(median_playtime) - median(median_playtime) AS mean_minus_median
FROM scoped WHERE median_playtime > 0
"""


def genre_vs_market(games: DataFrame, n: int = 15) -> DataFrame:
    """Genres by median active playtime against the market median (taken before exploding)."""
    active = _active(games)
    market = exact_median(active, [], "median_playtime", "market_median")
    per_genre = exact_quantiles(
        explode_members(active.select("genres", "median_playtime"), "genres", "genre", keep=("median_playtime",)),
        ["genre"], "median_playtime", {"genre_median": 0.5},
    ).withColumnRenamed("n", "games")
    top = top_n(per_genre, n, [F.desc("genre_median"), F.asc("genre")])
    joined = top.crossJoin(F.broadcast(market))  # one-row market median
    diff = F.col("genre_median") - F.col("market_median")
    return joined.select(
        "genre", "games", "genre_median", "market_median", diff.alias("diff"), (diff > 0).alias("above_market"),
        F.try_divide(diff * 100.0, F.col("market_median")).alias("lift_pct"),
    )


def genre_vs_market_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_vs_market(scoped(spark, root))


GENRE_VS_MARKET_SQL = CATALOG_SQL + """
, a AS (SELECT * FROM scoped WHERE median_playtime > 0)
, g AS (SELECT unnest(genres) AS genre, median_playtime FROM a)
, s AS (SELECT genre, count(*) AS games, median(median_playtime) AS genre_median FROM g
        WHERE genre IS NOT NULL GROUP BY genre ORDER BY genre_median DESC, genre LIMIT 15)
, m AS (SELECT median(median_playtime) AS market_median FROM a)
SELECT genre, games, genre_median, market_median, genre_median - market_median AS diff,
       genre_median - market_median > 0 AS above_market,
       CASE WHEN market_median <> 0 THEN 100.0 * (genre_median - market_median) / market_median END AS lift_pct
FROM s, m
"""


def game_mode_counts(games: DataFrame) -> DataFrame:
    return games.select(game_mode("categories_lower").alias("mode")).groupBy("mode").agg(
        F.count(F.lit(1)).alias("games"))


def game_mode_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return game_mode_counts(scoped(spark, root))


_MULTI_SQL = ", ".join(f"'{c}'" for c in defaults.MULTIPLAYER_CATEGORIES)
MODE_SQL = f"""CASE WHEN len(list_intersect(categories_lower, [{_MULTI_SQL}])) > 0 THEN 'Multijoueur / Co-op'
     WHEN list_contains(categories_lower, 'single-player') THEN 'Solo' ELSE 'Autre' END"""

GAME_MODE_COUNTS_SQL = CATALOG_SQL + f"""
SELECT {MODE_SQL} AS mode, count(*) AS games FROM scoped GROUP BY 1
"""


def solo_vs_multi(games: DataFrame) -> DataFrame:
    """Median hours of active solo games against active multiplayer games."""
    active = _active(games).select(game_mode("categories_lower").alias("mode"),
                                   (F.col("median_playtime") / 60.0).alias("hours"))
    active = active.where(F.col("mode").isin(defaults.MODE_SOLO, defaults.MODE_MULTI))
    per_mode = exact_quantiles(active, ["mode"], "hours", {"median": 0.5})

    def pick(mode, col):
        return F.max(F.when(F.col("mode") == mode, F.col(col)))

    row = per_mode.agg(
        F.coalesce(pick(defaults.MODE_SOLO, "n"), F.lit(0)).cast("long").alias("solo_games"),
        pick(defaults.MODE_SOLO, "median").alias("solo_median_hours"),
        F.coalesce(pick(defaults.MODE_MULTI, "n"), F.lit(0)).cast("long").alias("multi_games"),
        pick(defaults.MODE_MULTI, "median").alias("multi_median_hours"),
    )
    diff = F.col("multi_median_hours") - F.col("solo_median_hours")
    return row.withColumn("difference_hours", diff).withColumn(
        "winner", F.when(diff > 0, defaults.MODE_MULTI).when(diff.isNotNull(), defaults.MODE_SOLO))


def solo_vs_multi_job(spark: SparkSession, root: str) -> DataFrame:
    return solo_vs_multi(scoped(spark, root))


SOLO_VS_MULTI_SQL = CATALOG_SQL + f"""
, a AS (SELECT {MODE_SQL} AS mode, median_playtime / 60.0 AS hours FROM scoped WHERE median_playtime > 0)
, r AS (SELECT count(*) FILTER (WHERE mode = 'Solo') AS solo_games,
               median(hours) FILTER (WHERE mode = 'Solo') AS solo_median_hours,
               count(*) FILTER (WHERE mode = 'Multijoueur / Co-op') AS multi_games,
               median(hours) FILTER (WHERE mode = 'Multijoueur / Co-op') AS multi_median_hours FROM a)
SELECT *, multi_median_hours - solo_median_hours AS difference_hours,
       CASE WHEN multi_median_hours - solo_median_hours > 0 THEN 'Multijoueur / Co-op'
            WHEN multi_median_hours - solo_median_hours IS NOT NULL THEN 'Solo' END AS winner
FROM r
"""


def genre_ccu(games: DataFrame, n: int = 10) -> DataFrame:
    """Genres with the largest total peak audience; a game counts in full for each genre."""
    members = explode_members(games.select("genres", "peak_ccu"), "genres", "genre", keep=("peak_ccu",))
    per_genre = members.groupBy("genre").agg(
        F.count(F.lit(1)).alias("games"), F.coalesce(F.sum("peak_ccu"), F.lit(0)).alias("total_ccu"))
    return top_n(per_genre, n, [F.desc("total_ccu"), F.asc("genre")])


def top_genres_by_ccu_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_ccu(scoped(spark, root))


def filtered_genre_ccu_job(spark: SparkSession, root: str) -> DataFrame:
    kept = filter_facets(scoped(spark, root), DASHBOARD_GENRES, DASHBOARD_CATEGORIES, DASHBOARD_TAGS)
    return genre_ccu(kept)


TOP_GENRES_BY_CCU_SQL = CATALOG_SQL + """
, g AS (SELECT unnest(genres) AS genre, peak_ccu FROM scoped)
SELECT genre, count(*) AS games, coalesce(sum(peak_ccu), 0)::BIGINT AS total_ccu FROM g WHERE genre IS NOT NULL
GROUP BY genre ORDER BY total_ccu DESC, genre LIMIT 10
"""

FILTERED_GENRE_CCU_SQL = CATALOG_SQL + """
, kept AS (SELECT * FROM scoped WHERE len(list_intersect(genres_lower, ['action', 'rpg'])) > 0
           AND len(list_intersect(categories_lower, ['single-player'])) > 0)
, g AS (SELECT unnest(genres) AS genre, peak_ccu FROM kept)
SELECT genre, count(*) AS games, coalesce(sum(peak_ccu), 0)::BIGINT AS total_ccu FROM g WHERE genre IS NOT NULL
GROUP BY genre ORDER BY total_ccu DESC, genre LIMIT 10
"""


def top_recommended(games: DataFrame, n: int = 15) -> DataFrame:
    rows = games.where(F.col("recommendations").isNotNull()).select("app_id", "name", "recommendations")
    return top_n_ranked(rows, n, [F.desc("recommendations"), F.asc("app_id")]).select(
        "rank", "app_id", "name", "recommendations")


def top_recommended_job(spark: SparkSession, root: str) -> DataFrame:
    return top_recommended(scoped(spark, root))


TOP_RECOMMENDED_SQL = CATALOG_SQL + """
SELECT (row_number() OVER (ORDER BY recommendations DESC, app_id))::INT AS rank, app_id, name, recommendations
FROM scoped WHERE recommendations IS NOT NULL ORDER BY recommendations DESC, app_id LIMIT 15
"""


def sample_games_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_n(scoped(spark, root).select("app_id"), "app_id", 2000, seed=42)


def games_at_extremes(catalog: DataFrame) -> DataFrame:
    rows = rows_at_extreme(catalog.select("app_id", "recommendations"), "recommendations")
    return rows.select("app_id", "extreme", F.col("recommendations").alias("value"))


def games_at_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    return games_at_extremes(load_catalog(spark, root))


GAMES_AT_EXTREMES_SQL = CATALOG_SQL + """
SELECT app_id, 'min' AS extreme, recommendations AS value FROM catalog
WHERE recommendations = (SELECT min(recommendations) FROM catalog)
UNION ALL
SELECT app_id, 'max', recommendations FROM catalog WHERE recommendations = (SELECT max(recommendations) FROM catalog)
"""


def owner_band_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(load_catalog(spark, root).select("estimated_owners"), "estimated_owners")


OWNER_BAND_COUNTS_SQL = CATALOG_SQL + """
SELECT estimated_owners, count(*) AS games FROM catalog WHERE estimated_owners IS NOT NULL GROUP BY 1
"""
