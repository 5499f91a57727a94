"""Release trends by year.

Trend games are scoped games that are not early access and were released in
2010-2024.  ``yearly_stats`` is one grouped pass; the other reports read that
small yearly table or count genres per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import defaults
from playlens.functions.lists import any_member_contains
from playlens.functions.stats import pct
from playlens.operators.quantiles import exact_quantiles
from playlens.operators.relational import explode_members, keep_top_values, top_n
from playlens.plans.base import CATALOG_SQL, scoped

Y0, Y1 = defaults.TREND_FIRST_YEAR, defaults.TREND_LAST_YEAR


def trend_games(games: DataFrame, y0: int = Y0, y1: int = Y1) -> DataFrame:
    return games.where(~F.col("early_access") & F.col("release_year").between(y0, y1)).withColumnRenamed(
        "release_year", "year")


def trended(spark: SparkSession, root: str) -> DataFrame:
    return trend_games(scoped(spark, root))


TREND_SQL = CATALOG_SQL + """
, tg AS (SELECT * REPLACE (release_year AS release_year), release_year AS year FROM scoped
         WHERE NOT early_access AND release_year BETWEEN 2010 AND 2024)"""


def yearly_stats(trend: DataFrame) -> DataFrame:
    stats = trend.groupBy("year").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("price").alias("mean_price"),
        F.avg("peak_ccu").alias("mean_ccu"),
        F.avg("user_score").alias("mean_user_score"),
        F.avg("recommendations").alias("mean_recommendations"),
        pct(F.count_if(F.col("price") == 0), F.count(F.lit(1))).alias("free_pct"),
        F.coalesce(F.sum("estimated_revenue"), F.lit(0.0)).alias("total_revenue"),
    )
    medians = exact_quantiles(trend.where(F.col("metacritic") > 0), ["year"], "metacritic", {"median_score": 0.5})
    return stats.join(medians.drop("n"), "year", "left").select(
        "year", "games", "mean_price", "mean_ccu", "mean_user_score", "mean_recommendations", "median_score",
        "free_pct", "total_revenue")


def yearly(spark: SparkSession, root: str) -> DataFrame:
    return yearly_stats(trended(spark, root))


def yearly_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return yearly(spark, root)


YEARLY_SQL = TREND_SQL + """
, ys AS (SELECT year, count(*) AS games, avg(price) AS mean_price, avg(peak_ccu) AS mean_ccu,
                avg(user_score) AS mean_user_score, avg(recommendations) AS mean_recommendations,
                median(metacritic) FILTER (WHERE metacritic > 0)::DOUBLE AS median_score,
                100.0 * count(*) FILTER (WHERE price = 0) / count(*) AS free_pct,
                coalesce(sum(estimated_revenue), 0)::DOUBLE AS total_revenue
         FROM tg GROUP BY year)"""

YEARLY_STATS_SQL = YEARLY_SQL + """
SELECT * FROM ys
"""


def period_change(ys: DataFrame, y0: int = Y0, y1: int = Y1) -> DataFrame:
    """Change between two years; a missing first year counts as one game, a missing last copies the first."""
    def at(year, col):
        return F.max(F.when(F.col("year") == year, F.col(col)))

    row = ys.agg(
        F.max(F.when(F.col("year") == y0, True)).alias("_has0"), F.max(F.when(F.col("year") == y1, True)).alias("_has1"),
        *[at(y0, c).alias(f"{c}0") for c in ("games", "mean_price", "free_pct", "median_score")],
        *[at(y1, c).alias(f"{c}1") for c in ("games", "mean_price", "free_pct", "median_score")],
    )
    has0, has1 = F.coalesce(F.col("_has0"), F.lit(False)), F.coalesce(F.col("_has1"), F.lit(False))
    base = {
        "g0": F.when(has0, F.col("games0")).otherwise(1), "p0": F.when(has0, F.col("mean_price0")).otherwise(0.0),
        "f0": F.when(has0, F.col("free_pct0")).otherwise(0.0), "s0": F.when(has0, F.col("median_score0")).otherwise(0.0),
    }
    row = row.withColumns(base)
    row = row.withColumns({
        "g1": F.when(has1, F.col("games1")).otherwise(F.col("g0")),
        "p1": F.when(has1, F.col("mean_price1")).otherwise(F.col("p0")),
        "f1": F.when(has1, F.col("free_pct1")).otherwise(F.col("f0")),
        "s1": F.when(has1, F.col("median_score1")).otherwise(F.col("s0")),
    })
    return row.select(
        (100.0 * (F.col("g1") - F.col("g0")) / F.col("g0")).alias("volume_growth_pct"),
        F.when(F.col("p0") == 0, 0.0).otherwise(100.0 * (F.col("p1") - F.col("p0")) / F.col("p0")).alias(
            "price_change_pct"),
        (F.col("f1") - F.col("f0")).alias("free_share_change"),
        F.when(F.col("s0").isNull() | (F.col("s0") == 0), 0.0).otherwise(F.col("s1") - F.col("s0")).alias(
            "score_change"),
    )


def period_change_job(spark: SparkSession, root: str) -> DataFrame:
    return period_change(yearly(spark, root))


PERIOD_CHANGE_SQL = YEARLY_SQL + """
, a AS (SELECT * FROM ys WHERE year = 2010), b AS (SELECT * FROM ys WHERE year = 2024)
, one AS (SELECT 1 AS k)
, v AS (
  SELECT CASE WHEN a.year IS NULL THEN 1 ELSE a.games END AS g0,
         CASE WHEN a.year IS NULL THEN 0 ELSE a.mean_price END AS p0,
         CASE WHEN a.year IS NULL THEN 0 ELSE a.free_pct END AS f0,
         CASE WHEN a.year IS NULL THEN 0 ELSE a.median_score END AS s0,
         b.year IS NOT NULL AS has1, b.games AS gb, b.mean_price AS pb, b.free_pct AS fb, b.median_score AS sb
  FROM one LEFT JOIN a ON true LEFT JOIN b ON true)
, w AS (SELECT g0, p0, f0, s0, CASE WHEN has1 THEN gb ELSE g0 END AS g1, CASE WHEN has1 THEN pb ELSE p0 END AS p1,
               CASE WHEN has1 THEN fb ELSE f0 END AS f1, CASE WHEN has1 THEN sb ELSE s0 END AS s1 FROM v)
SELECT 100.0 * (g1 - g0) / g0 AS volume_growth_pct,
       CASE WHEN p0 = 0 THEN 0.0 ELSE 100.0 * (p1 - p0) / p0 END AS price_change_pct,
       (f1 - f0)::DOUBLE AS free_share_change,
       CASE WHEN s0 IS NULL OR s0 = 0 THEN 0.0 ELSE s1 - s0 END AS score_change
FROM w
"""


def release_cagr(ys: DataFrame) -> DataFrame:
    row = ys.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("games", "year").alias("_g0"), F.max_by("games", "year").alias("_g1"), F.count(F.lit(1)).alias("_n"))
    span = (F.col("last_year") - F.col("first_year")).cast("double")
    cagr = 100.0 * (F.pow(F.col("_g1") / F.col("_g0"), 1.0 / span) - 1.0)
    return row.select("first_year", "last_year", F.when(F.col("_n") >= 2, cagr).alias("cagr_pct"))


def release_cagr_job(spark: SparkSession, root: str) -> DataFrame:
    return release_cagr(yearly(spark, root))


RELEASE_CAGR_SQL = YEARLY_SQL + """
SELECT min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) >= 2 THEN 100.0 * (pow(arg_max(games, year) / arg_min(games, year)::DOUBLE,
            1.0 / (max(year) - min(year))) - 1) END AS cagr_pct
FROM ys
"""


def indie_share_shift(trend: DataFrame, needle: str = "indie", y0: int = Y0, y1: int = Y1) -> DataFrame:
    indie = any_member_contains("genres", (needle,))

    def share(year):
        in_year = F.col("year") == year
        return pct(F.count_if(in_year & indie), F.count_if(in_year))

    row = trend.agg(share(y0).alias("share_y0"), share(y1).alias("share_y1"))
    return row.withColumn("change", F.col("share_y1") - F.col("share_y0"))


def indie_share_shift_job(spark: SparkSession, root: str) -> DataFrame:
    return indie_share_shift(trended(spark, root))


INDIE_SHARE_SHIFT_SQL = TREND_SQL + """
, i AS (SELECT year, len(list_filter(genres, lambda g: contains(lower(g), 'indie'))) > 0 AS indie FROM tg)
, s AS (SELECT 100.0 * count(*) FILTER (WHERE year = 2010 AND indie) / nullif(count(*) FILTER (WHERE year = 2010), 0) AS a,
               100.0 * count(*) FILTER (WHERE year = 2024 AND indie) / nullif(count(*) FILTER (WHERE year = 2024), 0) AS b
        FROM i)
SELECT a AS share_y0, b AS share_y1, b - a AS change FROM s
"""


def _year_genres(trend: DataFrame) -> DataFrame:
    return explode_members(trend.select("year", "genres"), "genres", "genre", keep=("year",))


def dominant_genre_shift(trend: DataFrame, y0: int = Y0, y1: int = Y1) -> DataFrame:
    members = _year_genres(trend.where(F.col("year").isin(y0, y1)))
    counts = members.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("occ"))
    dom = counts.groupBy("year").agg(F.min_by("genre", F.struct(-F.col("occ"), F.col("genre"))).alias("genre"))
    row = dom.agg(
        F.max(F.when(F.col("year") == y0, F.col("genre"))).alias("genre_y0"),
        F.max(F.when(F.col("year") == y1, F.col("genre"))).alias("genre_y1"))
    changed = F.coalesce(F.col("genre_y0") != F.col("genre_y1"), F.lit(False))
    return row.withColumn("changed", changed)


def dominant_genre_shift_job(spark: SparkSession, root: str) -> DataFrame:
    return dominant_genre_shift(trended(spark, root))


DOMINANT_GENRE_SHIFT_SQL = TREND_SQL + """
, m AS (SELECT year, unnest(genres) AS genre FROM tg WHERE year IN (2010, 2024))
, c AS (SELECT year, genre, count(*) AS occ FROM m GROUP BY 1, 2)
, d AS (SELECT year, arg_min(genre, (-occ, genre)) AS genre FROM c GROUP BY year)
, one AS (SELECT 1 AS k)
SELECT a.genre AS genre_y0, b.genre AS genre_y1, coalesce(a.genre <> b.genre, false) AS changed
FROM one LEFT JOIN (SELECT * FROM d WHERE year = 2010) a ON true LEFT JOIN (SELECT * FROM d WHERE year = 2024) b ON true
"""


def volume_trend(ys: DataFrame) -> DataFrame:
    fit = ys.agg(
        F.regr_slope(F.col("games").cast("double"), F.col("year").cast("double")).alias("slope"),
        F.regr_intercept(F.col("games").cast("double"), F.col("year").cast("double")).alias("intercept"),
        F.count(F.lit(1)).alias("_n"))
    fit = fit.select(*[F.when(F.col("_n") >= 2, F.col(c)).alias(c) for c in ("slope", "intercept")])
    joined = ys.select("year", "games").crossJoin(F.broadcast(fit))  # one-row fit
    return joined.select("year", "games", (F.col("intercept") + F.col("slope") * F.col("year")).alias("fitted"),
                         "slope", "intercept")


def volume_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_trend(yearly(spark, root))


VOLUME_TREND_SQL = YEARLY_SQL + """
, f AS (SELECT CASE WHEN count(*) >= 2 THEN regr_slope(games, year) END AS slope,
               CASE WHEN count(*) >= 2 THEN regr_intercept(games, year) END AS intercept FROM ys)
SELECT year, games, intercept + slope * year AS fitted, slope, intercept FROM ys, f
"""


def series_summary(ys: DataFrame) -> DataFrame:
    stats = ys.agg(
        F.min("games").alias("min_games"), F.max("games").alias("max_games"),
        F.avg("games").alias("mean_games"), F.stddev_samp("games").alias("std_games"),
        F.min_by("year", F.struct(-F.col("games"), F.col("year"))).alias("peak_year"),
        F.avg("median_score").alias("mean_median_score"))
    median = exact_quantiles(ys, [], "games", {"median_games": 0.5}).drop("n")
    row = stats.crossJoin(median)  # one-row aggregates
    return row.select("min_games", "max_games", "mean_games", "median_games", "std_games", "peak_year",
                      "mean_median_score")


def series_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return series_summary(yearly(spark, root))


SERIES_SUMMARY_SQL = YEARLY_SQL + """
SELECT min(games) AS min_games, max(games) AS max_games, avg(games) AS mean_games,
       median(games)::DOUBLE AS median_games, stddev_samp(games) AS std_games,
       arg_min(year, (-games, year)) AS peak_year, avg(median_score) AS mean_median_score
FROM ys
"""


def _top_genres(trend: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    members = _year_genres(trend)
    counts = members.groupBy("genre").agg(F.count(F.lit(1)).alias("_occ"))
    top = top_n(counts, n, [F.desc("_occ"), F.asc("genre")]).select("genre")
    return members, top


def genre_evolution(trend: DataFrame, n: int = 8) -> DataFrame:
    members, top = _top_genres(trend, n)
    return keep_top_values(members, "genre", top).groupBy("year", "genre").agg(F.count(F.lit(1)).alias("games"))


def genre_evolution_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_evolution(trended(spark, root))


TOP_GENRES_SQL = TREND_SQL + """
, m AS (SELECT year, unnest(genres) AS genre FROM tg)
, top AS (SELECT genre FROM m GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 8)"""

GENRE_EVOLUTION_SQL = TOP_GENRES_SQL + """
SELECT year, genre, count(*) AS games FROM m WHERE genre IN (SELECT genre FROM top) GROUP BY 1, 2
"""


def genre_growth(trend: DataFrame, n: int = 8, y0: int = Y0, y1: int = Y1) -> DataFrame:
    members, top = _top_genres(trend, n)
    counts = keep_top_values(members, "genre", top).groupBy("genre").agg(
        F.count_if(F.col("year") == y0).alias("c0"), F.count_if(F.col("year") == y1).alias("c1"))
    counts = counts.where((F.col("c0") > 0) | (F.col("c1") > 0))
    growth = F.when(F.col("c0") == 0, 100.0).otherwise(100.0 * (F.col("c1") - F.col("c0")) / F.col("c0"))
    return counts.withColumn("growth_pct", growth)


def genre_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_growth(trended(spark, root))


GENRE_GROWTH_SQL = TOP_GENRES_SQL + """
, c AS (SELECT genre, count(*) FILTER (WHERE year = 2010) AS c0, count(*) FILTER (WHERE year = 2024) AS c1
        FROM m WHERE genre IN (SELECT genre FROM top) GROUP BY genre)
SELECT genre, c0, c1, CASE WHEN c0 = 0 THEN 100.0 ELSE 100.0 * (c1 - c0) / c0 END AS growth_pct
FROM c WHERE c0 > 0 OR c1 > 0
"""


def pricing_model_by_year(trend: DataFrame) -> DataFrame:
    model = F.when(F.col("price") == 0, "F2P").otherwise("Payant")
    return trend.groupBy("year", model.alias("model")).agg(F.count(F.lit(1)).alias("games"))


def pricing_model_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return pricing_model_by_year(trended(spark, root))


PRICING_MODEL_BY_YEAR_SQL = TREND_SQL + """
SELECT year, CASE WHEN price = 0 THEN 'F2P' ELSE 'Payant' END AS model, count(*) AS games FROM tg GROUP BY 1, 2
"""


def ccu_year_over_year(ys: DataFrame, year: int = 2020) -> DataFrame:
    row = ys.agg(
        F.max(F.when(F.col("year") == year, True)).alias("_has"),
        F.max(F.when(F.col("year") == year - 1, True)).alias("_has_prev"),
        F.max(F.when(F.col("year") == year, F.col("mean_ccu"))).alias("mean_ccu"),
        F.max(F.when(F.col("year") == year - 1, F.col("mean_ccu"))).alias("prev_mean_ccu"))
    row = row.where(F.col("_has") & F.col("_has_prev"))
    prev = F.col("prev_mean_ccu")
    change = F.when(prev.isNull() | (prev == 0), 0.0).otherwise(100.0 * (F.col("mean_ccu") - prev) / prev)
    return row.select(F.lit(year).alias("year"), "mean_ccu", "prev_mean_ccu", change.alias("change_pct"))


def ccu_year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    return ccu_year_over_year(yearly(spark, root))


CCU_YEAR_OVER_YEAR_SQL = YEARLY_SQL + """
SELECT a.year, a.mean_ccu, b.mean_ccu AS prev_mean_ccu,
       CASE WHEN b.mean_ccu IS NULL OR b.mean_ccu = 0 THEN 0.0 ELSE 100.0 * (a.mean_ccu - b.mean_ccu) / b.mean_ccu END
         AS change_pct
FROM ys a JOIN ys b ON b.year = a.year - 1 WHERE a.year = 2020
"""
