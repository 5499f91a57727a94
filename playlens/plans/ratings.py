"""Critic ratings and player sentiment reports.

*Rated* means ``metacritic > 0`` (0 marks an unrated game).  Per-genre reports
count a game once for each genre member as written, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import defaults
from playlens.functions.stats import guarded_corr, pct, round_half_even, safe_div
from playlens.operators.classify import right_closed_bins
from playlens.operators.quantiles import approx_quantiles, exact_quantiles
from playlens.operators.relational import explode_members, keep_top_values, top_n, top_n_per_group, top_n_ranked
from playlens.plans.base import CATALOG_SQL, scoped


def _rated(games: DataFrame) -> DataFrame:
    return games.where(F.col("metacritic") > 0)


def genre_sentiment(games: DataFrame, min_reviews: int = 100, n: int = 15) -> DataFrame:
    """Genres ranked by pooled positive-review percentage among genres with enough reviews."""
    members = explode_members(
        games.select("genres", F.coalesce("positive", F.lit(0)).alias("p"), F.coalesce("negative", F.lit(0)).alias("q")),
        "genres", "genre", keep=("p", "q"),
    )
    per_genre = members.groupBy("genre").agg(F.sum("p").alias("positive"), F.sum("q").alias("negative"))
    per_genre = per_genre.withColumn("total", F.col("positive") + F.col("negative")).where(F.col("total") >= min_reviews)
    per_genre = per_genre.withColumn("positive_pct", pct("positive", "total"))
    return top_n(per_genre, n, [F.desc("positive_pct"), F.asc("genre")]).select(
        "genre", "positive", "negative", "total", "positive_pct"
    )


def genre_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_sentiment(scoped(spark, root))


GENRE_SENTIMENT_SQL = CATALOG_SQL + """
, m AS (SELECT unnest(genres) AS genre, coalesce(positive, 0) AS p, coalesce(negative, 0) AS q FROM scoped)
, g AS (SELECT genre, sum(p)::BIGINT AS positive, sum(q)::BIGINT AS negative, (sum(p) + sum(q))::BIGINT AS total
        FROM m WHERE genre IS NOT NULL GROUP BY genre)
SELECT genre, positive, negative, total, 100.0 * positive / total AS positive_pct
FROM g WHERE total >= 100 ORDER BY positive_pct DESC, genre LIMIT 15
"""


def rating_kpis(games: DataFrame) -> DataFrame:
    """Critic-score headline figures, pooled positive rate and player/critic agreement."""
    p, q = F.coalesce("positive", F.lit(0)), F.coalesce("negative", F.lit(0))
    total = p + q
    ratio = safe_div(p, F.when(total == 0, 1).otherwise(total))
    rated = F.col("metacritic") > 0
    stats = games.agg(
        F.count_if(rated).alias("rated_games"),
        F.avg(F.when(rated, F.col("metacritic"))).alias("mean_score"),
        pct(F.count_if(F.col("metacritic") >= 85), F.count_if(rated)).alias("share_85_pct"),
        pct(F.sum(p), F.sum(total)).alias("positive_rate_pct"),
    )
    corr_rows = games.where(rated & (total > 10)).select(ratio.alias("ratio"), "metacritic")
    corr = corr_rows.agg(guarded_corr("ratio", "metacritic").alias("player_critic_r"))
    median = exact_quantiles(_rated(games), [], "metacritic", {"median_score": 0.5}).drop("n")
    row = stats.crossJoin(median).crossJoin(corr)  # one-row aggregates
    return row.select("rated_games", "median_score", "mean_score", "share_85_pct", "positive_rate_pct",
                      "player_critic_r")


def rating_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_kpis(scoped(spark, root))


RATING_KPIS_SQL = CATALOG_SQL + """
, s AS (SELECT *, coalesce(positive, 0) AS p, coalesce(negative, 0) AS q FROM scoped)
, c AS (SELECT p / (CASE WHEN p + q = 0 THEN 1 ELSE p + q END)::DOUBLE AS ratio, metacritic FROM s
        WHERE metacritic > 0 AND p + q > 10)
SELECT count(*) FILTER (WHERE metacritic > 0) AS rated_games,
       median(metacritic) FILTER (WHERE metacritic > 0) AS median_score,
       avg(metacritic) FILTER (WHERE metacritic > 0) AS mean_score,
       CASE WHEN count(*) FILTER (WHERE metacritic > 0) > 0 THEN
         100.0 * count(*) FILTER (WHERE metacritic >= 85) / count(*) FILTER (WHERE metacritic > 0) END AS share_85_pct,
       CASE WHEN sum(p + q) > 0 THEN 100.0 * sum(p) / sum(p + q) END AS positive_rate_pct,
       (SELECT CASE WHEN count(*) >= 2 AND stddev_samp(ratio) > 0 AND stddev_samp(metacritic) > 0
               THEN corr(ratio, metacritic) END FROM c) AS player_critic_r
FROM s
"""


def _genre_scores(games: DataFrame) -> DataFrame:
    return explode_members(_rated(games).select("genres", "metacritic"), "genres", "genre", keep=("metacritic",))


def best_rated_genre(games: DataFrame, min_count: int = 10) -> DataFrame:
    per_genre = exact_quantiles(_genre_scores(games), ["genre"], "metacritic", {"median_score": 0.5})
    per_genre = per_genre.withColumnRenamed("n", "rated_games").where(F.col("rated_games") >= min_count)
    return top_n(per_genre, 1, [F.desc("median_score"), F.asc("genre")]).select("genre", "median_score", "rated_games")


def best_rated_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return best_rated_genre(scoped(spark, root))


BEST_RATED_GENRE_SQL = CATALOG_SQL + """
, g AS (SELECT unnest(genres) AS genre, metacritic FROM scoped WHERE metacritic > 0)
SELECT genre, median(metacritic) AS median_score, count(*) AS rated_games FROM g WHERE genre IS NOT NULL
GROUP BY genre HAVING count(*) >= 10 ORDER BY median_score DESC, genre LIMIT 1
"""


def price_quality_corr(games: DataFrame) -> DataFrame:
    rows = games.where((F.col("price") > 0) & (F.col("metacritic") > 0))
    return rows.agg(F.count(F.lit(1)).alias("pairs"), guarded_corr("price", "metacritic").alias("r"))


def price_quality_corr_job(spark: SparkSession, root: str) -> DataFrame:
    return price_quality_corr(scoped(spark, root))


PRICE_QUALITY_CORR_SQL = CATALOG_SQL + """
, p AS (SELECT * FROM scoped WHERE price > 0 AND metacritic > 0)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(price) > 0 AND stddev_samp(metacritic) > 0
            THEN corr(price, metacritic) END AS r
FROM p
"""


def polarizing_games(games: DataFrame, n: int = 10) -> DataFrame:
    """Games with over 1,000 reviews split almost evenly, the most reviewed first."""
    p, q = F.coalesce("positive", F.lit(0)), F.coalesce("negative", F.lit(0))
    rows = games.select("app_id", "name", (p + q).alias("total"), p.alias("_p"))
    rows = rows.where(F.col("total") > 1000).withColumn("positive_ratio", safe_div("_p", "total"))
    rows = rows.where((F.col("positive_ratio") > 0.45) & (F.col("positive_ratio") < 0.55))
    count = rows.agg(F.count(F.lit(1)).alias("polarizing_total"))
    top = top_n_ranked(rows, n, [F.desc("total"), F.asc("app_id")])
    return top.crossJoin(count).select(  # one-row count
        "rank", "app_id", "name", "total", "positive_ratio", "polarizing_total")


def polarizing_games_job(spark: SparkSession, root: str) -> DataFrame:
    return polarizing_games(scoped(spark, root))


POLARIZING_GAMES_SQL = CATALOG_SQL + """
, s AS (SELECT app_id, name, coalesce(positive, 0) + coalesce(negative, 0) AS total,
               coalesce(positive, 0) / (coalesce(positive, 0) + coalesce(negative, 0))::DOUBLE AS positive_ratio
        FROM scoped WHERE coalesce(positive, 0) + coalesce(negative, 0) > 1000)
, f AS (SELECT * FROM s WHERE positive_ratio > 0.45 AND positive_ratio < 0.55)
SELECT (row_number() OVER (ORDER BY total DESC, app_id))::INT AS rank, app_id, name, total, positive_ratio,
       (SELECT count(*) FROM f) AS polarizing_total
FROM f ORDER BY total DESC, app_id LIMIT 10
"""


def exceptional_by_genre(games: DataFrame) -> DataFrame:
    rows = explode_members(games.where(F.col("metacritic") >= 85).select("genres"), "genres", "genre")
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("games"))


def exceptional_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return exceptional_by_genre(scoped(spark, root))


EXCEPTIONAL_BY_GENRE_SQL = CATALOG_SQL + """
, g AS (SELECT unnest(genres) AS genre FROM scoped WHERE metacritic >= 85)
SELECT genre, count(*) AS games FROM g WHERE genre IS NOT NULL GROUP BY genre
"""


def score_bands(games: DataFrame) -> DataFrame:
    """Share of rated games in four left-closed critic-score bands; every band present."""
    rated = _rated(games)
    aggs = [F.count(F.lit(1)).alias("_rated")]
    for i, (_, lo, hi) in enumerate(defaults.SCORE_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("metacritic") >= lo)
        if hi is not None:
            cond = cond & (F.col("metacritic") < hi)
        aggs.append(F.count_if(cond).alias(f"_b{i}"))
    row = rated.agg(*aggs)
    stack = ", ".join(f"'{label}', _b{i}" for i, (label, _, _) in enumerate(defaults.SCORE_BANDS))
    long = row.selectExpr("_rated", f"stack({len(defaults.SCORE_BANDS)}, {stack}) AS (band, games)")
    return long.select(
        "band", F.col("games").cast("long").alias("games"),
        F.coalesce(pct("games", "_rated"), F.lit(0.0)).alias("pct"),
    )


def score_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return score_bands(scoped(spark, root))


SCORE_BANDS_SQL = CATALOG_SQL + """
, r AS (SELECT metacritic FROM scoped WHERE metacritic > 0)
, b(band, lo, hi) AS (VALUES ('<50 (Faible)', -1000000, 50), ('50-69 (Moyen)', 50, 70), ('70-84 (Bon)', 70, 85),
                            ('≥85 (Exceptionnel)', 85, 1000000))
SELECT band, count(r.metacritic) AS games,
       coalesce(100.0 * count(r.metacritic) / nullif((SELECT count(*) FROM r), 0), 0) AS pct
FROM b LEFT JOIN r ON r.metacritic >= b.lo AND r.metacritic < b.hi GROUP BY band
"""


def price_band_trend(games: DataFrame) -> DataFrame:
    """Least-squares line of critic score on price within each right-closed price band."""
    rows = games.where((F.col("price") > 0) & (F.col("metacritic") > 0)).select(
        right_closed_bins("price", defaults.PRICE_TREND_BANDS).alias("band"), "price", "metacritic")
    rows = rows.where(F.col("band").isNotNull())
    y, x = F.col("metacritic").cast("double"), F.col("price")
    fitted = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("games"),
        F.var_samp(x).alias("_vx"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
    ok = (F.col("games") >= 2) & (F.col("_vx") > 0)
    return fitted.select(
        "band", "games", F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
    )


def price_band_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return price_band_trend(scoped(spark, root))


PRICE_BAND_TREND_SQL = CATALOG_SQL + """
, r AS (SELECT CASE WHEN price > 0 AND price <= 10 THEN 'Budget (<$10)'
                    WHEN price > 10 AND price <= 30 THEN 'Standard ($10-30)'
                    WHEN price > 30 AND price <= 100 THEN 'Premium (>$30)' END AS band, price,
               metacritic::DOUBLE AS metacritic
        FROM scoped WHERE price > 0 AND metacritic > 0)
SELECT band, count(*) AS games,
       CASE WHEN count(*) >= 2 AND var_samp(price) > 0 THEN regr_slope(metacritic, price) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(price) > 0 THEN regr_intercept(metacritic, price) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(price) > 0 THEN regr_r2(metacritic, price) END AS r2
FROM r WHERE band IS NOT NULL GROUP BY band
"""


def best_value_by_band(games: DataFrame, n: int = 5) -> DataFrame:
    rows = games.where((F.col("price") > 0) & (F.col("metacritic") > 0))
    band = F.when(F.col("price") < 10, "budget").when(F.col("price") <= 30, "standard").otherwise("premium")
    rows = rows.select(band.alias("band"), "app_id", "name", "price", "metacritic")
    return top_n_per_group(rows, ["band"], n, [F.desc("metacritic"), F.asc("app_id")]).select(
        "band", "rank", "app_id", "name", "price", "metacritic")


def best_value_by_band_job(spark: SparkSession, root: str) -> DataFrame:
    return best_value_by_band(scoped(spark, root))


BEST_VALUE_BY_BAND_SQL = CATALOG_SQL + """
, r AS (SELECT CASE WHEN price < 10 THEN 'budget' WHEN price <= 30 THEN 'standard' ELSE 'premium' END AS band,
               app_id, name, price, metacritic FROM scoped WHERE price > 0 AND metacritic > 0)
SELECT band, rank::INT AS rank, app_id, name, price, metacritic FROM (
  SELECT *, row_number() OVER (PARTITION BY band ORDER BY metacritic DESC, app_id) AS rank FROM r)
WHERE rank <= 5
"""


def genre_score_stats(games: DataFrame, most_rated: int = 15, n: int = 10) -> DataFrame:
    """Score statistics of the most-rated genres, keeping those with the best median."""
    members = _genre_scores(games)
    counts = members.groupBy("genre").agg(
        F.count(F.lit(1)).alias("games"), F.avg("metacritic").alias("_mean"),
        F.min("metacritic").alias("min"), F.max("metacritic").alias("max"))
    top = top_n(counts, most_rated, [F.desc("games"), F.asc("genre")])
    kept = keep_top_values(members, "genre", top)
    medians = exact_quantiles(kept, ["genre"], "metacritic", {"_median": 0.5}).drop("n")
    joined = top.join(medians, "genre")
    best = top_n(joined, n, [F.desc("_median"), F.asc("genre")])
    return best.select(
        "genre", round_half_even("_median", 1).alias("median"), round_half_even("_mean", 1).alias("mean"),
        "min", "max", "games")


def genre_score_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_score_stats(scoped(spark, root))


GENRE_SCORE_STATS_SQL = CATALOG_SQL + """
, g AS (SELECT unnest(genres) AS genre, metacritic FROM scoped WHERE metacritic > 0)
, s AS (SELECT genre, median(metacritic) AS med, avg(metacritic) AS mean, min(metacritic) AS min,
               max(metacritic) AS max, count(*) AS games FROM g WHERE genre IS NOT NULL GROUP BY genre
        ORDER BY games DESC, genre LIMIT 15)
SELECT genre, round_even(med * 10, 0) / 10 AS median, round_even(mean * 10, 0) / 10 AS mean, min, max, games
FROM s ORDER BY med DESC, genre LIMIT 10
"""


def genre_playtime_quartiles_approx(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate playtime quartiles per genre with bounded memory per group."""
    active = games.where(F.col("median_playtime") > 0).select("genres", "median_playtime")
    members = explode_members(active, "genres", "genre", keep=("median_playtime",))
    q = approx_quantiles(members, ["genre"], "median_playtime", {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy)
    return q.withColumnRenamed("n", "games")


def genre_playtime_quartiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_playtime_quartiles_approx(scoped(spark, root))


def review_metrics(games: DataFrame) -> DataFrame:
    """Per game: total reviews, positive ratio and critic score per dollar.

    A zero denominator counts as 1, so a game without reviews has ratio 0 and
    a free game's score per dollar is its score; nulls stay null.
    """
    def one_if_zero(c):
        return F.when(c == 0, F.lit(1)).otherwise(c)

    total = F.col("positive") + F.col("negative")
    return games.select(
        "app_id", total.alias("total_reviews"),
        (F.col("positive").cast("double") / one_if_zero(total)).alias("positive_ratio"),
        (F.col("metacritic").cast("double") / one_if_zero(F.col("price"))).alias("quality_roi"))


def review_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return review_metrics(scoped(spark, root))


REVIEW_METRICS_SQL = CATALOG_SQL + """
SELECT app_id, positive + negative AS total_reviews,
       positive::DOUBLE / CASE WHEN positive + negative = 0 THEN 1 ELSE positive + negative END AS positive_ratio,
       metacritic::DOUBLE / CASE WHEN price = 0 THEN 1 ELSE price END AS quality_roi
FROM scoped
"""
