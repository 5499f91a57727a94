"""Player segment reports: engagement, budget, quality and social labels per game.

Bins are right-closed ``(a, b]``; values outside every bin get no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens import defaults
from playlens.functions.stats import pct
from playlens.operators.classify import segment
from playlens.operators.quantiles import exact_quantiles
from playlens.operators.relational import crosstab_counts
from playlens.plans.base import CATALOG_SQL, scoped

ENGAGEMENT = [b[0] for b in defaults.ENGAGEMENT_BINS]
BUDGET = [b[0] for b in defaults.BUDGET_BINS]
SOCIAL = list(defaults.SOCIAL_LABELS)
DIMENSIONS = {"engagement": ENGAGEMENT, "budget": BUDGET, "social": SOCIAL}


def segment_games(games: DataFrame) -> DataFrame:
    return segment(games).select("app_id", "engagement", "budget", "quality", "social")


def segmented(spark: SparkSession, root: str) -> DataFrame:
    return segment(scoped(spark, root))


def segment_games_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_games(scoped(spark, root))


SEGMENT_SQL = CATALOG_SQL + """
, seg AS (
  SELECT *,
    CASE WHEN median_playtime > 0 AND median_playtime <= 300 THEN 'Casual'
         WHEN median_playtime > 300 AND median_playtime <= 1200 THEN 'Regular'
         WHEN median_playtime > 1200 THEN 'Hardcore' END AS engagement,
    CASE WHEN price > -1 AND price <= 0 THEN 'F2P' WHEN price > 0 AND price <= 15 THEN 'Budget (<$15)'
         WHEN price > 15 AND price <= 40 THEN 'Standard ($15-40)' WHEN price > 40 THEN 'Premium (>$40)' END AS budget,
    CASE WHEN metacritic > 0 AND metacritic <= 60 THEN 'Low' WHEN metacritic > 60 AND metacritic <= 75 THEN 'Medium'
         WHEN metacritic > 75 AND metacritic <= 85 THEN 'High'
         WHEN metacritic > 85 AND metacritic <= 100 THEN 'Exceptional' END AS quality,
    CASE WHEN len(list_filter(categories, lambda c: contains(lower(c), 'multi-player')
                                              OR contains(lower(c), 'multiplayer'))) > 0 THEN 'Multiplayer'
         WHEN len(list_filter(categories, lambda c: contains(lower(c), 'co-op'))) > 0 THEN 'Co-op'
         ELSE 'Solo' END AS social
  FROM scoped)"""

SEGMENT_GAMES_SQL = SEGMENT_SQL + """
SELECT app_id, engagement, budget, quality, social FROM seg
"""


def segment_distribution(seg: DataFrame) -> DataFrame:
    """Count and share of games per label of each dimension, with the dominant label."""
    aggs = [F.count(F.lit(1)).alias("_all")]
    pairs = []
    for i, (dim, labels) in enumerate(DIMENSIONS.items()):
        for j, label in enumerate(labels):
            name = f"_c{i}_{j}"
            aggs.append(F.count_if(F.col(dim) == label).alias(name))
            pairs.append((dim, label, name))
    row = seg.agg(*aggs)
    stack = ", ".join(f"'{d}', '{lab}', {n}" for d, lab, n in pairs)
    long = row.selectExpr("_all", f"stack({len(pairs)}, {stack}) AS (dimension, label, games)")
    # At most ten rows: the window over each dimension is tiny.
    w = Window.partitionBy("dimension").orderBy(F.desc("games"), F.asc("label"))
    return long.select(
        "dimension", "label", F.col("games").cast("long").alias("games"), pct("games", "_all").alias("pct"),
        ((F.row_number().over(w) == 1) & (F.col("games") > 0)).alias("dominant"),
    )


def segment_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_distribution(segmented(spark, root))


SEGMENT_DISTRIBUTION_SQL = SEGMENT_SQL + """
, labels(dimension, label) AS (VALUES ('engagement', 'Casual'), ('engagement', 'Regular'), ('engagement', 'Hardcore'),
    ('budget', 'F2P'), ('budget', 'Budget (<$15)'), ('budget', 'Standard ($15-40)'), ('budget', 'Premium (>$40)'),
    ('social', 'Multiplayer'), ('social', 'Co-op'), ('social', 'Solo'))
, l AS (SELECT 'engagement' AS dimension, engagement AS label FROM seg UNION ALL SELECT 'budget', budget FROM seg
        UNION ALL SELECT 'social', social FROM seg)
, c AS (SELECT labels.dimension, labels.label, count(l.label) AS games FROM labels
        LEFT JOIN l ON l.dimension = labels.dimension AND l.label = labels.label GROUP BY 1, 2)
SELECT dimension, label, games, 100.0 * games / (SELECT count(*) FROM seg) AS pct,
       row_number() OVER (PARTITION BY dimension ORDER BY games DESC, label) = 1 AND games > 0 AS dominant
FROM c
"""


def high_quality_share(seg: DataFrame) -> DataFrame:
    hq = F.col("quality").isin("High", "Exceptional")
    return seg.agg(
        pct(F.count_if(hq), F.count_if(F.col("quality").isNotNull())).alias("hq_pct"),
        F.count_if(hq & (F.col("engagement") == "Hardcore")).alias("hq_hardcore"),
        F.count_if(hq & (F.col("engagement") == "Casual")).alias("hq_casual"),
        pct(F.count_if(hq & (F.col("engagement") == "Hardcore")), F.count_if(F.col("engagement") == "Hardcore")).alias(
            "hq_share_of_hardcore_pct"),
    )


def high_quality_share_job(spark: SparkSession, root: str) -> DataFrame:
    return high_quality_share(segmented(spark, root))


HIGH_QUALITY_SHARE_SQL = SEGMENT_SQL + """
, h AS (SELECT *, quality IN ('High', 'Exceptional') AS hq FROM seg)
SELECT 100.0 * count(*) FILTER (WHERE hq) / nullif(count(quality), 0) AS hq_pct,
       count(*) FILTER (WHERE hq AND engagement = 'Hardcore') AS hq_hardcore,
       count(*) FILTER (WHERE hq AND engagement = 'Casual') AS hq_casual,
       100.0 * count(*) FILTER (WHERE hq AND engagement = 'Hardcore')
         / nullif(count(*) FILTER (WHERE engagement = 'Hardcore'), 0) AS hq_share_of_hardcore_pct
FROM h
"""


def segment_quality(seg: DataFrame) -> DataFrame:
    rated = seg.where(F.col("metacritic") > 0)
    long = rated.select(F.lit("engagement").alias("dimension"), F.col("engagement").alias("label"), "metacritic") \
        .unionByName(rated.select(F.lit("budget").alias("dimension"), F.col("budget").alias("label"), "metacritic"))
    long = long.where(F.col("label").isNotNull())
    means = long.groupBy("dimension", "label").agg(F.avg("metacritic").alias("mean_score"))
    medians = exact_quantiles(long, ["dimension", "label"], "metacritic", {"median_score": 0.5})
    return means.join(medians, ["dimension", "label"]).select(
        "dimension", "label", F.col("n").alias("rated_games"), "mean_score", "median_score")


def segment_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return segment_quality(segmented(spark, root))


SEGMENT_QUALITY_SQL = SEGMENT_SQL + """
, l AS (SELECT 'engagement' AS dimension, engagement AS label, metacritic FROM seg WHERE metacritic > 0
        UNION ALL SELECT 'budget', budget, metacritic FROM seg WHERE metacritic > 0)
SELECT dimension, label, count(*) AS rated_games, avg(metacritic) AS mean_score, median(metacritic) AS median_score
FROM l WHERE label IS NOT NULL GROUP BY 1, 2
"""


def social_popularity(seg: DataFrame) -> DataFrame:
    rows = seg.where(F.col("peak_ccu") > 0)
    return exact_quantiles(rows, ["social"], "peak_ccu", {"median_ccu": 0.5}).withColumnRenamed("n", "games")


def social_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    return social_popularity(segmented(spark, root))


SOCIAL_POPULARITY_SQL = SEGMENT_SQL + """
SELECT social, count(*) AS games, median(peak_ccu)::DOUBLE AS median_ccu FROM seg WHERE peak_ccu > 0 GROUP BY social
"""


def engagement_by_budget_job(spark: SparkSession, root: str) -> DataFrame:
    return crosstab_counts(segmented(spark, root), "engagement", "budget", ENGAGEMENT, BUDGET)


def engagement_by_social_job(spark: SparkSession, root: str) -> DataFrame:
    return crosstab_counts(segmented(spark, root), "engagement", "social", ENGAGEMENT, SOCIAL)


ENGAGEMENT_BY_BUDGET_SQL = SEGMENT_SQL + """
, e(engagement) AS (VALUES ('Casual'), ('Regular'), ('Hardcore'))
, b(budget) AS (VALUES ('F2P'), ('Budget (<$15)'), ('Standard ($15-40)'), ('Premium (>$40)'))
SELECT e.engagement, b.budget, count(seg.app_id) AS games FROM e CROSS JOIN b
LEFT JOIN seg ON seg.engagement = e.engagement AND seg.budget = b.budget GROUP BY 1, 2
"""

ENGAGEMENT_BY_SOCIAL_SQL = SEGMENT_SQL + """
, e(engagement) AS (VALUES ('Casual'), ('Regular'), ('Hardcore'))
, s(social) AS (VALUES ('Multiplayer'), ('Co-op'), ('Solo'))
SELECT e.engagement, s.social, count(seg.app_id) AS games FROM e CROSS JOIN s
LEFT JOIN seg ON seg.engagement = e.engagement AND seg.social = s.social GROUP BY 1, 2
"""
