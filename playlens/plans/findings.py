"""Automatic findings: fixed threshold rules over the headline reports.

Each rule reads one small report (one row, or a handful of rows pivoted to
one), tries its branches in order and yields ``(rule, verdict, value)``; a
rule whose branches all fail yields no row.  The reports are the ordinary
Spark jobs of the other modules, run over one written copy of the scoped
catalogue, so the findings cost a few grouped passes over the catalogue and
the export plus the density clustering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import defaults
from playlens.plans import clustering, cohorts, facets, ratings, studios, trends
from playlens.operators.classify import segment
from playlens.operators.relational import top_n
from playlens.plans.base import scoped
from playlens.session import materialize

# Thresholds of the rules, in the units of the report columns they read.
PRICE_QUALITY_R = (0.3, 0.1)            # r above: price tracks quality; below: it does not
PLAYER_CRITIC_R = (0.5, 0.3)            # r above: players and critics agree; below: they diverge
MULTI_GENRE_MARGIN = 3.0                # multi-genre mean score above single-genre mean by more
FREE_SHARE_POINTS = 5.0                 # free-to-play share moved by more points
SCORE_CHANGE = 2.0                      # median critic score moved by more points
VOLUME_GROWTH_PCT = 50.0                # release volume growth that makes a score drop a squeeze
STABLE_PRICE_PCT = 35.0                 # mean price change below this is stable
INDIE_SHARE_POINTS = 5.0                # indie share rose by more points
GENRE_GROWTH_PCT = 100.0                # fastest-growing genre grew by more
AUDIENCE_BOOM_PCT = 20.0                # mean peak audience rose by more from 2019 to 2020
FREE_SHARE_PCT = 30.0                   # free-to-play share of segmented games above
BUDGET_SCORE = 70.0                     # mean critic score of rated budget games above
HARDCORE_QUALITY_PCT = 40.0             # share of hardcore games rated high or exceptional above
OVER_INDEX_POINTS = 5.0                 # a genre's beta share above its published share by more
AAA_REVENUE_PCT = 50.0                  # AAA share of revenue above
INDIE_REVENUE_PCT = 30.0                # otherwise indie share of revenue above
REVENUE_PER_GAME_RATIO = 10.0           # AAA revenue per game above this multiple of indie
TIER_SCORE_MARGIN = 5.0                 # AAA mean rated score above indie by more
OUTLIER_PCT = 5.0                       # share of games the density clustering leaves as noise


def rule(report: DataFrame, name: str, branches: list[tuple[Column, str]], value: Column) -> DataFrame:
    """The first branch whose condition holds on each report row, as ``(rule, verdict, value)``."""
    verdict = None
    for cond, text in branches:
        verdict = F.when(cond, F.lit(text)) if verdict is None else verdict.when(cond, F.lit(text))
    out = report.select(F.lit(name).alias("rule"), verdict.alias("verdict"), value.cast("double").alias("value"))
    return out.where(F.col("verdict").isNotNull())


def _at(label_col: str, label, col: str) -> Column:
    return F.max(F.when(F.col(label_col) == label, F.col(col)))


def rating_findings(games: DataFrame) -> list[DataFrame]:
    corr = ratings.price_quality_corr(games)
    hi, lo = PRICE_QUALITY_R
    kpis = ratings.rating_kpis(games)
    agree, diverge = PLAYER_CRITIC_R
    kinds = facets.mono_vs_multi_genre(games).agg(
        _at("kind", "mono", "mean_score").alias("mono"), _at("kind", "multi", "mean_score").alias("multi"))
    gap = F.col("multi") - F.col("mono")
    return [
        rule(corr, "price_quality", [(F.col("r") > hi, "price tracks quality"),
                                     (F.col("r") < lo, "price does not track quality")], F.col("r")),
        rule(kpis, "player_critic_agreement", [(F.col("player_critic_r") > agree, "players and critics agree"),
                                               (F.col("player_critic_r") < diverge, "players and critics diverge")],
             F.col("player_critic_r")),
        rule(kinds, "multi_genre_quality", [(gap > MULTI_GENRE_MARGIN, "multi-genre games score higher")], gap),
    ]


def trend_findings(games: DataFrame) -> list[DataFrame]:
    trend = trends.trend_games(games)
    ys = trends.yearly_stats(trend)
    change = trends.period_change(ys)
    shift = trends.indie_share_shift(trend)
    dominant = trends.dominant_genre_shift(trend)
    fastest = trends.genre_growth(trend).agg(F.max("growth_pct").alias("growth_pct"))
    boom = ys.agg(_at("year", 2019, "mean_ccu").alias("c0"), _at("year", 2020, "mean_ccu").alias("c1"))
    boost = F.when(F.col("c0") > 0, (F.col("c1") - F.col("c0")) * 100.0 / F.col("c0")).otherwise(F.lit(0.0))
    score, growth = F.col("score_change"), F.col("volume_growth_pct")
    return [
        rule(change, "free_share_shift", [(F.col("free_share_change") > FREE_SHARE_POINTS, "free-to-play share rising"),
                                          (F.col("free_share_change") < -FREE_SHARE_POINTS, "free-to-play share falling")],
             F.col("free_share_change")),
        rule(change, "quality_trend", [((score < -SCORE_CHANGE) & (growth > VOLUME_GROWTH_PCT), "more games, lower scores"),
                                       (score > SCORE_CHANGE, "scores improving")], score),
        rule(change, "price_trend", [(F.col("price_change_pct") < STABLE_PRICE_PCT, "prices stable"),
                                     (F.col("price_change_pct").isNotNull(), "prices rising")], F.col("price_change_pct")),
        rule(shift, "indie_share_shift", [(F.col("change") > INDIE_SHARE_POINTS, "indie share rising")], F.col("change")),
        rule(dominant, "dominant_genre_shift", [(F.col("changed"), "dominant genre changed")], F.lit(None)),
        rule(fastest, "fastest_genre_growth", [(F.col("growth_pct") > GENRE_GROWTH_PCT, "fastest genre more than doubled")],
             F.col("growth_pct")),
        rule(boom.where(F.col("c0").isNotNull() & F.col("c1").isNotNull()), "audience_boom_2020",
             [(boost > AUDIENCE_BOOM_PCT, "audience per game jumped in 2020")], boost),
    ]


def segment_findings(games: DataFrame) -> list[DataFrame]:
    seg = segment(games)
    high = F.col("quality").isin("High", "Exceptional")
    counts = seg.agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("engagement") == "Casual").alias("casual"),
        F.count_if(F.col("engagement") == "Hardcore").alias("hardcore"),
        F.count_if(high & (F.col("engagement") == "Hardcore")).alias("hardcore_high"),
        F.count_if(F.col("budget") == "F2P").alias("f2p"),
        F.count_if(F.col("social") == "Solo").alias("solo"),
        F.count_if(F.col("social") == "Multiplayer").alias("multi"),
        F.avg(F.when((F.col("budget") == "Budget (<$15)") & (F.col("metacritic") > 0), F.col("metacritic")))
        .alias("budget_score"),
    )
    casual, hardcore, solo, multi = F.col("casual"), F.col("hardcore"), F.col("solo"), F.col("multi")
    f2p_pct = F.col("f2p") * 100.0 / F.col("games")
    hq_pct = F.col("hardcore_high") * 100.0 / F.col("hardcore")
    return [
        rule(counts, "engagement_mix", [(casual > hardcore * 2, "casual games dominate"),
                                        (hardcore > casual, "hardcore games outnumber casual")],
             F.try_divide(casual, hardcore)),
        rule(counts, "social_mix", [(solo > multi * 2, "solo games dominate"),
                                    (multi > solo, "multiplayer games outnumber solo")], F.try_divide(solo, multi)),
        rule(counts.where(F.col("games") > 0), "free_share", [(f2p_pct > FREE_SHARE_PCT, "free-to-play is a large share")],
             f2p_pct),
        rule(counts, "budget_quality", [(F.col("budget_score") > BUDGET_SCORE, "budget games score well")],
             F.col("budget_score")),
        rule(counts.where(F.col("hardcore") > 0), "hardcore_quality",
             [(hq_pct > HARDCORE_QUALITY_PCT, "hardcore games are mostly high quality")], hq_pct),
    ]


def cohort_findings(rows: DataFrame) -> list[DataFrame]:
    p, b = defaults.STATUS_PUBLISHED, defaults.STATUS_BETA
    kpis = cohorts.cohort_kpis(rows)
    price = cohorts.paid_price_gap(rows)
    rate = cohorts.cohort_engagement(rows).agg(
        _at("status", p, "median_rate").alias("p"), _at("status", b, "median_rate").alias("b"),
        F.max("rate_gap_pct").alias("gap"))
    top = top_n(cohorts.genre_over_index(rows), 1, [F.desc("diff"), F.asc("genre")])
    return [
        rule(kpis, "beta_audience", [(F.col("median_ccu_b") < F.col("median_ccu_p"), "betas draw smaller audiences")],
             F.col("ccu_gap_pct")),
        rule(price, "beta_price", [(F.col("median_paid_b") < F.col("median_paid_p"), "betas are cheaper")],
             F.col("gap_pct")),
        rule(rate, "beta_recommendations", [(F.col("b") > F.col("p"), "betas are recommended more per player")],
             F.col("gap")),
        rule(top, "beta_over_index", [(F.col("diff") > OVER_INDEX_POINTS, "betas over-index on a genre")], F.col("diff")),
    ]


def studio_findings(games: DataFrame) -> list[DataFrame]:
    aaa, indie = defaults.TIER_AAA, defaults.TIER_INDIE
    tiered = studios.classify_tier(games)
    share = studios.tier_share(tiered).agg(
        _at("tier", aaa, "revenue_pct").alias("aaa_pct"), _at("tier", indie, "revenue_pct").alias("indie_pct"),
        _at("tier", aaa, "revenue_per_game").alias("aaa_rpg"), _at("tier", indie, "revenue_per_game").alias("indie_rpg"))
    scores = studios.tier_metrics(tiered).agg(
        _at("tier", aaa, "mean_rated_score").alias("aaa"), _at("tier", indie, "mean_rated_score").alias("indie"))
    ratio = F.try_divide(F.col("aaa_rpg"), F.col("indie_rpg"))
    both = scores.where(F.col("aaa").isNotNull() & F.col("indie").isNotNull())
    return [
        rule(share, "revenue_share", [(F.col("aaa_pct") > AAA_REVENUE_PCT, "AAA studios take most revenue"),
                                      (F.col("indie_pct") > INDIE_REVENUE_PCT, "indie studios hold a large revenue share")],
             F.when(F.col("aaa_pct") > AAA_REVENUE_PCT, F.col("aaa_pct")).otherwise(F.col("indie_pct"))),
        rule(share, "revenue_per_game", [(F.col("aaa_rpg") > F.col("indie_rpg") * REVENUE_PER_GAME_RATIO,
                                          "AAA earns over ten times more per game")], ratio),
        rule(both, "tier_quality", [(F.col("aaa") > F.col("indie") + TIER_SCORE_MARGIN, "AAA games score higher"),
                                    (F.col("indie") > F.col("aaa"), "indie games score higher")],
             F.col("aaa") - F.col("indie")),
    ]


def cluster_findings(labels: DataFrame) -> list[DataFrame]:
    summary = clustering.cluster_summary(labels)
    return [rule(summary, "cluster_outliers", [(F.col("outlier_pct") > OUTLIER_PCT, "many games are outliers")],
                 F.col("outlier_pct"))]


def findings(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Every rule over the catalogue and export under ``root``."""
    games = materialize(scoped(spark, root), "findings_games")
    labels = clustering.cluster_labels(spark, root)[2]
    parts = (rating_findings(games) + trend_findings(games) + segment_findings(games)
             + cohort_findings(cohorts.cohorts(spark, root)) + studio_findings(games) + cluster_findings(labels))
    return findings(parts)
