"""Findings and cluster reports on a few hand-made games, with answers worked out by hand."""

import pytest

from playlens.plans import findings


def _found(parts):
    return {r["rule"]: (r["verdict"], r["value"] and round(r["value"], 6)) for part in parts for r in part.collect()}


def test_trend_findings(spark):
    rows = [
        (2010, 10.0, 100, 80, ["Action"]), (2010, 10.0, 100, 80, ["Action", "RPG"]),
        (2019, 10.0, 100, 75, ["Action"]), (2020, 10.0, 150, 75, ["Action"]),
        (2024, 0.0, 100, 70, ["Indie", "RPG"]), (2024, 0.0, 100, 70, ["Indie", "RPG"]),
        (2024, 12.0, 100, 70, ["Indie", "RPG"]), (2024, 12.0, 100, 70, ["Action"]),
    ]
    games = spark.createDataFrame(
        [(*r, False, 50, 5, 1.0) for r in rows],
        "release_year int, price double, peak_ccu long, metacritic int, genres array<string>, early_access boolean, "
        "user_score int, recommendations long, estimated_revenue double")
    assert _found(findings.trend_findings(games)) == {
        "free_share_shift": ("free-to-play share rising", 50),
        "quality_trend": ("more games, lower scores", -10),
        "price_trend": ("prices stable", -40),
        "indie_share_shift": ("indie share rising", 75),
        "dominant_genre_shift": ("dominant genre changed", None),
        "fastest_genre_growth": ("fastest genre more than doubled", 200),
        "audience_boom_2020": ("audience per game jumped in 2020", 50),
    }


def test_segment_findings(spark):
    rows = [(100, 0.0, 90, ["Single-player"]), (200, 10.0, 80, ["Single-player"]), (50, 10.0, 74, ["Single-player"]),
            (2000, 20.0, 80, ["Multi-player"])]
    games = spark.createDataFrame(rows, "median_playtime long, price double, metacritic int, categories array<string>")
    assert _found(findings.segment_findings(games)) == {  # a quarter of free games is no finding
        "engagement_mix": ("casual games dominate", 3), "social_mix": ("solo games dominate", 3),
        "budget_quality": ("budget games score well", 77),
        "hardcore_quality": ("hardcore games are mostly high quality", 100),
    }


def test_cohort_findings(spark):
    rows = [("Published", 20.0, 100, 50, 10, ["A"]), ("Published", 30.0, 300, 50, 30, ["A"]),
            ("Early Access", 10.0, 50, 50, 20, ["B"])]
    games = spark.createDataFrame(
        rows, "status string, price double, peak_ccu long, user_score int, recommendations long, genres array<string>")
    assert _found(findings.cohort_findings(games)) == {
        "beta_audience": ("betas draw smaller audiences", -75), "beta_price": ("betas are cheaper", -60),
        "beta_recommendations": ("betas are recommended more per player", 300),
        "beta_over_index": ("betas over-index on a genre", 100),
    }


def test_studio_findings(spark):
    rows = [("zz", 60.0, 60_000, 90, 30_000, 0, 1000.0, 10), ("zz", 10.0, 10, 60, 1, 1, 50.0, 10)]
    games = spark.createDataFrame(
        rows, "publishers string, price double, peak_ccu long, metacritic int, positive long, negative long, "
              "estimated_revenue double, median_playtime long")
    assert _found(findings.studio_findings(games)) == {
        "revenue_share": ("AAA studios take most revenue", 95.238095),
        "revenue_per_game": ("AAA earns over ten times more per game", 20),
        "tier_quality": ("AAA games score higher", 30),
    }


@pytest.fixture(scope="module")
def clustered(spark):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, -1), (4, 1)], "app_id long, cluster int")
    games = spark.createDataFrame(
        [(1, "a", 0.0, 10, 80, None, ["X", "Y"], ["t"]), (2, "b", 5.0, 30, None, 60, ["Y"], []),
         (3, "c", 7.0, 99, 50, 50, ["Z"], ["t"]), (4, "d", 1.0, 5, 70, 40, [], ["u"])],
        "app_id long, name string, price double, peak_ccu long, metacritic int, user_score int, "
        "genres array<string>, tags array<string>")
    return labels, games
