"""Rule-based labels: bins, game modes, social preference, segments, tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens import defaults
from playlens.functions.lists import any_member_contains, any_member_in


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def right_closed_bins(c, bins) -> Column:
    """Label of the bin ``(lo, hi]`` holding the value; null outside every bin or for null.

    ``bins`` is a sequence of ``(label, lo, hi)``; ``hi=None`` is open above.
    """
    x = _col(c)
    expr = None
    for label, lo, hi in bins:
        cond = x > F.lit(lo)
        if hi is not None:
            cond = cond & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def left_closed_bins(c, bins) -> Column:
    """Label of the bin ``[lo, hi)``; ``lo=None`` or ``hi=None`` are open."""
    x = _col(c)
    expr = None
    for label, lo, hi in bins:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= F.lit(lo))
        if hi is not None:
            cond = cond & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def game_mode(categories_lower: str = "categories_lower") -> Column:
    """Multiplayer when a normalised category is a multiplayer keyword, else Solo, else Other."""
    multi = any_member_in(categories_lower, defaults.MULTIPLAYER_CATEGORIES, lower=False)
    solo = any_member_in(categories_lower, ("single-player",), lower=False)
    return F.when(multi, defaults.MODE_MULTI).when(solo, defaults.MODE_SOLO).otherwise(defaults.MODE_OTHER)


def social_preference(categories: str = "categories") -> Column:
    """Substring rule on lower-cased categories: Multiplayer, else Co-op, else Solo."""
    multi = any_member_contains(categories, ("multi-player", "multiplayer"))
    coop = any_member_contains(categories, ("co-op",))
    return F.when(multi, "Multiplayer").when(coop, "Co-op").otherwise("Solo")


def segment(df: DataFrame) -> DataFrame:
    """Add engagement, budget, quality and social labels."""
    return df.withColumns({
        "engagement": right_closed_bins("median_playtime", defaults.ENGAGEMENT_BINS),
        "budget": right_closed_bins("price", defaults.BUDGET_BINS),
        "quality": right_closed_bins("metacritic", defaults.QUALITY_BINS),
        "social": social_preference("categories"),
    })


def is_major_publisher(publishers: str = "publishers", names=defaults.MAJOR_PUBLISHERS) -> Column:
    """Lower-cased publisher text contains a major's name (plain substring); null is false."""
    lowered = F.lower(F.col(publishers))
    cond = F.lit(False)
    for n in names:
        cond = cond | lowered.contains(n)
    return F.coalesce(cond, F.lit(False))


def _point(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def classify_tier(df: DataFrame) -> DataFrame:
    """Add ``major``, ``aaa_points``, ``indie_points`` and ``tier``; a null input scores no point."""
    major = is_major_publisher("publishers")
    reviews = F.col("positive") + F.col("negative")
    aaa = (
        _point(F.col("price") >= 50) + _point(F.col("peak_ccu") >= 50000) + _point(major)
        + _point(F.col("metacritic") >= 70) + _point(reviews >= 20000)
    )
    indie = _point((F.col("price") > 0) & (F.col("price") < 20)) + _point(~major) + _point(F.col("peak_ccu") < 5000)
    staged = df.withColumns({"major": major, "aaa_points": aaa.cast("int"), "indie_points": indie.cast("int")})
    tier = (
        F.when(F.col("aaa_points") >= 3, defaults.TIER_AAA)
        .when(F.col("indie_points") >= 2, defaults.TIER_INDIE)
        .otherwise(defaults.TIER_MID)
    )
    return staged.withColumn("tier", tier)
