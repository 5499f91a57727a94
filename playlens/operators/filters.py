"""Row filters over the catalogue: software scope, early access, facet choices."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens import defaults
from playlens.functions.lists import any_member_contains, any_member_in

log = logging.getLogger(__name__)


def is_software(genres: str = "genres", software=defaults.SOFTWARE_GENRES) -> Column:
    """Some genre, lower-cased but not stripped, equals a software genre."""
    return any_member_in(genres, software, lower=True)


def is_early_access(categories: str = "categories", markers=defaults.EARLY_ACCESS_MARKERS) -> Column:
    """Some lower-cased category contains an early-access marker."""
    return any_member_contains(categories, markers)


def exclude_software(df: DataFrame, genres: str = "genres") -> DataFrame:
    """Keep games only; null and empty genre lists are kept."""
    return df.where(~is_software(genres))


def software_dropped(df: DataFrame, genres: str = "genres") -> DataFrame:
    """One row: how many rows ``exclude_software`` drops."""
    return df.agg(F.count_if(is_software(genres)).alias("dropped"))


def scope_games(catalog: DataFrame) -> DataFrame:
    """Scoped games with the early-access flag: the base of every dashboard report."""
    return exclude_software(catalog).withColumn("early_access", is_early_access("categories"))


def scope_games_reported(catalog: DataFrame) -> DataFrame:
    """``scope_games`` projected to its report columns, logging the dropped count."""
    dropped = software_dropped(catalog).first()["dropped"]
    log.info("scope: dropped %s software rows", dropped)
    return scope_games(catalog).select("app_id", "name", "genres", "early_access")


def matches_any(lower_col: str, values) -> Column:
    """The lower-cased list shares a member with ``values`` (compared as given)."""
    return F.coalesce(F.arrays_overlap(F.col(lower_col), F.array(*[F.lit(v) for v in values])), F.lit(False))


def filter_facets(df: DataFrame, genres=(), categories=(), tags=()) -> DataFrame:
    """OR within a facet, AND across facets; an empty choice imposes nothing."""
    cond = F.lit(True)
    for col, values in (("genres_lower", genres), ("categories_lower", categories), ("tags_lower", tags)):
        if values:
            cond = cond & matches_any(col, values)
    return df.where(cond)


def filter_missing(df: DataFrame, cols) -> DataFrame:
    """Rows where every one of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if inclusive else (c < hi))
    return df.where(cond)


def lookup(df: DataFrame, col: str, value, first_by: str | None = None) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; with ``first_by``, only the first by that order."""
    hits = df.where(F.col(col) == F.lit(value))
    return hits.orderBy(F.col(first_by)).limit(1) if first_by else hits
