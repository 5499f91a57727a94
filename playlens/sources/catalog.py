"""The analysis catalogue: one typed row per game.

``game_profiles`` is the enriched catalogue file.  An ``app_id`` may appear on
several lines; the line with the smallest ``line_no`` counts.  List texts are
decoded to arrays, with lower-cased, stripped twins used by the facet filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.lists import lower_members, parse_list_literal
from playlens.session import work_path
from playlens.sources.tables import read_table

LIST_COLUMNS = ("genres", "categories", "tags")
PLATFORM_COLUMNS = ("windows", "mac", "linux")

CATALOG_COLUMNS = (
    "app_id", "line_no", "name", "release_date", "release_year", "estimated_owners", "estimated_revenue",
    "price", "peak_ccu", "user_score", "metacritic", "positive", "negative", "avg_playtime",
    "median_playtime", "achievements", "recommendations", "developers", "publishers", "genres",
    "categories", "tags", "genres_lower", "categories_lower", "tags_lower", "windows", "mac", "linux",
    "website",
)


def first_line_per_key(df: DataFrame, key: str, order: str, whole: bool = False) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``.

    ``min_by`` is an aggregate, so each map task keeps one row per key before
    the shuffle (a hot key costs one row per task, not all its lines), unlike
    a ranking window over all rows.  Each column has an aggregate of its own:
    those that a job doesn't use are neither read nor shuffled.  ``whole`` is
    faster for a job that uses all of them: one aggregate carries the row.
    """
    others = [c for c in df.columns if c not in (key, order)]
    if whole:
        row = F.min_by(F.struct(*others), order).alias("_row")
        return df.groupBy(key).agg(F.min(order).alias(order), row).select(key, order, "_row.*")
    first = [F.min_by(c, order).alias(c) for c in others]
    return df.groupBy(key).agg(F.min(order).alias(order), *first)


def decode_catalog(df: DataFrame) -> DataFrame:
    """Decode list texts and platform flags of deduplicated catalogue rows."""
    cols = {c: parse_list_literal(c) for c in LIST_COLUMNS}
    cols.update({c: F.when(F.col(c) == 1, True).when(F.col(c) == 0, False) for c in PLATFORM_COLUMNS})
    decoded = df.withColumns(cols)
    decoded = decoded.withColumns({f"{c}_lower": lower_members(c) for c in LIST_COLUMNS})
    return decoded.select(*CATALOG_COLUMNS)


def catalog_from(raw: DataFrame, whole: bool = False) -> DataFrame:
    return decode_catalog(first_line_per_key(raw, "app_id", "line_no", whole))


def load_catalog(spark: SparkSession, root: str, whole: bool = False) -> DataFrame:
    """The typed catalogue of ``root/game_profiles.parquet`` (lazy); ``whole`` if all its columns are used."""
    return catalog_from(read_table(spark, root, "game_profiles"), whole)


def write_catalog(catalog: DataFrame, path: str) -> None:
    catalog.write.mode("errorifexists").parquet(path)


def load_game_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalogue, write it as a Parquet table, and return the written table."""
    path = work_path(spark, "catalog")
    write_catalog(load_catalog(spark, root), path)
    return spark.read.parquet(path)
