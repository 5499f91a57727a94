"""Inputs shared by the report jobs, and the DuckDB text of the same inputs.

Each report job starts from the scoped catalogue (games only, one row per
``app_id``).  ``CATALOG_SQL`` states the same catalogue in DuckDB SQL over
the raw ``game_profiles`` table; report modules append their own query to it
to get an independent statement of what each report returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens import defaults
from playlens.operators.filters import scope_games
from playlens.sources.catalog import load_catalog


# List literals as DuckDB's pattern engine, which knows no possessive repeats, takes them.
_SQL_MEMBER = r"""(?:'[^']*'|"[^"]*")"""
_SQL_LIST = r"^\s*\[\s*(?:" + _SQL_MEMBER + r"\s*(?:,\s*" + _SQL_MEMBER + r"\s*)*)?\]\s*$"


def scoped(spark: SparkSession, root: str) -> DataFrame:
    """Scoped games of the catalogue under ``root``."""
    return scope_games(load_catalog(spark, root))


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_list(values) -> str:
    return ", ".join(_sql_text(v) for v in values)


def _parse(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(coalesce({col}, ''), {_sql_text(_SQL_LIST)}) "
        f"THEN list_transform(regexp_extract_all({col}, {_sql_text(_SQL_MEMBER)}), "
        f"lambda x: substring(x, 2, length(x) - 2)) ELSE []::VARCHAR[] END"
    )


def _lower(col: str) -> str:
    return f"list_transform({col}, lambda x: regexp_replace(lower(x), '^\\s+|\\s+$', '', 'g'))"


SOFTWARE_SQL = _sql_list(defaults.SOFTWARE_GENRES)

CATALOG_SQL = f"""
WITH first_lines AS (
  SELECT * FROM game_profiles QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no) = 1
), parsed AS (
  SELECT * REPLACE ({_parse('genres')} AS genres, {_parse('categories')} AS categories, {_parse('tags')} AS tags)
  FROM first_lines
), catalog AS (
  SELECT *, {_lower('genres')} AS genres_lower, {_lower('categories')} AS categories_lower,
         {_lower('tags')} AS tags_lower
  FROM parsed
), scoped AS (
  SELECT *, len(list_filter(categories, lambda c: contains(lower(c), 'early access') OR contains(lower(c), 'beta'))) > 0
            AS early_access
  FROM catalog WHERE len(list_filter(genres, lambda g: lower(g) IN ({SOFTWARE_SQL}))) = 0
)"""
