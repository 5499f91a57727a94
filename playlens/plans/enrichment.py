"""Fill gaps of the store export from the enriched catalogue, and list what still needs research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.plans.base import CATALOG_SQL
from playlens.plans.profile import CLEAN_STORE_EXPORT_SQL
from playlens.session import work_path
from playlens.sources.catalog import LIST_COLUMNS, load_catalog
from playlens.sources.store_export import clean_export
from playlens.sources.tables import read_table

FILLED_COLUMNS = ("developers", "publishers", *LIST_COLUMNS)


def fill_from_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each export line with its missing studio and list texts taken from the catalogue's game of the same id.

    A null or empty text is missing.  ``filled`` and ``missing`` count the fields filled and those still missing.
    """
    known = catalog.select(F.col("app_id").alias("_id"), *[
        (F.array_join(c, ",") if c in LIST_COLUMNS else F.col(c)).alias(f"_{c}") for c in FILLED_COLUMNS])
    joined = lines.select("app_id", "name", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in FILLED_COLUMNS]).join(
        known, F.col("app_id") == F.col("_id"), "left")
    found = {c: F.coalesce(F.col(c), F.nullif(F.col(f"_{c}"), F.lit(""))) for c in FILLED_COLUMNS}
    filled = sum((F.col(c).isNull() & found[c].isNotNull()).cast("int") for c in FILLED_COLUMNS)
    missing = sum(found[c].isNull().cast("int") for c in FILLED_COLUMNS)
    return joined.select("app_id", "name", *[found[c].alias(c) for c in FILLED_COLUMNS],
                         filled.cast("int").alias("filled"), missing.cast("int").alias("missing"))


def enrich_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrich the published export lines, write them, and write those with gaps left as a second table."""
    published = clean_export(read_table(spark, root, "store_export")).where("published = 1")
    path = work_path(spark, "enrich_export")
    fill_from_catalog(published, load_catalog(spark, root)).write.parquet(f"{path}/enriched")
    enriched = spark.read.parquet(f"{path}/enriched")
    enriched.where("missing > 0").write.parquet(f"{path}/to_research")
    return enriched


ENRICH_EXPORT_SQL = CATALOG_SQL + f""", lines AS (
  SELECT * FROM ({CLEAN_STORE_EXPORT_SQL}) WHERE published = 1
), found AS (
  SELECT l.app_id, l.name,
         {", ".join(f"nullif(l.{c}, '') AS own_{c}" for c in FILLED_COLUMNS)},
         nullif(c.developers, '') AS new_developers, nullif(c.publishers, '') AS new_publishers,
         {", ".join(f"nullif(array_to_string(c.{c}, ','), '') AS new_{c}" for c in LIST_COLUMNS)}
  FROM lines l LEFT JOIN catalog c ON l.app_id = c.app_id
)
SELECT app_id, name, {", ".join(f"coalesce(own_{c}, new_{c}) AS {c}" for c in FILLED_COLUMNS)},
       ({" + ".join(f"(own_{c} IS NULL AND new_{c} IS NOT NULL)::INT" for c in FILLED_COLUMNS)})::INT AS filled,
       ({" + ".join(f"(own_{c} IS NULL AND new_{c} IS NULL)::INT" for c in FILLED_COLUMNS)})::INT AS missing
FROM found
"""
