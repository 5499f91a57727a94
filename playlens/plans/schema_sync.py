"""Bring a loaded star schema up to date with a later catalogue file.

New games are added, changed ones take the file's values, and all others stay.  Of several file rows of a game
the first counts; where that one has no name, it is set aside and changes nothing.  Existing keys never
change, so the same file can be applied again without effect.

``update_warehouse`` also takes in new store prices and publishes the result with its reporting views as one snapshot.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.plans.warehouse import (
    DEFAULT_LOAD_TIME, StarSchema, StoredSchema, build_dim_members, load_star_schema, log_violations, view_developer_stats, view_games,
    view_genre_stats, view_monthly_sales, write_bridges, write_tables)
from playlens.session import materialize, work_path
from playlens.sources.catalog import catalog_from, load_catalog
from playlens.sources.catalog_csv import import_catalog_csv_job
from playlens.sources.prices import latest_quotes, parse_responses
from playlens.sources.snapshots import current_snapshot, new_snapshot, publish
from playlens.sources.tables import read_table

# Time stamped on changed rows when the caller gives none.
DEFAULT_SYNC_TIME = datetime.datetime(2025, 2, 1, 0, 0, 0)
_OWN_COLUMNS = ("fact_key", "created_at", "updated_at")


def sync_fact(fact: DataFrame, incoming: DataFrame) -> DataFrame:
    """The fact after the update, with ``change`` for each game: inserted, updated or unchanged.

    ``incoming`` holds the file's fact rows, one for each game, stamped with the time of the update.
    """
    values = [c for c in fact.columns if c not in _OWN_COLUMNS and c != "app_id"]

    def packed(df, name):
        return df.select("app_id", F.struct(*_OWN_COLUMNS).alias(f"{name}_own"), F.struct(*values).alias(name))

    both = packed(fact, "old").join(packed(incoming, "new"), "app_id", "full_outer")
    # Structs compare field by field, two nulls being equal.
    change = F.when(F.col("old").isNull(), "inserted").when(
        F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")), "updated").otherwise("unchanged")
    both = both.withColumn("change", change)
    kept = F.col("change") == "unchanged"
    made = {
        "fact_key": F.coalesce("old_own.fact_key", "new_own.fact_key"),
        "created_at": F.coalesce("old_own.created_at", "new_own.created_at"),
        "updated_at": F.when(kept, F.col("old_own.updated_at")).otherwise(F.col("new_own.updated_at")),
        "app_id": F.col("app_id"),
    }
    made |= {c: F.when(kept, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")) for c in values}
    return both.select(*[made[c].alias(c) for c in fact.columns], "change")


def _with_new(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``old`` and those of ``new`` whose keys it lacks."""
    return old.unionByName(new.join(old.select(*keys), keys, "left_anti"))


def synced_tables(loaded: StarSchema, later: StarSchema, path: str) -> dict[str, DataFrame]:
    """Write the links of the updated schema under ``path``, and return its other tables."""
    bridges = loaded.bridges.join(later.fact.select("app_id"), "app_id", "left_anti").unionByName(later.bridges)
    bridges = write_bridges(bridges, path)
    dates = later.dim_date.join(later.fact.select("date_key"), "date_key", "left_semi")
    return {
        "fact": sync_fact(loaded.fact, later.fact),
        "quarantine": later.quarantine,
        "dim_date": _with_new(loaded.dim_date, dates, ["date_key"]),
        "dim_platform": _with_new(loaded.dim_platform, later.dim_platform, ["platform_key"]),
        "dim_members": build_dim_members(bridges, loaded.dim_members),
    }


def sync_star_schema(loaded: StarSchema, later: StarSchema, path: str) -> DataFrame:
    """Write the updated tables under ``path`` and return the written fact."""
    write_tables(synced_tables(loaded, later, path), path)
    return loaded.fact.sparkSession.read.parquet(f"{path}/fact")


def with_quotes(synced: DataFrame, loaded: DataFrame, quotes: DataFrame, sync_time) -> DataFrame:
    """The updated fact with each game's newest store price; ``change`` compares the end result with the loaded fact.

    ``quotes`` has ``app_id, price, currency``; prices stay in their currency, and quotes of unknown games add no row.
    """
    values = [c for c in loaded.columns if c not in _OWN_COLUMNS and c != "app_id"]
    before = loaded.select("app_id", F.struct(*values).alias("_old"), F.col("updated_at").alias("_last"))
    offers = quotes.select("app_id", F.round("price", 2).cast("decimal(10,2)").alias("_quote"), "currency")
    priced = synced.join(offers, "app_id", "left").join(before, "app_id", "left").withColumn("price", F.coalesce("_quote", "price"))
    change = F.when(F.col("_old").isNull(), "inserted").when(~F.col("_old").eqNullSafe(F.struct(*values)), "updated").otherwise("unchanged")
    priced = priced.withColumn("change", change)
    updated = F.when(F.col("change") == "unchanged", F.col("_last")).otherwise(F.to_timestamp(F.lit(str(sync_time))))
    return priced.withColumn("updated_at", updated).select(*loaded.columns, "currency", "change")


def update_warehouse(spark: SparkSession, store: str, later: StarSchema, quotes: DataFrame, sync_time=DEFAULT_SYNC_TIME) -> DataFrame:
    """Update the schema published in ``store`` by a later file and new prices, and publish it with its views.

    Tables, checks and views come first; readers get the new snapshot only once all of it is written.
    """
    loaded = StoredSchema(spark, current_snapshot(spark, store))
    loaded.fact = loaded.fact.drop("currency", "change")
    path = new_snapshot(store)
    tables = synced_tables(loaded, later, path)
    tables["fact"] = with_quotes(tables["fact"].drop("change"), loaded.fact, quotes, sync_time)
    write_tables(tables, path)
    written = StoredSchema(spark, path)
    log_violations(written)
    for view in (view_games, view_developer_stats, view_genre_stats, view_monthly_sales):
        view(written).write.parquet(f"{path}/{view.__name__}")
    publish(spark, store, path)
    return written.fact


def later_schema(spark: SparkSession, root: str, sync_time=DEFAULT_SYNC_TIME) -> StarSchema:
    """The schema of the later catalogue file, whose good records are written once."""
    rows = import_catalog_csv_job(spark, root).withColumnRenamed("record_no", "line_no")
    return StarSchema(materialize(catalog_from(rows, whole=True), "later_catalog"), sync_time)


def sync_star_schema_job(spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME,
                         sync_time=DEFAULT_SYNC_TIME) -> DataFrame:
    loaded = StarSchema(materialize(load_catalog(spark, root, whole=True), "loaded_catalog"), load_time)
    return sync_star_schema(loaded, later_schema(spark, root, sync_time), work_path(spark, "sync_star_schema"))


def update_warehouse_job(spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME,
                         sync_time=DEFAULT_SYNC_TIME) -> DataFrame:
    """Load the catalogue into a new warehouse, then update it by the later file and the landed store prices."""
    store = work_path(spark, "warehouse")
    load_star_schema(spark, root, load_time, store)
    quotes = latest_quotes(parse_responses(read_table(spark, root, "price_responses"), dedupe=False))
    return update_warehouse(spark, store, later_schema(spark, root, sync_time), quotes, sync_time)
