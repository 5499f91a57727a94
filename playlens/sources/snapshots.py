"""Snapshots of several tables that become visible together.

A writer puts all tables into a new folder and then publishes that folder: one row, in one file, appended to the list of
published snapshots.  A reader asks for the newest snapshot once and reads every table from it, so it sees the old
tables or the new ones, never a mix.  A run that fails before it publishes leaves nothing that readers would find.

Old snapshots stay, as readers may still be at work on them; ``superseded`` names those that can be cleared away.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "version long, snapshot string"


def new_snapshot(store: str) -> str:
    """A folder for the tables of the next snapshot."""
    return f"{store}/snapshots/{uuid.uuid4().hex}"


def _published(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(_PUBLISHED).parquet(f"{store}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _PUBLISHED)


def _newest(spark: SparkSession, store: str) -> tuple[int, str | None]:
    row = _published(spark, store).agg(F.max(F.struct("version", "snapshot")).alias("newest")).first()["newest"]
    return (row["version"], row["snapshot"]) if row else (0, None)


def publish(spark: SparkSession, store: str, snapshot: str) -> None:
    """Make a written snapshot the one that readers get."""
    version = _newest(spark, store)[0] + 1
    row = spark.range(1, numPartitions=1).select(F.lit(version).cast("long").alias("version"), F.lit(snapshot).alias("snapshot"))
    row.write.mode("append").parquet(f"{store}/published")


def current_snapshot(spark: SparkSession, store: str) -> str | None:
    """The folder of the newest published snapshot, if there is one."""
    return _newest(spark, store)[1]


def superseded(spark: SparkSession, store: str) -> list[str]:
    """Published snapshots older than the newest, oldest first."""
    return [r["snapshot"] for r in _published(spark, store).orderBy("version", "snapshot").collect()][:-1]  # one row an update
