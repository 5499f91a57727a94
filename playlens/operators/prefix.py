"""Running totals and global ranks without a single-task window.

An unpartitioned window (``Window.orderBy(...)`` with no ``partitionBy``)
moves every row into one task.  Here Spark's range partitioning cuts the rows
into buckets along the full order, so that equal leading keys are spread too.
The bucketed rows are written once; each bucket is ordered by a window of its
own, and the bucket totals, one row per bucket, give each bucket's offset
through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import materialize


def range_buckets(df: DataFrame, order: list[Column], buckets: int | None = None) -> DataFrame:
    """``df`` with its bucket number as ``_bucket``, rising along ``order``.

    The bounds are sampled, so they may differ each time that Spark plans the
    rows: the table is written to fix them for everything that reads it.
    """
    count = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return materialize(df.repartitionByRange(count, *order).withColumn("_bucket", F.spark_partition_id()), "ordered_rows")


def running_total(
    df: DataFrame,
    order: list[Column],
    value: str | None,
    out: str = "running",
    rank_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` (and optionally a 1-based rank) in ``order``.

    ``order`` must be a total order.  With ``value=None`` only the rank is added.
    """
    staged = range_buckets(df, order, buckets)
    local_w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {}
    if value is not None:
        cols["_local_sum"] = F.sum(F.col(value)).over(local_w)
    if rank_col is not None:
        cols["_local_rank"] = F.count(F.lit(1)).over(local_w)

    aggs = [F.count(F.lit(1)).alias("_bucket_rows")]
    if value is not None:
        aggs.append(F.sum(F.col(value)).alias("_bucket_sum"))
    totals = staged.groupBy("_bucket").agg(*aggs)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: this window is bounded by the bucket count.
    offs = {"_rows_before": F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))}
    if value is not None:
        offs["_sum_before"] = F.sum("_bucket_sum").over(before)
    offsets = totals.withColumns(offs).drop("_bucket_sum", "_bucket_rows")

    result = staged.withColumns(cols).join(F.broadcast(offsets), "_bucket")
    new = {}
    if value is not None:
        new[out] = F.col("_local_sum") + F.coalesce(F.col("_sum_before"), F.lit(0).cast(staged.schema[value].dataType))
    if rank_col is not None:
        new[rank_col] = (F.col("_local_rank") + F.col("_rows_before")).cast("long")
    return result.withColumns(new).drop(
        "_bucket", "_local_sum", "_local_rank", "_rows_before", "_sum_before"
    )
