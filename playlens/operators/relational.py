"""General relational building blocks: explode, counts, top-k, extremes, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_members(df: DataFrame, col: str, out: str, keep=()) -> DataFrame:
    """One row per list member (empty lists vanish, null members dropped, repeats kept)."""
    return df.select(*keep, F.explode(F.col(col)).alias(out)).where(F.col(out).isNotNull())


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps n rows, then merges)."""
    return df.orderBy(*order).limit(n)


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add 1-based ranks to an already-limited result (few rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_ranked(df: DataFrame, n: int, order: list[Column], name: str = "rank") -> DataFrame:
    """Top ``n`` rows in ``order`` with a 1-based rank column.

    The limit runs first (per-task top-k, then a merge of at most
    ``n * tasks`` rows), so the ranking window only ever sees ``n`` rows.
    """
    return with_rank(top_n(df, n, order), order, name)


def top_n_per_group(df: DataFrame, group: list[str], n: int, order: list[Column], name: str = "rank") -> DataFrame:
    """Top ``n`` rows per group, ranked 1..n.

    Spark plans ``row_number() <= n`` as a window group limit, which trims each
    group to ``n`` rows before the shuffle as well as after it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


def member_counts(df: DataFrame, col: str, out: str, count_name: str = "games") -> DataFrame:
    """Occurrences of each list member (repeats within a list count again)."""
    return explode_members(df, col, out).groupBy(out).agg(F.count(F.lit(1)).alias(count_name))


def keep_top_values(df: DataFrame, col: str, top: DataFrame) -> DataFrame:
    """Semi join: rows whose ``col`` is in ``top`` (a bounded top-n table)."""
    return df.join(F.broadcast(top.select(col)), col, "left_semi")


def rows_at_extreme(df: DataFrame, col: str) -> DataFrame:
    """Rows tied at the minimum (``extreme='min'``) and maximum of ``col``.

    The one-row min/max is broadcast and joined back, so every tied row is kept.
    """
    bounds = df.agg(F.min(col).alias("_min"), F.max(col).alias("_max"))
    joined = df.where(F.col(col).isNotNull()).crossJoin(F.broadcast(bounds))  # one-row bounds
    at_min = joined.where(F.col(col) == F.col("_min")).withColumn("extreme", F.lit("min"))
    at_max = joined.where(F.col(col) == F.col("_max")).withColumn("extreme", F.lit("max"))
    return at_min.unionByName(at_max).drop("_min", "_max")


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, chosen by a seeded hash of the key.

    The hash depends only on the key and the seed, so the sample does not
    depend on partitioning; the per-task top-k keeps the cost at ``n`` rows
    per task.
    """
    weight = F.xxhash64(F.col(key), F.lit(seed))
    return df.orderBy(weight, F.col(key)).limit(n)


def crosstab_counts(df: DataFrame, row: str, col: str, row_labels, col_labels, count_name: str = "games") -> DataFrame:
    """Zero-filled long contingency table over the given label lists.

    Counts are aggregated first; the label grid is a small literal table
    (rows x columns labels) left-joined to the counts.
    """
    spark = df.sparkSession
    grid = spark.createDataFrame([(r, c) for r in row_labels for c in col_labels], [row, col])
    counts = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(row, col).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    return grid.join(counts, [row, col], "left").select(
        row, col, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def value_counts(df: DataFrame, col: str, count_name: str = "games") -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
