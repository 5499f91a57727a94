"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 8000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sample_labelled(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, by_label: bool = False, id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """About ``rows`` labelled documents, or all if there are fewer, as columns ``text`` and ``label``.

    With ``by_label`` that is the number for each label, so that a rare one is not thinned out.

    ``labels`` has the id column and ``label``.  The choice depends on a hash of the id alone.  Labels are thinned out
    before the join, so their side of it never has more than that many rows.
    """
    labels = labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), "label")
    if by_label:
        counts = labels.groupBy("label").agg((F.lit(float(rows)) / F.greatest(F.lit(rows), F.count(F.lit(1)))).alias("_share"))
        labels = labels.join(counts, "label")
        share = F.col("_share")
    else:
        share = rows / max(rows, labels.count())
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(5), "_id"), 11) / F.lit(float(1 << 53))
    chosen = F.broadcast(labels.where(drawn < share).select("_id", "label"))
    found = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(chosen, "_id")
    return found.orderBy("_id").select("text", "label").toArrow()
