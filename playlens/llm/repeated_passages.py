"""Passages that repeat across a corpus, by content-defined chunks and their digests.

A gear hash rolls over the text: each step shifts it by one bit and adds a random number of the next
byte, so its high bits depend on the last 32 bytes only.  Where it is the smallest of ``WINDOW`` neighbouring hashes,
the text may be cut; it may also be cut at its start and end.  A chunk reaches from one such place to the first one
at least ``MIN_BYTES`` further on.  Chunks overlap, since each place starts one; a passage is the union of chunks.

Places depend on the bytes around them only, so inserted text shifts no chunk.  Every window has a place,
so copies of a passage of 94 + 3 * ``WINDOW`` bytes always share a chunk, and shorter ones mostly do.  What they share begins
and ends up to about 80 bytes inside the passage.  Copies of a whole text share all of it.

Chunks with equal digests are copies.  The first (by document id, then place) is kept, the others are
reported, joined up where they touch.

Cases: null and empty texts have no passage; a text shorter than a chunk is one chunk, so it repeats only as
a whole; a passage repeated in its own document counts too; rows equal in id and text count once; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.text_arrays import span_hashes, text_blocks

MIN_BYTES = 64
WINDOW = 48  # about one place in 24 bytes
_GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def cut_places(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places within texts where the gear hash of the 32 bytes before them is the smallest of a window."""
    if len(data) < window:
        return np.zeros(0, np.int64)
    rolled = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):  # the hash of twice as many bytes from two neighbouring ones
        wider = rolled.copy()
        wider[shift:] += rolled[:-shift] << np.uint32(shift)
        rolled = wider
    # A window counts if it and the 32 bytes before its first place lie in one text.
    least = _least(rolled, window)
    whole = np.zeros(len(least) + 1, np.int32)
    first, end = offsets[:-1] + 31, offsets[1:] - window + 1
    some = end > first
    whole[first[some]] += 1
    whole[end[some]] -= 1
    # Inverted, so that the largest minimum over all windows of a place is a smallest value, and 0 stands for no window.
    most = np.full(len(data) + window - 1, ~np.uint32(0))
    most[window - 1 : len(data)] = np.where(np.cumsum(whole[:-1]) > 0, ~least, ~np.uint32(0))
    return np.flatnonzero((~_least(most, window) == rolled) & (rolled > 0)) + 1


def chunks(data: np.ndarray, offsets: np.ndarray, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and digest of all chunks of a block of texts."""
    places = np.unique(np.concatenate([offsets, cut_places(data, offsets)]))
    text = np.searchsorted(offsets, places, "right") - 1
    after = offsets[np.minimum(text + 1, len(offsets) - 1)]
    stop = np.searchsorted(places, places + min_bytes)
    end = np.minimum(np.append(places, len(data))[stop], after)
    whole = (end - places >= min_bytes) | ((places == offsets[text]) & (end > places))
    start, end, text, after = places[whole], end[whole], text[whole], after[whole]
    # The last chunk of a text comes a second time if it stops short of the text's end, and then reaches it.
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    rows = np.repeat(np.arange(len(text)), 1 + (last & (end < after)))
    start, end, text, after = start[rows], end[rows], text[rows], after[rows]
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    end[last] = after[last]
    return text, start - offsets[text], end - start, span_hashes(data, start, end)


def find_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each repeated passage: document, start and end in bytes, and the first document that has a part of it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(1)):
                text, start, size, digest = chunks(data, offsets, min_bytes)
                if len(text):
                    yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), batch.column(0).take(pa.array(first + text)), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))], names=["digest", "id", "start", "size"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(cut, f"digest long, id {kind}, start int, size int")
    # Counting first combines within each task, so a passage of a third of all documents sends few rows;
    # the join back to its many copies is one that Spark can split.
    origin = found.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start")).alias("origin")).where("copies > 1").drop("copies")
    copies = found.join(origin, "digest").where(~F.struct("id", "start").eqNullSafe(F.col("origin"))).select("id", "start", (F.col("start") + F.col("size")).alias("end"), F.col("origin.id").alias("first_id"))
    # Join up chunks that touch: a passage begins where no earlier chunk of the document reaches.
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    ordered = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    opens = copies.withColumn("opens", (F.coalesce(F.max("end").over(earlier), F.lit(-1)) < F.col("start")).cast("int"))
    passages = opens.withColumn("passage", F.sum("opens").over(ordered)).groupBy("id", "passage")
    return passages.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias(f"first_{id_col}")).select(F.col("id").alias(id_col), "start", "end", f"first_{id_col}")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the whole corpus."""
    return find_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
