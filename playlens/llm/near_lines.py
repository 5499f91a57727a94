"""Lines that repeat across a corpus, exactly or with one changed, added or missing character.

Two lines are within one edit if and only if

* leaving out the same character of both gives the same text (one character differs), or
* leaving out some character of the longer one gives the shorter one.

Each line therefore stands for its deletion neighbourhood: itself and all its variants with one character less, as hashed
keys; equal keys meet in a join.  A line of n characters has n variants, too many for every line of a
corpus, so lines are sifted first: within one edit, either the first or the second half stays
as it is.  Only lines that share a half with another line of fitting length get variants.

Of lines that are equal or near, the earliest by document id and line number stays; every later one
is reported with the earliest line it repeats.

Cases: blank lines are no lines; lines under ``MIN_BYTES`` bytes repeat only if equal, as one edit can
turn a short word into another one; null and empty texts have no lines; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.text_arrays import character_starts, inner_hashes, mix, one_character_less, span_hashes, text_blocks
from playlens.session import materialize

MIN_BYTES = 20
# Lines whose places may be sent to every task, some 10 MB.
BROADCAST_LINES = 200_000


def line_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number (from 0), start and end of all lines that aren't blank."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, "right") - 1
    after = np.searchsorted(breaks, starts)
    ends = np.minimum(np.append(breaks, len(data))[after], offsets[text + 1])
    number = after - np.searchsorted(breaks, offsets[text])
    ends = ends - ((ends > starts) & (data[np.maximum(ends - 1, 0)] == 13))
    run = np.concatenate([[0], np.cumsum(data > 32, dtype=np.int64)])
    solid = run[ends] > run[starts]
    return text[solid], number[solid], starts[solid], ends[solid]


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each line, and four keys: its halves as the shorter line of a pair, and as the longer one."""
    begins = character_starts(data)
    place = np.append(np.flatnonzero(begins), len(data))  # of each character
    run = np.concatenate([[0], np.cumsum(begins, dtype=np.int64)])
    first, last = run[starts], run[ends]
    parts = [(starts, ends)]
    for less in (0, 1):
        size = np.maximum(last - first - less, 0)
        parts += [(starts, place[first + size // 2]), (place[last - (size - size // 2)], ends)]
    digest, *halves = inner_hashes(data, starts, ends, parts)
    size = (last - first).astype(np.uint64)
    salts = [size * np.uint64(2), size * np.uint64(2) + np.uint64(1), (size - np.uint64(1)) * np.uint64(2), (size - np.uint64(1)) * np.uint64(2) + np.uint64(1)]
    return digest, np.stack([mix(half + mix(salt)) for half, salt in zip(halves, salts)], axis=1)


def neighbourhood(line: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line's deletion neighbourhood and their sides.

    Side 0 is the line itself, to meet a longer line's side 1, its variants; side 2 are the variants
    with the place of the missing character, to meet their like.
    """
    whole, less = one_character_less(line)
    placed = mix(less + mix(np.arange(1, len(less) + 1, dtype=np.uint64)))
    variants = np.unique(less)
    return np.concatenate([[whole], variants, placed]), np.repeat([0, 1, 2], [1, len(variants), len(placed)])


def find_repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each later copy of a line: document, line number, the line it repeats, and whether it is equal."""
    kind = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(1)):
                text, number, starts, ends = line_places(data, offsets)
                digest, halves = line_keys(data, starts, ends)
                long = ends - starts >= min_bytes
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(4 * long)]), pa.int32()), pa.array(halves[long].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + text)), pa.array(number.astype(np.int32)), pa.array(digest.view(np.int64)), lists], names=["id", "line", "digest", "halves"])

    lines = docs.select(id_col, text_col).mapInArrow(read, f"id {kind}, line int, digest long, halves array<long>")
    distinct = materialize(lines.groupBy("digest").agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("halves").alias("halves")), "lines")

    halves = distinct.select("digest", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1").select("half")
    sifted = halves.join(shared, "half").select("digest").distinct()
    wanted = distinct.join(sifted, "digest").groupBy(F.col("first.id").alias("_id")).agg(F.collect_list(F.struct("digest", F.col("first.line").alias("line"))).alias("_wanted"))
    wanted = materialize(wanted, "line_texts")
    if (wanted.agg(F.sum(F.size("_wanted"))).first()[0] or 0) <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)

    def as_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that share an id have lines of equal number: keep the text that its digest belongs to."""
        for batch in batches:
            hashes = [span_hashes(data, offsets[:-1], offsets[1:]) for _, _, data, offsets in text_blocks(batch.column(2))]
            if hashes:
                yield batch.filter(pa.array(np.concatenate(hashes).view(np.int64) == batch.column(1).to_numpy()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(wanted, F.col("id").eqNullSafe(F.col("_id"))).select("_id", F.split("text", "\n").alias("lines"), F.explode("_wanted").alias("w"))
    texts = texts.select(F.struct(F.col("_id").alias("id"), F.col("w.line").alias("line")).alias("place"), F.col("w.digest").alias("digest"), F.get("lines", F.col("w.line")).alias("text"))
    texts = texts.withColumn("text", F.when(F.endswith("text", F.lit("\r")), F.col("text").substr(F.lit(1), F.length("text") - 1)).otherwise(F.col("text")))
    texts = materialize(texts.where("text is not null").mapInArrow(as_known, texts.schema).dropDuplicates(["digest"]), "line_texts")

    def vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, sides = neighbourhood(batch.column(2)[row].as_py().encode())
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sides.astype(np.int32)), batch.column(0).take(pa.array(np.full(len(keys), row))), batch.column(1).take(pa.array(np.full(len(keys), row)))], names=["key", "side", "place", "digest"])

    variants = texts.mapInArrow(vary, f"key long, side int, place struct<id: {kind}, line: int>, digest long")
    earliest = variants.groupBy("key").agg(*[F.min(F.when(F.col("side") == k, F.col("place"))).alias(f"side_{k}") for k in range(3)], F.count(F.lit(1)).alias("n")).where("n > 1")
    met = F.when(F.col("side") == 0, F.col("side_1")).when(F.col("side") == 1, F.col("side_0")).otherwise(F.col("side_2"))
    # A line has hundreds of variants, which Spark's estimate of their size leaves out: without the hint it may broadcast them all.
    near = variants.join(earliest.hint("merge"), "key").withColumn("origin", met).where(F.col("origin") < F.col("place")).groupBy("digest").agg(F.min("origin").alias("origin"))
    near = near.join(texts.select("digest", "text"), "digest").join(texts.select(F.col("place").alias("origin"), F.col("text").alias("other")), "origin")
    near = near.where(F.levenshtein("text", "other") <= 1).select("digest", "origin")

    repeated = distinct.join(near, "digest", "left").where("copies > 1 or origin is not null")
    repeated = repeated.select("digest", F.coalesce("origin", "first").alias("kept"), F.col("origin").isNull().alias("equal"))
    later = lines.drop("halves").join(repeated, "digest").where(~F.struct("id", "line").eqNullSafe(F.col("kept")))
    return later.select(F.col("id").alias(id_col), F.col("line").alias("line_no"), F.col("kept.id").alias(f"kept_{id_col}"), F.col("kept.line").alias("kept_line_no"), "equal")


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated`` names, with all their columns."""
    gone = repeated.groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    kept = F.array_join(F.filter(F.split(docs[text_col], "\n"), lambda _, k: ~F.array_contains(gone["_gone"], k)), "\n")
    text = F.when(gone["_gone"].isNull(), docs[text_col]).otherwise(kept)
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["_id"]), "left")
    return joined.select(*[text.alias(c) if c == text_col else docs[f"`{c}`"] for c in docs.columns])


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lines of the whole corpus."""
    return find_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
