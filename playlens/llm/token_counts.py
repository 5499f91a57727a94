"""Token counts of whole texts, looked up piece by piece instead of encoded text by text.

A byte-level tokenizer never merges over the start of a run of white space, so a text's count is the sum
over its pieces: each word with the white space before it.  Lengths come from two tiers, both on the map side:

1. A compact table of the corpus's most frequent pieces, broadcast to every task.  Each task sums up its own
   texts and keeps its most frequent pieces; the summaries, one row a task, are merged to a single one.
   The table has ``FREQUENT`` pieces at most, whatever the size of the corpus.
2. A cache in each Python worker for the rest, filled by encoding new pieces and emptied when it is full.

No piece of the corpus is shuffled.  The table only saves time: a piece that it lacks is encoded.
Pieces are compared by all their bytes, never by a hash alone.

Cases: a null text counts as empty and has no tokens; each of several equal rows gets a row; an empty table
gives none.  A special token's name inside a text counts as that token, as the tokenizer takes it.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.text_arrays import WHITE_SPACE, mix, packed_bytes, text_blocks, words

FREQUENT = 1 << 16
TOKEN_LIMIT = 512
_SLOT_BITS = 18
_CACHED_PIECES = 1 << 20
_SPACE = np.frombuffer(WHITE_SPACE, np.uint8)
# White space outside ASCII, in UTF-8.
_WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word with the white space before it; white space that ends a text is a piece too."""
    _, ends, _ = words(data, offsets)
    closing = offsets[1:][np.diff(offsets) > 0]
    closing = closing[np.isin(data[closing - 1], _SPACE)]
    stops = np.sort(np.concatenate([ends, closing])) if len(closing) else ends
    return np.concatenate([[0], stops[:-1]]).astype(np.int64) if len(stops) else stops, stops


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys and keep the ``FREQUENT`` highest."""
    _, first, back = np.unique(mix(keys[:, 0] ^ mix(keys[:, 1])), return_index=True, return_inverse=True)
    total = np.bincount(back, counts, len(first)).astype(np.int64)
    if len(first) > FREQUENT:
        top = np.argpartition(total, -FREQUENT)[-FREQUENT:]
        first, total = first[top], total[top]
    return keys[first], total


def _summaries(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Merge summaries as they come and give one row, or none if there was nothing."""
    keys, counts = np.zeros((0, 2), np.uint64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for part in found:
        waiting.append(part)
        if sum(len(n) for _, n in waiting) > 8 * FREQUENT:
            keys, counts = _merge(np.concatenate([keys, *(k for k, _ in waiting)]), np.concatenate([counts, *(n for _, n in waiting)]))
            waiting = []
    if waiting or len(counts):
        keys, counts = _merge(np.concatenate([keys, *(k for k, _ in waiting)]), np.concatenate([counts, *(n for _, n in waiting)]))
        yield pa.RecordBatch.from_pydict({"keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})


def frequent_pieces(texts: DataFrame) -> list[bytes]:
    """The most frequent short pieces of a column of texts, most frequent first.

    A task forgets pieces that are rare in its own texts, so ranks near the end of the list are approximate.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks():
            for batch in batches:
                for _, _, data, offsets in text_blocks(batch.column(0)):
                    keys, short = packed_bytes(data, *pieces(data, offsets))
                    keys = keys[short]
                    _, first, n = np.unique(mix(keys[:, 0] ^ mix(keys[:, 1])), return_index=True, return_counts=True)
                    yield keys[first], n

        return _summaries(blocks())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _summaries((np.frombuffer(r["keys"], np.uint64).reshape(-1, 2), np.frombuffer(r["counts"], np.int64)) for r in rows)

    kind = "keys binary, counts binary"
    groups = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    merged = texts.mapInArrow(count, kind).repartition(groups).mapInArrow(merge, kind).repartition(1).mapInArrow(merge, kind).first()
    if merged is None:
        return []
    keys, counts = np.frombuffer(merged["keys"], np.uint8).reshape(-1, 16), np.frombuffer(merged["counts"], np.int64)
    return [keys[k, : keys[k, 15]].tobytes() for k in np.argsort(-counts, kind="stable")]


class PieceCounter:
    """Counts tokens with one tokenizer and remembers the lengths of pieces."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = self.tokenizer.get_added_tokens_decoder()
        self.part_id, self.part = next(((i, x.content) for i, x in added.items() if x.special), (None, None))
        # Texts with one of these can't be cut at every run of white space, and are encoded whole.
        self.odd = re.compile(b"|".join([_WIDE_SPACE, *(re.escape(x.content.encode()) for x in added.values())]))
        self.known: dict[bytes, int] = {}

    def whole(self, text: bytes) -> int:
        """Tokens of one text, encoded in one go."""
        return len(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)

    def lengths(self, new: list[bytes]) -> list[int]:
        """Tokens of each piece.  They go to the tokenizer as one string, kept apart by a special token."""
        if self.part is None or any(self.odd.search(x) for x in new):
            return [self.whole(x) for x in new]
        out: list[int] = []
        for first in range(0, len(new), 1 << 14):
            joined = b"".join(self.part.encode() + x for x in new[first : first + (1 << 14)]).decode("utf-8", "replace")
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids)
            out += (np.diff(np.append(np.flatnonzero(ids == self.part_id), len(ids))) - 1).tolist()
        return out

    def rare(self, asked: list[bytes]) -> list[int]:
        """Tokens of each piece, from the worker's cache where it has them."""
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        new = [x for x in dict.fromkeys(asked) if x not in self.known]
        self.known.update(zip(new, self.lengths(new)))
        return [self.known[x] for x in asked]


@functools.lru_cache(maxsize=1)
def piece_counter(tokenizer_file: str) -> PieceCounter:
    """One counter for all tasks that a Python worker runs."""
    return PieceCounter(tokenizer_file)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys[:, 0] ^ mix(keys[:, 1])) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def length_table(frequent: list[bytes], counter: PieceCounter) -> tuple[np.ndarray, np.ndarray]:
    """Keys and lengths of frequent pieces, addressed by hash; of several pieces for one slot the most frequent stays."""
    frequent = [x for x in frequent if not counter.odd.search(x)]
    keys, lengths = np.zeros((1 << _SLOT_BITS, 2), np.uint64), np.zeros(1 << _SLOT_BITS, np.uint8)
    if frequent:
        ends = np.cumsum([len(x) for x in frequent])
        own, _ = packed_bytes(np.frombuffer(b"".join(frequent), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        slots, first = np.unique(_slots(own), return_index=True)
        keys[slots], lengths[slots] = own[first], np.array(counter.lengths(frequent), np.uint8)[first]
    return keys, lengths


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``, without added begin or end tokens.

    ``tokenizer_file`` is a byte-level tokenizer's JSON file, at a path that every executor can read.
    """
    table = docs.sparkSession.sparkContext.broadcast(length_table(frequent_pieces(docs.select(text_col)), piece_counter(tokenizer_file)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held_lengths = table.value
        counter = piece_counter(tokenizer_file)
        for batch in batches:
            n_bytes, n_tokens = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, end, data, offsets in text_blocks(batch.column(1)):
                held = data.tobytes()
                starts, stops = pieces(data, offsets)
                keys, short = packed_bytes(data, starts, stops)
                slots = _slots(keys)
                sizes = held_lengths[slots].astype(np.int64)
                missed = np.flatnonzero(~short | (held_keys[slots] != keys).any(axis=1))
                odd = [k for k in range(end - first) if counter.odd.search(held, offsets[k], offsets[k + 1])] if counter.odd.search(held) else []
                if odd:  # their pieces need no length
                    text = np.searchsorted(offsets, stops[missed], "left") - 1
                    missed = missed[~np.isin(text, odd)]
                sizes[missed] = counter.rare([held[a:b] for a, b in zip(starts[missed].tolist(), stops[missed].tolist())])
                before = np.concatenate([[0], np.cumsum(sizes)])
                n_bytes[first:end] = np.diff(offsets)
                n_tokens[first:end] = np.diff(before[np.searchsorted(stops, offsets, "right")])
                for k in odd:
                    n_tokens[first + k] = counter.whole(held[offsets[k] : offsets[k + 1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(n_tokens)], names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it is over the usual limit of a training sequence."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
