"""Find benchmark items in a corpus by the q-gram lemma, also with small changes.

An item of L bytes that stands in a text with at most k edits shares at least ``L - q + 1 - k * q`` of its
q-grams with the text, and these lie close to one diagonal (place in the text less place in the
item).  A text is therefore scanned for q-grams of any item; where they are dense enough, they are counted
per item and band of diagonals; and where a band reaches the item's bound, a banded alignment
finds the real edit distance.  The edit budget is a share of the item's length.

Q-grams that stand in very many places of the benchmark, such as the keywords of program code, tell little and match
nearly everywhere.  They are left out where an item has enough others, and its bound is lowered by as many.  Matches are counted
region by region, so that memory stays bounded in texts that match nearly everywhere.

Texts are compared in lower case (A-Z) and with each run of white space as one blank, whatever its length: code stays
the same when it is indented anew, and its blanks don't match everywhere.  Items are held in memory by every
task, in blocks of bounded size: a larger benchmark takes several scans.

Cases: null and empty texts have no match, nor do items that are null or blank; an item shorter than q bytes matches
where its words stand as whole words; equal items are reported each; an empty benchmark matches nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.text_arrays import text_blocks

GRAM = 8  # bytes of a q-gram, so that one fits a 64-bit integer
EDIT_SHARE = 0.08
TABLE_BITS = 21
BLOCK_ITEM_BYTES = 4 << 20
# A q-gram in more places of the benchmark than this is left out where it can be.
COMMON_PLACES = 64
_REGION_HITS = 1 << 21
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\x0b\x0c\r" else b for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Texts as they are compared, and where each of the bytes stood."""
    plain = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8)
    blank = plain == 32
    again = np.zeros(len(plain), bool)
    again[1:] = blank[1:] & blank[:-1]
    again[offsets[:-1][offsets[:-1] < len(plain)]] = False
    place = np.flatnonzero(~again)
    return plain[place].tobytes(), place


def _grams(data: bytes) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    return np.ndarray((max(0, len(data) - GRAM + 1),), "<u8", data, strides=(1,)) if len(data) >= GRAM else np.zeros(0, np.uint64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * _SPREAD) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def band_distance(item: bytes, region: np.ndarray, width: int) -> tuple[int, int]:
    """Least edits that turn ``item`` into a part of ``region`` along its first ``width`` diagonals, and where that part ends."""
    steps = np.arange(width)
    last = np.zeros(width, np.int64)
    for row, byte in enumerate(item):
        here = np.minimum(last + (region[row : row + width] != byte), np.append(last[1:], len(item)) + 1)
        last = np.minimum.accumulate(here - steps) + steps
    best = int(last.argmin())
    return int(last[best]), len(item) + best


class BenchmarkIndex:
    """The q-grams of a block of benchmark items, and what a match of each item needs."""

    def __init__(self, ids: list, texts: list[str], edit_share: float = EDIT_SHARE):
        plain = [_plain(np.frombuffer(x.encode(), np.uint8), np.zeros(2, np.int64))[0] for x in texts]
        kept = [k for k, x in enumerate(plain) if len(x) >= GRAM]
        self.ids, self.items = [ids[k] for k in kept], [plain[k] for k in kept]
        size = np.array([len(x) for x in self.items], np.int64)
        # As many edits as the share allows, but few enough for the lemma to ask for some q-gram.
        self.edits = np.minimum((size * edit_share).astype(np.int64), (size - GRAM) // GRAM)
        self.size = size
        grams = [_grams(x) for x in self.items]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        place = np.concatenate([np.arange(len(x)) for x in grams]) if grams else np.zeros(0, np.int64)
        item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        _, back, places = np.unique(every, return_inverse=True, return_counts=True)
        # An item's rarest q-grams come first; it keeps the common ones only as far as its edits need them.
        by_item = np.lexsort((places[back], item))
        rank = np.arange(len(item)) - np.searchsorted(item[by_item], item[by_item])
        kept = by_item[(places[back][by_item] <= COMMON_PLACES) | (rank < GRAM * (self.edits[item[by_item]] + 4))]
        self.needed = np.bincount(item[kept], minlength=len(grams)) - self.edits * GRAM
        every, item, place = every[kept], item[kept], place[kept]
        order = np.lexsort((place, item, every))
        self.grams, self.item, self.place = every[order], item[order], place[order]
        # Items that are too short for a q-gram follow the others.
        short = [(k, x.strip()) for k, x in enumerate(plain) if len(x) < GRAM and x.strip()]
        self.ids += [ids[k] for k, _ in short]
        self.short = [re.compile(rb"(?<![0-9a-z\x80-\xff])" + re.escape(x) + rb"(?![0-9a-z\x80-\xff])") for _, x in short]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[_slots(every)] = True
        # Some window of `window` places inside a match has at least its share of the match's q-grams.
        reach = size + self.edits
        self.window = int(reach.min()) if len(size) else 1
        self.dense = int(np.min(self.needed * self.window / (reach + self.window))) if len(size) else 1
        self.reach = int(reach.max()) if len(size) else 1

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, edits, start and end of the best match of each item in each text of a block."""
        plain, place = _plain(data, offsets)
        own = np.searchsorted(place, offsets)
        for text, item, edits, start, end in self._plain_matches(plain, own):
            start, end = (int(place[own[text] + x]) - int(offsets[text]) for x in (start, end - 1))
            yield text, item, edits, start, end + 1

    def _plain_matches(self, plain: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        for item, words in enumerate(self.short, len(self.items)):
            seen = -1
            for found in words.finditer(plain):
                text = int(np.searchsorted(offsets, found.start(), "right")) - 1
                if text != seen and found.end() <= offsets[text + 1]:
                    seen = text
                    yield text, item, 0, found.start() - int(offsets[text]), found.end() - int(offsets[text])
        grams = _grams(plain)
        if not len(grams) or not self.items:
            return
        known = self.table[_slots(grams)]
        run = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        window = min(self.window, len(grams))
        full = np.flatnonzero(run[window:] - run[:-window] >= max(1, self.dense))
        if not len(full):
            return
        near = np.zeros(len(grams) + 1, np.int32)
        np.add.at(near, np.maximum(full - self.reach, 0), 1)
        np.add.at(near, np.minimum(full + window + self.reach, len(grams)), -1)
        at = np.flatnonzero(known & (np.cumsum(near[:-1]) > 0))
        low, high = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        hits = np.concatenate([[0], np.cumsum(high - low)])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        first = end = 0
        while end < len(at):
            # Regions overlap by the longest match, so that each match lies in one of them as a whole.
            end = max(int(np.searchsorted(hits, hits[first] + _REGION_HITS)), int(np.searchsorted(at, at[first] + 2 * self.reach, "right")))
            self._region(plain, offsets, at[first:end], low[first:end], high[first:end], best)
            first = int(np.searchsorted(at, at[min(end, len(at)) - 1] - self.reach))
        for (text, item), (edits, start, stop) in best.items():
            yield text, item, edits, start, stop

    def _region(self, plain: bytes, offsets: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, best: dict) -> None:
        """Take the matches among the q-grams at some places into ``best``; theirs in the index are ``low`` to ``high``."""
        count = high - low
        hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at, item = np.repeat(at, count), self.item[hit]
        text = np.searchsorted(offsets, at, "right") - 1
        diagonal = at - self.place[hit] + self.reach
        # Bands overlap by half, so that diagonals up to the edit budget apart share one.
        step = self.edits[item] + 1
        band = diagonal // (2 * step)
        keys = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        begin = np.flatnonzero(np.any(np.diff(keys, axis=1, prepend=-2) != 0, axis=0))
        found = np.diff(np.append(begin, keys.shape[1])) >= self.needed[keys[1, begin]]
        for text, item, band in keys[:, begin[found]].T.tolist():
            step = 2 * (int(self.edits[item]) + 1)
            first = band * step - self.reach
            width, size = 2 * step, int(self.size[item])
            region = np.zeros(size + width, np.uint8)
            a, b = max(first, offsets[text]), min(first + len(region), offsets[text + 1])
            if a >= b or best.get((text, item), (1,))[0] == 0:
                continue
            region[a - first : b - first] = np.frombuffer(plain, np.uint8)[a:b]
            exact = region.tobytes().find(self.items[item])
            edits, end = (0, exact + size) if exact >= 0 else band_distance(self.items[item], region, width)
            if edits <= self.edits[item] and edits < best.get((text, item), (size,))[0]:
                end = min(first + end, int(offsets[text + 1])) - int(offsets[text])
                best[text, item] = (edits, max(0, end - size), end)


def benchmark_indexes(benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_bytes: int = BLOCK_ITEM_BYTES, id_col: str = "item_id", text_col: str = "text") -> Iterator[BenchmarkIndex]:
    """The benchmark as indexes of at most about ``block_bytes`` of text each."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        if rows:
            yield BenchmarkIndex([r["id"] for r in rows], [r["text"] for r in rows], edit_share)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item in it: edits, and the place in bytes of the text."""
    doc_kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"`{id_col}` {doc_kind}, item_id {item_kind}, edits int, start long, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in benchmark_indexes(benchmark, edit_share):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(first + text, *rest) for first, _, data, offsets in text_blocks(batch.column(1)) for text, *rest in shared.value.matches(data, offsets)]
                if rows:
                    text, item, edits, start, end = zip(*rows)
                    ids = pa.array([shared.value.ids[k] for k in item])
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), ids, pa.array(edits, pa.int32()), pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=[id_col, "item_id", "edits", "start", "end"])

        found = found.unionAll(docs.select(id_col, text_col).mapInArrow(scan, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    place = docs.columns.index(text_col)
    for index in benchmark_indexes(benchmark, edit_share):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, _, data, offsets in text_blocks(batch.column(place)):
                    clean[[first + text for text, *_ in shared.value.matches(data, offsets)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    return find_benchmark_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
