"""Ranked word search: the best documents for each item of a query set, exactly.

A document's score for an item is a sum over the item's terms of a term's weight (high for rare terms) times a
saturating share of its occurrences, lower for long documents.  All but the weights' logarithm is integer arithmetic.

1. One pass over the texts writes a compact table: per document, its length and the query terms that it holds.
   Corpus statistics come from that table.
2. Tasks read the table in shards of bounded size and index each: every term's posting list is cut into blocks of
   similar documents, and a block keeps a summary, the highest value of each coordinate among its documents.
3. An item goes through its terms' lists, most valuable term first.  A block is skipped only if its summary's score
   is below the item's worst kept score, and the item is done once the terms left can't reach that score together.
4. Each task keeps its best documents for each item; the lists of all tasks are ranked together.

Texts are never shuffled, and a frequent term costs no more than its share of each shard.  Query items are taken in
groups of about ``GROUP_BYTES`` of text, so that what tasks hold of them is bounded.

Cases: a null or empty text holds no terms; rows that share an id are documents of their own, while items that share
an id are one item with all their terms; a document without id comes before others with its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.llm.text_arrays import lower_ascii, mix, packed_bytes, text_blocks, words
from playlens.session import materialize

TOP = 50
GROUP_BYTES = 1 << 18
# Cells of a shard's matrix of documents and query terms, of 8 bytes each.
_SHARD_CELLS = 1 << 24
_CENTRES = 64
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM = bytes(b >= 128 or chr(b).isalnum() for b in range(256))


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each term, and the number of each text's first one."""
    return words(data, offsets, _TERM)


class Vocabulary:
    """Numbers of known terms; found by hash, confirmed by all their bytes."""

    def __init__(self, terms: list[bytes]):
        ends = np.cumsum([len(x) for x in terms], dtype=np.int64)
        keys, _ = packed_bytes(np.frombuffer(b"".join(terms), np.uint8), ends - [len(x) for x in terms], ends)
        hashes = mix(keys[:, 0] ^ mix(keys[:, 1]))
        self.order = np.argsort(hashes)
        self.hashes, self.keys = hashes[self.order], keys[self.order]
        self.numbers = {x: k for k, x in enumerate(terms)}
        self.long = np.array(sorted({len(x) for x in terms if len(x) > 15}), np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each span's term, -1 for an unknown one."""
        keys, short = packed_bytes(data, starts, ends)
        hashes = mix(keys[:, 0] ^ mix(keys[:, 1]))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        near = self.hashes[at] == hashes
        same = near & (self.keys[at] == keys).all(axis=1) & short
        found = np.where(same, self.order[at], -1)
        # Long terms, and short ones that share a known one's hash.
        for k in np.flatnonzero((near & short & ~same) | (~short & np.isin(ends - starts, self.long))):
            found[k] = self.numbers.get(data[starts[k] : ends[k]].tobytes(), -1)
        return found


def query_terms(items: list[str]) -> tuple[list[bytes], list[np.ndarray]]:
    """All terms of some query texts, and the numbers of each text's own."""
    numbers: dict[bytes, int] = {}
    own = []
    for _, _, data, offsets in text_blocks(pa.array(items, pa.string())):
        data = lower_ascii(data)
        held = data.tobytes()
        starts, ends, first = terms_of(data, offsets)
        found = [numbers.setdefault(held[a:b], len(numbers)) for a, b in zip(starts.tolist(), ends.tolist())]
        own += [np.unique(np.array(found[a:b], np.int64)) for a, b in zip(first, first[1:])]
    return list(numbers), own


def held_terms(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with terms: id, ``n`` terms in all, and which known ``terms`` it holds how often (``times``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        size = len(known.numbers)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                data = lower_ascii(data)
                starts, ends, first_term = terms_of(data, offsets)
                n = np.diff(first_term)
                number = known.find(data, starts, ends)
                pair, times = np.unique((np.repeat(np.arange(end - first), n) * size + number)[number >= 0], return_counts=True)
                cuts = pa.array(np.searchsorted(pair, np.arange(end - first + 1) * size), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (pair % size, times)]
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(n), *lists], names=["id", "n", "terms", "times"])
                yield rows.filter(pa.array(n > 0))

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(find, "id long, n long, terms array<int>, times array<int>")


class Shard:
    """Some documents, indexed by term in blocks of similar ones."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, value: np.ndarray, size: int):
        cells = np.zeros((len(ids), size), np.int64)
        cells[document, term] = value
        # Each document goes to the most similar of a few that serve as centres.
        rough = cells.astype(np.float32)
        centres = rough[:: -(-len(ids) // _CENTRES)]
        centre = np.argmax(rough @ (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1)).T, axis=1)
        order = np.argsort(centre, kind="stable")
        self.ids, self.cells, self.centre = ids[order], cells[order], centre[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        by_term = np.argsort(term * len(ids) + place[document])
        self.postings, self.first = place[document][by_term], np.searchsorted(term[by_term], np.arange(size + 1))
        self.highest = cells.max(axis=0, initial=0)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def list_of(self, term: int, company: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents, where each block of them begins, and the blocks' summaries over the terms ``company``."""
        found = self.postings[self.first[term] : self.first[term + 1]]
        if term not in self.blocks:
            starts = np.flatnonzero(np.diff(self.centre[found], prepend=-1))
            held = self.cells[found] if 2 * len(company) > self.cells.shape[1] else self.cells[np.ix_(found, company)]
            if held.shape[1] > len(company):
                held = held[:, company]
            self.blocks[term] = starts, np.maximum.reduceat(held, starts, axis=0)
        return found, *self.blocks[term]


class Ranking:
    """The best documents for one item so far."""

    def __init__(self, terms: np.ndarray, top: int):
        self.terms, self.top = terms, top
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A score that a document must reach to be kept."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.top]
            self.scores, self.ids = scores[order], ids[order]

    def search(self, shard: Shard, company: list[np.ndarray]) -> None:
        """Take in the documents of a shard that belong to the best."""
        terms = self.terms[np.argsort(-shard.highest[self.terms], kind="stable")]
        left = np.cumsum(shard.highest[terms][::-1])[::-1]
        seen = np.zeros(len(shard.ids), bool)
        for term, possible in zip(terms.tolist(), left.tolist()):
            if possible < self.least:
                break
            found, starts, summaries = shard.list_of(term, company[term])
            bounds = summaries[:, np.searchsorted(company[term], self.terms)].sum(axis=1)
            found = found[np.repeat(bounds >= self.least, np.diff(starts, append=len(found)))]
            found = found[~seen[found]]
            seen[found] = True
            self.add(shard.cells[np.ix_(found, self.terms)].sum(axis=1), shard.ids[found])


def best_documents(held: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, top: int = TOP) -> DataFrame:
    """The best documents of each task for each item: ``item`` (its place in ``items``), ``id``, ``score``."""
    size = len(weights)
    shared = held.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        rankings = [Ranking(x, top) for x in items]
        asked: list[list[np.ndarray]] = [[] for _ in range(size)]
        for terms in items:
            for term in terms.tolist():
                asked[term].append(terms)
        # The terms that occur with a term in some item: the coordinates that its blocks' summaries need.
        company = [np.unique(np.concatenate(x)) for x in asked]
        rows = max(_CENTRES, _SHARD_CELLS // size)
        for table in _shards(batches, rows):
            count = table["terms"].combine_chunks().value_lengths().to_numpy()
            n = np.repeat(table["n"].to_numpy(), count)
            term, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            length = 50 + 50 * n * documents // all_terms
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length))
            ids = table["id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shard = Shard(ids, np.repeat(np.arange(len(ids)), count), term, value, size)
            for ranking in rankings:
                ranking.search(shard, company)
        found = np.concatenate([r.ids for r in rankings])
        item = np.repeat(np.arange(len(items)), [len(r.ids) for r in rankings])
        ids = pa.array(found, mask=found == np.iinfo(np.int64).min)
        yield pa.RecordBatch.from_arrays([pa.array(item), ids, pa.array(np.concatenate([r.scores for r in rankings]))], names=["item", "id", "score"])

    return held.mapInArrow(search, "item long, id long, score long")


def _shards(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches put together or cut to tables of ``rows`` rows; the last may have fewer."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - sum(map(len, waiting)))
            waiting.append(part)
            batch = batch.slice(len(part))
            if sum(map(len, waiting)) == rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The ``top`` best documents of each item that have a term in common with it: ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``.  Equal scores rank by ascending document id.
    """
    spark = docs.sparkSession
    item_type = items.schema[item_col].dataType
    texts = items.groupBy(item_col).agg(F.array_join(F.collect_list("text"), " ").alias("text")).where("text != ''")
    texts = materialize(texts, "query_items")
    groups = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    found = []
    for group in range(groups):
        asked = texts.where(F.pmod(F.xxhash64(item_col), F.lit(groups)) == group).toArrow()
        vocabulary, own = query_terms(asked["text"].to_pylist())
        if not vocabulary:
            continue
        held = materialize(held_terms(docs, Vocabulary(vocabulary), id_col, text_col), "held_terms")
        documents, all_terms = held.agg(F.count(F.lit(1)), F.sum("n")).first()
        frequency = np.zeros(len(vocabulary), np.int64)
        counted = held.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        frequency[counted["term"].to_numpy()] = counted["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        best = best_documents(held.where(F.size("terms") > 0), own, weights, documents, all_terms or 1, top)
        names = spark.createDataFrame(pa.table({"item": np.arange(len(asked)), item_col: asked[item_col]}))
        found.append(best.join(F.broadcast(names), "item").select(F.col(item_col).cast(item_type), "id", "score"))
    if not found:
        return spark.createDataFrame([], f"`{item_col}` {item_type.simpleString()}, rank int, `{id_col}` long, score long")
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    order = Window.partitionBy(item_col).orderBy(F.desc("score"), F.asc_nulls_first("id"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(item_col, "rank", F.col("id").alias(id_col), "score")


def lexical_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents of the corpus for each benchmark item."""
    return search_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
