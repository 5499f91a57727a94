"""Document quality by Bradley-Terry ranking: a linear score learned from pairs, one preferred to the other.

A document is described by shares: of capitals, digits and signs among its bytes, of words that repeat the
word before or an earlier one, of words that end in a sign, of repeated lines, and the like.  For a
document a labelled good and b labelled bad, the model says P(a is better) = sigmoid(w . (x_a - x_b));
w minimises the logistic loss over such pairs.  Every labelled document is in some pair; each step of the fit adds up
all pairs in Spark tasks.  Scores rank documents; the cut between good and bad is the quantile of all training scores
at the share of bad labels.  A score is mapped to 0..1 so that the cut
lies at the threshold.

Cases: null and empty texts have all shares 0 and are scored like any other; if the training rows lack
good or bad labels, every document scores 1 or 0; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.text_arrays import lower_ascii, span_hashes, text_blocks, totals, words
from playlens.llm.training_rows import fold
from playlens.operators.quantiles import exact_quantiles
from playlens.session import materialize

THRESHOLD = 0.3
# Documents of a group that are paired with each other, the least number of the rarer label among them, and the pairs of
# each document of the more frequent label.
GROUP, RARER, PARTNERS = 1000, 50, 3
# Shares that describe a document.
WIDTH = 32
# Classes of bytes: lower case, capitals, digits, sentence marks, other signs, line ends, and bytes of other letters.
_CLASSES = bytes(1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b in b".,;:?'\"-()" else 6 if b == 10 else 5 if 33 <= b <= 126 else 7 if b >= 128 else 0 for b in range(256))


class QualityModel(NamedTuple):
    """Scaling of the features, their weights, and the place and width of the cut."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    width: float


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of shares for each text of a block."""
    kinds = np.frombuffer(data.tobytes().translate(_CLASSES), np.uint8)
    size = np.maximum(np.diff(offsets), 1)
    shares = [totals(kinds == k, offsets) / size for k in range(1, 8)]
    low = lower_ascii(data)
    starts, ends, first = words(low, offsets)
    hashes, count = span_hashes(low, starts, ends), np.maximum(np.diff(first), 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[:-1][first[:-1] < len(again)]] = False
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    earlier = np.zeros(len(hashes), bool)
    earlier[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    last = kinds[ends - 1] if len(ends) else kinds[:0]
    before = kinds[np.maximum(ends - 2, 0)] if len(ends) else kinds[:0]
    length = ends - starts
    per_word = [
        totals(again, first), totals(earlier, first), totals(last == 5, first), totals((last == 5) & (before == 5), first),
        totals((last == 4) | (last == 5), first), totals((length == 1) & (last == 5), first), totals(length > 12, first),
    ]
    word_shares = [x / count for x in per_word]
    mean_length = totals(length, first) / count / 10
    shape = np.stack([*shares, *word_shares, mean_length, np.log1p(np.diff(first)) / 10], axis=1)
    # Roots let a small share of signs or repeats count; they are the second half of the row.
    return np.concatenate([shape, np.sqrt(shape)], axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of shares as a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in chunks)]).reshape(-1, WIDTH)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``part`` over all batches; each task adds up its own and sends one row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, width))
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_arrays([_lists(total)], names=["sums"])

    sums = rows.mapInArrow(add, "sums array<double>").toArrow()["sums"]
    return sum((chunk.flatten().to_numpy().reshape(-1, width).sum(axis=0) for chunk in sums.chunks), np.zeros(width))


def labelled_shares(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every labelled document as ``id, good, shares``.  Texts are read where they lie; only their shares are shuffled."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(data, offsets) for _, _, data, offsets in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(np.concatenate(rows) if rows else np.zeros((0, WIDTH)))], names=["id", "shares"])

    kind = docs.schema[id_col].dataType.simpleString()
    described = docs.where(F.col(id_col).isNotNull()).select(id_col, text_col).mapInArrow(describe, f"id {kind}, shares array<double>")
    known = labels.where(F.col("label").isNotNull()).select(F.col(id_col).alias("id"), (F.col("label") == 1).alias("good"))
    return described.join(known, "id").select("id", "good", "shares")


def preference_pairs(rows: DataFrame, total: int, good: int) -> DataFrame:
    """Differences ``better`` between a good and a bad document, with every labelled document in some pair.

    Documents are dealt into groups by a hash of their id.  Those of the rarer label go to as many groups as it takes for
    all groups to hold some of them.
    """
    groups = max(1, total // GROUP)
    copies = min(groups, math.ceil(groups * RARER / min(good, total - good)))
    place, rare = F.pmod(F.xxhash64("id"), F.lit(groups)), F.col("good") == F.lit(2 * good < total)
    places = F.when(rare, F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: (place + i) % groups)).otherwise(F.array(place))

    def pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("turn")
        x, kind = _matrix(table["shares"]), table["good"].to_numpy()
        better, worse = x[kind], x[~kind]
        if not len(better) or not len(worse):
            return pa.table({"better": _lists(x[:0])})
        turn, member = np.divmod(np.arange(PARTNERS * max(len(better), len(worse))), max(len(better), len(worse)))
        shift = [turn, 0] if len(better) < len(worse) else [0, turn]
        return pa.table({"better": _lists(better[(member + shift[0]) % len(better)] - worse[(member + shift[1]) % len(worse)])})

    dealt = rows.select("good", "shares", F.xxhash64(F.lit(7), "id").alias("turn"), F.explode(places).alias("group"))
    return dealt.groupBy("group").applyInArrow(pair, "better array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3, steps: int = 25, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit a ranking to all documents that ``labels`` (id and ``label``, 1 for good) knows."""
    rows = materialize(labelled_shares(docs, labels, id_col, text_col), "quality_shares")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column(1))
        return np.concatenate([[len(x), batch.column(0).to_numpy(zero_copy_only=False).sum()], x.sum(axis=0), (x * x).sum(axis=0)])

    sums = _summed(rows.select("good", "shares"), moments, 2 + 2 * WIDTH)
    total, good = int(sums[0]), int(sums[1])
    if good in (0, total):
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), -np.inf if good else np.inf, 1.0)
    centre = sums[2 : 2 + WIDTH] / total
    spread = np.sqrt(np.maximum(sums[2 + WIDTH :] / total - centre * centre, 0)) + 1e-3
    pairs = materialize(preference_pairs(rows, total, good), "quality_pairs")
    weights = np.zeros(WIDTH)
    for _ in range(steps):  # Newton's method

        def slopes(batch: pa.RecordBatch, weights: np.ndarray = weights) -> np.ndarray:
            better = _matrix(batch.column(0)) / spread
            chance = 1 / (1 + np.exp(-np.clip(better @ weights, -30, 30)))
            bend = (better * (chance * (1 - chance))[:, None]).T @ better
            return np.concatenate([[len(better)], better.T @ (1 - chance), bend.ravel()])

        sums = _summed(pairs, slopes, 1 + WIDTH + WIDTH * WIDTH)
        slope = sums[1 : 1 + WIDTH] / sums[0] - penalty * weights
        bend = sums[1 + WIDTH :].reshape(WIDTH, WIDTH) / sums[0] + penalty * np.eye(WIDTH)
        move = np.linalg.solve(bend, slope)
        weights = weights + move * min(1.0, 2.0 / max(np.abs(move).max(), 1e-9))
        if np.abs(move).max() < 1e-6:
            break

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(((_matrix(batch.column(0)) - centre) / spread) @ weights)], names=["place"])

    places = materialize(rows.select("shares").mapInArrow(place, "place double"), "quality_places")
    # The cut lies midway between the two scores around the share of bad labels.
    position = (total - good) / total * (total - 1)
    ends = exact_quantiles(places, [], "place", {"low": math.floor(position) / (total - 1), "high": math.ceil(position) / (total - 1)}).first()
    cut = (ends["low"] + ends["high"]) / 2
    width = exact_quantiles(places.select(F.abs(F.col("place") - cut).alias("off")), [], "off", {"middle": 0.5}).first()["middle"] / 3 + 1e-9
    return QualityModel(centre, spread, weights, cut, width)


def score_column(model: QualityModel, column: pa.Array, threshold: float = THRESHOLD) -> np.ndarray:
    """Score of each text, from 0 to 1; the cut lies at ``threshold``."""
    raw = [((features(data, offsets) - model.centre) / model.spread) @ model.weights for _, _, data, offsets in text_blocks(column)]
    place = (np.concatenate(raw) if raw else np.zeros(0)) - model.cut
    return 1 / (1 + np.exp(-np.clip(place / model.width + np.log(threshold / (1 - threshold)), -700, 700)))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, score, and predicted, which is 1 from the threshold on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_column(shared.value, batch.column(1), threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], names=[id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int")


def train_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, id_col: str = "doc_id") -> QualityModel:
    """Fit a model to the labelled documents outside the held-out fold."""
    seen = fold(id_col, folds) != held_out
    return fit_quality(docs.where(seen), labels.where(seen).select(id_col, F.col("quality").alias("label")), id_col=id_col)


def quality_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with one fold in five held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_quality(docs, train_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
