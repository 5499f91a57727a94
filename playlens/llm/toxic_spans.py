"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Every word is clean or toxic.  A word speaks for toxic by weights of its whole form and of its first
letters, so new endings of a known stem count as well; four weights of neighbouring words let toxic
words attract each other.  Chains end with the sentence.  With two states the forward and backward
messages are single odds, which NumPy passes along all chains of a batch at once.

Labels exist for documents only.  Labelled words are found first: a form is toxic if documents that are
labelled toxic hold it far more often than chance allows among so many forms.  The field is then fitted
to these words by the gradient of the conditional likelihood.

A span is a run of words that are toxic with a probability of at least a half.  A document's score is the
probability that at least one of its spans is toxic, or without a span that of its most suspect word.

Cases: null and empty texts score 0 and have no span; rows may repeat; without a toxic label in the
training rows everything scores 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.text_arrays import lower_ascii, prefix_hashes, text_blocks, words
from playlens.llm.training_rows import fold, sample_labelled

WEIGHT_BITS = 18
PREFIX_BYTES = [4, 5, 6]
CHAIN_WORDS = 128
THRESHOLD = 0.7
ROWS_PER_LABEL = 3000
_STOPS = np.frombuffer(b".!?", np.uint8)


class ToxicityModel(NamedTuple):
    """Weights of word forms and the factors of clean-toxic, toxic-clean and toxic-toxic neighbours."""

    weights: np.ndarray
    links: np.ndarray


class Tokens(NamedTuple):
    """Words of a run of texts: places, slots of their forms, first word of each text, chain starts."""

    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    first: np.ndarray
    chains: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Words, forms and chains of a block of texts."""
    low = lower_ascii(data)
    starts, ends, first = words(low, offsets)
    forms = np.stack([(h * np.uint64(2 * k + 3)) >> np.uint64(64 - WEIGHT_BITS) for k, h in enumerate(prefix_hashes(low, starts, ends, PREFIX_BYTES))])
    opens = np.zeros(len(starts) + 1, bool)
    opens[first] = True
    if len(starts):
        opens[1:] |= np.isin(low[ends - 1], _STOPS)
    chains = np.flatnonzero(opens[:-1])
    # Sentences without an end are cut after a fixed number of words.
    size = np.diff(np.append(chains, len(starts)))
    parts = -(-size // CHAIN_WORDS)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return Tokens(starts, ends, forms.astype(np.int32), first, np.repeat(chains, parts) + inner * CHAIN_WORDS)


def messages(odds: np.ndarray, chains: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of toxic against clean for each word.

    ``odds`` are those of each word by itself; a chain begins as if a clean word stood before it.
    """
    into, out_of, stay = links
    size = np.diff(np.append(chains, len(odds)))
    order = np.argsort(-size, kind="stable")
    begin, size = chains[order], size[order]
    alive = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    last = np.zeros(len(begin))
    for step, count in enumerate(alive):
        at, last = begin[:count] + step, last[:count]
        last = forward[at] = np.minimum(odds[at] * (into + stay * last) / (1 + out_of * last), 1e30)
    for step in range(len(alive) - 2, -1, -1):
        at = begin[: alive[step + 1]] + step
        ahead = odds[at + 1] * backward[at + 1]
        backward[at] = (out_of + stay * ahead) / (1 + into * ahead)
    return forward, backward


def marginals(model: ToxicityModel, found: Tokens) -> np.ndarray:
    """Probability of each word to be toxic."""
    if not found.forms.size:
        return np.zeros(0)
    odds = np.exp(np.clip(model.weights[found.forms].sum(axis=0, dtype=np.float64), -40, 40))
    forward, backward = messages(odds, found.chains, model.links)
    both = forward * backward
    return both / (1 + both)


def _toxic_words(blocks: list[tuple[Tokens, np.ndarray]]) -> list[np.ndarray]:
    """For each block, which words of toxic documents have a form that marks such documents.

    A form counts once for each pair of neighbours that it stands between: copies of a document, however
    many, don't make its rare words look like a pattern.
    """
    clean, bad = np.zeros((2, len(PREFIX_BYTES) + 1, 1 << WEIGHT_BITS))
    for k in range(len(PREFIX_BYTES) + 1):
        seen = []
        for found, toxic in blocks:
            whole = np.pad(found.forms[0].astype(np.int64), 1)
            between = (whole[:-2] << WEIGHT_BITS) | whole[2:]
            seen.append((((found.forms[k].astype(np.int64) << 2 * WEIGHT_BITS) | between) << 1) | np.repeat(toxic, np.diff(found.first)))
        every = np.unique(np.concatenate(seen))
        form = every >> (2 * WEIGHT_BITS + 1)
        clean[k], bad[k] = (np.bincount(form[every & 1 == label], minlength=1 << WEIGHT_BITS) for label in (0, 1))
    base = bad[0].sum() / (bad[0].sum() + clean[0].sum())
    share = bad / np.maximum(bad + clean, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.where(bad > 0, bad * np.log(share / base), 0) + np.where(clean > 0, clean * np.log((1 - share) / (1 - base)), 0)
    marks = (share > 0.9) & (surprise > np.log((bad + clean > 0).sum() + 1.0))
    return [np.any([marks[k][form] for k, form in enumerate(found.forms)], axis=0) & (np.repeat(toxic, np.diff(found.first)) == 1) for found, toxic in blocks]


def fit_toxicity(sample: pa.Table, steps: int = 100, rate: float = 0.3) -> ToxicityModel:
    """Fit the field to labelled documents (columns ``text`` and ``label``)."""
    labels = sample["label"].to_numpy().astype(np.int64)
    none = np.zeros(0, np.int64)  # places of words are of no use here
    blocks = [(tokens(data, offsets)._replace(starts=none, ends=none), labels[first:end]) for first, end, data, offsets in text_blocks(sample["text"])]
    model = ToxicityModel(np.full(1 << WEIGHT_BITS, -10.0, np.float32), np.ones(3))
    # Words of documents with each label; without both there is nothing to tell apart.
    held = [sum(int(np.diff(found.first)[own == label].sum()) for found, own in blocks) for label in (0, 1)]
    if not all(held):
        return model
    marked = _toxic_words(blocks)
    # Learn from all chains with a toxic word and a sixth of the others; then once more, with all
    # chains in which the first model took a clean word for a toxic one.
    mistaken = [np.zeros(len(toxic), bool) for toxic in marked]
    for _ in range(2):
        model = _fit_chains([(found, toxic, wrong) for (found, _), toxic, wrong in zip(blocks, marked, mistaken) if len(toxic)], steps, rate)
        mistaken = [(marginals(model, found) > 0.1) & ~toxic for (found, _), toxic in zip(blocks, marked)]
    return model


def _fit_chains(blocks: list[tuple[Tokens, np.ndarray, np.ndarray]], steps: int, rate: float) -> ToxicityModel:
    """Gradient ascent on the conditional likelihood of the words' labels, with a step size for each weight."""
    forms, truth, chains, size = [], [], [], 0
    for found, toxic, wanted in blocks:
        length = np.diff(np.append(found.chains, len(toxic)))
        keep = (np.add.reduceat(toxic | wanted, found.chains, dtype=np.int64) > 0) | (np.arange(len(length)) % 6 == 0)
        rows = np.repeat(keep, length)
        forms.append(found.forms[:, rows])
        truth.append(toxic[rows])
        chains.append(size + np.cumsum(length[keep]) - length[keep])
        size += int(rows.sum())
    forms, truth, chains = np.concatenate(forms, axis=1), np.concatenate(truth).astype(np.float64), np.concatenate(chains)
    used, forms = np.unique(forms, return_inverse=True)
    forms = forms.reshape(len(PREFIX_BYTES) + 1, -1)
    inner = np.ones(len(truth), bool)
    inner[chains] = False
    inner = np.flatnonzero(inner)
    weights, links = np.full(len(used), -1.0), np.zeros(3)
    seen_w, seen_l = np.full(len(used), 1e-3), np.full(3, 1e-3)
    pairs = [(0, 1), (1, 0), (1, 1)]
    actual = np.array([((truth[inner - 1] == a) & (truth[inner] == b)).sum() for a, b in pairs]) + [truth[chains].sum(), 0, 0]
    for _ in range(steps):
        odds = np.exp(np.clip(weights[forms].sum(axis=0), -40, 40))
        factor = np.exp(links)
        forward, backward = messages(odds, chains, factor)
        both = forward * backward
        chance = both / (1 + both)
        slope = np.bincount(forms.ravel(), np.tile(truth - chance, len(forms)), len(used))
        seen_w += slope**2
        weights += rate * slope / np.sqrt(seen_w)
        # Joint chances of neighbours, from the messages on both sides of their link.
        before, after = forward[inner - 1], odds[inner] * backward[inner]
        joint = np.stack([factor[0] * after, factor[1] * before, factor[2] * before * after])
        expected = (joint / (1 + joint.sum(axis=0))).sum(axis=1) + [chance[chains].sum(), 0, 0]
        slope = actual - expected - 0.01 * len(truth) ** 0.5 * links
        seen_l += slope**2
        links += 0.2 * rate * slope / np.sqrt(seen_l)
    # A form that was never seen has the weight of an ordinary one.
    every = np.full(1 << WEIGHT_BITS, min(-1.5, float(np.median(weights))), np.float32)
    every[used] = weights
    return ToxicityModel(every, np.exp(links))


def score_column(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text and its toxic spans, with places counted in characters."""
    scores, spans = [], []
    for first, end, data, offsets in text_blocks(column):
        found = tokens(data, offsets)
        chance = marginals(model, found)
        highest = np.zeros(end - first)
        filled = np.diff(found.first) > 0
        if filled.any():
            highest[filled] = np.maximum.reduceat(chance, found.first[:-1][filled])
        here: list[list[dict]] = [[] for _ in range(end - first)]
        for text in np.flatnonzero(highest >= 0.5):
            a, b = found.first[text], found.first[text + 1]
            toxic = np.flatnonzero(chance[a:b] >= 0.5) + a
            held = data[offsets[text] : offsets[text + 1]].tobytes()
            clean = 1.0
            for run in np.split(toxic, np.flatnonzero(np.diff(toxic) > 1) + 1):
                start, stop = (len(held[: x - offsets[text]].decode("utf-8", "ignore")) for x in (found.starts[run[0]], found.ends[run[-1]]))
                here[text].append({"start": start, "end": stop, "probability": float(chance[run].max())})
                clean *= 1 - chance[run].max()
            highest[text] = 1 - clean
        scores.append(highest)
        spans += here
    return (np.concatenate(scores) if scores else np.zeros(0)), spans


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, score, predicted (1 from the threshold on) and toxic spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = score_column(shared.value, batch.column(1))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(spans, kind)], names=[id_col, "score", "predicted", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int, spans array<struct<start: int, end: int, probability: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_column(shared.value, batch.column(place))[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, id_col: str = "doc_id") -> ToxicityModel:
    """Fit a model to the labelled documents outside the held-out fold."""
    known = labels.where(fold(id_col, folds) != held_out).select(id_col, F.col("toxic").alias("label"))
    return fit_toxicity(sample_labelled(docs, known, ROWS_PER_LABEL, by_label=True, id_col=id_col))


def toxic_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and offending spans of every document, with one fold in three held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_toxicity(docs, train_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "spans")
