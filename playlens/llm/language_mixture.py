"""Languages of a document as a mixture: shares estimated by expectation-maximisation from n-gram likelihoods.

Each language is a distribution over hashed byte trigrams, learned from labelled documents.  A text is
taken as a mixture of such distributions.  Expectation-maximisation splits every trigram
among the languages by their likelihoods and shares, then takes the split counts as new shares, until
they settle.  A text starts with the one language that fits it best.  Then the language that adds most to the
log-likelihood of the mixture so far joins it, as long as it adds more than a penalty that grows with the text.

Cases: null texts and texts without a letter are ``und`` with score 0; labels that are null teach
nothing; without any labelled row every text is ``und``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.text_arrays import lower_ascii, text_blocks
from playlens.llm.training_rows import fold, sample_labelled

GRAM_BITS = 13
UNKNOWN = "und"
ROWS_PER_LANGUAGE = 2000
TRIED_SHARES = (1 / 32, 1 / 8, 1 / 2)


class LanguageModel(NamedTuple):
    """Language names, and the likelihood of each hashed trigram in each language."""

    names: list[str]
    likelihood: np.ndarray


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, trigram and count of all trigrams that occur in a block of texts.

    Each text has a blank put before and after it, so a single letter has a trigram too, and none reaches
    into the next text.  Digits, signs and white space all count as one byte, as they say little about the language.
    """
    texts = np.arange(len(offsets) - 1)
    wide = offsets + 2 * np.arange(len(offsets))
    own = np.ones(wide[-1], bool)
    own[wide[:-1]] = own[wide[1:] - 1] = False
    low = np.full(len(own), 32, np.uint32)
    low[own] = lower_ascii(data)
    low[(low < 97) | ((low > 122) & (low < 128))] = 32
    slot = (((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)
    text = np.repeat(texts, np.diff(wide))
    whole = text[:-2] == text[2:]
    counts = np.bincount((text[:-2][whole] << GRAM_BITS) | slot[whole], minlength=len(texts) << GRAM_BITS)
    used = np.flatnonzero(counts)
    return used >> GRAM_BITS, used & ((1 << GRAM_BITS) - 1), counts[used]


def fit_languages(sample: pa.Table, smoothing: float = 0.5) -> LanguageModel:
    """Trigram likelihoods of each language among labelled documents (columns ``text`` and ``label``)."""
    names = sorted(set(sample["label"].to_pylist()))
    number = {name: k for k, name in enumerate(names)}
    labels = np.array([number[x] for x in sample["label"].to_pylist()], np.int64)
    counts = np.full((len(names), 1 << GRAM_BITS), smoothing)
    for first, _, data, offsets in text_blocks(sample["text"]):
        text, gram, count = gram_counts(data, offsets)
        np.add.at(counts, (labels[first + text], gram), count)
    return LanguageModel(names, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def mixtures(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, steps: int = 12, penalty: float = 3.0) -> np.ndarray:
    """Share of each language in each text of a block; all 0 for an empty text."""
    texts, languages = len(offsets) - 1, len(model.names)
    text, gram, count = gram_counts(data, offsets)
    shares = np.zeros((texts, languages))
    if not len(text) or not languages:
        return shares
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    rows = text[begin]
    fit = np.stack([np.add.reduceat(count * np.log(x[gram]), begin) for x in model.likelihood], axis=1)
    chosen = fit.argmax(axis=1)[:, None]  # the languages of each text's mixture, and their shares
    share = np.ones((len(rows), 1), np.float32)
    shares[rows, chosen[:, 0]] = 1
    mixed = model.likelihood[np.repeat(chosen[:, 0], np.diff(np.append(begin, len(gram)))), gram]

    def keep(some: np.ndarray) -> None:
        nonlocal rows, chosen, share, begin, gram, count, mixed
        size = np.diff(np.append(begin, len(gram)))
        inside = np.repeat(some, size)
        gram, count, mixed = gram[inside], count[inside], mixed[inside]
        rows, chosen, share = rows[some], chosen[some], share[some]
        begin = np.cumsum(size[some]) - size[some]

    while len(rows) and chosen.shape[1] < languages:
        # Overlapping trigrams repeat each letter three times, so a third of the gain is evidence.
        total = np.add.reduceat(count, begin)
        needed = 3 * penalty * np.log(total + 1)
        # The logarithm is concave: no mixture at all gains more than the steepest slope towards a language.
        weight = count / mixed
        slope = np.max([np.add.reduceat(weight * x[gram], begin) for x in model.likelihood], axis=0) - total
        keep(slope > needed)
        if not len(rows):
            break
        total, needed = total[slope > needed], needed[slope > needed]
        gain = np.full((len(TRIED_SHARES), len(rows), languages), -np.inf)
        for k, x in enumerate(model.likelihood):
            ratio = x[gram] / mixed - 1
            for j, tried in enumerate(TRIED_SHARES):
                gain[j, :, k] = np.add.reduceat(count * np.log1p(np.float32(tried) * ratio), begin)
        np.put_along_axis(gain, np.broadcast_to(chosen, (len(TRIED_SHARES), *chosen.shape)), -np.inf, axis=2)
        new = gain.max(axis=0).argmax(axis=1)
        first = np.array(TRIED_SHARES, np.float32)[gain[:, np.arange(len(rows)), new].argmax(axis=0)][:, None]
        chosen, share = np.append(chosen, new[:, None], axis=1), np.append(share * (1 - first), first, axis=1)
        back = np.repeat(np.arange(len(rows)), np.diff(np.append(begin, len(gram))))
        chance = np.stack([model.likelihood[x[back], gram] for x in chosen.T])
        for _ in range(steps):
            spread = share[back].T * chance
            spread *= count / spread.sum(axis=0)
            share = (np.stack([np.add.reduceat(x, begin) for x in spread], axis=1) / total[:, None]).astype(np.float32)
        before, mixed = mixed, (share[back].T * chance).sum(axis=0)
        better = np.add.reduceat(count * np.log(mixed / before), begin) > needed
        keep(better)
        shares[rows] = 0
        shares[rows[:, None], chosen] = share
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, main language, its share as score, and the shares of all languages found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNKNOWN], object)
        for batch in batches:
            parts = [mixtures(shared.value, data, offsets) for _, _, data, offsets in text_blocks(batch.column(1))]
            share = np.concatenate(parts) if parts else np.zeros((0, len(names) - 1))
            share[~batch.column(2).to_numpy(zero_copy_only=False)] = 0
            share = np.concatenate([share, np.full((len(share), 1), 1e-9)], axis=1)
            main = share.argmax(axis=1)
            score = np.clip(np.where(main == len(names) - 1, 0, share.max(axis=1)), 0, 1)
            found = [[(names[k], float(row[k])) for k in np.flatnonzero(row[:-1] > 0.005)] for row in share]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[main], pa.string()), pa.array(score, pa.float64()), pa.array(found, pa.map_(pa.string(), pa.float64()))], names=[id_col, "lang_pred", "score", "shares"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col)
    lettered = docs.select(id_col, text_col, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return lettered.mapInArrow(identify, f"`{id_col}` {kind}, lang_pred string, score double, shares map<string, double>")


def train_languages(docs: DataFrame, folds: int = 4, held_out: int = 2, id_col: str = "doc_id", lang_col: str = "lang") -> LanguageModel:
    """Fit a model to the documents that name their language, outside the held-out fold."""
    known = docs.where(fold(id_col, folds) != held_out).select(id_col, F.col(lang_col).alias("label"))
    return fit_languages(sample_labelled(docs, known, ROWS_PER_LANGUAGE, by_label=True, id_col=id_col))


def language_mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """Main language and language shares of every document, with one fold in four held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_languages(docs, train_languages(docs))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "shares")
