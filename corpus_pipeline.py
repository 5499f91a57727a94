"""Prepare a text corpus for training: clean it, mix its sources, and write it as token ids.

The stages run in order; each one's result is written as Parquet and read again as the next one's input,
so a lost executor never goes back further than one stage.  ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlens.llm.decontamination import drop_contaminated
from playlens.llm.shingle_join import drop_near_copies
from playlens.llm.source_mixing import mix_sources
from playlens.llm.token_records import write_and_verify
from playlens.llm.toxic_spans import drop_toxic, train_toxicity
from playlens.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a tagger trained on the labelled ones takes for toxic."""
    return drop_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar ones."""
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight, and shuffle."""
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token-id records and return their table, read back from the files."""
    return write_and_verify(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", balance_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
