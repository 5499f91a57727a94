"""A word index as plain tables, and ranked search in it.

``write_index`` keeps one posting per document and word, sorted by word, and each document's title in a table of its own.
A search reads only the row groups that may hold its words, and nothing of the bodies.  Relevance grows with a word's
rarity and with its share of the document (BM25).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters, combining marks and decimal digits; none for a null."""
    found = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)
    return F.coalesce(found, F.array().cast("array<string>"))


def write_index(lines: DataFrame, path: str, key: str, title: str, body: str) -> None:
    """Index the distinct documents ``(key, title, body)`` of ``lines`` under ``path``.

    A document's words are those of its title and its body.  Bodies are told apart by digest, so they aren't
    shuffled or stored.  Postings name their document by its key and a short digest, ``document``.
    """
    distinct = ["key", "title", "body_digest"]
    docs = lines.select(F.col(key).alias("key"), F.col(title).alias("title"), F.md5(body).alias("body_digest"),
                        F.concat(words_of(F.col(title)), words_of(F.col(body))).alias("_words")).dropDuplicates(distinct)
    words = docs.select(*distinct, F.size("_words").alias("length"), F.posexplode("_words").alias("_place", "word"))
    # Each document has one posting that opens it: that of its first word.  So the postings tell the number of documents.
    postings = words.groupBy(*distinct, "length", "word").agg(
        F.count(F.lit(1)).alias("occurrences"), (F.min("_place") == 0).alias("opens"))
    postings = postings.select("word", "key", F.xxhash64("title", "body_digest").alias("document"), "length", "occurrences",
                               "opens", F.when(F.col("opens"), F.col("title")).alias("title"))
    # The key is in the order too, as a frequent word has more postings than one task should write.
    postings.repartitionByRange("word", "key").sortWithinPartitions("word", "key").write.parquet(f"{path}/postings")
    written = lines.sparkSession.read.parquet(f"{path}/postings")
    written.agg(F.count_if(F.col("opens")).alias("documents"), F.sum("occurrences").alias("words")).write.parquet(f"{path}/totals")
    written.where("opens").select("key", "document", "title").write.parquet(f"{path}/titles")


def search_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Per key with a query word in some document: its best document's ``title`` and ``score``."""
    words = spark.range(1).select(F.array_distinct(words_of(F.lit(query))).alias("words")).first()["words"]
    hits = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(words))
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("_holders"))  # a row per query word
    totals = spark.read.parquet(f"{path}/totals")  # one row
    rarity = F.log(1 + (F.col("documents") - F.col("_holders") + 0.5) / (F.col("_holders") + 0.5))
    length = F.col("length") * F.col("documents") / F.col("words")
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length)
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + norm)
    scored = hits.join(F.broadcast(holders), "word").crossJoin(F.broadcast(totals))
    scored = scored.groupBy("key", "document").agg(F.sum(weight).alias("score"))
    titles = spark.read.parquet(f"{path}/titles").toDF("_key", "_document", "title")
    scored = scored.join(titles, F.col("key").eqNullSafe(F.col("_key")) & (F.col("document") == F.col("_document")))
    best = scored.groupBy("key").agg(F.max(F.struct("score", "title")).alias("_best"))
    return best.select("key", "_best.title", "_best.score")
