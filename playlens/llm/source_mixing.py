"""Mix sources to target weights: repeat each document a Poisson number of times and shuffle globally.

A source with weight w (of a total W) shall make up w / W of a mixture of T rows.  Each of its n
documents is therefore expected ``rate = T * w / (W * n)`` times.  The number of copies is the inverse of
the Poisson distribution with that mean at a uniform number hashed from the seed and the document, so
a run can be repeated and needs no random state, and no document depends on another one.

Cases: a null source is a source of its own; a null text is mixed like any other; rows that are equal
in id and text get equal numbers of copies; a source without weight is left out; an empty table
gives an empty mixture; other columns, whatever their names, are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A table of sources with at most so many rows is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 10_000


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest k whose cumulative Poisson probability is above ``uniform``.

    Probabilities are built up from logarithms, so a large rate doesn't underflow.  The last
    k looked at lies over twelve deviations above the mean, beyond any number in double precision.
    """
    last = F.ceil(rate + F.sqrt(rate) * 12 + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("k"))

    def step(s: Column, i: Column) -> Column:
        log_p = s["log_p"] + F.log(rate / i)
        return F.struct(log_p.alias("log_p"), (s["below"] + F.exp(log_p)).alias("below"), (s["k"] + (s["below"] <= uniform).cast("int")).alias("k"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["k"])).otherwise(F.lit(0))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, total_rows: int | None = None, tempering: float = 0.5, seed: int = 17, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shuffled mixture of ``docs`` with the same columns.

    ``weights`` maps source names to target weights.  Without it, a source with n rows weighs
    ``n ** tempering``, which lifts small sources towards large ones.  ``total_rows`` is the expected
    size of the mixture, by default that of the input.
    """
    sources = docs.groupBy(F.col(source_col).alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
    if weights is None:
        weight = F.pow(F.col("_rows").cast("double"), F.lit(float(tempering)))
    elif not weights:
        weight = F.lit(0.0)
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(named[F.col("_source")], F.lit(0.0))
    sources = sources.withColumn("_weight", weight)
    sums = sources.agg(F.count(F.lit(1)).alias("sources"), F.sum("_rows").alias("rows"), F.sum("_weight").alias("weight")).first()
    if not sums["weight"]:
        return docs.limit(0)
    scale = (total_rows or sums["rows"]) / sums["weight"]
    rates = sources.select("_source", (F.lit(scale) * F.col("_weight") / F.col("_rows")).alias("_rate"))
    if sums["sources"] <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    # Packed as a struct, the input's columns can't clash with those added here.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    source, key, text = (F.col("row").getField(c) for c in (source_col, id_col, text_col))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 11) / F.lit(float(1 << 53))
    copies = packed.join(rates, source.eqNullSafe(F.col("_source")), "inner").withColumn("_copies", poisson_count(F.col("_rate"), uniform))
    spread = copies.where("_copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    # The place in the mixture is a hash too: its partition by one half, the order in there by the other.
    place = F.xxhash64(F.lit(seed + 1), key, text, F.col("_copy"))
    return spread.select("row", place.alias("_place")).repartition("_place").sortWithinPartitions("_place").select("row.*")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources balanced by the square root of their sizes."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
