"""Exact and approximate quantiles per group.

Exact quantiles use linear interpolation between sorted values at position
``p * (n - 1)`` (so the median of an even count is the mean of the two middle
values).  Spark's ``percentile`` keeps every distinct value of a group in one
in-memory buffer that cannot spill; here values are first counted per
``(group, value)`` with map-side partial aggregation, and the ranks come from
a window over those counts, which sorts with spilling.  A hot group therefore
costs one sorted pass over its distinct values, never an unbounded buffer.
Where few groups hold many distinct values, ``spread`` ranks each group in
many tasks.

A quantile of all rows together needs no sort of them: a mergeable sketch, whose
rank error is known, gives two values that enclose it, and only the values
between these two are counted and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.prefix import running_total

# The sketch's rank error is one part in so many of all rows.
SKETCH_ACCURACY = 100_000


def _pick(pos_expr, name):
    """Value at 0-based rank ``pos_expr`` given each value's rank span [_lo, _hi]."""
    return F.max(F.when((F.col("_lo") <= pos_expr) & (pos_expr <= F.col("_hi")), F.col("_v"))).alias(name)


def _overall_quantile(values: DataFrame, name: str, p: float) -> DataFrame:
    """One row with the ``p`` quantile of column ``_v``, which has no nulls, and the number of values ``n``."""
    reach = 3.0 / SKETCH_ACCURACY
    ends = F.percentile_approx("_v", [max(0.0, p - reach), min(1.0, p + reach)], SKETCH_ACCURACY)
    # At the ends of the order the sketch's own error could leave values out.
    low = F.lit(float("-inf")) if p <= reach else F.col("_ends")[0]
    high = F.lit(float("nan")) if p >= 1 - reach else F.col("_ends")[1]  # NaN is the largest value
    enclosed = values.agg(F.count(F.lit(1)).alias("_n"), ends.alias("_ends")).select("_n", low.alias("_a"), high.alias("_b"))
    near = values.crossJoin(F.broadcast(enclosed))  # one-row bounds
    # A row for each value in between, and one for all smaller and one for all larger ones.  Of those only the nearest
    # value can be asked for, as positions between two values need the next one too.
    part = F.when(F.col("_v") < F.col("_a"), 0).when(F.col("_v") <= F.col("_b"), 1).otherwise(2)
    counts = near.select("_v", "_n", part.alias("_part")).groupBy("_part", F.when(F.col("_part") == 1, F.col("_v")).alias("_own")).agg(
        F.count(F.lit(1)).alias("_c"), F.max("_n").alias("_n"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    upto = F.sum("_c").over(Window.orderBy("_part", "_own").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("_cum", upto).withColumns({
        "_v": F.when(F.col("_part") == 0, F.col("_most")).otherwise(F.col("_least")),
        "_lo": F.col("_cum") - F.when(F.col("_part") == 0, 1).otherwise(F.col("_c")),
        "_hi": F.col("_cum") - F.when(F.col("_part") == 2, F.col("_c")).otherwise(1)})
    position = (F.col("_n") - 1).cast("double") * float(p)
    found = ranked.agg(F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("n"), _pick(F.floor(position), "_x"), _pick(F.ceil(position), "_y"),
                       F.max(position - F.floor(position)).alias("_f"))
    between = F.col("_x") + (F.col("_y") - F.col("_x")) * F.col("_f")
    return found.select("n", F.when(F.col("_f") == 0, F.col("_x")).otherwise(between).alias(name))


def ranked_values(df: DataFrame, keys: list[str], value: str, spread: bool = False) -> DataFrame:
    """Per group of ``keys`` its distinct non-null values ``_v``, each with its span of 0-based ranks ``_lo`` to ``_hi``.

    ``_n`` is the number of values in the group.  ``spread`` is that of ``exact_quantiles``.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    if spread:
        # One running total over all groups, less what lies before each group.  Null keys are equal in a struct.
        ranked = running_total(counts.withColumn("_g", F.struct(*keys)), [F.col("_g"), F.col("_v")], "_c", out="_all")
        spans = ranked.groupBy("_g").agg(F.sum("_c").alias("_n"), F.min(F.col("_all") - F.col("_c")).alias("_start"))
        ranked = ranked.join(spans, "_g").withColumn("_cum", F.col("_all") - F.col("_start"))
    else:
        w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counts.withColumns({
            "_cum": F.sum("_c").over(w),
            "_n": F.sum("_c").over(Window.partitionBy(*keys)),
        })
    return ranked.withColumns({"_lo": F.col("_cum") - F.col("_c"), "_hi": F.col("_cum") - 1})


def imputed_quartiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles ``q1``, ``median`` and ``q3`` per group as they are once its nulls are filled with its median.

    Filled values stand in the middle of the order and leave the median where it is.  So one ranking of the values
    that are there, and the number of nulls, tell all three.  Groups without any value or with a null key do not appear.
    """
    nulls = df.groupBy(*keys).agg(F.count_if(F.col(value).isNull()).alias("_m"))
    ranked = ranked_values(df, keys, value, spread=True).join(nulls, keys)
    middle = F.floor((F.col("_n") - 1) / 2)

    def at(rank, name):
        """The value of that rank after filling; null among the filled ones."""
        own = F.when(rank <= middle, rank).when(rank > middle + F.col("_m"), rank - F.col("_m"))
        return _pick(own, name)

    aggs = [_pick(middle, "_low"), _pick(F.floor(F.col("_n") / 2), "_high")]
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        position = (F.col("_n") + F.col("_m") - 1).cast("double") * p
        aggs += [at(F.floor(position), f"_{name}_a"), at(F.ceil(position), f"_{name}_b"), F.max(position - F.floor(position)).alias(f"_{name}_f")]
    median = F.col("_low") + (F.col("_high") - F.col("_low")) * 0.5

    def between(name):
        low, high = F.coalesce(f"_{name}_a", median), F.coalesce(f"_{name}_b", median)
        return (low + (high - low) * F.col(f"_{name}_f")).alias(name)

    return ranked.groupBy(*keys).agg(*aggs).select(*keys, between("q1"), median.alias("median"), between("q3"))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    spread: bool = False) -> DataFrame:
    """One row per group of ``keys`` with ``n`` (non-null values) and each quantile.

    ``probs`` maps output column names to probabilities in [0, 1].  Groups
    whose values are all null do not appear.  With no keys the result has one
    row (quantiles null and ``n`` 0 when there is no value).  ``spread`` suits
    few groups of near-unique values: it costs a written table of the counts.
    """
    if not keys:
        values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
        first, *others = [_overall_quantile(values, name, p) for name, p in probs.items()]
        for other in others:
            first = first.crossJoin(other.drop("n"))  # one row each
        return first
    ranked = ranked_values(df, keys, value, spread)
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1).cast("double") * float(p)
        aggs.append(_pick(F.floor(pos), f"_{name}_a"))
        aggs.append(_pick(F.ceil(pos), f"_{name}_b"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_f"))
    grouped = ranked.groupBy(*keys).agg(*aggs)
    out = {}
    for name in probs:
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        out[name] = F.when(f == 0, a).otherwise(a + (b - a) * f)
    result = grouped.withColumns(out).select(*keys, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), *probs.keys())
    return result


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, keys, value, {name: 0.5}).drop("n")


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with rank error about ``1 / accuracy`` of the group size.

    Uses Spark's mergeable quantile summaries: bounded memory per group, partial
    aggregation before the shuffle.  Each result is a value of the group.
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value).cast("double"), [probs[n] for n in names], accuracy)
    grouped = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
