"""Revenue estimates for games whose figure is missing, learned from the games that have one.

Revenue follows price and audience about as a product of powers, so the logarithms are fitted by least squares, for
free games apart from others.  Games are dealt to folds by id, and each is estimated by a fit on the other folds: its
own revenue has no part in its estimate, which makes the estimates of known games a fair test.

The fits need only sums over the games.  Logarithms are taken in whole thousandths, so those sums are exact and
don't depend on the order in which Spark adds them.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.plans.base import scoped
from playlens.session import materialize

log = logging.getLogger(__name__)

FOLDS = 10
LEAST_GAMES = 30  # a fit on fewer games gives way to the mean of all others
UNIT = 1000  # parts of one in a logarithm


def is_known(revenue: str) -> Column:
    return F.coalesce((F.col(revenue) >= 0) & (F.col(revenue) < float("inf")), F.lit(False))


def _log_units(value: Column) -> Column:
    return F.floor(F.log1p(value) * UNIT).cast("long")


def _described(games: DataFrame) -> tuple[DataFrame, list[str]]:
    """Games with their fold, terms of the fit and known log revenue ``_y``; a field that is missing or no amount has a term of its own."""
    fields = {"price": F.col("price"), "reviews": F.try_add(F.col("positive"), F.col("negative")),
              "recommendations": F.col("recommendations"), "peak_ccu": F.col("peak_ccu")}
    terms = {"_x0": F.lit(UNIT).cast("long")}
    for value in fields.values():
        value = value.cast("double")
        usable = F.coalesce((value >= 0) & (value < float("inf")), F.lit(False))
        terms[f"_x{len(terms)}"] = F.when(usable, _log_units(value)).otherwise(0).cast("long")
        terms[f"_x{len(terms)}"] = F.when(usable, 0).otherwise(UNIT).cast("long")
    rows = games.select(
        "app_id", "name", F.col("estimated_revenue").alias("revenue"),
        F.pmod(F.xxhash64("app_id"), F.lit(FOLDS)).cast("int").alias("_fold"), F.coalesce(F.col("price") == 0, F.lit(False)).alias("_free"),
        F.when(is_known("estimated_revenue"), _log_units(F.col("estimated_revenue"))).alias("_y"), *[x.alias(c) for c, x in terms.items()])
    return rows, list(terms)


def _fits(sums: list, terms: list[str]) -> list[tuple]:
    """Per fold and kind of game: coefficients from the other folds' sums, and the largest log revenue there."""
    size, fits = len(terms), []
    for free in (False, True):
        for fold in range(FOLDS):
            others = [r for r in sums if r["_free"] == free and r["_fold"] != fold]
            if sum(r["games"] for r in others) < LEAST_GAMES:
                continue
            squares, products = np.zeros((size, size)), np.zeros(size)
            for i in range(size):
                products[i] = sum(r[f"y_{i}"] for r in others)
                for j in range(i, size):
                    squares[i, j] = squares[j, i] = sum(r[f"x_{i}_{j}"] for r in others)
            # One game's worth of doubt on each term keeps the fit defined where a term never varies.
            coefficients = np.linalg.solve(squares + np.eye(size) * UNIT**2 * 1.0, products)
            fits.append((fold, free, [float(c) for c in coefficients], max(r["top"] for r in others)))
    return fits


def estimate_revenue(games: DataFrame) -> DataFrame:
    """Each game with its catalogue revenue and an estimate from other games; null only if no other has a known revenue."""
    rows, terms = _described(games)
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.where("_y is not null").groupBy("_fold", "_free").agg(
        F.count(F.lit(1)).alias("games"), F.sum("_y").alias("total"), F.max("_y").alias("top"),
        *[F.sum(F.col(x) * F.col("_y")).alias(f"y_{i}") for i, x in enumerate(terms)],
        *[F.sum(F.col(terms[i]) * F.col(terms[j])).alias(f"x_{i}_{j}") for i, j in pairs]).collect()  # two rows a fold

    fits = games.sparkSession.createDataFrame(_fits(sums, terms), "_fold int, _free boolean, _c array<double>, _top long")
    fitted = sum((F.col("_c")[i] * F.col(x) for i, x in enumerate(terms)), F.lit(0.0))
    known = F.col("_y").isNotNull().cast("long")
    mean = F.try_divide(F.lit(sum(r["total"] for r in sums)) - F.coalesce("_y", F.lit(0)), F.lit(sum(r["games"] for r in sums)) - known)
    # No estimate lies above all games that it was learned from.
    level = F.when(F.col("_c").isNull(), mean).otherwise(F.greatest(F.lit(0.0), F.least(fitted, F.col("_top").cast("double"))))
    return rows.join(F.broadcast(fits), ["_fold", "_free"], "left").select("app_id", "name", "revenue", F.round(F.expm1(level / UNIT), 2).alias("estimate"))


def estimate_error(estimates: DataFrame) -> DataFrame:
    """One row: games with a known revenue, and the mean distance of their estimates on the log scale."""
    distance = F.abs(F.log1p("estimate") - F.log1p("revenue"))
    return estimates.where(is_known("revenue")).agg(F.count("estimate").alias("games"), F.avg(distance).alias("mean_error"))


def estimate_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimate revenues, write them as a table, and log how far they are off where the revenue is known."""
    estimates = materialize(estimate_revenue(scoped(spark, root)), "revenue_estimates")
    error = estimate_error(estimates).first()
    log.info("revenue estimates: mean log error %s over %s games", error["mean_error"], error["games"])
    return estimates
