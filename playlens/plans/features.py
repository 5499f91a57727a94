"""Game feature vectors for clustering and similarity.

Feature games are scoped, released (not early access) games with a name, a
price and a peak audience.  Each gets seven numeric measures (log-scaled
where skewed, nulls imputed with the median) and 0/1 flags for the most
frequent genres and tags.  Every column is robust-scaled, and the centred
matrix is projected on its first principal components.

All statistics are Spark aggregates over the feature games, written once
as a table in the shared checkpoint folder; only model parameters (medians,
quartiles, means and the loading matrix, one number per column) reach the
driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.quantiles import imputed_quartiles
from playlens.operators.relational import member_counts, top_n
from playlens.plans.base import scoped
from playlens.session import materialize

LOG_COLUMNS = ("price", "peak_ccu", "recommendations", "avg_playtime")
NUMERIC = ("log_price", "log_ccu", "metacritic", "user_score", "log_recommendations", "log_playtime", "is_f2p")


@dataclass
class FeatureModel:
    """Fitted parameters of the feature pipeline."""

    columns: list
    medians: dict
    centres: dict
    scales: dict
    means: dict
    loadings: np.ndarray  # columns x components


def feature_games(games: DataFrame) -> DataFrame:
    """Games eligible for clustering: released, named, priced, with an audience figure."""
    return games.where(
        ~F.col("early_access") & F.col("name").isNotNull() & F.col("price").isNotNull()
        & F.col("peak_ccu").isNotNull())


def _numeric(games: DataFrame) -> DataFrame:
    return games.select(
        "app_id", "name", "genres", "tags",
        F.log1p("price").alias("log_price"), F.log1p("peak_ccu").alias("log_ccu"),
        F.col("metacritic").cast("double").alias("metacritic"), F.col("user_score").cast("double").alias("user_score"),
        F.log1p("recommendations").alias("log_recommendations"), F.log1p("avg_playtime").alias("log_playtime"),
        F.when(F.col("price") == 0, 1.0).otherwise(0.0).alias("is_f2p"),
    )


def _quartiles_by_column(df: DataFrame, cols) -> dict:
    """Exact quartiles of each column with nulls as its median, as ``{column: {name: value}}`` (one small row per column)."""
    long = df.select(*[F.col(c).cast("double") for c in cols]).unpivot([], list(cols), "column", "value")
    return {r["column"]: r.asDict() for r in imputed_quartiles(long, ["column"], "value").collect()}


def _flag_quantiles(df: DataFrame, cols, probs) -> dict:
    """Exact quantiles of 0/1 columns without nulls, from the number of ones in each."""
    if not cols:
        return {}
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in cols]).first()

    def at(zeros, p):
        position = p * (row["_n"] - 1)
        low, high = float(math.floor(position) >= zeros), float(math.ceil(position) >= zeros)
        return low + (high - low) * (position - math.floor(position))

    return {c: {name: at(row["_n"] - row[c], p) for name, p in probs.items()} for c in cols}


def _vocabulary(games: DataFrame, col: str, n: int) -> list:
    counts = member_counts(games.select(col), col, "member", "occ")
    # At most ``n`` names reach the driver.
    return [r["member"] for r in top_n(counts, n, [F.desc("occ"), F.asc("member")]).collect()]


def _flag_name(prefix: str, i: int) -> str:
    return f"{prefix}_{i:02d}"


def fit_features(games: DataFrame, top_genres: int = 20, top_tags: int = 30, k: int = 3):
    """Fit the feature pipeline on feature games; return (scaled rows, model)."""
    # Every statistic below reads the feature games again: write them once.
    base = materialize(_numeric(feature_games(games)), "feature_games")
    numeric = _quartiles_by_column(base, NUMERIC)
    medians = {c: v["median"] for c, v in numeric.items()}
    imputed = base.withColumns({c: F.coalesce(F.col(c), F.lit(medians.get(c))) for c in NUMERIC})

    genres = _vocabulary(base, "genres", top_genres)
    tags = _vocabulary(base, "tags", top_tags)
    flags = {}
    for i, g in enumerate(genres):
        flags[_flag_name("genre", i)] = F.array_contains("genres", g).cast("double")
    for i, t in enumerate(tags):
        flags[_flag_name("tag", i)] = F.array_contains("tags", t).cast("double")
    wide = imputed.withColumns(flags) if flags else imputed
    columns = list(NUMERIC) + list(flags)

    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    qs = numeric | _flag_quantiles(wide, list(flags), quartiles)
    centres = {c: qs[c]["median"] for c in columns}
    scales = {c: (qs[c]["q3"] - qs[c]["q1"]) or 1.0 for c in columns}
    scaled = wide.select("app_id", "name", *[((F.col(c) - centres[c]) / scales[c]).alias(c) for c in columns])
    scaled = materialize(scaled, "scaled_features")

    means_row = scaled.agg(*[F.avg(c).alias(c) for c in columns]).first()
    means = {c: means_row[c] for c in columns}
    vectors = VectorAssembler(inputCols=columns, outputCol="_x").transform(scaled)
    pc = np.array(PCA(k=min(k, len(columns)), inputCol="_x", outputCol="_pca").fit(vectors).pc.toArray())
    # Sign convention: each component's largest-magnitude loading is positive.
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    model = FeatureModel(columns, medians, centres, scales, means, pc)
    return scaled, model


def project(scaled: DataFrame, model: FeatureModel) -> DataFrame:
    """Scores of the centred scaled rows on the fitted components, as ``features``."""
    comps = []
    for j in range(model.loadings.shape[1]):
        expr = F.lit(0.0)
        for i, c in enumerate(model.columns):
            w = float(model.loadings[i, j])
            if w != 0.0:
                expr = expr + (F.col(c) - F.lit(model.means[c])) * F.lit(w)
        comps.append(expr)
    return scaled.select("app_id", "name", F.array(*comps).alias("features"))


def prepare_features(games: DataFrame, top_genres: int = 20, top_tags: int = 30, k: int = 3) -> DataFrame:
    scaled, model = fit_features(games, top_genres, top_tags, k)
    return project(scaled, model)


def game_features_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_features(scoped(spark, root))
