"""Nearest vectors by a block matrix join: int8 product tiles with error bounds, then exact distances for what is left.

Vectors are scaled to length 1 and rounded to int8 steps.  Queries and candidates are packed into blocks; every
pair of blocks is a tile, joined on its own key and so computed by any task.  A tile's product of small integers is exact in
single precision.  With the lengths of the rounding errors it bounds each true cosine from both
sides: ``|x.y - s_x s_y (q_x.q_y)| <= |e_x| + |e_y| + |e_x| |e_y|``.  A candidate whose upper bound lies below the k-th largest
lower bound can't be among the k nearest; the cosines of all others are computed again in double
precision from the original vectors, and the best k of each tile are merged with those of the others.

Cases: vectors that are null, zero, or hold null or non-finite numbers take no part, nor do those of another length than the
queries'; equal cosines go to the smaller id; with fewer than k candidates all are returned; rows equal in id and
vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 5
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
# Products of up to 1,024 int8 pairs stay below 2**24, where single precision is exact.
EXACT_TERMS = 1024


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 steps of the vectors scaled to length 1, the size of a step, and the length of the rounding error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / step[:, None])
    return steps.astype(np.int8), step, np.linalg.norm(unit - steps * step[:, None], axis=1) + 1e-12


def cosines(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Cosine of each query with the candidate in the same row, in double precision."""
    dot = np.einsum("ij,ij->i", queries, candidates)
    return np.clip(dot / (np.sqrt(np.einsum("ij,ij->i", queries, queries)) * np.sqrt(np.einsum("ij,ij->i", candidates, candidates))), -1, 1)


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and cosine of each query's nearest candidates within a tile."""
    q, q_step, q_error = quantise(queries)
    c, c_step, c_error = quantise(candidates)
    found = []
    for first in range(0, len(q), 64):
        rows = slice(first, first + 64)
        product = np.zeros((len(q[rows]), len(c)))
        for k in range(0, q.shape[1], EXACT_TERMS):
            product += q[rows, k : k + EXACT_TERMS].astype(np.float32) @ c[:, k : k + EXACT_TERMS].astype(np.float32).T
        about = product * q_step[rows, None] * c_step
        error = q_error[rows, None] + c_error + q_error[rows, None] * c_error
        own = query_ids[rows, None] == ids
        lower = np.where(own, -np.inf, about - error)
        place = max(0, lower.shape[1] - nearest)
        bound = np.partition(lower, place, axis=1)[:, place]
        row, col = np.nonzero((about + error >= bound[:, None]) & ~own)
        score = cosines(queries[rows][row], candidates[col])
        order = np.lexsort((ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        begin = np.searchsorted(row, np.arange(len(q[rows])))
        best = np.arange(len(row)) - begin[row] < nearest
        found.append((query_ids[rows][row[best]], ids[col[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``nearest`` other vectors of each row that ``is_query`` selects: query_id, rank, id and score."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))
    usable = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    sizes = usable.agg(F.count(F.when(F.col("is_query"), 1)).alias("queries"), F.count(F.lit(1)).alias("rows")).first()
    query_blocks, blocks = 1 + sizes["queries"] // query_block, 1 + sizes["rows"] // candidate_block
    # Each side goes to every tile in its row or column of the grid, so no tile depends on another.
    spread = F.xxhash64("id")
    queries = usable.where("is_query").select(F.pmod(spread, F.lit(query_blocks)).cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("col"), "id", "vector")
    others = usable.select(F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("row"), F.pmod(spread, F.lit(blocks)).cast("int").alias("col"), "id", "vector")

    def matrix(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Ids and vectors by length of vector; copies of a row lie in the same block, and one of them is kept."""
        column = table["vector"].combine_chunks()
        size, ids, flat = np.diff(column.offsets.to_numpy()), table["id"].to_numpy(), column.flatten().to_numpy()
        place = np.repeat(size, size)
        found = {}
        for n in np.unique(size).tolist():
            own, vectors = ids[size == n], flat[place == n].reshape(-1, n)
            order = np.argsort(own, kind="stable")
            again = np.flatnonzero(own[order][1:] == own[order][:-1])
            if len(again):  # ids repeat: look at their vectors too
                shared = np.flatnonzero(np.isin(own, own[order][again]))
                _, first = np.unique(np.column_stack([own[shared].view(np.float64), vectors[shared]]).view(np.uint64), axis=0, return_index=True)
                kept = np.ones(len(own), bool)
                kept[shared] = False
                kept[shared[first]] = True
                own, vectors = own[kept], vectors[kept]
            found[n] = own, vectors
        return found

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if left.num_rows and right.num_rows:
            candidates = matrix(right)
            rows = [tile_nearest(*queries, *candidates[size], nearest) for size, queries in matrix(left).items() if size in candidates]
        ids, found, score = (np.concatenate(x) for x in zip(*rows)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": ids, id_col: found, "score": score})

    pairs = queries.groupBy("row", "col").cogroup(others.groupBy("row", "col")).applyInArrow(tile, f"query_id long, `{id_col}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", id_col, "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
