"""Exact density clustering (DBSCAN) on low-dimensional weighted points.

The space is cut into cells of side ``eps / sqrt(d)``, so any two points of
one cell lie within ``eps`` of each other.  Most decisions are then taken
between a point and a whole cell, using the bounding box of the cell's
points: when the farthest corner of the box is within ``eps`` every point of
the cell is, and when the nearest face is beyond ``eps`` none is.  Only the
undecided point-cell rows are expanded to point pairs, so a dense region
costs one row per point and neighbouring cell, not one per pair of points.

1. Core points: a cell holding ``min_samples`` weight makes all its points
   core.  A point of a lighter cell adds up whole cells inside its ball and
   counts the points of partly covered cells one by one.
2. Clusters: core points of one cell share a cluster.  Two core cells are
   linked when some core point of one lies within ``eps`` of some core point
   of the other.  Cells meet in tiles, each cell as one row: its outermost
   points, two for each axis, find most links.  Points are compared only
   between close cells which these links leave in different components.
   Clusters are the connected components of the cell graph.
3. Border points: a non-core point within ``eps`` of a core point takes the
   smallest cluster number among such core points; the rest are noise.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.components import connected_components
from playlens.operators.prefix import running_total
from playlens.session import materialize

# Cells are a hair narrower than eps / sqrt(d) so rounding never makes a
# cell's diameter exceed eps; box tests leave the same slack on each side.
_SLACK = 1e-9
# Cells of a tile along each axis; at least twice as many as a neighbour can be away.
_TILE = 16


def _offsets(dim: int, reach: int, skip_origin: bool = False) -> Column:
    rows = [o for o in itertools.product(range(-reach, reach + 1), repeat=dim) if not (skip_origin and not any(o))]
    return F.array(*[F.struct(*[F.lit(v).cast("long").alias(f"o{i}") for i, v in enumerate(o)]) for o in rows])


def _box_distances(dim: int) -> tuple[Column, Column]:
    """Nearest and farthest distance from point ``x{i}`` to the box ``[lo{i}, hi{i}]``."""
    near = far = None
    for i in range(dim):
        x, lo, hi = F.col(f"x{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        gap = F.greatest(lo - x, x - hi, F.lit(0.0))
        span = F.greatest(F.abs(x - lo), F.abs(x - hi))
        near = gap * gap if near is None else near + gap * gap
        far = span * span if far is None else far + span * span
    return F.sqrt(near), F.sqrt(far)


def _point_distance(dim: int) -> Column:
    total = None
    for i in range(dim):
        d = F.col(f"x{i}") - F.col(f"y{i}")
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def _neighbour_cells(points: DataFrame, dim: int, reach: int, side: float, eps: float,
                     skip_origin: bool = False) -> DataFrame:
    """Each point once per cell whose grid box comes within ``eps`` of it, as ``n{i}`` keys.

    Cells up to ``reach`` away are tried and the ones out of range are dropped
    before any shuffle, which removes about half of them.
    """
    shifted = points.select("*", F.explode(_offsets(dim, reach, skip_origin)).alias("_o"))
    shifted = shifted.select(*points.columns, *[(F.col(f"c{i}") + F.col(f"_o.o{i}")).alias(f"n{i}") for i in range(dim)])
    gap = None
    for i in range(dim):
        lo = F.col(f"n{i}") * F.lit(side)
        d = F.greatest(lo - F.col(f"x{i}"), F.col(f"x{i}") - (lo + F.lit(side)), F.lit(0.0))
        gap = d * d if gap is None else gap + d * d
    return shifted.where(F.sqrt(gap) <= F.lit(eps * (1.0 + _SLACK)))


def _boxes(points: DataFrame, dim: int, extra: list[Column]) -> DataFrame:
    """Per cell: bounding box of its points (``lo{i}``, ``hi{i}``) and ``extra`` aggregates, keyed ``n{i}``."""
    aggs = [F.min(f"x{i}").alias(f"lo{i}") for i in range(dim)] + [F.max(f"x{i}").alias(f"hi{i}") for i in range(dim)]
    boxes = points.groupBy(*[f"c{i}" for i in range(dim)]).agg(*aggs, *extra)
    return boxes.select(*[F.col(f"c{i}").alias(f"n{i}") for i in range(dim)], *[c for c in boxes.columns if c[0] != "c"])


def _targets(points: DataFrame, dim: int, names: list[str]) -> DataFrame:
    """Points as pair targets keyed by their cell ``n{i}``, coordinates ``y{i}``."""
    return points.select(*[F.col(f"c{i}").alias(f"n{i}") for i in range(dim)],
                         *[F.col(f"x{i}").alias(f"y{i}") for i in range(dim)], *names)


def _in_tiles(cells: DataFrame, dim: int, reach: int):
    """Cells grouped by ``tile``: those in it and those up to ``reach`` around it."""
    corners = [F.array(*[F.floor((F.col(f"n{i}") + F.lit(s)) / F.lit(_TILE)) for i, s in enumerate(shift)])
               for shift in itertools.product((-reach, reach), repeat=dim)]
    return cells.withColumn("tile", F.explode(F.array_distinct(F.array(*corners)))).groupBy("tile")


def _columns(table: pa.Table, name: str, dim: int) -> np.ndarray:
    return np.stack([table[f"{name}{i}"].to_numpy() for i in range(dim)], axis=1)


def _close_cells(tile: pa.Table, dim: int, reach: int, within: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of cells whose boxes come ``within`` that distance; over all tiles, each pair comes once."""
    cell, low, high = (_columns(tile, name, dim) for name in ("n", "lo", "hi"))
    own = np.flatnonzero((cell // _TILE == tile["tile"][0].as_py()).all(axis=1))
    place = cell - cell.min(axis=0) + reach
    at = np.full(place.max(axis=0) + reach + 1, -1)
    at[tuple(place.T)] = np.arange(len(cell))
    for offset in itertools.product(range(-reach, reach + 1), repeat=dim):
        if offset > (0,) * dim:
            other = at[tuple((place[own] + offset).T)]
            a, b = own[other >= 0], other[other >= 0]
            gap = np.maximum(np.maximum(low[a] - high[b], low[b] - high[a]), 0)
            close = np.sqrt((gap**2).sum(axis=1)) <= within
            yield a[close], b[close]


def _lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the lowest row that the links ``a - b`` lead to."""
    lowest = np.arange(count)
    while True:  # rows only fall
        low, found = np.minimum(lowest[a], lowest[b]), lowest.copy()
        np.minimum.at(found, lowest[a], low)
        np.minimum.at(found, lowest[b], low)
        found = found[found]
        if (found == lowest).all():
            return lowest
        lowest = found


def _outer_links(cells: DataFrame, dim: int, reach: int, eps: float) -> DataFrame:
    """Links ``src, dst`` that join all cells of a tile whose outermost points lead to each other."""
    def link(tile: pa.Table) -> pa.Table:
        outer = tile["_outer"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1, dim)
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in _close_cells(tile, dim, reach, eps * (1.0 + _SLACK)):
            away = np.sqrt(((outer[a][:, :, None] - outer[b][:, None]) ** 2).sum(axis=-1))
            pairs.append(np.stack([a, b])[:, (away <= eps).any(axis=(1, 2))])
        lowest = _lowest_linked(len(tile), *np.concatenate(pairs, axis=1))
        node, joined = tile["_node"].to_numpy(), lowest != np.arange(len(tile))
        return pa.table({"src": node[joined], "dst": node[lowest[joined]]})

    kind = cells.schema["_node"].dataType.simpleString()
    return _in_tiles(cells, dim, reach).applyInArrow(link, f"src {kind}, dst {kind}")


def _cells_apart(cells: DataFrame, dim: int, reach: int, eps: float) -> DataFrame:
    """Close cells of different components: ``node, other`` and the other's box, in both directions."""
    ends = [f"{end}{i}" for end in ("lo", "hi") for i in range(dim)]

    def part(tile: pa.Table) -> pa.Table:
        component, found = tile["component"].to_numpy(), [np.zeros((2, 0), np.int64)]
        for a, b in _close_cells(tile, dim, reach, eps * (1.0 + _SLACK)):
            found.append(np.stack([a, b])[:, component[a] != component[b]])
        a, b = np.concatenate(found, axis=1)
        one, two = tile.take(np.concatenate([a, b])), tile.take(np.concatenate([b, a]))
        return pa.table({"node": one["_node"], "other": two["_node"], **{e: two[e] for e in ends}})

    kind = cells.schema["_node"].dataType.simpleString()
    return _in_tiles(cells, dim, reach).applyInArrow(part, f"node {kind}, other {kind}, {', '.join(f'{e} double' for e in ends)}")


def dbscan_points(points: DataFrame, eps: float, min_samples: int, dim: int) -> DataFrame:
    """Density labels of weighted points ``pid, vec, w``: ``pid, cluster, core`` (noise is -1).

    A core point has ``min_samples`` weight within ``eps``, itself included.
    Clusters are numbered from 0 in the order of their smallest core ``pid``.
    With a radius of 0 only equal vectors are neighbours, and a point is a cluster of its own or noise.
    """
    if eps == 0:
        cores = running_total(points.where(F.col("w") >= min_samples).select("pid"), [F.col("pid")], None, rank_col="_rank")
        return points.select("pid").join(cores, "pid", "left").select(
            "pid", (F.coalesce("_rank", F.lit(0)) - 1).cast("int").alias("cluster"), F.col("_rank").isNotNull().alias("core"))
    side = eps / math.sqrt(dim) * (1.0 - _SLACK)
    inside, outside = eps * (1.0 - _SLACK), eps * (1.0 + _SLACK)
    reach = math.ceil(eps / side)
    keys = [f"n{i}" for i in range(dim)]
    xs = [f"x{i}" for i in range(dim)]
    cells = [f"c{i}" for i in range(dim)]
    base = materialize(points.select(
        "pid", "w", *[F.col("vec")[i].cast("double").alias(f"x{i}") for i in range(dim)],
        *[F.floor(F.col("vec")[i] / F.lit(side)).cast("long").alias(f"c{i}") for i in range(dim)]), "dbscan_points")
    weights = base.groupBy(*cells).agg(F.sum("w").alias("_cw"))

    # 1. Core points.
    light = base.join(weights.where(F.col("_cw") < min_samples), cells).select("pid", *xs, *cells)
    rows = _neighbour_cells(light, dim, reach, side, eps).join(_boxes(base, dim, [F.sum("w").alias("_nw")]), keys)
    near, far = _box_distances(dim)
    rows = rows.withColumns({"_near": near, "_far": far})
    whole = rows.where(F.col("_far") <= inside).groupBy("pid").agg(F.sum("_nw").alias("_n"))
    partial = rows.where((F.col("_far") > inside) & (F.col("_near") <= outside)).select("pid", *xs, *keys)
    counted = partial.join(_targets(base, dim, [F.col("w").alias("_tw")]), keys).where(
        _point_distance(dim) <= eps).groupBy("pid").agg(F.sum("_tw").alias("_n"))
    reached = whole.unionByName(counted).groupBy("pid").agg(F.sum("_n").alias("_n"))
    light_core = reached.where(F.col("_n") >= min_samples).select("pid", F.lit(True).alias("_core"))
    flagged = base.join(weights, cells).join(light_core, "pid", "left").withColumn(
        "core", (F.col("_cw") >= min_samples) | F.coalesce(F.col("_core"), F.lit(False)))
    flagged = materialize(flagged.select("pid", *xs, *cells, "core"), "dbscan_flags")

    # 2. Clusters of core cells.
    core = flagged.where("core")
    outer = F.flatten(F.array(*[end(F.array(*xs), x) for end in (F.min_by, F.max_by) for x in xs]))
    core_cells = materialize(_boxes(core, dim, [F.min("pid").alias("_node"), outer.alias("_outer")]), "dbscan_cells")
    core_boxes = core_cells.drop("_outer")
    nodes = core_boxes.select(*keys, "_node")
    own = core.join(nodes.select(*[F.col(k).alias(c) for k, c in zip(keys, cells)], F.col("_node").alias("node")), cells)
    ids = nodes.select(F.col("_node").alias("id"))
    joined = materialize(connected_components(ids, _outer_links(core_cells, dim, reach, eps)), "dbscan_joined")
    apart = materialize(_cells_apart(core_boxes.join(joined.withColumnRenamed("id", "_node"), "_node"), dim, reach, eps), "dbscan_apart")
    facing = own.join(apart, "node").where(near <= outside).select("node", "other", *xs)
    facing = materialize(facing, "dbscan_facing")
    across = facing.where("node > other").select(
        F.col("other").alias("node"), F.col("node").alias("other"), *[F.col(x).alias(f"y{i}") for i, x in enumerate(xs)])
    met = facing.where("node < other").join(across, ["node", "other"]).where(_point_distance(dim) <= eps).select(
        F.col("node").alias("src"), F.col("other").alias("dst")).distinct()
    met = materialize(met, "dbscan_met")
    stars = joined.select(F.col("id").alias("src"), F.col("component").alias("dst"))
    comps = joined if met.isEmpty() else connected_components(ids, stars.unionByName(met))
    numbered = running_total(comps.select("component").distinct(), [F.col("component")], None,
                             rank_col="_rank").select("component", (F.col("_rank") - 1).cast("int").alias("cluster"))
    node_cluster = comps.join(numbered, "component").select(F.col("id").alias("_node"), "cluster")
    core_labels = own.join(node_cluster.withColumnRenamed("_node", "node"), "node").select("pid", "cluster")

    # 3. Border points.
    cluster_boxes = core_boxes.join(node_cluster, "_node")
    loose = flagged.where(~F.col("core")).select("pid", *xs, *cells)
    # Shuffled by name: Spark's estimate leaves out that each point has a row for every cell around it.
    rows = _neighbour_cells(loose, dim, reach, side, eps).join(cluster_boxes.hint("merge"), keys).withColumns({"_near": near, "_far": far})
    held = rows.where(F.col("_far") <= inside).select("pid", "cluster")
    probe = rows.where((F.col("_far") > inside) & (F.col("_near") <= outside)).select("pid", "cluster", *xs, *keys)
    touched = probe.join(_targets(core, dim, []), keys).where(_point_distance(dim) <= eps).select("pid", "cluster")
    border = held.unionByName(touched).groupBy("pid").agg(F.min("cluster").alias("cluster"))

    labels = core_labels.unionByName(border)
    return flagged.select("pid", "core").join(labels, "pid", "left").select(
        "pid", F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("cluster"), "core")
