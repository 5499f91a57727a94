"""Distance from each weighted point to its k-th weight, exactly, in blocks of neighbouring points.

Space is halved at medians of a sample until a block holds about ``BLOCK`` points, so dense regions get small blocks and
sparse ones large.  The sample only says where to cut; every point takes part.

1. Each block is one group, together with the points close around it: about as far as weight ``k`` reaches in the sample.
   For most points that settles the distance, and for the others it bounds it.
2. Those others visit each block whose box lies within that bound, and bring back their nearest distances there.

What is shuffled grows with the number of points, not with how many of them lie close together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.session import materialize

BLOCK = 2048
# Halvings of space at most, and points of the sample for each block.
_DEPTH, _SAMPLED = 14, 32
_CHUNK = 1 << 19
# Points of a block that look for other blocks together.
_TOGETHER = 64
# Rounding must not hide a box that just touches a point's bound.
_SLACK = 1.0 + 1e-9


def _cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value of each cut, as a heap: the parts of cut ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""
    axis, value = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
    parts = {0: sample}
    for node in range(len(axis)):
        part = parts.pop(node)
        if len(part) > 1:
            middle = np.median(part, axis=0)
            share = (part < middle).mean(axis=0)
            # The longest side is cut, unless too many points share its median.
            axis[node] = np.argmax(np.where(share > 0.3, np.ptp(part, axis=0) + 1e-300, 0) + share * 1e-300)
            value[node] = middle[axis[node]]
        left = part[:, axis[node]] < value[node]
        if 2 * node + 1 < len(axis):
            parts[2 * node + 1], parts[2 * node + 2] = part[left], part[~left]
    return axis, value


def _part_of(x: np.ndarray, axis: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The last part of the heap of cuts that each point falls into."""
    node = np.zeros(len(x), np.int64)
    for _ in range(len(axis).bit_length()):
        node = 2 * node + 1 + (x[np.arange(len(x)), axis[node]] >= value[node])
    return node


def _margins(sample: np.ndarray, axis: np.ndarray, value: np.ndarray, nth: int) -> np.ndarray:
    """How far around each part of the heap its group looks: 1.5 times the usual distance to the ``nth`` sampled point.

    A part that is cut further has the largest margin of its own parts.
    """
    margin, part = np.zeros(2 * len(axis) + 1), _part_of(sample, axis, value)
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        away = np.sqrt(((sample[rows[:_SAMPLED], None] - sample[rows]) ** 2).sum(axis=2))
        margin[part[rows[0]]] = 1.5 * np.median(np.sort(away, axis=1)[:, min(nth, len(rows) - 1)])
    for node in reversed(range(len(axis))):
        margin[node] = margin[2 * node + 1:2 * node + 3].max()
    return np.nan_to_num(margin)


def in_blocks(points: DataFrame, xs: list[str], k: int) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """``points`` with the number of their ``block``, as a table; the same with a row for each block close to a point; the margins.

    In the second one ``home`` is the point's own block.  It lies in every other block that is no farther away than the margins of both.
    """
    count = points.count()
    depth = min(_DEPTH, max(0, math.ceil(math.log2(max(count, 1) / BLOCK))))
    share = min(1.0, _SAMPLED * 2**depth / max(count, 1))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(3), *xs), 11) / F.lit(float(1 << 53)) < share
    sample = points.where(drawn).select(*xs).toArrow()  # ``_SAMPLED`` rows for each block
    sample = np.stack([sample[x].to_numpy() for x in xs], axis=1)
    axis, value = _cuts(sample, depth)
    margin = _margins(sample, axis, value, math.ceil(k * share))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy() for c in xs], axis=1)
            yield batch.append_column("block", pa.array(_part_of(x, axis, value)))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, home = np.stack([batch.column(c).to_numpy() for c in xs], axis=1), batch.column("block").to_numpy()
            row, part, away = np.arange(len(x)), np.zeros(len(x), np.int64), np.zeros(len(x))
            for level in range(1, depth + 1):
                beyond, found = x[row, axis[part]] - value[part], []
                for half, outside in ((2 * part + 1, beyond), (2 * part + 2, -beyond)):
                    far = np.maximum(away, outside)
                    own = half == (home[row] + 1 >> depth - level) - 1
                    near = own | (far <= np.minimum(margin[home[row]], margin[half]))
                    found.append((row[near], half[near], np.where(own, 0, far)[near]))
                row, part, away = (np.concatenate(f) for f in zip(*found))
            copies = batch.take(pa.array(row))
            yield copies.set_column(copies.schema.get_field_index("block"), "home", copies["block"]).append_column("block", pa.array(part))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    placed = materialize(points.mapInArrow(place, f"{kinds}, block long"), "point_blocks")
    return placed, placed.mapInArrow(spread, f"{kinds}, home long, block long"), margin


def _nearest(seekers: pa.Table, block: pa.Table, xs: list[str], k: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some seekers at a time: distances to their nearest other points of the block, rising, and the weights up to each."""
    pid, weight = block["pid"].to_numpy(), block["w"].to_numpy()
    places, own = [block[x].to_numpy() for x in xs], seekers["pid"].to_numpy()
    seeking = [seekers[x].to_numpy() for x in xs]
    some, kept = max(1, _CHUNK // max(len(pid), 1)), min(k, len(pid))
    for first in range(0, len(own), some):
        rows = slice(first, first + some)
        distance = np.sqrt(sum((s[rows, None] - p) ** 2 for s, p in zip(seeking, places)))
        distance[own[rows, None] == pid] = np.inf
        near = np.argpartition(distance, kept - 1, axis=1)[:, :kept]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(distance, near, 1), axis=1), 1)
        found = np.take_along_axis(distance, near, 1)
        yield rows, found, np.cumsum(np.where(np.isfinite(found), weight[near], 0), axis=1)


def kth_distances(points: DataFrame, k: int, dim: int, own: Column) -> DataFrame:
    """``pid, kdist`` for weighted points ``pid, vec, w`` with different vectors: the smallest distance that holds weight ``k``.

    ``own`` is the weight that a point itself adds at distance 0.  ``kdist`` is null where the whole table holds less.
    """
    xs = [f"x{i}" for i in range(dim)]
    placed = points.select("pid", "w", (F.lit(k) - own).cast("long").alias("need"), *[F.col("vec")[i].cast("double").alias(x) for i, x in enumerate(xs)])
    base, spread, margin = in_blocks(placed, xs, k)
    ends = [f(x).alias(f"{name}{x}") for name, f in (("low_", F.min), ("high_", F.max)) for x in xs]
    boxes = base.groupBy("block").agg(F.sum("w").alias("weight"), *ends).toArrow()  # at most 2 ** _DEPTH rows
    names, held = boxes["block"].to_numpy(), boxes["weight"].to_numpy()
    low, high = (np.stack([boxes[f"{end}{x}"].to_numpy() for x in xs], axis=1) if len(boxes) else np.zeros((0, dim)) for end in ("low_", "high_"))
    pid_type = base.schema["pid"].dataType.simpleString()

    def bound(group: pa.Table) -> pa.Table:
        number = group["block"][0].as_py()
        block = group.filter(pa.array(group["home"].to_numpy() == number))
        need = block["need"].to_numpy()
        x = np.stack([block[c].to_numpy() for c in xs], axis=1)
        far, visits = np.zeros(len(x)), [np.zeros(0, np.int64)] * len(x)
        for rows, found, weights in _nearest(block, group, xs, k) if len(x) else ():
            reached = weights >= need[rows, None]
            limit = np.where(reached.any(axis=1), found[np.arange(len(found)), reached.argmax(axis=1)], np.inf)
            far[rows] = np.where(need[rows] <= 0, 0.0, limit)
        mine = names == number
        between = np.sqrt((np.maximum(np.maximum(low - high[mine], low[mine] - high), 0) ** 2).sum(axis=1)) if len(x) else np.zeros(0)
        looked = np.minimum(margin[names], margin[number])
        rising = np.argsort(far)  # points with similar bounds together: most of them have few blocks to look at
        for first in range(0, len(x), _TOGETHER):
            rows = rising[first:first + _TOGETHER]
            close = np.flatnonzero(~(between > far[rows].max() * _SLACK) & ~mine)
            under, over = low[close] - x[rows, None], x[rows, None] - high[close]
            # A block that holds enough weight bounds the distance by its farthest corner.
            corner = np.where(held[close] >= need[rows, None], np.sqrt((np.minimum(under, over) ** 2).sum(axis=2)) * _SLACK, np.inf)
            far[rows] = np.fmin(far[rows], corner.min(axis=1, initial=np.inf))
            limit = far[rows, None] * _SLACK
            touched = (np.sqrt((np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)) <= limit) & (need[rows, None] > 0)
            for i in np.flatnonzero((touched & (looked[close] < limit)).any(axis=1)):
                visits[rows[i]] = names[close[touched[i]]]
        starts = np.append(0, np.cumsum([len(v) for v in visits]))
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *visits]), pa.int64()))
        return block.select(["pid", "block", "need", *xs]).append_column("bound", pa.array(far)).append_column("visits", lists)

    bounded = spread.groupBy("block").applyInArrow(bound, f"pid {pid_type}, block long, need long, {', '.join(f'{x} double' for x in xs)}, bound double, visits array<long>")
    bounded = materialize(bounded, "point_bounds")

    def visit(seekers: pa.Table, block: pa.Table) -> pa.Table:
        limit, need = seekers["bound"].to_numpy(), seekers["need"].to_numpy()
        lists, sizes = [np.zeros(0)], [np.zeros(1, np.int64)]
        for rows, found, weights in _nearest(seekers, block, xs, k) if len(seekers) else ():
            upto = np.where(found <= limit[rows, None], np.minimum(weights, need[rows, None]), 0)
            times = np.maximum(np.diff(upto, axis=1, prepend=0), 0)  # a point of weight 3 counts as three
            lists.append(np.repeat(found.ravel(), times.ravel()))
            sizes.append(times.sum(axis=1))
        near = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(lists)))
        return pa.table({"pid": seekers["pid"], "need": seekers["need"], "near": near})

    seekers = bounded.where(F.size("visits") > 0).select("pid", "need", "bound", *xs, F.explode(F.array_append("visits", F.col("block"))).alias("block"))
    brought = seekers.groupBy("block").cogroup(base.select("pid", "w", *xs, "block").groupBy("block")).applyInArrow(visit, f"pid {pid_type}, need long, near array<double>")
    nearest = F.sort_array(F.flatten(F.collect_list("near")))
    merged = brought.groupBy("pid").agg(F.get(nearest, F.first("need").cast("int") - 1).alias("kdist"))
    alone = bounded.where(F.size("visits") == 0).select("pid", F.when(F.col("bound") < float("inf"), F.col("bound")).alias("kdist"))
    return materialize(alone.unionByName(merged), "kth_distances")
