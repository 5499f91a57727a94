"""Signature trees: find which sets of a group are linked, without looking at all pairs.

A set is known by its size and a bitmap with a bit for each hashed member.  A tree node stands for a run of
sets and holds the bitmaps' union, the range of sizes and the fewest bits of any set below it.  Walking the
tree against itself, a pair of nodes is dropped if no set of one can overlap a set of the other as
far as the threshold asks, or if all their sets are linked already.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEAF = 32
FAN_OUT = 8


def reachable(size_a: np.ndarray, size_b: np.ndarray, missing_a: np.ndarray, missing_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets can have a Jaccard similarity of ``percent``, if so many members of each are missing in the other."""
    overlap = np.minimum(size_a - missing_a, size_b - missing_b)
    return (overlap > 0) & ((100 + percent) * overlap >= percent * (size_a + size_b))


def may_link(sizes: np.ndarray, bits: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """For pairs of sets: whether their bitmaps leave room for the similarity.

    A bit that only one of them has stands for at least one member that the other lacks.
    """
    only_a = np.bitwise_count(bits[a] & ~bits[b]).sum(axis=-1, dtype=np.int64)
    only_b = np.bitwise_count(bits[b] & ~bits[a]).sum(axis=-1, dtype=np.int64)
    return reachable(sizes[a], sizes[b], only_a, only_b, percent)


class _Node:
    __slots__ = ("start", "end", "union", "fewest", "smallest", "largest", "children")

    def __init__(self, start: int, end: int, sizes: np.ndarray, bits: np.ndarray, count: np.ndarray):
        self.start, self.end = start, end
        self.union = np.bitwise_or.reduce(bits[start:end])
        self.fewest = int(count[start:end].min())
        self.smallest, self.largest = int(sizes[start]), int(sizes[end - 1])
        step = max(LEAF, -(-(end - start) // FAN_OUT))
        self.children = [] if end - start <= LEAF else [_Node(k, min(k + step, end), sizes, bits, count) for k in range(start, end, step)]

    def may_reach(self, other: _Node, percent: int) -> bool:
        """Whether some set below this node can be similar enough to one below the other."""
        if 100 * self.largest < percent * other.smallest or 100 * other.largest < percent * self.smallest:
            return False
        common = int(np.bitwise_count(self.union & other.union).sum())
        # A set has at least so many bits, and so members, outside the other node's union.
        missing = max(0, self.fewest - common), max(0, other.fewest - common)
        overlap = min(self.largest - missing[0], other.largest - missing[1])
        return (100 + percent) * overlap >= percent * (self.smallest + other.smallest)


def linked(sizes: np.ndarray, bits: np.ndarray, percent: int, verify: Callable[[int, int], bool] | None = None, known: np.ndarray | None = None) -> np.ndarray:
    """Label the sets so that two have equal labels if links join them, directly or over others.

    Sets are linked if ``verify`` says so; without it, if their bitmaps leave room for the similarity.
    Sets with equal ``known`` values are joined from the start.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, bits = sizes[order], bits[order]
    label = np.arange(len(sizes)) if known is None else np.unique(known[order], return_inverse=True)[1]
    root = _Node(0, len(sizes), sizes, bits, np.bitwise_count(bits).sum(axis=1, dtype=np.int64))
    stack = [(root, root)]
    while stack:
        one, two = stack.pop()
        here = label[one.start : one.end], label[two.start : two.end]
        if (here[0] == here[1][0]).all() and (here[1] == here[1][0]).all():
            continue
        if one is not two and not one.may_reach(two, percent):
            continue
        if one.children or two.children:
            if one is two:
                parts = [(a, b) for k, a in enumerate(one.children) for b in one.children[k:]]
            else:
                parts = [(a, b) for a in one.children or [one] for b in two.children or [two]]
            # Nodes against themselves come first: they link the most, and spare later pairs.
            stack += sorted(parts, key=lambda x: x[0] is x[1])
            continue
        a, b = np.meshgrid(np.arange(one.start, one.end), np.arange(two.start, two.end), indexing="ij")
        apart = (a < b) & (label[a] != label[b]) if one is two else label[a] != label[b]
        a, b = a[apart], b[apart]
        room = may_link(sizes, bits, a, b, percent)
        for x, y in zip(a[room].tolist(), b[room].tolist()):
            if label[x] != label[y] and (verify is None or verify(int(order[x]), int(order[y]))):
                label[label == max(label[x], label[y])] = min(label[x], label[y])
    out = np.empty(len(order), np.int64)
    out[order] = label
    return out
