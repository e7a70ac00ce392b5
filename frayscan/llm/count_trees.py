"""R-tree indexes over the count vectors of sets.

A set's elements are hashed into buckets, and its count vector holds the number of elements per bucket. Within a bucket,
the overlap of two sets cannot exceed the smaller count, so the sum of the element-wise minima is an upper bound on
their total overlap. The same bound applies to the upper corners of two bounding boxes, which prunes entire subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_COORDINATES_PER_STEP = 1 << 21

Pairs = tuple[np.ndarray, np.ndarray]


class _TreeLevel(NamedTuple):
    """Bounding boxes and set size ranges for the nodes at one tree level.

    The children of node `i` are the index range [`children[i]`, `children[i + 1]`) in the level below.
    """

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    children: np.ndarray | None = None

    def parents(self, offsets: np.ndarray) -> _TreeLevel:
        return _TreeLevel(
            np.minimum.reduceat(self.low, offsets),
            np.maximum.reduceat(self.high, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
            np.append(offsets, len(self.low)),
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity is at least `threshold`."""
        minima = np.minimum(self.high[left], self.high[right])
        overlap = minima.sum(axis=1, dtype=np.int64)
        if self.children is None:
            union = self.largest[left] + self.largest[right] - overlap
        else:
            # If two boxes are disjoint along an axis, the gap counts elements that can belong to only one of the sets.
            gaps = (
                np.maximum(np.maximum(self.low[left], self.low[right]), minima) - minima
            )
            overlap = np.minimum(
                overlap, np.minimum(self.largest[left], self.largest[right])
            )
            min_union_size = np.maximum(self.smallest[left], self.smallest[right])
            union = np.maximum(
                overlap + gaps.sum(axis=1, dtype=np.int64), min_union_size
            )
        return overlap * threshold.denominator >= union * threshold.numerator


class CountForest:
    """Bulk-loaded R-trees of equal height, searched together. Tree `t` starts at row `offsets[t]` of `points`."""

    def __init__(self, points: np.ndarray, offsets: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        n_nodes = np.diff(offsets, append=len(points))
        self._order = np.arange(len(points))
        for start, n_points in zip(
            offsets[n_nodes > _FANOUT], n_nodes[n_nodes > _FANOUT]
        ):
            _partition_rows(self._order[start : start + n_points], points, sizes)

        points = points[self._order]
        sizes = sizes[self._order]
        self._levels = [_TreeLevel(points, points, sizes, sizes)]
        while (n_nodes > 1).any():
            index_in_tree = np.arange(n_nodes.sum()) - np.repeat(
                np.cumsum(n_nodes) - n_nodes, n_nodes
            )
            self._levels.append(
                self._levels[-1].parents(np.flatnonzero(index_in_tree % _FANOUT == 0))
            )
            n_nodes = -(-n_nodes // _FANOUT)
        self._step = max(_COORDINATES_PER_STEP // (points.shape[1] * _FANOUT**2), 1)

    def join(
        self, left_trees: np.ndarray, right_trees: np.ndarray, threshold: Fraction
    ) -> Iterator[Pairs]:
        """Yield each candidate row pair that passes the similarity bound exactly once, in bounded-size batches.

        Each pair has one row from a left tree and one from the corresponding right tree, whose index must be greater
        than or equal to that of the left tree.
        """
        return self._descend(len(self._levels) - 1, left_trees, right_trees, threshold)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[Pairs]:
        level = self._levels[height]
        is_candidate = level.may_reach(left, right, threshold) & (
            (left != right) | (height > 0)
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if height == 0:
            yield self._order[left], self._order[right]
            return
        offsets = np.arange(_FANOUT)
        for start in range(0, len(left), self._step):
            lefts = left[start : start + self._step, None, None]
            rights = right[start : start + self._step, None, None]
            a, b = np.broadcast_arrays(
                level.children[lefts] + offsets[:, None],
                level.children[rights] + offsets,
            )
            is_valid = (
                (a < level.children[lefts + 1])
                & (b < level.children[rights + 1])
                & (a <= b)
            )
            yield from self._descend(height - 1, a[is_valid], b[is_valid], threshold)


def _partition_rows(rows: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> None:
    """Reorder `rows` in place for tight bounding boxes, splitting along the widest axis at subtree boundaries."""
    if len(rows) <= _FANOUT:
        return
    spreads = np.ptp(points[rows], axis=0)
    sort_keys = (
        sizes[rows]
        if np.ptp(sizes[rows]) > spreads.max()
        else points[rows, spreads.argmax()]
    )
    rows[:] = rows[np.argsort(sort_keys, kind="stable")]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(rows):
        subtree_size *= _FANOUT
    split_index = -(-len(rows) // subtree_size) // 2 * subtree_size
    _partition_rows(rows[:split_index], points, sizes)
    _partition_rows(rows[split_index:], points, sizes)
