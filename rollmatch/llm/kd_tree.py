"""A k-d tree over count vectors with batched range queries (Bentley, 1975)."""

from typing import NamedTuple

import numpy as np

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.text_arrays import Lists

register_pickle_by_value(__name__)

_LEAF = -1


class KdTree(NamedTuple):
    """A k-d tree stored as parallel arrays, with the root at index 0. Each node covers a box.

    An internal node's box spans ``lows`` to ``highs`` along its split axis. ``firsts`` is the index
    of its left child, which covers values up to and including ``cuts``; the right child is at the
    next index and covers the rest. ``members`` holds the point indices of each leaf.
    """

    axes: np.ndarray
    lows: np.ndarray
    cuts: np.ndarray
    highs: np.ndarray
    firsts: np.ndarray
    members: Lists

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Split at the mean of the highest-variance axis until each leaf is small or constant."""
        queue = [(np.arange(len(points)), {})]
        nodes = []
        members = []
        for indices, bounds in queue:
            node_points = points[indices]
            if (
                len(node_points) <= leaf_size
                or not (variances := node_points.var(0, np.float32)).any()
            ):
                nodes.append((_LEAF, 0, 0, 0, 0))
                members.append(indices)
                continue
            axis = int(variances.argmax())
            split, (low, high) = int(node_points[:, axis].mean()), bounds.get(
                axis, (0, 2**31 - 1)
            )
            nodes.append((axis, low, split, high, len(queue)))
            members.append(indices[:0])
            queue.append(
                (indices[node_points[:, axis] <= split], bounds | {axis: (low, split)})
            )
            queue.append(
                (
                    indices[node_points[:, axis] > split],
                    bounds | {axis: (split + 1, high)},
                )
            )
        leaves = Lists(np.concatenate(members), np.array([*map(len, members)]))
        return cls(*np.array(nodes).T.copy(), leaves)

    def leaves_near(
        self, queries: np.ndarray, max_excess: int, max_deficit: int
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, leaf) index pairs where the query is within range of the leaf's box.

        Summed over all axes, the query may lie above the box by at most ``max_excess`` and below
        it by at most ``max_deficit``. Subtrees that are out of range are pruned.
        """
        rows, matches = np.arange(len(queries)), []
        nodes, max_excess, max_deficit = (
            np.full(len(rows), initial) for initial in (0, max_excess, max_deficit)
        )
        while len(rows):
            axes = self.axes[nodes]
            is_internal, counts, splits = (
                axes != _LEAF,
                queries[rows, axes],
                self.cuts[nodes],
            )
            matches.append((rows[~is_internal], nodes[~is_internal]))
            excess_slack = max_excess - (
                np.minimum(counts, self.highs[nodes]) - splits
            ).clip(0)
            deficit_slack = max_deficit - (
                splits + 1 - np.maximum(counts, self.lows[nodes])
            ).clip(0)
            left, right = (
                np.flatnonzero(is_internal & (slack >= 0))
                for slack in (excess_slack, deficit_slack)
            )
            rows = np.r_[rows[left], rows[right]]
            nodes = np.r_[self.firsts[nodes[left]], self.firsts[nodes[right]] + 1]
            max_excess, max_deficit = (
                np.r_[excess_slack[left], max_excess[right]],
                np.r_[max_deficit[left], deficit_slack[right]],
            )
        return tuple(map(np.concatenate, zip(*matches)))
