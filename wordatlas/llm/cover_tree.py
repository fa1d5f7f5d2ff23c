"""Cover trees over bounded-size vector blocks, with dual-tree traversal (Curtin et al., 2013).

Distances are Euclidean distances between L2-normalized vectors: ``sqrt(2 - 2 cos)``.
"""

import io
from collections import deque
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from wordatlas.plans.components import merge_roots
from wordatlas.plans.layout import register_module_by_value

register_module_by_value(__name__)

_NODES_PER_STEP = 256
# A node within either limit (point count or radius) is split directly into leaves.
_FEW_POINTS, _TINY_RADIUS = 8, 1e-6
# Rounding tolerances: a bound must hold by this margin to prune or accept a node pair.
_SINGLE_MARGIN, _DOUBLE_MARGIN = 1e-3, 1e-6


@dataclass
class CoverTree:
    """An array-backed cover tree in which each node's children cover it at half its scale.

    Node 0 is the root. A node contains the points ``first`` to ``end``; the first is its centre,
    and all lie within ``radius`` of it. Its children are nodes ``child_first`` to ``child_end``,
    whose centres are separated by more than their scale. A leaf has itself as its only child.
    """

    names: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child_first: np.ndarray
    child_end: np.ndarray

    @classmethod
    def of(
        cls, names: np.ndarray, copies: np.ndarray, vectors: np.ndarray
    ) -> "CoverTree":
        """Build a tree of non-zero, finite vectors, each with a ``names`` row and a copy count."""
        vectors = rescale_vectors(vectors)
        normalized = unit_vectors(vectors)
        order = np.lexsort(names.T)
        nodes = []
        queue = deque([(0, len(names))])
        num_nodes = 1
        while queue:
            first, end = queue.popleft()
            if end - first == 1:
                nodes.append((first, end, 0.0, len(nodes), len(nodes) + 1))
                continue
            points = normalized[order[first:end]]
            radius = np.linalg.norm(points - points[0], axis=1).max()
            if end - first <= _FEW_POINTS or radius < _TINY_RADIUS:
                centres = np.arange(end - first)
            else:
                centres = _build_epsilon_net(
                    points, 2 ** (np.ceil(np.log2(radius) - 0.01) - 1)
                )
            by_child = np.lexsort((np.arange(end - first) != centres, centres))
            order[first:end] = order[first:end][by_child]
            bounds = [
                *(
                    first + np.flatnonzero(np.diff(centres[by_child], prepend=-1))
                ).tolist(),
                end,
            ]
            queue.extend(zip(bounds, bounds[1:]))
            nodes.append((first, end, radius, num_nodes, num_nodes + len(bounds) - 1))
            num_nodes += len(bounds) - 1
        return cls(
            names[order], copies[order], vectors[order], *map(np.array, zip(*nodes))
        )

    def to_bytes(self) -> bytes:
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        if np.array_equal(vectors_f32 := self.vectors.astype(np.float32), self.vectors):
            arrays["vectors"] = vectors_f32
        np.savez(buffer := io.BytesIO(), **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**arrays | {"vectors": arrays["vectors"].astype(np.float64)})

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)

    @cached_property
    def centres(self) -> np.ndarray:
        return (self.vectors / self.norms[:, None]).astype(np.float32)[self.first]

    @cached_property
    def weights(self) -> np.ndarray:
        """The number of rows under each node."""
        cum_counts = np.concatenate([[0], np.cumsum(self.copies)])
        return cum_counts[self.end] - cum_counts[self.first]

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and the index of each child's parent in ``nodes``."""
        counts = self.child_end[nodes] - self.child_first[nodes]
        parents = np.repeat(np.arange(len(nodes)), counts)
        offsets = self.child_end[nodes] - np.cumsum(counts)
        return np.arange(len(parents)) + offsets[parents], parents

    def to_points(self, values: np.ndarray, skip: int = 0) -> np.ndarray:
        """Sum node values onto their points, excluding the first ``skip`` points of each node."""
        deltas = np.zeros(len(self.names) + 1, np.int64)
        np.add.at(deltas, self.first + skip, values)
        np.subtract.at(deltas, self.end, values)
        return np.cumsum(deltas[:-1])


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two to avoid overflow or underflow in squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_to_euclidean(cosine):
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _build_epsilon_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point to a centre within ``scale``.

    Centres are more than ``scale`` apart, and point 0 is always a centre.
    """
    min_cosine = 1 - scale**2 / 2
    assignments = np.empty(len(points), np.intp)
    uncovered = np.arange(len(points))
    while len(uncovered):
        batch = points[uncovered[:_NODES_PER_STEP]]
        is_near = batch @ batch.T >= min_cosine
        eligible = np.ones(len(batch), bool)
        centres = []
        for i in range(len(batch)):
            if eligible[i]:
                centres.append(i)
                eligible &= ~is_near[i]
        cosines = points[uncovered] @ batch[centres].T
        cosines[centres, range(len(centres))] = 2
        covered = cosines.max(axis=1) >= min_cosine
        assignments[uncovered[covered]] = uncovered[centres][
            cosines[covered].argmax(axis=1)
        ]
        uncovered = uncovered[~covered]
    return assignments


class DualTraversal:
    """Find all ``left``/``right`` point pairs with cosine similarity at or above a threshold.

    A node pair is pruned if its bounding balls are too far apart to contain a match, and accepted
    in bulk if every point pair must match; otherwise both nodes are expanded. Dense clusters are
    thus counted and connected without enumerating their pairs. Point pairs are compared by cosine
    similarity in double precision.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self.left = left
        self.right = right
        self.threshold = threshold
        self.reach = cosine_to_euclidean(threshold)
        self._found = np.zeros(len(left.first), np.int64), np.zeros(
            len(right.first), np.int64
        )
        self._roots = np.arange(len(left.names) + len(right.names))
        # The dot product of a probe and a target is ((reach + both radii)^2 - distance^2) / 2.
        outer = self.reach + left.radius
        inner = right.radius
        self._probes = _append_columns(
            left.centres, outer, np.ones_like(outer), outer**2 / 2 - 1
        )
        self._targets = _append_columns(
            right.centres, inner, inner**2 / 2, np.ones_like(inner)
        )
        self._visit(np.array([0]), np.array([0]), np.array([[True]]))

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each point in each tree, the number of matching rows in the other tree."""
        return self.left.to_points(self._found[0]), self.right.to_points(self._found[1])

    def roots(self) -> np.ndarray:
        """Return the lowest index in each point's connected component, ``left`` then ``right``."""
        trees = self.left, self.right
        chained = [
            tree.to_points(counts > 0, skip=1)
            for tree, counts in zip(trees, self._found)
        ]
        linked_to_prev = np.flatnonzero(np.concatenate(chained))
        return merge_roots(self._roots, linked_to_prev - 1, linked_to_prev)

    def _visit(
        self, left_ids: np.ndarray, right_ids: np.ndarray, active: np.ndarray
    ) -> None:
        """Prune, accept or expand the ``active`` node pairs in ``left_ids`` x ``right_ids``."""
        left, right = self.left, self.right
        active &= self._probes[left_ids] @ self._targets[right_ids].T >= -_SINGLE_MARGIN
        rows = active.any(axis=1)
        cols = active.any(axis=0)
        left_ids = left_ids[rows]
        right_ids = right_ids[cols]
        active = active[rows].compress(cols, axis=1)
        self._accept(left_ids, right_ids, active)
        rows = active.any(axis=1)
        cols = active.any(axis=0)
        if not rows.any():
            return
        left_children, left_parents = left.children(left_ids[rows])
        right_children, right_parents = right.children(right_ids[cols])
        active = active[rows].take(np.flatnonzero(cols)[right_parents], axis=1)
        # Batch nodes by radius so a few large nodes do not prevent column pruning for the rest.
        by_radius = np.argsort(left.radius[left_children], kind="stable")
        for start in range(0, len(by_radius), _NODES_PER_STEP):
            batch = by_radius[start : start + _NODES_PER_STEP]
            self._visit(
                left_children[batch], right_children, active[left_parents[batch]]
            )

    def _accept(
        self, left_ids: np.ndarray, right_ids: np.ndarray, active: np.ndarray
    ) -> None:
        """Record fully matching node pairs, and clear them and leaf pairs from ``active``."""
        left, right = self.left, self.right
        eligible = np.ix_(
            left.radius[left_ids] <= self.reach, right.radius[right_ids] <= self.reach
        )
        rows, cols = np.nonzero(active[eligible])
        rows = eligible[0].ravel()[np.unique(rows)]
        cols = eligible[1].ravel()[np.unique(cols)]
        left_ids = left_ids[rows]
        right_ids = right_ids[cols]
        cells = np.ix_(rows, cols)

        a = left.first[left_ids]
        b = right.first[right_ids]
        cosines = (
            left.vectors[a]
            @ right.vectors[b].T
            / np.outer(left.norms[a], right.norms[b])
        )
        leaves = np.outer(left.end[left_ids] - a == 1, right.end[right_ids] - b == 1)
        max_dist = (
            cosine_to_euclidean(cosines)
            + left.radius[left_ids, None]
            + right.radius[right_ids]
        )
        matched = np.where(
            leaves, cosines >= self.threshold, max_dist < self.reach - _DOUBLE_MARGIN
        )
        matched &= active[cells]
        active[cells] &= ~(leaves | matched)

        self._found[0][left_ids] += matched @ right.weights[right_ids]
        self._found[1][right_ids] += left.weights[left_ids] @ matched
        rows, cols = np.nonzero(matched)
        self._roots = merge_roots(self._roots, a[rows], len(left.names) + b[cols])


def _append_columns(centres: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    return np.hstack(
        [centres, np.column_stack(columns)], dtype=np.float32, casting="same_kind"
    )
