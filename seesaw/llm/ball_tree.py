"""Ball trees, built middle-out, that find each point's nearest codebook entry by pruning candidates per node.

Based on Moore, "The Anchors Hierarchy: Using the Triangle Inequality to Survive High Dimensional Data", 2000. About
sqrt(n) points are chosen as anchors, their balls are merged bottom-up into one tree, and any ball that is still too
large is split recursively in the same way.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Relative tolerance for pruning an entry, so that floating-point rounding never breaks a tie.
_TOLERANCE = 1e-9


class Codebook:
    """Integer codebook entries, with pairwise distances precomputed for nearest-neighbour search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.apart = np.sqrt(
            [_squared_norms(entries - entry) for entry in entries.astype(float)]
        )
        # Among duplicate entries, only the first can be selected.
        self.eligible = np.sort(np.unique(entries, axis=0, return_index=True)[1])


@dataclass(frozen=True)
class BallTree:
    """A ball tree over a block's distinct ``points``, ordered so that each node covers a contiguous span of them.

    Node 0 is the root. ``seats`` maps each input point to its index in ``points``. A node's pivot is its centroid,
    computed from the cached ``sums`` and ``counts``, which are weighted by the occurrence counts in ``copies``.
    ``halves`` holds the index of the first of a node's two adjacent children, or 0 for a leaf.
    """

    points: np.ndarray
    copies: np.ndarray
    seats: np.ndarray
    spans: np.ndarray
    halves: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int) -> BallTree:
        """Build a tree over one or more integer vectors, with at most ``leaf_points`` distinct points per leaf."""
        unique_points, inverse, point_counts = np.unique(
            points, axis=0, return_inverse=True, return_counts=True
        )
        root = _BallTreeBuilder(unique_points, point_counts, leaf_points).grow(
            np.arange(len(unique_points))
        )
        nodes, starts, first_child_ids = [root], [0], []
        for node, start in zip(nodes, starts, strict=True):
            first_child_ids.append(len(nodes) if node.halves else 0)
            if node.halves:
                nodes += node.halves
                starts += [start, start + len(node.halves[0].members)]
        return cls(
            points=unique_points[root.members].astype(
                np.min_scalar_type(-np.abs(unique_points).max() - 1)
            ),
            copies=point_counts[root.members].astype(np.int32),
            seats=np.argsort(root.members)[inverse.ravel()].astype(np.int32),
            spans=np.array(
                [
                    (start, start + len(node.members))
                    for node, start in zip(nodes, starts, strict=True)
                ]
            ),
            halves=np.array(first_child_ids),
            sums=np.array([node.total for node in nodes]),
            counts=np.array([node.count for node in nodes]),
            radii=np.array([node.radius for node in nodes]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def claims(self, codebook: Codebook) -> Iterator[tuple[int, np.ndarray]]:
        """Yield nodes that cover every point exactly once, each with the candidate nearest entries for its points.

        A node inherits its parent's candidates. A candidate is pruned if the node's ball lies entirely on the far side
        of the hyperplane bisecting that candidate and the entry nearest the pivot. The search descends into a node's
        children only while more than one candidate remains.
        """
        pivots = self.sums / self.counts[:, None]
        stack = [(0, codebook.eligible)]
        while stack:
            node, candidates = stack.pop()
            sq_distances = _squared_norms(codebook.entries[candidates] - pivots[node])
            best = sq_distances.argmin()
            bounds = (
                sq_distances[best]
                + 2 * self.radii[node] * codebook.apart[candidates[best]][candidates]
            )
            candidates = candidates[sq_distances * (1 - _TOLERANCE) <= bounds]
            if len(candidates) > 1 and self.halves[node]:
                stack += [
                    (self.halves[node], candidates),
                    (self.halves[node] + 1, candidates),
                ]
            else:
                yield node, candidates

    def totals(self, codebook: Codebook) -> np.ndarray:
        """Return one row per entry: the sum of the points nearest to it, followed by their count."""
        totals = np.zeros((len(codebook.entries), self.points.shape[1] + 1), np.int64)
        assignments = np.full(len(self.points), -1)
        for node, candidates in self.claims(codebook):
            if len(candidates) == 1:
                totals[candidates[0]] += np.append(self.sums[node], self.counts[node])
            else:
                assignments[slice(*self.spans[node])] = self._contest(
                    node, candidates, codebook
                )
        point_ids = np.flatnonzero(assignments >= 0)
        weights = self.copies[point_ids, None].astype(np.int64)
        np.add.at(
            totals,
            assignments[point_ids],
            np.hstack([self.points[point_ids] * weights, weights]),
        )
        return totals

    def nearest(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return each input point's nearest entry and exact squared distance to it. Ties go to the lowest index."""
        assignments = np.empty(len(self.points), np.int64)
        for node, candidates in self.claims(codebook):
            is_resolved = len(candidates) == 1
            assignments[slice(*self.spans[node])] = (
                candidates[0]
                if is_resolved
                else self._contest(node, candidates, codebook)
            )
        return (
            assignments[self.seats],
            _squared_norms(self.points - codebook.entries[assignments])[self.seats],
        )

    def _contest(
        self, node: int, candidates: np.ndarray, codebook: Codebook
    ) -> np.ndarray:
        """Brute-force the nearest candidate for each point in a leaf. Doubles are faster, and exact for 16-bit values."""
        points = self.points[slice(*self.spans[node])]
        entries = codebook.entries[candidates]
        if points.itemsize <= 2 and np.abs(entries).max() <= 2**15:
            entries = entries.astype(float)
        return candidates[
            (_squared_norms(entries) - 2 * (points @ entries.T)).argmin(axis=1)
        ]


@dataclass(frozen=True)
class _Ball:
    members: np.ndarray
    total: np.ndarray
    count: int
    radius: float
    halves: tuple[_Ball, ...]


@dataclass(frozen=True)
class _BallTreeBuilder:
    points: np.ndarray
    copies: np.ndarray
    leaf_points: int

    @cached_property
    def _places(self) -> np.ndarray:
        return self.points.astype(float)

    def grow(self, members: np.ndarray) -> _Ball:
        if len(members) <= self.leaf_points:
            return self._ball(members)
        num_anchors = math.ceil(
            min(math.sqrt(len(members)), len(members) / self.leaf_points)
        )
        assignments = _assign_nearest_anchors(self._places[members], num_anchors)
        return self._merge(
            [
                self.grow(members[assignments == anchor_id])
                for anchor_id in range(num_anchors)
            ]
        )

    def _ball(self, members: np.ndarray, *children: _Ball) -> _Ball:
        total = self.copies[members] @ self.points[members]
        count = self.copies[members].sum()
        return _Ball(
            members,
            total,
            count,
            math.sqrt(_squared_norms(self._places[members] - total / count).max()),
            children,
        )

    def _merge(self, balls: list[_Ball]) -> _Ball:
        """Repeatedly merge the pair of balls with the smallest enclosing ball until only one remains."""
        pivots = np.array([ball.total / ball.count for ball in balls])
        radii = np.array([ball.radius for ball in balls])

        def compute_merge_costs(i: int) -> np.ndarray:
            spanning_radii = (
                np.sqrt(_squared_norms(pivots - pivots[i])) + radii + radii[i]
            ) / 2
            return np.where(
                np.arange(len(balls)) == i,
                np.inf,
                np.maximum(spanning_radii, np.maximum(radii, radii[i])),
            )

        costs = np.array([compute_merge_costs(i) for i in range(len(balls))])
        left = 0
        for _ in balls[1:]:
            left, right = divmod(costs.argmin(), len(balls))
            children = balls[left], balls[right]
            parent = balls[left] = self._ball(
                np.concatenate([child.members for child in children]), *children
            )
            pivots[left], radii[left], radii[right] = (
                parent.total / parent.count,
                parent.radius,
                np.inf,
            )
            costs[left] = costs[:, left] = compute_merge_costs(left)
            costs[right] = costs[:, right] = np.inf
        return balls[left]


def _assign_nearest_anchors(points: np.ndarray, num_anchors: int) -> np.ndarray:
    """Choose anchors by farthest-first traversal and return the nearest anchor for each of the distinct ``points``.

    By the triangle inequality, a point can be skipped if its distance to its current anchor is at most half the
    distance between that anchor and the new one.
    """
    anchors = [_squared_norms(points - points.mean(axis=0)).argmax()]
    assignments = np.zeros(len(points), np.int64)
    sq_distances = _squared_norms(points - points[anchors[0]])
    for anchor_id in range(1, num_anchors):
        new_anchor = sq_distances.argmax()
        candidates = np.flatnonzero(
            4 * sq_distances
            > _squared_norms(points[anchors] - points[new_anchor])[assignments]
        )
        new_sq_distances = _squared_norms(points[candidates] - points[new_anchor])
        is_closer = new_sq_distances < sq_distances[candidates]
        assignments[candidates[is_closer]], sq_distances[candidates[is_closer]] = (
            anchor_id,
            new_sq_distances[is_closer],
        )
        anchors.append(new_anchor)
    return assignments


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
