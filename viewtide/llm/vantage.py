"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = (1 << 64) - 1

_VANTAGE_TRIALS = 8


@dataclass(frozen=True)
class _Split:
    """An internal node. Points within ``radius`` of ``vantage``, measured on the ``mask`` bits, go to ``inside``.

    Each child is either another split or a leaf id.
    """

    vantage: int
    mask: int
    radius: int
    inside: "_Split | int"
    outside: "_Split | int"


class VantagePointTree:
    """Partitions the fingerprint space into leaves of at most ``leaf_size`` distinct input points.

    Splits use the ``mask`` bits, falling back to all bits when the points are identical under the mask. Only the
    splits are stored, not the points, so a tree fitted on a sample routes unseen fingerprints just as exactly.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, mask: int = ALL_BITS):
        self.leaf_count = 0
        self._root = self._grow(np.unique(points), leaf_size, mask)

    def route(
        self, points: np.ndarray, is_primary: np.ndarray, reach: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Route ``points`` to leaves, yielding ``(leaf id, point indices, primary count)`` for each non-empty leaf.

        Neighbours differ in at most ``reach`` bits overall, and in a proportional share of ``reach`` within the mask.
        Each point flagged in ``is_primary`` has one primary leaf, where it is listed before the replicas. It is
        replicated to later leaves that could contain a neighbour; earlier leaves are skipped because their points
        are replicated to its leaf. Unflagged points are replicated to every leaf that could contain a neighbour.
        """
        stack = [(self._root, np.flatnonzero(is_primary), np.flatnonzero(~is_primary))]
        while stack:
            node, primaries, replicas = stack.pop()
            if len(primaries) + len(replicas) == 0:
                continue
            if not isinstance(node, _Split):
                yield node, np.concatenate([primaries, replicas]), len(primaries)
                continue
            primary_dist, replica_dist = (
                _hamming_distances(points[indices], node.vantage, node.mask)
                for indices in (primaries, replicas)
            )
            # By the triangle inequality, neighbours' distances to the vantage point differ by at most this margin.
            margin = reach * node.mask.bit_count() // ALL_BITS.bit_count()
            lower_bound = node.radius - margin
            upper_bound = node.radius + margin
            near_boundary = primaries[
                (primary_dist > lower_bound) & (primary_dist <= node.radius)
            ]
            stack.append(
                (
                    node.inside,
                    primaries[primary_dist <= node.radius],
                    replicas[replica_dist <= upper_bound],
                )
            )
            stack.append(
                (
                    node.outside,
                    primaries[primary_dist > node.radius],
                    np.append(replicas[replica_dist > lower_bound], near_boundary),
                )
            )

    def _grow(self, points: np.ndarray, leaf_size: int, mask: int) -> _Split | int:
        if len(points) <= leaf_size:
            self.leaf_count += 1
            return self.leaf_count - 1
        if not _hamming_distances(points, points[0], mask).any():
            mask = ALL_BITS
        # Pick the vantage point with the highest distance variance, so fewer points lie near the split boundary.
        candidates = points[:: max(len(points) // _VANTAGE_TRIALS, 1)].tolist()
        vantage = max(
            candidates,
            key=lambda candidate: _hamming_distances(points, candidate, mask).var(),
        )
        distances = _hamming_distances(points, vantage, mask)
        radius = min(int(np.median(distances)), int(distances.max()) - 1)
        children = (
            self._grow(points[side], leaf_size, mask)
            for side in (distances <= radius, distances > radius)
        )
        return _Split(vantage, mask, radius, *children)


def _hamming_distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask).view(np.int8)
