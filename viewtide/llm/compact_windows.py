"""MinHash signatures for all subsequences of a batch of texts, using compact windows (Peng, Wang and Deng, 2023)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from viewtide.llm.arrays import mix64, run_starts

# Multiplying by an odd number permutes the 32-bit integers. Breaking ties in this order, rather than left
# to right, keeps the Cartesian tree shallow for repetitive texts.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1


class CompactWindows(NamedTuple):
    """Windows ``[left, right)`` in which every subsequence containing the ``centre`` token has its ``min_hash``."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray
    min_hash: np.ndarray


class SignatureRuns(NamedTuple):
    """Ranges ``[first, stop)`` of start positions whose fixed-width subsequences share a ``signature``."""

    first: np.ndarray
    stop: np.ndarray
    signature: np.ndarray


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> CompactWindows:
    """Return the nodes of the texts' Cartesian trees that span at least ``width`` tokens, from left to right.

    Each root is the text's minimum hash, and its subtrees cover the tokens on either side. All trees are built
    together, level by level. A text of ``n`` tokens has about ``2 n / width`` such nodes, and each
    subsequence of at least ``width`` tokens belongs to exactly one.
    """
    keys = np.append(
        hashes >> 32 << 32
        | np.arange(len(hashes), dtype=np.uint32) * _PERMUTATION_MULTIPLIER,
        np.uint64(0),
    )
    levels = [np.empty((0, 3), np.int64)]
    spans = np.column_stack([starts, ends])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[0::2]
        centres = (min_keys * _INVERSE_MULTIPLIER & _LOW_32_MASK).view(np.int64)
        levels.append(np.column_stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(levels)
    left, centre, right = nodes[np.argsort(nodes[:, 1])].T
    return CompactWindows(left, centre, right, hashes[centre])


def signature_runs(band: Sequence[CompactWindows], width: int) -> SignatureRuns:
    """Join the compact windows of several hash functions on their intervals of subsequence start positions.

    For each hash function the intervals partition the start positions, so the join is a merge of their boundaries.
    """
    band_starts = [
        np.maximum(windows.left, windows.centre - width + 1) for windows in band
    ]
    starts = np.sort(np.concatenate(band_starts))
    starts = starts[run_starts(starts)]
    stops = np.full(len(starts), np.iinfo(np.int64).max)
    signatures = np.zeros(len(starts), np.uint64)
    for windows, window_starts in zip(band, band_starts):
        window_indices = np.searchsorted(window_starts, starts, side="right") - 1
        stops = np.minimum(
            stops, np.minimum(windows.centre, windows.right - width)[window_indices] + 1
        )
        signatures = mix64(signatures ^ windows.min_hash[window_indices])
    return SignatureRuns(starts, stops, signatures)
