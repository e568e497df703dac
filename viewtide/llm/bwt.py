"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting suffixes.

Each string ends in a unique terminator, which sorts before all bytes and before the terminators of later strings.
The merge uses the interleave refinement of Holt and McMillan (2014). Its passes also produce the longest common
prefix (LCP) array, as observed by Egidi and Manzini (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from viewtide.llm.arrays import TextBuffer, run_starts, run_totals

# Bytes are stored as value + 1, reserving 0 for the terminator.
SYMBOL = np.dtype("<u2")
TERMINATOR = 0


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of the strings: the symbol preceding each suffix, with suffixes sorted by prefix doubling."""
    texts = TextBuffer(strings)
    symbols = np.frombuffer(texts.buffer, np.uint8).astype(SYMBOL) + 1
    symbols[texts.ends] = TERMINATOR
    keys = symbols.astype(np.int64) + len(texts)
    keys[texts.ends] = np.arange(len(texts))
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        is_new_key = run_starts(keys[order])
        if is_new_key.all():
            return symbols[order - 1]
        ranks = np.zeros(len(keys) + prefix_length, np.int64)
        ranks[order] = np.cumsum(is_new_key)
        keys = ranks[: len(keys)] << 32 | ranks[prefix_length:]
        prefix_length *= 2


@dataclass(frozen=True)
class MergedBWT:
    """The combined BWT of the strings in several shards.

    ``interleave`` maps each merged row to its index in the concatenated shard BWTs. ``common_prefixes`` is the LCP
    array: the number of leading bytes each suffix shares with the previous one. Both are exact only up to the merge
    depth: longer common prefixes are capped at that depth, and those suffixes stay in shard order.
    """

    symbols: np.ndarray
    interleave: np.ndarray
    common_prefixes: np.ndarray


def merge_transforms(shards: Sequence[np.ndarray], depth: int) -> MergedBWT:
    """Merge the shard BWTs, ordering rows by the first ``depth`` bytes of their suffixes.

    If rows are sorted by ``h`` bytes, a stable sort by symbol orders the suffixes that are one byte longer by
    ``h + 1`` bytes. Adjacent rows that first split into different blocks in that pass have an LCP of ``h``.
    Only blocks split in one pass can split others in the next, so the rest are skipped.
    """
    symbols = np.concatenate(shards)
    lf = _lf_mapping(shards)
    symbol_order = np.argsort(symbols, kind="stable")
    interleave = lf[symbol_order]
    is_boundary = run_starts(symbols[symbol_order])
    terminators = _terminator_rows(shards)
    interleave[: len(terminators)], is_boundary[: len(terminators)] = terminators, True
    lcp = np.where(is_boundary, 0, depth)
    block_starts = np.empty_like(interleave)
    block_starts[interleave] = _forward_fill(np.arange(len(symbols)), is_boundary)

    rows = interleave
    for prefix_length in range(1, depth):
        row_symbols = symbols[rows]
        source_rows = rows[
            np.argsort(row_symbols, kind="stable")[
                np.count_nonzero(row_symbols == TERMINATOR) :
            ]
        ]
        rows = lf[source_rows]
        indices = np.arange(len(source_rows))
        old_starts = block_starts[rows]
        was_boundary = run_starts(old_starts)
        is_boundary = was_boundary | run_starts(block_starts[source_rows])
        positions = old_starts + indices - _forward_fill(indices, was_boundary)
        interleave[positions], block_starts[rows] = rows, _forward_fill(
            positions, is_boundary
        )
        lcp[positions[is_boundary != was_boundary]] = prefix_length
        rows = rows[run_totals(was_boundary, is_boundary) > 1]
    return MergedBWT(symbols[interleave], interleave, lcp)


def repeated_intervals(
    merged: MergedBWT, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard rows whose suffixes share ``min_length`` leading bytes with another, and their interval IDs."""
    is_boundary = merged.common_prefixes < min_length
    is_repeated = ~is_boundary | np.append(~is_boundary[1:], False)
    return merged.interleave[is_repeated], np.cumsum(is_boundary)[is_repeated]


def locate_suffixes(shards: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and suffix length of each shard row, by traversing all strings backwards."""
    symbols = np.concatenate(shards)
    lf = _lf_mapping(shards)
    string_ids, lengths = np.empty((2, len(symbols)), np.int32)
    rows = _terminator_rows(shards)
    active_ids, length = np.arange(len(rows)), 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, length
        has_more = symbols[rows] != TERMINATOR
        rows = lf[rows[has_more]]
        active_ids = active_ids[has_more]
        length = length + 1
    return string_ids, lengths


def _forward_fill(sorted_values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(sorted_values * mask)


def _lf_mapping(shards: Sequence[np.ndarray]) -> np.ndarray:
    """Return the last-to-first (LF) mapping from each shard row to the row of the suffix one symbol longer."""
    order = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in _with_row_offsets(shards)
        ]
    )
    lf = np.empty_like(order)
    lf[order] = np.arange(len(order))
    return lf


def _terminator_rows(shards: Sequence[np.ndarray]) -> np.ndarray:
    """Return the row of each string's empty suffix."""
    return np.concatenate(
        [
            np.arange(np.count_nonzero(shard == TERMINATOR)) + offset
            for shard, offset in _with_row_offsets(shards)
        ]
    )


def _with_row_offsets(shards: Sequence[np.ndarray]) -> zip:
    return zip(shards, np.cumsum([0, *map(len, shards)]))
