"""Texts, words and rolling hashes as flat numpy arrays, for vectorized processing of document batches."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

ASCII_WHITESPACE = b" \t\n\v\f\r"

# An odd multiplier that mixes a value's low bits into its high bits.
GOLDEN_RATIO = 0x9E3779B97F4A7C15

_INVERSE_RATIO = pow(GOLDEN_RATIO, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONGEST_VECTORIZED_SPAN = 192


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_totals(is_start: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Return the sum of ``values`` over each row's run, or the run length if omitted. ``is_start`` marks run starts."""
    run_ids = np.cumsum(is_start) - 1
    return np.bincount(run_ids, values)[run_ids]


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    match_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[match_indices]] = mask[order[match_indices + 1]] = True
    return mask


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``width``.

    Only the upper 32 bits are compared, and ties go to the lowest index.
    """
    minima = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


class TextBuffer:
    """Newline-terminated texts in one contiguous buffer. Text ``i`` is ``buffer[starts[i]:ends[i]]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = prefix_sums(self.lengths + 1)
        self.starts, self.ends = self.bounds[:-1], self.bounds[1:] - 1
        self.buffer = b"\n".join([*texts, b""])

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each offset, as a little-endian uint64."""
        return np.ndarray(len(self.buffer), "<u8", self.buffer + bytes(8), strides=(1,))

    def matches(self, byte_set: bytes) -> np.ndarray:
        """Return a mask of the buffer's bytes that are in ``byte_set``."""
        table = bytearray(256)
        for byte in byte_set:
            table[byte] = 1
        return np.frombuffer(self.buffer.translate(table), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        offsets = np.flatnonzero(self.matches(byte_set))
        return np.searchsorted(offsets, self.ends) - np.searchsorted(
            offsets, self.starts
        )

    def hash_spans(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span."""
        lengths = ends - starts
        hashes = (lengths + (seed << 32)).astype(np.uint64) * GOLDEN_RATIO
        for span in np.flatnonzero(lengths > _LONGEST_VECTORIZED_SPAN).tolist():
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.buffer[starts[span] : ends[span]], seed
            )
        pending = np.flatnonzero(lengths <= _LONGEST_VECTORIZED_SPAN)
        offset = 0
        while len(pending):
            remaining = lengths[pending] - offset
            chunks = (
                self.octets[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
            offset = offset + 8
        return hashes


class Words:
    """The words of a batch of texts. The words of text ``i`` have indices in ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: TextBuffer, separators: bytes = ASCII_WHITESPACE):
        boundaries = np.flatnonzero(np.diff(texts.matches(separators), prepend=True))
        self.texts = texts
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hash_spans(self.starts, self.ends)

    @cached_property
    def characters(self) -> np.ndarray:
        """The number of code points in each word."""
        continuations = np.flatnonzero(self.texts.matches(bytes(range(0x80, 0xC0))))
        word_indices = np.searchsorted(self.ends, continuations, side="right")
        return self.ends - self.starts - np.bincount(word_indices, minlength=len(self))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(prefix_sums(values)[self.bounds])

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def gram_hashes(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Return the rolling hash of the n-gram at each word index in ``starts``. The cost is independent of ``n``."""
        prefixes, inverse_powers = self._polynomial
        return (prefixes[starts + n] - prefixes[starts]) * inverse_powers[starts]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self), GOLDEN_RATIO, np.uint64))
        return prefix_sums(self.hashes * powers), np.cumprod(
            np.full(len(self), _INVERSE_RATIO, np.uint64)
        )
