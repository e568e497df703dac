"""Find all earlier runs with a run's signature that may share a passage with it, without an all-pairs comparison."""

from collections.abc import Iterator
from functools import cache

import numpy as np

from viewtide.llm.arrays import Words, mix64, concat_ranges, run_starts, prefix_sums

_FIRST_BATCH, _LARGEST_BATCH = 8, 256


class ShingleIndex:
    """An inverted index from shingles to runs. The runs are the texts in ``words``, sorted by signature and location.

    A passage starts and ends with a shared shingle of ``length`` words and spans at least ``width`` shingles. A source
    is pruned only if it provably contains no such passage that reaches ``min_similarity`` and has an unmatched step
    (a pair of adjacent words). Runs that share only a frequent line are therefore never compared. ``is_new_document``
    marks the first run of each document within a signature.
    """

    def __init__(
        self,
        words: Words,
        signatures: np.ndarray,
        is_new_document: np.ndarray,
        length: int,
        width: int,
        min_similarity: float,
    ):
        self.words = words
        self.steps = length - 1
        self.width = width
        self.min_similarity = min_similarity
        self.sizes = words.counts - length + 1
        self.bounds = prefix_sums(self.sizes)
        self.horizons = np.flatnonzero(is_new_document)[np.cumsum(is_new_document) - 1]
        self.firsts = words.gram_starts(length)
        run_ids = words.owners[self.firsts]

        keys = mix64(words.gram_hashes(self.firsts, length)) ^ signatures[run_ids]
        order = np.argsort(keys, kind="stable")
        is_new_key = run_starts(keys[order])
        self.shingles = np.empty(len(keys), np.int64)
        self.fresh = np.empty(len(keys), bool)
        self.shingles[order], self.fresh[order] = np.cumsum(
            is_new_key
        ) - 1, is_new_key | run_starts(run_ids[order])
        self.known = run_ids[order[is_new_key]][self.shingles] < self.horizons[run_ids]

        posting_indices = order[
            (self._first_wordings(keys, run_ids)[run_ids] & self.fresh)[order]
        ]
        self.holders = run_ids[posting_indices]
        self.postings = self.shingles[posting_indices] * len(self.sizes) + self.holders

    def hopeful_runs(self, unmatched: np.ndarray) -> np.ndarray:
        """Return the runs whose shingles seen in earlier documents bound a wide enough span with an unmatched step."""
        first = np.minimum.reduceat(
            np.where(self.known, self.firsts, len(self.words)), self.bounds[:-1]
        )
        last = np.maximum.reduceat(
            np.where(self.known, self.firsts, 0), self.bounds[:-1]
        )
        cum_unmatched = prefix_sums(unmatched)
        return np.flatnonzero(
            (last - first + 1 >= self.width)
            & (cum_unmatched[last + self.steps] > cum_unmatched[first])
        )

    def sources(self, run: int, unmatched: np.ndarray) -> Iterator[int]:
        """Yield candidate source runs, earliest first. The caller clears ``unmatched`` steps as it matches them."""
        posting_bases = self.shingles[self.bounds[run] : self.bounds[run + 1]] * len(
            self.sizes
        )
        stops = np.searchsorted(self.postings, posting_bases + self.horizons[run])
        source, batch_size = -1, _FIRST_BATCH
        while True:
            starts = np.searchsorted(self.postings, posting_bases + source + 1)
            counts = stops - starts
            cum_unmatched = prefix_sums(unmatched)
            probe_indices = np.flatnonzero(counts)
            if (
                not len(probe_indices)
                or cum_unmatched[probe_indices[-1] + self.steps]
                == cum_unmatched[probe_indices[0]]
            ):
                return
            # Only periodic text has longer runs. They have too many spans to list, so try every run sharing a shingle.
            spans = (
                self._spans(run, counts > 0, cum_unmatched)
                if len(posting_bases) <= 3 * self.width
                else None
            )
            if spans is not None:
                if not spans.size:
                    return
                probe_indices = np.unique(
                    np.where(counts[spans[0]] <= counts[spans[1]], *spans)
                )
            sources = np.unique(
                self.holders[
                    concat_ranges(
                        starts[probe_indices],
                        np.minimum(counts[probe_indices], batch_size),
                    )
                ]
            )[:batch_size]
            for source in (
                sources if spans is None else self._promising(run, sources, spans)
            ):
                yield source
                if np.count_nonzero(unmatched) < cum_unmatched[-1]:
                    break
            else:
                source = sources[-1]
                batch_size = min(4 * batch_size, _LARGEST_BATCH)

    def _first_wordings(self, keys: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
        """Flag the first of each set of duplicate runs, ignoring unique shingles, which can't distinguish sources."""
        is_shared = np.bincount(self.shingles)[self.shingles] > 1
        positions = np.arange(len(keys), dtype=np.uint64)
        first_shared = np.minimum.reduceat(
            np.where(is_shared, positions, len(keys)), self.bounds[:-1]
        )
        content_hashes = np.add.reduceat(
            mix64(keys + positions - first_shared[run_ids]) * is_shared,
            self.bounds[:-1],
        )
        is_first = np.zeros(len(content_hashes), bool)
        is_first[np.unique(content_hashes, return_index=True)[1]] = True
        return is_first

    def _spans(
        self, run: int, is_shared: np.ndarray, cum_unmatched: np.ndarray
    ) -> np.ndarray:
        """Return the first and last shingle indices of new passages a source with every shared shingle could match."""
        spans = _enumerate_spans(len(is_shared), self.width)
        first, last = spans = spans[:, is_shared[spans[0]] & is_shared[spans[1]]]
        cum_missing = (
            ~is_shared & self.fresh[self.bounds[run] : self.bounds[run + 1]]
        ).cumsum()
        lengths = last - first + 1
        meets_threshold = (
            lengths - cum_missing[last] + cum_missing[first]
        ) / lengths >= self.min_similarity
        return spans[
            :,
            meets_threshold & (cum_unmatched[last + self.steps] > cum_unmatched[first]),
        ]

    def _promising(
        self, run: int, sources: np.ndarray, spans: np.ndarray
    ) -> np.ndarray:
        """Return the ``sources`` containing both ends of a span whose similarity upper bound meets the threshold."""
        run_slice = slice(self.bounds[run], self.bounds[run + 1])
        distinct, columns = np.unique(self.shingles[run_slice], return_inverse=True)
        positions = concat_ranges(self.bounds[sources], self.sizes[sources])
        slots = np.searchsorted(distinct, self.shingles[positions]).clip(
            max=len(distinct) - 1
        )
        in_run = distinct[slots] == self.shingles[positions]
        cells = (
            np.repeat(np.arange(len(sources)), self.sizes[sources])[in_run],
            slots[in_run],
        )

        # Count the source-only shingles before the first and last occurrence of each of the run's shingles.
        cum_source_only = np.cumsum(~in_run & self.fresh[positions])[in_run]
        before_first, before_last = (
            np.full((len(sources), len(distinct)), fill_value)
            for fill_value in (len(positions), -1)
        )
        np.minimum.at(before_first, cells, cum_source_only)
        np.maximum.at(before_last, cells, cum_source_only)

        in_source = before_last[:, columns] >= 0
        rows, span_indices = np.nonzero(in_source[:, spans[0]] & in_source[:, spans[1]])
        first, last = spans[:, span_indices]
        cum_shared = np.cumsum(in_source, axis=1)
        cum_missing = np.cumsum(~in_source & self.fresh[run_slice], axis=1)
        overlap = cum_shared[rows, last] - cum_shared[rows, first] + 1
        source_only = np.maximum(
            before_first[rows, columns[last]] - before_last[rows, columns[first]], 0
        )
        meets_threshold = (
            overlap
            / (
                overlap
                + cum_missing[rows, last]
                - cum_missing[rows, first]
                + source_only
            )
            >= self.min_similarity
        )
        return sources[np.bincount(rows[meets_threshold], minlength=len(sources)) > 0]


@cache
def _enumerate_spans(size: int, width: int) -> np.ndarray:
    """Return the first and last indices of all spans of at least ``width`` among ``size`` shingles."""
    return np.array(np.triu_indices(size, width - 1))
