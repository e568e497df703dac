"""Bin-pack document chunks into training sequences by linear grouping (de la Vega and Lueker, 1981)."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from viewtide.llm.bins import Bins, size_histogram
from viewtide.llm.configurations import optimal_configurations
from viewtide.llm.numbering import with_row_number
from viewtide.session import materialize


@dataclass(frozen=True)
class LinearGroupingConfig:
    """Sequences hold ``capacity`` tokens. Chunks longer than ``large_share * capacity`` form ``group_count`` groups."""

    capacity: int = 2048
    large_share: float = 1 / 3
    group_count: int = 512

    def plan(self, histogram: Mapping[int, int]) -> Bins:
        """Build a packing plan from a histogram of chunk lengths.

        Large lengths are rounded up, leaving few enough distinct sizes to solve the configuration LP. Actual chunks
        then fill the rounded slots. Small chunks, and the few large ones left over from fractional sequence counts,
        are packed into the actual remaining capacity by best-fit decreasing.
        """
        sequences = Bins(self.capacity)
        small_counts = Counter(
            {
                length: n
                for length, n in histogram.items()
                if length <= self.large_share * self.capacity
            }
        )
        groups = self.rounded_up(Counter(histogram) - small_counts)
        if groups:
            demands = np.array([members.total() for members in groups.values()])
            for configuration, count in zip(
                *optimal_configurations(np.array(list(groups)), demands, self.capacity)
            ):
                slot_sizes = np.repeat(list(groups), configuration)
                for lengths, copies in _zip_slot_lengths(
                    [_pop_longest(groups[size], int(count)) for size in slot_sizes]
                ):
                    sequences.open(lengths, copies)
        return sequences.best_fit_decreasing(sum(groups.values(), small_counts))

    def rounded_up(self, large_counts: Counter) -> dict[int, Counter]:
        """Split lengths into groups of equal cardinality keyed by maximum length, merging groups with the same key."""
        cardinality = -(-large_counts.total() // self.group_count)
        remaining = large_counts.copy()
        groups = defaultdict(Counter)
        while remaining:
            members = _pop_longest(remaining, cardinality)
            groups[max(members)] += members
        return groups


def pack_pieces(
    chunks: DataFrame, config: LinearGroupingConfig = LinearGroupingConfig()
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, both zero-based and without gaps.

    ``chunks`` has the ``doc_id``, ``piece`` and ``length`` from :func:`~viewtide.llm.tokens.tokenize_into_chunks`.
    One global plan packs all chunks; only their length histogram, at most ``capacity`` rows, is collected to the
    driver. Chunks of equal length are ranked by a hash, so the result is deterministic.

    Every row is packed, including duplicates and null ids. A length that is null, under 1 or over the capacity raises
    ``ValueError``. Input columns named ``sequence_id`` or ``offset`` are replaced. Empty input returns no rows.
    """
    items = materialize(
        chunks.select("doc_id", "piece", "length", struct("*").alias("row"))
    )
    valid_length = when(col("length").between(1, config.capacity), col("length"))
    histogram = size_histogram(items.select(valid_length.alias("length")), "length")
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {config.capacity}"
        )

    assigned = config.plan(histogram).assign(
        with_row_number(items, "length", ["doc_id", "piece"], "rank"), "length", "rank"
    )
    row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with document boundaries in ``pieces`` for attention masking."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _pop_longest(length_counts: Counter, count: int) -> Counter:
    """Remove the ``count`` longest chunks from ``length_counts`` and return their counts by length."""
    popped = Counter()
    while length_counts and popped.total() < count:
        longest = max(length_counts)
        popped[longest] = min(length_counts[longest], count - popped.total())
        length_counts[longest] -= popped[longest]
        if not length_counts[longest]:
            del length_counts[longest]
    return popped


def _zip_slot_lengths(slots: list[Counter]) -> Iterator[tuple[list[int], int]]:
    """Zip a configuration's slots, which hold equally many chunks, into distinct length combinations and counts."""
    while slots[0]:
        lengths = [max(slot) for slot in slots]
        copies = min(slot[length] for slot, length in zip(slots, lengths))
        for slot in slots:
            _pop_longest(slot, copies)
        yield lengths, copies
