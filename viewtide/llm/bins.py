"""Best-fit bin packing, planned from a size histogram and applied to the rows with Spark.

Items of the same size are interchangeable, as are bins with the same contents. The plan therefore
scales with the number of distinct sizes rather than the number of items or bins.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col

from viewtide.llm.search_tree import AVLTree

_MOST_BROADCAST_BYTES = 32 << 20


class _Layer(NamedTuple):
    """A linked-list node holding ``copies`` items of one size. ``before`` points to the bin's earlier contents."""

    before: "_Layer | None"
    size: int
    copies: int


class _BinGroup(NamedTuple):
    """A group of ``count`` bins with the same contents, each with remaining capacity ``room``."""

    count: int
    room: int
    top: _Layer | None


class Placement(NamedTuple):
    """An assignment of a rank range of same-size items to consecutive bins, ``per_bin`` each, from ``first_offset``."""

    placed_size: int
    first_rank: int
    end_rank: int
    per_bin: int
    first_bin: int
    first_offset: int


class Bins:
    """Bins of equal ``capacity``, stored in a balanced tree keyed by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self._runs = AVLTree()

    def open(self, sizes: Iterable[int], count: int) -> None:
        """Add ``count`` bins that each hold items of the given sizes."""
        free_space, top_layer = self.capacity, None
        for size, copies in Counter(sizes).items():
            free_space = free_space - size * copies
            top_layer = _Layer(top_layer, size, copies)
        self.count += count
        self._keep(_BinGroup(count, free_space, top_layer))

    def best_fit_decreasing(self, histogram: Mapping[int, int]) -> "Bins":
        """Pack each item, largest first, into the fullest bin that fits it. Oversized items each get their own bin."""
        for size in sorted(histogram, reverse=True):
            num_unplaced = histogram[size]
            while num_unplaced:
                num_unplaced -= self._fill_tightest(size, num_unplaced)
        return self

    def placements(self) -> Iterator[Placement]:
        """Yield placements that map every item to a bin by size and rank within that size, fullest bins first."""
        next_rank, first_bin = Counter(), 0
        for count, free_space, layer in self._runs.values():
            offset = self.capacity - free_space
            while layer:
                layer, size, copies = layer
                offset -= size * copies
                yield Placement(
                    size,
                    next_rank[size],
                    next_rank[size] + count * copies,
                    copies,
                    first_bin,
                    offset,
                )
                next_rank[size] += count * copies
            first_bin += count

    def assign(self, items: DataFrame, size: str, rank: str) -> DataFrame:
        """Add each item's ``bin`` and ``offset`` within it, using the ``size`` and zero-based ``rank`` columns.

        Plans of up to 32 MB are broadcast. Larger ones use a shuffle join, where AQE handles skew from common sizes.
        """
        schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
        placements = pa.Table.from_pylist(
            [placement._asdict() for placement in self.placements()], schema
        )
        plan = items.sparkSession.createDataFrame(placements)
        plan = plan.hint(
            "broadcast"
            if placements.nbytes <= _MOST_BROADCAST_BYTES
            else "shuffle_hash"
        )
        join_on = (col(size) == col("placed_size")) & col(rank).between(
            col("first_rank"), col("end_rank") - 1
        )
        relative_rank = col(rank) - col("first_rank")
        per_bin = col("per_bin")
        return items.join(plan, join_on).select(
            *items.columns,
            (col("first_bin") + call_function("div", relative_rank, per_bin)).alias(
                "bin"
            ),
            (col("first_offset") + relative_rank % per_bin * col(size)).alias("offset"),
        )

    def _fill_tightest(self, size: int, num_unplaced: int) -> int:
        """Pack items into the best-fitting bin group, or new bins if none fits, and return the number placed.

        A bin that receives an item remains the best fit for as long as more items of that size fit.
        """
        best_fit = self._runs.take_ceiling(size)
        group = best_fit or _BinGroup(num_unplaced, self.capacity, None)
        per_bin = min(max(group.room // size, 1), num_unplaced)
        bins_filled = min(group.count, num_unplaced // per_bin)
        self._keep(
            _BinGroup(
                bins_filled,
                group.room - per_bin * size,
                _Layer(group.top, size, per_bin),
            )
        )
        if best_fit:
            self._keep(group._replace(count=group.count - bins_filled))
        else:
            self.count += bins_filled
        return bins_filled * per_bin

    def _keep(self, group: _BinGroup) -> None:
        if group.count:
            self._runs.add(group.room, group)


def size_histogram(items: DataFrame, size: str) -> dict[int, int]:
    """Collect the item count for each size. The caller must bound the number of distinct sizes."""
    return dict(items.groupBy(size).count().collect())
