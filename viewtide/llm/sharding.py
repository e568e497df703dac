"""Shard documents with best-fit-decreasing bin packing, never splitting a group across shards."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from viewtide.llm.bins import Bins, size_histogram
from viewtide.llm.corpus import utf8_bytes
from viewtide.llm.numbering import with_row_number
from viewtide.operators.joins import lookup_join
from viewtide.session import materialize

RECORD_OVERHEAD = 8

# Group sizes are rounded up to this many significant bits for planning. This wastes at most 0.013% of a shard and
# leaves fewer than 420,000 distinct sizes regardless of the number of groups.
_SIZE_BITS = 14
_SLOT_KEYS = ["doc_id", "group"]


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text (0 if null) plus a length field."""
    return length(utf8_bytes()).cast("long") + RECORD_OVERHEAD


def same_text() -> Column:
    """Return a grouping key shared by identical texts, treating null as empty."""
    return unhex(sha2(utf8_bytes(), 256))


@dataclass(frozen=True, kw_only=True, eq=False)
class ShardingConfig:
    """Settings for assigning groups, largest first, to the fullest shard that can fit them.

    Setting ``capacity`` (in bytes) keeps the number of shards low. Setting ``shard_count`` instead lowers the capacity
    as far as that count allows, which balances the shards; some stay unused only if group sizes are heavily skewed.
    A group that exceeds the capacity gets its own shard. By default, identical texts form a ``group`` and a row's
    ``size`` is its :func:`record_size`. Null group keys form one group, and a size that is null or below 1 counts as 1.
    """

    capacity: int | None = None
    shard_count: int | None = None
    group: Column = field(default_factory=same_text)
    size: Column = field(default_factory=record_size)

    def __post_init__(self) -> None:
        if [
            limit > 0
            for limit in (self.capacity, self.shard_count)
            if limit is not None
        ] != [True]:
            raise ValueError(
                "Give either a positive capacity or a positive shard count"
            )

    def plan(self, histogram: Mapping[int, int]) -> Bins:
        if self.capacity:
            return Bins(self.capacity).best_fit_decreasing(histogram)
        return pack_balanced_bins(histogram, self.shard_count)


def assign_shards(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard to ``docs``, both numbered consecutively from 0.

    Rows are materialized in intermediate tables, so pass only the columns that a manifest needs.

    Equal-sized groups and the rows within a shard are ordered by hash, so the result is deterministic.
    Every row is assigned regardless of length, including duplicates and rows with a null id. Existing
    ``shard`` and ``slot`` columns are overwritten. Empty input returns no rows.
    """
    sharded_docs = materialize(
        _with_shard(materialize(_with_group_and_size(docs, config)), config)
    )
    document = col("document").withField("slot", col("slot"))
    return (
        with_row_number(sharded_docs, "shard", _SLOT_KEYS, "slot")
        .select(document.alias("document"))
        .select("document.*")
    )


def write_shards(docs: DataFrame, config: ShardingConfig, path: str) -> None:
    """Write each shard from :func:`assign_shards` to a ``shard=<n>`` partition under ``path``, which must not exist.

    A large shard is written by multiple tasks. Reading its files in name order yields the rows in slot order.
    """
    sharded_docs = _with_shard(_with_group_and_size(docs, config), config)
    sorted_docs = sharded_docs.orderBy("shard", xxhash64(*_SLOT_KEYS), *_SLOT_KEYS)
    output_docs = sorted_docs.select(
        "shard", col("document").dropFields("shard").alias("document")
    )
    output_docs.select("shard", "document.*").write.partitionBy("shard").parquet(path)


def _with_group_and_size(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    return docs.select(
        "doc_id",
        struct(config.group.alias("key")).alias("group"),
        greatest(config.size, lit(1)).cast("long").alias("size"),
        struct("*").alias("document"),
    )


def _with_shard(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    groups = materialize(
        docs.groupBy("group").agg(_round_up_size(F.sum("size")).alias("group_size"))
    )
    bins = config.plan(size_histogram(groups, "group_size"))
    assignments = bins.assign(
        with_row_number(groups, "group_size", ["group"], "rank"), "group_size", "rank"
    )
    sharded_docs = lookup_join(
        docs,
        assignments.select("group", col("bin").cast("int").alias("shard")),
        ["group"],
        "inner",
    )
    return sharded_docs.withColumn(
        "document", col("document").withField("shard", col("shard"))
    )


def pack_balanced_bins(histogram: Mapping[int, int], shard_count: int) -> Bins:
    """Pack into at most ``shard_count`` bins, searching for a capacity where one byte less would exceed that count."""

    def pack(capacity: int) -> Bins:
        return Bins(capacity).best_fit_decreasing(histogram)

    lower_bound = _min_shard_capacity(histogram, shard_count) - 1
    step = 1
    while (bins := pack(lower_bound + step)).count > shard_count:
        lower_bound, step = lower_bound + step, 4 * step
    while bins.capacity - lower_bound > 1:
        candidate = pack((lower_bound + bins.capacity) // 2)
        if candidate.count > shard_count:
            lower_bound = candidate.capacity
        else:
            bins = candidate
    return bins


def _min_shard_capacity(histogram: Mapping[int, int], shard_count: int) -> int:
    """Return a lower bound on shard capacity, after giving each oversized group its own shard."""
    total = sum(size * count for size, count in histogram.items())
    for size in sorted(histogram, reverse=True):
        if size * shard_count <= total or histogram[size] >= shard_count:
            break
        total = total - size * histogram[size]
        shard_count = shard_count - histogram[size]
    return max(-(-total // shard_count), 1)


def _round_up_size(size: Column) -> Column:
    unit = F.pow(2, greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))).cast("long")
    return size + pmod(-size, unit)
