"""Parquet tables with idempotent writes and snapshot isolation for readers."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, substring
from pyspark.sql.types import StringType, StructField, StructType

from viewtide.session import settings
from viewtide.sources.folders import AtomicFolder

# A reasonable ``compact_after`` for a small table that is read in every micro-batch.
FREQUENT_COMPACTION_THRESHOLD = 16

_WRITE_PARTITION_COLUMN = "write"
_WRITE_NUMBER_DIGITS = 10
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"

# Unlike Spark's default timestamp encoding, this one has statistics, which enables data skipping on time filters.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Even a small write can create many partition directories, so partitioned writes always use every core.
_PARTITIONED_WRITE_SETTINGS = {
    **_WRITE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


class _Write(NamedTuple):
    """A table subdirectory. A merged write's ``write_id`` encodes its tier and the first write number it replaces."""

    number: int
    kind: str
    write_id: str

    @classmethod
    def named(cls, name: str) -> "_Write":
        number, kind, write_id = name.removeprefix(f"{_WRITE_PARTITION_COLUMN}=").split(
            "-", 2
        )
        return cls(int(number), kind, write_id)

    @property
    def name(self) -> str:
        return f"{_WRITE_PARTITION_COLUMN}={self.number:0{_WRITE_NUMBER_DIGITS}d}-{self.kind}-{self.write_id}"

    @property
    def tier(self) -> int:
        return int(self.write_id.partition("from")[0]) if self.kind == _MERGED else 0

    @property
    def replaces_from(self) -> int:
        if self.kind == _MERGED:
            return int(self.write_id.partition("from")[2])
        return 0 if self.kind == _SNAPSHOT else self.number


@dataclass
class Table:
    """A single-writer Parquet table that stores each write in its own subdirectory.

    Each write is committed atomically as ``write=<number>-<kind>-<write id>``. A write whose id already exists
    is skipped, so replaying a micro-batch is idempotent. Rows with equal ``keys`` are merged on read: each column
    takes its latest value, unless ``accumulate`` specifies an aggregate for it. The latest value comes from the last
    write or, if ``newest_by`` is set, from the row where that column is greatest. Without ``keys``, rows are appended.

    Compaction is tiered: once a tier has ``merge_after`` writes, they are merged into one write of the next tier,
    sorted by ``cluster_by``. Older data is not rewritten, and the number of directories to read grows logarithmically
    with the number of writes. A small table can instead be fully compacted every ``compact_after`` writes, keeping the
    rows that ``retain`` returns. A superseded directory stays readable for ``retention`` more writes. It is then
    deleted if this process wrote it; :meth:`superseded` lists those left over from earlier runs.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    accumulate: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    newest_by: str | None = None
    merge_after: int | None = 8
    cluster_by: str | None = None
    compact_after: int | None = None
    retain: Callable[[DataFrame], DataFrame] | None = None
    retention: int = 200

    def create(self) -> None:
        """Create the table directory if it does not exist. A table with no writes reads as empty."""
        self._folder.create()

    def has_been_written(self) -> bool:
        return bool(self._writes())

    def has_write(self, write_id: str) -> bool:
        return any(write.write_id == write_id for write in self._writes())

    def write(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append ``df``, or upsert it if the table has keys. Keys in ``df`` must be unique unless ``accumulate`` is set."""
        writes = self._writes()
        if self.compact_after and len(_get_active_writes(writes)) >= self.compact_after:
            incoming = self._typed(df).withColumn(
                _WRITE_PARTITION_COLUMN, lit("9" * _WRITE_NUMBER_DIGITS)
            )
            self.replace(
                self._retained(
                    self._folded(
                        incoming.unionByName(self._scan(_get_active_writes(writes)))
                    )
                ),
                write_id,
            )
            return
        writes = self._commit(writes, df, _CHANGES, write_id)
        while not self.compact_after and (to_merge := self._full_tier(writes)):
            merged = self._clustered(self._merged_rows(to_merge))
            writes = self._commit(
                writes,
                merged,
                _MERGED,
                f"{to_merge[-1].tier + 1}from{to_merge[0].replaces_from}",
            )

    def replace(self, df: DataFrame, write_id: str | None = None) -> None:
        """Atomically overwrite the table with ``df``. Readers see either the old rows or the new ones."""
        self._commit(self._writes(), df, _SNAPSHOT, write_id)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it has never been written to."""
        if not self.has_been_written():
            self.replace(df)

    def compact(self) -> None:
        """Compact the whole table into a single snapshot."""
        self.replace(self._retained(self.read()))

    def live_folders(self) -> list[str]:
        """Return the directories that a read would currently scan."""
        return self._paths(_get_active_writes(self._writes()))

    def superseded(self) -> list[str]:
        """Return the directories superseded at least ``retention`` writes ago, which are safe to delete."""
        return self._paths(self._expired(self._writes()))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that stays valid for the next ``retention`` writes."""
        return self._merged_rows(_get_active_writes(self._writes()))

    def read_unmerged(self) -> DataFrame:
        """Return the rows as written, so keys may be duplicated. Any filter can be pushed down to the files."""
        return self._scan(_get_active_writes(self._writes())).select(
            *self._columns.names
        )

    def rows_written_by(self, write_id: str) -> DataFrame:
        writes = [write for write in self._writes() if write.write_id == write_id]
        return self._scan(writes).select(*self._columns.names)

    @cached_property
    def _columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @cached_property
    def _folder(self) -> AtomicFolder:
        return AtomicFolder(self.spark, self.path)

    def _paths(self, writes: list[_Write]) -> list[str]:
        return [f"{self._folder.path}/{write.name}" for write in writes]

    def _scan(self, writes: list[_Write]) -> DataFrame:
        read_schema = StructType(
            [*self._columns, StructField(_WRITE_PARTITION_COLUMN, StringType())]
        )
        if not writes:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], read_schema).limit(0)
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*self._paths(writes))
        )

    def _merged_rows(self, writes: list[_Write]) -> DataFrame:
        df = self._scan(writes)
        return (
            self._folded(df)
            if len(writes) > 1 or self.accumulate
            else df.select(*self._columns.names)
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        if self.keys:
            aggregates = [
                self._merged(name).alias(name)
                for name in self._columns.names
                if name not in self.keys
            ]
            df = df.groupBy(*self.keys).agg(*aggregates)
        return df.select(*self._columns.names)

    def _merged(self, column: str) -> Column:
        if column in self.accumulate:
            return self.accumulate[column](column)
        write_number = substring(_WRITE_PARTITION_COLUMN, 1, _WRITE_NUMBER_DIGITS).cast(
            "long"
        )
        return max_by(
            column,
            struct(self.newest_by, write_number) if self.newest_by else write_number,
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(column.name).cast(column.dataType) for column in self._columns)
        )

    def _retained(self, df: DataFrame) -> DataFrame:
        return self._clustered(self.retain(df) if self.retain else df)

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.cluster_by) if self.cluster_by else df

    def _writes(self) -> list[_Write]:
        return [
            _Write.named(name)
            for name in self._folder.names()
            if name.startswith(f"{_WRITE_PARTITION_COLUMN}=")
        ]

    def _full_tier(self, writes: list[_Write]) -> list[_Write]:
        """Return the writes in the newest tier if there are enough to merge, otherwise an empty list."""
        newest_first = reversed(_get_active_writes(writes))
        candidates = list(
            takewhile(
                lambda write: write.kind != _SNAPSHOT and write.tier <= writes[-1].tier,
                newest_first,
            )
        )
        return (
            candidates[::-1]
            if self.merge_after and len(candidates) >= self.merge_after
            else []
        )

    def _expired(self, writes: list[_Write]) -> list[_Write]:
        past_retention = [
            write
            for write in writes
            if write.number <= writes[-1].number - self.retention
        ]
        return sorted(set(past_retention) - set(_get_active_writes(past_retention)))

    def _commit(
        self, writes: list[_Write], df: DataFrame, kind: str, write_id: str | None
    ) -> list[_Write]:
        """Commit ``df`` unless ``write_id`` is already in ``writes``, and return the resulting list of writes."""
        if any(write.write_id == write_id for write in writes):
            return writes
        new_write = _Write(
            writes[-1].number + 1 if writes else 1, kind, write_id or uuid.uuid4().hex
        )
        df = self._typed(df)
        if self.partition_by:
            # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        with settings(
            df.sparkSession,
            _PARTITIONED_WRITE_SETTINGS if self.partition_by else _WRITE_SETTINGS,
        ):
            self._folder.publish(
                new_write.name,
                df.write.partitionBy(*self.partition_by).parquet,
                expendable=True,
            )
        for write in self._expired([*writes, new_write]):
            self._folder.withdraw(write.name)
        return [*writes, new_write]


def _get_active_writes(writes: list[_Write]) -> list[_Write]:
    """Return the writes that are not superseded by a later write in the list."""
    active = []
    for write in reversed(writes):
        if not active or write.number < active[-1].replaces_from:
            active.append(write)
    return active[::-1]


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
