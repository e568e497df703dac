"""Streaming sources (feeds) and message sinks.

A feed of raw messages has the columns ``message_id``, ``shard``, ``received_at`` and ``payload``.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    decode,
    encode,
    lit,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    substring_index,
    try_validate_utf8,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewtide.functions.columns import or_zero
from viewtide.sources.folders import AtomicFolder

StartPosition = Literal["earliest", "latest"]

_LINES_PER_FILE = 100_000


@dataclass(frozen=True)
class Feed(ABC):
    """A streaming source. ``options`` are passed to the Spark connector. ``order`` is the arrival-order sort key."""

    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    order: ClassVar[tuple[str, ...]] = ("message_id",)

    @property
    def is_rate_limited(self) -> bool:
        """Whether an option such as ``maxFilesPerTrigger`` splits a backlog across micro-batches."""
        return any(name.lower().endswith("pertrigger") for name in self.options)

    @abstractmethod
    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: AtomicFolder
    ) -> DataFrame:
        """Return the feed as a streaming DataFrame. ``start`` applies only the first time a checkpoint is used."""


class MessageSink(Protocol):
    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Publish the ``payload`` of each row."""


@dataclass(frozen=True)
class ParquetFeed(Feed):
    """A directory of Parquet files that arrive in feed order."""

    path: str
    schema: StructType

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: AtomicFolder
    ) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup="true", **self.options
        )
        return reader.parquet(self.path).filter(
            _is_after_start(spark, self.path, start, checkpoint)
        )


@dataclass(frozen=True)
class MessageFolder(Feed):
    """A directory of JSON Lines files, one message per line, usable as both a feed and a sink.

    ``received_at`` is the file's modification time. ``message_id`` is a hash of the file's name and modification time
    plus the line index, which gives each line its own ID and preserves line order. Numbering the lines requires one
    task to read the whole file, so published files have a capped line count.
    """

    path: str

    order = ("received_at", "message_id")

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: AtomicFolder
    ) -> DataFrame:
        AtomicFolder(spark, self.path).create()
        files_df = spark.readStream.options(
            recursiveFileLookup="true", **self.options
        ).text(self.path, wholetext=True)
        return _lines_to_messages(
            files_df.filter(_is_after_start(spark, self.path, start, checkpoint))
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Batch-read all raw messages currently in the directory, in the same format as ``stream``."""
        return _lines_to_messages(
            spark.read.text(self.path, wholetext=True, recursiveFileLookup=True)
        )

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Publish the messages atomically, skipping the write if ``write_id`` was already published."""
        folder = AtomicFolder(messages.sparkSession, self.path)
        name = write_id or uuid.uuid4().hex
        if name not in folder.names():
            folder.publish(
                name,
                messages.select("payload")
                .write.option("maxRecordsPerFile", _LINES_PER_FILE)
                .text,
            )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Parse all published messages, failing on any that does not match ``schema``."""
        AtomicFolder(spark, self.path).create()
        return (
            spark.read.schema(schema)
            .options(recursiveFileLookup="true", mode="FAILFAST")
            .json(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic(Feed):
    """A Kafka topic usable as a feed or a sink. Requires Spark's Kafka connector on the classpath.

    The topic should use broker timestamps (``message.timestamp.type=LogAppendTime``),
    because jobs rely on them to close windows. Publishing has at-least-once semantics.
    """

    servers: str
    topic: str

    order = ("received_at", "shard", "message_id")

    def stream(
        self, spark: SparkSession, start: StartPosition, checkpoint: AtomicFolder
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return parse_kafka_records(
            reader.load(subscribe=self.topic, startingOffsets=start, **self.options)
        )

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save(
            topic=self.topic, **self.options
        )


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages. A value that is not valid UTF-8 becomes a null payload."""
    return records_df.select(
        col("offset").alias("message_id"),
        col("partition").cast("long").alias("shard"),
        col("timestamp").alias("received_at"),
        try_validate_utf8(col("value").cast("string")).alias("payload"),
    )


def compute_files_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of the file metadata under ``path`` that changes when a file is added, removed or modified."""
    digest_df = _list_files(spark, path).agg(
        bit_xor(xxhash64("path", "length", "modificationTime")).alias("digest")
    )
    return digest_df.select(F.hex(or_zero("digest"))).first()[0]


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def _lines_to_messages(files_df: DataFrame) -> DataFrame:
    # Latin-1 maps bytes to characters one-to-one, so invalid UTF-8 can still be detected after splitting into lines.
    content = decode(col("value").cast("binary"), "ISO-8859-1")
    lines = regexp_extract_all(content, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)
    modified_at = col("_metadata.file_modification_time")
    first_id = shiftrightunsigned(
        xxhash64(substring_index("_metadata.file_path", "/", -2), modified_at), 2
    )
    files_with_id_df = files_df.select(
        first_id.alias("first_id"), modified_at.alias("received_at"), "value"
    )
    return files_with_id_df.select(
        "first_id", "received_at", posexplode(lines).alias("place", "line")
    ).select(
        (col("first_id") + col("place")).alias("message_id"),
        lit(0).cast("long").alias("shard"),
        "received_at",
        try_validate_utf8(encode("line", "ISO-8859-1").cast("string")).alias("payload"),
    )


def _is_after_start(
    spark: SparkSession, path: str, start: StartPosition, checkpoint: AtomicFolder
) -> Column:
    """Return a predicate for files modified after the start position, which is checkpointed once on the first run."""

    def resolve_start_position() -> str:
        if start == "earliest":
            return start
        return str(
            _list_files(spark, path)
            .agg(or_zero(F.max(unix_micros("modificationTime"))))
            .first()[0]
        )

    position = checkpoint.remember("start_position", resolve_start_position)
    if position == "earliest":
        return lit(True)
    return unix_micros("_metadata.file_modification_time") > int(position)
