"""Replay archived rows through a streaming job to backfill its output or test a change."""

import math
from dataclasses import fields
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros
from pyspark.sql.types import TimestampType

from viewtide.session import make_unique_path, get_shuffle_partitions, working_area
from viewtide.sources.feeds import ParquetFeed
from viewtide.sources.folders import AtomicFolder

Job = TypeVar("Job")

_ROWS_PER_TASK = 1_000_000


def replay(
    job_type: type[Job],
    rows: DataFrame,
    order_by: str = "received_at",
    deliveries: int = 2,
    **arguments: Any,
) -> Job:
    """Replay ``rows`` through a new job in ``order_by`` order and return the finished job.

    The input is split into at least ``deliveries`` roughly equal chunks, or more if needed to limit each to a million
    rows per shuffle partition. Like a scheduled job, the job stops after each chunk and resumes from its checkpoint.
    ``arguments`` are forwarded to the job. If it accepts ``shards``, that defaults to all shards in ``rows``.
    """
    spark = rows.sparkSession
    arguments.setdefault("checkpoint", make_unique_path(spark, "checkpoint"))
    if "shard" in rows.columns and "shards" in {
        field.name for field in fields(job_type)
    } - set(arguments):
        arguments["shards"] = [
            row.shard for row in rows.select("shard").distinct().collect()
        ]
    with working_area(spark) as temp_dir:
        staging_dir, feed_dir = (
            AtomicFolder(spark, f"{temp_dir}/{name}") for name in ("waiting", "feed")
        )
        deliveries = _write_deliveries(rows, order_by, deliveries, staging_dir.path)
        feed_dir.create()
        job = job_type(
            spark=spark, feed=ParquetFeed(feed_dir.path, rows.schema), **arguments
        )
        for index in range(deliveries):
            if index > 0:
                job.catch_up()
            if f"delivery={index}" in staging_dir.names():
                feed_dir.move_in(f"{staging_dir.path}/delivery={index}", str(index))
        job.finish()
    return job


def _write_deliveries(
    rows: DataFrame, order_by: str, min_deliveries: int, path: str
) -> int:
    """Write one directory per delivery, with about one file per shuffle partition, and return the delivery count."""
    row_count = max(rows.count(), 1)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    deliveries = max(
        min_deliveries, math.ceil(row_count / num_partitions / _ROWS_PER_TASK)
    )
    sort_key = (
        unix_micros(order_by)
        if rows.schema[order_by].dataType == TimestampType()
        else col(order_by)
    )
    quantiles = [(index + 1) / deliveries for index in range(deliveries)]
    bounds = rows.agg(percentile_approx(sort_key, quantiles, 10 * deliveries)).first()[
        0
    ] or [0]

    delivery_index = size(F.filter(lit(bounds), lambda bound: sort_key > bound))
    writer = rows.withColumn("delivery", delivery_index).write.partitionBy("delivery")
    writer.option(
        "maxRecordsPerFile", math.ceil(row_count / deliveries / num_partitions)
    ).parquet(path)
    return deliveries
