"""Run NumPy code in Spark tasks on slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import viewtide
from viewtide.session import make_unique_path, get_shared_folder
from viewtide.sources.folders import AtomicFolder

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

_ARCHIVE_NAME = "viewtide-tasks.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, whether or not it is installed there."""
    with _SHIP_LOCK:
        if not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            # Store the archive outside any scratch directory, since executors added later must still find it.
            folder = AtomicFolder(
                spark,
                make_unique_path(spark, "viewtide-library", get_shared_folder(spark)),
            )
            folder.publish_file(_ARCHIVE_NAME, _zip_library())
            spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of ``texts`` of about ``slice_bytes`` each, never splitting an individual text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to ``rows`` in slices containing about ``slice_bytes`` of the binary ``text`` column."""
    ship_library(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield function(batch[row_slice])

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group of ``rows``. The caller must ensure that group sizes are bounded."""
    ship_library(rows.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return function(group)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    spark: SparkSession,
    function: Callable[[list[bytes]], pa.Array],
    data_type: str,
    text: Column,
) -> Column:
    """Apply ``function`` to the binary ``text`` column as an Arrow UDF, producing one value per row."""
    ship_library(spark)

    @arrow_udf(data_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice].to_pylist()) for row_slice in iter_slices(texts)]
        )

    return process_batch(text)


def _zip_library() -> bytes:
    package_dir = Path(viewtide.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
