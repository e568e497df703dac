"""Consecutive row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, xxhash64

from viewtide.session import get_shuffle_partitions


def with_row_number(
    df: DataFrame, group_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per ``group_col`` as ``output_col``, ordered by a hash of ``keys``.

    The hash range is split into slices. Each is sorted independently and offset by the row count of earlier slices,
    so even a very large group is distributed across all tasks. The numbers don't depend on the partitioning.
    ``df`` is read twice.
    """
    slice_bits = (2 * get_shuffle_partitions(df.sparkSession)).bit_length()
    key_hash = xxhash64(*keys)
    sliced = df.withColumn("_slice", shiftright(key_hash, 64 - slice_bits))
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - col("count")
    slice_offsets = (
        sliced.groupBy(group_col, "_slice")
        .count()
        .select(group_col, "_slice", preceding_count.alias("_first"))
    )
    index_in_slice = (
        row_number().over(
            Window.partitionBy(group_col, "_slice").orderBy(key_hash, *keys)
        )
        - 1
    )
    return (
        sliced.join(slice_offsets, [group_col, "_slice"])
        .withColumn(output_col, col("_first") + index_in_slice)
        .drop("_slice", "_first")
    )
