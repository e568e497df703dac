"""Skew-resistant window calculations that avoid sorting all rows for a key in a single task.

Each splits a key's rows into contiguous slices, processes the slices in parallel, and combines the results
using one or two rows per slice. ``slice_expr`` must be non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from viewtide.functions.columns import ColumnOrName, or_zero
from viewtide.operators.joins import shared
from viewtide.session import materialize


def preceding_rows_window(
    keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_expr: Column
) -> DataFrame:
    """Add ``next``, a struct of the ``order_by`` columns from the key's next row, or null for its last row.

    The ``order_by`` columns must uniquely identify rows within a key. Rows with a null key or slice are dropped.
    """

    def get_row_struct(
        window_fn: Callable[[ColumnOrName], Column], window: WindowSpec
    ) -> Column:
        # Apply the function per column, since a prebuilt struct would be shuffled alongside its source columns.
        row = struct(*(window_fn(name).over(window).alias(name) for name in order_by))
        return when(window_fn(lit(True)).over(window), row)

    slice_keys = [*keys, "_slice"]
    is_last = col("next").isNull()
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    # Only the last row of each slice goes to the key's cross-slice partition. It carries the slice's first row
    # in ``_first``, unless it is the only row in the slice.
    boundary_window = Window.partitionBy(*keys, when(~is_last, col("_slice"))).orderBy(
        *order_by
    )
    return (
        reduce(shared, slice_keys, df.withColumn("_slice", slice_expr))
        .withColumn("next", get_row_struct(lead, slice_window))
        .withColumn(
            "_first", get_row_struct(first, preceding_rows_window(slice_keys, order_by))
        )
        .withColumn("_first", when(is_last, col("_first")))
        .withColumn(
            "next",
            coalesce(
                "next",
                lead("_first").over(boundary_window),
                get_row_struct(lead, boundary_window),
            ),
        )
        .drop("_slice", "_first")
    )


def with_total_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_expr: Column,
    value_col: str,
) -> DataFrame:
    """Add ``total_before``, the running sum of ``value_col`` over each key's preceding rows. Keys must not be null."""
    sliced = shared(df.withColumn("_slice", slice_expr), "_slice")
    slice_keys = [*keys, "_slice"]
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(value_col).alias(value_col))
    prior_slices_sum = or_zero(
        F.sum(value_col).over(preceding_rows_window(keys, ["_slice"]))
    )
    within_slice_sum = or_zero(
        F.sum(value_col).over(preceding_rows_window(slice_keys, order_by))
    )
    return (
        sliced.join(
            slice_totals.select(*slice_keys, prior_slices_sum.alias("_carried")),
            slice_keys,
        )
        .withColumn("total_before", col("_carried") + within_slice_sum)
        .drop("_slice", "_carried")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based global row number as ``position``, using range partitioning to distribute the sort."""
    # Range boundaries are sampled, so materialize the result to give both plan branches the same partitions.
    partitioned = df.repartitionByRange(*order_by).withColumns(
        {"_range": spark_partition_id(), "_one": lit(1)}
    )
    numbered = with_total_before(
        materialize(partitioned), [], order_by, col("_range"), "_one"
    )
    return numbered.withColumn("position", col("total_before") + 1).drop(
        "_range", "_one", "total_before"
    )
