"""Exact quantiles for groups that are too large to sort in a single task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, floor, greatest, lit, log2, signum

from viewtide.functions.columns import or_zero
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import preceding_rows_window

_BANDS_PER_DOUBLING = 1024
_BAND_OF_ONE = 2**31


def nearest_rank_quantile(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, probability: float
) -> DataFrame:
    """Return each group's total ``samples`` and its ``quantile``, the value at rank ``probability * samples``.

    The ``samples`` column of ``value_counts`` holds the frequency of each finite value in ``value_col``. The rank
    is 1-based and rounded half to even using exact decimal arithmetic. A histogram of narrow log-scale bands
    first locates the band containing the rank, so only the distinct values in that band are sorted.
    """
    magnitude = floor(log2(F.abs(value_col)) * _BANDS_PER_DOUBLING) + _BAND_OF_ONE
    band = or_zero(signum(value_col).cast("long") * magnitude)
    banded_counts = value_counts.withColumn("band", band)
    band_keys = [*keys, "band"]

    rank = greatest(
        bround(col("total") * lit(Decimal(str(probability)))).cast("long"), lit(1)
    )
    contains_rank = (col("below") < col("rank")) & (
        col("rank") <= col("below") + col("samples")
    )
    target_bands = (
        banded_counts.groupBy(*band_keys)
        .agg(F.sum("samples").alias("samples"))
        .withColumn("total", F.sum("samples").over(Window.partitionBy(*keys)))
        .withColumns(
            {
                "rank": rank,
                "below": or_zero(
                    F.sum("samples").over(preceding_rows_window(keys, ["band"]))
                ),
            }
        )
        .filter(contains_rank)
        .drop("samples")
    )
    offset_in_band = or_zero(
        F.sum("samples").over(preceding_rows_window(keys, [value_col]))
    )
    return (
        lookup_join(banded_counts, target_bands, band_keys, "inner")
        .withColumn("below", col("below") + offset_in_band)
        .filter(contains_rank)
        .select(*keys, col("total").alias("samples"), col(value_col).alias("quantile"))
    )
