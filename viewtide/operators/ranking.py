"""Top-n selection: global, per group, and over time for scores with validity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from viewtide.functions.columns import ColumnOrName, as_column


def most_played_first() -> list[Column]:
    """Return the sort order for all leaderboards: ``play_count`` descending, then ``content_id`` descending."""
    return [desc("play_count"), desc("content_id")]


def top_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``position``. Each task retains only its local top ``n``."""
    # The limit produces a single small partition, so the window needs no additional shuffle.
    top_rows = (
        df.orderBy(*order_by).limit(n).withColumn("_partition", spark_partition_id())
    )
    position = row_number().over(Window.partitionBy("_partition").orderBy(*order_by))
    return top_rows.withColumn("position", position).drop("_partition")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``position``.

    For ``n`` up to 1,000, Spark limits each group before the shuffle, so no task receives a large group in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def collect_ranked_list(entry: ColumnOrName) -> Column:
    """Collect the ``entry`` values of a top-n result into an array ordered by ``position``."""
    ranked_entry = when(
        col("position").isNotNull(), struct("position", as_column(entry).alias("entry"))
    )
    return sort_array(collect_list(ranked_entry))["entry"]


def top_n_over_spans(
    spans: DataFrame,
    ticks: DataFrame,
    n: int,
    order_by: Sequence[ColumnOrName],
    longest: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` spans active at each integer ``tick`` (``first_tick <= tick < end_tick``).

    Spans must not exceed ``longest`` ticks. If ``keys`` is given, each group is ranked independently.

    Exploding each span into one row per tick would cost O(spans * ticks). Instead, each span is decomposed
    into dyadic intervals: aligned blocks of 1, 2, 4, ... ticks, at most two of each size. A row outside a
    block's top ``n`` cannot be in the top ``n`` at any tick in that block, so each block is pruned to ``n``
    rows and each tick joins to one block of each size.
    """
    block_keys = [*keys, "level", "block"]
    top_per_block = top_n_per_group(
        _split_into_aligned_blocks(spans), block_keys, n, order_by
    ).drop("position")
    tick_blocks = ticks.withColumn("level", _explode_levels(lit(longest))).withColumn(
        "block", _block_index("tick")
    )
    candidates = tick_blocks.join(top_per_block, block_keys).drop("level", "block")
    return top_n_per_group(candidates, [*keys, "tick"], n, order_by)


def _explode_levels(length: Column) -> Column:
    """Generate one row for each level whose block size (``2 ** level`` ticks) is at most ``length``."""
    return explode(sequence(lit(0), F.length(F.bin(length)) - 1))


def _block_index(tick: ColumnOrName) -> Column:
    return call_function("shiftright", as_column(tick), col("level"))


def _split_into_aligned_blocks(spans: DataFrame) -> DataFrame:
    first_block = _block_index(col("first_tick") - 1) + 1
    last_block = _block_index("end_tick") - 1
    # Blocks within a span merge pairwise into the next level, except an odd-indexed first or even-indexed last block.
    unpaired_blocks = array(
        when(first_block % 2 != 0, first_block), when(last_block % 2 == 0, last_block)
    )
    return (
        spans.withColumn("level", _explode_levels(col("end_tick") - col("first_tick")))
        .filter(first_block <= last_block)
        .withColumn("block", explode(unpaired_blocks))
        .filter(col("block").isNotNull())
        .drop("first_tick", "end_tick")
    )
