"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from viewtide.session import materialize


def shared(aggregated: DataFrame, key: str) -> DataFrame:
    """Filter out null keys so that plan branches reading the same aggregate can reuse one shuffle.

    Spark pushes a not-null filter down only the branches that join on ``key``. Their plans then differ from
    the others, so the input is scanned and shuffled twice. Filtering every branch enables exchange reuse.
    """
    return aggregated.filter(col(key).isNotNull())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits the skewed
    partitions of ``df``. However, it skips these optimizations when an adjacent operator shares the join's
    partitioning, leaving a hot key in a single task. Adding a hash of the keys as an extra join key gives
    the join a distinct partitioning, so both optimizations remain available.
    """
    # Hashes are type-dependent, so cast the keys on both sides to their common type before hashing.
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    joined = df.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], rows_per_part: int = 10_000
) -> DataFrame:
    """Inner join with salting to distribute hot keys across tasks, at the cost of an extra counting pass.

    Use this for high-fan-out joins, where a partition can have a small input but still be expensive
    to process. Only the rows of ``other`` that match a hot key are replicated.
    """
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_part).alias("_parts")
    )
    # Materialize the hot keys so Spark knows the table is small and can broadcast it instead of shuffling.
    hot_keys = materialize(salt_counts.filter(col("_parts") > 1))
    num_salts = coalesce("_parts", lit(1))

    # The partition ID spreads out duplicate rows and, unlike a random salt, is deterministic across retries.
    hashed = df.withColumn("_part", xxhash64(spark_partition_id(), *df.columns))
    salted = (
        lookup_join(hashed, hot_keys, keys)
        .withColumn("_part", pmod("_part", num_salts))
        .drop("_parts")
    )
    replicated = (
        lookup_join(other, hot_keys, keys)
        .withColumn("_part", explode(sequence(lit(0), num_salts - 1)))
        .drop("_parts")
    )
    return salted.join(replicated, [*keys, "_part"]).drop("_part")
