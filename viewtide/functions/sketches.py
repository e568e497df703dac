"""Mergeable, bounded-size sketches for estimating distinct user counts and overlap."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from viewtide.functions.columns import ColumnOrName, as_column, or_zero

# 2^14 registers or entries give a standard error of about 0.8%.
LOG2_SKETCH_SIZE = 14


def user_sketch(token: ColumnOrName) -> Column:
    """Aggregate non-null tokens into a HyperLogLog sketch of at most 16 KB."""
    return hll_sketch_agg(_hash_token(token), LOG2_SKETCH_SIZE)


def merged_user_count(sketch: ColumnOrName) -> Column:
    """Merge HyperLogLog sketches and estimate the number of distinct users in their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def overlap_sketch(token: ColumnOrName) -> Column:
    """Aggregate non-null tokens into a theta sketch, which unlike HyperLogLog can be intersected."""
    return theta_sketch_agg(_hash_token(token), LOG2_SKETCH_SIZE)


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two theta sketches. Return 0 if both are empty."""
    intersection_size = theta_sketch_estimate(theta_intersection(left, right))
    union_size = (
        theta_sketch_estimate(left) + theta_sketch_estimate(right) - intersection_size
    )
    return least(or_zero(try_divide(intersection_size, union_size)), lit(1.0))


def _hash_token(token: ColumnOrName) -> Column:
    # Hash first because the sketch functions skip empty strings, which are valid tokens.
    return when(as_column(token).isNotNull(), xxhash64(token))
