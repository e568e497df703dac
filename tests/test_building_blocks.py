"""Test the generic operators against plain Python reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from tests.support import create_df, collect_rows
from viewtide.operators.graph import connected_components, page_rank
from viewtide.operators.joins import lookup_join, salted_join
from viewtide.operators.ordered import (
    with_next_row,
    with_global_row_number,
    with_total_before,
)
from viewtide.operators.quantiles import nearest_rank_quantile
from viewtide.operators.ranking import top_n_over_spans


@pytest.fixture
def chance():
    return random.Random(3)


def test_joins_preserve_skewed_key_rows_and_never_match_null_keys(spark, chance):
    fact_df = create_df(
        spark,
        "key string, id int",
        [(chance.choice(["hot"] * 5 + ["a", "z", None]), n) for n in range(300)],
    )
    lookup_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), (None, 5)],
    )
    assert collect_rows(lookup_join(fact_df, lookup_df, ["key"])) == collect_rows(
        fact_df.join(lookup_df, "key", "left")
    )
    assert collect_rows(
        salted_join(fact_df, lookup_df, ["key"], rows_per_part=10)
    ) == collect_rows(fact_df.join(lookup_df, "key"))


def test_lookup_join_matches_int_and_bigint_keys(spark):
    assert collect_rows(
        lookup_join(
            create_df(spark, "key int", [(1,)]),
            create_df(spark, "key bigint", [(1,)]),
            ["key"],
            "inner",
        )
    ) == [(1,)]


def test_top_n_over_spans(spark, chance):
    starts = [chance.randrange(-100, 100) for _ in range(300)]
    spans = [
        (score, start, start + chance.choice([1, 2, 3, 7, 8, 9, 64]))
        for score, start in enumerate(starts)
    ]
    ticks = range(-110, 180)
    expected = [
        (tick, position, score)
        for tick in ticks
        for position, score in enumerate(
            [score for score, start, end in spans if start <= tick < end][:3], 1
        )
    ]
    spans = create_df(spark, "score int, first_tick bigint, end_tick bigint", spans)
    ranked_df = top_n_over_spans(
        spans, create_df(spark, "tick bigint", zip(ticks)), 3, ["score"], longest=64
    )
    assert collect_rows(ranked_df, "tick", "position", "score") == expected


@pytest.mark.parametrize("slice_width", [1, 10, 10_000])
def test_next_row_and_running_total_are_independent_of_slice_width(
    spark, chance, slice_width
):
    series = {
        key: sorted(chance.sample(range(500), size))
        for key, size in [("a", 200), ("b", 20), ("c", 1)]
    }
    points_df = create_df(
        spark,
        "key string, t int",
        [(key, t) for key, times in series.items() for t in times],
    )
    slice_col = floor(col("t") / slice_width)

    expected_next = [
        (key, *pair)
        for key, times in series.items()
        for pair in zip(times, [*times[1:], None])
    ]
    assert (
        collect_rows(
            with_next_row(points_df, ["key"], ["t"], slice_col),
            "key",
            "t",
            col("next.t").alias("n"),
        )
        == expected_next
    )
    expected_totals = [
        (key, *pair)
        for key, times in series.items()
        for pair in zip(times, accumulate(times, initial=0))
    ]
    assert (
        collect_rows(
            with_total_before(points_df, ["key"], ["t"], slice_col, "t"),
            "key",
            "t",
            "total_before",
        )
        == expected_totals
    )


def test_with_next_row_allows_null_values_but_drops_null_keys_and_slices(spark):
    series = [
        (1, None),
        (1, ""),
        (2, None),
        (10, None),
        (10, "x"),
        (25, None),
        (40, "y"),
        (41, None),
    ]
    records = [*(("", *point) for point in series), (None, 1, "x"), ("", None, "x")]
    points_df = create_df(spark, "key string, t int, label string", records)
    result_df = with_next_row(points_df, ["key"], ["t", "label"], floor(col("t") / 10))
    assert result_df.columns == [*points_df.columns, "next"]
    assert collect_rows(
        result_df,
        "t",
        "label",
        col("next.t").alias("next_t"),
        col("next.label").alias("next_label"),
    ) == [
        (*point, *next_point)
        for point, next_point in zip(series, [*series[1:], (None, None)])
    ]
    assert collect_rows(result_df.filter("next IS NULL"), "t") == [(41,)]


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, chance):
    values = chance.sample(range(10_000), 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        create_df(session, "value int", zip(values)), [desc("value")]
    )
    assert collect_rows(numbered_df, "position", "value") == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_quantile_rank_is_rounded_half_to_even(spark):
    ranks = {1: 1, 50: 50, 60: 59, 100: 99, 120: 119, 150: 148}
    value_counts = [
        (size, value / 1e6 + 1, 1) for size in ranks for value in range(1, size + 1)
    ]
    value_counts += [(0, 0.0, 99), (0, 7.0, 1)]
    quantiles_df = nearest_rank_quantile(
        create_df(spark, "id int, value double, samples bigint", value_counts),
        ["id"],
        "value",
        0.99,
    )
    assert collect_rows(quantiles_df) == [
        (0, 100, 0.0),
        *((size, size, rank / 1e6 + 1) for size, rank in ranks.items()),
    ]


@pytest.mark.parametrize("edge_count", [0, 60])
def test_page_rank_matches_linear_system_solution(spark, chance, edge_count):
    node_count = 30
    weights = np.zeros((node_count, node_count))
    for _ in range(edge_count):
        weights[tuple(chance.sample(range(node_count - 2), 2))] += chance.randint(1, 9)
    edges = [
        (int(source), int(target), weights[source, target])
        for source, target in np.argwhere(weights)
    ]

    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(node_count) - 0.85 * transition_matrix.T,
        np.full(node_count, 0.15 / node_count),
    )
    nodes_df = create_df(spark, "node int", zip(range(node_count)))
    scores = collect_rows(
        page_rank(
            nodes_df, create_df(spark, "source int, target int, weight double", edges)
        )
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-9)


def test_page_rank_on_large_star_graph(spark):
    node_count = 250_000
    nodes_df = spark.range(node_count).toDF("node")
    edges_df = nodes_df.filter("node > 0").selectExpr(
        "0 AS source", "node AS target", "1 AS weight"
    )
    scores_df = page_rank(nodes_df, edges_df, tolerance=1e-6)
    min_score, max_score, total_score = scores_df.agg(
        F.min("score"), F.max("score"), F.sum("score")
    ).first()
    hub_score = 1 / (node_count + 0.85)
    assert (min_score, max_score, total_score) == pytest.approx(
        (hub_score, (1 - hub_score) / (node_count - 1), 1), rel=1e-8
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    nodes = chance.sample(range(3000), 3000)
    chain = nodes[:2500]
    star = nodes[2500:2900]
    cycle = nodes[2900:2990]
    isolated = nodes[2990:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, *zip(isolated))
        for node in component
    ]
    components_df = connected_components(
        create_df(spark, "node int", zip(nodes)),
        create_df(spark, "source int, target int", edges),
    )
    assert collect_rows(components_df) == sorted(expected)
