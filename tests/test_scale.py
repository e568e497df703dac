"""Tests for physical plan properties that query results on small datasets can't reveal."""

import re
from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import FileFeedFixture, budget_request, event, create_df
from viewtide.operators import budget
from viewtide.operators.impact import get_plays_near_alerts
from viewtide.operators.joins import lookup_join, salted_join
from viewtide.operators.messages import decode_events
from viewtide.operators.ordered import with_next_row
from viewtide.plans.catalog import QUERIES
from viewtide.session import materialize
from viewtide.sources.datasets import load
from viewtide.sources.schemas import BUDGET_REQUESTS, PLAYBACK_EVENTS
from viewtide.streaming.engagement import ViewingSessionJob
from viewtide.streaming.trending import LiveMetricsJob

ROW_COUNT = 60_000

# Queries that reuse the same play aggregate in multiple branches of the plan.
BRANCHING_QUERIES = [
    "drop_breakdown",
    "leaderboard_replay",
    "ranged_play_counts",
    "rank_movers",
    "segment_trending",
    "sliding_trending",
]


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering skew thresholds."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame with a third of its rows on key 0. Values are incompressible, like event IDs."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return cluster.range(ROW_COUNT, numPartitions=20).withColumns(
        {"key": key, "value": xxhash64("id")}
    )


def get_final_plan(df):
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def max_partition_share(df):
    partition_counts = df.groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in partition_counts) / sum(
        row["count"] for row in partition_counts
    )


def test_top_per_minute_pushes_down_filter_projection_and_group_limit(
    cluster, awkward_dir
):
    cluster.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_final_plan(QUERIES["top_per_minute"].run(cluster, awkward_dir))
    assert "EqualTo(event_type,play)" in plan
    assert (
        "ReadSchema: struct<event_type:string,content_id:string,timestamp_ms:bigint>"
        in plan
    )
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


@pytest.mark.parametrize("name", BRANCHING_QUERIES)
def test_branching_query_scans_archive_once_and_uses_only_equi_joins(
    cluster, awkward_dir, name
):
    plan = get_final_plan(QUERIES[name].run(cluster, awkward_dir))
    assert plan.count("FileScan parquet [event_type") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_decode_events_parses_payload_once(cluster, awkward_dir):
    decoded_df = decode_events(load(cluster, awkward_dir, "event_messages"))
    assert (
        get_final_plan(
            decoded_df.filter("reject_reason IS NULL AND region = 'US'")
        ).count("from_json(")
        == 1
    )


def test_lookup_join_splits_skewed_partitions_between_aggregations_on_join_key(skewed):
    counts_df = skewed.groupBy("key").count()
    totals_df = (
        lookup_join(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("value") / col("count")))
    )
    assert "skew=true" in get_final_plan(totals_df)


def test_salted_join_distributes_hot_key_without_aqe(cluster, skewed):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = cluster.range(ROW_COUNT).toDF("key")
    assert max_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        max_partition_share(salted_join(skewed, lookup_df, ["key"], rows_per_part=200))
        < 0.1
    )
    duplicates_df = skewed.select("key")
    assert (
        max_partition_share(
            salted_join(duplicates_df, lookup_df, ["key"], rows_per_part=200)
        )
        < 0.15
    )


def test_salted_join_splits_any_number_of_hot_keys(cluster):
    hot_keys_df = cluster.range(ROW_COUNT).withColumn("key", col("id") % 1500)
    joined_df = salted_join(
        hot_keys_df, cluster.range(1500).toDF("key"), ["key"], rows_per_part=4
    )
    partitions_per_key_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partitions_per_key_df.filter("count > 1").count() == 1500


def test_rank_movers_never_uses_hour_as_sole_join_key(cluster, awkward_dir):
    plan = get_final_plan(QUERIES["rank_movers"].run(cluster, awkward_dir))
    join_keys = re.findall(r"Join(?:\(skew=true\))? \[(.*?)\]", plan)
    assert join_keys and all(
        re.search("content_id|play_count", keys) for keys in join_keys
    )


def test_audience_cube_does_not_group_by_user_after_explode(cluster, awkward_dir):
    plan = get_final_plan(QUERIES["audience_cube"].run(cluster, awkward_dir))
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", plan[: plan.index("Generate")]
    )
    assert grouping_keys and not any("user_id_token" in keys for keys in grouping_keys)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 3


def test_plays_near_alerts_are_filtered_by_broadcast_join_before_any_shuffle(
    spark, awkward_dir
):
    alerts_df = spark.range(1).select(
        lit("show_1").alias("content_id"), lit(5680224).cast("long").alias("slice")
    )
    plan = get_final_plan(
        get_plays_near_alerts(
            alerts_df, load(spark, awkward_dir, "playback_events"), timedelta(minutes=5)
        )
    )
    assert (
        "Exchange" not in plan[plan.index("BroadcastHashJoin") : plan.index("FileScan")]
    )


@pytest.mark.parametrize(
    ("job_type", "path"),
    [(LiveMetricsJob, "metrics_path"), (ViewingSessionJob, "sessions_path")],
)
def test_job_reads_each_message_once(spark, tmp_path, job_type, path):
    source = FileFeedFixture(tmp_path / "feed", PLAYBACK_EVENTS)
    source.deliver(event(1), event(100))
    query = job_type(
        spark=spark,
        feed=source.feed,
        checkpoint=str(tmp_path),
        **{path: str(tmp_path / "out")},
    ).start()
    while not query.recentProgress and not query.awaitTermination(1):
        pass
    query.stop()
    assert query.recentProgress[0].numInputRows == 2


def test_title_count_parallelism_scales_with_shuffle_partitions(cluster, tmp_path):
    source = FileFeedFixture(tmp_path / "feed", PLAYBACK_EVENTS)
    job = ViewingSessionJob(
        spark=cluster,
        feed=source.feed,
        checkpoint=str(tmp_path),
        sessions_path=f"{tmp_path}/out",
    )
    keys = "user_id_token string, slot bigint, content_id string"
    measures = "session_start timestamp, session_end timestamp, event_count bigint, play_count bigint"
    titles_df = create_df(
        cluster,
        f"{keys}, {measures}",
        [("hot", slot, "a", None, None, 1, 1) for slot in range(800)],
    )
    assert job.condense(titles_df).rdd.getNumPartitions() == 40
    assert max_partition_share(job.condense(titles_df)) < 0.1


def test_with_next_row_distributes_hot_key_across_partitions(skewed):
    with_next_df = with_next_row(skewed, ["key"], ["id"], floor(col("id") / 600))
    assert (
        max_partition_share(with_next_df.filter(coalesce("next.id", lit(1)) > 0)) < 0.1
    )


def test_watch_time_links_time_slices_without_rescan_or_join(cluster, awkward_dir):
    plan = get_final_plan(QUERIES["watch_time"].run(cluster, awkward_dir))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") == 5
        and "Join" not in plan
    )
    # Partial aggregation deduplicates a heavily redelivered event before the first shuffle.
    assert "HashAggregate" in plan[plan.rindex("Exchange") :]


def test_compare_policies_shares_shuffles_across_policies(spark, monkeypatch):
    requests_df = materialize(
        create_df(
            spark,
            BUDGET_REQUESTS,
            [budget_request(0) for _ in range(budget.PAGE_SIZE + 1)],
        )
    )
    plans = []
    monkeypatch.setattr(
        budget,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or materialize(df),
    )
    totals_plan = get_final_plan(budget.compare_policies(requests_df))
    pages_plan, backlog_plan = plans[:2]
    assert "Generate" not in pages_plan[pages_plan.index("Exchange") :]
    assert backlog_plan.rindex("Exchange hashpartitioning") < backlog_plan.index(
        "LeftSemi"
    )
    assert totals_plan.count("Exchange") == 3 and "endpoint" not in totals_plan
