"""Check that stateful jobs produce the same results with repeated restarts and table compaction after every write."""

from functools import partial

import pytest

from tests.support import assert_matches_sql
from viewtide.plans import latency, live, privacy
from viewtide.plans.catalog import QUERIES
from viewtide.sources.tables import Table
from viewtide.streaming.replay import replay

STATEFUL_QUERIES = [
    "trending_job",
    "stream_drops_warm_start",
    "stream_silence_alerts",
    "stream_watermark_counts",
    "stream_viewing_sessions",
    "stream_click_to_play",
    "stream_latency_slo",
    "privacy_budget_job",
    "slowest_shard_close_job",
    "stream_budget_out_of_order",
]
SHARDED_INPUT_QUERIES = [
    "trending_job",
    "drop_alert_job",
    "interval_leaderboard_job",
    "stream_drops_warm_start",
]


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_results_are_independent_of_batch_boundaries_and_compaction(
    spark, awkward_dir, monkeypatch, name
):
    original_write = Table.write

    def write_and_compact(table, *args):
        original_write(table, *args)
        table.compact()

    monkeypatch.setattr(Table, "write", write_and_compact)
    for plan_module in (latency, live, privacy):
        monkeypatch.setattr(plan_module, "replay", partial(replay, deliveries=5))
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_dir).toArrow(), QUERIES[name].sql, awkward_dir
    )


@pytest.mark.parametrize("name", SHARDED_INPUT_QUERIES)
def test_results_are_unchanged_when_shards_are_read_sequentially(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(live, "replay", partial(replay, order_by="shard"))
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_dir).toArrow(), QUERIES[name].sql, awkward_dir
    )
