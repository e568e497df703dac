"""Tests for query plan and partitioning properties that results on small datasets cannot reveal."""

import re
import time
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_rows
from viewtide import session
from viewtide.llm import bins, passages
from viewtide.llm.arrays import Words
from viewtide.llm.numbering import with_row_number
from viewtide.llm.sanitisation import sanitise
from viewtide.llm.secret_scan import redact_secrets
from viewtide.llm.simhash import drop_near_duplicates


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return isolated_session


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize("operator", [sanitise, redact_secrets])
def test_plans_use_only_builtin_expressions_and_equi_joins(
    cluster, monkeypatch, operator
):
    plans, original_stored = [], session._stored
    monkeypatch.setattr(
        session,
        "_stored",
        lambda df, path: plans.append(get_query_plan(df)) or original_stored(df, path),
    )
    session.materialize(operator(create_documents_df(cluster, [generate_text(1, 30)])))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_drop_near_duplicates_shuffles_each_side_once(cluster):
    plan = get_query_plan(
        drop_near_duplicates(create_documents_df(cluster, [generate_text(1, 30)]))
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan)[:2] == [
        "identity",
        "identity",
    ]
    assert (
        "Exchange"
        not in plan[plan.index("partial_first") : plan.index("LocalTableScan")]
    )


def test_row_numbering_distributes_skewed_group_and_is_independent_of_partition_count(
    cluster,
):
    def collect_row_numbers(num_partitions):
        cluster.conf.set("spark.sql.shuffle.partitions", num_partitions)
        skewed_df = cluster.range(6000).withColumn("group", col("id") % 1)
        return collect_rows(
            with_row_number(skewed_df, "group", ["id"], "rank"),
            "rank",
            "id",
            spark_partition_id(),
        )

    few_partition_rows = collect_row_numbers(2)
    many_partition_rows = collect_row_numbers(20)
    assert [rank for rank, *_ in many_partition_rows] == list(range(6000))
    assert [row[:2] for row in few_partition_rows] == [
        row[:2] for row in many_partition_rows
    ]
    assert len({partition_id for *_, partition_id in many_partition_rows}) > 15


def test_packing_plan_is_broadcast_only_within_size_threshold(cluster, monkeypatch):
    plan = bins.Bins(10).best_fit_decreasing({3: 20, 4: 20})
    items_df = cluster.range(40).selectExpr("3 + id % 2 AS size", "id div 2 AS rank")
    broadcast_df = plan.assign(items_df, "size", "rank")
    monkeypatch.setattr(bins, "_MOST_BROADCAST_BYTES", 0)
    shuffled_df = plan.assign(items_df, "size", "rank")
    assert "Broadcast" in get_query_plan(
        broadcast_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)
    assert (
        collect_rows(shuffled_df) == collect_rows(broadcast_df)
        and shuffled_df.count() == 40
    )


def test_passage_dedup_cleans_up_shuffle_files_without_garbage_collection(cluster):
    local_dirs = list(
        cluster._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def get_shuffle_ids():
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    initial_ids = get_shuffle_ids()
    result_df = passages.remove_repeated_passages(
        create_documents_df(cluster, [generate_text(1, 60)] * 2)
    )
    # Shuffle cleanup is asynchronous. One shuffle may remain: the aggregation that sums text lengths.
    deadline = time.monotonic() + 5
    while len(get_shuffle_ids() - initial_ids) > 1 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(get_shuffle_ids() - initial_ids) <= 1
    assert collect_rows(result_df, "doc_id", "text") == [
        (0, generate_text(1, 60)),
        (1, ""),
    ]


def test_run_verification_hashes_words_once_regardless_of_pair_count(monkeypatch):
    text = generate_text("passage", 50).encode()
    batch_sizes = []
    run = {"signature": 1, "version": 0, "start": 0, "end": len(text), "text": text}
    empty_spans = pa.array(
        [[]] * 20, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    runs = pa.Table.from_pylist(
        [run | {"doc_id": doc_id} for doc_id in range(20)]
    ).append_column("found", empty_spans)
    monkeypatch.setattr(
        passages, "Words", lambda texts: batch_sizes.append(len(texts)) or Words(texts)
    )
    verified = passages._verify_runs_sequentially(
        runs, passages.PassageDedupConfig()
    ).to_pylist()
    assert [(match["doc_id"], match["source_doc_id"]) for match in verified] == [
        (n, 0) for n in range(1, 20)
    ]
    assert batch_sizes == [20]
