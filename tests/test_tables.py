from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import create_df, collect_rows
from viewtide.plans.catalog import QUERIES
from viewtide.session import (
    CHECKPOINT_DIR,
    materialize,
    materialize_with_cleanup,
    settings,
    get_shared_folder,
    working_area,
)
from viewtide.sources.folders import AtomicFolder
from viewtide.sources.tables import Table

TABLE_SCHEMA = "name string, amount bigint"
IDEMPOTENT_LOADS = [
    "anomaly_resolution",
    "budget_ledger",
    "event_ingest",
    "event_ingest_strict",
    "event_publish_job",
    "feed_round_trip_job",
    "trending_history_backfill",
]


@pytest.fixture
def table_with(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path / "table"), TABLE_SCHEMA, **options
    )


@pytest.fixture
def batch(spark):
    return lambda **amounts: create_df(spark, TABLE_SCHEMA, amounts.items())


def test_missing_table_reads_as_empty(table_with):
    empty_df = table_with().read()
    assert (empty_df.dtypes, collect_rows(empty_df)) == (
        [("name", "string"), ("amount", "bigint")],
        [],
    )


def test_upsert_keeps_latest_value_even_if_null(table_with, batch):
    table = table_with(keys=("name",))
    table.write(batch(a=1, b=2, c=3))
    table.write(batch(a=5, b=None))
    assert collect_rows(table.read()) == [("a", 5), ("b", None), ("c", 3)]


def test_duplicate_write_id_is_ignored_even_after_compaction(table_with, batch):
    table = table_with(keys=("name",), accumulate={"amount": F.sum}, compact_after=2)
    for write_id in ["job-1", "job-1", "job-2", "job-3", "job-3", "job-4"]:
        table.write(batch(a=1), write_id)
    assert collect_rows(table.read()) == [("a", 4)]
    assert collect_rows(table.read_unmerged()) == [("a", 1), ("a", 3)]


def test_reader_keeps_snapshot_when_table_is_replaced(table_with, batch):
    table = table_with()
    table.seed(batch(a=1))
    snapshot_df = table.read()
    table.replace(batch(b=2))
    table.seed(batch(c=3))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_merging_bounds_folder_count_without_rewriting_seed_data(
    table_with, batch, tmp_path
):
    table = table_with(
        keys=("name",), accumulate={"amount": F.sum}, merge_after=3, retention=4
    )
    table.seed(batch(old=7))
    [seed_folder] = table.live_folders()
    for batch_id in range(20):
        for _ in range(2):
            table.write(batch(a=1), f"job-{batch_id}")
        assert table.live_folders()[0] == seed_folder and len(table.live_folders()) <= 6
    assert len(table.live_folders()) == 5
    assert collect_rows(table.read()) == [("a", 20), ("old", 7)]
    assert (
        len(list((tmp_path / "table").glob("write=*"))) <= 12
        and table.superseded() == []
    )


def test_merging_preserves_write_order(table_with, batch):
    table = table_with(keys=("name",), merge_after=2)
    for batch_id in range(5):
        table.write(batch(a=-batch_id, **{f"only{batch_id}": batch_id}))
    assert collect_rows(table.read()) == [
        ("a", -4),
        *((f"only{batch_id}", batch_id) for batch_id in range(5)),
    ]


def test_superseded_folders_from_another_run_are_listed_but_not_deleted(
    table_with, batch, monkeypatch
):
    table = table_with(retention=1)
    table.write(batch(a=1), "oldest")
    monkeypatch.setattr("viewtide.sources.folders._EXPENDABLE", set())
    table.replace(batch(a=2))
    assert table.superseded() == []
    table.compact()
    assert [path.rpartition("-")[2] for path in table.superseded()] == ["oldest"]


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    with working_area(spark) as work_dir:
        result_df = materialize_with_cleanup(
            spark, lambda: materialize(materialize(spark.range(3)))
        )
        assert collect_rows(result_df) == [(0,), (1,), (2,)]
        assert len(AtomicFolder(spark, work_dir).names()) == 1
    assert AtomicFolder(spark, work_dir).names() == []


def test_failed_write_commits_no_rows_and_can_be_retried(spark, table_with, batch):
    table = table_with()
    amount = when(col("id") < 99, col("id")).otherwise(
        raise_error("a failure made up for the test")
    )
    with pytest.raises(PySparkException):
        table.write(
            spark.range(100).select(lit("a").alias("name"), amount.alias("amount")),
            "first",
        )
    assert collect_rows(table.read()) == []
    table.write(batch(a=1), "first")
    assert collect_rows(table.read()) == [("a", 1)]


def test_filter_on_partition_column_prunes_partitions(table_with, batch, capsys):
    table = table_with(keys=("name",), partition_by=("name",))
    table.write(batch(a=1, b=2))
    table.write(batch())
    table.write(batch(a=3))
    filtered_df = table.read().filter(col("name") == "a")
    filtered_df.explain()
    assert "PartitionFilters: [isnotnull(name" in capsys.readouterr().out
    assert collect_rows(filtered_df) == [("a", 3)]


@pytest.mark.parametrize("name", IDEMPOTENT_LOADS)
def test_load_is_idempotent(spark, awkward_dir, tmp_path, name):
    first_run_rows = collect_rows(QUERIES[name].run(spark, awkward_dir, str(tmp_path)))
    assert (
        collect_rows(QUERIES[name].run(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({CHECKPOINT_DIR: "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(make_cluster_session({}))


def test_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["17", "5"]
    assert [spark.conf.get(key, None) for key in overrides] == original_values
