"""Helpers for building test data and collecting results. Times are seconds since 2024-01-01 00:00 UTC."""

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.sources.feeds import ParquetFeed
from viewtide.sources.schemas import DATASETS, EVENT, PLAYBACK_EVENTS

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
MINUTE, HOUR, DAY = 60, 3600, 86400

_ids = count(1)


def timestamp_at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def ms(seconds):
    return round((START.timestamp() + seconds) * 1000)


def event(seconds, content="a", kind="play", user="u", arrives=None, **overrides):
    return {
        "event_id": f"e{next(_ids)}",
        "event_type": kind,
        "user_id_token": user,
        "content_id": content,
        "timestamp_ms": ms(seconds),
        "region": "US",
        "device_type": "phone",
        "received_at": timestamp_at(seconds if arrives is None else arrives),
    } | overrides


def make_play_events(plays_per_minute, content="a", first_minute=0, **overrides):
    minute_counts = enumerate(plays_per_minute, first_minute)
    return [
        event(minute * MINUTE + 1, content, **overrides)
        for minute, play_count in minute_counts
        for _ in range(play_count)
    ]


def raw_message(payload, arrives=0, shard=0):
    return {
        "message_id": next(_ids),
        "shard": shard,
        "received_at": timestamp_at(arrives),
        "payload": payload,
    }


def message_of(row, shard=0):
    payload = json.dumps({name: row[name] for name in EVENT.names})
    return raw_message(payload, shard=shard) | {"received_at": row["received_at"]}


def alert_message(content="a", window_end=60, arrives=100, **fields):
    alert = {
        "content_id": content,
        "drop_percent": 70.0,
        "window_end": ms(window_end),
    } | fields
    return raw_message(json.dumps(alert), arrives)


def anomaly(anomaly_id, detected_at, content="a", window_end=60, **overrides):
    return {
        "anomaly_id": anomaly_id,
        "content_id": content,
        "detected_at": timestamp_at(detected_at),
        "drop_percent": 70.0,
        "window_end": timestamp_at(window_end),
        "resolved": False,
    } | overrides


def budget_request(seconds, user="u"):
    return {
        "request_id": next(_ids),
        "user_token": user,
        "query_time": timestamp_at(seconds),
        "endpoint": "/history",
    }


def create_arrow_table(schema, records):
    records = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, records):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def archive(spark, events):
    return create_df(spark, PLAYBACK_EVENTS, events)


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples (nulls first), converting timestamps to seconds since START."""

    def normalize_value(value):
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    tuples = [
        tuple(normalize_value(value) for value in record.values()) for record in records
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir):
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name in DATASETS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(actual: pa.Table, sql, data_dir):
    """Assert that the schema and rows match the DuckDB query result, within floating-point tolerance."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    connection.register("actual", actual)

    def get_schema(table):
        column_info = connection.execute(f"DESCRIBE {table}").fetchall()
        return [
            (name, data_type.removesuffix(" WITH TIME ZONE"))
            for name, data_type, *_ in column_info
        ]

    def fetch_sorted_rows(table):
        columns_doubles_last = sorted(
            get_schema(table), key=lambda column: column[1] == "DOUBLE"
        )
        select_list = ", ".join(
            f'"{name}"::{data_type}' for name, data_type in columns_doubles_last
        )
        return connection.execute(
            f"SELECT {select_list} FROM {table} ORDER BY ALL"
        ).fetchall()

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    assert get_schema("actual") == get_schema("expected")
    for actual_row, expected_row in zip(
        fetch_sorted_rows("actual"), fetch_sorted_rows("expected"), strict=True
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        )


class FileFeedFixture:
    """A Parquet streaming source that tests write to one file at a time."""

    def __init__(self, folder: Path, schema, **options):
        folder.mkdir(parents=True, exist_ok=True)
        self.folder = folder
        self.feed = ParquetFeed(str(folder), schema, options=options)

    def deliver(self, *records):
        staging_path = self.folder / "_incoming"
        pq.write_table(create_arrow_table(self.feed.schema, records), staging_path)
        staging_path.rename(self.folder / f"{next(_ids)}.parquet")
