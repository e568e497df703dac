"""Readers for the service's archived datasets."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.sources import stores
from viewtide.sources.schemas import DATASETS

_JOB_MANAGED_TABLES = {
    "anomaly_log": stores.anomaly_table,
    "budget_balances": stores.balance_table,
    "minute_trending": stores.history_table,
    "playback_events": stores.event_table,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from its default path under ``data_dir``."""
    return read_dataset(spark, dataset_path(data_dir, name), name)


def read_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, from plain Parquet or from a job-managed table."""
    schema = DATASETS[name]
    if name in _JOB_MANAGED_TABLES:
        table = _JOB_MANAGED_TABLES[name](spark, path)
        if table.has_been_written():
            return table.read().select(*schema.names)
    return spark.read.schema(schema).parquet(path)
