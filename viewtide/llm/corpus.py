"""Helpers for reading corpus tables and joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct

from viewtide.sources.datasets import dataset_path

# Ids should be unique, but the key includes a text checksum so that a reused id can't join to another text's results.
DOCUMENT_KEYS = ["doc_id", "version"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text with nulls replaced by the empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def text_checksum(text: Column | str = "text") -> Column:
    """Return a checksum that distinguishes texts with the same id."""
    return F.hash(text_or_empty(text))


def select_keyed_text(docs: DataFrame, text: Column) -> DataFrame:
    """Select the document keys and ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_checksum().alias("version"),
        text.alias("text"),
    )


def join_on_document_keys(
    left: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on the document keys, using null-safe equality for ``doc_id``."""
    condition = col("row.doc_id").eqNullSafe(col("found.doc_id")) & (
        col("row.version") == col("found.version")
    )
    right_columns = [
        f"found.{name}" for name in right.columns if name not in DOCUMENT_KEYS
    ]
    return (
        left.alias("row")
        .join(right.alias("found"), condition, how)
        .select("row.*", *right_columns)
    )


def nest_documents(docs: DataFrame) -> DataFrame:
    """Select the document keys and nest each row in a ``document`` struct to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_checksum().alias("version"),
        struct("*").alias("document"),
    )


def with_text(document: Column, text: Column, columns: list[str]) -> Column:
    """Replace the text in the ``document`` struct, and update ``n_chars`` if it is one of its ``columns``."""
    updated = document.withField("text", text)
    return (
        updated.withField("n_chars", length(text).cast("long"))
        if "n_chars" in columns
        else updated
    )
