"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query reports on every document, replacing long texts and lists with digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from viewtide.llm.corpus import read_table, utf8_bytes
from viewtide.llm.decontamination import find_contamination
from viewtide.llm.packing import pack_pieces
from viewtide.llm.passages import remove_repeated_passages
from viewtide.llm.repeats import remove_duplicate_substrings
from viewtide.llm.repetition import evaluate_repetition
from viewtide.llm.rule_ensemble import score_quality
from viewtide.llm.sanitisation import PII_DETECTORS, sanitise
from viewtide.llm.secret_scan import BASE_RULES, find_secrets
from viewtide.llm.sharding import ShardingConfig, assign_shards, record_size, same_text
from viewtide.llm.simhash import near_duplicate_groups
from viewtide.llm.spans import RegexDetector, format_spans, filter_by_kind
from viewtide.llm.tokens import tokenize_into_chunks, get_tokenizer_path

SHARD_COUNT = 24
TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that reveal it."""
    return _span_report(sanitise(_read_documents(spark, data_dir)), PII_DETECTORS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passages of 50 or more words removed from each document as near-duplicates of an earlier one."""
    spans = transform(
        "removed", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        *_removal_report(utf8_bytes()),
        array_join(spans, ",").alias("spans"),
        sort_array(array_distinct("passages.source_doc_id")).alias("source_doc_ids"),
        array_min("passages.similarity").alias("min_similarity"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        same_text().alias("digest"),
    )
    config = ShardingConfig(
        shard_count=SHARD_COUNT, group=col("digest"), size=col("size")
    )
    return assign_shards(records, config).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group.

    Documents are linked if their fingerprints are within a Hamming distance of 3.
    """
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all but the first occurrence of each 100-byte substring."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id", *_removal_report(col("kept"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain credentials."""
    return _span_report(find_secrets(_read_documents(spark, data_dir)), BASE_RULES)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from benchmark items, and flag contaminated documents."""
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document, holding out the labels of 20% of ids for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    return score_quality(_read_documents(spark, data_dir), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in packed sequences of 2048 tokens."""
    return sequence_layout(_read_documents(spark, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        col("repeat_words_8").alias("n_repeat_words"),
        "base_failed",
        "kept",
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_into_chunks(docs, get_tokenizer_path(TOKENIZER, tokenizer_dir))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _span_report(
    detections: DataFrame, base_detectors: Sequence[RegexDetector]
) -> DataFrame:
    spans = col("spans")
    kinds = [detector.kind for detector in base_detectors]
    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(spans, kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _removal_report(retained_bytes: Column) -> list[Column]:
    return [
        col("n_bytes"),
        (col("n_bytes") - length(retained_bytes)).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2(retained_bytes, 256).alias("kept_sha256"),
    ]
