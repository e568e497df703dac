"""Tests for duplicate rows, duplicate and null IDs, and input columns that collide with internal column names."""

import pytest
from pyspark.sql.functions import col, lit, size

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from viewtide.llm.decontamination import drop_contaminated, find_contamination
from viewtide.llm.packing import pack_pieces
from viewtide.llm.passages import remove_repeated_passages
from viewtide.llm.queries import TOKENIZER
from viewtide.llm.repeats import remove_duplicate_substrings
from viewtide.llm.repetition import drop_repetitive, evaluate_repetition
from viewtide.llm.rule_ensemble import score_quality
from viewtide.llm.sanitisation import sanitise
from viewtide.llm.secret_scan import find_secrets, redact_secrets
from viewtide.llm.sharding import ShardingConfig, assign_shards
from viewtide.llm.simhash import drop_near_duplicates, near_duplicate_groups
from viewtide.llm.tokens import tokenize_into_chunks, get_tokenizer_path

# The name, email address and password are synthetic test data.
DUPLICATE_TEXT = generate_text("copied", 60)
SENSITIVE_TEXT = f"{generate_text('private', 60)} {'-' * 99} Zqarn ann@mail.example {'~' * 99} password=hunter22"
ROWS = [
    (1, DUPLICATE_TEXT),
    (1, DUPLICATE_TEXT),
    (2, DUPLICATE_TEXT),
    (2, SENSITIVE_TEXT),
    (None, DUPLICATE_TEXT),
    (None, None),
    (3, ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(create_documents_df(spark, ROWS))


def build_expected_rows(*values):
    """Pair each ID in ``ROWS`` with its expected value, sorted in the same order as collected results."""
    pairs = zip((doc_id for doc_id, _ in ROWS), values, strict=True)
    return sorted(
        pairs, key=lambda pair: [(value is not None, value) for value in pair]
    )


def assert_columns_preserved(result_df, docs):
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert collect_rows(result_df.select(*CONFLICTING_COLUMNS).distinct()) == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    ]


def test_repetition_rules(docs):
    assert collect_rows(
        evaluate_repetition(docs), "doc_id", "kept"
    ) == build_expected_rows(*[True] * 5, False, False)
    filtered_df = drop_repetitive(docs)
    assert filtered_df.count() == 5
    assert_columns_preserved(filtered_df, docs)


def test_near_duplicates(docs):
    assert collect_rows(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == build_expected_rows(1, 1, 1, 2, 1, 3, 3)
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (1, DUPLICATE_TEXT),
        (2, SENSITIVE_TEXT),
        (3, ""),
    ]
    assert_columns_preserved(deduplicated_df, docs)


def test_decontamination(spark, docs):
    benchmark_df = create_df(
        spark,
        "item_id string, text string",
        [
            ("x", DUPLICATE_TEXT),
            ("x", DUPLICATE_TEXT),
            (None, DUPLICATE_TEXT),
            ("y", None),
        ],
    )
    contamination_df = find_contamination(docs, with_conflicting_columns(benchmark_df))
    assert collect_rows(contamination_df, "doc_id", "item_ids") == build_expected_rows(
        ["x"], ["x"], ["x"], [], ["x"], [], []
    )
    assert collect_rows(contamination_df, "doc_id", "n_hit") == build_expected_rows(
        60, 60, 60, 0, 60, 0, 0
    )
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert collect_rows(decontaminated_df, "doc_id", "text") == [
        (None, None),
        (2, SENSITIVE_TEXT),
        (3, ""),
    ]
    assert_columns_preserved(decontaminated_df, docs)


def test_secrets(docs):
    assert collect_rows(
        find_secrets(docs), "doc_id", size("spans")
    ) == build_expected_rows(0, 0, 0, 1, 0, 0, 0)
    redacted_df = redact_secrets(docs)
    expected_text = SENSITIVE_TEXT.replace("password=hunter22", "[ASSIGN]")
    assert collect_rows(redacted_df, "doc_id", "text") == build_expected_rows(
        DUPLICATE_TEXT,
        DUPLICATE_TEXT,
        DUPLICATE_TEXT,
        expected_text,
        DUPLICATE_TEXT,
        None,
        "",
    )
    assert_columns_preserved(redacted_df, docs)


def test_sanitisation(docs):
    # These words appear in no other document, so each could re-identify the email address. A shared prefix cannot.
    prefixes = {word[:3] for word in DUPLICATE_TEXT.split()}
    words = generate_text("private", 60).split()
    masked_words = " ".join(
        f"{word[:3]}*" if len(word) > 3 and word[:3] in prefixes else "[REMOVED]"
        for word in words
    )
    expected_text = (
        f"{masked_words} {'-' * 99} [REMOVED] [EMAIL] {'~' * 99} [REMOVED]=[REMOVED]"
    )
    assert collect_rows(sanitise(docs), "doc_id", "text") == build_expected_rows(
        DUPLICATE_TEXT,
        DUPLICATE_TEXT,
        DUPLICATE_TEXT,
        expected_text,
        DUPLICATE_TEXT,
        None,
        "",
    )


def test_substring_and_passage_dedup(docs):
    expected = build_expected_rows(
        DUPLICATE_TEXT, DUPLICATE_TEXT, "", SENSITIVE_TEXT, DUPLICATE_TEXT, "", ""
    )
    assert (
        collect_rows(
            remove_duplicate_substrings(docs), "doc_id", col("kept").cast("string")
        )
        == expected
    )
    assert collect_rows(remove_repeated_passages(docs), "doc_id", "text") == expected


def test_quality_scoring_without_valid_labels_for_both_classes(spark, docs):
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (9, 0)],
    )
    assert [
        score for _, score in collect_rows(score_quality(docs, labels_df))
    ] == pytest.approx([3 / 4] * 7)


def test_sharding(docs):
    sharded_df = assign_shards(
        docs.withColumn("shard", lit("old")), ShardingConfig(shard_count=2)
    )
    assert collect_rows(sharded_df, "doc_id", "shard") == build_expected_rows(
        0, 0, 0, 1, 0, 1, 1
    )
    assert collect_rows(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 0),
        (1, 1),
        (1, 2),
    ]
    assert_columns_preserved(sharded_df, docs)


def test_packing(docs):
    chunks_df = tokenize_into_chunks(docs, get_tokenizer_path(TOKENIZER)).withColumns(
        {"rank": lit("own"), "offset": lit("old")}
    )
    packed_rows = collect_rows(
        pack_pieces(chunks_df), "sequence_id", "offset", "length", "rank"
    )
    assert len(packed_rows) == 7 and {
        (sequence_id, rank) for sequence_id, _, _, rank in packed_rows
    } == {(0, "own")}
    assert [offset for _, offset, *_ in packed_rows] == [
        0,
        *(offset + length for _, offset, length, _ in packed_rows[:-1]),
    ]
