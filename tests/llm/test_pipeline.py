"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    replace_word,
    write_table,
)
from tests.support import collect_rows
from viewtide.llm.corpus import read_table
from viewtide.session import materialize

LONG = generate_text("long", 30_000)
QUESTION = generate_text("question", 20)

# The token is synthetic test data.
TEXTS = {
    "null": None,
    "empty": "",
    "too short": generate_text(1, 19),
    "repetitive": generate_text(2, 4, "\n") + " one two three" * 40,
    "clean": generate_text(3, 20),
    "long": LONG,
    "near copy": replace_word(LONG, 9, "changed"),
    "copy in capitals": generate_text(3, 20).replace("g", "G"),
    "contaminated": f"{generate_text(4, 380)} {QUESTION}",
    "barely touched": f"{generate_text(5, 381)} {QUESTION}",
    "leaky": f"{generate_text(6, 30)} token: abc123xyz",
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    records = [
        (doc_id, text, None, name, len(text or ""))
        for doc_id, (name, text) in enumerate(TEXTS.items())
    ]
    write_table(data_dir, "documents", DOCUMENTS_SCHEMA, records + records[4:6])
    return write_table(
        data_dir, "benchmark", "item_id long, text string", [(1, QUESTION)]
    )


def test_each_stage_produces_expected_output(spark, planted_dir, tmp_path):
    docs = input_df = with_conflicting_columns(
        read_table(spark, planted_dir, "documents")
    )
    dropped_by_stage, remaining_sources = {}, set(TEXTS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_by_stage[name] = remaining_sources - {
            source for (source,) in collect_rows(docs, "source")
        }
        remaining_sources -= dropped_by_stage[name]
    assert dropped_by_stage == {
        "quality_rules": {"null", "empty", "too short", "repetitive"},
        "near_dedup": {"near copy", "copy in capitals"},
        "decontamination": {"contaminated"},
        "secret_scan": set(),
    }
    expected = {
        name: TEXTS[name].replace("token: abc123xyz", "[ASSIGN]")
        for name in sorted(remaining_sources)
    }
    assert collect_rows(docs, "source", "text", "n_chars") == [
        (name, text, len(text)) for name, text in expected.items()
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir)
    assert collect_rows(packed_df.filter("piece = 0"), "doc_id") == collect_rows(
        docs, "doc_id"
    )
    corpus_pipeline.write_sequences(spark, planted_dir, str(tmp_path / "sequences"))
    written_df = spark.read.parquet(str(tmp_path / "sequences")).selectExpr(
        "sequence_id", "length(ids) / 4"
    )
    assert collect_rows(written_df) == collect_rows(
        packed_df.groupBy("sequence_id").sum("length")
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert collect_rows(corpus_pipeline.run(spark, empty_corpus_dir)) == []
