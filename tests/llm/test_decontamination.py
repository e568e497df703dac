import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text
from tests.support import create_df
from viewtide.llm.decontamination import WinnowingConfig, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("gram_words", [1, 7, 13])
def test_finds_all_shared_windows_for_any_ngram_size(spark, gram_words):
    rng = random.Random(gram_words)

    def generate_random_text(word_count):
        return " ".join(rng.choices("ab", k=word_count))

    texts = {doc_id: generate_random_text(rng.randrange(80)) for doc_id in range(300)}
    benchmark_items = {
        item_id: generate_random_text(rng.randrange(8, 22)) for item_id in range(40)
    }
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, benchmark_items.items())
    actual = collect_by_id(
        find_contamination(
            create_documents_df(spark, list(texts.items())),
            benchmark_df,
            WinnowingConfig(13, gram_words),
        )
    )
    assert {
        doc_id: (row["n_hit"], len(row["item_ids"])) for doc_id, row in actual.items()
    } == {
        doc_id: (row["n_hit"], row["n_items"])
        for doc_id, row in brute_force.compute_contamination(
            texts, benchmark_items
        ).items()
    }


def test_hits_require_full_window_within_one_document_and_item(spark):
    words = generate_text("item", 30).split()
    benchmark_items = [(1, " ".join(words[:15])), (2, " ".join(words[15:]))]
    texts = [
        " ".join(words[:12]),
        " ".join(words[12:27]),
        f"First; {'--'.join(words[1:14])}!",
    ]
    actual = collect_by_id(
        find_contamination(
            create_documents_df(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, benchmark_items),
        )
    )
    assert [actual[doc_id]["hit_words"] for doc_id in range(3)] == [
        [],
        [],
        list(range(1, 14)),
    ]


def test_shared_prompt_prefix_does_not_cause_join_explosion(spark):
    # A naive join would produce 30 documents x 300 occurrences x 28 windows x 3,000 items.
    prompt = generate_text("prompt", 40)
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, f"{prompt} q{item_id}") for item_id in range(3000)],
    )
    docs = create_documents_df(
        spark, [f"{prompt} and " * 300] * 30 + [f"{' '.join(prompt.split()[-12:])} q7"]
    )
    actual = collect_by_id(
        find_contamination(docs, benchmark_df).select("doc_id", "n_hit", "item_ids")
    )
    assert actual.pop(30) == {"n_hit": 13, "item_ids": [7]}
    assert (
        list(actual.values())
        == [{"n_hit": 40 * 300, "item_ids": list(range(3000))}] * 30
    )
