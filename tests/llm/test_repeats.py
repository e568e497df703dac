"""Tests for exact substring deduplication and near-duplicate passage removal."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    replace_word,
)
from viewtide.llm.arrays import mix64
from viewtide.llm.compact_windows import compact_windows, signature_runs
from viewtide.llm.passages import (
    PassageDedupConfig,
    remove_repeated_passages,
    find_similar_passages,
)
from viewtide.llm.repeats import SubstringDedupConfig, remove_duplicate_substrings


def jaccard(text, other):
    shingles, other_shingles = (
        set(brute_force.ngrams(passage.lower().split(), 5)) for passage in (text, other)
    )
    return len(shingles & other_shingles) / len(shingles | other_shingles)


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(14, anchor_bytes=9, merge_bytes=9000, part_bytes=30),
        SubstringDedupConfig(15, anchor_bytes=8, most_per_anchor=5),
    ],
)
def test_dense_substring_dedup_matches_brute_force_regardless_of_partitioning(
    spark, repeats
):
    rng = random.Random(repeats.window_bytes)
    texts = {
        rng.randrange(-999, 999): "".join(rng.choices("abé", [5, 4, 1], k=length))
        for length in range(130)
    }
    actual = collect_by_id(
        remove_duplicate_substrings(
            create_documents_df(spark, list(texts.items())).repartition(3), repeats
        )
    )
    expected = brute_force.find_duplicate_substrings(texts, repeats.window_bytes)
    assert sum(report["n_spans"] for report in expected.values()) > 3
    assert {
        doc_id: (brute_force.sha256(row["kept"]), len(row["removed"]))
        for doc_id, row in actual.items()
    } == {
        doc_id: (report["kept_sha256"], report["n_spans"])
        for doc_id, report in expected.items()
    }


def test_substring_dedup_requires_full_window_within_one_document(spark):
    window = generate_text("window", 40).replace("é", "e")[:100]
    texts = [
        window[:50],
        window[50:],
        f"1{window}1",
        f"2{window[:99]}2",
        f"3{window}3",
        *(n + window for n in "456"),
    ]
    deduplicated = [
        row["kept"].decode()
        for _, row in sorted(
            collect_by_id(
                remove_duplicate_substrings(create_documents_df(spark, texts))
            ).items()
        )
    ]
    assert deduplicated == [*texts[:4], "33", "4", "5", "6"]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), max_size=4), st.integers(1, 8)
)
@settings(deadline=None)
def test_each_subsequence_meeting_min_width_is_in_exactly_one_compact_window(
    texts, width
):
    tokens = np.array([token for text in texts for token in text], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = [mix64(tokens + seed) for seed in (1, 99)]
    band = [
        compact_windows(values, bounds[:-1], bounds[1:], width) for values in hashes
    ]
    spans = [
        (i, j)
        for start, end in pairwise(bounds)
        for i in range(start, end)
        for j in range(i + width, end + 1)
    ]

    for i, j in spans:
        window_hashes = [
            min_hash
            for left, centre, right, min_hash in zip(*band[0])
            if left <= i <= centre < j <= right
        ]
        assert window_hashes == [hashes[0][i:j].min()]
    runs = zip(*signature_runs(band, width))
    signatures = [
        (i, signature) for first, stop, signature in runs for i in range(first, stop)
    ]
    minima = [
        (i, tuple(values[i:j].min() for values in hashes))
        for i, j in spans
        if j - i == width
    ]
    assert [i for i, _ in signatures] == [i for i, _ in minima]
    pairs = {
        (signature, min_hashes)
        for (_, signature), (_, min_hashes) in zip(signatures, minima)
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({min_hashes for _, min_hashes in pairs})
    )


def test_finds_exact_passage_within_dissimilar_region():
    heading = generate_text("heading", 10)
    passage = generate_text("passage", 50)
    words, source = (
        f"{heading} {generate_text(seed, 30 + seed)} {passage}".encode().split()
        for seed in (0, 7)
    )
    assert list(find_similar_passages(words, source, PassageDedupConfig())) == [
        (range(40, 90), range(47, 97), 1.0)
    ]
    assert list(find_similar_passages(words[:-1], source, PassageDedupConfig())) == []


def test_passage_dedup_has_high_recall_and_no_false_positives_at_threshold(spark):
    passages = [generate_text(f"passage {n}", 50) for n in range(200)]
    sources = [
        f"{generate_text(n, 40)} {passage} {generate_text(n + 999, 40)}"
        for n, passage in enumerate(passages)
    ]
    near_duplicates = [
        f"{generate_text(f'near {n}', 30)} {replace_word(text, 5 + n % 40, 'changed')}"
        for n, text in enumerate(passages)
    ]
    non_duplicates = [
        replace_word(replace_word(replace_word(text, 2, "x"), 25, "y"), 47, "z")
        for text in passages
    ]
    texts = [text.encode() for text in sources + near_duplicates + non_duplicates]
    actual = collect_by_id(
        remove_repeated_passages(
            create_documents_df(spark, sources + near_duplicates + non_duplicates)
        )
    )

    flagged_ids = [doc_id for doc_id, row in actual.items() if row["removed"]]
    assert set(flagged_ids) <= set(range(200, 400)) and len(flagged_ids) >= 0.95 * 200
    for doc_id in flagged_ids:
        for match in actual[doc_id]["passages"]:
            source = texts[match["source_doc_id"]][
                match["source_start"] : match["source_end"]
            ]
            assert (
                match["similarity"]
                == jaccard(texts[doc_id][match["start"] : match["end"]], source)
                >= 0.8
            )


def test_min_length_is_measured_from_first_to_last_shared_shingle():
    def find_missed_edit_positions(length):
        source = generate_text("passage", length)
        copies = (
            replace_word(source, position, "changed").encode().split()
            for position in range(length)
        )
        matches_per_copy = (
            list(
                find_similar_passages(
                    copy, source.encode().split(), PassageDedupConfig()
                )
            )
            for copy in copies
        )
        return [
            position for position, matches in enumerate(matches_per_copy) if not matches
        ]

    assert find_missed_edit_positions(50) == [*range(5), *range(45, 50)]
    assert find_missed_edit_positions(55) == []


def test_removes_exact_duplicate_despite_earlier_fragment(spark):
    passages = [generate_text(f"passage {n}", 50) for n in range(20)]
    fragments = [
        f"{passage.rpartition(' ')[0]} {generate_text(n, 30)}"
        for n, passage in enumerate(passages)
    ]
    duplicates = [f"é {passage.replace('g', 'G')} é" for passage in passages]
    actual = collect_by_id(
        remove_repeated_passages(
            create_documents_df(spark, fragments + passages + duplicates)
        )
    )
    assert [
        row["text"] for _, row in sorted(actual.items())
    ] == fragments + passages + ["é  é"] * 20


@pytest.mark.parametrize("line_count", [0, 60])
def test_removes_near_duplicate_despite_earlier_fragments_and_frequent_lines(
    spark, line_count
):
    passages = [generate_text(f"passage {n}", 50) for n in range(40)]
    near_duplicates = [
        replace_word(text, 5 + n, "changed") for n, text in enumerate(passages)
    ]
    copies = list(enumerate(passages + near_duplicates, 10_000))
    fragments = [
        f"{text.rpartition(' ')[0]} {generate_text(n, 30)}"
        for n, text in enumerate(passages)
    ]
    lines = [
        f"a{n} b{n} c{n} {text.split(' ', 3)[3]} d{n}"
        for text in passages
        for n in range(line_count)
    ]

    def collect_removed_passages(texts):
        actual = collect_by_id(
            remove_repeated_passages(create_documents_df(spark, texts))
        )
        return {
            doc_id: row["passages"] for doc_id, row in actual.items() if row["removed"]
        }

    baseline = collect_removed_passages(copies)
    assert len(baseline) >= 0.95 * 40
    assert collect_removed_passages(fragments + lines + copies) == baseline


def test_removes_exact_duplicate_when_source_overlaps_another_document(spark):
    passages = [generate_text(f"passage {n}", 51 + n % 10) for n in range(40)]
    fragments = [
        f"{generate_text(n, 30)} {' '.join(text.split()[:49])}"
        for n, text in enumerate(passages)
    ]
    sources = [f"{generate_text(n, 30)} {text}" for n, text in enumerate(passages)]
    duplicates = [
        f"{generate_text(n + 999, 30)} {text}" for n, text in enumerate(passages)
    ]
    actual = collect_by_id(
        remove_repeated_passages(
            create_documents_df(spark, fragments + sources + duplicates)
        )
    )
    assert [actual[80 + n]["text"] for n in range(40)] == [
        f"{generate_text(n + 999, 30)} " for n in range(40)
    ]


def test_removes_all_previously_seen_windows_from_repetitive_corpus(spark):
    rng = random.Random(1)
    lines = [generate_text(f"line {n}", 6 + 3 * n) for n in range(8)]
    texts = [" ".join(rng.choices(lines, k=9)).replace("é", "e") for _ in range(150)]
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts).repartition(3))
    )
    seen = set()
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"\S+", text))
        windows = [
            (first.start(), last.end()) for first, last in zip(words, words[49:])
        ]
        for start, end in windows:
            if text[start:end] in seen:
                assert any(
                    span["start"] <= start and end <= span["end"]
                    for span in actual[doc_id]["removed"]
                )
        seen.update(text[start:end] for start, end in windows)
        for match in actual[doc_id]["passages"]:
            source = texts[match["source_doc_id"]][
                match["source_start"] : match["source_end"]
            ]
            assert match["source_doc_id"] < doc_id
            assert (
                match["similarity"]
                == jaccard(text[match["start"] : match["end"]], source)
                >= 0.8
            )


def test_shared_passage_is_kept_only_in_lowest_id_document(spark):
    shared = generate_text("shared", 50)
    texts = [
        (
            500 - n,
            f"{generate_text(n, 20)} {n} {shared} {n} {generate_text(n + 999, 20)}",
        )
        for n in range(500)
    ]
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts).repartition(4))
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        doc_id: text if doc_id == 1 else text.replace(shared, "")
        for doc_id, text in texts
    }
