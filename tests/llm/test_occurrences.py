"""Tests for co-locating equal keys through multi-hop shuffles, and for determinism across task retries."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text
from tests.support import collect_rows
from viewtide.llm import occurrences
from viewtide.llm.arrays import mix64
from viewtide.llm.occurrences import Route
from viewtide.llm.passages import remove_repeated_passages
from viewtide.llm.repeats import SubstringDedupConfig, remove_duplicate_substrings
from viewtide.session import settings


@pytest.fixture
def relayed_hops(monkeypatch):
    """Shrink bucket size and fan-out so small inputs need multiple hops, and record each hop after the first."""
    hops = []
    original_relayed = occurrences.Matcher._relayed
    monkeypatch.setattr(occurrences, "_BUCKET_OCCURRENCES", 64)
    monkeypatch.setattr(occurrences, "_MOST_FAN_OUT", 5)
    monkeypatch.setattr(
        occurrences.Matcher,
        "_relayed",
        lambda *args: hops.append(args[-1]) or original_relayed(*args),
    )
    return hops


@pytest.mark.parametrize(
    ("bucket_count", "route"),
    [(1, (1, 1)), (512, (512, 1)), (513, (23, 2)), (10**8, (465, 3))],
)
def test_route_minimizes_hops_within_fan_out_limit(bucket_count, route):
    assert Route.to_at_least(bucket_count) == route


def test_routing_is_independent_of_start_bucket_and_uses_all_buckets():
    route = Route(fan_out=3, hops=3)
    key_hashes = mix64(np.arange(500, dtype=np.uint64))

    def get_final_bucket(bucket, key_hash):
        for hop in range(route.hops):
            bucket = int(route.next_buckets(bucket, key_hash, hop))
        return bucket

    final_buckets = [
        {get_final_bucket(start, key_hash) for start in (0, 7, 26, 2**64 - 1)}
        for key_hash in key_hashes
    ]
    assert all(len(buckets) == 1 for buckets in final_buckets) and set().union(
        *final_buckets
    ) == set(range(27))


def test_multi_hop_substring_dedup_matches_brute_force(spark, relayed_hops):
    rng = random.Random(3)
    texts = {
        length: "".join(rng.choices("abé", [5, 4, 1], k=length))
        for length in range(130)
    }
    docs = create_documents_df(spark, list(texts.items())).repartition(5)
    actual = collect_by_id(
        remove_duplicate_substrings(
            docs, SubstringDedupConfig(15, anchor_bytes=8, most_per_anchor=5)
        )
    )
    assert max(relayed_hops) >= 2
    assert {
        doc_id: brute_force.sha256(row["kept"]) for doc_id, row in actual.items()
    } == {
        doc_id: report["kept_sha256"]
        for doc_id, report in brute_force.find_duplicate_substrings(texts, 15).items()
    }


def test_multi_hop_passage_dedup_keeps_only_first_occurrence(spark, relayed_hops):
    shared_text = generate_text("shared", 50)
    texts = [
        f"{generate_text(n, 20)} {n} {shared_text} {n} {generate_text(n + 999, 20)}"
        for n in range(100)
    ]
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, texts).repartition(5))
    )
    assert max(relayed_hops) >= 2
    assert [actual[n]["text"] for n in range(100)] == [
        texts[0],
        *(text.replace(shared_text, "") for text in texts[1:]),
    ]


def test_task_output_blocks_are_independent_of_row_order(spark, monkeypatch):
    captured_dfs = []
    original_map_slices = occurrences.map_slices
    monkeypatch.setattr(
        occurrences,
        "map_slices",
        lambda *args: captured_dfs.append(original_map_slices(*args))
        or captured_dfs[-1],
    )

    def collect_initial_blocks(texts):
        captured_dfs.clear()
        remove_duplicate_substrings(create_documents_df(spark, texts).coalesce(1))
        return collect_rows(captured_dfs[0])

    duplicate_docs = [(doc_id, generate_text(doc_id % 3, 40)) for doc_id in range(20)]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2000"}):
        assert (
            collect_initial_blocks(duplicate_docs)
            == collect_initial_blocks(duplicate_docs[::-1])
            != []
        )
