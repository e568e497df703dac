"""Tests for bin packing and its use in sharding and training sequence packing."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import create_df, collect_rows
from viewtide.llm.bins import Bins
from viewtide.llm.configurations import optimal_configurations
from viewtide.llm.packing import LinearGroupingConfig, assemble_sequences, pack_pieces
from viewtide.llm.search_tree import AVLTree
from viewtide.llm.sharding import (
    ShardingConfig,
    assign_shards,
    pack_balanced_bins,
    write_shards,
)
from viewtide.llm.tokens import Encoder, tokenize_into_chunks, get_tokenizer_path

FRAGMENTS = [
    *"aZ.,!?'s \n\t\x1c\x85 é́Σİ7<[😀",
    "<|endoftext|>",
    "<|EndOfText|>",
    "'ll",
    "word",
]


def get_bin_item_sizes(bins):
    """Return the item sizes in each bin, asserting that the items are contiguous."""
    items_by_bin = defaultdict(list)
    for (
        size,
        first_rank,
        end_rank,
        per_bin,
        first_bin,
        first_offset,
    ) in bins.placements():
        for i in range(end_rank - first_rank):
            items_by_bin[first_bin + i // per_bin].append(
                (first_offset + i % per_bin * size, size)
            )
    assert sorted(items_by_bin) == list(range(bins.count))
    for items in map(sorted, items_by_bin.values()):
        assert [offset for offset, _ in items] == [
            0,
            *(offset + size for offset, size in items[:-1]),
        ]
    return [[size for _, size in items] for items in items_by_bin.values()]


def test_avl_tree_removes_ceiling_keys_and_stays_balanced():
    rng = random.Random(2)
    tree = AVLTree()
    keys = list(range(1000))
    for key in keys:
        tree.add(key, key)
    for _ in range(3000):
        target = rng.randrange(1100)
        if rng.random() < 0.4:
            tree.add(target, target)
            keys.append(target)
        elif (ceiling := tree.take_ceiling(target)) is not None:
            assert ceiling == min(key for key in keys if key >= target)
            keys.remove(ceiling)
        else:
            assert max(keys) < target
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)
    assert tree.values() == sorted(keys)


@given(st.lists(st.integers(1, 35), max_size=80))
@settings(deadline=None)
def test_histogram_packing_matches_per_item_packing(sizes):
    packed = get_bin_item_sizes(Bins(30).best_fit_decreasing(Counter(sizes)))
    assert sorted(map(sum, packed)) == brute_force.best_fit_decreasing(sizes, 30)


@given(
    st.lists(st.integers(1, 40), max_size=200),
    st.integers(1, 12),
    st.sampled_from([0.1, 1 / 3]),
)
@settings(deadline=None)
def test_linear_grouping_places_each_chunk_once_within_capacity(
    lengths, group_count, large_share
):
    packed = get_bin_item_sizes(
        LinearGroupingConfig(40, large_share, group_count).plan(Counter(lengths))
    )
    assert sorted(length for sequence in packed for length in sequence) == sorted(
        lengths
    )
    assert all(sum(sequence) <= 40 for sequence in packed)


def test_groups_have_equal_size_and_round_up_to_max_length():
    groups = LinearGroupingConfig(group_count=3).rounded_up(
        Counter({900: 1, 800: 3, 700: 2})
    )
    assert groups == {900: {900: 1, 800: 1}, 800: {800: 2}, 700: {700: 2}}


def test_solves_textbook_cutting_stock_problem():
    configurations, counts = optimal_configurations(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), 100
    )
    assert counts.sum() == pytest.approx(452.25, abs=0.01)
    assert counts @ configurations == pytest.approx([97, 610, 395, 211], abs=0.01)


def test_configurations_reach_optimum_on_best_fit_worst_case():
    scale = 10**9
    histogram = {510: 6 * scale, 270: 6 * scale, 260: 6 * scale, 230: 12 * scale}
    assert Bins(1000).best_fit_decreasing(histogram).count == 11 * scale
    assert (
        LinearGroupingConfig(1000, large_share=0.2, group_count=5).plan(histogram).count
        <= 9 * scale + 1
    )


def test_oversized_group_is_isolated_and_other_shards_are_balanced():
    loads = sorted(
        map(
            sum,
            get_bin_item_sizes(
                pack_balanced_bins({5000: 1, 7: 500, 5: 300, 1: 30}, shard_count=6)
            ),
        )
    )
    assert loads == [1006] * 5 + [5000]


def test_fixed_capacity_shards_match_best_fit_decreasing(spark, tmp_path):
    rng = random.Random(4)
    records = [
        (doc_id, rng.choice([None, *range(60)]), rng.randint(1, 90))
        for doc_id in range(300)
    ]
    docs = create_df(spark, "doc_id long, site int, bytes int", records)
    config = ShardingConfig(capacity=700, group=col("site"), size=col("bytes"))
    write_shards(docs, config, str(tmp_path / "out"))

    shards = [
        pq.read_table(sorted(shard_dir.glob("part-*"))).to_pydict()
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    site_sizes = [size for _, size in collect_rows(docs.groupBy("site").sum("bytes"))]
    assert sorted(
        sum(shard["bytes"]) for shard in shards
    ) == brute_force.best_fit_decreasing(site_sizes, 700)
    assert sum(len(set(shard["site"])) for shard in shards) == len(site_sizes)
    slots = dict(collect_rows(assign_shards(docs, config), "doc_id", "slot"))
    assert all(
        [slots[doc_id] for doc_id in shard["doc_id"]] == list(range(len(shard["site"])))
        for shard in shards
    )


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 0}, {"capacity": 9, "shard_count": 9}]
)
def test_sharding_requires_exactly_one_limit(spark, limits):
    with pytest.raises(ValueError, match="either"):
        ShardingConfig(**limits)


@pytest.mark.parametrize(
    ("name", "works_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_word_cache_preserves_token_ids(name, works_by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(6)
    encoder = Encoder(tokenizer.to_str())
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    encoded = encoder.encode(
        pa.array([text.encode() for text in ["skipped", *texts]])[1:]
    )
    assert encoder.works_by_word == works_by_word
    for text, ids in zip(texts, encoded, strict=True):
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_uppercase_accent_stays_decomposed_when_only_lowercase_has_composed_form():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    texts = [
        f"{letter}{chr(accent)}a"
        for letter in string.ascii_uppercase
        for accent in range(0x300, 0x370)
    ]
    encoded = Encoder(tokenizer.to_str()).encode(
        pa.array([text.encode() for text in texts])
    )
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_documents_round_trip_through_assembled_sequences(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [generate_text(count, count) for count in range(40)]
    chunks_df = tokenize_into_chunks(
        create_documents_df(spark, texts), tokenizer_path, max_tokens=64, end_id=50256
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_pieces(chunks_df, LinearGroupingConfig(capacity=64, group_count=4))
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        for offset, length, doc_id, chunk_index in sequence.pieces:
            chunks_by_doc[doc_id][chunk_index] = ids[offset : offset + length]
    doc_token_ids = [
        [token for _, ids in sorted(chunks_by_doc[doc_id].items()) for token in ids]
        for doc_id in range(40)
    ]
    decoded = Tokenizer.from_file(tokenizer_path).decode_batch(
        doc_token_ids, skip_special_tokens=False
    )
    assert decoded == [f"{text}<|endoftext|>" for text in texts]


@pytest.mark.parametrize("length", [None, 2049])
def test_rejects_chunk_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        pack_pieces(
            create_df(spark, "doc_id long, piece int, length long", [(1, 0, length)])
        )
