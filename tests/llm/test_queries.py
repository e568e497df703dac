"""Check each query against a brute-force reference on the sample corpus, edge-case rows and empty tables."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_texts
from tests.support import collect_rows
from viewtide.llm import queries
from viewtide.llm.tokens import get_tokenizer_path


def assert_base_spans(result_df, texts, kinds):
    actual = collect_by_id(result_df)
    for report in actual.values():
        base_spans = [
            span
            for span in report.pop("spans").split(",")
            if span.partition(":")[0] in kinds
        ]
        assert brute_force.sha256(",".join(base_spans)) == report["base_sha256"]
    assert actual == {
        doc_id: brute_force.build_span_report(text, kinds)
        for doc_id, text in texts.items()
    }


def test_personal_data_spans(spark, corpus_dir):
    assert_base_spans(
        queries.personal_data_spans(spark, corpus_dir),
        read_texts(corpus_dir),
        brute_force.PII_RULES,
    )


def test_secret_spans(spark, corpus_dir):
    assert_base_spans(
        queries.secret_spans(spark, corpus_dir),
        read_texts(corpus_dir),
        brute_force.SECRET_RULES,
    )


def test_repetition_verdicts(spark, corpus_dir):
    actual = collect_by_id(queries.repetition_verdicts(spark, corpus_dir))
    assert not any([row.pop("kept") and row["base_failed"] for row in actual.values()])
    assert actual == {
        doc_id: brute_force.compute_repetition_stats(text)
        for doc_id, text in read_texts(corpus_dir).items()
    }


def test_simhash_groups(spark, corpus_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_texts(corpus_dir).items()
    }
    components = brute_force.connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints)
    )
    assert collect_by_id(queries.simhash_groups(spark, corpus_dir)) == {
        doc_id: {
            "fingerprint": f"{fingerprint:016x}",
            "component_id": components[doc_id],
        }
        for doc_id, fingerprint in fingerprints.items()
    }


def test_repeated_strings(spark, corpus_dir):
    assert collect_by_id(
        queries.repeated_strings(spark, corpus_dir)
    ) == brute_force.find_duplicate_substrings(read_texts(corpus_dir))


def test_benchmark_overlap(spark, corpus_dir):
    expected = brute_force.compute_contamination(
        read_texts(corpus_dir), read_texts(corpus_dir, "benchmark", "item_id")
    )
    assert collect_by_id(queries.benchmark_overlap(spark, corpus_dir)) == expected


def test_repeated_passages_removes_exact_duplicates_and_keeps_unique_text(
    spark, corpus_dir
):
    actual = collect_by_id(queries.repeated_passages(spark, corpus_dir))
    texts = read_texts(corpus_dir)
    assert actual.keys() == texts.keys()
    seen_windows, seen_shingles = set(), set()
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        boundaries = [
            0,
            *map(int, re.findall("[0-9]+", actual[doc_id]["spans"])),
            len(text),
        ]
        retained_parts = [
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        ]
        assert actual[doc_id]["kept_sha256"] == brute_force.sha256(
            b"".join(retained_parts)
        )
        assert all(
            seen_windows.isdisjoint(
                map(hash, brute_force.ngrams(part.lower().split(), 50))
            )
            for part in retained_parts
        )

        shingles = brute_force.ngrams(text.lower().split(), 5)
        if sum(shingle in seen_shingles for shingle in shingles) < 37:
            assert actual[doc_id]["n_removed"] == 0
        assert all(source_id < doc_id for source_id in actual[doc_id]["source_doc_ids"])
        seen_windows.update(map(hash, brute_force.ngrams(text.lower().split(), 50)))
        seen_shingles.update(shingles)


def test_shard_assignment(spark, corpus_dir):
    actual = collect_by_id(queries.shard_assignment(spark, corpus_dir))
    texts = read_texts(corpus_dir)
    assert actual.keys() == texts.keys()
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for doc_id, assignment in actual.items():
        text = (texts[doc_id] or "").encode()
        assert (assignment["size"], assignment["text_crc32"]) == (
            len(text) + 8,
            zlib.crc32(text),
        )
        assert (assignment["law"], assignment["grown_shard"]) == ("bytes", None)
        slots_by_shard[assignment["shard"]].append(assignment["slot"])
        shard_sizes[assignment["shard"]] += assignment["size"]
        shards_by_text[text].add(assignment["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert shard_sizes.keys() <= set(range(24))
    if len(texts) >= 1000:
        assert len(shard_sizes) == 24 and max(shard_sizes.values()) < 1.01 * min(
            shard_sizes.values()
        )


def test_packed_sequences(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed_df = queries.packed_sequences(spark, corpus_dir)
    assert collect_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)

    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *offsets, total = accumulate((length for _, length in chunks), initial=0)
        assert offsets == [offset for offset, _ in chunks] and total <= 2048
    assert len(sequences) <= 1.005 * sum(row[3] for row in expected) / 2048 + 2


def test_quality_scores(spark, corpus_dir):
    actual = collect_by_id(queries.quality_scores(spark, corpus_dir))
    assert actual.keys() == read_texts(corpus_dir).keys()
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
