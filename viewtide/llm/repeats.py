"""Deduplicate long exact substrings by merging per-shard Burrows-Wheeler transforms (BWTs)."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from viewtide.llm import bwt
from viewtide.llm.arrays import (
    GOLDEN_RATIO,
    TextBuffer,
    concat_ranges,
    run_starts,
    run_totals,
    sliding_argmin,
)
from viewtide.llm.corpus import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    select_keyed_text,
    utf8_bytes,
)
from viewtide.llm.occurrences import OCCURRENCE, PLACE, Matcher, total_text_bytes
from viewtide.llm.removal import remove_ranges
from viewtide.llm.tasks import map_groups
from viewtide.session import materialize, get_shuffle_partitions

_COPY, _RIVAL, _CROWDED = range(3)
_RANGE_SCHEMA = "doc_id long, version int, start int, end int"
_WINDOW_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for exact substring deduplication.

    A window is a substring of ``window_bytes`` bytes. The other settings only control how work is distributed and
    never affect the result.

    Each window is keyed by an anchor (minimizer): its lowest-hashing substring of ``anchor_bytes`` bytes (at least 8).
    One merge processes about ``merge_bytes`` of text from ``shard_count`` shards, with at most ``most_per_anchor``
    segments per anchor. Long texts are scanned for anchors in chunks of ``part_bytes``.
    """

    window_bytes: int = 100
    anchor_bytes: int = 40
    shard_count: int = 4
    merge_bytes: int = 1 << 18
    most_per_anchor: int = 4096
    part_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.window_bytes:
            raise ValueError("An anchor must have from 8 bytes to those of a window")


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove all but the first occurrence of each substring of ``window_bytes`` bytes.

    Returns one row per input row, with ``doc_id``, the original size ``n_bytes``, the ``kept`` bytes and the merged
    ``removed`` ranges (``start``, ``end``).

    A byte is removed if it is covered by a window that also occurs earlier, either in a document with a smaller id or
    at a lower offset in the same document. Text is processed as UTF-8 bytes, so ``kept`` may contain partial
    characters; use ``make_valid_utf8`` to repair it.

    The BWT of a full corpus would not fit in one task, so suffixes are first partitioned by content. Identical windows
    have the same anchor, and consecutive windows sharing an anchor form a segment. A segment with a unique anchor
    contains no duplicates, and one identical to an earlier segment is deduplicated by hash. For the rest, a BWT is
    built per shard and merged per anchor bucket. A hot anchor, with too many segments for one merge, is extended to
    the full window, which distributes its windows across all tasks and deduplicates them by hash alone.

    Text is never truncated, and null text is treated as empty. Rows with the same id and text count as one document;
    different texts with the same id are ordered by checksum. Rows with a null id can't be ordered, so they are
    neither deduplicated nor used as sources. Empty input produces no rows.
    """
    texts = select_keyed_text(docs, utf8_bytes())
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    anchor_density = 2 / (config.window_bytes - config.anchor_bytes + 2)
    expected_segments = total_text_bytes(texts_with_id) * anchor_density
    segments = materialize(
        _AnchorMatcher(config, config.anchor_bytes).match(
            _split_into_chunks(texts_with_id, config), expected_segments
        )
    )
    bytes_by_status = dict(
        segments.groupBy("standing").agg(F.sum(col("end") - col("start"))).collect()
    )

    def filter_by_status(df: DataFrame, status: int) -> DataFrame:
        return df.filter(col("standing") == status)

    def get_segment_texts(status: int) -> DataFrame:
        segment_text = col("text").substr(col("start") + 1, col("end") - col("start"))
        return join_on_document_keys(
            texts, filter_by_status(segments, status), "inner"
        ).withColumn("text", segment_text)

    partial_duplicates = _find_duplicate_windows(
        get_segment_texts(_RIVAL), bytes_by_status.get(_RIVAL, 0), config
    )
    skewed = get_segment_texts(_CROWDED).withColumnRenamed("start", "offset")
    windows = _AnchorMatcher(config, config.window_bytes).match(
        skewed, bytes_by_status.get(_CROWDED, 0), _WINDOW_BLOCK_BYTES
    )
    full_duplicates = filter_by_status(segments.union(windows), _COPY).select(*PLACE)
    return remove_ranges(texts, full_duplicates.union(partial_duplicates)).drop(
        "ranges"
    )


def _split_into_chunks(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Split texts into overlapping chunks, each with its ``offset``, so every window is in exactly one chunk."""
    offsets = sequence(lit(0), length("text"), lit(config.part_bytes))
    chunk = col("text").substr(
        col("offset") + 1, lit(config.part_bytes + config.window_bytes - 1)
    )
    return texts.withColumn("offset", explode_outer(offsets)).withColumn("text", chunk)


class _AnchorMatcher(Matcher):
    """Finds segments that share an anchor and reports each one's match status in the ``standing`` column."""

    fields = [*OCCURRENCE, ("digest", np.uint64)]
    order = ["key", "digest", *PLACE]
    schema = f"{_RANGE_SCHEMA}, standing byte, anchor long"

    def __init__(self, config: SubstringDedupConfig, anchor_bytes: int):
        self.window_bytes = config.window_bytes
        self.anchor_bytes = anchor_bytes
        self.most_per_key = config.most_per_anchor

    def extract(self, batch: pa.RecordBatch) -> np.ndarray:
        texts = TextBuffer(batch["text"].to_pylist())
        windows = concat_ranges(
            texts.starts, np.maximum(texts.lengths - self.window_bytes + 1, 0)
        )
        anchors = sliding_argmin(
            texts.octets * GOLDEN_RATIO, self.window_bytes - self.anchor_bytes + 1
        )[windows]
        is_first = run_starts(anchors)
        starts = windows[is_first]
        ends = windows[np.roll(is_first, -1)] + self.window_bytes
        anchors = anchors[is_first]
        keys = texts.hash_spans(anchors, anchors + self.anchor_bytes)
        digests = texts.hash_spans(starts, ends, seed=1)
        return self.new_occurrences(
            batch, texts, starts, ends, key=keys, digest=digests
        )

    def thin(self, occurrences: np.ndarray, limit: int) -> None:
        is_first = run_starts(occurrences["key"])
        is_duplicate = ~run_starts(occurrences["key"], occurrences["digest"])
        is_hot_key = (run_totals(is_first, ~is_duplicate) > limit) | (
            run_totals(is_first, occurrences["crowded"]) > 0
        )
        occurrences["crowded"] = is_hot_key & ~is_duplicate
        occurrences["loose"] = is_duplicate | (is_hot_key & ~is_first)

    def report(self, occurrences: np.ndarray) -> pa.RecordBatch:
        status = np.select(
            [occurrences["crowded"], occurrences["loose"]], [_CROWDED, _COPY], _RIVAL
        ).astype(np.int8)
        anchor = pa.array(occurrences["key"].view(np.int64), mask=status != _RIVAL)
        return pa.record_batch(
            {name: occurrences[name] for name in PLACE}
            | {"standing": status, "anchor": anchor}
        )


def _find_duplicate_windows(
    segments: DataFrame, total_bytes: int, config: SubstringDedupConfig
) -> DataFrame:
    """Return the byte ranges covered by windows that have an earlier occurrence anywhere in ``segments``."""
    bucket_count = max(
        math.ceil(total_bytes / config.merge_bytes),
        get_shuffle_partitions(segments.sparkSession),
    )
    bucketed = segments.select(
        pmod("anchor", bucket_count).alias("bucket"),
        pmod(xxhash64("doc_id"), config.shard_count).alias("shard"),
        *PLACE,
        "text",
    )
    schema = f"bucket long, symbols binary, stretches array<struct<{_RANGE_SCHEMA}>>"
    transforms = map_groups(bucketed, ["bucket", "shard"], _transform_shard, schema)
    return map_groups(
        transforms,
        ["bucket"],
        partial(_merge_shards, window_bytes=config.window_bytes),
        _RANGE_SCHEMA,
    )


def _transform_shard(shard: pa.Table) -> pa.Table:
    locations = shard.select(PLACE).to_struct_array().combine_chunks()
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "symbols": [
                zstandard.compress(bwt.transform(shard["text"].to_pylist()).tobytes())
            ],
            "stretches": pa.ListArray.from_arrays([0, len(locations)], locations),
        }
    )


def _merge_shards(bucket: pa.Table, window_bytes: int) -> pa.Table:
    shards = [
        np.frombuffer(zstandard.decompress(symbols), bwt.SYMBOL)
        for symbols in bucket["symbols"].to_pylist()
    ]
    rows, intervals = bwt.repeated_intervals(
        bwt.merge_transforms(shards, window_bytes), window_bytes
    )
    segment_indices, suffix_lengths = (
        column[rows] for column in bwt.locate_suffixes(shards)
    )

    segments = bucket["stretches"].combine_chunks().flatten()
    doc_keys = np.rec.fromarrays(
        [segments.field(name).to_numpy() for name in DOCUMENT_KEYS], names=DOCUMENT_KEYS
    )
    unique_keys, ranks = np.unique(doc_keys, return_inverse=True)
    # Pack each window's corpus position into one integer: document rank in the high 32 bits, start offset in the low.
    positions = (
        ranks[segment_indices] << 32
        | segments.field("end").to_numpy()[segment_indices] - suffix_lengths
    )
    is_interval_start = run_starts(intervals)
    earliest = np.minimum.reduceat(positions, np.flatnonzero(is_interval_start))[
        np.cumsum(is_interval_start) - 1
    ]
    duplicate_positions = np.sort(positions[positions > earliest])

    is_run_start = run_starts(duplicate_positions - np.arange(len(duplicate_positions)))
    first_positions = duplicate_positions[is_run_start]
    last_positions = duplicate_positions[np.roll(is_run_start, -1)]
    key_columns = {
        name: unique_keys[name][first_positions >> 32] for name in DOCUMENT_KEYS
    }
    return pa.table(
        key_columns
        | {
            "start": first_positions.astype(np.int32),
            "end": last_positions.astype(np.int32) + window_bytes,
        }
    )
