"""Remove near-duplicate passages across documents, using MinHash compact windows to find candidates."""

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from viewtide.llm.arrays import (
    TextBuffer,
    Words,
    mix64,
    concat_ranges,
    run_starts,
    run_totals,
    prefix_sums,
)
from viewtide.llm.compact_windows import SignatureRuns, compact_windows, signature_runs
from viewtide.llm.corpus import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    select_keyed_text,
    utf8_bytes,
)
from viewtide.llm.occurrences import PLACE, Matcher, total_text_bytes
from viewtide.llm.partners import ShingleIndex
from viewtide.llm.removal import remove_ranges
from viewtide.llm.tasks import map_groups, map_slices, iter_slices
from viewtide.operators.joins import lookup_join
from viewtide.session import materialize, shuffle_cleanup, get_shuffle_partitions

_SOURCE = [f"source_{name}" for name in PLACE]
_PAIR = [*DOCUMENT_KEYS, "source_doc_id", "source_version"]
_USUAL_WORD_BYTES = 6
_BUCKET_RUNS = 4096
_PASSAGE = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        **dict.fromkeys(
            ["start", "end", "source_doc_id", "source_start", "source_end"], pa.int64()
        ),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for near-duplicate passage detection.

    Passages of at least ``min_words`` words match if the Jaccard similarity of their shingle sets is at least
    ``min_similarity``.

    Two subsequences are a candidate pair if all ``band_hashes`` MinHash values agree in any of the LSH ``bands``,
    which always holds for exact duplicates. The defaults give 98% recall at the minimum length and similarity, and
    higher recall for longer passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 4
    band_hashes: int = 2

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages that are near-duplicates of a passage in an earlier document.

    Returns one row per input row, with ``doc_id``, the remaining ``text``, the original size ``n_bytes``, the
    ``removed`` ranges and the matched ``passages``. Each passage has ``start`` and ``end`` UTF-8 byte offsets, the
    ``source_doc_id``, ``source_start`` and ``source_end`` of the text it duplicates, and their exact ``similarity``.

    Each subsequence is verified against the earliest one with the same signature, so the number of comparisons is
    linear in the number of copies and the first occurrence is retained. Subsequences that aren't fully matched are
    then verified against the other earlier candidates until fully matched or no candidates remain. This prevents an
    earlier partial or corrupted copy from masking later duplicates. Every window of ``min_words`` words that appears
    verbatim in an earlier document is removed.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. Null text is returned as an empty
    string. Rows with the same id and text count as one document; different texts with the same id are ordered by
    checksum. Rows with a null id can't be ordered, so they are neither deduplicated nor used as sources. Empty input
    produces no rows.
    """
    texts = select_keyed_text(docs, utf8_bytes())
    texts_with_id = texts.where(col("doc_id").isNotNull())
    runs_per_word = 2 * passages.bands * passages.band_hashes / passages.min_shingles
    expected_runs = total_text_bytes(texts_with_id) / _USUAL_WORD_BYTES * runs_per_word
    verify = partial(_verify_batch, passages=passages)
    with shuffle_cleanup(docs.sparkSession):
        matches = materialize(
            _SignatureMatcher(passages).match(texts_with_id, expected_runs)
        )
        candidates = _with_texts(_merge_overlapping_runs(_with_sources(matches)), texts)
        verified = materialize(
            map_slices(candidates, verify, from_arrow_schema(_PASSAGE))
        )
        additional = _find_additional_passages(matches, verified, texts, passages)
    return remove_ranges(texts, verified.union(additional)).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        "n_bytes",
        "removed",
        col("ranges").alias("passages"),
    )


def find_similar_passages(
    words: list[bytes], source_words: list[bytes], passages: PassageDedupConfig
) -> Iterator[tuple[range, range, float]]:
    """Yield each matching passage's range in ``words``, range in ``source_words`` and Jaccard similarity.

    A passage starts and ends on a shared shingle. Candidates below the similarity threshold are split at their
    widest gap and checked again.
    """
    if words == source_words and len(words) >= passages.min_words:
        yield range(len(words)), range(len(words)), 1.0
        return
    length = passages.shingle_words
    ids, source_ids = _assign_shingle_ids(
        *(zip(*[text[i:] for i in range(length)]) for text in (words, source_words))
    )
    alignments = [_align_shingles(ids, source_ids)]
    while alignments:
        positions, source_positions = alignments.pop()
        if (
            len(positions) < 2
            or positions[-1] - positions[0] + 1 < passages.min_shingles
        ):
            continue
        first = positions[0]
        last = positions[-1]
        source_first = source_positions.min()
        source_last = source_positions.max()
        if source_last - source_first + 1 < passages.min_shingles:
            continue
        shingles = set(ids[first : last + 1])
        source_shingles = set(source_ids[source_first : source_last + 1])
        shared_count = len(shingles & source_shingles)
        similarity = shared_count / (
            len(shingles) + len(source_shingles) - shared_count
        )
        if similarity >= passages.min_similarity:
            yield range(first, last + length), range(
                source_first, source_last + length
            ), similarity
        else:
            gaps = np.maximum(
                positions[1:] - positions[:-1],
                np.abs(source_positions[1:] - source_positions[:-1]),
            )
            (max_gap_indices,) = (gaps == gaps.max()).nonzero()
            split = max_gap_indices[len(max_gap_indices) // 2] + 1
            alignments += [
                (positions[:split], source_positions[:split]),
                (positions[split:], source_positions[split:]),
            ]


class _SignatureMatcher(Matcher):
    """Pairs each run of subsequences with the earliest run that has the same signature.

    Hot signatures (flagged ``crowded``) get null source columns, which :func:`_with_sources` resolves.
    """

    schema = (
        "doc_id long, version int, start int, end int, "
        "source_doc_id long, source_version int, source_start int, source_end int, signature long"
    )

    def __init__(self, passages: PassageDedupConfig):
        self.passages = passages

    def extract(self, batch: pa.RecordBatch) -> np.ndarray:
        words = Words(TextBuffer([text.lower() for text in batch["text"].to_pylist()]))
        first, stop, signature = self.runs(words)
        ends = words.ends[stop + self.passages.min_words - 2]
        return self.new_occurrences(
            batch, words.texts, words.starts[first], ends, key=signature
        )

    def runs(self, words: Words) -> SignatureRuns:
        length = self.passages.shingle_words
        width = self.passages.min_shingles
        shingles = mix64(words.gram_hashes(np.arange(len(words) - length + 1), length))
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - length + 1
        multipliers = (
            mix64(
                np.arange(
                    self.passages.bands * self.passages.band_hashes, dtype=np.uint64
                )
                + 1
            )
            | 1
        )
        runs_by_band = [
            signature_runs(
                [
                    compact_windows(shingles * multiplier, starts, ends, width)
                    for multiplier in band
                ],
                width,
            )
            for band in multipliers.reshape(self.passages.bands, -1)
        ]
        return SignatureRuns(*map(np.concatenate, zip(*runs_by_band)))

    def thin(self, occurrences: np.ndarray, limit: int) -> None:
        is_first = run_starts(occurrences["key"])
        occurrences["crowded"] = (run_totals(is_first) > limit) | (
            run_totals(is_first, occurrences["crowded"]) > 0
        )
        occurrences["loose"] = occurrences["crowded"] & ~is_first

    def report(self, occurrences: np.ndarray) -> pa.RecordBatch:
        is_first = run_starts(occurrences["key"])
        is_hot_key = occurrences["crowded"]
        sources = occurrences.take(np.flatnonzero(is_first)[np.cumsum(is_first) - 1])
        return pa.record_batch(
            {name: occurrences[name] for name in PLACE}
            | {
                f"source_{name}": pa.array(sources[name], mask=is_hot_key)
                for name in PLACE
            }
            | {"signature": occurrences["key"].view(np.int64)}
        )


def _with_sources(matches: DataFrame) -> DataFrame:
    """Pair each run with the earliest run that has the same signature, excluding pairs within one document."""
    salt = pmod(xxhash64("doc_id"), get_shuffle_partitions(matches.sparkSession))
    skewed = matches.where(col("source_doc_id").isNull())
    skewed = skewed.select("signature", salt.alias("salt"), struct(*PLACE).alias("run"))
    # Salt hot signatures to avoid skew, and replicate each signature's earliest run to all of its salt buckets.
    earliest = skewed.groupBy("signature", "salt").agg(
        F.min(F.min("run")).over(Window.partitionBy("signature"))
    )
    resolved = skewed.union(earliest).withColumn(
        "source", F.min("run").over(Window.partitionBy("signature", "salt"))
    )
    pairs = (
        matches.where("source_doc_id IS NOT NULL")
        .select(*PLACE, *_SOURCE)
        .union(resolved.select("run.*", "source.*"))
    )
    return pairs.where("doc_id != source_doc_id OR version != source_version")


def _merge_overlapping_runs(pairs: DataFrame) -> DataFrame:
    """Merge overlapping runs into regions for each (document, source) pair."""
    pair_window = Window.partitionBy(*_PAIR).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pairs.withColumn("opens", col("start") > prev_max_end)
    numbered = flagged.withColumn("region", count_if("opens").over(pair_window))
    aggregations = {
        "start": F.min,
        "end": F.max,
        "source_start": F.min,
        "source_end": F.max,
    }
    return numbered.groupBy(*_PAIR, "region").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def _with_texts(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each region's text as ``own_text`` and the source region's text as ``text``."""

    def slice_text(start: str, end: str) -> Column:
        return col("text").substr(col(start) + 1, col(end) - col(start))

    region_texts = join_on_document_keys(texts, regions, "inner").withColumn(
        "text", slice_text("start", "end")
    )
    by_source = region_texts.withColumnsRenamed(
        {name: f"own_{name}" for name in texts.columns}
    )
    by_source = by_source.withColumnsRenamed(
        {f"source_{name}": name for name in DOCUMENT_KEYS}
    )
    return join_on_document_keys(texts, by_source, "inner").withColumn(
        "text", slice_text("source_start", "source_end")
    )


def _verify_batch(
    batch: pa.RecordBatch, passages: PassageDedupConfig
) -> pa.RecordBatch:
    matches = [
        match
        for rows in iter_slices(batch["own_text"])
        for match in _verify_regions(batch[rows], passages)
    ]
    return pa.RecordBatch.from_pylist(matches, _PASSAGE)


def _verify_regions(
    regions: pa.RecordBatch, passages: PassageDedupConfig
) -> Iterator[dict]:
    """Yield the passages in each candidate region that match its source region."""
    texts, source_texts = (
        [text.lower() for text in regions[name].to_pylist()]
        for name in ("own_text", "text")
    )
    words = Words(TextBuffer(texts))
    source_words = Words(TextBuffer(source_texts))
    for row, region in enumerate(
        regions.drop_columns(["own_text", "text"]).to_pylist()
    ):
        for span, source_span, similarity in find_similar_passages(
            texts[row].split(), source_texts[row].split(), passages
        ):
            yield (
                {"version": region["own_version"], "similarity": similarity}
                | _locate_passage(
                    words, row, span, region["own_doc_id"], region["start"]
                )
                | _locate_passage(
                    source_words,
                    row,
                    source_span,
                    region["doc_id"],
                    region["source_start"],
                    "source_",
                )
            )


def _locate_passage(
    words: Words, text: int, span: range, doc_id: int, offset: int, prefix: str = ""
) -> dict:
    """Convert a ``span`` of words to document byte offsets.

    ``text`` is the index of a text in ``words``, and ``offset`` is where that text starts in its document.
    """
    base_offset = offset - words.texts.starts[text]
    first_word = words.bounds[text]
    start = base_offset + words.starts[first_word + span[0]]
    end = base_offset + words.ends[first_word + span[-1]]
    return {f"{prefix}doc_id": doc_id, f"{prefix}start": start, f"{prefix}end": end}


def _find_additional_passages(
    matches: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    passages: PassageDedupConfig,
) -> DataFrame:
    """Match runs not contained in a ``verified`` passage against earlier runs with the same signature."""
    start, end = col("start"), col("end")
    verified_spans = materialize(
        verified.groupBy(*DOCUMENT_KEYS).agg(
            collect_set(struct(start, end)).alias("found")
        )
    )
    overlapping = F.filter(
        coalesce("found", array()),
        lambda span: (span["start"] < end) & (span["end"] > start),
    )

    candidates = matches.where(
        "NOT (doc_id <=> source_doc_id AND version <=> source_version)"
    )
    is_covered = exists(
        overlapping, lambda span: (span["start"] <= start) & (span["end"] >= end)
    )
    unresolved = (
        join_on_document_keys(candidates, verified_spans)
        .where(~is_covered)
        .groupBy("signature")
        .agg(F.max("doc_id").alias("last_doc_id"))
    )
    runs = lookup_join(matches, materialize(unresolved), ["signature"], "inner").where(
        "doc_id <= last_doc_id"
    )
    runs = materialize(runs.select("signature", *PLACE))

    bucket_count = max(
        runs.count() // _BUCKET_RUNS, get_shuffle_partitions(texts.sparkSession)
    )
    run_texts = join_on_document_keys(
        texts,
        join_on_document_keys(runs, verified_spans).withColumn("found", overlapping),
        "inner",
    ).withColumns(
        {
            "text": col("text").substr(start + 1, end - start),
            "bucket": pmod("signature", lit(bucket_count)),
        }
    )
    verify = partial(_verify_runs_sequentially, passages=passages)
    return materialize(
        map_groups(run_texts, ["bucket"], verify, from_arrow_schema(_PASSAGE))
    )


def _verify_runs_sequentially(runs: pa.Table, passages: PassageDedupConfig) -> pa.Table:
    """Verify each run against earlier runs with the same signature until none can match any more of it."""
    runs = runs.sort_by(
        [(name, "ascending") for name in ("signature", *PLACE)]
    ).combine_chunks()
    signatures, doc_ids, versions, starts, ends = (
        runs[name].to_numpy() for name in ("signature", *PLACE)
    )
    texts = [text.lower() for text in runs["text"].to_pylist()]
    words = Words(TextBuffer(texts))
    base_offsets = starts - words.texts.starts

    verified_spans = runs["found"].chunk(0)
    run_indices = verified_spans.value_parent_indices().to_numpy()
    first, stop = (
        np.searchsorted(
            words.starts,
            offsets.to_numpy().clip(starts[run_indices], ends[run_indices])
            - base_offsets[run_indices],
        )
        for offsets in verified_spans.flatten().flatten()
    )
    # Flag word-to-word transitions rather than words, so the boundary between adjacent passages stays unmatched.
    unmatched = np.ones(len(words), bool)
    unmatched[concat_ranges(first, stop - first - 1)] = False

    is_new_document = run_starts(signatures, doc_ids, versions)
    match_params = (
        passages.shingle_words,
        passages.min_shingles,
        passages.min_similarity,
    )
    shingle_index = ShingleIndex(
        words, signatures.view(np.uint64), is_new_document, *match_params
    )
    matches = []
    window_hashes = words.gram_hashes(
        words.gram_starts(passages.min_words), passages.min_words
    )
    window_bounds = prefix_sums(words.counts - passages.min_words + 1)
    for run in shingle_index.hopeful_runs(unmatched):
        run_unmatched = unmatched[words.bounds[run] : words.bounds[run + 1]]
        for source in shingle_index.sources(run, run_unmatched):
            similar = find_similar_passages(
                texts[run].split(), texts[source].split(), passages
            )
            pair_hashes = (
                window_hashes[window_bounds[i] : window_bounds[i + 1]].tolist()
                for i in (run, source)
            )
            for span, source_span, similarity in (
                *similar,
                *_find_exact_passages(*pair_hashes, passages.min_words),
            ):
                if run_unmatched[span[0] : span[-1]].any():
                    run_unmatched[span[0] : span[-1]] = False
                    matches.append(
                        {"version": versions[run], "similarity": similarity}
                        | _locate_passage(words, run, span, doc_ids[run], starts[run])
                        | _locate_passage(
                            words,
                            source,
                            source_span,
                            doc_ids[source],
                            starts[source],
                            "source_",
                        )
                    )
    return pa.Table.from_pylist(matches, _PASSAGE)


def _find_exact_passages(
    windows: list[int], source_windows: list[int], length: int
) -> Iterator[tuple[range, range, float]]:
    """Yield ranges covering every window found verbatim in the source, even if repeated text causes misalignment."""
    if set(windows).isdisjoint(source_windows):
        return
    positions, source_positions = _align_shingles(
        *_assign_shingle_ids(windows, source_windows)
    )
    match_starts = np.flatnonzero(
        run_starts(positions - np.arange(len(positions)), positions - source_positions)
    )
    for first, stop in pairwise([*match_starts, len(positions)]):
        yield *(
            range(side[first], side[stop - 1] + length)
            for side in (positions, source_positions)
        ), 1.0


def _assign_shingle_ids(
    shingles: Iterable[Hashable], source_shingles: Iterable[Hashable]
) -> tuple[list[int], list[int]]:
    """Encode both sequences with a unique integer id per distinct shingle.

    The id is the shingle's first position in ``source_shingles``, or a value past the last position if it is absent.
    """
    shingle_to_id = {}
    source_shingles = list(map(shingle_to_id.setdefault, source_shingles, count()))
    return (
        list(map(shingle_to_id.setdefault, shingles, count(len(source_shingles)))),
        source_shingles,
    )


def _align_shingles(
    ids: list[int], source_ids: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of shared shingles in both sequences.

    If a shingle occurs more than once in the source, prefer the occurrence that preserves the current alignment.
    """
    id_array = np.array(ids, np.int64)
    (positions,) = (id_array < len(source_ids)).nonzero()
    source_positions = id_array[positions]
    (ambiguous,) = (
        np.bincount(np.array(source_ids, np.int64))[source_positions] > 1
    ).nonzero()
    for i in ambiguous.tolist():
        aligned_position = positions.item(i) + (
            source_positions.item(i - 1) - positions.item(i - 1) if i else 0
        )
        if aligned_position < len(source_ids) and source_ids[
            aligned_position
        ] == source_positions.item(i):
            source_positions[i] = aligned_position
    return positions, source_positions
