"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from viewtide.llm.arrays import (
    TextBuffer,
    Words,
    mix64,
    concat_ranges,
    run_starts,
    prefix_sums,
    sliding_argmin,
)
from viewtide.llm.corpus import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    select_keyed_text,
    utf8_bytes,
    nest_documents,
)
from viewtide.llm.tasks import map_slices
from viewtide.operators.joins import lookup_join
from viewtide.session import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_FINGERPRINT_SCHEMA = "fingerprint long, window long, position long, around array<long>"
_WINDOW_JOIN_KEYS = ["fingerprint", "words"]
_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class WinnowingConfig:
    """Matching thresholds and fingerprint settings for contamination detection.

    A window is ``window_words`` consecutive words of an item, or all the words of a shorter item. A document is
    contaminated if matching windows cover at least ``contaminated_percent`` of its words. Fingerprints are hashes of
    ``gram_words`` words: shorter n-grams give fewer fingerprints and more false candidates, but the same result.
    """

    window_words: int = 13
    gram_words: int = 7
    contaminated_percent: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated`` for each row.

    ``hit_words`` holds the positions of words covered by a window of a ``benchmark`` item (``item_id``, ``text``), and
    ``item_ids`` lists those items. Both sides keep the minimum n-gram hash of each window, so a shared window
    always yields a shared fingerprint. Fingerprints are joined, and each match is expanded to its enclosing windows.

    A-Z are lower-cased, and texts are never truncated. A null text has no words, and an item without words
    matches nothing. Every document row gets a result, including duplicates and rows with a null id. A duplicate
    item id is listed once; an item with a null id matches words but isn't listed. Either table may be empty.
    """
    item_fingerprints = materialize(_item_fingerprints(benchmark, config))
    doc_fingerprints = materialize(
        _document_fingerprints(docs, item_fingerprints, config)
    )
    windows = materialize(_group_windows_by_items(item_fingerprints))
    matches = materialize(_find_window_matches(doc_fingerprints, windows))

    family_items = (
        lookup_join(
            _expand_to_windows(item_fingerprints), windows, _WINDOW_JOIN_KEYS, "inner"
        )
        .select("family", "item_id")
        .distinct()
    )
    matched_items = lookup_join(
        matches.select(*DOCUMENT_KEYS, explode("families").alias("family")),
        family_items,
        ["family"],
        "inner",
    )
    item_ids_by_doc = matched_items.groupBy(*DOCUMENT_KEYS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return _flag_contamination(
        doc_fingerprints, join_on_document_keys(matches, item_ids_by_doc), config
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        "hit_words",
        coalesce("item_ids", array()).alias("item_ids"),
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    item_fingerprints = materialize(_item_fingerprints(benchmark, config))
    doc_fingerprints = materialize(
        _document_fingerprints(docs, item_fingerprints, config)
    )
    contaminated = _flag_contamination(
        doc_fingerprints,
        _find_window_matches(
            doc_fingerprints, _group_windows_by_items(item_fingerprints)
        ),
        config,
    ).filter("contaminated")
    return join_on_document_keys(
        nest_documents(docs),
        materialize(contaminated.select(*DOCUMENT_KEYS)),
        "left_anti",
    ).select("document.*")


def _group_windows_by_items(item_fingerprints: DataFrame) -> DataFrame:
    """Return each distinct window with a ``family`` hash identifying the set of items that contain it.

    This limits join fan-out: a prompt shared by thousands of items joins once to each occurrence in the corpus, and
    a document joins to those items once, regardless of how many of the prompt's windows it contains or how often.
    """
    item_windows = (
        _expand_to_windows(item_fingerprints)
        .select(*_WINDOW_JOIN_KEYS, "item_id")
        .distinct()
    )
    return item_windows.groupBy(*_WINDOW_JOIN_KEYS).agg(
        bit_xor(xxhash64("item_id")).alias("family")
    )


def _find_window_matches(doc_fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the documents containing any of ``windows``, with their ``hit_words`` and the matched ``families``."""
    fingerprints = doc_fingerprints.select(*DOCUMENT_KEYS, inline("fingerprints"))
    candidates = lookup_join(
        fingerprints,
        windows.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    covered_positions = transform(
        collect_set(struct("position", "window")),
        lambda hit: sequence(hit["position"], hit["position"] + hit["window"] - 1),
    )
    by_document = lookup_join(
        _expand_to_windows(candidates), windows, _WINDOW_JOIN_KEYS, "inner"
    ).groupBy(*DOCUMENT_KEYS)
    return by_document.agg(
        sort_array(array_distinct(flatten(covered_positions))).alias("hit_words"),
        collect_set("family").alias("families"),
    )


def _flag_contamination(
    doc_fingerprints: DataFrame, matches: DataFrame, config: WinnowingConfig
) -> DataFrame:
    hit_words = coalesce("hit_words", array())
    n_hit = size(hit_words).cast("long")
    contaminated = (n_hit > 0) & (
        100 * n_hit >= config.contaminated_percent * col("n_words")
    )
    return join_on_document_keys(doc_fingerprints, matches).withColumns(
        {"hit_words": hit_words, "n_hit": n_hit, "contaminated": contaminated}
    )


def _item_fingerprints(benchmark: DataFrame, config: WinnowingConfig) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_batch(batch)
        window_sizes = np.minimum(words.counts, config.window_words)
        grams = _winnow(
            words, np.unique(window_sizes[window_sizes > 0]).tolist(), config.gram_words
        )
        grams = grams[grams["window"] == window_sizes[words.owners[grams["word"]]]]
        item_ids = batch["item_id"].take(words.owners[grams["word"]])
        return _with_context_hashes(words, grams, config.gram_words).add_column(
            0, "item_id", item_ids
        )

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}"
    return map_slices(
        benchmark.select("item_id", utf8_bytes().alias("text")),
        fingerprint_batch,
        schema,
    )


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return each document's ``n_words`` and the ``fingerprints`` that may match a benchmark item."""
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints)
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_batch(batch)
        grams = _winnow(words, window_sizes, config.gram_words)
        bit_indices = grams["fingerprint"] & (64 * len(bitmap.value) - 1)
        grams = grams[(bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
        grams = grams[np.argsort(grams["word"])]
        by_document = pa.ListArray.from_arrays(
            np.searchsorted(grams["word"], words.bounds),
            _with_context_hashes(words, grams, config.gram_words).to_struct_array(),
        )
        return (
            batch.select(DOCUMENT_KEYS)
            .append_column("n_words", words.counts)
            .append_column("fingerprints", by_document)
        )

    schema = f"doc_id long, version int, n_words long, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>"
    return map_slices(select_keyed_text(docs, utf8_bytes()), fingerprint_batch, schema)


def _build_bitmap_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap (at most 32 MB) on the fingerprints' low bits to filter out most of the corpus before the join."""
    bit_count = min(
        1
        << (
            _FILTER_BITS_PER_FINGERPRINT * (item_fingerprints.count() + 1)
        ).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_indices = item_fingerprints.select(
        col("fingerprint").bitwiseAND(bit_count - 1).alias("bit")
    )
    by_cell = bit_indices.groupBy(shiftright("bit", 6).alias("cell"))
    cell_masks = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(bit_count // 64, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per enclosing window, with that window's ``position`` and ``words``."""
    shifts = fingerprints.withColumn(
        "shift", explode(sequence(lit(0), size("around") - col("window")))
    )
    words = F.slice("around", (col("shift") + 1).cast("int"), col("window").cast("int"))
    return shifts.withColumns(
        {"position": col("position") + col("shift"), "words": words}
    )


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    return Words(
        TextBuffer([text.lower() for text in batch["text"].to_pylist()]), SEPARATORS
    )


def _winnow(words: Words, window_sizes: Sequence[int], gram_words: int) -> np.ndarray:
    """For each ``window`` size, return the first ``word`` and ``fingerprint`` of every window's minimum-hash n-gram."""
    columns = [("window", np.int64), ("word", np.int64), ("fingerprint", np.int64)]
    selected = [np.empty(0, columns)]
    for window_size in window_sizes:
        gram_size = min(gram_words, window_size)
        hashes = mix64(
            words.gram_hashes(np.arange(len(words) - gram_size + 1), gram_size)
            + window_size
        )
        min_indices = sliding_argmin(hashes, window_size - gram_size + 1)[
            words.gram_starts(window_size)
        ]
        min_indices = min_indices[run_starts(min_indices)]
        selected.append(
            np.rec.fromarrays(
                [
                    np.full(len(min_indices), window_size),
                    min_indices,
                    hashes[min_indices].view(np.int64),
                ],
                columns,
            )
        )
    return np.concatenate(selected)


def _with_context_hashes(
    words: Words, grams: np.ndarray, gram_words: int
) -> pa.RecordBatch:
    """Return the fingerprints with an ``around`` column holding the hashes of all words in their enclosing windows."""
    text_indices = words.owners[grams["word"]]
    window_sizes = grams["window"]
    starts = np.maximum(
        grams["word"] - np.maximum(window_sizes - gram_words, 0),
        words.bounds[text_indices],
    )
    lengths = (
        np.minimum(grams["word"] + window_sizes, words.bounds[text_indices + 1])
        - starts
    )
    context_hashes = pa.ListArray.from_arrays(
        prefix_sums(lengths),
        words.hashes[concat_ranges(starts, lengths)].view(np.int64),
    )
    positions = starts - words.bounds[text_indices]
    return pa.record_batch(
        {
            "fingerprint": grams["fingerprint"],
            "window": window_sizes,
            "position": positions,
            "around": context_hashes,
        }
    )
