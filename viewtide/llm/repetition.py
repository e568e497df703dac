"""Quality filters based on the fraction of a text covered by duplicate lines and repeated word n-grams."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from viewtide.llm.arrays import TextBuffer, Words, mix64, is_duplicated, prefix_sums
from viewtide.llm.corpus import utf8_bytes
from viewtide.llm.tasks import map_texts

SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters. A value equal to its threshold passes.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in
    repeated windows of ``window_words`` words. The coverage rules cap the fraction of word characters in lines that
    duplicate an earlier line, and in repeated n-grams of each length in ``max_gram_coverage``. N-gram coverage
    includes the first occurrence, so a threshold of 0.4 allows 20% of a text to be a copy of another part of it.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.2
    max_gram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 5: 0.5, 8: 0.4, 10: 0.35}
    )

    @property
    def gram_lengths(self) -> list[int]:
        return sorted({self.window_words, *self.max_gram_coverage})

    def base_failed(self, counts: Column) -> Column:
        repeated = counts[f"repeat_words_{self.window_words}"]
        return (counts["n_words"] < self.min_words) | (
            100 * repeated > self.max_repeat_percent * counts["n_words"]
        )

    def kept(self, counts: Column) -> Column:
        thresholds = {
            f"repeat_chars_{length}": threshold
            for length, threshold in self.max_gram_coverage.items()
        }
        thresholds["dup_line_chars"] = self.max_line_coverage
        total_chars = greatest(counts["word_chars"], lit(1))
        conditions = (
            counts[name] / total_chars <= threshold
            for name, threshold in thresholds.items()
        )
        return reduce(and_, conditions, ~self.base_failed(counts))


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each text and evaluate ``rules`` in a single pass without a shuffle.

    Text is split into words on ASCII whitespace. In addition to ``doc_id``, ``base_failed`` and ``kept``, the result
    has ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines`` and
    ``dup_line_chars``, plus ``repeat_words_<n>`` and ``repeat_chars_<n>`` for each n-gram length.

    Every row is evaluated independently and without truncation, including duplicate rows and rows with a null id.
    Null or empty text has zero counts and fails the rules. Empty input produces no rows.
    """
    counts = col("counts")
    return docs.select(
        "doc_id", _repetition_counts_column(docs, rules).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        rules.base_failed(counts).alias("base_failed"),
        rules.kept(counts).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition`, preserving all input columns."""
    return docs.filter(rules.kept(_repetition_counts_column(docs, rules)))


def get_count_column_names(gram_lengths: Sequence[int]) -> list[str]:
    return [
        *_COUNT_COLUMNS,
        *(
            f"repeat_{unit}_{length}"
            for length in gram_lengths
            for unit in ("words", "chars")
        ),
    ]


def repetition_counts(words: Words, gram_lengths: Sequence[int]) -> list[np.ndarray]:
    """Return per-text counts in the order of :func:`get_count_column_names`. ``gram_lengths`` must be ascending."""
    counts = [
        words.counts,
        words.sum_by_text(words.characters),
        words.texts.count(SYMBOLS),
        *_line_counts(words),
    ]
    remaining_words = words.bounds[1:][words.owners] - np.arange(len(words))
    text_salt = mix64(words.owners.astype(np.uint64))
    gram_starts = np.arange(len(words))
    for length in gram_lengths:
        # An n-gram can only repeat if its prefix does, so reuse the candidates from the previous length.
        gram_starts = gram_starts[remaining_words[gram_starts] >= length]
        gram_starts = gram_starts[
            is_duplicated(
                words.gram_hashes(gram_starts, length) + text_salt[gram_starts]
            )
        ]
        coverage_deltas = np.zeros(len(words) + 1, np.int64)
        coverage_deltas[gram_starts] += 1
        coverage_deltas[gram_starts + length] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        counts += [
            words.sum_by_text(is_covered),
            words.sum_by_text(is_covered * words.characters),
        ]
    return counts


def _repetition_counts_column(docs: DataFrame, rules: RepetitionRules) -> Column:
    fields = ", ".join(
        f"{name} long" for name in get_count_column_names(rules.gram_lengths)
    )
    return map_texts(
        docs.sparkSession,
        partial(_compute_batch_counts, gram_lengths=rules.gram_lengths),
        fields,
        utf8_bytes(),
    )


def _compute_batch_counts(texts: list[bytes], gram_lengths: Sequence[int]) -> pa.Array:
    return pa.StructArray.from_arrays(
        repetition_counts(Words(TextBuffer(texts)), gram_lengths),
        get_count_column_names(gram_lengths),
    )


def _line_counts(words: Words) -> list[np.ndarray]:
    """Count each text's non-blank lines, duplicates of earlier lines, and word characters in those duplicates."""
    texts = words.texts
    ends = np.flatnonzero(texts.matches(b"\n"))
    starts = np.append(0, ends[:-1] + 1)
    char_counts = np.diff(
        prefix_sums(words.characters)[np.searchsorted(words.starts, ends)], prepend=0
    )
    starts, ends, char_counts = (
        column[char_counts > 0] for column in (starts, ends, char_counts)
    )
    text_indices = np.searchsorted(texts.ends, ends)

    _, first_indices = np.unique(
        texts.hash_spans(starts, ends) + mix64(text_indices.astype(np.uint64)),
        return_index=True,
    )
    is_duplicate_line = np.ones(len(starts), bool)
    is_duplicate_line[first_indices] = False
    weights = (None, is_duplicate_line, is_duplicate_line * char_counts)
    return [
        np.bincount(text_indices, weight, len(texts)).astype(np.int64)
        for weight in weights
    ]
