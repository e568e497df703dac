"""Compute language-independent, surface-level text statistics."""

import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide

from viewtide.llm.arrays import TextBuffer, Words
from viewtide.llm.corpus import utf8_bytes
from viewtide.llm.repetition import get_count_column_names, repetition_counts
from viewtide.llm.tasks import map_texts

_NGRAM_LENGTHS = (1, 2, 5)
_SHORT_WORD_CHARS = 3
_CHARACTER_CLASSES = {
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_commas": b",;:",
    "n_exclamations": b"!",
}
_COUNT_COLUMNS = [
    *get_count_column_names(_NGRAM_LENGTHS),
    *_CHARACTER_CLASSES,
    "n_short_words",
]

_RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "short_word_share": ("n_short_words", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeated_line_share": ("dup_line_chars", "word_chars"),
    **{
        f"repeated_{length}_gram_share": (f"repeat_chars_{length}", "word_chars")
        for length in _NGRAM_LENGTHS
    },
}

STATISTICS = ["n_words", *_RATIOS]


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``STATISTICS`` of its full text. Null texts and zero denominators give 0."""
    counts = col("counts")
    ratios = (
        try_divide(counts[numerator], counts[denominator])
        for numerator, denominator in _RATIOS.values()
    )
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return docs.select(
        "doc_id",
        map_texts(docs.sparkSession, _compute_counts, schema, utf8_bytes()).alias(
            "counts"
        ),
    ).select(
        "doc_id",
        counts["n_words"].cast("double").alias("n_words"),
        *(
            coalesce(ratio, lit(0.0)).alias(name)
            for name, ratio in zip(_RATIOS, ratios)
        ),
    )


def _compute_counts(texts: list[bytes]) -> pa.Array:
    words = Words(TextBuffer(texts))
    counts = [
        *repetition_counts(words, _NGRAM_LENGTHS),
        *map(words.texts.count, _CHARACTER_CLASSES.values()),
        words.sum_by_text(words.characters <= _SHORT_WORD_CHARS),
    ]
    return pa.StructArray.from_arrays(counts, _COUNT_COLUMNS)
