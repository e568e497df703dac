"""Find and replace spans of text using only built-in Spark expressions.

A span is a struct of ``start`` and ``end`` offsets in code points (end exclusive), its ``kind``, the ``rank`` of that
kind, and its ``value``. Arrays of spans sort by start and then by rank. No operation is quadratic in the text
length or the number of spans.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    ceil,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

_BLOCK_SIZE = 512


@dataclass(frozen=True)
class RegexDetector:
    """Finds the leftmost non-overlapping matches of ``pattern`` and keeps those whose text passes ``accept``.

    The pattern must not match the empty string. A rejected match is not retried in a shorter form. ``needle`` is an
    optional substring that every match must contain; texts without it are skipped.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    needle: str = ""

    def spans(self, text: Column, rank: int) -> Column:
        def locate_matches(matches: Column) -> Column:
            # Spark doesn't return match offsets, so derive them from the lengths of the matches and gaps.
            gaps = F.slice(split(text, self.pattern), 1, size(matches))
            ends = _scan(
                zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
                add,
            )
            spans = zip_with(
                matches,
                ends,
                lambda match, end: make_span(
                    end - length(match), end, self.kind, rank, match
                ),
            )
            return when(size(matches) > 0, spans).otherwise(array())

        search_text = when(text.contains(self.needle), text).otherwise("")
        candidates = bind_once(
            regexp_extract_all(search_text, lit(self.pattern), 0), locate_matches
        )
        return (
            F.filter(candidates, lambda span: self.accept(span["value"]))
            if self.accept
            else candidates
        )


def make_span(
    start: Column, end: Column, kind: Column | str, rank: int, value: Column
) -> Column:
    fields = {
        "start": start,
        "rank": lit(rank),
        "end": end,
        "kind": lit(kind),
        "value": value,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def concat_and_sort_spans(span_arrays: Iterable[Column]) -> Column:
    return sort_array(concat(*span_arrays))


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda found: found["kind"].isin(*kinds))


def drop_contained_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Drop spans of the given ``kinds`` that are fully contained in an earlier span. ``spans`` must be sorted."""

    def filter_spans(bound_spans: Column, max_ends: Column) -> Column:
        def should_keep(found: Column, index: Column) -> Column:
            return ~found["kind"].isin(*kinds) | (
                found["end"] > coalesce(get(max_ends, index - 1), lit(0))
            )

        return F.filter(bound_spans, should_keep)

    return bind_once(
        spans,
        lambda bound_spans: bind_once(
            _scan(bound_spans["end"], greatest),
            lambda max_ends: filter_spans(bound_spans, max_ends),
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    descriptions = transform(
        spans, lambda found: concat_ws(":", found["kind"], found["start"], found["end"])
    )
    return array_join(descriptions, ",")


def drop_span_values(spans: Column) -> Column:
    """Keep only the kind and offsets of each span, so that reports don't leak the redacted values."""
    return transform(
        spans,
        lambda found: struct(
            *(found[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def placeholder(found: Column) -> Column:
    return concat(lit("["), upper(found["kind"]), lit("]"))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """Replace the sorted ``spans`` in ``text``. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(
        substring: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(found: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                previous_end <= found["start"],
                concat(substring(previous_end, found["start"]), replacement(found)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substring(element_at(max_ends, -1), length(text)),
        )

    replaced_text = with_substring_index(
        text,
        lambda substring: bind_once(
            _scan(spans["end"], greatest),
            lambda max_ends: rebuild_text(substring, max_ends),
        ),
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def with_substring_index(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Pass ``body`` a ``substring(start, end)`` function that, unlike Spark's, doesn't scan all the preceding text."""

    def with_blocks(blocks: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            first_block, last_block = (
                floor(offset / _BLOCK_SIZE).cast("int") for offset in (start, end)
            )
            block_text = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return block_text.substr(start % _BLOCK_SIZE + 1, end - start)

        return body(substring)

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0), with_blocks
    )


def with_membership_test(
    values: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Pass ``body`` a membership test for ``values`` that, unlike ``array_contains``, scans only one hash bucket."""
    bucket_count = ceil(sqrt(size(values) + 1)).cast("int")

    def get_bucket_id(value: Column) -> Column:
        return pmod(F.hash(value), bucket_count)

    def get_bucket_values(bucket_id: Column) -> Column:
        return F.filter(values, lambda value: get_bucket_id(value) == bucket_id)

    hash_table = transform(sequence(lit(0), bucket_count - 1), get_bucket_values)
    return bind_once(
        hash_table,
        lambda buckets: body(
            lambda value: array_contains(buckets[get_bucket_id(value)], value)
        ),
    )


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers with a prefix scan that doubles its stride each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), lit(0))
            ),
        )

    def run_passes(bound_values: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(bound_values) + 1)))
        strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, bound_values.cast("array<int>"), scan_step)

    return bind_once(values, run_passes)
