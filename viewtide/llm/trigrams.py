"""Build a trigram inverted index and derive Boolean queries from regular expressions (based on Cox, 2012)."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from viewtide.llm.corpus import DOCUMENT_KEYS, select_keyed_text, text_or_empty
from viewtide.llm.spans import bind_once

_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of ``parts``, each a lowercase trigram or a nested query."""

    needs_all: bool
    parts: frozenset["Query | str"]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )

    def holds_for(self, trigrams: Column) -> Column:
        parts = sorted(self.parts, key=str)
        conditions = (
            array_contains(trigrams, p) if isinstance(p, str) else p.holds_for(trigrams)
            for p in parts
        )
        return reduce(and_ if self.needs_all else or_, conditions, lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required.

    The pattern is parsed by Python and executed by Java, so it must use only syntax that both support.
    """
    return _as_query(_analyze_sequence(regex_parser.parse(pattern)))


def build_trigram_index(
    docs: DataFrame, vocabulary: Iterable[str] | None = None
) -> DataFrame:
    """Return one posting (``trigram``, ``doc_id``, ``version``) per distinct lowercase trigram in each text.

    A full index can be persisted and reused for any future rule. Restricting it to a small ``vocabulary``
    is much cheaper, but only supports queries whose trigrams are all in that vocabulary.
    """

    def extract_trigrams(text: Column) -> Column:
        if vocabulary is None:
            return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
        return F.filter(
            lit(sorted(vocabulary)).cast("array<string>"),
            lambda trigram: text.contains(trigram),
        )

    trigrams = bind_once(lower("text"), extract_trigrams)
    # With a plain explode, Spark would scan each text a second time just to filter out those with no trigrams.
    postings = select_keyed_text(docs, text_or_empty()).select(
        explode_outer(trigrams).alias("trigram"), *DOCUMENT_KEYS
    )
    return postings.filter(col("trigram").isNotNull())


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the documents that match at least one query, with the ``names`` of the matching queries.

    A single aggregation by document computes the posting list intersections and unions for all queries.
    """
    postings = index.filter(
        col("trigram").isin(*sorted(get_vocabulary(queries.values())))
    )
    documents = postings.groupBy(*DOCUMENT_KEYS).agg(
        collect_set("trigram").alias("trigrams")
    )
    names = array(
        *(
            when(query.holds_for(col("trigrams")), name)
            for name, query in queries.items()
        )
    )
    matched_names = array_compact(names.cast("array<string>"))
    return documents.select(*DOCUMENT_KEYS, matched_names.alias("names")).filter(
        "size(names) > 0"
    )


def get_vocabulary(queries: Iterable[Query]) -> set[str]:
    return set().union(*(query.trigrams for query in queries))


def _combine_queries(needs_all: bool, parts: Iterable[Query | str]) -> Query:
    flattened = set()
    for part in parts:
        can_flatten = isinstance(part, Query) and (
            part.needs_all == needs_all or len(part.parts) == 1
        )
        flattened |= part.parts if can_flatten else {part}
    return (
        MATCH_ALL if MATCH_ALL in flattened else Query(needs_all, frozenset(flattened))
    )


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's set of exact strings to a trigram query, or return an existing query unchanged."""
    if isinstance(known, Query):
        return known
    return _combine_queries(
        False,
        (
            _combine_queries(True, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in known
        ),
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    required, exact_strings = [], {""}
    for node in nodes:
        node_result = _analyze_node(*node)
        if isinstance(node_result, Query):
            required, exact_strings = [
                *required,
                _as_query(exact_strings),
                node_result,
            ], {""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, _as_query(exact_strings)], node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return (
        _combine_queries(True, [*required, _as_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyze_node(opcode, argument) -> set[str] | Query:
    match opcode.name, argument:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case "IN", members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (*_, body):
            return _analyze_sequence(body)
        case "ATOMIC_GROUP", body:
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            body,
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            prefix = _analyze_sequence(list(body) * min(min_repeats, 3))
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


def _analyze_alternation(alternatives: list[set[str] | Query]) -> set[str] | Query:
    all_exact = all(isinstance(alternative, set) for alternative in alternatives)
    if (
        all_exact
        and len(exact_strings := set().union(*alternatives)) <= _MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _combine_queries(False, map(_as_query, alternatives))
