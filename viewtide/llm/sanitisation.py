"""Redact PII and the terms that could disclose it, using only built-in Spark expressions.

This follows the C-sanitized model of Sánchez and Batet (2016), with probabilities estimated from the corpus itself.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    forall,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from viewtide.llm.corpus import text_checksum, text_or_empty
from viewtide.llm.spans import (
    RegexDetector,
    with_membership_test,
    concat_and_sort_spans,
    bind_once,
    placeholder,
    replace_spans,
    make_span,
    drop_contained_spans,
    drop_span_values,
)
from viewtide.operators.joins import lookup_join
from viewtide.session import materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM_DETECTOR = RegexDetector("term", f"[{_TERM_CHARACTERS}]+")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = reverse(regexp_extract_all(match, lit("[0-9]"), 0))
    checksum = aggregate(
        transform(digits, luhn_term), lit(0), lambda acc, term: acc + term
    )
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers don't affect what matches. They prevent quadratic backtracking
# and stack overflows on long runs of letters or digits.
PII_DETECTORS = (
    RegexDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needle="@",
    ),
    RegexDetector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    RegexDetector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    RegexDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses a protected entity.

    An entity ``c`` has information content ``IC = -log p(c)``, of which a term ``t`` reveals
    ``PMI = log(p(c, t) / (p(c) p(t)))``. Probabilities are fractions of all documents, and ``p(c, t)`` counts those
    that contain both, at any distance. A term is risky if ``PMI >= IC / strictness``; at a strictness of 1, only if it
    never occurs without the entity. A single co-occurrence, such as a rare surname in a letter with a phone number,
    can therefore make a term risky. Raise ``min_texts`` to require co-occurrence in several distinct texts.

    A term is generalised to its first ``prefix_chars`` characters, e.g. ``94110`` becomes ``941*``.
    """

    strictness: float = 1.25
    min_texts: int = 1
    prefix_chars: int = 3

    def generalised(self, term: Column) -> Column:
        return concat(substring(term, 1, self.prefix_chars), lit("*"))


def sanitise(
    docs: DataFrame,
    disclosure: DisclosureConfig = DisclosureConfig(),
    detectors: Sequence[RegexDetector] = PII_DETECTORS,
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and redacted ``spans`` (``kind``, ``start``, ``end``).

    Every distinct value matched by ``detectors`` is a protected entity and is replaced by its kind, e.g.
    ``[EMAIL]``. A risky term is redacted throughout each document that contains its entity: it is ``generalised``,
    or ``removed`` if the generalised form is also risky or would mask nothing. Documents without entities are unchanged.

    Texts are never truncated. Null and empty texts are returned unchanged with no spans. Every row counts as a
    document and produces a result, including duplicates and rows with a null id. Empty input returns no rows.
    """
    mentions = concat_and_sort_spans(
        detector.spans(text_or_empty(), rank) for rank, detector in enumerate(detectors)
    )
    scanned_docs = docs.select("doc_id", "text", mentions.alias("spans"))
    pii_docs = materialize(
        scanned_docs.filter("size(spans) > 0").withColumn(
            "row", monotonically_increasing_id()
        )
    )

    doc_count = docs.count()
    cooccurrences = materialize(
        _find_cooccurrences(docs, pii_docs, doc_count, disclosure)
    )
    risky_terms = lookup_join(
        cooccurrences,
        _find_risky_terms(cooccurrences, doc_count, disclosure),
        ["family", "term"],
        "left_semi",
    )
    risky_terms = materialize(
        risky_terms.groupBy("row").agg(collect_set("term").alias("exposed"))
    )

    def get_replacement(span: Column) -> Column:
        generalised_term = disclosure.generalised(span["value"])
        return when(span["kind"] == GENERALISED, generalised_term).otherwise(
            placeholder(span)
        )

    spans = concat_and_sort_spans(
        [col("spans"), _term_spans(col("exposed"), disclosure, rank=len(detectors))]
    )
    spans = drop_contained_spans(spans, [GENERALISED, REMOVED])
    docs_to_redact = pii_docs.join(risky_terms, "row", "left").select(
        "doc_id", "text", spans.alias("spans")
    )
    sanitised_text = replace_spans(col("text"), col("spans"), get_replacement)
    clean_docs = scanned_docs.filter("size(spans) = 0").select(
        "doc_id", "text", array()
    )
    return docs_to_redact.select(
        "doc_id", sanitised_text.alias("text"), drop_span_values("spans").alias("spans")
    ).union(clean_docs)


def _normalise_entity(mention: Column) -> Column:
    """Hash a mention to an entity key, ignoring case, spaces, parentheses and hyphens."""
    return xxhash64(
        mention["kind"], regexp_replace(lower(mention["value"]), r"[\x20()-]", "")
    )


def _extract_terms(text: Column, disclosure: DisclosureConfig) -> Column:
    """Return a text's distinct lowercase terms and their generalised forms, which are counted and scored alike."""
    distinct_terms = array_distinct(
        regexp_extract_all(lower(text), lit(_TERM_DETECTOR.pattern), 0)
    )
    return bind_once(
        distinct_terms,
        lambda terms: array_union(terms, transform(terms, disclosure.generalised)),
    )


def _group_entities_by_rows(pii_docs: DataFrame) -> DataFrame:
    """Return each entity ``family`` per ``row``, with its document frequency in ``with_entity``.

    Entities that occur in exactly the same rows are disclosed by the same terms, so they are grouped into one family.
    A directory of thousands of addresses found nowhere else is then joined to each of its terms only once.
    """
    entities = pii_docs.select(
        "row",
        explode(array_distinct(transform("spans", _normalise_entity))).alias("entity"),
    )
    entity_counts = entities.groupBy("entity").agg(
        bit_xor(xxhash64("row")).alias("family"), count("*").alias("with_entity")
    )
    return (
        lookup_join(entities, entity_counts, ["entity"], "inner")
        .drop("entity")
        .distinct()
    )


def _find_cooccurrences(
    docs: DataFrame, pii_docs: DataFrame, doc_count: int, disclosure: DisclosureConfig
) -> DataFrame:
    """Pair each ``term`` with each ``family`` in its ``row``, pruning pairs that are safe even at maximum co-occurrence."""
    # A plain explode would make Spark tokenise each text twice, just to filter out those with no terms.
    term = explode_outer(_extract_terms(text_or_empty(), disclosure)).alias("term")
    term_counts = docs.select(term).groupBy("term").agg(count("*").alias("with_term"))
    versioned_docs = pii_docs.withColumn("version", text_checksum())
    terms = lookup_join(
        versioned_docs.select("row", "version", term), term_counts, ["term"], "inner"
    )
    max_cooccurrences = least("with_entity", "with_term")
    return terms.join(materialize(_group_entities_by_rows(pii_docs)), "row").filter(
        _is_risky(max_cooccurrences, doc_count, disclosure)
    )


def _find_risky_terms(
    cooccurrences: DataFrame, doc_count: int, disclosure: DisclosureConfig
) -> DataFrame:
    """Return the risky (``family``, ``term``) pairs that co-occur in at least ``min_texts`` distinct texts."""
    pair_counts = cooccurrences.groupBy(
        "family", "term", "with_entity", "with_term"
    ).agg(count("*").alias("with_both"), count_distinct("version").alias("texts"))
    frequent_pairs = pair_counts.filter(col("texts") >= disclosure.min_texts)
    return frequent_pairs.filter(
        _is_risky(col("with_both"), doc_count, disclosure)
    ).select("family", "term")


def _is_risky(
    cooccurrence_count: Column, doc_count: int, disclosure: DisclosureConfig
) -> Column:
    information_content = log(doc_count / col("with_entity"))
    pmi = information_content + log(cooccurrence_count / col("with_term"))
    return (pmi > 0) & (pmi >= information_content / disclosure.strictness)


def _term_spans(risky_terms: Column, disclosure: DisclosureConfig, rank: int) -> Column:
    """Return a span for every occurrence of a row's ``risky_terms``, or an empty array if that column is null."""

    def build_spans(is_risky_term: Callable[[Column], Column]) -> Column:
        def classify_token(token: Column) -> Column:
            term = lower(token["value"])
            can_generalise = (length(term) > disclosure.prefix_chars) & ~is_risky_term(
                disclosure.generalised(term)
            )
            kind = when(can_generalise, GENERALISED).otherwise(REMOVED)
            return make_span(token["start"], token["end"], kind, rank, token["value"])

        tokens = _TERM_DETECTOR.spans(col("text"), rank)
        return transform(
            F.filter(tokens, lambda token: is_risky_term(lower(token["value"]))),
            classify_token,
        )

    return when(
        risky_terms.isNotNull(), with_membership_test(risky_terms, build_spans)
    ).otherwise(array())
