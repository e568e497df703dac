"""Scan documents for credentials with a trigram index, using only built-in Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    length,
    regexp_extract,
    size,
    when,
)

from viewtide.llm.corpus import (
    join_on_document_keys,
    text_or_empty,
    with_text,
    nest_documents,
)
from viewtide.llm.spans import (
    RegexDetector,
    concat_and_sort_spans,
    replace_spans,
    drop_span_values,
)
from viewtide.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    build_trigram_query,
    build_trigram_index,
    get_vocabulary,
)
from viewtide.session import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# A private key may be quoted in JSON or code, with its line breaks escaped. If the END line is missing, the match
# stops after the last long run of Base64.
_KEY_SEPARATOR_PATTERN = r"(?:\s|\\++[rn])*+"
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:{_KEY_SEPARATOR_PATTERN}(?:Proc-Type|DEK-Info|Version|Comment): (?:[^\n\\-]++|-(?!-))*+)*+"
    rf"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]+-----|(?:{_KEY_SEPARATOR_PATTERN}[A-Za-z0-9+/=]{{20,}}+)*+)"
)

BASE_RULES = (
    RegexDetector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    RegexDetector("access", r"AKIA[A-Z0-9]{16,}"),
    RegexDetector("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used tokens and keys, and passwords inside URLs.
RULES = (
    *BASE_RULES,
    RegexDetector("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    RegexDetector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    RegexDetector("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    RegexDetector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]+"),
    RegexDetector("private_key", _PRIVATE_KEY_PATTERN),
    RegexDetector("url_login", r"://[^\s:/@]++:[^\s:/@]++@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[RegexDetector] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``), sorted by start and rule order.

    A rule's pattern runs only on documents whose postings satisfy its trigram query. Rules with no required trigram,
    such as ``hex``, run on every document. ``index`` may be a stored :func:`~viewtide.llm.trigrams.build_trigram_index`
    result for these documents; otherwise an index is built for the trigrams that the rules need.

    Texts are never truncated, and null or empty texts have no spans. Every row produces a result, including
    duplicates and rows with a null id. Empty input returns no rows.
    """
    scanned_docs = _with_secret_spans(docs.select("doc_id", "text"), rules, index)
    return scanned_docs.select("doc_id", drop_span_values("spans").alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[RegexDetector] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each secret detected by :func:`find_secrets` with its kind, e.g. ``[HEX]``, keeping all rows and columns.

    The ``n_chars`` column is updated if present. Rows without secrets, including those with null text, are unchanged.
    """
    document = col("document")
    spans = col("spans")
    redacted_docs = _with_secret_spans(docs, rules, index).withColumn(
        "text", replace_spans(document["text"], spans)
    )
    updated_document = when(
        size(spans) > 0, with_text(document, col("text"), docs.columns)
    ).otherwise(document)
    return redacted_docs.select(updated_document.alias("document")).select("document.*")


def _with_secret_spans(
    docs: DataFrame, rules: Sequence[RegexDetector], index: DataFrame | None
) -> DataFrame:
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    if index is None:
        index = build_trigram_index(docs, get_vocabulary(queries.values()))

    def find_rule_spans(rule: RegexDetector, rank: int) -> Column:
        spans = rule.spans(text_or_empty("document.text"), rank)
        if rule.kind not in queries:
            return spans
        return when(array_contains("names", rule.kind), spans).otherwise(array())

    # Materialize the candidates so Spark knows their size and can broadcast a small set instead of shuffling the texts.
    flagged_docs = join_on_document_keys(
        nest_documents(docs), materialize(find_candidates(index, queries))
    )
    return flagged_docs.withColumn(
        "spans",
        concat_and_sort_spans(
            find_rule_spans(rule, rank) for rank, rule in enumerate(rules)
        ),
    )
