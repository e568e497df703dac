"""All people, addresses and numbers here are made up for the tests."""

from pyspark.sql.functions import col

from tests.llm.corpora import collect_by_id, create_documents_df
from tests.support import collect_rows
from viewtide.llm.sanitisation import PII_DETECTORS, DisclosureConfig, sanitise
from viewtide.llm.spans import concat_and_sort_spans, replace_spans

FILLER_TEXT = "and " * 40
PII_TEXTS = [
    f"Zqarnova writes from 94110 as ann@mail.example with xj. {FILLER_TEXT}Ask ZQARNOVA in Quillhaven",
    f"😀 ANN@mail.example, says Zqarnova from 94110, has xj lupus {FILLER_TEXT}Quillhaven",
]
NON_PII_TEXTS = [
    f"Someone writes from 941{number} as one says and has with"
    for number in range(20, 80)
]


def test_identifying_terms_are_generalised_or_removed(spark):
    duplicate_texts = ["Wyxblom is at 10.0.0.7"] * 3
    unrelated_texts = ["Nobody here, but 94110"]
    actual = collect_by_id(
        sanitise(
            create_documents_df(
                spark, PII_TEXTS + duplicate_texts + unrelated_texts + NON_PII_TEXTS
            ),
            DisclosureConfig(min_texts=2),
        )
    )
    assert [actual[doc_id]["text"] for doc_id in sorted(actual)] == [
        f"[REMOVED] writes from 941* as [EMAIL] with [REMOVED]. {FILLER_TEXT}Ask [REMOVED] in [REMOVED]",
        f"😀 [EMAIL], says [REMOVED] from 941*, has [REMOVED] lupus {FILLER_TEXT}[REMOVED]",
        *["Wyxblom is at [IP]"] * 3,
        *unrelated_texts,
        *NON_PII_TEXTS,
    ]
    assert [tuple(span.values()) for span in actual[1]["spans"]] == [
        ("email", 2, 18),
        ("removed", 25, 33),
        ("generalised", 39, 44),
        ("removed", 50, 52),
        ("removed", 219, 229),
    ]


def test_default_config_requires_only_one_document_and_includes_distant_terms(spark):
    texts = [
        f"Wyxblom writes from 94119 with 10.0.0.7 {'and ' * 24}one Quillhaven",
        "Wyxblom says",
    ]
    actual = collect_by_id(sanitise(create_documents_df(spark, texts + NON_PII_TEXTS)))
    assert (
        actual[0]["text"]
        == f"[REMOVED] writes from 941* with [IP] {'and ' * 24}one [REMOVED]"
    )
    assert actual[1] == {"text": "Wyxblom says", "spans": []}


def test_nearby_and_distant_cooccurrences_are_summed(spark):
    texts = ["Wyxblom has 10.0.0.7", f"Wyxblom writes {FILLER_TEXT * 50}from 10.0.0.7"]
    actual = collect_by_id(
        sanitise(
            create_documents_df(spark, texts + NON_PII_TEXTS),
            DisclosureConfig(strictness=1, min_texts=2),
        )
    )
    assert [actual[0]["text"], actual[1]["text"]] == [
        "[REMOVED] has [IP]",
        f"[REMOVED] writes {FILLER_TEXT * 50}from [IP]",
    ]


def test_redacts_all_names_in_contact_list_without_reporting_email_fragments(spark):
    names, addresses = (
        " ".join(map(template.format, range(2000)))
        for template in ("Zq{}", "box{}@mail.example")
    )
    actual = collect_by_id(
        sanitise(create_documents_df(spark, [f"{names} {addresses}", *NON_PII_TEXTS]))
    )
    assert [span["kind"] for span in actual[0]["spans"]] == ["removed"] * 2000 + [
        "email"
    ] * 2000


def test_min_strictness_keeps_terms_that_also_occur_without_pii(spark):
    actual = collect_by_id(
        sanitise(
            create_documents_df(spark, [*PII_TEXTS, "94110", *NON_PII_TEXTS]),
            DisclosureConfig(strictness=1),
        )
    )
    assert actual[1]["text"].startswith("😀 [EMAIL], says [REMOVED] from 94110,")


def test_replaces_all_spans_in_large_document(spark):
    docs_df = create_documents_df(
        spark,
        [
            "é 10.0.0.1 " * 30_000 + "x" * 300_000,
            "+4222222222222; 4111111111111111@pay.example!",
        ],
    )
    spans = concat_and_sort_spans(
        detector.spans(col("text"), rank) for rank, detector in enumerate(PII_DETECTORS)
    )
    redacted_df = docs_df.withColumn("spans", spans).select(
        "doc_id", replace_spans(col("text"), col("spans"))
    )
    assert collect_rows(redacted_df) == [
        (0, "é [IP] " * 30_000 + "x" * 300_000),
        (1, "[PHONE]; [EMAIL]!"),
    ]
