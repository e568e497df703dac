"""All credentials here are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df
from tests.support import collect_rows
from viewtide.llm.secret_scan import RULES, find_secrets, redact_secrets
from viewtide.llm.spans import RegexDetector
from viewtide.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    build_trigram_query,
    build_trigram_index,
)

PATTERNS = [rule.pattern for rule in RULES[:6]] + [
    "ab(cd|e)?fg",
    "(abc){2,}x|y(de)+f",
    "a[b-d]{2}e.f[^g]hij",
    "x(abc)*y{4}z",
    r"ké[ya]\d{3}(?=end)end",
    "(?i)[a-e][f-j][k-o]pq(r|)",
]


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(part, text) for part in query.parts
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
@settings(deadline=None, max_examples=25)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    alphabet = st.characters(max_codepoint=255)
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), alphabet=alphabet))
    assert satisfies(build_trigram_query(pattern), text)


def test_trigram_query_requires_only_mandatory_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    or_query = build_trigram_query("token|api_?key")
    assert [
        satisfies(or_query, text)
        for text in ("Token", "apikey", "api_key", "toke api key")
    ] == [True] * 3 + [False]
    assert all(
        build_trigram_query(pattern) == MATCH_ALL
        for pattern in ("[0-9a-f]{24,}", "abc|d", "(abc)?", "a.bc")
    )


def test_candidates_must_contain_all_trigrams(spark):
    index = build_trigram_index(
        create_documents_df(
            spark, ["TOKEN", "token", "toke", "tok oke ken", "akia", None]
        )
    )
    queries = {
        pattern: build_trigram_query(pattern) for pattern in ("token=", "token", "AKIA")
    }
    actual = collect_rows(find_candidates(index, queries), "doc_id", "names")
    assert actual == [(0, ["token"]), (1, ["token"]), (3, ["token"]), (4, ["AKIA"])]


def test_indexable_rules_use_index_and_others_use_full_scan(spark):
    docs_df = create_documents_df(spark, ["pin 1234", "pin 5678"])
    rules = [RegexDetector("pin", "pin [0-9]+"), RegexDetector("digits", "[0-9]{4}")]
    secrets_df = find_secrets(
        docs_df, rules, index=build_trigram_index(docs_df.filter("doc_id = 0"))
    )
    assert collect_rows(secrets_df, "doc_id", "spans.kind") == [
        (0, ["pin", "digits"]),
        (1, ["digits"]),
    ]


def test_redacts_additional_secret_formats(spark):
    samples = {
        "ghp_" + "X" * 36: "[GITHUB]",
        "xoxb-" + "X" * 12: "[SLACK]",
        "AIza" + "X" * 35: "[GOOGLE]",
        "eyJXXXXXXXX.eyJXXXXXXXX.XX": "[JWT]",
        "-----BEGIN RSA PRIVATE KEY-----\nXXXX\nXX==\n-----END RSA PRIVATE KEY-----": "[PRIVATE_KEY]",
        "db://user:XXXX@host": "db[URL_LOGIN]host",
        "secret = " + "f" * 30: "[ASSIGN]",
        "the secret of a good token": "the secret of a good token",
    }
    redacted_df = redact_secrets(
        create_documents_df(spark, [f"é {text} é" for text in samples])
    )
    assert [text for _, text in collect_rows(redacted_df)] == [
        f"é {text} é" for text in samples.values()
    ]


def armoured_key(*headers, label="RSA PRIVATE KEY", line_count=2):
    body = ["XY+/" * 16] * line_count + ["XX=="]
    return "\n".join(
        [f"-----BEGIN {label}-----", *headers, *body, f"-----END {label}-----"]
    )


def test_private_key_is_fully_redacted_regardless_of_format(spark):
    encrypted_key = armoured_key(
        "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,XXXX", ""
    )
    keys = [
        encrypted_key,
        *(
            encrypted_key.replace("\n", line_break)
            for line_break in ("\r\n", " ", r"\n", r"\r\n", r"\\n")
        ),
        armoured_key().replace("/", r"\/"),
        armoured_key(
            "Version: Example 1.0",
            "Comment: made-up",
            "",
            label="PGP PRIVATE KEY BLOCK",
        ),
        armoured_key().partition("\nXX==")[0],
        armoured_key(line_count=20_000).replace("\n", r"\n"),
        "-----BEGIN PRIVATE KEY-----",
    ]
    public_key = armoured_key(label="PUBLIC KEY")
    redacted_df = redact_secrets(
        create_documents_df(
            spark, [*(f"Use {key} and read on." for key in keys), public_key]
        )
    )
    assert [text for _, text in collect_rows(redacted_df)] == [
        "Use [PRIVATE_KEY] and read on."
    ] * len(keys) + [public_key]
