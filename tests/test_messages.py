"""The payloads, account names and salts here, corrupted ones included, are made up for the tests."""

import hashlib
import json
import random

import pytest

from tests import awkward_data
from tests.support import timestamp_at, create_df, ms, raw_message, collect_rows
from viewtide.operators import messages
from viewtide.operators.events import pseudonymize
from viewtide.plans import ingest
from viewtide.sources.schemas import DEVICE_EVENTS, EVENT_MESSAGES

SAMPLE_EVENT = {
    "event_id": "e1",
    "event_type": "play",
    "user_id_token": "u",
    "content_id": "show_1",
    "timestamp_ms": 1704067200000,
    "region": "US",
    "device_type": "laptop",
}


def make_payload(without=None, then=None, **overrides):
    text = json.dumps(
        {
            key: value
            for key, value in (SAMPLE_EVENT | overrides).items()
            if key != without
        }
    )
    return f"{text[:-1]}, {then}}}" if then else text


def feed(spark, payloads):
    return create_df(spark, EVENT_MESSAGES, [raw_message(text) for text in payloads])


def collect_in_message_order(df, *columns):
    return [row[1:] for row in collect_rows(df, "message_id", *columns)]


INVALID_JSON_RESULT = ("invalid_json", "invalid_json", ["invalid_json"])
NON_INTEGER_TIMESTAMP_RESULT = (
    "bad_timestamp",
    "bad_timestamp",
    ["non_integer_timestamp"],
)
VALID_RESULT = (None, None, [])
FUZZ_FRAGMENTS = [
    "",
    *"{}[]\",:\\'-+.e0 \n/",
    '],"items":[',
    '}],"items":[{',
    '},{"_seal":"1"',
    '"_corrupt":null,',
    "]}",
]

# Each case is (payload, tolerant ingest reject reason, strict ingest reject reason, contract violations).
VALIDATION_CASES = [
    (make_payload(), *VALID_RESULT),
    (f" \n{make_payload()}\t", *VALID_RESULT),
    (make_payload(region=None), *VALID_RESULT),
    (make_payload(timestamp_ms="x", then='"timestamp_ms": 5'), *VALID_RESULT),
    (make_payload(without="region", then='"r\\u0065gion": "EU"'), *VALID_RESULT),
    (make_payload(extra={"timestamp_ms": "x"}), None, "unknown_field", []),
    (make_payload(without="region"), None, None, ["missing_region"]),
    (
        make_payload(without="event_type", Event_Type="play"),
        None,
        "unknown_field",
        ["missing_event_type"],
    ),
    (make_payload(event_type="error"), None, None, ["unknown_type"]),
    (make_payload(event_type=None), None, None, ["unknown_type"]),
    (make_payload(content_id=None), "missing_content", "missing_content", []),
    (
        make_payload(without="timestamp_ms"),
        "bad_timestamp",
        "bad_timestamp",
        ["missing_timestamp_ms"],
    ),
    *(
        (make_payload(timestamp_ms=value), "bad_timestamp", "bad_timestamp", [])
        for value in (-1, 10**15, 10**30, 10**50)
    ),
    *(
        (make_payload(timestamp_ms=value), *NON_INTEGER_TIMESTAMP_RESULT)
        for value in ("12", 1.5, 12.0, None, True, [1], {})
    ),
    (make_payload(then='"timestamp_ms": 1e3'), *NON_INTEGER_TIMESTAMP_RESULT),
    *(
        (text, *INVALID_JSON_RESULT)
        for text in (
            None,
            "",
            " ",
            "null",
            "5",
            "text",
            str(SAMPLE_EVENT),
            make_payload()[:-1],
        )
    ),
    *(
        (make_payload() + suffix, *INVALID_JSON_RESULT)
        for suffix in (
            make_payload(),
            f",{make_payload()}",
            " x",
            "]}",
            ',{"_seal":"1"}]}',
        )
    ),
    *(
        (make_payload(then=member), *INVALID_JSON_RESULT)
        for member in (" ", '"x": NaN', '"x": 01', '"x": "\n"', '"x": "\\q"')
    ),
    (f"[{make_payload()}]", *INVALID_JSON_RESULT),
    (f'],"items":[{make_payload()}', *INVALID_JSON_RESULT),
    *(
        (make_payload(then=member), *INVALID_JSON_RESULT)
        for member in ("1: 2", '"x": 1 2', '"x": +1', '"x": 1.', '"x": -')
    ),
    (
        make_payload(then='"timestamp_ms": {"a": 1, "a": 2}'),
        *NON_INTEGER_TIMESTAMP_RESULT,
    ),
]


def test_payloads_get_expected_reject_reasons_and_violations(spark):
    raw_df = feed(spark, [case[0] for case in VALIDATION_CASES])
    tolerant_rows = collect_in_message_order(
        messages.decode_events(raw_df), "reject_reason"
    )
    strict_rows = collect_in_message_order(
        messages.decode_events_strictly(raw_df), "reject_reason"
    )
    violations = collect_rows(messages.find_contract_violations(raw_df))
    actual = [
        (
            text,
            *tolerant_row,
            *strict_row,
            [name for violating_id, name in violations if violating_id == message_id],
        )
        for (message_id, text), tolerant_row, strict_row in zip(
            collect_rows(raw_df, "message_id", "payload"), tolerant_rows, strict_rows
        )
    ]
    assert actual == VALIDATION_CASES


def test_json_validation_matches_standard_library_on_fuzzed_payloads(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    def make_fuzzed_payload(rng):
        text = make_payload(nested={"list": [1, -2.5e3, None, "\\ é"]})
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(FUZZ_FRAGMENTS)
                + text[offset + rng.randrange(3) :]
            )
        return text

    rng = random.Random(1)
    decoded_df = messages.decode_events(
        feed(spark, [make_fuzzed_payload(rng) for _ in range(10_000)])
    )
    for text, reason in collect_rows(decoded_df, "payload", "reject_reason"):
        assert (reason != messages.INVALID_JSON) == is_json_object(text), text


def test_string_fields_coerce_values_and_use_last_duplicate_key(spark):
    payloads = [make_payload(content_id=value) for value in (7, True, 'é"\n')] + [
        make_payload(then='"content_id": "last"')
    ]
    decoded_df = messages.decode_events(feed(spark, payloads))
    assert collect_in_message_order(decoded_df, "content_id") == [
        ("7",),
        ("true",),
        ('é"\n',),
        ("last",),
    ]


def test_string_fields_preserve_numeric_literal_format(spark):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "0.1234567890123456789012",
        "1E+999",
        '[1.50,{"a":"2.0","b":2e0}]',
    ]
    decoded_df = messages.decode_events(
        feed(spark, [make_payload(then=f'"content_id": {text}') for text in literals])
    )
    assert collect_in_message_order(decoded_df, "content_id") == list(zip(literals))


def test_decode_alerts_rejects_leading_text_and_numeric_overflow(spark):
    alert = json.dumps({"content_id": "a", "drop_percent": 63, "window_end": ms(60)})
    decoded_df = messages.decode_alerts(
        feed(spark, [f'],"items":[{alert}', alert.replace("63", "1e999")])
    )
    assert collect_in_message_order(decoded_df, "reject_reason") == [
        ("invalid_json",),
        ("bad_drop_percent",),
    ]


def test_published_messages_can_be_validated_and_ingested(spark, tmp_path):
    device_events = [
        SAMPLE_EVENT
        | {"event_id": str(n), "user_id": "someone", "collected_at": timestamp_at(0)}
        for n in range(1000)
    ]
    data_dir = awkward_data.write(tmp_path, {"device_events": device_events})
    message_dir = tmp_path / "messages"
    ingest.event_publish_job(spark, data_dir, message_folder=str(message_dir))
    assert ingest.feed_contract_check(
        spark, data_dir, message_folder=str(message_dir)
    ).isEmpty()
    load_stats_df = ingest.event_ingest_strict(
        spark, data_dir, message_folder=str(message_dir)
    )
    assert (
        sum(row_count for (row_count,) in collect_rows(load_stats_df, "loaded_rows"))
        == 1000
    )

    (message_dir / "stray.txt").write_bytes(
        make_payload().encode().replace(b"show", b"\xff") + b"\n\n"
    )
    ingested_df = ingest.event_ingest(spark, data_dir, message_folder=str(message_dir))
    assert collect_rows(ingested_df.groupBy("reject_reason").count()) == [
        (None, 1000),
        ("invalid_json", 2),
    ]


def test_contract_summary_reports_pass_status_and_violation_counts(spark):
    def summarize(*payloads):
        return collect_rows(
            messages.summarize_contract_violations(
                messages.find_contract_violations(feed(spark, payloads))
            )
        )

    assert summarize(make_payload()) == [(True, 0, [])]
    assert summarize(make_payload(), "", None) == [
        (False, 2, [{"violation": "invalid_json", "messages": 2}])
    ]


def test_decode_alerts_validates_fields_and_derives_deterministic_id(spark):
    alert = {"content_id": "a", "drop_percent": 63, "window_end": ms(60)}
    overrides = [
        {},
        {"anomaly_id": "given", "drop_percent": 61.3, "note": "x"},
        {"drop_percent": "63"},
        {"drop_percent": float("nan")},
        {"window_end": float(ms(60))},
        {"content_id": None},
    ]
    decoded_df = messages.decode_alerts(
        feed(spark, [json.dumps(alert | override) for override in overrides])
    )
    derived_id = hashlib.sha256(f"a:{ms(60)}".encode()).hexdigest()
    assert collect_in_message_order(
        decoded_df, "anomaly_id", "drop_percent", "window_end"
    )[:2] == [
        (derived_id, 63.0, 60),
        ("given", 61.3, 60),
    ]
    expected_reasons = [
        None,
        None,
        "bad_drop_percent",
        "invalid_json",
        "bad_window_end",
        "missing_content",
    ]
    assert collect_in_message_order(decoded_df, "reject_reason") == list(
        zip(expected_reasons)
    )


def test_published_messages_include_user_token_and_all_fields(spark):
    device_event = {
        "user_id": "user_1",
        "content_id": "a\nb",
        "collected_at": timestamp_at(0.0019),
    }
    events_df = pseudonymize(
        create_df(spark, DEVICE_EVENTS, [device_event]), "test-salt"
    )
    [(text,)] = collect_rows(messages.encode_events(events_df))
    assert "\n" not in text
    assert json.loads(text) == dict.fromkeys(SAMPLE_EVENT) | {
        "user_id_token": "59afa0642d18cbf7329f88d9e659a17b14a69c3efa4601c8d8c1c0da95b39bc2",
        "content_id": "a\nb",
        "timestamp_ms": ms(0.001),
    }


def test_pseudonymize_rejects_empty_salt(spark):
    with pytest.raises(ValueError, match="salt"):
        pseudonymize(create_df(spark, DEVICE_EVENTS, []), "")


def test_stall_is_reported_above_thirty_seconds_and_fails_at_sixty(spark):
    shard_messages = [
        raw_message(None, seconds) for seconds in (0, 30, 60.5, 120.5, 120.5)
    ]
    other_shard_message = raw_message(None, 45, shard=1)
    assert collect_rows(
        messages.find_stalls(
            create_df(spark, EVENT_MESSAGES, [*shard_messages, other_shard_message])
        )
    ) == [
        (0, shard_messages[2]["message_id"], 30, 60.5, 30.5, False),
        (0, shard_messages[3]["message_id"], 60.5, 120.5, 60.0, True),
    ]
