"""Small datasets, all made up for the tests, that crowd the edges where rules are easily got wrong.

Times sit on, or a millisecond off, a coarse grid, so that ties and exact limits are common. Keys are
few, and include null, empty, padded and non-ASCII text and the labels that results use themselves.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    alert_message,
    anomaly,
    create_arrow_table,
    timestamp_at,
    budget_request,
    event,
    message_of,
    ms,
    raw_message,
)
from viewtide.sources.schemas import DATASETS

CONTENT_IDS = [f"show_{number}" for number in range(1, 16)] + [
    "",
    "*",
    "none",
    "Show_1",
    'a"b\nc',
    "ｚ",
    "😀",
    None,
]
USER_TOKENS = ["a" * 64, "A" * 64, "", " u", None, *"bcdefghijklm"]
EVENT_TYPE_VALUES = ["play"] * 8 + [
    "pause",
    "click",
    "click",
    "search",
    "search",
    "PLAY",
    "play ",
    "",
    "unknown",
    None,
]
LABELS = ["US", "EU", "us", "", "*", "unknown", "US\n", None]
DELAYS = [0] * 12 + [
    5,
    35,
    65,
    300,
    HOUR,
    HOUR + 0.001,
    5 * HOUR,
    -30,
    -HOUR,
    -HOUR - 0.001,
    -400 * DAY,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "text",
    "{'a': 1}",
    '{"a": ',
    "[{}]",
    "{}{}",
    "{} x",
    "{},{}",
    "{}]}",
    "{}",
]
QUESTIONS = [
    "What is TRENDING?",
    "why stop",
    "any anomaly",
    "top drops",
    "List anomalies",
    "a DROP",
    "",
    None,
]
TIME_RANGES = [
    "last_5m",
    "last_1h",
    "last_0m",
    "last_9999h",
    "last_00001m",
    "LAST_5M",
    "last_5m\n",
    "last_٥m",
    "",
    None,
]
ENDPOINTS = ["/a", "/A", "unknown", None]
BALANCES = [
    0.0,
    0.05,
    0.25,
    0.30000000000000016,
    0.09999999999999987,
    float("nan"),
    -1.0,
]
LATENCIES = [
    0.0,
    0.001,
    0.1,
    0.10001,
    0.49,
    0.5,
    30.0,
    -1.0,
    float("nan"),
    float("inf"),
    None,
]


def write(output_dir, datasets):
    for name, schema in DATASETS.items():
        pq.write_table(
            create_arrow_table(schema, datasets.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_datasets(seed=7):
    generator = RecordGenerator(seed)
    events = generator.events()
    requests = [generator.budget_request() for _ in range(300)]
    return {
        "playback_events": events,
        "event_messages": [
            generator.feed_message(row)
            for row in sorted(events, key=lambda row: row["received_at"])
        ],
        "device_events": [generator.device_event(row) for row in events[::20]],
        "alert_messages": [generator.alert_message() for _ in range(400)],
        "anomaly_log": [generator.anomaly(i) for i in range(300)],
        "minute_trending": generator.stored_minutes(),
        "budget_requests": requests + requests[::10],
        "budget_balances": [
            (user, generator.choice(BALANCES), timestamp_at(generator.moment()))
            for user in USER_TOKENS[:7]
            if user is not None
        ],
        "metric_requests": [generator.metric_request(i) for i in range(400)],
        "chat_questions": [generator.question(i) for i in range(600)],
        "latency_samples": [
            (
                timestamp_at(generator.moment()),
                generator.choice(ENDPOINTS),
                generator.choice(LATENCIES),
            )
            for _ in range(1500)
        ],
        "request_feed": [
            generator.logged(*entry) for entry in enumerate(requests + requests[::5])
        ],
        "play_tallies": [generator.tally() for _ in range(2000)],
        "known_outages": [generator.outage(i) for i in range(40)],
    }


class RecordGenerator(random.Random):
    def favouring(self, values, preferred_count):
        """Pick a random value, restricting the choice to the first ``preferred_count`` values half of the time."""
        return self.choice(self.choice([values[:preferred_count], values]))

    def moment(self):
        period_start = self.choice(
            [-20 * MINUTE, 3 * HOUR, DAY - 20 * MINUTE, 2 * DAY + 30 * MINUTE]
        )
        return (
            period_start
            + 30 * self.randrange(90)
            + self.choice([0, 0, 0, 0.001, -0.001])
        )

    def event(self, seconds, content):
        arrival_time = seconds + self.choice(DELAYS) % (6 * HOUR)
        row = event(
            seconds,
            content,
            self.choice(EVENT_TYPE_VALUES),
            self.choice(USER_TOKENS),
            arrival_time,
        )
        row |= {"region": self.choice(LABELS), "device_type": self.choice(LABELS)}
        if self.random() < 0.1:
            row |= {
                "received_at": timestamp_at(seconds),
                "timestamp_ms": ms(seconds - self.choice(DELAYS)),
            }
        if self.random() < 0.01:
            row["timestamp_ms"] = self.choice([0, -1, 2**62])
        if self.random() < 0.1:
            row["event_id"] = self.choice(["", None, "reused"])
        return row

    def events(self):
        baseline_events = [
            self.event(self.moment(), self.favouring(CONTENT_IDS, 2))
            for _ in range(3000)
        ]
        bursts = [(self.moment(), self.choice(CONTENT_IDS)) for _ in range(25)]
        sent_events = baseline_events + [
            self.event(*burst) for burst in bursts for _ in range(self.randrange(60))
        ]
        redelivery_delays = [timedelta(0), timedelta(seconds=9)]
        return sent_events + [
            row | {"received_at": row["received_at"] + self.choice(redelivery_delays)}
            for row in sent_events[::12]
        ]

    def feed_message(self, row):
        message = message_of(row, shard=self.randrange(3))
        if self.random() > 0.08:
            return message
        payload = json.loads(message["payload"])
        variants = [
            self.choice(MALFORMED_PAYLOADS),
            json.dumps(payload | {"timestamp_ms": self.choice([None, "12", 1.5, 1e3])}),
            json.dumps(
                payload
                | {
                    self.choice(["extra", "Region", "content_id"]): self.choice(
                        [7, True, {"region": 1}]
                    )
                }
            ),
            json.dumps(
                {name: value for name, value in payload.items() if self.random() < 0.8},
                indent=2,
            ),
        ]
        return message | {"payload": self.choice(variants)}

    def device_event(self, row):
        time_fields = {
            "collected_at": timestamp_at(0.000999),
            "timestamp_ms": self.choice([0, 5, None]),
        }
        return row | time_fields | {"user_id": self.choice(CONTENT_IDS)}

    def alert_message(self):
        if self.random() < 0.1:
            return raw_message(self.choice(MALFORMED_PAYLOADS))
        id_field = self.choice(
            [{}, {"anomaly_id": None}, {"anomaly_id": f"id{self.randrange(400)}"}]
        )
        drop_percent = self.favouring([70.5, 80, "80", None], 2)
        window_end = self.moment() + self.choice([0, 7])
        return alert_message(
            self.choice(CONTENT_IDS),
            window_end,
            self.moment(),
            drop_percent=drop_percent,
            **id_field,
        )

    def anomaly(self, index):
        detected_at = self.favouring([self.moment(), self.moment() + 0.000001, None], 1)
        window_end = self.choice([self.moment(), 3 * HOUR, None])
        details = {
            "drop_percent": self.choice([61.5, 100.0, None]),
            "resolved": self.choice([True, False, None]),
        }
        return anomaly(
            f"id{index}", detected_at, self.choice(CONTENT_IDS), window_end, **details
        )

    def stored_minutes(self):
        keys = {
            (self.choice(CONTENT_IDS[:-1]), self.moment() // MINUTE * MINUTE)
            for _ in range(600)
        }
        empty_hour_row = ("show_1", "", timestamp_at(0), 3)
        return [empty_hour_row] + [
            (
                content,
                timestamp_at(start).strftime("%Y-%m-%d-%H"),
                timestamp_at(start + MINUTE),
                self.choice([0, 1, 1, 2, 40, None]),
            )
            for content, start in sorted(keys)
        ]

    def budget_request(self):
        return budget_request(
            self.moment() + self.choice([0, DAY]), self.favouring(USER_TOKENS[:8], 1)
        )

    def logged(self, position, request):
        delay = timedelta(seconds=self.choice([0, 1, 4.999999, 5, -2, HOUR]))
        return request | {
            "log_position": position,
            "logged_at": request["query_time"] + delay,
        }

    def tally(self):
        return (
            self.favouring(CONTENT_IDS, 2),
            timestamp_at(self.moment() // MINUTE * MINUTE),
            self.choice([1, 2, 40, 0, -1, None]),
        )

    def outage(self, outage_id):
        start = self.moment()
        end = self.choice(
            [
                start + 10 * MINUTE,
                start + 0.001,
                start + DAY,
                start,
                start - MINUTE,
                None,
            ]
        )
        return (
            outage_id,
            self.favouring(CONTENT_IDS, 2),
            timestamp_at(start),
            timestamp_at(end),
        )

    def metric_request(self, request_id):
        requested_at = timestamp_at(self.moment() + self.choice([0, 0.000001]))
        metric = self.favouring(["play_count", "trending", "Trending", None], 1)
        return (
            request_id,
            requested_at,
            metric,
            self.favouring(TIME_RANGES, 2),
            self.choice(CONTENT_IDS),
        )

    def question(self, question_id):
        asked_at = timestamp_at(self.moment() + self.choice([0, HOUR]))
        return (
            question_id,
            asked_at,
            self.choice(QUESTIONS),
            self.choice(["", "detect_anomaly", None]),
        )
