"""The account name and the salt here are made up for the tests."""

import hashlib
import json
from dataclasses import MISSING, fields

import pytest

from tests import awkward_data
from tests.support import (
    FileFeedFixture,
    timestamp_at,
    event,
    create_df,
    raw_message,
    collect_rows,
)
from viewtide import cli
from viewtide.plans.catalog import QUERIES
from viewtide.sources.schemas import DEVICE_EVENTS
from viewtide.sources.stores import leaderboard_table, event_table, quarantine_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)

    def run_command(*args, **flags):
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in flags.items()
                ),
            ]
        )

    return run_command


def test_list_describes_every_query(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_prints_or_saves_results(spark, run, awkward_dir, tmp_path, capsys):
    run("query", "top_trending", data=awkward_dir)
    assert "play_count" in capsys.readouterr().out
    run("query", "leaderboard_rebuild", data=awkward_dir, output=tmp_path)
    saved_df = spark.read.parquet(str(tmp_path / "leaderboard_rebuild"))
    assert (
        collect_rows(saved_df, "content_id")
        == collect_rows(
            leaderboard_table(spark, str(tmp_path / "board")).read(), "content_id"
        )
        != []
    )


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_required_job_field_has_a_flag(run, name, capsys):
    with pytest.raises(SystemExit):
        run("job", name, "--help")
    usage = capsys.readouterr().out
    required_fields = {
        field.name for field in fields(cli.JOBS[name][0]) if field.default is MISSING
    } - {"spark", "feed"}
    assert all(f"--{field.replace('_', '-')}" in usage for field in required_fields)


def test_device_events_reach_archive_and_leaderboard_end_to_end(spark, run, tmp_path):
    def run_job(name, source, **flags):
        run(
            "job",
            name,
            source=source,
            checkpoint=tmp_path / name,
            mode="finish",
            **flags,
        )

    device_feed = FileFeedFixture(tmp_path / "devices", DEVICE_EVENTS)
    feed_dir = tmp_path / "feed"
    salt_file = tmp_path / "salt"
    far_future_seconds = 10**10
    device_feed.deliver(
        event(far_future_seconds)
        | {"user_id": "someone", "collected_at": timestamp_at(0)}
    )
    salt_file.write_text("pepper\n")
    run_job("publish", device_feed.folder, messages=feed_dir, salt_file=salt_file)
    published_text = "".join(path.read_text() for path in feed_dir.rglob("part-*"))
    assert "someone" not in published_text and "pepper" not in published_text

    (feed_dir / "stray.txt").write_text("not JSON\n")
    events_path, quarantine_path, leaderboard_path = (
        str(tmp_path / name) for name in ("events", "quarantine", "board")
    )
    run_job(
        "ingest",
        feed_dir,
        format="jsonl",
        events_path=events_path,
        quarantine_path=quarantine_path,
    )
    run_job(
        "trending",
        feed_dir,
        format="jsonl",
        history_path=tmp_path / "history",
        board_path=leaderboard_path,
    )
    assert collect_rows(event_table(spark, events_path).read(), "user_id_token") == [
        (hashlib.sha256(b"peppersomeone").hexdigest(),)
    ]
    quarantined_df = quarantine_table(spark, quarantine_path).read()
    assert collect_rows(quarantined_df, "payload", "reject_reason") == [
        ("not JSON", "invalid_json")
    ]
    assert collect_rows(
        leaderboard_table(spark, leaderboard_path).read(), "content_id", "play_count"
    ) == [("a", 1)]


def test_board_command_prints_top_ten_and_requested_title_scores(
    spark, run, tmp_path, capsys
):
    def query_leaderboard():
        run("board", "--title=t3", "--title=unknown", board_path=tmp_path)
        return {
            tuple(json.loads(line).values())
            for line in capsys.readouterr().out.splitlines()
        }

    assert query_leaderboard() == {
        ("play_count", "t3", 0, 0),
        ("play_count", "unknown", 0, 0),
    }
    leaderboard = leaderboard_table(spark, str(tmp_path))
    leaderboard.write(
        create_df(
            spark,
            leaderboard.schema,
            [(f"t{score}", score, timestamp_at(120)) for score in range(1, 15)],
        )
    )
    leaderboard.write(
        create_df(spark, leaderboard.schema, [("t3", 99, timestamp_at(60))])
    )
    top_ten = {("trending", f"t{score}", 15 - score, score) for score in range(5, 15)}
    assert query_leaderboard() == top_ten | {
        ("play_count", "t3", 0, 3),
        ("play_count", "unknown", 0, 0),
    }


def test_query_reads_salt_from_file(spark, run, tmp_path):
    data_dir = awkward_data.write(
        tmp_path,
        {"device_events": [{"user_id": "someone", "collected_at": timestamp_at(0)}]},
    )
    (tmp_path / "salt").write_text("pepper")
    for _ in range(2):
        run(
            "query",
            "event_publish_job",
            data=data_dir,
            output=tmp_path / "out",
            salt_file=tmp_path / "salt",
        )
    [line] = [
        line
        for path in (tmp_path / "out/messages").rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert (
        json.loads(line)["user_id_token"]
        == hashlib.sha256(b"peppersomeone").hexdigest()
    )


def test_repair_is_idempotent_and_keeps_unrepairable_messages_quarantined(
    spark, run, tmp_path
):
    raw_messages = [
        raw_message(payload)
        for payload in ('{"timestamp_ms": 1}', "{'timestamp_ms': 2}", "{'a': None}")
    ]
    run(
        "query",
        "event_ingest",
        data=awkward_data.write(tmp_path, {"event_messages": raw_messages}),
        output=tmp_path,
    )
    events_path = str(tmp_path / "events")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        run("repair", quarantine_path=quarantine_path, events_path=events_path)
        assert collect_rows(event_table(spark, events_path).read(), "timestamp_ms") == [
            (1,),
            (2,),
        ]
        quarantined_df = quarantine_table(spark, quarantine_path).read()
        assert collect_rows(quarantined_df, "payload", "reject_reason") == [
            ("{'a': None}", "invalid_json")
        ]
