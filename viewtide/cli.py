"""Command-line interface to list and run the built-in queries, and to run streaming jobs on a live feed."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, explode, lit

from viewtide.operators.budget import DEFAULT_POLICY, BudgetPolicy
from viewtide.operators.drops import DEFAULT_RULE, DropRule
from viewtide.operators.events import ALLOWED_LATENESS
from viewtide.plans.catalog import QUERIES
from viewtide.repair import repair_quarantine
from viewtide.serving import read_live_board, timed_read
from viewtide.session import create_session, working_area
from viewtide.sources.datasets import read_dataset
from viewtide.sources.feeds import Feed, KafkaTopic, MessageFolder, ParquetFeed
from viewtide.sources.schemas import DATASETS
from viewtide.sources.tables import save
from viewtide.streaming import (
    alerts,
    budget,
    counts,
    drops,
    engagement,
    ingest,
    latency,
    slowest_shard,
    trending,
)

logger = logging.getLogger(__name__)

_KAFKA = "kafka://"
_QUERY_OPTIONS = ("message_folder", "salt", "run_id")

# Maps each job name to its class and the dataset that defines its default source schema (override with --schema).
JOBS = {
    "publish": (ingest.PublishJob, "device_events"),
    "ingest": (ingest.IngestJob, "event_messages"),
    "trending": (trending.TrendingJob, "event_messages"),
    "interval-board": (trending.IntervalLeaderboardJob, "event_messages"),
    "live-metrics": (trending.LiveMetricsJob, "event_messages"),
    "drop-alerts": (drops.DropAlertJob, "event_messages"),
    "silence-alerts": (drops.SilenceAlertJob, "event_messages"),
    "alert-log": (alerts.AlertLogJob, "alert_messages"),
    "alert-impact": (alerts.AlertImpactJob, "alert_messages"),
    "drop-to-log": (alerts.DropToLogPipeline, "event_messages"),
    "watermark-counts": (counts.ShardWatermarkJob, "event_messages"),
    "slowest-shard-counts": (slowest_shard.SlowestShardJob, "event_messages"),
    "late-corrections": (counts.LateCorrectionJob, "event_messages"),
    "distinct-plays": (counts.DistinctPlaysJob, "event_messages"),
    "sessions": (engagement.ViewingSessionJob, "event_messages"),
    "click-to-play": (engagement.ClickToPlayJob, "event_messages"),
    "privacy-budget": (budget.PrivacyBudgetJob, "budget_requests"),
    "reordering-budget": (budget.ReorderingBudgetJob, "request_feed"),
    "latency-slo": (latency.LatencySloJob, "latency_samples"),
}


@dataclass(frozen=True)
class JobOption:
    """The CLI flags for a job field, and a function that resolves the field's value from the parsed arguments."""

    flags: dict[str, dict[str, Any]]
    value: Callable[[SparkSession, argparse.Namespace], Any]


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewtide").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="run a query over archived datasets"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the folder of datasets")
    query_parser.add_argument(
        "--output",
        help="a folder for the result and other tables; else a preview is shown",
    )
    query_parser.add_argument(
        "--message-folder",
        help="a folder of JSON lines, for queries that publish or load messages",
    )
    query_parser.add_argument(
        "--salt-file",
        type=_read_secret,
        dest="salt",
        help="a local file that holds the secret salt",
    )
    query_parser.add_argument(
        "--run-id",
        help="names a publishing run, which adds nothing when it is repeated",
    )
    query_parser.set_defaults(command=_run_query)

    board_parser = subparsers.add_parser(
        "board",
        help="serve the top ten and single scores from a trending job's leaderboard",
    )
    board_parser.add_argument("--board-path", required=True)
    board_parser.add_argument(
        "--title",
        action="append",
        default=[],
        help="a title to look up; may be repeated",
    )
    board_parser.set_defaults(command=_read_leaderboard)

    repair_parser = subparsers.add_parser(
        "repair", help="recover the quarantined messages that are only badly written"
    )
    repair_parser.add_argument("--quarantine-path", required=True)
    repair_parser.add_argument("--events-path", required=True)
    repair_parser.set_defaults(command=_run_repair)

    job_subparsers = subparsers.add_parser(
        "job", help="run a streaming job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, (job_type, schema) in JOBS.items():
        description = inspect.getdoc(job_type)
        job_parser = job_subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_flags(job_parser, job_type, schema)
    return parser


def _add_job_flags(
    parser: argparse.ArgumentParser, job_type: type, schema: str
) -> None:
    parser.add_argument(
        "--source", required=True, help=f"a folder, or {_KAFKA}SERVERS/TOPIC"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "jsonl"),
        default="parquet",
        help="what a source folder holds",
    )
    parser.add_argument(
        "--schema",
        choices=DATASETS,
        default=schema,
        metavar="DATASET",
        help=f"the Parquet files' form ({schema})",
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed to Spark's source",
    )
    parser.add_argument(
        "--start-at",
        choices=("earliest", "latest"),
        default="earliest",
        help="on the first start only",
    )
    parser.add_argument(
        "--checkpoint", required=True, help="a folder on shared storage"
    )
    parser.add_argument(
        "--mode", choices=("follow", "catch-up", "finish"), default="follow"
    )
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        default="5",
        help="seconds between batches when following",
    )
    for job_option in _get_job_options(job_type).values():
        for flag, options in job_option.flags.items():
            parser.add_argument(flag, **options)
    parser.set_defaults(command=_run_job, job_type=job_type)


def _list_queries(args: argparse.Namespace) -> None:
    print("\n".join(f"{name:28}{query.summary}" for name, query in QUERIES.items()))


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query.run).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} takes no {', '.join(sorted(unsupported_options))}"
        )
    if query.writes_tables:
        options["output_dir"] = args.output
    spark = create_session()
    with working_area(spark):
        result_df = query.run(spark, args.data, **options)
        if args.output:
            save(result_df, f"{args.output}/{args.name}")
        else:
            result_df.show(truncate=60)


def _read_leaderboard(args: argparse.Namespace) -> None:
    spark = create_session()
    titles_df = (
        spark.range(1).select(explode(lit(args.title)).alias("content_id"))
        if args.title
        else None
    )
    with timed_read():
        rows = read_live_board(spark, args.board_path, titles_df).collect()
    for row in rows:
        print(json.dumps(row.asDict()))


def _run_repair(args: argparse.Namespace) -> None:
    spark = create_session()
    with working_area(spark):
        result_df = repair_quarantine(spark, args.quarantine_path, args.events_path)
        logger.info(
            "Recovered %d of %d messages",
            *result_df.agg(count_if("recovered"), count("*")).first(),
        )


def _run_job(args: argparse.Namespace) -> None:
    spark = create_session()
    job_kwargs = {
        name: job_option.value(spark, args)
        for name, job_option in _get_job_options(args.job_type).items()
    }
    job = args.job_type(
        spark=spark,
        feed=_create_feed(args),
        checkpoint=args.checkpoint,
        start_at=args.start_at,
        **job_kwargs,
    )
    if args.mode == "follow":
        _stop_streams_on_signal(spark)
        totals = job.follow(args.every)
    else:
        totals = job.catch_up() if args.mode == "catch-up" else job.finish()
    logger.info("Stopped after %s", dict(totals))


def _stop_streams_on_signal(spark: SparkSession) -> None:
    def stop_streams() -> None:
        for query in spark.streams.active:
            query.stop()

    # Use a separate thread: the main thread is blocked in a JVM call when the signal arrives and can't make another.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: threading.Thread(target=stop_streams).start())


def _create_feed(args: argparse.Namespace) -> Feed:
    options = dict(option.split("=", 1) for option in args.option)
    if args.source.startswith(_KAFKA) or args.format == "jsonl":
        return _resolve_message_endpoint(args.source, options)
    return ParquetFeed(args.source, DATASETS[args.schema], options=options)


def _resolve_message_endpoint(
    address: str, options: dict[str, str] | None = None
) -> KafkaTopic | MessageFolder:
    if address.startswith(_KAFKA):
        servers, _, topic = address.removeprefix(_KAFKA).partition("/")
        return KafkaTopic(servers, topic, options=options or {})
    return MessageFolder(address, options=options or {})


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _read_secret(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").strip()


def _simple_option(field_name: str, **options: Any) -> JobOption:
    return JobOption(
        {f"--{field_name.replace('_', '-')}": options},
        lambda spark, args: getattr(args, field_name),
    )


def _dataset_option(field_name: str, dataset: str, required: bool = False) -> JobOption:
    def load_dataset(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
        path = getattr(args, field_name)
        return read_dataset(spark, path, dataset) if path else None

    return JobOption(
        _simple_option(
            field_name, required=required, help=f"the path of a {dataset} dataset"
        ).flags,
        load_dataset,
    )


_SETTINGS = {
    "alerts": _simple_option(
        "alerts",
        type=_resolve_message_endpoint,
        required=True,
        help="the folder or topic to publish to",
    ),
    "messages": _simple_option(
        "messages",
        type=_resolve_message_endpoint,
        required=True,
        help="the folder or topic to publish to",
    ),
    "alert_folder": _simple_option(
        "alert_folder", required=True, help="the folder that alerts pass through"
    ),
    "drops_path": _simple_option(
        "drops_path", help="a table to keep the drops in as well"
    ),
    "lateness": _simple_option(
        "lateness",
        type=_parse_seconds,
        default=ALLOWED_LATENESS,
        help="seconds that a minute stays open",
    ),
    "shards": _simple_option(
        "shards",
        type=int,
        nargs="+",
        default=(),
        help="the shards to wait for from the start",
    ),
    "idle_after": _simple_option(
        "idle_after",
        type=_parse_seconds,
        help="seconds behind the fastest shard to stop waiting at",
    ),
    "shard_lag": _simple_option(
        "shard_lag",
        type=_parse_seconds,
        default="0",
        help="seconds that a shard may be out of order",
    ),
    "delay": _simple_option(
        "delay",
        type=_parse_seconds,
        default="5",
        help="seconds that the log may be out of order",
    ),
    "warm_start": _dataset_option("warm_start", "minute_trending"),
    "opening_log": _dataset_option("opening_log", "anomaly_log"),
    "opening_balances": _dataset_option("opening_balances", "budget_balances"),
    "salt": JobOption(
        {
            "--salt-file": {
                "type": _read_secret,
                "required": True,
                "help": "a local file that holds the secret salt",
            }
        },
        lambda spark, args: args.salt_file,
    ),
    "rule": JobOption(
        {
            "--history-size": {"type": int, "default": DEFAULT_RULE.history_size},
            "--ratio-percent": {"type": int, "default": DEFAULT_RULE.ratio_percent},
        },
        lambda spark, args: DropRule(args.history_size, args.ratio_percent),
    ),
    "policy": JobOption(
        {
            "--cost": {"type": float, "default": DEFAULT_POLICY.cost},
            "--budget": {"type": float, "default": DEFAULT_POLICY.budget},
        },
        lambda spark, args: BudgetPolicy(args.cost, args.budget),
    ),
}


def _get_job_options(job_type: type) -> dict[str, JobOption]:
    """Return a job's CLI options by field name: the fields listed in ``_SETTINGS`` and every ``*_path`` field."""
    field_names = [field.name for field in fields(job_type)]
    path_options = {
        name: _simple_option(name, required=True)
        for name in field_names
        if name.endswith("_path")
    }
    return path_options | {
        name: _SETTINGS[name] for name in field_names if name in _SETTINGS
    }
