"""Plans for event publishing, ingestion and validation.

When a ``message_folder`` of JSON Lines files is given, the ingest jobs and the contract check read it
instead of the archived feed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_millis, when

from viewtide.operators import events, messages
from viewtide.plans.shared_sql import (
    ARCHIVED_EVENTS,
    DECODED_MESSAGES,
    VALID_MS_RANGE,
    to_utc,
)
from viewtide.repair import repair_quarantine
from viewtide.session import cached, make_unique_path
from viewtide.sources.datasets import dataset_path, load
from viewtide.sources.feeds import MessageFolder, compute_files_digest
from viewtide.sources.schemas import EVENT, EVENT_TYPES
from viewtide.sources.stores import event_table, quarantine_table
from viewtide.sources.tables import Table, save
from viewtide.streaming.ingest import IngestJob
from viewtide.streaming.replay import replay

logger = logging.getLogger(__name__)

# Placeholder salt for reproducible trial runs. Tokens hashed with it provide no privacy protection.
TRIAL_SALT = "test-salt"


def _publish_once(
    spark: SparkSession, data_dir: str, path: str, salt: str, run_id: str | None
) -> MessageFolder:
    """Publish the device events under ``path`` once per run ID, and return the run's folder."""
    if salt == TRIAL_SALT:
        logger.warning(
            "Publishing with the trial salt; pass a secret one for real users"
        )
    run_id = run_id or compute_files_digest(
        spark, dataset_path(data_dir, "device_events")
    )
    pseudonymized = events.pseudonymize(load(spark, data_dir, "device_events"), salt)
    MessageFolder(path).publish(messages.encode_events(pseudonymized), run_id)
    return MessageFolder(f"{path}/{run_id}")


def _load_raw_messages(
    spark: SparkSession, data_dir: str, message_folder: str | None
) -> DataFrame:
    return (
        MessageFolder(message_folder).messages(spark)
        if message_folder
        else load(spark, data_dir, "event_messages")
    )


def event_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = TRIAL_SALT,
    run_id: str | None = None,
    message_folder: str | None = None,
) -> DataFrame:
    """Publish each device event as a JSON message with a pseudonymized user ID, and read the messages back.

    Publishing is idempotent per ``run_id``, which defaults to a digest of the source files.
    """
    path = (
        message_folder or f"{output_dir or make_unique_path(spark, 'publish')}/messages"
    )
    return _publish_once(spark, data_dir, path, salt, run_id).read(spark, EVENT)


EVENT_PUBLISH_JOB_SQL = f"""
SELECT event_id, event_type, sha256('{TRIAL_SALT}' || user_id) AS user_id_token, content_id,
       coalesce(timestamp_ms, epoch_us(collected_at) // 1000) AS timestamp_ms, region, device_type
FROM device_events
"""


def event_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    message_folder: str | None = None,
) -> DataFrame:
    """Ingest messages into the event and quarantine tables, and return each message's outcome.

    Messages already in either table are skipped, so a load can be safely rerun or resumed.
    """
    output_dir = output_dir or make_unique_path(spark, "ingest")
    accepted = event_table(spark, f"{output_dir}/events")
    rejected = quarantine_table(spark, f"{output_dir}/quarantine")

    raw_messages = _load_raw_messages(spark, data_dir, message_folder)
    new_messages = raw_messages.join(
        _union_outcomes(accepted, rejected), "message_id", "left_anti"
    )
    is_rejected = col("reject_reason").isNotNull()
    decoded = messages.decode_events(new_messages).withColumn(
        "payload", when(is_rejected, col("payload"))
    )
    with cached(decoded):
        accepted.write(decoded.filter(~is_rejected))
        rejected.write(decoded.filter(is_rejected))
    return _union_outcomes(accepted, rejected)


_REJECT_REASON = f"""
CASE WHEN body IS NULL THEN 'invalid_json'
     WHEN timestamp_ms IS NULL OR timestamp_ms NOT {VALID_MS_RANGE} THEN 'bad_timestamp'
     WHEN event_type = 'play' AND content_id IS NULL THEN 'missing_content' END"""

EVENT_INGEST_SQL = f"""
WITH {DECODED_MESSAGES}, judged AS (SELECT *, {_REJECT_REASON} AS reject_reason FROM decoded)
SELECT message_id, reject_reason, event_id, event_type, user_id_token, content_id,
       make_timestamp(timestamp_ms * 1000) AS event_time, region, device_type
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT message_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed as a stream, stopping and restarting the job halfway through."""
    base_path = make_unique_path(spark, "stream-ingest", output_dir)
    job = replay(
        IngestJob,
        load(spark, data_dir, "event_messages"),
        events_path=f"{base_path}/events",
        quarantine_path=f"{base_path}/quarantine",
    )
    return _union_outcomes(job.events, job.quarantine)


STREAM_EVENT_INGEST_SQL = EVENT_INGEST_SQL


def _union_outcomes(accepted: Table, rejected: Table) -> DataFrame:
    event_columns = [
        "event_time" if name == "timestamp_ms" else name for name in EVENT.names
    ]
    outcomes = accepted.read().unionByName(rejected.read(), allowMissingColumns=True)
    return outcomes.select("message_id", "reject_reason", *event_columns)


def event_ingest_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    message_folder: str | None = None,
) -> DataFrame:
    """Ingest messages in all-or-nothing loads per shard and minute, and return a summary of each load."""
    output_dir = output_dir or make_unique_path(spark, "strict-ingest")
    table = event_table(spark, f"{output_dir}/events")
    validated = messages.decode_events_strictly(
        _load_raw_messages(spark, data_dir, message_folder)
    )
    with cached(validated.drop("payload")) as decoded:
        validation_results = save(
            messages.validate_loads(decoded), f"{output_dir}/loads"
        )
        table.replace(messages.filter_to_valid_loads(decoded, validation_results))
    loaded_counts = (
        table.read()
        .groupBy("shard", messages.load_minute())
        .agg(count("*").alias("loaded_rows"))
    )
    return validation_results.join(
        loaded_counts, list(messages.LOAD_KEYS), "left"
    ).fillna(0, ["loaded_rows"])


EVENT_INGEST_STRICT_SQL = f"""
WITH {DECODED_MESSAGES},
judged AS (
    SELECT *, ({_REJECT_REASON}) IS NOT NULL OR NOT list_has_all({EVENT.names}, json_keys(body)) AS is_bad
    FROM decoded
)
SELECT shard, date_trunc('minute', {to_utc("received_at")}) AS load_minute, count(*) AS messages,
       count(*) FILTER (is_bad) AS bad_messages, min(message_id) FILTER (is_bad) AS first_bad_id,
       CASE WHEN bool_or(is_bad) THEN 0 ELSE count(*) END AS loaded_rows
FROM judged GROUP BY 1, 2
"""


def feed_contract_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    message_folder: str | None = None,
) -> DataFrame:
    """Return all violations of the feed's data contract. Log and save the totals and pass/fail result."""
    output_dir = output_dir or make_unique_path(spark, "feed-check")
    detected_violations = messages.find_contract_violations(
        _load_raw_messages(spark, data_dir, message_folder)
    )
    violations = save(detected_violations, f"{output_dir}/violations")
    summary = save(
        messages.summarize_contract_violations(violations), f"{output_dir}/summary"
    ).first()
    if summary.passes:
        logger.info("The feed passes")
    else:
        logger.warning(
            "The feed fails with %d violations: %s",
            summary.violations,
            dict(summary.totals),
        )
    return violations


FEED_CONTRACT_CHECK_SQL = f"""
WITH {DECODED_MESSAGES}
SELECT message_id, 'invalid_json' AS violation FROM decoded WHERE body IS NULL
UNION ALL
SELECT message_id, 'missing_' || name FROM decoded, unnest({EVENT.names}) AS required(name)
WHERE NOT list_contains(json_keys(body), name)
UNION ALL
SELECT message_id, 'unknown_type' FROM decoded
WHERE json_exists(body, 'event_type') AND coalesce(event_type, '') NOT IN ('play', 'pause', 'search', 'click')
UNION ALL
SELECT message_id, 'non_integer_timestamp' FROM decoded
WHERE json_type(body, 'timestamp_ms') NOT IN ('BIGINT', 'UBIGINT')
"""


def feed_round_trip_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = TRIAL_SALT,
    run_id: str | None = None,
    message_folder: str | None = None,
) -> DataFrame:
    """Publish the device events, then validate and ingest the raw messages, failing on a count mismatch."""
    output_dir = output_dir or make_unique_path(spark, "round-trip")
    published = _publish_once(
        spark, data_dir, message_folder or f"{output_dir}/messages", salt, run_id
    )
    message_ids = published.messages(spark).select("message_id")
    sent_count = load(spark, data_dir, "device_events").count()
    read_count = message_ids.distinct().count()
    if sent_count != read_count:
        raise RuntimeError(
            f"{sent_count} events were published to {published.path}, but {read_count} messages were read"
        )

    violations = feed_contract_check(spark, data_dir, output_dir, published.path)
    outcomes = event_ingest(spark, data_dir, output_dir, published.path).join(
        message_ids, "message_id", "left_semi"
    )
    report = outcomes.join(violations, "message_id", "left").withColumn(
        "timestamp_ms", unix_millis("event_time")
    )
    return report.select(*EVENT.names, "violation", "reject_reason")


FEED_ROUND_TRIP_JOB_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN coalesce(event_type, '') NOT IN {EVENT_TYPES} THEN 'unknown_type' END AS violation,
           CASE WHEN timestamp_ms NOT {VALID_MS_RANGE} THEN 'bad_timestamp'
                WHEN event_type = 'play' AND content_id IS NULL THEN 'missing_content' END AS reject_reason
    FROM ({EVENT_PUBLISH_JOB_SQL})
)
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT violation, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""


def quarantine_repair_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed, repair quarantined messages that only have formatting errors, and report the repairs."""
    output_dir = output_dir or make_unique_path(spark, "repair")
    event_ingest(spark, data_dir, output_dir)
    return repair_quarantine(spark, f"{output_dir}/quarantine", f"{output_dir}/events")


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a shard's messages that exceed the 30-second recovery target."""
    return messages.find_stalls(load(spark, data_dir, "event_messages"))


FEED_STALLS_SQL = f"""
SELECT shard, message_id AS resumed_id,
       lag({to_utc("received_at")}) OVER (PARTITION BY shard ORDER BY received_at, message_id) AS silent_from,
       {to_utc("received_at")} AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1000000 AS gap_s, gap_s >= 60 AS failed
FROM event_messages QUALIFY gap_s > 30
"""


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute feed volume, peak rate and 10-second deadline misses for capacity planning."""
    return messages.compute_throughput(load(spark, data_dir, "event_messages"))


FEED_THROUGHPUT_SQL = f"""
WITH {DECODED_MESSAGES},
judged AS (
    SELECT *, {_REJECT_REASON} AS reason, epoch_us(received_at) AS at_us,
           count(*) OVER (PARTITION BY at_us // 1000000) AS in_its_second
    FROM decoded
)
SELECT make_timestamp((at_us // 60000000 + 1) * 60000000) AS window_end, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(reason) AS rejected,
       count(*) FILTER (at_us > (if(reason IS NULL, timestamp_ms, NULL) + 10000) * 1000) AS past_deadline,
       max(in_its_second) AS peak_per_second
FROM judged GROUP BY ALL
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays that each allowed-lateness setting would drop, by device type."""
    return events.compute_lateness_losses(load(spark, data_dir, "playback_events"))


LATENESS_TRADEOFF_SQL = f"""
WITH {ARCHIVED_EVENTS},
tried AS (
    SELECT *, epoch_us(received_at) >= (end_ms + allowance_s * 1000) * 1000 AS is_late
    FROM plays, unnest([0, 5, 30, 60, 300, 3600]) AS allowances(allowance_s)
)
SELECT allowance_s, coalesce(device_type, 'unknown') AS device_type, count(*) AS plays,
       count(*) FILTER (is_late) AS late_plays, late_plays / count(*) AS late_share,
       count(DISTINCT (content_id, end_ms)) FILTER (is_late) AS windows_hit
FROM tried GROUP BY 1, 2
"""


def event_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the archive, flagging IDs that were reused for different events."""
    deduplicated = events.deduplicate(load(spark, data_dir, "playback_events"))
    return save(
        deduplicated,
        f"{output_dir or make_unique_path(spark, 'event-dedup')}/distinct_events",
    )


EVENT_DEDUP_SQL = f"""
SELECT * REPLACE ({to_utc("received_at")} AS received_at), count(*) OVER same_id AS copies,
       count(DISTINCT (event_type, user_id_token, content_id, timestamp_ms, region, device_type))
           OVER same_id > 1 AS conflicting
FROM playback_events WHERE event_id <> ''
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, timestamp_ms, event_type NULLS FIRST, user_id_token NULLS FIRST,
             content_id NULLS FIRST, region NULLS FIRST, device_type NULLS FIRST
)
UNION ALL
SELECT * REPLACE ({to_utc("received_at")} AS received_at), 1, false
FROM playback_events WHERE coalesce(event_id, '') = ''
"""


def event_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and malformed values per day and field, including user IDs that were not pseudonymized."""
    return events.profile_field_quality(load(spark, data_dir, "playback_events"))


EVENT_FIELD_QUALITY_SQL = f"""
SELECT {to_utc("received_at")}::DATE AS received_day, field_name, count(*) AS total_rows,
       count(*) FILTER (text IS NULL) AS null_rows,
       count(*) FILTER (NOT regexp_full_match(text, form)) AS malformed_rows
FROM playback_events, LATERAL (VALUES
    ('event_id', event_id, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}'),
    ('event_type', event_type, 'play|pause|search|click'),
    ('user_id_token', user_id_token, '[0-9a-f]{{64}}'),
    ('content_id', content_id, 'show_[0-9]+'),
    ('region', region, 'US|EU|JP|BR|IN')
) AS fields(field_name, text, form)
GROUP BY ALL
"""
