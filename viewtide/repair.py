"""Move recoverable messages from the quarantine table to the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from viewtide.operators.messages import decode_events_leniently
from viewtide.session import materialize
from viewtide.sources.schemas import EVENT
from viewtide.sources.stores import event_table, quarantine_table


def repair_quarantine(
    spark: SparkSession, quarantine_path: str, events_path: str
) -> DataFrame:
    """Reprocess quarantined messages and return each one's ``recovered`` flag, with its event fields if recovered.

    Recovered events are appended to the event table before they are removed from quarantine. Other messages stay
    quarantined, unchanged. The repair is therefore idempotent and safe to retry after a failure. Ingest jobs must
    not write to either table while it runs.
    """
    quarantine = quarantine_table(spark, quarantine_path)
    events = event_table(spark, events_path)
    quarantined_df = quarantine.read().withColumnRenamed(
        "reject_reason", "first_reason"
    )
    decoded_df = materialize(
        decode_events_leniently(quarantined_df).withColumn(
            "recovered", col("reject_reason").isNull()
        )
    )

    recovered_df = decoded_df.filter("recovered")
    if not recovered_df.isEmpty():
        # Semi-join on the recovered IDs first so that the large event table is only scanned.
        existing_df = events.read().join(recovered_df, "message_id", "left_semi")
        events.write(recovered_df.join(existing_df, "message_id", "left_anti"))
        quarantine.replace(
            decoded_df.filter("NOT recovered").withColumn(
                "reject_reason", col("first_reason")
            )
        )

    field_names = [
        "event_time" if name == "timestamp_ms" else name for name in EVENT.names
    ]
    event_columns = (
        when(col("recovered"), col(name)).alias(name) for name in field_names
    )
    return decoded_df.select("message_id", "recovered", *event_columns)
