"""Jobs that publish to the raw event feed and archive it."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtide.operators.events import pseudonymize
from viewtide.operators.messages import encode_events
from viewtide.sources.feeds import MessageSink
from viewtide.sources.stores import event_table, quarantine_table
from viewtide.sources.tables import Table
from viewtide.streaming.inputs import to_event_stream
from viewtide.streaming.job import StreamJob


@dataclass(kw_only=True)
class PublishJob(StreamJob):
    """Publish device events as JSON messages, with a salted token in place of the account name."""

    messages: MessageSink
    salt: str = field(repr=False)

    def transform(self, stream: DataFrame) -> DataFrame:
        return encode_events(pseudonymize(stream, self.salt))

    def write(self, batch: DataFrame, write_id: str) -> None:
        self.messages.publish(batch, write_id)


@dataclass(kw_only=True)
class IngestJob(StreamJob):
    """Load raw messages into the typed event table, and quarantine invalid ones with their reject reason."""

    events_path: str
    quarantine_path: str

    @property
    def events(self) -> Table:
        return event_table(self.spark, self.events_path)

    @property
    def quarantine(self) -> Table:
        return quarantine_table(self.spark, self.quarantine_path)

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_event_stream(stream)

    def write(self, batch: DataFrame, write_id: str) -> None:
        self.events.write(batch.filter(col("reject_reason").isNull()), write_id)
        self.quarantine.write(batch.filter(col("reject_reason").isNotNull()), write_id)
