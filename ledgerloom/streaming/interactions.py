"""Streaming deduplication of CRM interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import model
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import or_empty
from ledgerloom.operators.increments import unseen
from ledgerloom.sources.tables import Table
from ledgerloom.streaming.inbox import DeliveryJob
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from ledgerloom.warehouse.cleaning import typed_interactions
from ledgerloom.warehouse.facts import event_rejection_rules
from ledgerloom.warehouse.quarantine import Quarantine, accepted, raw_record
from ledgerloom.warehouse.staging import route

INTERACTIONS_SCHEMA = model.schema_of(
    client_number=model.TEXT,
    interaction_date=model.DATE,
    channel=model.TEXT,
    interaction_type=model.TEXT,
    resolved_flag=model.TEXT,
)


class InteractionLog(DeliveryJob):
    """Stores each distinct CRM interaction once, even if it is redelivered or arrives late.

    Rows are deduplicated against the target table instead of streaming state, which could never be
    expired and would grow without bound on the executors.
    """

    columns = ("event_type", *model.STG_INTERACTION.columns)

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
    ):
        super().__init__(spark, folder)
        self.calendar = calendar
        self.interactions = Table(
            spark, f"{self.folder}/interactions", INTERACTIONS_SCHEMA
        )
        self.quarantine = Quarantine(spark, f"{self.folder}/quarantine")

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "interactions": route(
                stream_df, model.STG_INTERACTION
            ).writeStream.foreachBatch(self._store)
        }

    def result(self) -> DataFrame:
        return self.interactions.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        interaction_date = parse_date("event_date").alias("interaction_date")
        cleaned_df = typed_interactions(
            batch_df, interaction_date, raw_record(model.STG_INTERACTION)
        )
        validated_df = cleaned_df.withColumn(
            "reason", first_matching_label(event_rejection_rules(self.calendar))
        )
        self.quarantine.add_delivered(validated_df)
        dedup_keys = [
            *map(col, ("client_number", "interaction_date")),
            *map(or_empty, ("channel", "interaction_type", "resolved_flag")),
        ]
        distinct_df = (
            accepted(validated_df).select(INTERACTIONS_SCHEMA.names).distinct()
        )
        new_df = unseen(
            distinct_df, self.interactions.read(), dedup_keys, day="interaction_date"
        )
        self.interactions.append(new_df, batch_id)
