"""Per-client tables updated incrementally from deliveries. Each micro-batch upserts only the changed clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trim
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import model
from ledgerloom.analytics.lifecycle import (
    DEFAULT_RULES,
    LifecycleRules,
    get_client_recency,
)
from ledgerloom.functions.dates import date_key, parse_date
from ledgerloom.functions.events import is_event
from ledgerloom.functions.text import is_blank, trim_columns_to_null
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.sources.tables import KeyedTable
from ledgerloom.streaming.inbox import DeliveryJob
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from ledgerloom.warehouse.cleaning import clean_email, clean_mobile_number
from ledgerloom.warehouse.star import Star

CONTACT_DETAILS = (
    "first_name",
    "last_name",
    "email",
    "mobile_number",
    "province",
    "city",
)
CONTACTS_SCHEMA = model.with_columns(
    model.text_schema(["client_number", *CONTACT_DETAILS]),
    first_batch=model.DATE,
    last_batch=model.DATE,
)
RECENCY_SCHEMA = model.schema_of(
    client_number=model.TEXT, signup_date=model.DATE, last_transaction_date=model.DATE
)


class ContactView(DeliveryJob):
    """Maintains the contact details and location from each client's latest batch.

    The state is one running aggregate per client, so the result is independent of row order and batching.
    """

    columns = ("client_number", *CONTACT_DETAILS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.contacts = KeyedTable(
            spark, f"{self.folder}/contacts", CONTACTS_SCHEMA, ["client_number"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Structs sort by batch_date first, with nulls lowest, so the latest batch is used even if its value is null.
        latest_cols = (
            F.max(struct("batch_date", name))[name].alias(name)
            for name in CONTACT_DETAILS
        )
        clients_df = (
            stream_df.filter(~is_blank("client_number"))
            .groupBy(trim_columns_to_null("client_number"))
            .agg(
                *latest_cols,
                F.min("batch_date").alias("first_batch"),
                F.max("batch_date").alias("last_batch"),
            )
            .select(
                *trim_columns_to_null(
                    "client_number", "first_name", "last_name", "province", "city"
                ),
                clean_email(),
                clean_mobile_number(),
                "first_batch",
                "last_batch",
            )
        )
        return {
            "contacts": clients_df.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def result(self) -> DataFrame:
        return self.contacts.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.contacts.has_load(batch_id):
            # Already written before a crash. The micro-batch must still be executed to commit its streaming state.
            batch_df.write.format("noop").mode("append").save()
        self.contacts.upsert(batch_df, batch_id)


class LifecycleTracker(DeliveryJob):
    """Tracks each existing client's last transaction date, seeded from the warehouse's facts.

    Segments are computed at read time, so inactive clients change segment as the latest transaction date
    advances, without their rows being rewritten.
    """

    columns = ("client_number", "event_type", "event_date")

    def __init__(
        self,
        star: Star,
        folder: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        rules: LifecycleRules = DEFAULT_RULES,
    ):
        super().__init__(star.spark, folder)
        self.star = star
        self.calendar = calendar
        self.rules = rules
        self.recency = KeyedTable(
            self.spark, f"{self.folder}/recency", RECENCY_SCHEMA, ["client_number"]
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        self._seed()
        transaction_dates_df = (
            stream_df.filter(is_event(model.TRANSACTION))
            .select(
                trim("client_number").alias("client_number"),
                parse_date("event_date").alias("day"),
            )
            .filter(self.calendar.covers(date_key("day")))
        )
        return {"recency": transaction_dates_df.writeStream.foreachBatch(self._advance)}

    def result(self) -> DataFrame:
        self._seed()
        clients_df = self.recency.read()
        as_of = clients_df.agg(F.max("last_transaction_date")).scalar()
        segment = self.rules.segment("signup_date", "last_transaction_date", as_of)
        return clients_df.select(
            "client_number", "last_transaction_date", segment.alias("lifecycle_segment")
        )

    def _seed(self) -> None:
        if self.recency.version() == 0:
            self.recency.replace(get_client_recency(self.star))

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_date = col("last_transaction_date")
        with scratch_scope():
            # Materialize first so Spark knows the batch is small and can filter stored clients without a shuffle.
            latest_df = materialize(
                batch_df.groupBy("client_number").agg(F.max("day").alias("day")),
                "arrived-clients",
            )
            joined_df = latest_df.join(
                self.recency.read_keys(latest_df), "client_number"
            )
            updates_df = joined_df.filter(
                stored_date.isNull() | (col("day") > stored_date)
            )
            self.recency.upsert(
                updates_df.withColumn("last_transaction_date", col("day")), batch_id
            )
