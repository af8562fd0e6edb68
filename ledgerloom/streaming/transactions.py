"""Streaming transaction jobs: fact loading, monthly aggregation and spike alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, trim, trunc
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import model
from ledgerloom.analytics import spikes
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.events import is_event
from ledgerloom.functions.labels import any_of
from ledgerloom.functions.money import net_value, parse_money, transaction_count
from ledgerloom.functions.text import or_empty
from ledgerloom.operators.increments import unseen
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.plans.gold_load import GoldLoad
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.sources.tables import KeyedTable, Table
from ledgerloom.streaming.inbox import DeliveryJob
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from ledgerloom.warehouse.cleaning import clean_transactions
from ledgerloom.warehouse.facts import event_rejection_rules
from ledgerloom.warehouse.staging import route
from ledgerloom.warehouse.star import Star
from ledgerloom.warehouse.store import Warehouse

TRANSACTION_COLUMNS = ("event_type", *model.STG_TRANSACTION.columns)

COUNTED_SCHEMA = model.schema_of(
    client_number=model.TEXT,
    account_number=model.TEXT,
    transaction_date=model.DATE,
    transaction_type=model.TEXT,
    channel=model.TEXT,
    amount=model.MONEY,
)
TOTALS_SCHEMA = model.schema_of(
    month_start=model.DATE,
    transaction_type=model.TEXT,
    transactions=model.LONG,
    net_value=model.MONEY_TOTAL,
)
BASELINES_SCHEMA = model.schema_of(
    account_number=model.TEXT,
    baseline_rows=model.LONG,
    baseline_total=model.MONEY_TOTAL,
)
ALERTS_SCHEMA = model.schema_of(
    account_number=model.TEXT,
    transaction_date=model.DATE,
    amount=model.MONEY,
    account_mean=model.MONEY,
    times_mean=model.MONEY_TOTAL,
)


class TransactionLoader(DeliveryJob):
    """Runs the warehouse's transaction fact load on each micro-batch, using the existing dimensions."""

    columns = TRANSACTION_COLUMNS

    def __init__(self, warehouse: Warehouse):
        # Store the checkpoint with the warehouse, because load IDs are derived from its batch IDs.
        super().__init__(
            warehouse.spark, f"{warehouse.root}/control/transaction_stream"
        )
        self.warehouse = warehouse

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "facts": route(stream_df, model.STG_TRANSACTION).writeStream.foreachBatch(
                self._load
            )
        }

    def result(self) -> DataFrame:
        """Return the facts loaded from batches, with their batch_date."""
        spec = model.FACT_TRANSACTION
        facts_df = self.warehouse.table(spec).read_written()
        return facts_df.filter(col("batch_date").isNotNull()).select(
            "batch_date", *spec.attributes
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        GoldLoad(
            self.warehouse, {model.STG_TRANSACTION: batch_df}, f"stream-{batch_id}"
        ).run([model.FACT_TRANSACTION])


class MonthlyTotals(DeliveryJob):
    """Maintains totals by month and type. Late rows count toward their event month; redelivered rows are ignored.

    The `counted` table records the transactions included in the totals. Each micro-batch appends its new
    transactions there, then adds only those to the totals. Both steps are idempotent.
    """

    columns = TRANSACTION_COLUMNS

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
    ):
        super().__init__(spark, folder)
        self.calendar = calendar
        self.counted = Table(spark, f"{self.folder}/counted", COUNTED_SCHEMA)
        self.totals = KeyedTable(
            spark,
            f"{self.folder}/totals",
            TOTALS_SCHEMA,
            ["month_start", "transaction_type"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = (
            clean_transactions(route(stream_df, model.STG_TRANSACTION))
            .filter(~any_of(event_rejection_rules(self.calendar).values()))
            .withColumn("transaction_date", parse_date("event_date"))
            .select(*COUNTED_SCHEMA.names, "batch_date")
        )
        return {"totals": valid_df.writeStream.foreachBatch(self._count)}

    def result(self) -> DataFrame:
        return self.totals.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = [
            col("transaction_date"),
            *map(
                or_empty,
                ("client_number", "account_number", "transaction_type", "channel"),
            ),
            coalesce("amount", lit(0)),
        ]
        new_df = unseen(
            batch_df,
            self.counted.read(),
            dedup_keys,
            day="transaction_date",
            batch="batch_date",
        )
        self.counted.append(new_df, batch_id)

        batch_totals_df = (
            self.counted.read_load(batch_id)
            .groupBy(
                trunc("transaction_date", "month").alias("month_start"),
                "transaction_type",
            )
            .agg(transaction_count(), net_value(), lit(True).alias("changed"))
        )
        totals_df = (
            batch_totals_df.unionByName(self.totals.read(), allowMissingColumns=True)
            .groupBy(self.totals.key)
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("net_value").cast(model.MONEY_TOTAL).alias("net_value"),
                bool_or("changed").alias("changed"),
            )
        )
        self.totals.upsert(totals_df.filter("changed"), batch_id)


class SpikeAlerts(DeliveryJob):
    """Alerts once for each incoming transaction that is a spike relative to its account's historical mean.

    Baselines are computed on the first run and persisted, so thresholds stay consistent across restarts.
    """

    columns = ("event_type", "event_date", "account_number", "amount")

    def __init__(self, star: Star, folder: str, factor: int = spikes.SPIKE_FACTOR):
        super().__init__(star.spark, folder)
        self.star = star
        self.factor = factor
        self.baselines = Table(self.spark, f"{self.folder}/baselines", BASELINES_SCHEMA)
        self.alerts = Table(self.spark, f"{self.folder}/alerts", ALERTS_SCHEMA)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        if self.baselines.version() == 0:
            baselines_df = spikes.compute_account_baselines(
                self.star.transactions, self.star.known_accounts
            )
            self.baselines.replace(baselines_df.filter(col("baseline_total") > 0))
        transactions_df = stream_df.filter(is_event(model.TRANSACTION)).select(
            trim("account_number").alias("account_number"),
            parse_date("event_date").alias("transaction_date"),
            parse_money("amount").alias("amount"),
        )
        return {
            "alerts": transactions_df.dropna().writeStream.foreachBatch(self._alert)
        }

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alert(self, batch_df: DataFrame, batch_id: int) -> None:
        abs_amount = F.abs("amount")
        joined_df = skew_safe_join(batch_df, self.baselines.read(), ["account_number"])
        with scratch_scope():
            spikes_df = materialize(
                joined_df.filter(spikes.is_spike(abs_amount, self.factor)).distinct(),
                "spikes",
            )
            new_df = unseen(
                spikes_df,
                self.alerts.read(),
                list(map(col, batch_df.columns)),
                day="transaction_date",
            )
            metric_cols = {
                "account_mean": spikes.baseline_mean(),
                "times_mean": spikes.times_mean(abs_amount),
            }
            self.alerts.append(new_df.withColumns(metric_cols), batch_id)
