"""A materialized summary of transactions by month and type, refreshed incrementally from new facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom import model
from ledgerloom.functions.dates import month_key
from ledgerloom.functions.money import net_value, transaction_count
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.sources.tables import KeyedTable
from ledgerloom.warehouse.store import Warehouse

SUMMARY_SCHEMA = model.schema_of(
    month_key=model.LONG,
    transaction_type=model.TEXT,
    transactions=model.LONG,
    added_transactions=model.LONG,
    net_value=model.MONEY_TOTAL,
    highest_key=model.LONG,
)


class MonthlySummary:
    """A monthly aggregate that uses the highest processed transaction key as its high-water mark.

    Keys increase monotonically, so the facts above the mark are exactly the unprocessed ones, regardless of which
    load inserted them or how late they arrived. `added_transactions` counts the facts added by refreshes.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        path = f"{warehouse.root}/marts/monthly_value"
        self.table = KeyedTable(
            warehouse.spark,
            path,
            SUMMARY_SCHEMA,
            ["month_key"],
            partition_by=["month_key"],
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("highest_key")

    def rebuild(self) -> None:
        """Recompute the summary from the full fact table."""
        summary = _summarise(self.warehouse.read(model.FACT_TRANSACTION))
        self.table.replace(
            summary.withColumn("added_transactions", lit(0).cast(model.LONG))
        )

    def refresh(self) -> None:
        """Aggregate the facts above the high-water mark and rewrite only the affected month partitions."""
        summary = self.table.read()
        facts = self.warehouse.read(model.FACT_TRANSACTION)
        high_water_mark = _highest_key(summary)
        new_facts = (
            facts
            if high_water_mark is None
            else facts.filter(col("transaction_key") > high_water_mark)
        )
        increment = _summarise(new_facts).withColumn(
            "added_transactions", col("transactions")
        )
        with scratch_scope():
            self._add(summary, materialize(increment, "added"))

    def _add(self, summary: DataFrame, increment: DataFrame) -> None:
        high_water_mark = _highest_key(increment)
        if high_water_mark is None:
            return
        affected_rows = summary.join(increment, "month_key", "left_semi").unionByName(
            increment
        )
        totals = affected_rows.groupBy("month_key", "transaction_type").agg(
            F.sum("transactions").alias("transactions"),
            F.sum("added_transactions").alias("added_transactions"),
            F.sum("net_value").cast(model.MONEY_TOTAL).alias("net_value"),
            F.max("highest_key").alias("highest_key"),
        )
        self.table.upsert(totals, change_number=high_water_mark)


def _summarise(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        month_key(col("date_key")).alias("month_key"), "transaction_type"
    ).agg(
        transaction_count(), net_value(), F.max("transaction_key").alias("highest_key")
    )


def _highest_key(summary: DataFrame) -> int | None:
    return summary.agg(F.max("highest_key")).first()[0]
