"""Storage layout and access for warehouse tables."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ledgerloom import model
from ledgerloom.model import TableSpec, with_columns
from ledgerloom.operators.frames import union_by_name
from ledgerloom.runtime.scratch import scratch_path
from ledgerloom.sources.datasets import table_path
from ledgerloom.sources.tables import Table
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from ledgerloom.warehouse.quarantine import Quarantine
from ledgerloom.warehouse.star import Star

LAYERS = {
    model.LANDING: "bronze",
    **dict.fromkeys(model.SILVER_TABLES, "silver"),
    **dict.fromkeys(model.GOLD_TABLES, "gold"),
}


class Warehouse:
    """The Bronze, Silver, Gold and quarantine tables under one root directory.

    A table that has never been written reads as empty. With `base`, the Gold tables instead start as working
    copies of those in that data directory, which is never modified. With `check_widths`, a write to Gold
    fails if a string exceeds its column's declared width.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        calendar: Calendar = DEFAULT_CALENDAR,
        check_widths: bool = False,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self.calendar = calendar
        self.check_widths = check_widths

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> "Warehouse":
        """Create a warehouse in the shared checkpoint directory, for loads that must not modify their input."""
        return cls(spark, scratch_path(spark, "warehouse"), base)

    def table(self, spec: TableSpec) -> Table:
        """Return the stored table for `spec`.

        In addition to the declared columns, Gold rows record the batch that inserted them. Transactions
        assigned to the Unknown member also record their source account number.
        """
        path = f"{self.root}/{LAYERS[spec]}/{spec.name}"
        if spec not in model.GOLD_TABLES:
            return Table(self.spark, path, spec.schema)
        base = table_path(self.base, spec) if self.base else None
        schema = with_columns(spec.schema, batch_date=model.DATE)
        if spec is model.FACT_TRANSACTION:
            schema = with_columns(schema, delivered_account=model.TEXT)
        if spec in model.FACTS:
            return Table(
                self.spark,
                path,
                with_columns(schema, month_key=model.LONG),
                ["month_key"],
                base,
            )
        if spec is model.DIM_PRODUCT:
            schema = with_columns(schema, source_batch=model.DATE)
        return Table(self.spark, path, schema, base=base)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the declared columns from the table's current snapshot."""
        return self.table(spec).read().select(spec.columns)

    def quarantine(self, spec: TableSpec) -> Quarantine:
        """Return the quarantine for rows rejected while loading this table."""
        return Quarantine(self.spark, f"{self.root}/quarantine/{spec.name}")

    def star(self, as_of: datetime.date | None = None) -> Star:
        """Return the Gold tables as a star schema. Facts are read with month_key to enable partition pruning."""
        return Star(
            self.spark,
            lambda spec: (
                self.table(spec).read() if spec in model.FACTS else self.read(spec)
            ),
            as_of,
        )

    def row_counts(self, specs: Iterable[TableSpec] = tuple(LAYERS)) -> DataFrame:
        """Return the current control totals: each table's row count and the net transaction value."""
        return union_by_name(
            self.read(spec).agg(
                lit(LAYERS[spec]).alias("layer"),
                lit(spec.name).alias("table_name"),
                count("*").alias("row_count"),
                F.sum(
                    "amount"
                    if spec is model.FACT_TRANSACTION
                    else lit(None).cast(model.MONEY)
                ).alias("net_value"),
            )
            for spec in specs
        )
