"""Quarantine rejected rows with their rejection reason so that they can be repaired later.

Validation steps add a `reason` column, which is null for valid rows.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.types import StructType

from ledgerloom.functions.text import or_empty
from ledgerloom.model import DATE, TEXT, TableSpec, schema_of, text_schema
from ledgerloom.operators.increments import unseen
from ledgerloom.sources.tables import Table
from ledgerloom.warehouse.staging import with_batch_date

QUARANTINE_SCHEMA = schema_of(batch_date=DATE, reason=TEXT, record=TEXT)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated.filter(col("reason").isNotNull())


def raw_record(staging_table: TableSpec) -> Column:
    """Pack a staged row's raw values into a struct to pass through cleaning for `Quarantine.add_delivered`."""
    return struct(*staging_table.columns).alias("delivered")


class Quarantine:
    """Stores one table's rejected rows as JSON records with their batch date and rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, QUARANTINE_SCHEMA)

    def add(
        self, validated: DataFrame, columns: Sequence[str], load_id: str | None = None
    ) -> None:
        """Append the given columns of the rejected rows, skipping rows quarantined by an earlier run."""
        # Serialize values as strings, because JSON readers parse numbers as doubles and would lose precision.
        record = to_json(struct(*columns).cast(text_schema(columns))).alias("record")
        entries = with_batch_date(rejected(validated)).select(
            "batch_date", "reason", record
        )
        dedup_key = [
            or_empty(col("batch_date").cast(TEXT)),
            col("reason"),
            col("record"),
        ]
        self.table.append(
            unseen(entries, self.read(), dedup_key), load_id or uuid.uuid4().hex
        )

    def add_delivered(self, validated: DataFrame) -> None:
        """Quarantine the raw values of rejected rows, since cleaning may discard data needed to repair them."""
        raw = with_batch_date(validated).select("batch_date", "reason", "delivered.*")
        self.add(raw, validated.schema["delivered"].dataType.names)

    def read(self) -> DataFrame:
        return self.table.read()

    def records(self, schema: StructType) -> DataFrame:
        """Return the quarantine entries with each JSON record parsed into columns."""
        return (
            self.read()
            .withColumn("values", from_json("record", schema))
            .select("*", "values.*")
            .drop("values")
        )
