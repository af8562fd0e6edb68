"""Batch-level quality gate: reject an entire batch if it violates any warehouse constraint.

The loads themselves quarantine invalid rows and continue. Run this validation before them when a
partially loaded batch is worse than a late one.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when

from ledgerloom import model
from ledgerloom.functions.dates import date_key, parse_date
from ledgerloom.functions.events import is_event
from ledgerloom.functions.labels import any_of, first_matching_label
from ledgerloom.functions.text import is_blank, tidy
from ledgerloom.operators.frames import frequencies, union_by_name, max_per_key
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize
from ledgerloom.sources.tables import Table
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from ledgerloom.warehouse.quarantine import Quarantine

RULES = (
    "repeated_accounts",
    "undated_events",
    "events_off_calendar",
    "signups_off_calendar",
)
WIDTH_RULE = "overlong_rows"


class BatchValidator:
    """Writes accepted batches to the `ready` table and quarantines rows that cause a rejection in `refusals`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        calendar: Calendar = DEFAULT_CALENDAR,
    ):
        self.ready = Table(
            spark, f"{output_dir}/ready", model.BATCHES.schema, ["batch_date"]
        )
        self.refusals = Quarantine(spark, f"{output_dir}/refusals")
        self.calendar = calendar

    def admit(self, batches: DataFrame) -> DataFrame:
        """Validate each batch independently, write the outcome and return one result row per batch.

        Batches already in `ready` are not written again.
        """
        invalid_df = materialize(
            offending_rows(batches, self.calendar), "offending-rows"
        )
        results = materialize(
            summarize_batch_validation(batches, invalid_df), "verdicts"
        )
        self.refusals.add(invalid_df, model.EXTRACT_COLUMNS)

        existing_batches = self.ready.read().select("batch_date").distinct()
        newly_accepted = results.filter("accepted").join(
            existing_batches, "batch_date", "left_anti"
        )
        # At most one date per day is collected; a literal list lets the scan skip the rejected batches.
        dates = [
            row.batch_date for row in newly_accepted.select("batch_date").collect()
        ]
        if dates:
            self.ready.append(
                batches.filter(col("batch_date").isin(dates)), uuid.uuid4().hex
            )
        return results


def offending_rows(batches: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each invalid row once per rule it violates, with the rule name in `reason`.

    `offender` holds the account or client number for key-level rules, and is null for row-level rules.
    """
    keys = ["batch_date", "offender"]

    def is_outside_calendar(column: str) -> Column:
        return ~calendar.covers(date_key(parse_date(column)))

    def get_matching_rows(
        df: DataFrame, invalid_keys: DataFrame, rule: str
    ) -> DataFrame:
        return skew_safe_join(
            df, invalid_keys, invalid_keys.columns, "left_semi"
        ).withColumn("reason", lit(rule))

    enrollments = batches.filter(is_event(model.ENROLLMENT)).withColumn(
        "offender", tidy("account_number")
    )
    duplicate_accounts = (
        frequencies(enrollments, keys, "enrollments")
        .filter(col("enrollments") > 1)
        .select(keys)
    )

    client_rows = batches.filter(~is_blank("client_number"))
    keyed_by_client = client_rows.withColumn("offender", tidy("client_number"))
    # Materialize so Spark knows this side is small and can broadcast it instead of shuffling the batch rows.
    invalid_signups = materialize(
        max_per_key(keyed_by_client, keys, ["signup_date"]).filter(
            is_outside_calendar("signup_date")
        ),
        "bad-signups",
    )

    date_rule = first_matching_label(
        {
            "undated_events": parse_date("event_date").isNull(),
            "events_off_calendar": is_outside_calendar("event_date"),
        }
    )
    events = client_rows.filter(is_event(model.TRANSACTION, model.CRM_INTERACTION))
    return union_by_name(
        [
            get_matching_rows(enrollments, duplicate_accounts, "repeated_accounts"),
            events.withColumn("reason", date_rule).dropna(subset="reason"),
            get_matching_rows(keyed_by_client, invalid_signups, "signups_off_calendar"),
        ]
    )


def overlong_rows(batches: DataFrame) -> DataFrame:
    """Return rows with a raw value exceeding its column width, as additional violations to `offending_rows`."""
    too_long = any_of(
        length(name) > width for name, width in model.EXTRACT_WIDTHS.items()
    )
    return batches.filter(too_long).withColumn("reason", lit(WIDTH_RULE))


def summarize_batch_validation(
    batches: DataFrame, invalid_df: DataFrame, rules: Sequence[str] = RULES
) -> DataFrame:
    """Return each batch's row count, violation count per rule, and `accepted` flag (no violations)."""
    violation_counts = frequencies(
        invalid_df, ["batch_date", "reason", "offender"], "rows"
    ).select(
        "batch_date",
        "reason",
        when(col("offender").isNull(), col("rows")).otherwise(1).alias("count"),
    )
    counts = union_by_name(
        [frequencies(batches, ["batch_date"], "row_count"), violation_counts]
    )
    return counts.groupBy("batch_date").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.sum(when(col("reason") == rule, col("count")).otherwise(0)).alias(rule)
            for rule in rules
        ),
        (count("reason") == 0).alias("accepted"),
    )
