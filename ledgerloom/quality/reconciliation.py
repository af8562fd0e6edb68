"""Reconcile source transactions against the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    make_date,
    monotonically_increasing_id,
    when,
)

from ledgerloom import model
from ledgerloom.functions.dates import month_key
from ledgerloom.functions.events import is_event
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import net_value
from ledgerloom.functions.text import is_blank, trim_columns_to_null
from ledgerloom.operators.increments import mark_seen
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.calendar import DEFAULT_CALENDAR, Calendar
from ledgerloom.warehouse.cleaning import clean_transactions
from ledgerloom.warehouse.facts import resolve_transactions, transaction_dedup_key
from ledgerloom.warehouse.staging import route
from ledgerloom.warehouse.star import Star


def transaction_outcomes(
    extract: DataFrame, star: Star, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute control totals for a dry run of the transaction load, by outcome and month.

    Reuses the load's lookups and validation so the two stay consistent. Every row has exactly
    one outcome: a rejection reason, already_stored, new_on_unknown_account or new.
    """
    transactions = clean_transactions(route(extract, model.STG_TRANSACTION))
    resolved = resolve_transactions(transactions, star.clients, star.accounts, calendar)
    # The row ID distinguishes duplicate rows, so the comparison can distribute them across tasks.
    with_row_id = resolved.withColumn("row_id", monotonically_increasing_id())
    resolved = materialize(
        with_row_id.drop("client_number", "account_number", "event_date"), "resolved"
    )
    flagged = mark_seen(
        resolved, star.transactions, transaction_dedup_key(), day="date_key"
    )

    status = first_matching_label(
        {"already_stored": col("seen"), "new_on_unknown_account": col("is_orphan")},
        "new",
    )
    month = when(calendar.covers(col("date_key")), month_key(col("date_key")))
    month_start = make_date(floor(col("month") / 100), col("month") % 100, lit(1))
    return (
        flagged.groupBy(
            coalesce("reason", status).alias("outcome"), month.alias("month")
        )
        .agg(count("*").alias("row_count"), net_value())
        .select("outcome", month_start.alias("month_start"), "row_count", "net_value")
    )


def late_enrollments(batches: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Find accounts missing from `dim_product` whose transactions arrived before, or without, an enrollment.

    The load assigns these transactions to the Unknown member. Rows are pre-aggregated by account
    and batch to bound the window partition size.
    """
    per_batch = (
        batches.filter(
            is_event(model.ENROLLMENT, model.TRANSACTION) & ~is_blank("account_number")
        )
        .groupBy(*trim_columns_to_null("account_number"), "batch_date")
        .agg(
            bool_or(is_event(model.ENROLLMENT)).alias("enrolls"),
            count_if(is_event(model.TRANSACTION)).alias("transactions"),
        )
    )
    batch = col("batch_date")
    enrolled_batch = col("enrolled_batch")
    return (
        per_batch.join(dim_product, "account_number", "left_anti")
        .withColumn(
            "enrolled_batch",
            F.min(when(col("enrolls"), batch)).over(
                Window.partitionBy("account_number")
            ),
        )
        .filter(
            (col("transactions") > 0)
            & (enrolled_batch.isNull() | (batch < enrolled_batch))
        )
        .groupBy("account_number")
        .agg(
            F.min(batch).alias("first_seen_batch"),
            F.min(enrolled_batch).alias("enrolled_batch"),
            datediff(F.min(enrolled_batch), F.min(batch)).alias("days_waited"),
            F.sum("transactions").alias("early_rows"),
        )
    )
