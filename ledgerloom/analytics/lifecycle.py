"""Customer lifecycle segmentation based on signup date and transaction recency."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    when,
)

from ledgerloom.functions.dates import month_index, month_start
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.operators.frames import frequencies, union_by_name
from ledgerloom.warehouse.star import Star

SEGMENTS = ("New", "Active", "At risk", "Dormant")


@dataclass(frozen=True)
class LifecycleRules:
    """Segment thresholds: maximum days since signup (New) or since the last transaction (Active, At risk)."""

    new_days: int = 90
    active_days: int = 90
    at_risk_days: int = 180

    def segment(
        self, signup: Column | str, last_transaction: Column | str, as_of: Column | str
    ) -> Column:
        """Return the first matching segment. A signup after `as_of` is New; a null signup date never is."""
        *labels, fallback = SEGMENTS
        conditions = [
            datediff(as_of, signup) <= self.new_days,
            datediff(as_of, last_transaction) <= self.active_days,
            datediff(as_of, last_transaction) <= self.at_risk_days,
        ]
        return first_matching_label(dict(zip(labels, conditions)), fallback)


DEFAULT_RULES = LifecycleRules()


def get_client_recency(star: Star) -> DataFrame:
    """Return every client with signup_date and last_transaction_date (null if they never transacted)."""
    return star.clients_with_signup.join(star.last_transactions, "client_key", "left")


def active_customers(star: Star, days: int = 90) -> DataFrame:
    """Count customers with and without a transaction in the `days` up to the reference date."""
    status = first_matching_label(
        {"Active": datediff(star.as_of, "last_transaction_date") <= days}, "Not Active"
    )
    statuses = get_client_recency(star).select(status.alias("activity_status"))
    return frequencies(statuses, ["activity_status"], "customers")


def lifecycle_segments(star: Star, rules: LifecycleRules = DEFAULT_RULES) -> DataFrame:
    """Count customers per segment at the reference date, ordered from New to Dormant."""
    segment = rules.segment("signup_date", "last_transaction_date", star.as_of)
    segments = get_client_recency(star).select(segment.alias("lifecycle_segment"))
    counts = frequencies(segments, ["lifecycle_segment"], "customers")
    return counts.orderBy(array_position(lit(list(SEGMENTS)), col("lifecycle_segment")))


def count_lifecycle_transitions(
    star: Star, rules: LifecycleRules = DEFAULT_RULES
) -> DataFrame:
    """Count customers per segment transition between consecutive month ends.

    Covers the month ends between the first and last transaction. Customers are included from their signup
    date, or throughout if it is null; from_segment is null at a customer's first month end.
    """
    transactions = star.dated(star.transactions)
    first_month = transactions.agg(month_index(F.min("full_date"))).scalar()
    last_month = transactions.agg(
        month_index(date_add(F.max("full_date"), 1)) - 1
    ).scalar()
    periods = _get_inactivity_periods(star).withColumns(
        {
            "first_month": first_month,
            "from_month": greatest("month", month_index("signup_date"), first_month),
            "to_month": least(col("next_month") - 1, last_month),
        }
    )
    snapshot_month = col("snapshot")
    snapshots = (
        periods.filter(col("from_month") <= col("to_month"))
        .withColumn("snapshot", explode(sequence("from_month", "to_month")))
        .withColumn("first_day", month_start(snapshot_month))
        .withColumns(
            {
                "snapshot_date": last_day("first_day"),
                "previous_date": date_sub("first_day", 1),
            }
        )
    )

    is_first_month = (snapshot_month == col("first_month")) | (
        col("signup_date") > col("previous_date")
    )
    prev_txn_date = when(snapshot_month == col("month"), col("day_before")).otherwise(
        col("day")
    )
    from_segment = when(is_first_month, None).otherwise(
        rules.segment("signup_date", prev_txn_date, "previous_date")
    )
    to_segment = rules.segment("signup_date", "day", "snapshot_date")
    transition_cols = [
        "snapshot_date",
        from_segment.alias("from_segment"),
        to_segment.alias("to_segment"),
    ]
    return frequencies(snapshots, transition_cols, "customers")


def _get_inactivity_periods(star: Star) -> DataFrame:
    """Return the ranges of month ends over which a client's last transaction date is unchanged.

    A period starts in `month`, whose last transaction is on `day`, and ends before `next_month`. Each client
    also has an initial period with no transaction. Each window partition has at most one row per month.
    """
    active_months = (
        star.dated(star.transactions)
        .groupBy("client_key", month_index("full_date").alias("month"))
        .agg(F.max("full_date").alias("day"))
    )
    w = Window.partitionBy("client_key").orderBy(asc_nulls_first("month"))
    return (
        union_by_name([active_months, star.clients.select("client_key")])
        .withColumns(
            {"day_before": lag("day").over(w), "next_month": lead("month").over(w)}
        )
        .join(
            star.clients_with_signup.select("client_key", "signup_date"), "client_key"
        )
    )
