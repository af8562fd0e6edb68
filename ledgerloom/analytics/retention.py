"""Customer retention and rolling activity metrics.

Facts are deduplicated to one row per client and day or month before any window or join on the client key, so
a high-volume client sends at most one row per period to a single task, which limits skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from ledgerloom.functions.dates import month_index
from ledgerloom.functions.money import percentage
from ledgerloom.operators.frames import frequencies, union_by_name
from ledgerloom.warehouse.star import Star


def monthly_retention(star: Star) -> DataFrame:
    """Compute the share of each month's active customers who also transact in the next month (0 for the last month)."""
    next_active_month = lead("activity_month").over(
        Window.partitionBy("client_key").orderBy("activity_month")
    )
    return (
        _get_active_months(star)
        .withColumn("retained", next_active_month == add_months("activity_month", 1))
        .groupBy("activity_month")
        .agg(
            count("*").alias("active_customers"),
            count_if("retained").alias("retained_customers"),
        )
        .withColumn(
            "retention_pct",
            percentage(col("retained_customers"), col("active_customers")),
        )
        .orderBy("activity_month")
    )


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute the share of each monthly signup cohort that transacts in the signup month and in each later month."""
    cohort_members = star.clients_with_signup.select(
        "client_key", trunc("signup_date", "month").alias("cohort_month")
    )
    activity = (
        _get_active_months(star)
        .join(cohort_members, "client_key")
        .withColumn(
            "months_since", month_index("activity_month") - month_index("cohort_month")
        )
        .filter(col("months_since") >= 0)
    )
    return (
        frequencies(activity, ["cohort_month", "months_since"], "active_customers")
        .join(
            frequencies(cohort_members, ["cohort_month"], "cohort_size"), "cohort_month"
        )
        .select("cohort_month", "months_since", "cohort_size", "active_customers")
        .withColumn(
            "active_pct", percentage(col("active_customers"), col("cohort_size"))
        )
    )


def count_rolling_active_customers(star: Star, lookback_days: int = 90) -> DataFrame:
    """For each date, count customers who transacted that day, and those who did that day or in the `lookback_days`.

    Each transaction date starts an active interval that lasts until the lookback expires or the customer's next
    interval begins. A customer's intervals never overlap, so the distinct count is a plain sum. Identical intervals
    are aggregated before being exploded into dates, leaving at most `lookback_days` + 1 rows per start date to explode.
    """
    transactions = star.dated(star.transactions)
    next_active_date = lead("full_date").over(
        Window.partitionBy("client_key").orderBy("full_date")
    )
    active_intervals = (
        transactions.select("client_key", "full_date")
        .distinct()
        .withColumn(
            "until",
            least(date_add("full_date", lookback_days), date_sub(next_active_date, 1)),
        )
    )
    full_date_range = transactions.agg(
        F.min("full_date").alias("full_date"),
        F.max("full_date").alias("until"),
        lit(0).alias("customers"),
    )
    daily_customers = when(
        col("as_of_date") == col("full_date"), col("customers")
    ).otherwise(0)
    return (
        union_by_name(
            [
                frequencies(active_intervals, ["full_date", "until"], "customers"),
                full_date_range,
            ]
        )
        .withColumn("as_of_date", explode(sequence("full_date", "until")))
        .filter(col("as_of_date") <= star.as_of)
        .groupBy("as_of_date")
        .agg(
            F.sum(daily_customers).alias("daily_customers"),
            F.sum("customers").alias("active_customers"),
        )
    )


def _get_active_months(star: Star) -> DataFrame:
    month = trunc("full_date", "month").alias("activity_month")
    return star.dated(star.transactions).select("client_key", month).distinct()
