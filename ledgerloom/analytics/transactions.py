"""Transaction volume and value by month, channel and customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    month,
    row_number,
    trunc,
    try_divide,
)

from ledgerloom.functions.dates import month_labels
from ledgerloom.functions.money import gross_value, net_value, transaction_count
from ledgerloom.warehouse.star import Star


def monthly_transaction_value(star: Star) -> DataFrame:
    """Compute transaction count and net value, grouped and sorted by month and transaction type."""
    return (
        star.dated(star.transactions)
        .groupBy(trunc("full_date", "month").alias("month"), "transaction_type")
        .agg(transaction_count(), net_value())
        .orderBy("month", "transaction_type")
        .select(*month_labels("month"), "transaction_type", "transactions", "net_value")
    )


def seasonal_index(star: Star) -> DataFrame:
    """Compute the ratio of each calendar month's mean gross value to the overall monthly mean, per transaction type.

    Months without transactions are excluded. An index of 1 is an average month.
    """
    monthly_totals = (
        star.dated(star.transactions)
        .groupBy("transaction_type", trunc("full_date", "month").alias("month"))
        .agg(gross_value())
    )
    seasonal_totals = monthly_totals.groupBy(
        "transaction_type", month("month").alias("month_number")
    ).agg(
        count("*").alias("years_seen"),
        coalesce(F.sum("gross_value"), lit(0)).alias("gross"),
    )
    type_window = Window.partitionBy("transaction_type")
    seasonal_mean = col("gross").cast("double") / col("years_seen")
    overall_mean = F.sum("gross").over(type_window).cast("double") / F.sum(
        "years_seen"
    ).over(type_window)
    return seasonal_totals.withColumn(
        "seasonal_index", try_divide(seasonal_mean, overall_mean)
    ).drop("gross")


def channel_usage(star: Star) -> DataFrame:
    """Compute transaction count, net value and gross value per channel, sorted by descending count."""
    usage = star.transactions.groupBy("channel").agg(
        transaction_count(), net_value(), gross_value()
    )
    return usage.orderBy(desc("transactions"), "channel")


def top_customers(star: Star, n: int = 20, months: int = 12) -> DataFrame:
    """Return the top `n` customers by net value over the `months` months up to the reference date.

    The start date of the lookback window is exclusive. Ties are broken by ascending client number.
    """
    recent_transactions = star.dated(
        star.transactions_after(add_months(star.as_of, -months))
    )
    rank_order = [desc_nulls_last("net_value"), asc("client_number")]
    return (
        recent_transactions.groupBy("client_key")
        .agg(transaction_count(), net_value(), gross_value())
        .join(star.clients, "client_key")
        .orderBy(rank_order)
        .limit(n)
        .select(
            row_number().over(Window.orderBy(rank_order)).alias("value_rank"),
            "client_number",
            "first_name",
            "last_name",
            "transactions",
            "net_value",
            "gross_value",
        )
    )
