"""Periodic snapshots with one row per account and month, so dashboards do not need to fill gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from ledgerloom.functions.dates import month_index, month_start
from ledgerloom.functions.money import transaction_count
from ledgerloom.model import MONEY_TOTAL
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.star import Star


def build_account_monthly_snapshot(star: Star) -> DataFrame:
    """Build a monthly snapshot of each account's inflow, outflow, running net value and idle months.

    Rows span the account's first transaction to the latest transaction bank-wide. Facts are aggregated to
    active months, then forward-filled into idle months. This limits each window partition to one row per
    month and avoids joining against an account-by-month grid.
    """
    amount, month = col("amount"), col("month")
    active_months = (
        star.dated(star.transactions)
        .groupBy("product_key", month_index("full_date").alias("month"))
        .agg(
            transaction_count(),
            F.sum(greatest(amount, lit(0))).alias("inflow"),
            F.sum(greatest(-amount, lit(0))).alias("outflow"),
            F.max("full_date").alias("last_transaction_date"),
        )
        .join(star.accounts.select("product_key", "account_number"), "product_key")
    )
    active_months = materialize(active_months, "active-months")

    account_window = Window.partitionBy("account_number").orderBy(month)
    fill_end = coalesce(
        lead(month).over(account_window) - 1, active_months.agg(F.max(month)).scalar()
    )
    running_net = (
        F.sum(col("inflow") - col("outflow")).over(account_window).cast(MONEY_TOTAL)
    )
    filled_months = active_months.withColumns(
        {"last_covered": fill_end, "running_net_value": running_net}
    ).withColumn("idle_months", explode(sequence(lit(0), col("last_covered") - month)))

    def zero_if_idle(name: str) -> Column:
        return when(col("idle_months") == 0, col(name)).otherwise(0).alias(name)

    return filled_months.select(
        "account_number",
        month_start(month + col("idle_months")).alias("month_start"),
        *map(zero_if_idle, ("transactions", "inflow", "outflow")),
        "running_net_value",
        "last_transaction_date",
        "idle_months",
    )
