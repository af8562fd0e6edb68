"""Spike detection for transactions that are large relative to their account's mean.

Thresholds are evaluated as `value * count >= factor * total` to avoid rounding error in the mean.
Baselines are aggregated and joined back, because a window over an account's transactions would send
all rows of a high-volume account to a single task.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    least,
    lit,
    nullif,
    sequence,
    unix_date,
    when,
)

from ledgerloom import model
from ledgerloom.functions.money import percentage, ratio
from ledgerloom.operators.clipping import trim_outliers_iteratively
from ledgerloom.operators.frames import frequencies, shuffle_and_sort, union_by_name
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.warehouse.star import Star

SPIKE_FACTOR = 3


def is_spike(value: Column, factor: int = SPIKE_FACTOR) -> Column:
    """Return whether `value` is at least `factor` times the row's baseline mean."""
    return value * col("baseline_rows") >= col("baseline_total") * factor


def baseline_mean() -> Column:
    """Return the row's baseline mean, rounded to cents."""
    return ratio(col("baseline_total"), col("baseline_rows"))


def times_mean(value: Column) -> Column:
    """Return the ratio of `value` to the unrounded baseline mean, or null if the mean is 0."""
    return ratio(value * col("baseline_rows"), col("baseline_total"), model.MONEY_TOTAL)


def compute_account_baselines(
    transactions: DataFrame, known_accounts: DataFrame
) -> DataFrame:
    """Compute the count, sum and maximum of absolute amounts for each known account with non-null amounts."""
    totals = _aggregate_baselines(_add_transaction_value(transactions), ["product_key"])
    return totals.join(
        known_accounts.select("product_key", "account_number"), "product_key"
    )


def transaction_spikes(star: Star, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Return transactions of at least `factor` times their account's mean, highest multiple first.

    The mean includes the transaction itself and later ones. If all of an account's amounts are zero,
    every transaction on it is flagged.
    """
    transactions = star.dated(star.transactions)
    candidates = compute_account_baselines(transactions, star.known_accounts).filter(
        is_spike(col("largest"), factor)
    )
    value = col("transaction_value")
    spikes = (
        skew_safe_join(
            _add_transaction_value(transactions), candidates, ["product_key"]
        )
        .filter(is_spike(value, factor))
        .select(
            "transaction_key",
            "account_number",
            col("full_date").alias("transaction_date"),
            value,
            baseline_mean().alias("account_mean"),
            times_mean(value).cast(model.MONEY).alias("times_mean"),
        )
    )
    return shuffle_and_sort(spikes, desc("times_mean"), "transaction_key")


def backtest_spike_rule(
    star: Star, reviews: DataFrame, max_factor: int = 20
) -> DataFrame:
    """Evaluate `transaction_spikes` against confirmed fraud for each integer factor from 1 to `max_factor`.

    Each transaction is scored once with the highest factor that flags it. Only aggregates are exploded per factor.
    """
    transactions = star.dated(star.transactions)
    scaled = col("transaction_value") * col("baseline_rows")
    score = least(
        call_function("div", scaled, nullif(col("baseline_total"), lit(0))),
        lit(max_factor),
    )
    is_fraud = col("confirmed_fraud")
    is_account_max = col("reach") == col("highest")
    counts_by_score = (
        skew_safe_join(
            _add_transaction_value(transactions),
            compute_account_baselines(transactions, star.known_accounts),
            ["product_key"],
        )
        .join(
            reviews.filter(is_fraud.isNotNull()).select("transaction_key", is_fraud),
            "transaction_key",
            "left",
        )
        .groupBy("product_key", score.alias("reach"))
        .agg(
            count("*").alias("rows"),
            count_if(is_fraud).alias("frauds"),
            count_if(~is_fraud).alias("genuine"),
        )
        .withColumn("highest", F.max("reach").over(Window.partitionBy("product_key")))
        .groupBy("reach")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "frauds", "genuine")),
            count_if(is_account_max).alias("accounts"),
        )
    )

    def sum_counts(name: str, flagged: bool = True) -> Column:
        return coalesce(
            F.sum(when((col("reach") >= col("factor")) == flagged, col(name))), lit(0)
        )

    true_pos = sum_counts("frauds")
    false_pos = sum_counts("genuine")
    false_neg = sum_counts("frauds", flagged=False)
    # Add a placeholder row so every factor appears in the output even if there are no transactions.
    padded_counts = union_by_name([counts_by_score, star.spark.range(1).toDF("reach")])
    return (
        padded_counts.withColumn("factor", explode(sequence(lit(1), lit(max_factor))))
        .groupBy("factor")
        .agg(
            sum_counts("rows").alias("flagged"),
            sum_counts("accounts").alias("flagged_accounts"),
            true_pos.alias("frauds_caught"),
            false_pos.alias("false_alarms"),
            (sum_counts("rows") - true_pos - false_pos).alias("unverified"),
            false_neg.alias("frauds_missed"),
            percentage(true_pos, true_pos + false_pos).alias("precision_pct"),
            percentage(true_pos, true_pos + false_neg).alias("recall_pct"),
        )
        .orderBy("factor")
    )


def detect_trailing_spikes(
    star: Star, factor: int = SPIKE_FACTOR, days: int = 90, min_history: int = 3
) -> DataFrame:
    """Return transactions of at least `factor` times their account's mean over the preceding `days` days.

    The mean must be positive. The window runs over daily totals, limiting each partition to one row per day.
    Only days whose maximum value is a spike are joined back to their transactions.
    """
    transaction_values = _add_transaction_value(star.dated(star.transactions))
    keys = ["product_key", "full_date"]
    trailing_window = (
        Window.partitionBy("product_key")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-days, -1)
    )
    candidate_days = (
        _aggregate_baselines(transaction_values, keys)
        .withColumns(
            {
                name: F.sum(name).over(trailing_window)
                for name in ("baseline_rows", "baseline_total")
            }
        )
        .filter((col("baseline_rows") >= min_history) & (col("baseline_total") > 0))
        .filter(is_spike(col("largest"), factor))
        .join(
            star.known_accounts.select("product_key", "account_number"), "product_key"
        )
    )
    return (
        skew_safe_join(transaction_values, candidate_days, keys)
        .filter(is_spike(col("transaction_value"), factor))
        .select(
            "transaction_key",
            "client_key",
            "account_number",
            col("full_date").alias("transaction_date"),
            "transaction_value",
            col("baseline_rows").alias("history_rows"),
            baseline_mean().alias("history_mean"),
        )
    )


def trailing_spikes_with_reports(star: Star, report_days: int = 7) -> DataFrame:
    """Return trailing spikes with the number of fraud reports the customer filed 0 to `report_days` days later."""
    reports = star.dated(
        star.interactions.filter(col("interaction_type") == model.FRAUD_REPORT)
    )
    lookback_dates = sequence(date_sub("full_date", report_days), "full_date")
    keys = ["client_key", "transaction_date"]
    report_counts = frequencies(
        reports.withColumn("transaction_date", explode(lookback_dates)),
        keys,
        "fraud_reports",
    )
    transactions = star.dated(star.transactions).withColumnRenamed(
        "full_date", "transaction_date"
    )
    spikes = detect_trailing_spikes(star)
    joined = skew_safe_join(spikes, report_counts, keys, "left", keys_like=transactions)
    return joined.select(
        *spikes.columns, coalesce("fraud_reports", lit(0)).alias("fraud_reports")
    )


def compute_clipped_account_baselines(
    star: Star, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Compute each account's mean after iteratively removing spikes, so large outliers do not mask smaller ones."""
    cents = (col("transaction_value") * 100).cast(model.LONG).alias("cents")
    transactions = star.transactions.filter(
        ~col("product_key").eqNullSafe(star.unknown_key)
    )
    clipped = trim_outliers_iteratively(
        _add_transaction_value(transactions).select("product_key", cents),
        "product_key",
        "cents",
        factor,
    )
    return clipped.join(star.known_accounts, "product_key").select(
        "account_number",
        col("kept_rows").alias("kept_transactions"),
        col("removed_rows").alias("removed_transactions"),
        col("steps").alias("rounds"),
        ratio(col("kept_total"), col("kept_rows") * 100).alias("baseline_mean"),
        (col("largest_kept") * Decimal("0.01")).cast(model.MONEY).alias("largest_kept"),
    )


def _add_transaction_value(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col("amount").isNotNull()).withColumn(
        "transaction_value", F.abs("amount")
    )


def _aggregate_baselines(transaction_values: DataFrame, keys: list[str]) -> DataFrame:
    return transaction_values.groupBy(keys).agg(
        count("*").alias("baseline_rows"),
        F.sum("transaction_value").alias("baseline_total"),
        F.max("transaction_value").alias("largest"),
    )
