"""Per-account transaction anomaly scoring for fraud review.

Three baselines are estimated per account: amount, channel usage and daily frequency. Each yields a surprisal
in nats, and the anomaly score is their sum. Baselines are leave-one-out, so a transaction cannot mask its own
anomaly, and accounts with little history are smoothed towards the bank-wide baseline.
The Unknown dimension member pools many accounts, so its transactions are treated as one account per client.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import or_empty
from ledgerloom.operators.frames import frequencies
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.star import Star

# Weight of the bank-wide prior, as an equivalent number of the account's own transactions.
PRIOR_TRANSACTIONS = 5
# Smooth each account's daily rate with one extra transaction over this many extra days.
PRIOR_DAYS = 30
# Standard deviation floor. Prevents infinite scores for transaction types with zero variance in amount.
MIN_SPREAD = 0.1

_ACCOUNT_KEYS = ("product_key", "pooled_client")


def transaction_anomaly_scores(star: Star) -> DataFrame:
    """Return each dated transaction with its three component scores, their sum and the top component's name.

    The fact table is scanned three times: for usage statistics, for daily counts and for scoring.
    """
    pooled_client = when(
        col("product_key") == star.unknown_key, col("client_key")
    ).otherwise(0)
    facts = star.dated(star.transactions).withColumns(
        {
            "pooled_client": pooled_client,
            "kind": or_empty("transaction_type"),
            "way": or_empty("channel"),
            "size": log1p(F.abs("amount")),
        }
    )
    usage_keys = [*_ACCOUNT_KEYS, "kind", "way"]
    daily_keys = [*_ACCOUNT_KEYS, "full_date"]
    usage = facts.groupBy(usage_keys).agg(
        count("*").alias("rows"),
        count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        F.sum(col("size") ** 2).alias("size_squares"),
    )
    usage = materialize(usage, "uses")
    daily_counts = materialize(frequencies(facts, daily_keys, "rows"), "days")

    with_stats = skew_safe_join(
        facts,
        _compute_usage_stats(star, usage),
        usage_keys,
        keys_like=usage,
        weight="rows",
    )
    enriched = skew_safe_join(
        with_stats,
        _detect_bursts(daily_counts),
        daily_keys,
        "left",
        keys_like=daily_counts,
        weight="rows",
    )
    scores = {
        "amount": _amount_anomaly_score(),
        "channel": _channel_anomaly_score(),
        "rhythm": coalesce("burst_surprise", lit(0.0)),
    }
    score_cols = {reason: f"{reason}_surprise" for reason in scores}
    return enriched.select(
        "transaction_key",
        "account_number",
        col("full_date").alias("transaction_date"),
        "channel",
        "amount",
        *(score.alias(score_cols[reason]) for reason, score in scores.items()),
    ).withColumns(
        {
            "anomaly_score": sum(map(col, score_cols.values())),
            "main_reason": first_matching_label(
                {
                    reason: col(name) == greatest(*score_cols.values())
                    for reason, name in score_cols.items()
                }
            ),
        }
    )


def _compute_usage_stats(star: Star, usage: DataFrame) -> DataFrame:
    """Compute account-level and bank-wide statistics for each account, transaction type and channel."""
    log_amount_sum = col("size_sum")
    mean = col("kind_mean")
    stddev = col("kind_spread")
    bank_mean = try_divide(F.sum(log_amount_sum), F.sum("sizes"))
    bank_variance = try_divide(F.sum("size_squares"), F.sum("sizes")) - bank_mean**2
    type_stats = usage.groupBy("kind").agg(
        bank_mean.alias("kind_mean"),
        sqrt(greatest(bank_variance, lit(MIN_SPREAD**2))).alias("kind_spread"),
    )
    channel_shares = usage.groupBy("way").agg(
        (F.sum("rows") / usage.agg(F.sum("rows")).scalar()).alias("bank_share")
    )
    enriched = skew_safe_join(usage, materialize(type_stats, "kinds"), ["kind"])
    enriched = skew_safe_join(
        enriched,
        materialize(channel_shares, "channel-shares"),
        ["way"],
        keys_like=usage,
    )

    account_window = Window.partitionBy(*_ACCOUNT_KEYS)
    sum_of_squares = (
        col("size_squares") - 2 * mean * log_amount_sum + col("sizes") * mean**2
    ) / stddev**2
    usage_stats = enriched.select(
        *_ACCOUNT_KEYS,
        *("kind", "way", "kind_mean", "kind_spread", "bank_share"),
        F.sum("rows").over(Window.partitionBy(*_ACCOUNT_KEYS, "way")).alias("way_rows"),
        F.sum("rows").over(account_window).alias("account_rows"),
        F.sum("sizes").over(account_window).alias("amounts"),
        F.sum((log_amount_sum - col("sizes") * mean) / stddev)
        .over(account_window)
        .alias("residual_sum"),
        F.sum(sum_of_squares).over(account_window).alias("residual_squares"),
    )
    account_numbers = star.accounts.select("product_key", "account_number")
    return skew_safe_join(
        usage_stats, account_numbers, ["product_key"], "left", keys_like=usage
    )


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score of the log amount given type and account, or 0 if below the mean or null."""
    residual = (col("size") - col("kind_mean")) / col("kind_spread")
    smoothed_count = col("amounts") - 1 + PRIOR_TRANSACTIONS
    mean = (col("residual_sum") - residual) / smoothed_count
    variance = (
        col("residual_squares") - residual**2 + PRIOR_TRANSACTIONS
    ) / smoothed_count - mean**2
    return when(residual > mean, (residual - mean) ** 2 / (2 * variance)).otherwise(0.0)


def _channel_anomaly_score() -> Column:
    smoothed_count = col("way_rows") - 1 + PRIOR_TRANSACTIONS * col("bank_share")
    return log((col("account_rows") - 1 + PRIOR_TRANSACTIONS) / smoothed_count)


def _detect_bursts(daily_counts: DataFrame) -> DataFrame:
    """Find days when an account exceeded its rate on other days, scored as half the Poisson deviance."""
    account_window = Window.partitionBy(*_ACCOUNT_KEYS)
    other_days = datediff(
        F.max("full_date").over(account_window), F.min("full_date").over(account_window)
    )
    rate = (F.sum("rows").over(account_window) - col("rows") + 1) / (
        other_days + PRIOR_DAYS
    )
    observed = col("rows") - 1
    expected = col("rate")
    score = observed * log(observed / expected) - (observed - expected)
    bursts = daily_counts.withColumn("rate", rate).filter(observed > expected)
    return bursts.select(*_ACCOUNT_KEYS, "full_date", score.alias("burst_surprise"))
