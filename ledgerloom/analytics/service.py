"""Customer service metrics: interaction volume and resolution rates by channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    rank,
    sqrt,
    try_divide,
)
from pyspark.sql.types import DecimalType

from ledgerloom.analytics.transactions import channel_usage
from ledgerloom.functions.money import PERCENT, percentage, ratio
from ledgerloom.model import MONEY_TOTAL
from ledgerloom.operators.frames import frequencies, union_by_name
from ledgerloom.warehouse.star import Star


def is_resolved() -> Column:
    """Return whether an interaction was resolved, treating a null flag as unresolved."""
    return col("resolved_flag").eqNullSafe("Y")


def mean_interactions(star: Star) -> DataFrame:
    """Compute mean interactions per customer by type, counting only customers with at least one of that type."""
    mean = ratio(count("*"), count_distinct("client_key"), DecimalType(10, 2))
    means = star.interactions.groupBy("interaction_type").agg(
        mean.alias("mean_interactions")
    )
    return means.orderBy("interaction_type")


def interaction_channels(star: Star) -> DataFrame:
    """Count interactions by type and channel, sorted by descending count within each type."""
    counts = frequencies(
        star.interactions, ["interaction_type", "channel"], "interactions"
    )
    return counts.orderBy("interaction_type", desc("interactions"), "channel")


def resolution_rates(star: Star, z: float = 1.96) -> DataFrame:
    """Compute each channel's resolution rate and Wilson score interval (Wilson, 1927), lowest rate first.

    Channels whose intervals overlap may differ by chance alone. The default `z` gives 95% confidence.
    """
    n = col("interactions")
    resolved = col("resolved")
    centre = resolved + z**2 / 2
    margin = z * sqrt(resolved / n * (n - resolved) + z**2 / 4)

    def to_percent(bound: Column) -> Column:
        return (100 * bound / (n + z**2)).cast(PERCENT)

    return (
        star.interactions.groupBy("channel")
        .agg(
            count("*").alias("interactions"), count_if(is_resolved()).alias("resolved")
        )
        .withColumns(
            {
                "resolved_pct": percentage(resolved, n),
                "low_pct": to_percent(centre - margin),
                "high_pct": to_percent(centre + margin),
            }
        )
        .orderBy("resolved_pct", "channel")
    )


def compute_resolution_by_case_mix(star: Star) -> DataFrame:
    """Compare each channel's observed and expected resolution counts, adjusting for case mix.

    The expected count uses the bank-wide resolution rate of each interaction type. `performance` is the
    observed-to-expected ratio: 1 for a channel that only receives harder cases, below 1 if it underperforms.
    """
    type_window = Window.partitionBy("interaction_type")
    baseline_rate = F.sum("resolved").over(type_window) / F.sum("interactions").over(
        type_window
    )
    return (
        star.interactions.groupBy("interaction_type", "channel")
        .agg(
            count("*").alias("interactions"), count_if(is_resolved()).alias("resolved")
        )
        .withColumn("expected", col("interactions") * baseline_rate)
        .groupBy("channel")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("interactions", "resolved", "expected")
            )
        )
        .withColumn("performance", try_divide("resolved", "expected"))
    )


def get_top_channels(star: Star) -> DataFrame:
    """Return the top channels by transaction count, net and gross value, and interactions per type, including ties."""
    metric_cols = [
        col("transactions").alias("transaction_count"),
        "net_value",
        "gross_value",
    ]
    scores = union_by_name(
        [
            channel_usage(star).unpivot("channel", metric_cols, "subject", "score"),
            frequencies(
                star.interactions, ["interaction_type", "channel"], "score"
            ).withColumn("subject", lit("interaction_count")),
        ]
    )
    rank_window = Window.partitionBy("subject", "interaction_type").orderBy(
        desc("score")
    )
    return (
        scores.dropna(subset="score")
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") == 1)
        .select(
            "subject", "interaction_type", "channel", col("score").cast(MONEY_TOTAL)
        )
    )
