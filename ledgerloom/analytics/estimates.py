"""Approximate aggregations using fixed-size sketches, for when exact results don't justify a sort or wide shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from ledgerloom.analytics.customer_value import client_values
from ledgerloom.functions.money import transaction_count
from ledgerloom.functions.sketches import distinct_sketch
from ledgerloom.model import MONEY, MONEY_TOTAL
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.star import Star

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_amount_quantiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute amount for each transaction type."""
    abs_amount = F.abs("amount")
    probabilities = [percentile / 100 for percentile in percentiles]
    amount_stats = (
        star.transactions.filter(col("amount").isNotNull())
        .groupBy("transaction_type")
        .agg(
            count("*").alias("amounts"),
            F.min(abs_amount).alias("least"),
            F.max(abs_amount).alias("greatest"),
            percentile_approx(
                abs_amount.cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    # Clamp to the observed range: the sketch stores doubles, which can round very large amounts outside it.
    estimate = greatest(
        "least", least("greatest", col("estimate").cast(MONEY_TOTAL))
    ).cast(MONEY)
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return amount_stats.select(
        "*", explode(by_percentile).alias("percentile", "estimate")
    ).select(
        "transaction_type", "percentile", "amounts", estimate.alias("value_estimate")
    )


def assign_value_tiers(star: Star, num_tiers: int = 4) -> DataFrame:
    """Return each customer's gross value and tier, using approximate quantile cutoffs. Equal values share a tier."""
    values = materialize(
        client_values(star).select("client_number", "gross_value"), "client-values"
    )
    value = col("gross_value").cast("double")
    probabilities = [tier / num_tiers for tier in range(1, num_tiers)]
    cutoffs = (
        values.agg(percentile_approx(value, probabilities, QUANTILE_ACCURACY)).first()[
            0
        ]
        or []
    )
    return values.withColumn(
        "value_tier", sum(((value > cutoff).cast("int") for cutoff in cutoffs), lit(1))
    )


def estimate_active_customers_by_period(star: Star) -> DataFrame:
    """Count transactions and estimate distinct customers per channel for every month, quarter and year.

    HLL sketches are built once at monthly grain, then merged for quarters and years.
    """
    monthly_sketches = (
        star.dated(star.transactions)
        .groupBy(trunc("full_date", "month").alias("month"), "channel")
        .agg(transaction_count(), distinct_sketch("client_key").alias("customers"))
    )
    grains = ["month", "quarter", "year"]
    periods = map_from_arrays(
        lit(grains), array(*(trunc("month", grain) for grain in grains))
    )
    return (
        monthly_sketches.select(
            "*", explode(periods).alias("period_kind", "period_start")
        )
        .groupBy("period_kind", "period_start", "channel")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )
