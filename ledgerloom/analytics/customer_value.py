"""Customer transaction value metrics and the single customer view.

Each fact table is aggregated to one row per client before it is joined to the client dimension or the
other fact table, which avoids join fan-out and skew from high-volume clients.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    lit,
)

from ledgerloom.analytics.lifecycle import DEFAULT_RULES, LifecycleRules
from ledgerloom.analytics.service import is_resolved
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.money import gross_value, net_value, ratio, transaction_count
from ledgerloom.model import MONEY_TOTAL
from ledgerloom.operators.frames import frequencies
from ledgerloom.operators.ranking import with_ntile
from ledgerloom.warehouse.star import Star

# The names of the value tiers, lowest first.
TIER_NAMES = (
    "Tier 1 - Low Value",
    "Tier 2 - Medium Value",
    "Tier 3 - High Value",
    "Tier 4 - Very High Value",
)


def client_values(star: Star) -> DataFrame:
    """Return every client with the gross_value of their transactions, or 0 if they have none."""
    return star.clients.join(star.gross_values, "client_key", "left").fillna(
        0, "gross_value"
    )


def value_tiers(star: Star, names: Sequence[str] = TIER_NAMES) -> DataFrame:
    """Return customer count and gross value for equal-sized tiers, one per name, from lowest value to highest."""
    tiered = _add_value_tier(
        client_values(star).select("client_key", "gross_value"), len(names)
    )
    return (
        tiered.groupBy("value_tier")
        .agg(
            count("*").alias("customers"),
            F.sum("gross_value").cast(MONEY_TOTAL).alias("gross_value"),
        )
        .orderBy("value_tier")
        .withColumn("value_tier", element_at(lit(list(names)), col("value_tier")))
    )


def crm_vs_value(star: Star, edges: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Aggregate customer gross value by CRM interaction count bucket. Each edge is an inclusive lower bound."""
    interaction_count = coalesce("interactions", lit(0))
    buckets = {
        (
            f"{low} interactions"
            if high == low + 1
            else f"{low}-{high - 1} interactions"
        ): interaction_count
        < high
        for low, high in pairwise([0, *edges])
    }
    return (
        client_values(star)
        .join(
            frequencies(star.interactions, ["client_key"], "interactions"),
            "client_key",
            "left",
        )
        .groupBy(
            first_matching_label(buckets, f"{edges[-1]}+ interactions").alias(
                "interaction_group"
            )
        )
        .agg(
            count("*").alias("customers"),
            ratio(F.sum("gross_value"), count("*"), MONEY_TOTAL).alias(
                "mean_gross_value"
            ),
            F.sum("gross_value").cast(MONEY_TOTAL).alias("gross_value"),
            F.min(interaction_count).alias("fewest"),
        )
        .orderBy("fewest")
        .drop("fewest")
    )


def single_customer_view(
    star: Star, rules: LifecycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per customer with transactions, holdings, CRM engagement, value tier and lifecycle segment."""
    transaction_stats = (
        star.dated(star.transactions, how="left")
        .groupBy("client_key")
        .agg(
            transaction_count(),
            net_value(),
            gross_value(),
            F.max("full_date").alias("last_transaction_date"),
        )
    )
    holdings = star.account_usage.groupBy("client_key").agg(
        count_distinct("product_type").alias("product_types")
    )
    interaction_stats = (
        star.dated(star.interactions, how="left")
        .groupBy("client_key")
        .agg(
            count("*").alias("interactions"),
            count_if(is_resolved()).alias("resolved_interactions"),
            F.max("full_date").alias("last_interaction_date"),
        )
    )
    customers = star.clients_with_signup.select(
        "client_key", "client_number", "province", "signup_date"
    )
    for summary in (transaction_stats, holdings, interaction_stats):
        customers = customers.join(summary, "client_key", "left")

    tiered = _add_value_tier(customers.fillna(0), len(TIER_NAMES))
    segment = rules.segment("signup_date", "last_transaction_date", star.as_of)
    return tiered.withColumn("lifecycle_segment", segment).drop("client_key")


def _add_value_tier(clients: DataFrame, num_tiers: int) -> DataFrame:
    # client_key breaks ties, which also spreads the many zero-value clients across range partitions.
    return with_ntile(clients, ["gross_value", "client_key"], num_tiers, "value_tier")
