"""The full business report: twenty-two tables that answer twenty business questions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerloom.analytics import (
    customer_value,
    customers,
    lifecycle,
    products,
    retention,
    service,
    spikes,
    transactions,
)
from ledgerloom.operators.frames import unpivot_columns, union_by_name
from ledgerloom.sources.reports import write_report
from ledgerloom.warehouse.star import Star

REPORT_QUERIES = {
    "customers_by_province": customers.customers_by_province,
    "age_distribution": customers.age_distribution,
    "monthly_signups": customers.monthly_signups,
    "customer_quality_problems": customers.quality_problems,
    "customers_per_product": products.customers_per_product,
    "multi_product_customers": products.multi_product_customers,
    "balances_by_product": products.balances_by_product,
    "cross_sell_count": products.cross_sell_count,
    "cross_sell_list": products.cross_sell_list,
    "credit_utilisation": products.credit_utilisation,
    "monthly_transaction_value": transactions.monthly_transaction_value,
    "channel_usage": transactions.channel_usage,
    "active_customers": lifecycle.active_customers,
    "top_customers": transactions.top_customers,
    "mean_interactions": service.mean_interactions,
    "interaction_channels": service.interaction_channels,
    "resolution_rates": service.resolution_rates,
    "value_tiers": customer_value.value_tiers,
    "lifecycle_segments": lifecycle.lifecycle_segments,
    "crm_vs_value": customer_value.crm_vs_value,
    "monthly_retention": retention.monthly_retention,
    "transaction_spikes": spikes.transaction_spikes,
}


def write_business_report(star: Star, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the report in `output_dir` and return its tables."""
    precomputed_star = star.precomputed()
    queries = {
        name: partial(query, precomputed_star) for name, query in REPORT_QUERIES.items()
    }
    return write_report(star.spark, output_dir, queries)


def get_headline_metrics(report: Mapping[str, DataFrame]) -> DataFrame:
    """Return six headline counts, derived from the stored report tables so they stay consistent with the report."""

    def select_customer_count(table: str, column: str, value: str) -> DataFrame:
        return report[table].filter(col(column) == value).select("customers")

    counts = {
        "customers": report["customers_by_province"].select("customers"),
        "problem_customers": select_customer_count(
            "customer_quality_problems", "problem", "any_problem"
        ),
        "active_customers": select_customer_count(
            "active_customers", "activity_status", "Active"
        ),
        "multi_product_customers": report["multi_product_customers"],
        "savings_without_credit_card": report["cross_sell_count"],
        "cards_near_limit": report["credit_utilisation"].select("near_limit"),
    }
    wide_counts = union_by_name(df.toDF(name) for name, df in counts.items())
    totals = wide_counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts)
    )
    return unpivot_columns(totals, "measure", "total")
