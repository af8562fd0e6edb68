"""Job entry points that run analytical queries against the star schema in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import model
from ledgerloom.analytics import (
    cases,
    customer_value,
    customers,
    estimates,
    lifecycle,
    marts,
    products,
    report,
    retention,
    service,
    snapshots,
    spikes,
    transactions,
)
from ledgerloom.runtime.scratch import scratch_path
from ledgerloom.sources.datasets import read_extract, read_table
from ledgerloom.sources.tables import replace_table
from ledgerloom.warehouse.staging import route
from ledgerloom.warehouse.star import Star


def run_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables for all twenty questions to the checkpoint directory and return the headline metrics."""
    tables = report.write_business_report(
        Star.open(spark, data_dir), scratch_path(spark, "report")
    )
    return report.get_headline_metrics(tables)


def customers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share of total per province."""
    return customers.customers_by_province(Star.open(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in six age bands as of the latest transaction date."""
    return customers.age_distribution(Star.open(spark, data_dir))


def monthly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups per month over the two years up to the latest signup."""
    return customers.monthly_signups(Star.open(spark, data_dir))


def signup_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend over the last two years of signups as up, flat or down."""
    return customers.compute_signup_trend(Star.open(spark, data_dir))


def customer_quality_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete customer records, in total and by problem type."""
    return customers.quality_problems(Star.open(spark, data_dir))


def customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who have transacted on each product type."""
    return products.customers_per_product(Star.open(spark, data_dir))


def multi_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who have transacted on more than one product type."""
    return products.multi_product_customers(Star.open(spark, data_dir))


def holdings_by_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holders and cross-holders of each product type from the extract's enrollment records."""
    return products.count_holdings_by_enrollment(
        route(read_extract(spark, data_dir), model.STG_PRODUCT)
    )


def balances_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean account balance by product type."""
    return products.balances_by_product(Star.open(spark, data_dir))


def cross_sell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with Savings but no Credit Card."""
    return products.cross_sell_count(Star.open(spark, data_dir))


def cross_sell_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact details for customers with Savings but no Credit Card."""
    return products.cross_sell_list(Star.open(spark, data_dir))


def credit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of credit cards at or above 90% of their limit."""
    return products.credit_utilisation(Star.open(spark, data_dir))


def monthly_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count and net value by month and type."""
    return transactions.monthly_transaction_value(Star.open(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month of the year with the monthly average, by transaction type."""
    return transactions.seasonal_index(Star.open(spark, data_dir))


def channel_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, net value and gross value per channel."""
    return transactions.channel_usage(Star.open(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by net value over the last twelve months of data."""
    return transactions.top_customers(Star.open(spark, data_dir))


def mean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CRM interactions per customer, by interaction type."""
    return service.mean_interactions(Star.open(spark, data_dir))


def interaction_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel usage for each interaction type."""
    return service.interaction_channels(Star.open(spark, data_dir))


def resolution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resolution rate of each CRM channel, with its 95% confidence interval."""
    return service.resolution_rates(Star.open(spark, data_dir))


def resolution_by_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resolution performance of each CRM channel, adjusted for case mix."""
    return service.compute_resolution_by_case_mix(Star.open(spark, data_dir))


def leading_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top channel by transaction count, net and gross value, and for each interaction type."""
    return service.get_top_channels(Star.open(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with and without a transaction in the last 90 days of data."""
    return lifecycle.active_customers(Star.open(spark, data_dir))


def lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per lifecycle segment: New, Active, At risk and Dormant."""
    return lifecycle.lifecycle_segments(Star.open(spark, data_dir))


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lifecycle segment transitions between consecutive month ends."""
    return lifecycle.count_lifecycle_transitions(Star.open(spark, data_dir))


def value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four equal-sized tiers by gross transaction value."""
    return customer_value.value_tiers(Star.open(spark, data_dir))


def crm_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer gross transaction value by CRM interaction count bucket."""
    return customer_value.crm_vs_value(Star.open(spark, data_dir))


def single_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per customer with holdings, transactions, CRM engagement, tier and segment."""
    return customer_value.single_customer_view(Star.open(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's active customers who also transact in the next month."""
    return retention.monthly_retention(Star.open(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that transacts in each later month."""
    return retention.compute_cohort_retention(Star.open(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 90-day active customer count for every day."""
    return retention.count_rolling_active_customers(Star.open(spark, data_dir))


def transaction_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transaction measures by month, province, product and channel, with all subtotals."""
    summary = marts.transaction_summary(Star.open(spark, data_dir))
    return replace_table(summary, scratch_path(spark, "transaction-summary"))


def account_monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monthly snapshot of each account's flows, running net value and inactivity, including inactive months."""
    snapshot = snapshots.build_account_monthly_snapshot(Star.open(spark, data_dir))
    return replace_table(snapshot, scratch_path(spark, "account-snapshot"))


def crm_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize CRM interactions into cases, with contact counts, status and time to resolution."""
    return cases.build_crm_cases(Star.open(spark, data_dir))


def backtest_spike_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spike rule's alert volume, detected and missed fraud, and false positives at each factor."""
    return spikes.backtest_spike_rule(
        Star.open(spark, data_dir), read_table(spark, data_dir, model.FRAUD_REVIEWS)
    )


def transaction_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions of at least three times their account's mean absolute amount."""
    return spikes.transaction_spikes(Star.open(spark, data_dir))


def trailing_spikes_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes against each account's trailing 90-day baseline, with the fraud reports filed shortly after."""
    return spikes.trailing_spikes_with_reports(Star.open(spark, data_dir))


def clipped_account_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's mean amount, iteratively clipping spikes until no more are flagged."""
    return spikes.compute_clipped_account_baselines(Star.open(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the absolute amount for each transaction type."""
    return estimates.estimate_amount_quantiles(Star.open(spark, data_dir))


def approx_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a value tier using approximate quartiles."""
    return estimates.assign_value_tiers(Star.open(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transacting customers per channel for every month, quarter and year."""
    return estimates.estimate_active_customers_by_period(Star.open(spark, data_dir))
