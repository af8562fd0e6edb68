"""Profiling jobs that run on the extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import model
from ledgerloom.functions.events import is_event
from ledgerloom.operators.frames import count_where
from ledgerloom.profiling import consistency, counts, estimates, report, values
from ledgerloom.runtime.scratch import scratch_path
from ledgerloom.sources.datasets import read_extract


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile report to the checkpoint directory and return its scorecard."""
    return report.write_profile(
        read_extract(spark, data_dir), scratch_path(spark, "profile")
    )["scorecard"]


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the extract."""
    return counts.row_count(read_extract(spark, data_dir))


def profile_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of raw client numbers."""
    return counts.distinct_clients(read_extract(spark, data_dir))


def profile_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing client number."""
    return count_where(read_extract(spark, data_dir), counts.missing(["client_number"]))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each client attribute."""
    return count_where(
        read_extract(spark, data_dir), counts.missing(model.CLIENT_ATTRIBUTES)
    )


def profile_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank birth, signup and event dates that cannot be parsed."""
    return count_where(read_extract(spark, data_dir), counts.invalid_dates())


def profile_invalid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank amounts, limits, loans and balances that cannot be parsed."""
    return count_where(read_extract(spark, data_dir), counts.invalid_numbers())


def profile_events_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events dated before the client's signup date."""
    return count_where(read_extract(spark, data_dir), counts.events_before_signup())


def profile_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw event type, most frequent first."""
    return values.value_counts(read_extract(spark, data_dir), "event_type")


def profile_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw gender, most frequent first."""
    return values.value_counts(read_extract(spark, data_dir), "gender")


def profile_province_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw province, sorted by name so that spelling variants appear together."""
    return values.value_counts(read_extract(spark, data_dir), "province").orderBy(
        "province"
    )


def profile_transaction_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by raw channel, most frequent first."""
    return values.value_counts(
        read_extract(spark, data_dir).filter(is_event(model.TRANSACTION)), "channel"
    )


def profile_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequencies of raw event types, genders, provinces and transaction channels in one table."""
    return values.value_frequencies(read_extract(spark, data_dir))


def profile_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key counts and date range for each raw event type."""
    return values.event_summary(read_extract(spark, data_dir))


def profile_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest birth, signup and event dates."""
    return values.date_ranges(read_extract(spark, data_dir))


def profile_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollment rows by raw product type and account status."""
    return values.enrollment_mix(read_extract(spark, data_dir))


def profile_amount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amount signs and ranges by transaction type to identify the sign convention."""
    return values.amount_signs(read_extract(spark, data_dir))


def profile_crm_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CRM rows by raw channel, interaction type and resolved flag."""
    return values.interaction_mix(read_extract(spark, data_dir))


def profile_missing_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's completeness and maximum value length by event type."""
    return values.missing_by_event(read_extract(spark, data_dir))


def profile_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the format patterns of keys, phone numbers, dates and amounts."""
    return values.value_formats(read_extract(spark, data_dir))


def profile_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account numbers that are enrolled more than once."""
    return consistency.duplicate_accounts(read_extract(spark, data_dir))


def profile_orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with transactions but no enrollment."""
    return consistency.orphan_accounts(read_extract(spark, data_dir))


def profile_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with transactions on an account enrolled under a different client."""
    return consistency.owner_mismatches(read_extract(spark, data_dir))


def profile_product_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions whose product type differs from their account's enrollment."""
    return consistency.product_mismatches(read_extract(spark, data_dir))


def profile_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with conflicting attribute values across rows."""
    return consistency.attribute_conflicts(read_extract(spark, data_dir))


def profile_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows duplicated across all columns."""
    return consistency.exact_duplicates(read_extract(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return estimates.column_cardinality(read_extract(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client and account numbers that make up at least 1% of their column's non-blank values."""
    return estimates.find_heavy_hitters(read_extract(spark, data_dir))
