"""Build the full profile report in five passes over the extract."""

import operator
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.profiling import consistency, counts, values
from ledgerloom.profiling.tallies import aggregate_extract
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.reports import write_report

Profiles = Mapping[str, Callable[[DataFrame], DataFrame]]

# Profiles that need the raw extract rows. Finding exact duplicates takes two passes.
ROW_PROFILES = {
    "exact_duplicates": consistency.exact_duplicates,
    "attribute_conflicts": consistency.attribute_conflicts,
}
# Profiles that share a pre-aggregation on low-cardinality columns.
CATEGORY_COLUMNS = (
    *("event_type", "gender", "province", "channel", "product_type", "account_status"),
    *("interaction_type", "resolved_flag", "transaction_type"),
)
CATEGORY_PROFILES = {
    "value_frequencies": values.value_frequencies,
    "date_ranges": values.date_ranges,
    "enrollments": values.enrollment_mix,
    "amount_signs": values.amount_signs,
    "crm_interactions": values.interaction_mix,
}
# Profiles that share a pre-aggregation with a few rows per account.
ACCOUNT_COLUMNS = ("event_type", "client_number", "account_number", "product_type")
ACCOUNT_PROFILES = {
    "owner_mismatches": consistency.owner_mismatches,
    "product_mismatches": consistency.product_mismatches,
    "orphan_accounts": consistency.orphan_accounts,
    "duplicate_accounts": consistency.duplicate_accounts,
    "event_summary": values.event_summary,
}


def write_profile(extract: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the profile report in `output_dir` and return its tables."""
    spark = extract.sparkSession

    def write_aggregate_profiles() -> dict[str, DataFrame]:
        measures = (
            counts.scorecard_measures()
            | values.date_measures()
            | values.amount_measures()
        )
        aggregated_dfs = [
            aggregate_extract(extract, CATEGORY_COLUMNS, measures),
            aggregate_extract(
                extract, ACCOUNT_COLUMNS, values.date_measures(["event_date"])
            ),
        ]
        with scratch_scope():
            by_category_df, by_account_df = run_concurrently(
                spark, partial(materialize, purpose="reduction"), aggregated_dfs
            )
            builders = _bind_profiles(ACCOUNT_PROFILES, by_account_df) | _bind_profiles(
                CATEGORY_PROFILES, by_category_df
            )
            builders["scorecard"] = partial(
                counts.scorecard, by_category_df, by_account_df
            )
            return write_report(spark, output_dir, builders)

    write_row_profiles = partial(
        write_report, spark, output_dir, _bind_profiles(ROW_PROFILES, extract)
    )
    return operator.or_(
        *run_concurrently(
            spark, operator.call, [write_aggregate_profiles, write_row_profiles]
        )
    )


def _bind_profiles(
    profiles: Profiles, df: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    return {name: partial(profile, df) for name, profile in profiles.items()}
