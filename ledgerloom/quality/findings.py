"""Row-level data quality checks that flag suspect extract rows for review instead of dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from ledgerloom import model
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.events import event_kind, is_event
from ledgerloom.functions.labels import all_matching_labels, any_of
from ledgerloom.functions.text import is_blank, tidy
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.profiling.counts import invalid_numbers
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.sources.tables import Table, replace_split

REVIEW_SCHEMA = model.with_columns(model.EXTRACT.schema, findings=model.TEXT)


def with_findings(extract: DataFrame) -> DataFrame:
    """Add a `findings` column with the comma-separated names of each row's failed checks, empty if none."""
    keyed_df = extract.withColumn("_account", tidy("account_number"))
    joined_df = skew_safe_join(
        keyed_df, _find_suspect_accounts(keyed_df), ["_account"], "left"
    ).withColumns({"_kind": event_kind(), "_day": parse_date("event_date")})
    kind = col("_kind")
    event_date = col("_day")
    enrollment_count = col("_enrollments")
    checks = {
        "no_client": is_blank("client_number"),
        "unknown_event": ~kind.isin(*model.EVENT_TYPES),
        "bad_event_date": event_date.isNull(),
        "before_signup": event_date < parse_date("signup_date"),
        "bad_money": any_of(invalid_numbers().values()),
        "repeated_account": (kind == model.ENROLLMENT) & (enrollment_count > 1),
        "orphan_account": (kind == model.TRANSACTION)
        & (col("_account").isNull() | (enrollment_count == 0)),
    }
    return joined_df.select(
        *extract.columns, all_matching_labels(checks).alias("findings")
    )


def split_for_review(
    extract: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row to the `review` or `passed` table in a single pass, and return both tables."""
    spark = extract.sparkSession
    review = Table(spark, f"{output_dir}/review", REVIEW_SCHEMA)
    passed = Table(spark, f"{output_dir}/passed", model.EXTRACT.schema)
    status = when(col("findings") == "", "passed").otherwise("review")
    with scratch_scope():
        classified_df = with_findings(extract).withColumn("verdict", status)
        replace_split(classified_df, "verdict", {"review": review, "passed": passed})
    return review.read(), passed.read()


def _find_suspect_accounts(keyed_df: DataFrame) -> DataFrame:
    """Return the accounts that are not enrolled exactly once, with their enrollment counts.

    The result is materialized so Spark knows its size and can broadcast it when small, avoiding a wide-row shuffle.
    """
    enrollment_count = count_if(is_event(model.ENROLLMENT)).alias("_enrollments")
    accounts = (
        keyed_df.dropna(subset="_account").groupBy("_account").agg(enrollment_count)
    )
    return materialize(accounts.filter(col("_enrollments") != 1), "suspect-accounts")
