"""Duplicate detection and cross-row consistency checks for the extract.

Both sides of every join are deduplicated or pre-aggregated, so an account's repeated values are joined as one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    greatest,
    lower,
    trim,
    upper,
    xxhash64,
)

from ledgerloom import model
from ledgerloom.functions.events import is_event
from ledgerloom.operators.frames import frequencies, shuffle_and_sort
from ledgerloom.operators.increments import BROADCAST_IDENTITIES
from ledgerloom.operators.joins import many_to_many_join
from ledgerloom.profiling.tallies import row_frequencies, row_total
from ledgerloom.runtime.scratch import materialize

# Case normalization applied before counting distinct values. Unlisted client attributes keep their case.
_CASE_FOLDING = {
    "first_name": upper,
    "last_name": upper,
    "email": lower,
    "gender": upper,
    "province": upper,
    "city": upper,
}


def duplicate_accounts(extract: DataFrame) -> DataFrame:
    """Return raw account numbers with more than one enrollment row, most frequent first."""
    counts_df = row_frequencies(
        _filter_events(extract, model.ENROLLMENT), ["account_number"], "enrollment_rows"
    )
    return shuffle_and_sort(
        counts_df.filter(col("enrollment_rows") > 1),
        desc("enrollment_rows"),
        "account_number",
    )


def orphan_accounts(extract: DataFrame) -> DataFrame:
    """Return raw account numbers with transactions but no enrollment. A null account is always an orphan."""
    counts_df = row_frequencies(
        _filter_events(extract, model.TRANSACTION),
        ["account_number"],
        "transaction_count",
    )
    enrolled_df = _filter_events(extract, model.ENROLLMENT).select("account").distinct()
    orphans_df = counts_df.join(
        enrolled_df, trim("account_number") == col("account"), "left_anti"
    )
    return shuffle_and_sort(orphans_df, "account_number")


def owner_mismatches(extract: DataFrame) -> DataFrame:
    """Find clients with transactions on an account enrolled under a different client."""
    pairs_df = _count_transaction_enrollment_pairs(
        extract, "client_number", "transaction_client", "enrollment_client"
    )
    return pairs_df.filter(
        trim("transaction_client") != trim("enrollment_client")
    ).drop("pairs")


def product_mismatches(extract: DataFrame) -> DataFrame:
    """Count transactions whose product type differs from their account's enrollment, once per enrollment."""
    pairs_df = _count_transaction_enrollment_pairs(
        extract, "product_type", "transaction_product", "enrollment_product"
    )
    is_mismatch = upper(trim("transaction_product")) != upper(
        trim("enrollment_product")
    )
    return pairs_df.filter(is_mismatch).withColumnRenamed(
        "pairs", "affected_transactions"
    )


def attribute_conflicts(extract: DataFrame) -> DataFrame:
    """Return raw client numbers with conflicting values for any attribute, ignoring padding and case."""
    distinct_counts = {}
    for name in model.CLIENT_ATTRIBUTES:
        normalized = (
            _CASE_FOLDING[name](trim(name)) if name in _CASE_FOLDING else trim(name)
        )
        distinct_counts[f"{name}_versions"] = count_distinct(normalized)
    # Spark expands each row once per distinct aggregate, so deduplicate each client's rows first.
    # Counting the deduplicated rows prevents the optimizer from removing distinct() as redundant.
    conflicts_df = (
        extract.select("client_number", *model.CLIENT_ATTRIBUTES)
        .distinct()
        .groupBy("client_number")
        .agg(
            F.count("*").alias("variants"),
            *(count.alias(name) for name, count in distinct_counts.items()),
        )
        .filter((col("variants") > 1) & (greatest(*distinct_counts) > 1))
    )
    return shuffle_and_sort(conflicts_df.drop("variants"), "client_number")


def exact_duplicates(extract: DataFrame) -> DataFrame:
    """Return rows duplicated across all columns with their counts, most frequent first.

    Row hashes are counted first. If the duplicate hashes fit within the broadcast threshold, only the matching
    rows are shuffled and compared.
    """
    row_hash = xxhash64(*model.EXTRACT_COLUMNS).alias("row_hash")
    duplicate_hashes_df = (
        frequencies(extract, [row_hash], "rows")
        .filter(col("rows") > 1)
        .select("row_hash")
    )
    duplicate_hashes_df = materialize(duplicate_hashes_df, "repeated-hashes")
    if duplicate_hashes_df.count() <= BROADCAST_IDENTITIES:
        extract = extract.select("*", row_hash).join(
            broadcast(duplicate_hashes_df), "row_hash", "left_semi"
        )
    duplicates_df = frequencies(
        extract, model.EXTRACT_COLUMNS, "duplicate_count"
    ).filter(col("duplicate_count") > 1)
    return shuffle_and_sort(
        duplicates_df, desc("duplicate_count"), *model.EXTRACT_COLUMNS
    )


def _filter_events(extract: DataFrame, event_type: str) -> DataFrame:
    return extract.filter(is_event(event_type)).withColumn(
        "account", trim("account_number")
    )


def _count_transaction_enrollment_pairs(
    extract: DataFrame, column: str, transaction_alias: str, enrollment_alias: str
) -> DataFrame:
    """Count transaction-enrollment pairs per account, grouped by the value of `column` on each side."""
    non_null_df = extract.dropna(subset=["account_number", column])
    counts_df = non_null_df.groupBy("account_number", column).agg(
        row_total(extract, is_event(model.TRANSACTION)).alias("transactions"),
        row_total(extract, is_event(model.ENROLLMENT)).alias("enrollments"),
    )
    counts_df = materialize(counts_df, "account-values").withColumn(
        "account", trim("account_number")
    )
    transactions_df = counts_df.select(
        "account",
        "account_number",
        col(column).alias(transaction_alias),
        "transactions",
    )
    by_trimmed_account = counts_df.groupBy(
        "account", col(column).alias(enrollment_alias)
    )
    enrollments_df = by_trimmed_account.agg(F.sum("enrollments").alias("enrollments"))
    joined_df = many_to_many_join(
        transactions_df.filter(col("transactions") > 0),
        enrollments_df.filter(col("enrollments") > 0),
        ["account"],
    )
    pair_count = col("transactions") * col("enrollments")
    return joined_df.select(
        "account_number", transaction_alias, enrollment_alias, pair_count.alias("pairs")
    )
