"""Surrogate key generation. Existing keys never change, and new keys start above the current maximum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerloom.operators.ranking import with_position, with_row_number


def highest_key(existing_df: DataFrame, key: str) -> Column:
    """Return the maximum existing key, or 0 for an empty table."""
    return existing_df.agg(coalesce(F.max(key), lit(0))).scalar()


def with_consecutive_keys(
    new_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys starting after the maximum existing key."""
    return with_position(new_df, order_by, key).withColumn(
        key, col(key) + highest_key(existing_df, key)
    )


def with_unique_keys(new_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Assign keys above the existing maximum in arbitrary order, avoiding a shuffle. The result is materialized."""
    max_key = existing_df.agg(F.max(key)).first()[0] or 0
    return with_row_number(new_df, key).withColumn(key, col(key) + max_key)
