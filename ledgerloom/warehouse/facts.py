"""Build fact rows from cleaned events: surrogate key lookups, validation and deduplication keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerloom import model
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import or_empty
from ledgerloom.model import TableSpec
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.warehouse.calendar import Calendar

# The only retryable rejection reason for a fact: the client may arrive in a later batch.
CLIENT_NOT_STORED = "client_not_stored"


def resolve_transactions(
    transactions: DataFrame,
    dim_client: DataFrame,
    dim_product: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Add client_key, product_key, is_orphan and the rejection reason to cleaned transactions.

    An orphan has no matching account and is assigned to the Unknown member, so its amount is still
    included in totals. Account ownership is not validated.
    """
    is_unknown_member = col("account_number") == model.UNKNOWN_ACCOUNT
    unknown_key = (
        dim_product.filter(is_unknown_member).agg(F.min("product_key")).scalar()
    )
    with_client = _lookup_surrogate_key(
        transactions, dim_client, model.DIM_CLIENT, keys_like=transactions
    )
    return _lookup_surrogate_key(
        with_client, dim_product, model.DIM_PRODUCT, keys_like=transactions
    ).withColumns(
        {
            "is_orphan": col("product_key").isNull(),
            "product_key": coalesce("product_key", unknown_key),
            "reason": _rejection_reason(calendar),
        }
    )


def resolve_interactions(
    interactions: DataFrame, dim_client: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add client_key and the rejection reason to cleaned CRM interactions."""
    with_client = _lookup_surrogate_key(
        interactions, dim_client, model.DIM_CLIENT, keys_like=interactions
    )
    return with_client.withColumn("reason", _rejection_reason(calendar))


def event_rejection_rules(calendar: Calendar) -> dict[str, Column]:
    """Return the rejection rules for cleaned events that apply regardless of warehouse contents."""
    return {
        "no_client": col("client_number").isNull(),
        "bad_date": col("date_key").isNull() | ~calendar.covers(col("date_key")),
    }


def transaction_dedup_key() -> list[Column]:
    """Return the composite key for detecting re-sent transactions, which have no ID. Null amounts count as 0."""
    return [
        *map(col, ("client_key", "product_key", "date_key")),
        *map(or_empty, ("transaction_type", "channel")),
        coalesce("amount", lit(0)),
    ]


def interaction_dedup_key() -> list[Column]:
    """Return the composite key for detecting re-sent CRM interactions."""
    return [
        *map(col, ("client_key", "date_key")),
        *map(or_empty, ("channel", "interaction_type", "resolved_flag")),
    ]


def _rejection_reason(calendar: Calendar) -> Column:
    return first_matching_label(
        {
            **event_rejection_rules(calendar),
            CLIENT_NOT_STORED: col("client_key").isNull(),
        }
    )


def _lookup_surrogate_key(
    events: DataFrame, dimension: DataFrame, spec: TableSpec, keys_like: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key, or null if there is no match.

    If the dimension has `known_from`, events from batches before that date also get a null key.
    """
    key_lookup = dimension.select(
        [name for name in dimension.columns if name in (*spec.unique, "known_from")]
    )
    joined = skew_safe_join(events, key_lookup, [spec.business_key], "left", keys_like)
    if "known_from" not in key_lookup.columns:
        return joined
    predates_member = col("batch_date") < col("known_from")
    return joined.withColumn(
        spec.key, when(predates_member, None).otherwise(col(spec.key))
    ).drop("known_from")
