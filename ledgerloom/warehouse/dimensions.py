"""Validate new client and account dimension members and assign their keys. Existing members are not updated."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, struct

from ledgerloom import model
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import tidy
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.keys import with_consecutive_keys
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.calendar import Calendar
from ledgerloom.warehouse.quarantine import rejected
from ledgerloom.warehouse.staging import get_batch_columns, with_batch_date

# Maximum number of rejected clients or accounts to broadcast when looking up their raw rows.
BROADCAST_REJECTIONS = 200_000


def validate_clients(clients: DataFrame, calendar: Calendar) -> DataFrame:
    """Reject cleaned clients whose signup date is outside the calendar range. Null signup dates are valid."""
    is_out_of_range = ~calendar.covers(col("signup_date_key"))
    return clients.withColumn(
        "reason", first_matching_label({"signup_off_calendar": is_out_of_range})
    )


def validate_accounts(enrollments: DataFrame) -> DataFrame:
    """Return one row per account and batch, rejecting accounts whose cleaned enrollments conflict."""
    attributes = struct(*model.ACCOUNT_ATTRIBUTES)
    keys = ["account_number", *get_batch_columns(enrollments)]
    min_max = enrollments.groupBy(keys).agg(
        F.min(attributes).alias("least"), F.max(attributes).alias("greatest")
    )
    reason = first_matching_label(
        {"conflicting_enrollments": col("least") != col("greatest")}
    )
    return min_max.select(*keys, "least.*", reason.alias("reason"))


def get_rejected_raw_rows(
    staged: DataFrame, validated: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return all raw rows for the clients or accounts that failed validation, with the rejection reason.

    Spark estimates the rejected rows at the full size of `validated` and would shuffle all staged rows to match
    a few. Rejections are therefore counted first, so `validated` should be materialized. If there are too many to
    broadcast, the join is materialized so that repeated reads do not repeat the shuffle.
    """
    rejections = rejected(validated).select(
        col(spec.business_key).alias("member"), *get_batch_columns(staged), "reason"
    )
    keyed_rows = staged.withColumn("member", tidy(spec.business_key))
    join_keys = ["member", *get_batch_columns(staged)]
    if rejections.count() <= BROADCAST_REJECTIONS:
        return keyed_rows.join(broadcast(rejections), join_keys).drop("member")
    return materialize(
        skew_safe_join(keyed_rows, rejections, join_keys, may_broadcast=False).drop(
            "member"
        ),
        "rejected-rows",
    )


def unknown_member(
    spark: SparkSession, batch_date: datetime.date | None = None
) -> DataFrame:
    """Build the Unknown member as a validated account. A real account with the same number takes precedence."""
    return spark.range(1, numPartitions=1).select(
        lit(model.UNKNOWN_ACCOUNT).alias("account_number"),
        lit(model.UNKNOWN_LABEL).alias("product_type"),
        lit(model.UNKNOWN_LABEL).alias("account_status"),
        *(lit(None).cast(model.MONEY).alias(name) for name in model.ACCOUNT_MONEY),
        lit(batch_date).cast(model.DATE).alias("batch_date"),
        lit(None).cast(model.TEXT).alias("reason"),
        lit(True).alias("is_default"),
    )


def get_new_members(
    validated: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows whose business key is neither stored nor accepted in an earlier batch.

    `validated` has one row per key and batch, which bounds the window partition size.
    """
    candidates = with_batch_date(validated).join(stored, spec.business_key, "left_anti")
    preceding_window = (
        Window.partitionBy(spec.business_key)
        .orderBy(_arrival_order_columns(candidates))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    already_accepted = count_if(col("reason").isNull()).over(preceding_window) > 0
    return (
        candidates.withColumn("_taken", already_accepted)
        .filter(~col("_taken"))
        .drop("_taken")
    )


def with_member_keys(
    members: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Assign surrogate keys to new members, continuing from the stored keys in batch, then business key order."""
    return with_consecutive_keys(
        members, stored, spec.key, [*_arrival_order_columns(members), spec.business_key]
    )


def build_surrogate_key_map(
    incoming: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Map every stored or incoming business key to its surrogate key, flagging new keys."""
    new_members = (
        incoming.select(spec.business_key)
        .dropna()
        .distinct()
        .join(stored, spec.business_key, "left_anti")
    )
    return union_by_name(
        members.select(
            col(spec.business_key).alias("business_key"),
            col(spec.key).alias("surrogate_key"),
            lit(is_new).alias("is_new"),
        )
        for members, is_new in [
            (stored, False),
            (with_member_keys(new_members, stored, spec), True),
        ]
    )


def _arrival_order_columns(members: DataFrame) -> list[str]:
    return [name for name in ("batch_date", "is_default") if name in members.columns]
