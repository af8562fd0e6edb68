"""Reassign transactions from the Unknown member to their account once it is enrolled.

A transaction redelivered after the enrollment resolves to a different product key, so the load inserts it a second
time. Rebooking removes those duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from ledgerloom import model
from ledgerloom.functions.dates import month_key
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import tidy
from ledgerloom.operators.frames import frequencies, union_by_name
from ledgerloom.operators.increments import possible_matches
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.sources.tables import Table, empty_dataframe
from ledgerloom.warehouse.facts import transaction_dedup_key
from ledgerloom.warehouse.store import Warehouse

_FACT = model.FACT_TRANSACTION
_KEY = _FACT.key


def rebooking_log(warehouse: Warehouse) -> Table:
    """Return the audit log of `moved` facts (updated values) and `removed` duplicates (original's key in `copy_of`)."""
    schema = model.with_columns(_FACT.schema, action=model.TEXT, copy_of=model.LONG)
    return Table(warehouse.spark, f"{warehouse.root}/control/rebookings", schema)


def rebook(
    warehouse: Warehouse,
    unmatched_accounts: DataFrame | None = None,
    copies_above: int | None = None,
) -> None:
    """Reassign orphans whose account now exists, keeping their transaction keys, and remove redelivered duplicates.

    Loads store each orphan's source account number on its row. `unmatched_accounts` supplies it for facts loaded by
    other means. A duplicate matches a reassigned fact and has a key above `copies_above` (default: that fact's key).

    Changes are logged before a new version of the fact table is committed, so an interrupted run loses nothing and is
    completed by the next. Nothing is written if there are no changes. Rebuild materialized summaries afterwards.
    """
    table = warehouse.table(_FACT)
    audit_log = rebooking_log(warehouse)
    facts = table.read()
    is_orphan = col("product_key").eqNullSafe(warehouse.star().unknown_key)
    if unmatched_accounts is None:
        unmatched_accounts = empty_dataframe(
            warehouse.spark, model.UNMATCHED_ACCOUNTS.schema
        )

    with scratch_scope():
        orphans = _reassign_orphans(
            facts.filter(is_orphan),
            unmatched_accounts,
            warehouse.read(model.DIM_PRODUCT),
        )
        orphans = materialize(orphans, "orphans")
        if orphans.filter(col("is_moved") | col("is_newly_noted")).isEmpty():
            return
        reassigned = orphans.filter("is_moved")
        non_orphans = facts.filter(~is_orphan)
        duplicates = materialize(
            _find_duplicates(reassigned, non_orphans, copies_above), "copies"
        )

        changes = union_by_name(
            [
                reassigned.withColumn("action", lit("moved")),
                duplicates.withColumn("action", lit("removed")),
            ]
        )
        audit_log.replace(
            audit_log.read()
            .join(changes, _KEY, "left_anti")
            .unionByName(changes.select(audit_log.schema.names))
        )

        # Duplicates are among the newest facts, so older rows can bypass the anti-join and be rewritten as is.
        is_recent = coalesce(
            col(_KEY) >= duplicates.agg(F.min(_KEY)).first()[0], lit(False)
        )
        remaining = union_by_name(
            [
                non_orphans.filter(~is_recent),
                non_orphans.filter(is_recent).join(duplicates, _KEY, "left_anti"),
                orphans,
            ]
        )
        by_month = remaining.withColumn("month_key", month_key(col("date_key")))
        table.replace(by_month.sortWithinPartitions("month_key", "date_key"))


def rebooking_outcomes(warehouse: Warehouse, orphans: DataFrame) -> DataFrame:
    """Return the outcome, current account and removed duplicate count for facts originally on the Unknown member."""
    facts = warehouse.table(_FACT).read()
    was_orphan = col("delivered_account").isNotNull() | (
        col("product_key") == warehouse.star().unknown_key
    )
    current = facts.filter(was_orphan).join(orphans.select(_KEY), _KEY, "left_semi")
    accounts = warehouse.read(model.DIM_PRODUCT).select(
        "product_key", col("account_number").alias("booked_account")
    )
    removals = rebooking_log(warehouse).read().dropna(subset="copy_of")
    duplicate_counts = frequencies(removals, [col("copy_of").alias(_KEY)], "copies")

    delivered_account = col("delivered_account")
    outcomes = {
        "no_account": delivered_account.isNull(),
        "rebooked": delivered_account == col("booked_account"),
    }
    with_accounts = skew_safe_join(
        current, accounts, ["product_key"], keys_like=facts.filter(was_orphan)
    )
    return with_accounts.join(duplicate_counts, _KEY, "left").select(
        _KEY,
        delivered_account,
        first_matching_label(outcomes, "waiting").alias("outcome"),
        "booked_account",
        coalesce("copies", lit(0)).alias("copies_removed"),
    )


def _reassign_orphans(
    orphans: DataFrame, unmatched_accounts: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Backfill each orphan's `delivered_account`, and update its `product_key` if that account exists."""
    delivered_account = col("delivered_account")
    fallback_account = nullif(tidy("account_number"), lit(model.UNKNOWN_ACCOUNT))
    backfilled = orphans.join(
        unmatched_accounts.select(_KEY, fallback_account.alias("note")), _KEY, "left"
    ).withColumns(
        {
            "delivered_account": coalesce(delivered_account, "note"),
            "is_newly_noted": delivered_account.isNull() & col("note").isNotNull(),
        }
    )
    accounts = dim_product.select(
        col("account_number").alias("delivered_account"), col("product_key").alias("to")
    )
    return skew_safe_join(
        backfilled, accounts, ["delivered_account"], "left"
    ).withColumns(
        {
            "is_moved": col("to").isNotNull(),
            "product_key": coalesce("to", "product_key"),
        }
    )


def _find_duplicates(
    reassigned: DataFrame, non_orphans: DataFrame, copies_above: int | None
) -> DataFrame:
    """Return later duplicates of reassigned facts, with the lowest matching original key as `copy_of`."""
    dedup_key = struct(
        *(column.alias(f"part_{i}") for i, column in enumerate(transaction_dedup_key()))
    ).alias("identity")
    originals = reassigned.groupBy(dedup_key).agg(F.min(_KEY).alias("copy_of"))
    candidates = possible_matches(
        non_orphans, reassigned, transaction_dedup_key(), "date_key"
    ).select(*_FACT.columns, dedup_key)
    matches = skew_safe_join(
        materialize(candidates, "look-alikes"), originals, ["identity"]
    ).drop("identity")
    return matches.filter(
        col(_KEY) > (col("copy_of") if copies_above is None else copies_above)
    )
