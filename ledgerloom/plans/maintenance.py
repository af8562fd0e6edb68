"""Recurring incremental load: validate each batch, upsert clients and accounts, and append new facts."""

import datetime
import operator
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from ledgerloom import model
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import literal_table, union_by_name
from ledgerloom.plans.dimension_merge import update_accounts, upsert_clients
from ledgerloom.plans.gold_load import GoldLoad, extend_date_dimension
from ledgerloom.quality import gate
from ledgerloom.runtime.scratch import scratch_scope
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.tables import Table
from ledgerloom.warehouse import cleaning
from ledgerloom.warehouse.staging import get_batch_dates, route, stage
from ledgerloom.warehouse.store import Warehouse

_MEMBER_COUNTS = (
    "clients_inserted",
    "clients_updated",
    "accounts_inserted",
    "accounts_updated",
)
_COUNTS = (*_MEMBER_COUNTS, "transactions_added", "interactions_added")
JOURNAL_SCHEMA = model.schema_of(
    batch_date=model.DATE,
    accepted=model.FLAG,
    overlong_rows=model.LONG,
    **dict.fromkeys(_COUNTS, model.LONG),
    total_balance=model.MONEY_TOTAL,
    net_value=model.MONEY_TOTAL,
)
# Dimension changes per batch. `balances` and `balance` are the deltas in the count and sum of non-null balances.
_CHANGES_SCHEMA = model.schema_of(
    batch_date=model.DATE,
    **dict.fromkeys([*_MEMBER_COUNTS, "balances"], model.LONG),
    balance=model.MONEY_TOTAL,
)


def maintain(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Apply batches not yet in the journal, and return the journal of per-batch counts and running totals.

    A batch that violates a quality rule or column width is quarantined in full and not applied. The rest are processed
    in one pass that rewrites each dimension once, with the same result as merging and loading them in date order.
    The journal is written last, so rerunning completes an interrupted run. Raises ValueError if a pending batch is
    older than one in the journal, because it would overwrite newer attribute values.
    """
    journal = Table(
        warehouse.spark, f"{warehouse.root}/control/maintenance_journal", JOURNAL_SCHEMA
    )
    finished = set(get_batch_dates(journal.read()))
    pending = [day for day in get_batch_dates(batches) if day not in finished]
    if pending and finished and pending[0] < max(finished):
        raise ValueError(
            f"the batch of {pending[0]} arrived after that of {max(finished)}"
        )

    extend_date_dimension(warehouse)
    if pending:
        load_id = f"maintenance-of-{len(pending)}-batches-{pending[0]}-to-{pending[-1]}"
        results = _validate_batches(warehouse, _filter_batch_dates(batches, pending))
        accepted_dates = sorted(
            result.batch_date for result in results if result.accepted
        )
        if accepted_dates:
            _apply_batches(
                warehouse,
                _filter_batch_dates(batches, accepted_dates),
                accepted_dates,
                load_id,
            )
        journal.append(
            _build_journal_entries(warehouse, results, accepted_dates), load_id
        )
    return journal.read()


def _validate_batches(warehouse: Warehouse, batches: DataFrame) -> list[Row]:
    """Return one validation result per batch, and quarantine rejected batches with the failed rules as the reason."""
    rules = (*gate.RULES, gate.WIDTH_RULE)
    with scratch_scope():
        violations = union_by_name(
            [
                gate.offending_rows(batches, warehouse.calendar),
                gate.overlong_rows(batches),
            ]
        )
        results = gate.summarize_batch_validation(batches, violations, rules).collect()
    rejected = [result for result in results if not result.accepted]
    failed_rules = [
        (str(result.batch_date), ",".join(rule for rule in rules if result[rule]))
        for result in rejected
    ]
    reasons = broadcast(
        literal_table(warehouse.spark, failed_rules, "batch_date date, reason string")
    )
    warehouse.quarantine(model.BATCHES).add(
        batches.join(reasons, "batch_date"), model.EXTRACT_COLUMNS
    )
    return results


def _apply_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    dates: Sequence[datetime.date],
    load_id: str,
) -> None:
    _record_dimension_changes(warehouse, batches, dates)
    # Insert new members per batch to assign their surrogate keys and record the arrival date used by fact lookups.
    load = GoldLoad(warehouse, stage(batches), load_id, dates).run(
        [model.DIM_CLIENT, model.DIM_PRODUCT]
    )
    merges = [
        partial(scratch_scope()(merge), warehouse, batches)
        for merge in (upsert_clients, update_accounts)
    ]
    run_concurrently(warehouse.spark, operator.call, merges)
    load.run(model.FACTS)


def _record_dimension_changes(
    warehouse: Warehouse, batches: DataFrame, dates: Sequence[datetime.date]
) -> None:
    """Persist each batch's dimension change metrics up front, as they cannot be derived after the merge."""
    table = _changes_table(warehouse)
    enrollments = cleaning.clean_enrollments(route(batches, model.STG_PRODUCT))
    enrollments = enrollments.filter(col("account_number") != model.UNKNOWN_ACCOUNT)
    clients = _versions(warehouse, model.DIM_CLIENT, cleaning.clean_clients(batches))
    accounts = _versions(warehouse, model.DIM_PRODUCT, enrollments)

    def count_changes(prefix: str) -> list[Column]:
        is_insert = col("old").isNull()
        is_update = col("new") != col("old")
        return [
            count_if(is_insert).alias(f"{prefix}_inserted"),
            count_if(is_update).alias(f"{prefix}_updated"),
        ]

    new_balance = col("new.account_balance")
    old_balance = col("old.account_balance")
    account_changes = accounts.groupBy("batch_date").agg(
        *count_changes("accounts"),
        (count(new_balance) - count(old_balance)).alias("balances"),
        F.sum(coalesce(new_balance, lit(0)) - coalesce(old_balance, lit(0)))
        .cast(model.MONEY_TOTAL)
        .alias("balance"),
    )
    changes = union_by_name(
        [clients.groupBy("batch_date").agg(*count_changes("clients")), account_changes]
    )
    if unrecorded_dates := set(dates) - set(get_batch_dates(table.read())):
        table.append(
            _filter_batch_dates(changes, sorted(unrecorded_dates)), uuid.uuid4().hex
        )


def _versions(warehouse: Warehouse, spec: TableSpec, incoming: DataFrame) -> DataFrame:
    """Return each member's `new` and previous (`old`) attributes per batch. `old` is null for a new member."""
    attributes = struct(*(name for name in spec.columns if name not in spec.unique))
    window = Window.partitionBy(spec.business_key).orderBy(
        asc_nulls_first("batch_date")
    )
    history = union_by_name([warehouse.read(spec), incoming])
    versions = history.select(
        "batch_date", attributes.alias("new"), lag(attributes).over(window).alias("old")
    )
    return versions.filter(col("batch_date").isNotNull())


def _build_journal_entries(
    warehouse: Warehouse, results: Sequence[Row], applied_dates: Sequence[datetime.date]
) -> DataFrame:
    """Build one journal row per batch. Counts come from persisted data, so they include interrupted runs' writes."""
    result_rows = [
        (str(result.batch_date), result.accepted, result.overlong_rows)
        for result in results
    ]
    transactions, interactions = (
        _filter_batch_dates(warehouse.table(spec).read_written(), applied_dates)
        for spec in model.FACTS
    )
    metrics = union_by_name(
        [
            literal_table(
                warehouse.spark,
                result_rows,
                "batch_date date, accepted boolean, overlong_rows long",
            ),
            _filter_batch_dates(_changes_table(warehouse).read(), applied_dates),
            transactions.groupBy("batch_date").agg(
                count("*").alias("transactions_added"),
                count("amount").alias("amounts"),
                F.sum("amount").alias("amount"),
            ),
            interactions.groupBy("batch_date").agg(
                count("*").alias("interactions_added")
            ),
        ]
    )
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in metrics.drop("batch_date", "accepted").columns
    )
    per_batch = metrics.groupBy("batch_date").agg(
        F.max("accepted").alias("accepted"), *sums
    )

    def compute_running_total(
        spec: TableSpec, column: str, delta_column: str
    ) -> Column:
        """Subtract later batches' deltas from the current total. The unpartitioned window has one row per batch."""
        later_batches = Window.orderBy("batch_date").rowsBetween(
            1, Window.unboundedFollowing
        )
        current_count, current_total = (
            warehouse.read(spec).agg(count(column), F.sum(column)).first()
        )
        running_count = current_count - coalesce(
            F.sum(f"{delta_column}s").over(later_batches), lit(0)
        )
        running_total = lit(current_total or 0) - coalesce(
            F.sum(delta_column).over(later_batches), lit(0)
        )
        return when(running_count > 0, running_total).cast(model.MONEY_TOTAL)

    return per_batch.withColumns(
        {
            "total_balance": compute_running_total(
                model.DIM_PRODUCT, "account_balance", "balance"
            ),
            "net_value": compute_running_total(
                model.FACT_TRANSACTION, "amount", "amount"
            ),
        }
    )


def _changes_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.spark, f"{warehouse.root}/control/dimension_changes", _CHANGES_SCHEMA
    )


def _filter_batch_dates(df: DataFrame, dates: Sequence[datetime.date]) -> DataFrame:
    return df.filter(col("batch_date").isin(list(dates)))
