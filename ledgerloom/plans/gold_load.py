"""Silver to Gold: append staged rows to the dimension and fact tables."""

import datetime
import logging
import operator
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from ledgerloom import model
from ledgerloom.functions.dates import month_key
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.increments import unseen
from ledgerloom.operators.keys import highest_key, with_unique_keys
from ledgerloom.quality.constraints import require_valid
from ledgerloom.runtime.scratch import materialize, scratch_scope
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.tables import PendingWrite
from ledgerloom.warehouse import cleaning, dimensions, facts
from ledgerloom.warehouse.quarantine import accepted, raw_record
from ledgerloom.warehouse.staging import get_batch_columns, with_batch_date
from ledgerloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)

BUCKETS_PER_MONTH = 16


class _PendingSteps(NamedTuple):
    """The steps remaining for a table after row validation. They are independent and can run concurrently."""

    new_rows: Callable[[], DataFrame]
    quarantine: Callable[[], None] = lambda: None


class GoldLoad:
    """An incremental, append-only load of the staged rows that are not yet in Gold.

    Each table's new rows are written, validated against its constraints and then committed atomically,
    so an interrupted load is safe to rerun. With the same `load_id` it skips completed tables; with a
    new one it deduplicates against them again and finds nothing to insert.

    If the staged rows span several dated batches, `batches` lists their dates. They are loaded in a single
    pass with the same result as a sequential load: no batch sees a client or account inserted by a later one,
    whether in this run or an interrupted one. Only members from `finished` batches are visible to every batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        staged: Mapping[TableSpec, DataFrame],
        load_id: str | None = None,
        batches: Sequence[datetime.date] = (),
        finished: Collection[datetime.date] = (),
    ):
        self.warehouse = warehouse
        self.staged = staged
        self.load_id = load_id or uuid.uuid4().hex
        self.batches = list(batches)
        self.finished = finished

    def run(self, tables: Collection[TableSpec] = model.GOLD_TABLES) -> "GoldLoad":
        """Load the given tables, dimensions before facts. Writes run concurrently and are committed in order.

        If any table references the date dimension, missing dates are added to it first.
        """
        if model.DIM_DATE not in tables and any(
            model.DIM_DATE in spec.references.values() for spec in tables
        ):
            extend_date_dimension(self.warehouse)
        for group in (
            [model.DIM_DATE],
            [model.DIM_CLIENT, model.DIM_PRODUCT],
            model.FACTS,
        ):
            requested = [spec for spec in group if spec in tables]
            pending = [
                spec
                for spec in requested
                if not self.warehouse.table(spec).has_load(self.load_id)
            ]
            for spec, pending_write in zip(
                pending, run_concurrently(self.warehouse.spark, self._draft, pending)
            ):
                pending_write.append(self.load_id)
                log.info("load %s: stored %s", self.load_id, spec.name)
        return self

    def added(self, spec: TableSpec) -> DataFrame:
        """Read back the rows that this load inserted into a table."""
        return self.warehouse.table(spec).read_load(self.load_id).select(spec.columns)

    def _draft(self, spec: TableSpec) -> PendingWrite:
        prepare_steps: Callable[[DataFrame], _PendingSteps] = {
            model.DIM_DATE: self._new_days,
            model.DIM_CLIENT: self._new_clients,
            model.DIM_PRODUCT: self._new_accounts,
            model.FACT_TRANSACTION: self._new_transactions,
            model.FACT_INTERACTION: self._new_interactions,
        }[spec]
        stored = self.warehouse.read(spec)
        with scratch_scope():
            build_new_rows, write_quarantine = prepare_steps(stored)
            steps = [
                lambda: _write_validated_draft(
                    self.warehouse, spec, build_new_rows(), stored
                ),
                write_quarantine,
            ]
            pending_write, _ = run_concurrently(
                self.warehouse.spark, operator.call, steps
            )
        return pending_write

    def _new_days(self, stored: DataFrame) -> _PendingSteps:
        return _PendingSteps(partial(self.warehouse.calendar.missing_days, stored))

    def _new_clients(self, stored: DataFrame) -> _PendingSteps:
        spec = model.DIM_CLIENT
        clients = cleaning.clean_clients(self.staged[model.STG_CLIENT])
        validated = dimensions.validate_clients(clients, self.warehouse.calendar)
        candidates = materialize(
            dimensions.get_new_members(validated, stored, spec), "new-clients"
        )
        return _PendingSteps(
            partial(dimensions.with_member_keys, accepted(candidates), stored, spec),
            partial(self._quarantine_members, spec, model.STG_CLIENT, candidates),
        )

    def _new_accounts(self, stored: DataFrame) -> _PendingSteps:
        spec = model.DIM_PRODUCT
        enrollments = cleaning.clean_enrollments(self.staged[model.STG_PRODUCT])
        unknown_member = dimensions.unknown_member(
            self.warehouse.spark, min(self.batches, default=None)
        )
        validated = union_by_name(
            [dimensions.validate_accounts(enrollments), unknown_member]
        )
        candidates = materialize(
            dimensions.get_new_members(validated, stored, spec), "new-accounts"
        )
        assign_keys = partial(
            dimensions.with_member_keys, accepted(candidates), stored, spec
        )
        return _PendingSteps(
            lambda: assign_keys().withColumn("source_batch", col("batch_date")),
            partial(self._quarantine_members, spec, model.STG_PRODUCT, candidates),
        )

    def _quarantine_members(
        self, spec: TableSpec, source: TableSpec, validated: DataFrame
    ) -> None:
        rejected_rows = dimensions.get_rejected_raw_rows(
            self.staged[source], validated, spec
        )
        self.warehouse.quarantine(spec).add(rejected_rows, source.columns)

    def _new_transactions(self, stored: DataFrame) -> _PendingSteps:
        spec = model.FACT_TRANSACTION
        ensure_unknown_member(self.warehouse)
        resolved = facts.resolve_transactions(
            cleaning.clean_transactions(
                self.staged[model.STG_TRANSACTION], raw_record(model.STG_TRANSACTION)
            ),
            self._members(model.DIM_CLIENT),
            self._members(model.DIM_PRODUCT),
            self.warehouse.calendar,
        )
        unmatched_account = when(col("is_orphan"), col("account_number")).alias(
            "delivered_account"
        )
        keyed = _keyed_facts(spec, resolved, stored, unmatched_account)
        return _PendingSteps(
            partial(
                _filter_new_facts,
                accepted(keyed).drop("delivered"),
                stored,
                facts.transaction_dedup_key(),
            ),
            partial(self.warehouse.quarantine(spec).add_delivered, keyed),
        )

    def _new_interactions(self, stored: DataFrame) -> _PendingSteps:
        spec = model.FACT_INTERACTION
        resolved = facts.resolve_interactions(
            cleaning.typed_interactions(
                self.staged[model.STG_INTERACTION], raw_record(model.STG_INTERACTION)
            ),
            self._members(model.DIM_CLIENT),
            self.warehouse.calendar,
        )
        keyed = _keyed_facts(spec, resolved, stored)
        grouped = accepted(keyed).groupBy(
            *spec.attributes, *get_batch_columns(resolved)
        )
        return _PendingSteps(
            partial(
                _filter_new_facts,
                grouped.agg(F.min(spec.key).alias(spec.key)),
                stored,
                facts.interaction_dedup_key(),
            ),
            partial(self.warehouse.quarantine(spec).add_delivered, keyed),
        )

    def _members(self, spec: TableSpec) -> DataFrame:
        """Read a dimension for fact lookups. In batch loads, `known_from` limits which batches see each member."""
        members = self.warehouse.table(spec).read()
        if not self.batches:
            return members
        batch_date = col("batch_date")
        later_finished_dates = [day for day in self.finished if day > min(self.batches)]
        return members.withColumn(
            "known_from", when(~batch_date.isin(later_finished_dates), batch_date)
        )


def _keyed_facts(
    spec: TableSpec, resolved: DataFrame, stored: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Materialize accepted and rejected rows once, with surrogate keys. Only rejected rows keep their raw values."""
    rejected_raw = when(col("reason").isNotNull(), col("delivered")).alias("delivered")
    validated = resolved.select(
        *spec.attributes,
        *extra_columns,
        *get_batch_columns(resolved),
        "reason",
        rejected_raw
    )
    # Assign keys early so that later shuffles can spread otherwise identical rows across partitions.
    return with_unique_keys(validated, stored, spec.key)


def _filter_new_facts(
    loadable: DataFrame, stored: DataFrame, identity: Sequence[Column]
) -> DataFrame:
    batch_column = "batch_date" if get_batch_columns(loadable) else None
    return repartition_by_month(
        unseen(loadable, stored, identity, day="date_key", batch=batch_column)
    )


def repartition_by_month(fact_rows: DataFrame) -> DataFrame:
    """Repartition facts so that monthly partitions are written as evenly sized files.

    Most of a delivery falls in one month, so each month is salted into several buckets. Adaptive query
    execution then coalesces small partitions and splits large ones.
    """
    salt = pmod(F.hash(*fact_rows.columns), lit(BUCKETS_PER_MONTH))
    return (
        fact_rows.withColumns({"month_key": month_key(col("date_key")), "_lane": salt})
        .hint("rebalance", "month_key", "_lane")
        .drop("_lane")
        .sortWithinPartitions("month_key", "date_key")
    )


def _write_validated_draft(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, stored: DataFrame
) -> PendingWrite:
    """Write uncommitted rows for a Gold table and check that appending them would satisfy its constraints."""
    pending_write = warehouse.table(spec).draft(with_batch_date(rows))
    require_valid(
        spec, pending_write.read(), warehouse.read, stored, warehouse.check_widths
    )
    return pending_write


def extend_date_dimension(warehouse: Warehouse) -> None:
    """Add any missing dates from the warehouse calendar to the date dimension."""
    if not warehouse.calendar.missing_days(warehouse.read(model.DIM_DATE)).isEmpty():
        GoldLoad(warehouse, staged={}).run([model.DIM_DATE])


def ensure_unknown_member(warehouse: Warehouse) -> None:
    """Insert the Unknown member into the product dimension if it is missing, using the next surrogate key."""
    spec = model.DIM_PRODUCT
    stored = warehouse.read(spec)
    if stored.filter(col("account_number") == model.UNKNOWN_ACCOUNT).isEmpty():
        member = dimensions.unknown_member(warehouse.spark).withColumns(
            {
                spec.key: highest_key(stored, spec.key) + 1,
                "source_batch": col("batch_date"),
            }
        )
        _write_validated_draft(warehouse, spec, member, stored).append("unknown-member")
