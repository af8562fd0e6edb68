"""End-to-end load from delivered files to the star schema. A failure in any stage aborts the run."""

import hashlib
import logging
import operator
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from ledgerloom import model
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import union_by_name
from ledgerloom.plans.gold_load import GoldLoad
from ledgerloom.runtime.files import Folder
from ledgerloom.runtime.scratch import scratch_scope
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.csv_files import list_delivery_files, read_delivery
from ledgerloom.sources.tables import Table, replace_split
from ledgerloom.warehouse import staging
from ledgerloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_REJECTED_LINES_SCHEMA = model.text_schema(["file_name", "line", "reason"])


class DeliveryChanged(Exception):
    """Raised when a load ID is reused for different files, which that load's completed steps would skip."""


def load_files(
    warehouse: Warehouse, delivery_folder: str, load_id: str | None = None
) -> DataFrame:
    """Land, stage and load a folder of CSV files, and return the row counts of all ten tables.

    `load_id` identifies the delivery. Rerun with the same ID to resume an interrupted load.
    """
    load_extract(warehouse, land_files(warehouse, delivery_folder, load_id), load_id)
    return warehouse.row_counts()


def load_extract(
    warehouse: Warehouse,
    extract: DataFrame,
    load_id: str | None = None,
    tables: Collection[TableSpec] = model.GOLD_TABLES,
) -> GoldLoad:
    """Stage a landed extract and load it into the given Gold tables."""
    return GoldLoad(warehouse, stage_extract(warehouse, extract, load_id), load_id).run(
        tables
    )


def land_files(
    warehouse: Warehouse, delivery_folder: str, load_id: str | None = None
) -> DataFrame:
    """Overwrite Bronze with the folder's valid records, quarantine the rest, and return the Bronze table.

    Raises DeliveryChanged if different files were landed under `load_id`. Use a new ID for a corrected delivery.
    """
    rejected = Table(
        warehouse.spark,
        f"{warehouse.root}/bronze/rejected_lines",
        _REJECTED_LINES_SCHEMA,
    )
    tables = {"rejected": rejected, "landed": warehouse.table(model.LANDING)}
    if load_id:
        _register_delivery(warehouse, delivery_folder, load_id)
    if not tables["landed"].consists_of(load_id):
        with scratch_scope():
            outcomes = read_delivery(warehouse.spark, delivery_folder).outcomes
            outcome = when(col("reason").isNull(), "landed").otherwise("rejected")
            replace_split(
                outcomes.withColumn("outcome", outcome), "outcome", tables, load_id
            )
    warehouse.quarantine(model.LANDING).add(
        rejected.read(), ["file_name", "line"], load_id
    )
    return warehouse.read(model.LANDING)


def stage_extract(
    warehouse: Warehouse, extract: DataFrame, load_id: str | None = None
) -> dict[TableSpec, DataFrame]:
    """Overwrite the four Silver tables from the extract, quarantine unrouted rows, and return the Silver tables.

    The extract is scanned twice: once for clients and once for all event types.
    """

    def stage_events() -> None:
        unrouted = Table(
            warehouse.spark,
            f"{warehouse.root}/silver/{staging.UNROUTED}",
            model.EXTRACT.schema,
        )
        tables = {
            **{spec.name: warehouse.table(spec) for spec in staging.ROUTES},
            staging.UNROUTED: unrouted,
        }
        replace_split(staging.route_events(extract), "staging_table", tables, load_id)

        rejected = unrouted.read().withColumn("reason", lit("unknown_event_type"))
        events = [
            warehouse.read(spec).withColumn("event_type", lit(event_type))
            for spec, event_type in staging.ROUTES.items()
        ]
        write_quarantine = partial(
            warehouse.quarantine(model.EXTRACT).add,
            rejected,
            model.EXTRACT_COLUMNS,
            load_id,
        )
        run_concurrently(
            warehouse.spark,
            operator.call,
            [
                write_quarantine,
                partial(report_left_out, union_by_name([rejected, *events])),
            ],
        )

    stage_clients = partial(
        warehouse.table(model.STG_CLIENT).replace,
        staging.deduplicate_clients(extract),
        load_id,
    )
    run_concurrently(warehouse.spark, operator.call, [stage_clients, stage_events])
    return {spec: warehouse.read(spec) for spec in model.SILVER_TABLES}


def report_left_out(extract: DataFrame) -> Row:
    """Log and return the counts of rows with an unknown event type or a missing business key."""
    counts = staging.count_unloadable_rows(extract).first()
    level = logging.WARNING if any(counts) else logging.INFO
    log.log(
        level,
        "%d rows of unknown event type, %d without a client, %d enrollments without an account",
        *counts,
    )
    return counts


def _register_delivery(
    warehouse: Warehouse, delivery_folder: str, load_id: str
) -> None:
    """Associate the load ID with a hash of the file names, sizes and modification times."""
    files = list_delivery_files(warehouse.spark, delivery_folder)
    manifest_hash = hashlib.sha256(repr(files).encode()).hexdigest()
    registry_folder = Folder(
        warehouse.spark, f"{warehouse.root}/control/deliveries/load={load_id}"
    )
    if registry_folder.partition_values("manifest") not in ([], [manifest_hash]):
        raise DeliveryChanged(
            f"{delivery_folder} is not what was landed as {load_id}; give it a new load id"
        )
    if files:
        (registry_folder / f"manifest={manifest_hash}").create()
