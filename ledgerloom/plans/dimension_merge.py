"""Dimension table merges. Readers see the previous version until a merge publishes the new one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledgerloom import model
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import first_per_key
from ledgerloom.plans.gold_load import extend_date_dimension
from ledgerloom.quality.constraints import require_valid
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse import cleaning, dimensions, merges
from ledgerloom.warehouse.quarantine import accepted
from ledgerloom.warehouse.staging import get_batch_columns, route
from ledgerloom.warehouse.store import Warehouse


def upsert_clients(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Overwrite changed clients and insert new ones (SCD Type 1). Return all clients with their merge action.

    If the extract contains dated batches, each client takes its values from the latest batch that includes it.
    """
    spec = model.DIM_CLIENT
    extend_date_dimension(warehouse)
    # Client attributes repeat on every event. Duplicates affect neither survivorship nor the quarantine, so read
    # the extract once and deduplicate it before sorting by client and looking up rejected rows.
    raw_df = extract.select(*model.STG_CLIENT.columns, *get_batch_columns(extract))
    raw_df = materialize(raw_df.distinct(), "stated-clients")
    validated_df = dimensions.validate_clients(
        cleaning.clean_clients(raw_df), warehouse.calendar
    )
    validated_df = materialize(validated_df, "incoming-clients")
    rejected_df = dimensions.get_rejected_raw_rows(raw_df, validated_df, spec)
    warehouse.quarantine(spec).add(rejected_df, model.STG_CLIENT.columns)
    incoming_df = accepted(validated_df)
    if get_batch_columns(incoming_df):
        incoming_df = first_per_key(
            incoming_df, [spec.business_key], [desc("batch_date")]
        )
    merged_df = merges.merge_clients(incoming_df, warehouse.table(spec).read())
    _publish(warehouse, spec, merged_df)
    return merged_df.select(*spec.columns, "previous_key", "merge_action")


def update_accounts(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Update accounts to their latest state in `batches`. Return all accounts with their merge action."""
    spec = model.DIM_PRODUCT
    staged_df = route(batches, model.STG_PRODUCT)
    enrollments = cleaning.clean_enrollments(staged_df).filter(
        col("account_number") != model.UNKNOWN_ACCOUNT
    )
    validated_df = materialize(
        dimensions.validate_accounts(enrollments), "incoming-accounts"
    )
    warehouse.quarantine(spec).add(
        dimensions.get_rejected_raw_rows(staged_df, validated_df, spec),
        model.STG_PRODUCT.columns,
    )
    merged_df = merges.merge_accounts(
        accepted(validated_df), warehouse.table(spec).read()
    )
    _publish(warehouse, spec, merged_df)
    return merged_df.select(
        *spec.columns, "source_batch", "previous_key", "merge_action"
    )


def _publish(warehouse: Warehouse, spec: TableSpec, merged_df: DataFrame) -> None:
    """Validate and publish a new version if any row changed. Existing violations in unchanged rows do not block it."""
    is_changed = col("merge_action") != "unchanged"
    if not merged_df.filter(is_changed).isEmpty():
        require_valid(
            spec,
            merged_df.filter(is_changed),
            warehouse.read,
            merged_df.filter(~is_changed),
            warehouse.check_widths,
        )
        warehouse.table(spec).replace(merged_df)
