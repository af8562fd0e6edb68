"""Bronze to Silver: split the extract into clients and the three event types, leaving values raw.

Rows from dated batches have a `batch_date` column. When it is present, every downstream step propagates it
and processes each batch separately.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerloom import model
from ledgerloom.functions.events import is_event
from ledgerloom.functions.labels import first_matching_label
from ledgerloom.functions.text import is_blank
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import count_where, max_per_key

# Maps each staging table to its event type.
ROUTES = {
    model.STG_PRODUCT: model.ENROLLMENT,
    model.STG_TRANSACTION: model.TRANSACTION,
    model.STG_INTERACTION: model.CRM_INTERACTION,
}
UNROUTED = "unrouted"


def get_batch_columns(df: DataFrame) -> list[str]:
    """Return the batch columns to select or group by: `batch_date` if present, otherwise an empty list."""
    return ["batch_date"] if "batch_date" in df.columns else []


def with_batch_date(df: DataFrame) -> DataFrame:
    """Add a null `batch_date` column if it is missing, as in an undated extract."""
    return (
        df
        if get_batch_columns(df)
        else df.withColumn("batch_date", lit(None).cast(model.DATE))
    )


def get_batch_dates(batches: DataFrame) -> list[datetime.date]:
    """Return the sorted, distinct batch dates. Collects at most one row per day, regardless of batch size."""
    return sorted(
        row.batch_date for row in batches.select("batch_date").distinct().collect()
    )


def deduplicate_clients(extract: DataFrame) -> DataFrame:
    """Return one row per non-blank raw client number, with the maximum raw value of each attribute."""
    client_rows = extract.filter(~is_blank("client_number"))
    return max_per_key(
        client_rows,
        ["client_number", *get_batch_columns(extract)],
        model.CLIENT_ATTRIBUTES,
    )


def route(extract: DataFrame, table: TableSpec) -> DataFrame:
    """Return all rows of the staging table's event type, including duplicates and blank keys."""
    return extract.filter(is_event(ROUTES[table])).select(
        *table.columns, *get_batch_columns(extract)
    )


def staging_table() -> Column:
    """Return the row's staging table name, or `unrouted` if its event type is missing or unknown."""
    return first_matching_label(
        {table.name: is_event(event_type) for table, event_type in ROUTES.items()},
        UNROUTED,
    ).alias("staging_table")


def route_events(extract: DataFrame) -> DataFrame:
    """Tag each row with its staging_table. Columns that no event table uses are nulled except on unrouted rows."""
    is_unrouted = col("staging_table") == UNROUTED
    unrouted_only_columns = {
        name: when(is_unrouted, col(name))
        for name in ("event_type", *model.CLIENT_ATTRIBUTES)
    }
    return extract.select(*model.EXTRACT_COLUMNS, staging_table()).withColumns(
        unrouted_only_columns
    )


def stage(extract: DataFrame) -> dict[TableSpec, DataFrame]:
    """Split the extract into the four staging tables."""
    return {
        model.STG_CLIENT: deduplicate_clients(extract),
        **{table: route(extract, table) for table in ROUTES},
    }


def count_unloadable_rows(extract: DataFrame) -> DataFrame:
    """Return a single row with counts of records that have an unknown event type or a missing business key."""
    conditions = {
        "unrouted_rows": ~is_event(*model.EVENT_TYPES),
        "blank_client_rows": is_blank("client_number"),
        "blank_account_enrollments": is_event(model.ENROLLMENT)
        & is_blank("account_number"),
    }
    return count_where(extract, conditions)
