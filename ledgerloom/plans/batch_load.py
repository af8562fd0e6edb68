"""Incremental loading of dated, overlapping batches."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit

from ledgerloom import model
from ledgerloom.operators.frames import union_by_name
from ledgerloom.plans.gold_load import GoldLoad
from ledgerloom.sources.tables import Table
from ledgerloom.warehouse.staging import get_batch_dates, stage
from ledgerloom.warehouse.store import Warehouse

_TABLES_BY_METRIC = {
    "clients_added": model.DIM_CLIENT,
    "accounts_added": model.DIM_PRODUCT,
    "transactions_added": model.FACT_TRANSACTION,
    "interactions_added": model.FACT_INTERACTION,
}
JOURNAL_SCHEMA = model.schema_of(
    batch_date=model.DATE, **dict.fromkeys(_TABLES_BY_METRIC, model.LONG)
)


def batch_journal(warehouse: Warehouse) -> Table:
    """Return the journal table, which has one row of insert counts per completed batch."""
    return Table(
        warehouse.spark, f"{warehouse.root}/control/batch_journal", JOURNAL_SCHEMA
    )


def load_batches(
    warehouse: Warehouse, batches: DataFrame, batches_per_pass: int = 31
) -> DataFrame:
    """Load the batches not yet in the journal, oldest first, and return the journal.

    Each batch sees the rows added by earlier ones. A backlog is still loaded `batches_per_pass` at a time,
    so the comparison with existing facts runs once per pass instead of once per batch. A batch is journaled
    only after its last table is written, so an interrupted run resumes from the first incomplete batch.
    """
    journal = batch_journal(warehouse)
    completed_dates = set(get_batch_dates(journal.read()))
    pending_dates = [
        batch_date
        for batch_date in get_batch_dates(batches)
        if batch_date not in completed_dates
    ]
    for start in range(0, len(pending_dates), batches_per_pass):
        dates = pending_dates[start : start + batches_per_pass]
        load_id = f"{len(dates)}-batches-{dates[0]}-to-{dates[-1]}"
        GoldLoad(
            warehouse,
            stage(batches.filter(col("batch_date").isin(dates))),
            load_id,
            dates,
            completed_dates,
        ).run()
        journal.append(_count_added_rows(warehouse, dates), load_id)
    return journal.read()


def _count_added_rows(
    warehouse: Warehouse, dates: Sequence[datetime.date]
) -> DataFrame:
    """Count the rows added per batch, reading the target tables to include writes from interrupted runs."""
    batch_dates_df = warehouse.spark.range(1).select(
        explode(lit(list(dates))).alias("batch_date")
    )
    added_dfs = (
        warehouse.table(spec)
        .read_written()
        .select("batch_date", lit(metric).alias("measure"))
        for metric, spec in _TABLES_BY_METRIC.items()
    )
    return (
        union_by_name([batch_dates_df, *added_dfs])
        .filter(col("batch_date").isin(list(dates)))
        .groupBy("batch_date")
        .agg(
            *(
                count_if(col("measure") == metric).alias(metric)
                for metric in _TABLES_BY_METRIC
            )
        )
    )
