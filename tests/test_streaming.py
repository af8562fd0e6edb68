"""Check that streaming jobs recover from crashes before publishing output and before committing a checkpoint."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ledgerloom import model
from ledgerloom.sources.datasets import read_batches
from ledgerloom.streaming import sql
from ledgerloom.streaming.clients import ContactView, LifecycleTracker
from ledgerloom.streaming.inbox import DeliveryJob, Inbox
from ledgerloom.streaming.interactions import InteractionLog
from ledgerloom.streaming.routing import EventRouter
from ledgerloom.streaming.transactions import (
    MonthlyTotals,
    SpikeAlerts,
    TransactionLoader,
)
from ledgerloom.warehouse.star import Star
from ledgerloom.warehouse.store import Warehouse
from tests.builders import batches, crm_event, day, payment
from tests.comparison import assert_matches_sql, to_multiset, to_tuples
from tests.failures import crash_before_publishing

# Job name -> (job factory, last table it publishes, SQL for the expected final result).
JOBS = {
    "router": (
        lambda spark, _, job_dir: EventRouter(spark, job_dir),
        None,
        sql.STREAM_ROUTE_EVENTS,
    ),
    "contacts": (
        lambda spark, _, job_dir: ContactView(spark, job_dir),
        "contacts",
        sql.STREAM_CLIENT_UPSERT,
    ),
    "log": (
        lambda spark, _, job_dir: InteractionLog(spark, job_dir),
        "interactions",
        sql.STREAM_CRM_DEDUP,
    ),
    "totals": (
        lambda spark, _, job_dir: MonthlyTotals(spark, job_dir),
        "totals",
        sql.STREAM_MONTHLY_VALUE,
    ),
    "loader": (
        lambda spark, data_dir, job_dir: TransactionLoader(
            Warehouse(spark, job_dir, data_dir)
        ),
        "gold/fact_transaction",
        sql.STREAM_LOAD_TRANSACTIONS,
    ),
    "alerts": (
        lambda spark, data_dir, job_dir: SpikeAlerts(
            Star.open(spark, data_dir), job_dir
        ),
        "alerts",
        sql.STREAM_SPIKE_ALERTS,
    ),
    "lifecycle": (
        lambda spark, data_dir, job_dir: LifecycleTracker(
            Star.open(spark, data_dir), job_dir
        ),
        "recency",
        sql.STREAM_LIFECYCLE_STATE,
    ),
}


def delete_checkpoint_commit(job: DeliveryJob, batch_id: int) -> None:
    """Delete a micro-batch's commit files to simulate a crash just after its output was written."""
    commit_files = Path(job.folder).glob("progress/*/commits/*")
    batch_commit_files = [
        path
        for path in commit_files
        if path.name in (f"{batch_id}", f".{batch_id}.crc")
    ]
    assert batch_commit_files
    for commit_file in batch_commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, name
):
    make_job, last_table, expected_sql = JOBS[name]
    inbox = Inbox(spark, tmp_path / "inbox")
    batches_df = read_batches(spark, awkward_data)
    is_first_batch = col("batch_date") == day("2025-09-03")

    def restart_job() -> DeliveryJob:
        return make_job(spark, awkward_data, str(tmp_path / "job"))

    restart_job().catch_up(inbox)
    inbox.deliver(batches_df.filter(is_first_batch), "first")
    if last_table:
        with crash_before_publishing(last_table), pytest.raises(
            StreamingQueryException
        ):
            restart_job().catch_up(inbox)
    restart_job().catch_up(inbox)
    delete_checkpoint_commit(restart_job(), 0)

    inbox.deliver(batches_df.filter(is_first_batch), "first")
    inbox.deliver(batches_df.filter(~is_first_batch), "rest")
    restart_job().catch_up(inbox)
    assert_matches_sql(restart_job().result(), expected_sql, awkward_data)


def test_router_uses_single_query_for_all_events(spark, tmp_path):
    router = EventRouter(spark, tmp_path / "job")
    assert (
        len(router.sinks(Inbox(spark, tmp_path / "inbox").stream(router.columns))) == 1
    )


def test_contact_view_handles_out_of_order_and_split_batches(spark, tmp_path):
    job = ContactView(spark, tmp_path / "job")
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.deliver(
        batches(spark, {"2025-01-08": [payment(city="Bay")]}), "part of the newer batch"
    )
    job.catch_up(inbox)
    remaining_batches = {
        "2025-01-08": [payment(city=" Zed")],
        "2025-01-01": [payment(city="Zzz", province="North")],
    }
    inbox.deliver(batches(spark, remaining_batches), "the rest")
    job.catch_up(inbox)
    assert to_tuples(job.result(), "city", "province", "first_batch", "last_batch") == [
        ("Bay", None, day("2025-01-01"), day("2025-01-08"))
    ]


def test_running_job_processes_new_batches_and_quarantines_invalid_rows(
    spark, tmp_path
):
    job = InteractionLog(spark, tmp_path / "job")
    inbox = Inbox(spark, tmp_path / "inbox")
    rows_by_batch = {
        "2025-01-01": [crm_event(), crm_event(client=None)],
        "2026-12-01": [
            crm_event(resolved_flag="y"),
            crm_event(event_date="2062-05-14"),
        ],
    }
    [query] = job.start(inbox, processingTime="0 seconds")
    try:
        for batch_date, rows in rows_by_batch.items():
            inbox.deliver(batches(spark, {batch_date: rows}), batch_date)
            query.processAllAvailable()
            assert to_tuples(job.result()) == [
                ("C1", day("2024-03-05"), "Call", "Query", "Y")
            ]
    finally:
        query.stop()
    assert to_multiset(job.quarantine.read(), "reason") == {
        ("no_client",): 1,
        ("bad_date",): 1,
    }


def test_streamed_facts_get_unique_keys_and_rejected_rows_are_quarantined(
    spark, awkward_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", awkward_data)
    rows_by_batch = {
        "2025-01-01": [payment(), payment(), payment("stranger")],
        "2026-07-08": [payment(event_date="2026-07-01")],
    }
    inserted_df = TransactionLoader(warehouse).backfill(
        Inbox(spark, tmp_path / "inbox"), batches(spark, rows_by_batch)
    )
    assert inserted_df.count() == warehouse.star().dated(inserted_df).count() == 3
    assert (
        max(
            to_multiset(
                warehouse.read(model.FACT_TRANSACTION), "transaction_key"
            ).values()
        )
        == 1
    )
    assert to_tuples(warehouse.quarantine(model.FACT_TRANSACTION).read(), "reason") == [
        ("client_not_stored",)
    ]
