"""Entry points that backfill the streaming jobs from the dated batches in a data folder.

Batches are delivered to an inbox in chunks. The job stops after each chunk and restarts from its
checkpoint. The inbox, checkpoints and tables are all stored in the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.runtime.scratch import scratch_path
from ledgerloom.sources.datasets import read_batches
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


def stream_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming rows to staging tables and return the row count and date range per batch and table."""
    return _backfill(EventRouter(spark, scratch_path(spark, "routing")), data_dir)


def stream_client_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each client's latest contact details and location, and return the resulting view."""
    return _backfill(ContactView(spark, scratch_path(spark, "contacts")), data_dir)


def stream_crm_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming CRM interactions and return all stored interactions."""
    return _backfill(
        InteractionLog(spark, scratch_path(spark, "interactions")), data_dir
    )


def stream_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming transactions into a shallow clone of the warehouse and return the inserted facts."""
    return _backfill(TransactionLoader(Warehouse.scratch(spark, data_dir)), data_dir)


def stream_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return monthly totals by transaction type, including late rows and ignoring redelivered ones."""
    return _backfill(
        MonthlyTotals(spark, scratch_path(spark, "monthly-totals")), data_dir
    )


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming transactions of at least three times their account's historical mean."""
    return _backfill(
        SpikeAlerts(Star.open(spark, data_dir), scratch_path(spark, "alerts")), data_dir
    )


def stream_lifecycle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return each existing client's last transaction date and lifecycle segment."""
    return _backfill(
        LifecycleTracker(Star.open(spark, data_dir), scratch_path(spark, "lifecycle")),
        data_dir,
    )


def _backfill(job: DeliveryJob, data_dir: str) -> DataFrame:
    inbox = Inbox(job.spark, scratch_path(job.spark, "inbox"), job.columns)
    return job.backfill(inbox, read_batches(job.spark, data_dir))
