"""Job entry points that run the load plans on the tables in a data directory.

The directory is never modified. Each job loads into its own warehouse in the shared checkpoint directory, which
starts either empty or as a working copy of the input star schema, and returns results read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ledgerloom import model
from ledgerloom.analytics.transactions import monthly_transaction_value
from ledgerloom.model import TableSpec
from ledgerloom.operators.frames import union_by_name
from ledgerloom.plans import (
    batch_load,
    dimension_merge,
    gold_load,
    late_clients,
    maintenance,
    master_load,
    rebooking,
)
from ledgerloom.plans.gold_load import GoldLoad
from ledgerloom.plans.monthly_summary import MonthlySummary
from ledgerloom.runtime.scratch import scratch_path
from ledgerloom.sources.archive import restore_files
from ledgerloom.sources.datasets import read_batches, read_extract, read_table
from ledgerloom.sources.tables import replace_table
from ledgerloom.warehouse.staging import stage
from ledgerloom.warehouse.store import Warehouse


def land_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived CSV files unchanged, rejecting malformed files and lines. Returns the landed rows."""
    return master_load.land_files(
        Warehouse.scratch(spark), _restore_delivery(spark, data_dir)
    )


def load_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract into the four staging tables. Returns their rows, tagged with the table name."""
    staged = master_load.stage_extract(
        Warehouse.scratch(spark), read_extract(spark, data_dir)
    )
    tagged = union_by_name(
        df.withColumn("staging_table", lit(spec.name)) for spec, df in staged.items()
    )
    return tagged.select(
        "staging_table",
        *(name for name in model.EXTRACT_COLUMNS if name != "event_type")
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover the full calendar. Returns the inserted rows."""
    return (
        GoldLoad(Warehouse.scratch(spark, data_dir), staged={})
        .run([model.DIM_DATE])
        .added(model.DIM_DATE)
    )


def load_dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract's new clients into the client dimension. Returns the inserted rows."""
    master_load.report_left_out(read_extract(spark, data_dir))
    return _load_table(Warehouse.scratch(spark, data_dir), data_dir, model.DIM_CLIENT)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract's new accounts into the product dimension. Returns the inserted rows."""
    return _load_table(Warehouse.scratch(spark, data_dir), data_dir, model.DIM_PRODUCT)


def ensure_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the Unknown member into the product dimension if it is missing. Returns the dimension."""
    warehouse = Warehouse.scratch(spark, data_dir)
    gold_load.ensure_unknown_member(warehouse)
    return warehouse.read(model.DIM_PRODUCT)


def load_fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract's new transactions against the existing clients and accounts. Returns the inserted rows."""
    return _load_table(
        Warehouse.scratch(spark, data_dir), data_dir, model.FACT_TRANSACTION
    )


def load_fact_crm_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and load the extract's new CRM interactions for existing clients. Returns the inserted rows."""
    return _load_table(
        Warehouse.scratch(spark, data_dir), data_dir, model.FACT_INTERACTION
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extract and load all five Gold tables. Returns row counts per table: before, added and after."""
    warehouse = Warehouse.scratch(spark, data_dir)
    counts_before = _gold_counts(warehouse, "rows_before")
    master_load.load_extract(warehouse, read_extract(spark, data_dir))
    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    counts = counts_before.join(_gold_counts(warehouse, "rows_after"), "table_name")
    return counts.select("table_name", "rows_before", rows_added, "rows_after")


def run_medallion_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the landed extract. Returns the row counts of the Silver and Gold tables."""
    warehouse = Warehouse.scratch(spark)
    master_load.load_extract(warehouse, read_extract(spark, data_dir))
    return warehouse.row_counts([*model.SILVER_TABLES, *model.GOLD_TABLES])


def run_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the archived CSV files. Returns the row counts of all ten tables."""
    return master_load.load_files(
        Warehouse.scratch(spark), _restore_delivery(spark, data_dir)
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop a load between the two fact tables, then resume it from the persisted state.

    Returns each table's row counts before the load, at the interruption and after it, and its distinct key count.
    """
    load_id = "restart-drill"
    interrupted = Warehouse.scratch(spark, data_dir)
    counts_before = _gold_counts(interrupted, "rows_before")
    master_load.load_extract(
        interrupted,
        read_extract(spark, data_dir),
        load_id,
        tables=model.GOLD_TABLES[:-1],
    )
    counts_at_stop = _gold_counts(interrupted, "rows_at_stop")

    resumed = Warehouse(spark, interrupted.root, data_dir)
    master_load.load_extract(resumed, read_extract(spark, data_dir), load_id)
    counts_after = union_by_name(
        resumed.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("rows_after"),
            count_distinct(spec.key).alias("distinct_keys"),
        )
        for spec in model.GOLD_TABLES
    )
    return counts_before.join(counts_at_stop, "table_name").join(
        counts_after, "table_name"
    )


def load_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dated batches to the warehouse, oldest first. Returns a summary of each batch's inserts."""
    return batch_load.load_batches(
        Warehouse.scratch(spark, data_dir), read_batches(spark, data_dir)
    )


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dated batches, upsert clients and accounts, and append facts. Returns the maintenance journal."""
    return maintenance.maintain(
        Warehouse.scratch(spark, data_dir), read_batches(spark, data_dir)
    )


def rebook_unknown_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, then reassign existing transactions from the Unknown member to the newly enrolled accounts.

    Returns the outcome for each transaction that referenced the Unknown member before the load.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    star_before = warehouse.star()
    orphans = star_before.transactions.filter(
        col("product_key") == star_before.unknown_key
    )
    (max_key,) = star_before.transactions.agg(F.max("transaction_key")).first()
    master_load.load_extract(warehouse, read_extract(spark, data_dir))
    rebooking.rebook(
        warehouse,
        read_table(spark, data_dir, model.UNMATCHED_ACCOUNTS),
        copies_above=max_key,
    )
    return rebooking.rebooking_outcomes(warehouse, orphans)


def release_waiting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions before their clients, as a stream does, then load the clients and reprocess the quarantine.

    Returns the facts released from quarantine, without their own surrogate keys.
    """
    spec = model.FACT_TRANSACTION
    warehouse = Warehouse.scratch(spark, data_dir)
    GoldLoad(warehouse, stage(read_extract(spark, data_dir))).run([spec]).run(
        model.DIMENSIONS
    )
    return (
        late_clients.release_quarantined_facts(warehouse)
        .added(spec)
        .select(spec.attributes)
    )


def scd1_upsert_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite changed clients from the extract and insert new ones. Returns the merged dimension."""
    return dimension_merge.upsert_clients(
        Warehouse.scratch(spark, data_dir), read_extract(spark, data_dir)
    )


def merge_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account with the values from its latest batch. Returns the merged dimension."""
    merged = dimension_merge.update_accounts(
        Warehouse.scratch(spark, data_dir), read_batches(spark, data_dir)
    )
    return merged.drop("merge_action")


def extract_to_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the raw extract. Returns the monthly transaction value report."""
    warehouse = Warehouse.scratch(spark)
    tables = [*model.DIMENSIONS, model.FACT_TRANSACTION]
    master_load.load_extract(warehouse, read_extract(spark, data_dir), tables=tables)
    return monthly_transaction_value(warehouse.star())


def refresh_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the existing facts by month, load the extract's transactions and refresh the affected months."""
    warehouse = Warehouse.scratch(spark, data_dir)
    summary = MonthlySummary(warehouse)
    summary.rebuild()
    GoldLoad(warehouse, stage(read_extract(spark, data_dir))).run(
        [model.FACT_TRANSACTION]
    )
    summary.refresh()
    return summary.read()


def write_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction fact table in the Gold layout, partitioned by month. Returns the rows read back."""
    spec = model.FACT_TRANSACTION
    facts = gold_load.repartition_by_month(read_table(spark, data_dir, spec))
    return replace_table(facts, scratch_path(spark, spec.name), ["month_key"]).select(
        spec.columns
    )


def verify_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extract without loading Gold. Returns the row counts of the Silver and existing Gold tables."""
    warehouse = Warehouse.scratch(spark, data_dir)
    master_load.stage_extract(warehouse, read_extract(spark, data_dir))
    return warehouse.row_counts([*model.SILVER_TABLES, *model.GOLD_TABLES])


def _restore_delivery(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_path(spark, "delivery")
    restore_files(read_table(spark, data_dir, model.FILE_LINES), folder)
    return folder


def _load_table(warehouse: Warehouse, data_dir: str, spec: TableSpec) -> DataFrame:
    return (
        GoldLoad(warehouse, stage(read_extract(warehouse.spark, data_dir)))
        .run([spec])
        .added(spec)
    )


def _gold_counts(warehouse: Warehouse, count_column: str) -> DataFrame:
    return warehouse.row_counts(model.GOLD_TABLES).select(
        "table_name", col("row_count").alias(count_column)
    )
