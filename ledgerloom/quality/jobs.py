"""Data quality jobs for the tables in a data directory. Any writes go to the checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import model
from ledgerloom.quality import constraints, drift, findings, reconciliation
from ledgerloom.quality.gate import BatchValidator
from ledgerloom.runtime.scratch import scratch_path
from ledgerloom.sources.datasets import read_batches, read_extract, read_table
from ledgerloom.warehouse.staging import stage
from ledgerloom.warehouse.star import Star


def gate_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept only fully valid batches, record rejection reasons and return the validation results."""
    return BatchValidator(spark, scratch_path(spark, "gate")).admit(
        read_batches(spark, data_dir)
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's rates of missing and unparseable values, and flag drift from previous batches."""
    return drift.batch_drift(read_batches(spark, data_dir))


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every column of the five warehouse tables against its unique, foreign key and not-null constraints."""
    return constraints.audit_warehouse(Star.open(spark, data_dir).read)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every declared constraint and column width in the staged extract and the warehouse."""
    tables = stage(read_extract(spark, data_dir))
    tables.update(
        {spec: read_table(spark, data_dir, spec) for spec in model.GOLD_TABLES}
    )
    return constraints.constraint_report(tables, tables.get)


def flag_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract into passed and flagged rows, and return the flagged rows with their findings."""
    review_df, _ = findings.split_for_review(
        read_extract(spark, data_dir), scratch_path(spark, "findings")
    )
    return review_df


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extract's transactions against the warehouse, by outcome and month."""
    return reconciliation.transaction_outcomes(
        read_extract(spark, data_dir), Star.open(spark, data_dir)
    )


def late_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose transactions arrived before their enrollment."""
    return reconciliation.late_enrollments(
        read_batches(spark, data_dir), Star.open(spark, data_dir).accounts
    )
