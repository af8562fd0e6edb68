"""Read data folders with one `NAME.parquet` file or folder per table, the layout used by deliveries and exports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.model import BATCHES, EXTRACT, TableSpec


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed extract as raw strings, one row per event."""
    return read_table(spark, data_dir, EXTRACT)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered batches: extract rows with their batch_date."""
    return read_table(spark, data_dir, BATCHES)
