"""Route streaming events to staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom import model
from ledgerloom.functions.dates import parse_date
from ledgerloom.runtime.files import Folder
from ledgerloom.sources.tables import empty_dataframe
from ledgerloom.streaming.inbox import DeliveryJob
from ledgerloom.warehouse import staging

ROUTED_SCHEMA = model.with_columns(model.BATCHES.schema, staging_table=model.TEXT)


class EventRouter(DeliveryJob):
    """Appends each row unchanged to the staging table for its event type, or to `unrouted` if none matches.

    The tables are `staging/staging_table=NAME` partitions of a single sink, so each delivery is read once. The
    file sink's commit log guarantees exactly-once appends.
    """

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = stream_df.select("*", staging.staging_table()).writeStream.partitionBy(
            "staging_table"
        )
        return {
            "staging": writer.format("parquet").option("path", f"{self.folder}/staging")
        }

    def read(self, table_name: str | None = None) -> DataFrame:
        """Read the committed rows of the given table, or of all four tables by default."""
        folder = Folder(self.spark, self.folder) / "staging"
        if not folder.exists():
            return empty_dataframe(self.spark, ROUTED_SCHEMA)
        df = self.spark.read.schema(ROUTED_SCHEMA).parquet(folder.path)
        return df.filter(col("staging_table") == table_name) if table_name else df

    def result(self) -> DataFrame:
        """Return the row count and range of valid event dates per batch and table."""
        return (
            self.read()
            .withColumn("day", parse_date("event_date"))
            .groupBy("batch_date", "staging_table")
            .agg(
                count("*").alias("row_count"),
                F.min("day").alias("first_event_date"),
                F.max("day").alias("last_event_date"),
            )
        )
