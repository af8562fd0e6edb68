"""The input folder for deliveries and the base class for streaming jobs that consume it."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom import model
from ledgerloom.sources.tables import Table
from ledgerloom.warehouse.staging import get_batch_dates


class Inbox:
    """A streaming file source. Deliveries are published by atomic rename, so a micro-batch never sees a partial one.

    An inbox used by a single job only needs to store the extract `columns` that the job reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = model.EXTRACT_COLUMNS,
    ):
        self.table = Table(spark, folder, _delivery_schema(columns))

    def deliver(self, batches_df: DataFrame, delivery_id: str) -> None:
        """Publish one or more complete batches, after all earlier ones. Idempotent per `delivery_id`."""
        self.table.append(batches_df, delivery_id)

    def stream(self, columns: Sequence[str]) -> DataFrame:
        """Stream the inbox, declaring only batch_date and `columns` because Spark does not prune streaming columns."""
        folder = self.table.version_folder()
        folder.create()
        reader = self.table.spark.readStream.schema(_delivery_schema(columns))
        # With the default maxFileAge, Spark skips files more than a week older than the newest it has seen.
        return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            folder.path
        )


class DeliveryJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under one folder."""

    # The extract columns that the job reads.
    columns: Sequence[str] = model.EXTRACT_COLUMNS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, inbox: Inbox, **trigger) -> list[StreamingQuery]:
        """Start the queries, resuming from checkpoints. `trigger` is passed to Spark, e.g. processingTime="1 hour"."""
        return [
            sink.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, sink in self.sinks(inbox.stream(self.columns)).items()
        ]

    def catch_up(self, inbox: Inbox) -> None:
        """Process all available data, then stop."""
        queries = self.start(inbox, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def backfill(
        self, inbox: Inbox, batches_df: DataFrame, num_chunks: int = 2
    ) -> DataFrame:
        """Deliver and process archived batches one chunk at a time, oldest first, and return the result."""
        dates = get_batch_dates(batches_df)
        chunk_size = max(1, math.ceil(len(dates) / num_chunks))
        for offset in range(0, len(dates), chunk_size):
            min_date = dates[offset]
            max_date = dates[offset : offset + chunk_size][-1]
            inbox.deliver(
                batches_df.filter(col("batch_date").between(min_date, max_date)),
                f"{min_date}-to-{max_date}",
            )
            self.catch_up(inbox)
        return self.result()


def _delivery_schema(columns: Sequence[str]) -> StructType:
    return StructType([model.BATCHES.schema[name] for name in ("batch_date", *columns)])
