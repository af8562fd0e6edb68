"""Fault injection helpers that simulate job crashes and lost shuffle output."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from ledgerloom.runtime.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before_publishing(table: str) -> Iterator[None]:
    """Crash after rows are staged but before they are published to a path containing `table`."""
    original_rename = Folder.rename_to

    def rename_or_crash(source: Folder, target: Folder) -> None:
        if f"/{table}/" in target.path:
            raise SimulatedCrash(target.path)
        original_rename(source, target)

    with patch.object(Folder, "rename_to", rename_or_crash):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all completed shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_outputs_periodically() -> None:
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    injector_thread = threading.Thread(target=drop_outputs_periodically)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
