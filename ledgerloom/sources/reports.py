"""Write reports as folders with one table per result."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.runtime.scratch import scratch_scope
from ledgerloom.runtime.session import run_concurrently
from ledgerloom.sources.tables import replace_table


def write_report(
    spark: SparkSession, folder: str, results: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Compute the results concurrently, replace their tables, and return the written tables by name."""

    def write_result(name: str) -> DataFrame:
        with scratch_scope():
            return replace_table(results[name](), f"{folder}/{name}")

    return dict(zip(results, run_concurrently(spark, write_result, results)))
