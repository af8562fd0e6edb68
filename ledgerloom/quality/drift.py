"""Detect data drift: valid batches that deviate from earlier ones, for example after a source system change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, sqrt

from ledgerloom import model
from ledgerloom.functions.events import is_event
from ledgerloom.functions.money import percentage
from ledgerloom.profiling.counts import all_checks


def batch_drift(
    batches: DataFrame, lookback: int = 8, z: float = 4.0, factor: int = 2
) -> DataFrame:
    """Compare each batch's failure rate per check with a baseline from the previous `lookback` batches.

    A rate is flagged as `drifted` if it rose or fell by at least `factor` and a two-proportion z-test puts the
    change above `z` standard errors. The test alone would flag minor fluctuations in large batches, and the
    factor alone would flag noise in small ones.
    """
    checks = {**all_checks(), "unknown_event_type": ~is_event(*model.EVENT_TYPES)}
    baseline_window = (
        Window.partitionBy("measure").orderBy("batch_date").rowsBetween(-lookback, -1)
    )
    counts = (
        batches.groupBy("batch_date")
        .agg(
            count("*").alias("total_rows"),
            *(count_if(check).alias(name) for name, check in checks.items())
        )
        .unpivot(["batch_date", "total_rows"], list(checks), "measure", "failing_rows")
        .withColumn("earlier_total", F.sum("total_rows").over(baseline_window))
        .withColumn("earlier_failing", F.sum("failing_rows").over(baseline_window))
    )

    failing = col("failing_rows")
    total = col("total_rows")
    baseline_failing = col("earlier_failing")
    baseline_total = col("earlier_total")
    rate = failing / total
    baseline = baseline_failing / baseline_total
    pooled_rate = (failing + baseline_failing) / (total + baseline_total)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / total + 1 / baseline_total))
    drifted = (F.abs(rate - baseline) > z * std_error) & (
        (rate >= factor * baseline) | (baseline >= factor * rate)
    )
    return counts.select(
        "batch_date",
        "measure",
        "total_rows",
        "failing_rows",
        percentage(failing, total).alias("failing_pct"),
        percentage(baseline_failing, baseline_total).alias("usual_pct"),
        coalesce(drifted, lit(False)).alias("drifted"),
    )
