"""Iterative per-group outlier trimming that scales to groups of any size."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerloom.operators.frames import frequencies, union_by_name
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize

# Maximum number of distinct values per group held in memory at once, at 32 bytes each.
BAND_SIZE = 250_000

_TOTAL = DecimalType(38, 0)
# Scan accumulator: statistics for the retained values, and the upper bound applied by the current iteration.
_STATE_SCHEMA = "struct<kept_rows long, kept_total decimal(38), largest_kept long, ceiling long, steps int, settled boolean>"


def trim_outliers_iteratively(
    df: DataFrame, key: str, value_col: str, factor: int, band_size: int = BAND_SIZE
) -> DataFrame:
    """Repeatedly remove positive values of at least `factor` times their group's mean until no outliers remain.

    Keys must be non-null and values must be non-negative integers. Returns per key: kept_rows, removed_rows,
    kept_total, largest_kept, and `steps`, the number of iterations that removed rows.

    The largest values are removed first, so one descending scan can run any number of iterations without
    a Spark job for each. A scan covers a band below the largest retained value: all values for a small
    group, or a range of `band_size` integers for a large one, which bounds the number of distinct values.
    A group that has not converged by the end of its band continues in another pass.
    """
    if factor <= 1:
        raise ValueError("a factor of 1 or less would remove every value")
    histogram = materialize(
        frequencies(df, [key, col(value_col).alias("value")], "copies"), "histogram"
    )
    totals = histogram.groupBy(key).agg(
        F.sum("copies").alias("kept_rows"),
        F.sum(_weighted_value(col("value"), col("copies"))).alias("kept_total"),
        F.max("value").alias("largest_kept"),
    )
    has_outlier = col("largest_kept") > col("ceiling")
    groups = totals.withColumn(
        "ceiling", _upper_bound(col("kept_total"), col("kept_rows"), factor)
    ).withColumns(
        {
            "all_rows": col("kept_rows"),
            "steps": has_outlier.cast("int"),
            "settled": ~has_outlier,
        }
    )
    converged_dfs = []
    while True:
        groups = materialize(groups, "clipped-groups")
        converged_dfs.append(groups.filter("settled"))
        pending_df = groups.filter(~col("settled")).select(
            key, "all_rows", "ceiling", "steps"
        )
        if pending_df.isEmpty():
            break
        groups = _process_band(histogram, pending_df, key, factor, band_size)
    removed_rows = (col("all_rows") - col("kept_rows")).alias("removed_rows")
    return union_by_name(converged_dfs).select(
        key, "kept_rows", removed_rows, "kept_total", "largest_kept", "steps"
    )


def _process_band(
    histogram: DataFrame, groups: DataFrame, key: str, factor: int, band_size: int
) -> DataFrame:
    """Finish each group's current iteration by dropping values above `ceiling`, then scan the next band."""
    value = col("value")
    frequency = col("copies")
    upper_bound = col("ceiling")
    in_band = (col("all_rows") <= band_size) | (value > upper_bound - band_size)
    remaining_df = (
        skew_safe_join(histogram, groups, [key])
        .filter(value <= upper_bound)
        .groupBy(groups.columns)
        .agg(
            F.sum(frequency).alias("kept_rows"),
            F.sum(_weighted_value(value, frequency)).alias("kept_total"),
            collect_list(when(in_band, struct(value, frequency))).alias("band"),
            F.max(when(~in_band, value)).alias("next_value"),
        )
    )
    # End the scan by looking ahead to the next value below the band. Either the group converges or the
    # upper bound drops below that value, so every pass makes progress, even if its band is empty.
    look_ahead = struct(
        col("next_value").alias("value"), lit(0).cast("long").alias("copies")
    )
    entries = array_append(sort_array("band", asc=False), look_ahead)
    initial_state = struct(
        "kept_rows", "kept_total", lit(None), "ceiling", "steps", lit(False)
    ).cast(_STATE_SCHEMA)
    final_state = aggregate(entries, initial_state, partial(_update_state, factor))
    return remaining_df.select(key, "all_rows", inline(array(final_state)))


def _update_state(factor: int, state: Column, entry: Column) -> Column:
    """Return the next state: remove the largest retained value if it is an outlier, or mark the group converged."""
    starts_iteration = entry.value <= state.ceiling
    new_upper_bound = _upper_bound(state.kept_total, state.kept_rows, factor)
    converged_state = state.withField("largest_kept", entry.value).withField(
        "settled", lit(True)
    )
    trimmed_state = (
        state.withField("kept_rows", state.kept_rows - entry.copies)
        .withField(
            "kept_total", state.kept_total - _weighted_value(entry.value, entry.copies)
        )
        .withField(
            "ceiling", when(starts_iteration, new_upper_bound).otherwise(state.ceiling)
        )
        .withField("steps", state.steps + starts_iteration.cast("int"))
    )
    return (
        when(state.settled, state)
        .when(entry.value <= new_upper_bound, converged_state)
        .otherwise(trimmed_state)
    )


def _weighted_value(value: Column, frequency: Column) -> Column:
    return value.cast(_TOTAL) * frequency


def _upper_bound(total: Column, row_count: Column, factor: int) -> Column:
    """Return the largest integer below `factor` times the mean, with a minimum of 0 so zeros are never removed."""
    return greatest(call_function("div", total * factor - 1, row_count), lit(0))
