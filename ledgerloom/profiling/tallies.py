"""Measures that support partial aggregation, so multiple profiles can share one scan of the extract.

Most profiles only roll up these measures, so they return the same result for the raw extract and for a
pre-aggregated extract that retains their grouping columns.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

_MEASURE_PREFIX = "tally_"


class Measure(NamedTuple):
    """A row-level expression and an aggregate function that combines either row values or partial aggregates."""

    value: Column
    combine: Callable[[Column], Column]


def count_measure(condition: Column | None = None) -> Measure:
    """Build a measure that counts rows, optionally filtered by `condition`."""
    indicator = lit(1) if condition is None else when(condition, 1)
    return Measure(indicator, lambda counts: coalesce(F.sum(counts), lit(0)))


def aggregate_extract(
    extract: DataFrame, group_columns: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Pre-aggregate the extract by `group_columns`, computing each measure and a `rows` count per group."""
    measures = {**measures, "rows": count_measure()}
    return extract.groupBy(*group_columns).agg(
        *(
            agg_fn(value).alias(_MEASURE_PREFIX + name)
            for name, (value, agg_fn) in measures.items()
        )
    )


def totals(df: DataFrame, measures: Mapping[str, Measure]) -> list[Column]:
    """Build a named aggregate expression per measure, for a raw extract or one pre-aggregated with those measures."""
    return [
        agg_fn(col(_MEASURE_PREFIX + name) if _is_aggregated(df) else value).alias(name)
        for name, (value, agg_fn) in measures.items()
    ]


def row_total(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate that counts the extract rows represented by `df`, optionally filtered by `condition`."""
    weight = col(_MEASURE_PREFIX + "rows") if _is_aggregated(df) else lit(1)
    return coalesce(
        F.sum(weight if condition is None else when(condition, weight)), lit(0)
    )


def row_frequencies(
    df: DataFrame, group_columns: Sequence[str], count_column: str
) -> DataFrame:
    """Count the extract rows for each combination of values in `group_columns`."""
    return df.groupBy(*group_columns).agg(row_total(df).alias(count_column))


def _is_aggregated(df: DataFrame) -> bool:
    return _MEASURE_PREFIX + "rows" in df.columns
