"""Approximate profiling of very large extracts, using fixed-size sketches to avoid shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.sketches import distinct_sketch
from ledgerloom.functions.text import trim_columns_to_null
from ledgerloom.operators.frames import frequencies

# Per-partition sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_partial_stats(name: str) -> Column:
        return struct(
            count(name).alias("values"), distinct_sketch(name).alias("sketch")
        ).alias(name)

    def merge_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(col(name)["values"]), lit(0)).alias("non_null_rows"),
            hll_sketch_estimate(hll_union_agg(col(name)["sketch"])).alias(
                "distinct_estimate"
            ),
        )

    # Hash the values so the sketch accepts any data type and counts empty strings, which it would otherwise ignore.
    hashes = (
        when(col(name).isNotNull(), xxhash64(name)).alias(name) for name in df.columns
    )
    grouped = df.select(
        *hashes, (spark_partition_id() % MERGE_GROUPS).alias("_group")
    ).groupBy("_group")
    merged_df = grouped.agg(*map(build_partial_stats, df.columns)).agg(
        array(*map(merge_stats, df.columns)).alias("columns")
    )
    return merged_df.select(inline("columns"))


def find_heavy_hitters(
    extract: DataFrame,
    columns: Sequence[str] = ("client_number", "account_number"),
    min_support: float = 0.01,
) -> DataFrame:
    """Return row counts for trimmed values that make up at least `min_support` of their column's non-blank values.

    A frequent-items sketch yields at most 2 / min_support candidates per column, with no false negatives. A
    second pass counts only those candidates to remove false positives.
    """
    keys_df = extract.select(trim_columns_to_null(*columns))
    candidates = keys_df.freqItems(list(columns), support=min_support / 2).first()

    # Blanks are already null, so the empty string is a safe sentinel for all non-candidates.
    def mask_non_candidates(name: str, values: list[str | None]) -> Column:
        key = col(name)
        return (
            when(key.isNull() | key.isin([value for value in values if value]), key)
            .otherwise("")
            .alias(name)
        )

    values_df = keys_df.select(*map(mask_non_candidates, columns, candidates))
    values_df = values_df.unpivot(
        [], list(columns), "column_name", "key_value"
    ).dropna()
    return (
        frequencies(values_df, ["column_name", "key_value"], "rows_estimate")
        .withColumn(
            "column_rows",
            F.sum("rows_estimate").over(Window.partitionBy("column_name")),
        )
        .filter(
            (col("key_value") != "")
            & (col("rows_estimate") / col("column_rows") >= min_support)
        )
    )
