"""Shared helpers for reshaping and aggregating DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table of strings and numbers in the query plan, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def frequencies(
    df: DataFrame, columns: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Count the rows for each combination of values, including nulls."""
    return df.groupBy(*columns).agg(count("*").alias(count_col))


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in one pass, returning a single row."""
    return df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def unpivot_columns(df: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Unpivot all columns into name/value rows."""
    return df.unpivot([], df.columns, name_col, value_col)


def max_per_key(
    df: DataFrame, keys: Sequence[Column | str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum non-null value of each attribute.

    Row order and duplicates do not affect the result. An output row may combine values from several input rows.
    """
    return df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in attributes))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark keeps one candidate per key in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def shuffle_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the small output of an expensive stage without recomputing the stage.

    `orderBy` reads its input twice, first to sample range boundaries. Shuffling beforehand lets the
    second read reuse the shuffle output.
    """
    return df.repartition(xxhash64(*df.columns)).orderBy(*order_by)
