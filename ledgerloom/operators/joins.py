"""Joins that handle data skew by salting hot keys.

If either side's input is under Spark's broadcast threshold, a regular join is used. Otherwise each hot key
gets salt buckets in proportion to its share of the rows, and its matching rows are replicated once per bucket.
Adaptive query execution (AQE) is not sufficient: it does not optimize a skewed join when one side is an
aggregate on the join key, as most lookups are.

Spark estimates each side's size from its compressed files, however many rows they expand to, and builds a broadcast
in one process. For inputs much larger than their files, `may_broadcast=False` salts and shuffles at any size.
"""

import math
import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ledgerloom.operators.frames import literal_table, shuffle_partitions
from ledgerloom.runtime.files import Folder

# A key is hot once it fills this fraction of an average shuffle partition, giving at most four per partition.
HOT_PARTITION_SHARE = 0.25
# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the result.
SAMPLE_FRACTION = 0.02
# Salt buckets per shuffle partition for a key that holds all rows; more than one evens out hash collisions.
SALTS_PER_PARTITION = 16


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    weight: str | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` that has few rows per key.

    Detecting hot keys takes one pass over the join keys of `rows`. If that is expensive, pass a cheaper
    DataFrame with the same key distribution as `keys_like`. If that DataFrame is an aggregate,
    `weight` names its row count column.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    salt_cols = []
    if not (may_broadcast and (is_broadcastable(lookup) or is_broadcastable(rows))):
        rows, lookup, salt_cols = _salt_hot_keys(
            rows, lookup, on, "_slice", rows if keys_like is None else keys_like, weight
        )
    return rows.join(
        lookup if may_broadcast else lookup.hint("merge"), [*on, *salt_cols], how
    ).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], may_broadcast: bool = True
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides."""
    if may_broadcast and (is_broadcastable(left) or is_broadcastable(right)):
        return left.join(right, list(on))
    salted_left, replicated_right, left_salt = _salt_hot_keys(
        left, right, on, "_left_slice", left
    )
    salted_right, replicated_left, right_salt = _salt_hot_keys(
        replicated_right, salted_left, on, "_right_slice", right
    )
    if not may_broadcast:
        salted_right = salted_right.hint("merge")
    return replicated_left.join(salted_right, [*on, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the DataFrame is a local list of rows, or its files are within `spark.sql.autoBroadcastJoinThreshold`."""
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting.strip().lower()).groups()
    threshold = int(number) * 1024 ** " kmgtp".index(unit)
    files = df.inputFiles()
    if not files:
        return threshold >= 0 and df.isLocal()
    return all(
        size <= threshold
        for size in accumulate(Folder(spark, unquote(uri)).size() for uri in files)
    )


def _salt_hot_keys(
    rows: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    name: str,
    keys_like: DataFrame,
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with salt column `name`, plus the extra join keys. No salt is added if no key is hot."""
    key_hash = xxhash64(
        *(col(column).try_cast(rows.schema[column].dataType) for column in on)
    )
    salt_counts = slices_of_hot_keys(keys_like, key_hash, weight)
    if not salt_counts:
        return rows, other_df, []

    hot_keys = broadcast(
        literal_table(
            rows.sparkSession, salt_counts.items(), "_hot_key long, _slices int"
        )
    )
    num_salts = coalesce("_slices", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key_hash == col("_hot_key"), "left").select(
            *df.columns, salt.alias(name)
        )

    # The partition ID spreads duplicate rows across buckets. Unlike a random salt, the hash does not
    # depend on row order, so a retried task assigns each row the same salt as the failed attempt.
    row_hash = F.hash(spark_partition_id(), *rows.columns)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        with_salt(rows, pmod(row_hash, num_salts)),
        with_salt(other_df, all_salts),
        [name],
    )


def slices_of_hot_keys(
    rows: DataFrame, key_hash: Column, weight: str | None = None
) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, capped at its observed row count."""
    num_partitions = shuffle_partitions(rows)
    if weight:
        key_counts = rows.groupBy(key_hash.alias("key")).agg(
            F.sum(weight).alias("count")
        )
    else:
        key_counts = (
            rows.select(key_hash.alias("key"))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
    share = col("count") / key_counts.agg(F.sum("count")).scalar()
    hot_keys = (
        key_counts.withColumn("share", share)
        .filter(col("share") >= HOT_PARTITION_SHARE / num_partitions)
        .collect()
    )
    salt_counts = {
        key: min(row_count, math.ceil(share * num_partitions * SALTS_PER_PARTITION))
        for key, row_count, share in hot_keys
    }
    return {key: num_salts for key, num_salts in salt_counts.items() if num_salts > 1}
