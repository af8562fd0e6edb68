"""Size-balanced sharding with a k-d tree, which colocates documents that have similar metadata.

Each node covers a range of shards, and each leaf is one shard. A node is split along its widest dimension at the
byte-weighted median, or at the nearest shard boundary if its shard count is odd. All nodes at a level are split with
a single range sort and cumulative sum, so medians are exact and no task has to hold a whole node. Only metadata is
shuffled, and no rows pass through Python.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ledgerloom.llm.corpus import document_id, text_or_empty
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ranking import with_position, with_exclusive_cumsum
from ledgerloom.runtime.scratch import materialize

# Per-document overhead for storing the id.
RECORD_BYTES = 8
# Duplicate texts are colocated unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.5


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    payload: Column | None = None,
) -> DataFrame:
    """Return each row's doc_id, size (UTF-8 bytes plus 8), shard, slot and optional `payload` expression.

    Pass either the number of `shards` or the `target_bytes` per shard. Each shard's size is within one document, or
    one group of duplicate texts, of the mean. Slots are zero-based and ordered by doc_id.

    A node's width is its range for a numeric dimension and its cardinality otherwise, normalized by that of the
    whole corpus; the first dimension wins if widths tie. Nulls sort first and tied values are ordered by hash, so a
    skewed value is split like any other. Duplicate texts, including duplicate rows, are placed at their minimum in
    each dimension and are split only if they exceed half a shard. If there are fewer documents than shards, some
    shards are empty.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either shards or target_bytes"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    payload_cols = [] if payload is None else [payload.alias("payload")]
    df = documents.select(
        document_id(),
        (octet_length(text_or_empty()).cast("long") + RECORD_BYTES).alias("size"),
        xxhash64(text_or_empty()).alias("unit"),
        monotonically_increasing_id().alias("row"),
        *(col(dimension).alias(axis) for dimension, axis in zip(dimensions, axes)),
        *payload_cols,
    )
    df = materialize(df, "shard-rows")
    total_bytes, *extents = df.agg(
        coalesce(F.sum("size"), lit(0)), *(_extent(df, axis) for axis in axes)
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    for salt_col in ("doc_id", "row"):
        df = _split_oversized_units(
            df, MAX_GROUP_SHARE * total_bytes / shards, salt_col
        )
    units = df.groupBy("unit").agg(
        F.sum("size").alias("size"), *(F.min(axis).alias(axis) for axis in axes)
    )
    units = materialize(
        units.withColumns({"shard": lit(0), "end": lit(shards)}), "shard-units"
    )
    for _ in range((shards - 1).bit_length()):
        units = _split_nodes(units, dict(zip(axes, extents)), total_bytes / shards)
    return _assign_slots(
        skew_safe_join(df.drop(*axes), units.select("unit", "shard"), ["unit"])
    ).drop("unit", "row")


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file in `path/shard=N`, with the columns slot and document, sorted by slot.

    Documents are joined to their assignment on doc_id. Raises ValueError if any id is duplicated or null.
    """
    row_count, id_count = assignment.agg(count("*"), count_distinct("doc_id")).first()
    if row_count != id_count:
        raise ValueError("writing shards needs a different doc_id on every row")
    nested = documents.select(document_id(), struct("*").alias("document"))
    joined = nested.join(assignment, "doc_id").select("shard", "slot", "document")
    joined.repartitionByRange("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _split_oversized_units(df: DataFrame, max_bytes: float, salt_col: str) -> DataFrame:
    """Split units larger than `max_bytes` by salting with `salt_col`. There are at most two such units per shard."""
    oversized = (
        df.groupBy("unit")
        .agg((F.sum("size") > max_bytes).alias("heavy"))
        .filter("heavy")
    )
    oversized = materialize(oversized, "heavy-units")
    salted_unit = when(col("heavy"), xxhash64("unit", salt_col)).otherwise(col("unit"))
    return (
        df.join(broadcast(oversized), "unit", "left")
        .withColumn("unit", salted_unit)
        .drop("heavy")
    )


def _extent(df: DataFrame, axis: str) -> Column:
    """Return an aggregate expression for the spread of `axis`, ignoring nulls and non-finite numbers."""
    if not isinstance(df.schema[axis].dataType, NumericType):
        return greatest(approx_count_distinct(axis) - 1.0, lit(0.0))
    value = col(axis).cast("double")
    finite = when(F.abs(value) < math.inf, value)
    return coalesce(F.max(finite) - F.min(finite), lit(0.0))


def _split_nodes(
    units: DataFrame, extents: dict[str, float], shard_bytes: float
) -> DataFrame:
    """Assign each unit to the lower or upper half of its node's shard range, [`shard`, `end`)."""
    widths = array(
        *(_extent(units, axis) / (extent or 1.0) for axis, extent in extents.items())
    )
    nodes = units.groupBy("shard").agg(
        array_position(widths, array_max(widths)).alias("widest")
    )
    sort_keys = [
        when(col("widest") == i, col(axis)) for i, axis in enumerate(extents, 1)
    ]
    ordered = with_exclusive_cumsum(
        units.join(broadcast(nodes), "shard"),
        ["shard", *sort_keys, "unit"],
        "size",
        "bytes_before",
    )

    # Each split targets a multiple of the shard size in the global order, so errors don't accumulate across levels.
    midpoint = shiftright(col("shard") + col("end") + 1, 1)
    is_upper = (col("bytes_before") + col("size") / 2 >= midpoint * shard_bytes) & (
        midpoint < col("end")
    )
    return ordered.withColumns(
        {
            "shard": when(is_upper, midpoint).otherwise(col("shard")),
            "end": when(is_upper, col("end")).otherwise(midpoint),
        }
    ).select(units.columns)


def _assign_slots(df: DataFrame) -> DataFrame:
    ranked = with_position(df, ["shard", "doc_id", "size", "unit", "row"], "slot")
    shard_offsets = ranked.groupBy("shard").agg(F.min("slot").alias("first"))
    return ranked.join(broadcast(shard_offsets), "shard").select(
        *df.columns, (col("slot") - col("first")).alias("slot")
    )
