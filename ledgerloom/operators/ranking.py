"""Global row numbers, ntiles and cumulative sums without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgerloom.runtime.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by `order_by`.

    Rows are range-partitioned, numbered within each partition, then offset by the row count of the preceding
    partitions. The ordering should have no ties, because tied rows go to the same partition.
    """
    numbered_df, _ = _number_rows(df.orderBy(*order_by), output_col)
    return numbered_df


def with_ntile(
    df: DataFrame,
    order_by: Sequence[Column | str],
    num_tiles: int,
    output_col: str = "tile",
) -> DataFrame:
    """Add a global `ntile(num_tiles)`: equal-sized buckets, with remainder rows going to the first buckets."""
    numbered_df, row_count = _number_rows(df.orderBy(*order_by), output_col)
    tile_size, remainder = divmod(row_count, num_tiles)
    upper_bounds = [
        tile_size * tile + min(remainder, tile) for tile in range(1, num_tiles)
    ]
    return numbered_df.withColumn(
        output_col,
        sum(((col(output_col) > bound).cast("int") for bound in upper_bounds), lit(1)),
    )


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive, 1-based row number in arbitrary order without shuffling the rows."""
    numbered_df, _ = _number_rows(df, output_col)
    return numbered_df


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column `weight_col` over all preceding rows. The ordering should have no ties."""
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    local_cumsum_df = partitioned_df.withColumn(
        output_col, F.sum(weight_col).over(cumulative_window) - col(weight_col)
    )
    global_cumsum_df, _ = _add_range_offsets(
        local_cumsum_df, output_col, F.sum(weight_col)
    )
    return global_cumsum_df


def _number_rows(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Number the rows in their current partition order and return them with the total row count."""
    index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return _add_range_offsets(
        df.withColumns({output_col: index + 1, "_range": spark_partition_id()}),
        output_col,
        count("*"),
    )


def _add_range_offsets(
    df: DataFrame, value_col: str, size_expr: Column
) -> tuple[DataFrame, int]:
    """Offset the per-`_range` `value_col` by the size of all preceding ranges. Return the result and total size."""
    # Range boundaries are sampled and vary between evaluations, so materialize once to keep them stable.
    partitioned_df = materialize(df, "ranges")

    # Collects only one value per partition, regardless of the row count.
    sizes = dict(partitioned_df.groupBy("_range").agg(size_expr).collect())
    prefix_sums = list(
        accumulate(
            (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offsets = from_json(lit(str(prefix_sums)), "array<long>")
    return (
        partitioned_df.withColumn(
            value_col, offsets[col("_range")] + col(value_col)
        ).drop("_range"),
        prefix_sums[-1],
    )
