"""Helpers for running NumPy and Arrow code inside Spark tasks.

A task function yields its output in batches, each a sequence of columns in the order of the declared schema.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.runtime.files import Folder
from ledgerloom.runtime.scratch import scratch_path

Batches = Iterable[pa.RecordBatch]
ColumnBatches = Iterator[Sequence]

# Bytes of text a task processes at a time. Its working memory is a small multiple of this, or of its longest text.
SLICE_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], ColumnBatches], schema: str
) -> DataFrame:
    """Call `func` once per partition with an iterator of record batches."""
    batch_udf = _wrap_batch_udf(df.sparkSession, func, schema)
    return df.mapInArrow(batch_udf, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], ColumnBatches], schema: str
) -> DataFrame:
    """Group by `key` and call `func` on each group. The caller must ensure that each group fits in memory."""
    table_udf = _wrap_table_udf(df.sparkSession, func, schema)
    return df.groupBy(key).applyInArrow(lambda group: table_udf(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], ColumnBatches],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `key`."""
    table_udf = _wrap_table_udf(left.sparkSession, func, schema)
    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(lambda lhs, rhs: table_udf(lhs, rhs), schema)
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is under `limit`."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(sizes)]))


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly `SLICE_BYTES` of text."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so they don't need it installed."""
    package_dir = Path(__file__).resolve().parent.parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_file = Folder(spark, f"{scratch_path(spark, 'package')}.zip")
    archive_file.write_bytes(buffer.getvalue())
    file_system, path = archive_file.hadoop_path()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
    _shipped_contexts.add(spark.sparkContext)


def _wrap_batch_udf(
    spark: SparkSession, func: Callable[..., ColumnBatches], schema: str
) -> Callable[..., Batches]:
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda *inputs: (
        pa.record_batch(list(columns), schema=arrow_schema) for columns in func(*inputs)
    )


def _wrap_table_udf(
    spark: SparkSession, func: Callable[..., ColumnBatches], schema: str
) -> Callable[..., pa.Table]:
    batch_udf = _wrap_batch_udf(spark, func, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda *inputs: pa.Table.from_batches(
        list(batch_udf(*inputs)), arrow_schema
    ).combine_chunks()
