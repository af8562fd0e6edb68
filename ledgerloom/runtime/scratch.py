"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.runtime.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark)}/ledgerloom-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the DataFrame once, write it to scratch space and read it back.

    This truncates the lineage like a checkpoint. Using Parquet also gives the optimizer size statistics
    and enables column pruning downstream.
    """
    spark = rows.sparkSession
    folder = Folder(spark, scratch_path(spark, purpose))
    rows.write.mode("errorifexists").parquet(folder.path)
    _scoped_folders.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created within the block.

    Wrap work whose output is persisted elsewhere, so long-running jobs do not accumulate scratch data.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = folder.hadoop_path()
            fs.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()
