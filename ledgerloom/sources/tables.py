"""Versioned Parquet tables that are safe against job failures and retries.

A table is an ordinary partitioned folder, `version=N/load=ID/...`. Rows are first written to a hidden
draft folder, where they can be validated, and then committed with a single folder rename. Writes are
therefore atomic, and existing data is never overwritten or deleted. Each table supports only one writer
at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, rank
from pyspark.sql.types import StructType

from ledgerloom.model import LONG, TEXT, with_columns
from ledgerloom.runtime.files import Folder


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty, so joins and unions with it can be pruned."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


@dataclass(frozen=True)
class PendingWrite:
    """Rows written to a draft folder but not yet committed to their table."""

    table: "Table"
    folder: Folder

    def read(self) -> DataFrame:
        schema = self.table.schema
        return (
            self.table.spark.read.schema(schema)
            .parquet(self.folder.path)
            .select(schema.names)
        )

    def append(self, load_id: str | int) -> None:
        """Commit the rows to the table's current version."""
        self.folder.rename_to(self.table.version_folder() / f"load={load_id}")

    def replace(self, load_id: str | None = None) -> None:
        """Commit the rows as the table's next version. Earlier versions remain readable."""
        temp_folder = self.table.new_draft_folder()
        self.folder.rename_to(temp_folder / f"load={load_id or 'initial'}")
        temp_folder.rename_to(self.table.version_folder(self.table.version() + 1))


class Table:
    """An initially empty table that supports appending loads and replacing its contents with a new version.

    With `base`, it starts as a shallow clone of the Parquet data at that path instead. The base is read
    in place and never modified, so no data is copied regardless of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        base: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.base = base

    def version(self) -> int:
        """Return the current version number, which starts at 0 and increments on each replace."""
        return max(self._versions(), default=0)

    def has_load(self, load_id: str | int) -> bool:
        """Return whether the load was committed to any version."""
        return any(
            (self.version_folder(v) / f"load={load_id}").exists()
            for v in self._versions()
        )

    def consists_of(self, load_id: str | None) -> bool:
        """Return whether this is the only load in the current version."""
        return self.version_folder().partition_values("load") == [load_id]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes don't affect the result."""
        version = self.version() if version is None else version
        written_df = self._loads(version).select(self.schema.names)
        if self.base and version == 0:
            return written_df.unionByName(
                self.spark.read.schema(self.schema).parquet(self.base)
            )
        return written_df

    def read_written(self) -> DataFrame:
        """Read the current version, excluding rows inherited from `base`."""
        return self._loads(self.version()).select(self.schema.names)

    def read_load(self, load_id: str | int) -> DataFrame:
        """Read the rows that one load appended to the current version."""
        return (
            self._loads(self.version())
            .filter(col("load") == str(load_id))
            .select(self.schema.names)
        )

    def draft(self, df: DataFrame) -> PendingWrite:
        """Write the rows to a draft folder, hidden from readers until committed."""
        folder = self.new_draft_folder()
        df.select(self.schema.names).write.partitionBy(self.partition_by).parquet(
            folder.path
        )
        return PendingWrite(self, folder)

    def append(self, df: DataFrame, load_id: str | int) -> None:
        """Append the rows unless the load is already committed, making retries idempotent."""
        if not self.has_load(load_id):
            self.draft(df).append(load_id)

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Write the rows as a new version, unless `load_id` is already the current version's only load.

        `df` may be derived from the table's existing contents.
        """
        if not self.consists_of(load_id):
            self.draft(df).replace(load_id)

    def superseded(self) -> list[str]:
        """List paths of old versions and orphaned drafts, which a retention policy may delete between writes."""
        drafts = self.folder / "_drafts"
        old_versions = [
            self.version_folder(version) for version in sorted(self._versions())[:-1]
        ]
        return [
            folder.path
            for folder in old_versions + [drafts / name for name in drafts.names()]
        ]

    def version_folder(self, version: int | None = None) -> Folder:
        """Return the folder of the current or given version, which external tools can read as plain Parquet."""
        return self.folder / f"version={self.version() if version is None else version}"

    def new_draft_folder(self) -> Folder:
        """Return a unique draft path, which readers ignore because its parent starts with an underscore."""
        return self.folder / "_drafts" / uuid.uuid4().hex

    def _versions(self) -> list[int]:
        return [int(value) for value in self.folder.partition_values("version")]

    def _loads(self, version: int) -> DataFrame:
        schema = with_columns(self.schema, load=TEXT)
        folder = self.version_folder(version)
        if not folder.exists():
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(folder.path)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts without rewriting the rows of other keys.

    Changes are appended with increasing sequence numbers, and reads return each key's rows from the latest
    change that contains it. The number of rows per key in each change must be small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)

    def read(self, version: int | None = None) -> DataFrame:
        version = self.version() if version is None else version
        if len(self.version_folder(version).partition_values("load")) < 2:
            return super().read(version)
        return self._newest(self._loads(version))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows for the given keys, filtering out other keys before ranking."""
        return self._newest(
            self._loads(self.version()).join(keys_df, self.key, "left_semi")
        )

    def upsert(
        self, df: DataFrame, change_number: int, compact_after: int = 32
    ) -> None:
        """Insert rows for new keys and replace those of existing keys. Idempotent per `change_number`.

        Once there are more than `compact_after` loads, they are compacted into a new version to keep reads fast.
        """
        self.append(df, change_number)
        if len(self.version_folder().partition_values("load")) > compact_after:
            self.replace(self.read())

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(self.key).orderBy(
            col("load").try_cast(LONG).desc_nulls_last()
        )
        ranked_df = changes_df.withColumn("_age", rank().over(key_window))
        return ranked_df.filter(col("_age") == 1).select(self.schema.names)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a new version of the table at `path` and read it back."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def replace_split(
    df: DataFrame,
    table_col: str,
    tables: Mapping[str, Table],
    load_id: str | None = None,
) -> None:
    """Replace several unpartitioned tables in one pass, routing each row to the table named in `table_col`.

    Tables whose only current load is already `load_id` are skipped.
    """
    pending_tables = {
        name: table for name, table in tables.items() if not table.consists_of(load_id)
    }
    if not pending_tables:
        return
    if len(pending_tables) < len(tables):
        df = df.filter(col(table_col).isin(list(pending_tables)))
    draft_folder = next(iter(pending_tables.values())).new_draft_folder()
    df.write.partitionBy(table_col).parquet(draft_folder.path)
    for name, table in pending_tables.items():
        partition_folder = draft_folder / f"{table_col}={name}"
        partition_folder.create()
        PendingWrite(table, partition_folder).replace(load_id)
