"""Exact deduplication against a persistent index of the SHA-256 digests of all previously ingested texts."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex

from ledgerloom.llm.corpus import document_id, deduplicate_by_key, text_or_empty
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.files import Folder
from ledgerloom.runtime.scratch import materialize


class DigestIndex:
    """A Parquet table at `path` mapping each text digest to its canonical doc_id.

    The table is bucketed and sorted by digest. Incoming digests are repartitioned to match the buckets and
    sort-merge joined, so the index itself is never shuffled. The bucket count is stored in the directory name so
    later sessions can discover it. It defaults to the number of shuffle partitions; set it according to the
    expected final index size. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        existing = [int(value) for value in folder.partition_values("buckets")]
        if existing and buckets not in (None, *existing):
            raise ValueError(f"the index at {path} has {existing[0]} buckets")
        self.spark = spark
        self.buckets = (
            existing[0]
            if existing
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        location = folder / f"buckets={self.buckets}"
        location.create()
        self._table = (
            f"digest_index_{hashlib.sha256(location.path.encode()).hexdigest()[:24]}"
        )
        escaped_path = location.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        """Return one (digest, keep_id) row per indexed text."""
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, documents: DataFrame) -> DataFrame:
        """Append the batch's new digests and return each row's doc_id, digest, keep_id, group_size and kept.

        Texts are compared byte for byte, with null treated as empty. keep_id is the text's highest doc_id in the first
        batch that contained it; null ids rank lowest. group_size counts identical texts in the current batch. kept is
        true when doc_id equals keep_id, so duplicate rows get the same result. The operation is idempotent: re-adding
        a batch, even after a crash, appends only missing digests and returns the same rows.
        """
        digests = materialize(documents.select(document_id(), _digest()), "digests")
        # Partial aggregation shuffles one row per digest per task, regardless of the number of duplicates.
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = materialize(groups, "digest-groups")
        self.unseen(groups.select("digest", "keep_id")).write.insertInto(self._table)

        group_sizes = groups.drop("keep_id").repartition(self.buckets, "digest")
        indexed_groups = group_sizes.join(self.entries().hint("merge"), "digest")
        return skew_safe_join(digests, indexed_groups, ["digest"]).select(
            "doc_id",
            "digest",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Index and deduplicate the batch, returning one row per text whose canonical document is in this batch."""
        canonical_keys = (
            self.add(documents).filter("kept").select(struct("doc_id", "digest"))
        )
        return deduplicate_by_key(
            documents, struct(document_id(), _digest()), canonical_keys
        )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")
