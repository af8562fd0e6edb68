"""Corpus reader and the document columns and transformations shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ledgerloom.operators.frames import shuffle_partitions

ROW_HASH_BITS = 62


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `labels` table from a data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the raw text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def decodable_text() -> Column:
    """Return text that Python can decode. Spark allows invalid UTF-8, so invalid bytes are replaced with U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(document_id(), decodable_text())


def add_row_hash(texts: DataFrame) -> DataFrame:
    """Add `lot`, the top `ROW_HASH_BITS` bits of a hash of doc_id and text, to order and distribute duplicate ids."""
    return texts.withColumn(
        "lot", shiftrightunsigned(xxhash64("doc_id", "text"), 64 - ROW_HASH_BITS)
    )


def deduplicate_by_key(
    documents: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one arbitrary document per `key` value present in the single-column DataFrame `keys_to_keep`.

    Deduplication and the semi-join share one shuffle of the documents. Map-side deduplication means each key is
    shuffled at most once per task, regardless of how many duplicates it has.
    """
    # Cast the key up front: an implicit cast in the join would stop Spark from reusing the existing partitioning.
    keyed = documents.select(
        key.cast(keys_to_keep.schema[0].dataType).alias("key"),
        struct("*").alias("document"),
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(keys_to_keep.toDF("key"), "key", "left_semi")
        .select("document.*")
    )


def replicate_rows(
    df: DataFrame, count_col: str, run_length: int = 10_000
) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Large counts are chunked across tasks to avoid skew."""
    chunks = df.filter(col(count_col) > 0).select(
        struct("*").dropFields(count_col).alias("row"),
        explode(sequence(count_col, lit(1), lit(-run_length))).alias("left"),
    )
    repeats = array_repeat(lit(0), least("left", lit(run_length)).cast("int"))
    return (
        chunks.repartition(shuffle_partitions(df), "row", "left")
        .select("row", explode(repeats))
        .select("row.*")
    )
