"""On-disk storage for a tokenized corpus, as patched frame-of-reference (PFOR) blocks sorted by doc_id.

`segments/` has one file per doc_id range partition, called a part. Each row holds the blocks (see `pfor`) for a run of
consecutive documents, the block offset index, and the documents' ids and lengths. `parts/` stores each part's global
token offset; it is written last, so output without it is incomplete. The container format is uncompressed Parquet,
which lets Spark commit the files on any file system and discard the output of failed tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from ledgerloom.llm import pfor
from ledgerloom.llm.corpus import select_id_and_text, add_row_hash
from ledgerloom.llm.tasks import (
    Batches,
    ColumnBatches,
    map_batches,
    split_by_size,
    split_text_batches,
)
from ledgerloom.llm.tokens import TOKEN_ID, Vocabulary

SEGMENT_TOKENS = 1 << 17

_SEGMENT_SCHEMA = (
    "start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_starts array<long>, blocks binary"
)
_FILE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token files under `path`. Token ids are returned as little-endian uint32 binary."""

    spark: SparkSession
    path: str

    def write(
        self, documents: DataFrame, vocabulary: Vocabulary, percentile: float = 90
    ) -> None:
        """Tokenize documents into a new directory. Each block's bit width fits `percentile` percent of its values.

        An empty or null text is stored as just the end-of-document token. Null ids sort first. Rows with the same id
        are all stored, ordered by unsigned `xxhash64(doc_id, text)`. A heavily skewed id spans several parts.
        """
        if not 0 < percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100")
        texts = add_row_hash(select_id_and_text(documents)).withColumn(
            "origin", spark_partition_id()
        )
        partitioned = texts.repartitionByRange("doc_id", "lot", "origin")
        ordered = partitioned.sortWithinPartitions("doc_id", "lot", "text").select(
            "doc_id", "text"
        )
        segments = map_batches(
            ordered, partial(_encode_part, vocabulary, percentile), _SEGMENT_SCHEMA
        )
        segments.withColumn("part", spark_partition_id()).write.options(
            **_FILE_OPTIONS
        ).save(f"{self.path}/segments", format="parquet")

        parts = (
            self._segments().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
        parts.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )

    def documents(self) -> DataFrame:
        """Return each document's doc_id, start (global token offset), n_tokens and token_ids."""
        segments = self._placed_segments().select(
            "start", "doc_ids", "doc_tokens", "block_starts", "blocks"
        )
        return map_batches(
            segments,
            _decode_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at offsets [`start`, `stop`), as one row of start and token_ids per segment.

        The block offset index is used to decode only the blocks that overlap the range.
        """
        segments = self._placed_segments().withColumns(
            {
                "first": greatest(start - col("start"), lit(0)),
                "end": least(stop - col("start"), "n_tokens"),
            }
        )
        return map_batches(
            segments.filter(col("first") < col("end")),
            _decode_spans,
            "start long, token_ids binary",
        )

    def _segments(self) -> DataFrame:
        return self.spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(
            f"{self.path}/segments"
        )

    def _placed_segments(self) -> DataFrame:
        # Safe to broadcast: there is at most one part per shuffle partition.
        parts = broadcast(
            self.spark.read.schema("part int, part_start long").parquet(
                f"{self.path}/parts"
            )
        )
        return (
            self._segments()
            .join(parts, "part")
            .withColumn("start", col("part_start") + col("start_in_part"))
        )


def _encode_part(
    vocabulary: Vocabulary, percentile: float, batches: Batches
) -> ColumnBatches:
    offset = 0
    for batch in split_text_batches(batches):
        token_ids, lengths = vocabulary.encode(batch["text"])
        for row_slice in split_by_size(lengths, SEGMENT_TOKENS):
            segment, token_ids = np.split(token_ids, [lengths[row_slice].sum()])
            blocks, block_starts = pfor.encode(segment, percentile)
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            yield [offset], [len(segment)], [doc_ids], [lengths[row_slice]], [
                block_starts
            ], [blocks]
            offset += len(segment)


def _decode_documents(batches: Batches) -> ColumnBatches:
    for batch in batches:
        for segment in batch.to_struct_array():
            lengths = segment["doc_tokens"].values.to_numpy()
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            byte_offsets = (offsets * TOKEN_ID.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(_decode(segment, 0, offsets[-1])),
            ]
            token_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            yield segment["doc_ids"].values, segment["start"].as_py() + offsets[
                :-1
            ], lengths, token_ids


def _decode_spans(batches: Batches) -> ColumnBatches:
    for batch in batches:
        for segment in batch.to_struct_array():
            start = segment["first"].as_py()
            stop = segment["end"].as_py()
            yield [segment["start"].as_py() + start], [
                _decode(segment, start, stop).tobytes()
            ]


def _decode(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    return pfor.decode(
        segment["blocks"].as_buffer(),
        segment["block_starts"].values.to_numpy(),
        start,
        stop,
    )
