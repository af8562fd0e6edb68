"""Substring deduplication: remove every word in a sliding window that duplicates an earlier window.

Most windows are unique, and grouping them all would shuffle many times the corpus size. Instead, documents are
partitioned into chunks, and each chunk counts its windows in a count-min sketch. The merged sketch can only
overestimate, so a window with a count of one is unique. A second pass groups the remaining candidates by their SHA-256
truncated to 128 bits, and a third removes the duplicates. Texts are shuffled once, and all three passes reuse that
shuffle.
"""

import math
from functools import partial
from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    count,
    lit,
    octet_length,
    regexp_extract_all,
    when,
)
from xxhash import xxh64_intdigest

from ledgerloom.llm.corpus import (
    ROW_HASH_BITS,
    select_id_and_text,
    replicate_rows,
    add_row_hash,
)
from ledgerloom.llm.count_min import CountMin, pack_ascending, unpack_ascending
from ledgerloom.llm.tasks import ColumnBatches, map_cogroups, map_groups
from ledgerloom.runtime.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The 64-bit FNV prime, used to combine word hashes into a polynomial window hash.
_WINDOW_MULTIPLIER = np.uint64(0x100000001B3)
# A second-pass bucket receives this many chunks' worth of windows if every window is a candidate.
_CHUNKS_PER_BUCKET = 3


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 20,
    counters_per_byte: float = 0.7,
    depth: int = 2,
    chunk_bytes: int = 4 << 20,
    shard_counters: int = 1 << 24,
) -> DataFrame:
    """Return each row's doc_id, n_words, n_removed and `text` (the remaining words joined by single spaces).

    Words are split on ASCII whitespace and compared without normalization. The first occurrence is determined by
    doc_id, then by offset within the document. Null ids sort first, and rows with the same id are ordered by unsigned
    `xxhash64(doc_id, text)`, so one of several identical rows is retained. Duplicates are detected on the original
    input. Null text is treated as empty, and texts shorter than a window keep all their words. Arbitrary skew in id
    or text is supported.

    The sketch has `depth` rows, each with `counters_per_byte` counters per corpus byte, giving a false positive rate
    of about 5% on prose. A task holds either `chunk_bytes` of text, with about 40 times that in working memory, or
    `shard_counters` counters. Every chunk writes to every shard, so increase both with the corpus size, as memory
    allows. None of these four parameters affects the result.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    texts = add_row_hash(select_id_and_text(documents))
    corpus_bytes, max_duplicate_bytes = _measure_corpus_bytes(texts)
    sketch = CountMin(
        math.ceil(corpus_bytes * counters_per_byte), depth, shard_counters
    )
    chunk_count = math.ceil(corpus_bytes / chunk_bytes)
    if max_duplicate_bytes <= chunk_bytes:
        return _deduplicate_passages(texts, window_words, sketch, chunk_count)

    # Identical rows hash to the same chunk and would skew it. One copy of each is enough to detect all duplicates.
    row_counts = materialize(
        texts.groupBy(texts.columns).agg((count("*") - 1).alias("repeats")),
        "different-rows",
    )
    distinct_results = _deduplicate_passages(
        row_counts.drop("repeats"), window_words, sketch, chunk_count
    )
    return distinct_results.unionByName(
        _duplicate_row_results(row_counts, window_words)
    )


def _measure_corpus_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the corpus size and the largest total size of any one row's duplicates, in bytes."""
    size = octet_length("text") + 1
    group_sizes = texts.groupBy("lot").agg(
        F.sum(size).alias("all"), F.max(size).alias("one")
    )
    corpus_bytes, max_duplicate_bytes = group_sizes.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    return corpus_bytes or 1, max_duplicate_bytes or 0


def _duplicate_row_results(row_counts: DataFrame, window_words: int) -> DataFrame:
    """Build the output for duplicate rows: all words are removed unless the text is shorter than a window."""
    tokenized = row_counts.withColumn(
        "words", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    )
    n_words = F.size("words").cast("long")
    results = tokenized.select(
        "doc_id",
        n_words.alias("n_words"),
        when(n_words < window_words, 0).otherwise(n_words).alias("n_removed"),
        when(n_words < window_words, array_join("words", " "))
        .otherwise("")
        .alias("text"),
        "repeats",
    )
    return replicate_rows(results, "repeats")


def _deduplicate_passages(
    texts: DataFrame, window_words: int, sketch: CountMin, chunk_count: int
) -> DataFrame:
    """Chunk the texts by row hash range, then sketch the windows, group the candidates and remove duplicates."""
    chunks = texts.withColumn(
        "chunk",
        call_function("div", col("lot"), lit(2**ROW_HASH_BITS // chunk_count + 1)),
    )
    sketches = map_groups(
        chunks,
        "chunk",
        partial(_sketch_chunk, sketch, window_words),
        "chunk long, shard long, message binary",
    )
    answers = map_groups(
        sketches,
        "shard",
        partial(_merge_shard, sketch),
        "chunk long, shard long, counters long, above_one binary",
    )
    candidates = map_cogroups(
        chunks,
        answers,
        "chunk",
        partial(
            _emit_candidate_windows,
            sketch,
            window_words,
            math.ceil(chunk_count / _CHUNKS_PER_BUCKET),
        ),
        "chunk long, bucket long, digests binary, doc_ids binary, starts binary, known_repeats binary",
    )
    repeats = map_groups(
        candidates, "bucket", _find_duplicate_windows, "chunk long, starts binary"
    )
    return map_cogroups(
        chunks,
        repeats,
        "chunk",
        partial(_remove_duplicate_windows, window_words),
        "doc_id long, n_words long, n_removed long, text string",
    )


class _Chunk:
    """A chunk's words, flattened in document order. A window is identified by its start offset in that list."""

    def __init__(self, documents: pa.Table, window_words: int):
        sort_keys = [(name, "ascending") for name in ("doc_id", "lot", "text")]
        documents = documents.sort_by(sort_keys, null_placement="at_start")
        texts = [
            text.split() for text in documents["text"].cast(pa.binary()).to_pylist()
        ]
        self.number = documents["chunk"][0].as_py()
        self.doc_ids = documents["doc_id"].combine_chunks()
        self.words = list(chain.from_iterable(texts))
        self.word_counts = np.array(list(map(len, texts)))
        self.ends = np.cumsum(self.word_counts)
        self.window_words = window_words

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every window that does not cross a document boundary."""
        word_hashes = np.fromiter(
            map(xxh64_intdigest, self.words), np.uint64, len(self.words)
        )
        hashes = np.zeros(max(len(self.words) - self.window_words + 1, 0), np.uint64)
        for offset in range(self.window_words):
            hashes *= _WINDOW_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        words_left = np.repeat(self.ends, self.word_counts) - np.arange(len(self.words))
        starts = np.flatnonzero(words_left >= self.window_words)
        return starts, hashes[starts]

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the 128-bit digests of the windows at `starts`, as rows of two uint64 values."""
        joined = b" ".join([b"", *self.words, b""])
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        bounds = zip(
            spaces[starts].tolist(), spaces[starts + self.window_words].tolist()
        )
        digests = np.fromiter(
            (sha256(joined[start:end]).digest() for start, end in bounds),
            "S16",
            len(starts),
        )
        return digests.view(np.uint64).reshape(-1, 2)

    def doc_ids_at(self, starts: np.ndarray) -> np.ndarray:
        ids = self.doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return ids[np.searchsorted(self.ends, starts, side="right")]


def _sketch_chunk(
    sketch: CountMin, window_words: int, documents: pa.Table
) -> ColumnBatches:
    chunk = _Chunk(documents, window_words)
    _, hashes = chunk.windows()
    for shard, message in sketch.partition_sketch(hashes):
        yield [chunk.number], [shard], [message]


def _merge_shard(sketch: CountMin, messages: pa.Table) -> ColumnBatches:
    counters, above_one = zip(*sketch.merge(messages["message"].to_pylist()))
    yield messages["chunk"].combine_chunks(), messages[
        "shard"
    ].combine_chunks(), counters, above_one


def _emit_candidate_windows(
    sketch: CountMin,
    window_words: int,
    buckets: int,
    documents: pa.Table,
    answers: pa.Table,
) -> ColumnBatches:
    """Emit the chunk's windows that the sketch flags as possible duplicates, bucketed by digest.

    Only the first occurrence in the chunk is emitted as a candidate, so a common passage does not skew any bucket.
    Later occurrences are known duplicates, and their offsets are spread evenly across the output messages.
    """
    if not len(answers):
        return
    chunk = _Chunk(documents, window_words)
    answers = answers.sort_by("shard")
    starts, hashes = chunk.windows()
    bitmaps = list(
        zip(answers["counters"].to_pylist(), answers["above_one"].to_pylist())
    )
    starts = starts[sketch.estimated_repeated(hashes, bitmaps)]
    if not len(starts):
        return

    digests = chunk.digests(starts)
    is_duplicate = _duplicate_mask(digests)
    known_repeats, starts, digests = (
        starts[is_duplicate],
        starts[~is_duplicate],
        digests[~is_duplicate],
    )
    bucket_ids = (digests[:, 1] % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, offsets = np.unique(bucket_ids[order], return_index=True)
    doc_ids = chunk.doc_ids_at(starts)
    repeat_splits = np.array_split(known_repeats, len(used_buckets))
    for bucket, indices, repeat_starts in zip(
        used_buckets.tolist(), np.split(order, offsets[1:]), repeat_splits
    ):
        packed = (
            [pack_ascending(values)]
            for values in (doc_ids[indices], starts[indices], repeat_starts)
        )
        yield [chunk.number], [bucket], [digests[indices].tobytes()], *packed


def _find_duplicate_windows(messages: pa.Table) -> ColumnBatches:
    """Group a bucket's windows by digest and emit, per chunk, the start offsets of all but the first occurrence."""
    messages = messages.sort_by("chunk")
    digests = np.frombuffer(
        b"".join(messages["digests"].to_pylist()), np.uint64
    ).reshape(-1, 2)
    doc_ids = [unpack_ascending(packed) for packed in messages["doc_ids"].to_pylist()]
    # Each chunk emits a digest once and chunks are ordered by row hash, so (doc_id, chunk) fully orders a group.
    order = np.argsort(np.concatenate(doc_ids), kind="stable")
    is_duplicate = np.empty(len(digests), bool)
    is_duplicate[order] = _duplicate_mask(digests[order])

    message_masks = np.split(is_duplicate, np.cumsum(list(map(len, doc_ids))))
    for message, mask in zip(
        messages.select(["chunk", "starts", "known_repeats"]).to_pylist(), message_masks
    ):
        starts = np.append(
            unpack_ascending(message["starts"])[mask],
            unpack_ascending(message["known_repeats"]),
        )
        if len(starts):
            yield [message["chunk"]], [pack_ascending(np.sort(starts))]


def _duplicate_mask(digests: np.ndarray) -> np.ndarray:
    order = np.lexsort(digests.T)
    sorted_digests = digests[order]
    is_duplicate = np.zeros(len(digests), bool)
    is_duplicate[order[1:]] = (sorted_digests[1:] == sorted_digests[:-1]).all(axis=1)
    return is_duplicate


def _remove_duplicate_windows(
    window_words: int, documents: pa.Table, repeats: pa.Table
) -> ColumnBatches:
    chunk = _Chunk(documents, window_words)
    duplicate_ends = np.zeros(len(chunk.words), np.int64)
    for packed in repeats["starts"].to_pylist():
        starts = unpack_ascending(packed)
        duplicate_ends[starts] = starts + window_words
    keep_mask = (
        np.maximum.accumulate(duplicate_ends) <= np.arange(len(chunk.words))
    ).tolist()

    bounds = zip((chunk.ends - chunk.word_counts).tolist(), chunk.ends.tolist())
    remaining = [
        list(compress(chunk.words[start:end], keep_mask[start:end]))
        for start, end in bounds
    ]
    n_removed = chunk.word_counts - list(map(len, remaining))
    yield chunk.doc_ids, chunk.word_counts, n_removed, list(map(b" ".join, remaining))
