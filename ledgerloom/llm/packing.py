"""Pack documents into training sequences of multiple context lengths (based on Yao et al., 2025).

Each document is assigned to the shortest tier it fits in; documents longer than every tier are split into full
windows and a remainder. Tiers are packed longest first, filling leftover capacity with pieces from shorter tiers.
Sequences of the same tier and similar attention cost are then grouped into training steps to avoid straggler ranks.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    crc32,
    inline,
    least,
    monotonically_increasing_id,
    substring,
)

from ledgerloom.llm.corpus import select_id_and_text
from ledgerloom.llm.tasks import Batches, ColumnBatches, map_batches, split_text_batches
from ledgerloom.llm.tokens import TOKEN_ID, Vocabulary
from ledgerloom.operators.frames import literal_table
from ledgerloom.operators.ranking import with_position
from ledgerloom.runtime.scratch import materialize

_SEQUENCE_SCHEMA = (
    "tier int, n_tokens long, attention_cost long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A slice of `length` tokens beginning at `start`. `document` is the document's index in its pool."""

    length: int
    document: int
    start: int


class Packing(NamedTuple):
    """The materialized `sequences`, and the `steps` that assign each one to a training step and rank.

    sequences: sequence_id, tier, n_tokens, attention_cost (sum of squared piece lengths), pieces, and
    token_ids (unpadded little-endian uint32). steps: sequence_id, step_id and rank.
    """

    sequences: DataFrame
    steps: DataFrame

    def manifest(self, with_token_ids: bool = False) -> DataFrame:
        """Return one row per piece with its source span, the CRC-32 of its stored token ids and its packed location."""
        first_byte = col("offset") * TOKEN_ID.itemsize + 1
        byte_count = col("length") * TOKEN_ID.itemsize
        token_ids = substring(
            "token_ids", first_byte.cast("int"), byte_count.cast("int")
        )
        pieces = self.sequences.select(
            "sequence_id", "tier", "token_ids", inline("pieces")
        ).select(
            "doc_id",
            "start",
            "length",
            crc32(token_ids).alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
            "tier",
            *([token_ids.alias("token_ids")] if with_token_ids else []),
        )
        return pieces.join(self.steps, "sequence_id").select(
            *pieces.columns, "step_id", "rank"
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = (1024, 2048, 4096),
    ranks: int = 8,
    pool_tokens: int = 4_000_000,
) -> Packing:
    """Tokenize and pack all documents so that each token belongs to exactly one piece.

    Each task packs its documents as they arrive, in pools of about `pool_tokens` tokens. This avoids shuffling texts
    or token ids and preserves the source mixture in each pool. Only the last sequence of a pool may be partial. Which
    documents share a sequence depends on the input partitioning, so the sequences are materialized once.
    Each step gives each of the `ranks` ranks max(tiers) tokens. Only a tier's last step may be partial.

    An empty or null text becomes a piece with a single end-of-document token. Rows with duplicate or null ids are
    packed normally, and ties between pieces of equal length are broken by input order.
    """
    tiers = sorted(set(tiers))
    if tiers[0] < 1 or any(tiers[-1] % tier for tier in tiers):
        raise ValueError("every tier must be positive and divide the longest")
    packed = map_batches(
        select_id_and_text(documents),
        partial(_pack_partition, vocabulary, tiers, pool_tokens),
        _SEQUENCE_SCHEMA,
    )
    sequences = materialize(
        packed.select(monotonically_increasing_id().alias("sequence_id"), "*"),
        "sequences",
    )
    return Packing(sequences, _assign_balanced_steps(sequences, tiers, ranks))


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield (tier, pieces) for each sequence, given the document lengths. `tiers` must be sorted ascending."""
    pending = _TierQueues(tiers)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            pending.route(Piece(min(tiers[-1], length - start), doc_index, start))

    for tier in reversed(tiers):
        while pending.queues[tier]:
            window, capacity = [], tier
            while capacity and (piece := pending.take(capacity)):
                window.append(piece)
                capacity -= piece.length
            yield tier, window


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers = tiers
        self.queues: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def route(self, piece: Piece) -> None:
        insort(self.queues[self.tiers[bisect_left(self.tiers, piece.length)]], piece)

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits `capacity`. If none fits, split the shortest and requeue the remainder."""
        for queue in reversed(self.queues.values()):
            if num_fitting := bisect_right(
                queue, capacity, key=lambda piece: piece.length
            ):
                return queue.pop(num_fitting - 1)
        for queue in self.queues.values():
            if queue:
                length, doc_index, start = queue.pop(0)
                self.route(Piece(length - capacity, doc_index, start + capacity))
                return Piece(capacity, doc_index, start)
        return None


def _pack_partition(
    vocabulary: Vocabulary, tiers: Sequence[int], pool_tokens: int, batches: Batches
) -> ColumnBatches:
    doc_ids, token_ids, token_count = [], [], 0
    for batch in split_text_batches(batches):
        batch_tokens, lengths = vocabulary.encode(batch["text"])
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), np.split(batch_tokens, np.cumsum(lengths))
        ):
            doc_ids.append(doc_id)
            token_ids.append(tokens)
            token_count += len(tokens)
            if token_count >= pool_tokens:
                yield _pack_pool(doc_ids, token_ids, tiers)
                doc_ids, token_ids, token_count = [], [], 0
    if token_count:
        yield _pack_pool(doc_ids, token_ids, tiers)


def _pack_pool(
    doc_ids: list[int | None], token_ids: list[np.ndarray], tiers: Sequence[int]
) -> list[Sequence]:
    sequences = []
    for tier, window in plan_windows(list(map(len, token_ids)), tiers):
        offsets = list(accumulate((piece.length for piece in window), initial=0))
        token_bytes = b"".join(
            token_ids[doc_index][start : start + length]
            for length, doc_index, start in window
        )
        pieces = [
            (doc_ids[doc_index], start, length, len(token_ids[doc_index]), offset)
            for (length, doc_index, start), offset in zip(window, offsets)
        ]
        sequences.append(
            (
                tier,
                offsets[-1],
                sum(piece.length**2 for piece in window),
                token_bytes,
                pieces,
            )
        )
    return list(zip(*sequences))


def _assign_balanced_steps(
    sequences: DataFrame, tiers: Sequence[int], ranks: int
) -> DataFrame:
    """Group each tier's sequences into steps by attention cost, assigning ranks in snake order to balance load."""
    counts = dict(sequences.groupBy("tier").count().collect())
    offset_rows, first_position, first_step = [], 1, 0
    for tier in sorted(counts):
        sequences_per_step = ranks * tiers[-1] // tier
        offset_rows.append((tier, first_position, first_step, sequences_per_step))
        first_position += counts[tier]
        first_step += ceil(counts[tier] / sequences_per_step)
    offsets = literal_table(
        sequences.sparkSession,
        offset_rows,
        "tier int, first long, first_step long, per_step long",
    )

    sort_columns = ["tier", "attention_cost", "sequence_id"]
    index = col("position") - col("first")
    snake_index = index % (2 * ranks)
    return (
        with_position(sequences.select(sort_columns), sort_columns)
        .join(broadcast(offsets), "tier")
        .select(
            "sequence_id",
            (col("first_step") + call_function("div", index, col("per_step"))).alias(
                "step_id"
            ),
            least(snake_index, 2 * ranks - 1 - snake_index).cast("int").alias("rank"),
        )
    )
