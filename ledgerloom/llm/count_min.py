"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005), sized to the corpus and never collected.

Counters saturate at two, since the sketch only detects duplicates. Its rows are concatenated and split into shards.
Each partition builds a sparse sketch of the counters it incremented and sends one message per shard. Each shard
sums its messages and responds to each with one bit per counter.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

# The increment and the first multiplier of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class CountMin:
    """Layout of a sketch with `depth` rows of `width` one-byte counters, split into shards of `shard_counters`."""

    width: int
    depth: int
    shard_counters: int

    def partition_sketch(self, hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Build a sparse sketch from unsigned 64-bit hashes, yielding (shard, message) for each affected shard."""
        counters, counts = np.unique(self._counters(hashes), return_counts=True)
        shards, offsets = np.divmod(counters, self.shard_counters)
        entries = offsets * 2 + (counts > 1)
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        for shard, shard_entries in zip(
            shards[shard_starts].tolist(), np.split(entries, shard_starts[1:])
        ):
            yield shard, pack_ascending(shard_entries)

    def merge(self, messages: Sequence[bytes]) -> list[tuple[int, bytes]]:
        """Sum one shard's messages. For each, return its number of counters and a bitmap of the totals above one."""
        totals = np.zeros(min(self.shard_counters, self.width * self.depth), np.uint8)
        sketches = [unpack_ascending(message) for message in messages]
        for entries in sketches:
            totals[entries >> 1] = np.minimum(
                totals[entries >> 1] + 1 + (entries & 1), 2
            )
        return [
            (len(entries), np.packbits(totals[entries >> 1] > 1).tobytes())
            for entries in sketches
        ]

    def estimated_repeated(
        self, hashes: np.ndarray, responses: Sequence[tuple[int, bytes]]
    ) -> np.ndarray:
        """Return a mask of the partition's items whose counters all exceed one, given `responses` in shard order.

        Duplicates are always flagged, including across partitions. Hash collisions can cause false positives.
        """
        _, inverse = np.unique(self._counters(hashes), return_inverse=True)
        bits = [
            np.unpackbits(np.frombuffer(packed, np.uint8), count=count)
            for count, packed in responses
        ]
        return np.concatenate(bits)[inverse].reshape(self.depth, -1).all(axis=0)

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        rows = []
        for row in range(self.depth):
            mixed = hashes + np.uint64(row * _GOLDEN_GAMMA % 2**64)
            for _ in range(2):
                mixed = (mixed ^ (mixed >> 31)) * np.uint64(_MIXER)
            rows.append((mixed >> 8).view(np.int64) % self.width + row * self.width)
        return np.concatenate(rows)


def pack_ascending(values: np.ndarray) -> bytes:
    """Delta-encode ascending 64-bit integers and compress their byte planes, typically to 1-2 bytes per value."""
    deltas = np.diff(values.astype(np.int64, copy=False), prepend=0).view(np.uint64)
    num_planes = max(1, math.ceil(int(deltas.max(initial=0)).bit_length() / 8))
    return bytes([num_planes]) + zstandard.compress(
        deltas.view(np.uint8).reshape(-1, 8).T[:num_planes].tobytes(), 1
    )


def unpack_ascending(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    deltas = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        deltas[:, byte_index] = plane
    return np.cumsum(deltas.view(np.int64).ravel())
