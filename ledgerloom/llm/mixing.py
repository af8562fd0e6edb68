"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks, and each schedule slot holds one block. With weight w,
block j is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Every slot goes to the released
block with the earliest deadline. After any t slots, each source's block count differs from w * t by less than one.

Sources of equal weight form a group (the `team` column) and share its slots round-robin. Block j of member k of m
is the group's block j * m + k, whose window lies within the member's own, so the bound holds for every member.
Temperature sampling over n documents gives fewer than sqrt(2 * n) distinct weights, regardless of the source count.

Weights are converted to integer shares of a period, so the schedule repeats. Group slots are precomputed for one
period, and Spark derives each document's position from its rank. No document or source rows pass through Python.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgerloom.operators.frames import literal_table, shuffle_partitions
from ledgerloom.operators.joins import skew_safe_join, slices_of_hot_keys
from ledgerloom.operators.ranking import with_position
from ledgerloom.runtime.scratch import materialize

# Minimum period, in slots, when weights are rounded to integer shares.
SHARE_RESOLUTION = 10_000
# The period is scaled so the lowest-weight group gets at least this many slots, keeping rounding error within 0.1%.
MIN_SHARE = 1_000

_BROADCAST_TURNS = 200_000
_TURNS_PER_ROW = 1_000


class TableBackedWeights(Mapping):
    """Weights backed by a (source, weight) DataFrame, collected to the driver only when accessed as a mapping."""

    def __init__(self, table: DataFrame):
        self.table = table

    @cached_property
    def _fetched(self) -> dict[str | None, float]:
        return dict(self.table.collect())

    def __getitem__(self, source: str | None) -> float:
        return self._fetched[source]

    def __iter__(self) -> Iterator[str | None]:
        return iter(self._fetched)

    def __len__(self) -> int:
        return len(self._fetched)


@dataclass(frozen=True)
class Mixture:
    """Target document weights by source, not necessarily normalized. The `None` key matches null sources.

    All unlisted sources are combined into one stream with weight `other_sources`.
    """

    weights: Mapping[str | None, float]
    other_sources: float = 0.0

    def __post_init__(self):
        local_weights = (
            ()
            if isinstance(self.weights, TableBackedWeights)
            else self.weights.values()
        )
        _check_weights(*local_weights, self.other_sources)


def build_temperature_mixture(
    documents: DataFrame, exponent: float = 0.5, max_boost: float = 1.25
) -> Mixture:
    """Weight each source in proportion to its document count raised to `exponent` (between 0 and 1).

    Weights are capped at `max_boost` times the source's share of the corpus, so no source is exhausted until the
    mixture reaches about 1 / max_boost of the corpus's document count.
    """
    sources = materialize(
        documents.groupBy(_source()).agg(F.count("*").alias("size")), "source-sizes"
    )
    size_counts = sorted(sources.groupBy("size").count().collect())
    total = sum(size * count for size, count in size_counts)

    weights = {}
    remaining_weight = 1.0
    normalizer = math.fsum(size**exponent * count for size, count in size_counts)
    for size, count in size_counts:
        weights[size] = min(
            remaining_weight * size**exponent / normalizer, max_boost * size / total
        )
        remaining_weight -= weights[size] * count
        normalizer -= size**exponent * count
    _check_weights(*weights.values())
    weights_by_size = literal_table(
        documents.sparkSession, weights.items(), "size long, weight double"
    )
    return Mixture(
        TableBackedWeights(
            sources.join(broadcast(weights_by_size), "size").select("source", "weight")
        )
    )


def schedule_documents(
    documents: DataFrame,
    mixture: Mixture,
    block_documents: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row as a `document` struct with its weight, epoch, block, release, deadline, slot and position.

    The mixture ends at the first slot whose source has already been read `epochs` times. Remaining documents and
    zero-weight documents are returned once with `selected` false; the latter have a null slot. Only a source's last
    block may be partial, which leaves a gap in the positions. Weights are normalized over non-empty sources.

    Texts are not read. Order within a source is determined by `seed` and doc_id, so rows with duplicate or null ids
    are adjacent, in nondeterministic order. Skewed sources and ids are never shuffled to a single task.
    """
    spark = documents.sparkSession
    sources = _assign_source_streams(documents, mixture)
    num_blocks = _div(col("size") * epochs + block_documents - 1, lit(block_documents))
    by_weight = sources.filter(col("target") > 0).groupBy("target")
    group_stats = by_weight.agg(
        F.min("stream").alias("first"),
        (F.max("stream") - F.min("stream") + 1).alias("members"),
        F.min(struct(num_blocks.alias("blocks"), "stream")).alias("shortest"),
        F.max(num_blocks).alias("most_blocks"),
    )
    groups = {group.first: group for group in group_stats.collect()}
    shares = _to_integer_shares(
        {group_id: group.target * group.members for group_id, group in groups.items()}
    )
    required_slots = {
        group_id: group.most_blocks * group.members + 1
        for group_id, group in groups.items()
    }
    slots = schedule_pfair_period(shares, required_slots)
    period = max(sum(shares.values()), 1)

    def find_first_empty_slot(group_id: int) -> int:
        group = groups[group_id]
        cycle, turn = divmod(
            group.shortest.blocks * group.members + group.shortest.stream - group_id,
            shares[group_id],
        )
        return cycle * period + slots[group_id][turn]

    end_slot = min(map(find_first_empty_slot, groups), default=0)
    group_shares = literal_table(
        spark,
        [
            (group.target, group_id, group.members, shares[group_id])
            for group_id, group in groups.items()
        ],
        "target double, team long, members long, share long",
    )
    keyed = documents.select(
        struct("*").alias("document"),
        _source_key(),
        xxhash64(lit(seed), "doc_id").alias("lot"),
    )
    streams = skew_safe_join(
        keyed, sources, ["key"], "left", keys_like=sources, weight="count"
    ).drop("key", "count")

    index = col("epoch") * col("size") + col("rank")
    block = col("block")
    share = col("share")
    group_block = block * col("members") + col("stream") - col("team")
    slot = _div(group_block, share) * period + col("slot_in_period")
    # Each member gets `share` slots per member period. Use decimal because its multiples can overflow 64 bits.
    member_period = col("members").cast("decimal(38, 0)") * period
    return (
        _rank_within_streams(streams)
        .join(broadcast(group_shares), "target", "left")
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("block", _div(index, lit(block_documents)))
        .withColumn("turn", coalesce(group_block % share, block))
        .join(_build_slot_table(spark, slots), ["team", "turn"], "left")
        .select(
            "document",
            (share / member_period.cast("double")).alias("weight"),
            "epoch",
            "block",
            _div(block * member_period, share).alias("release"),
            _div((block + 1) * member_period + share - 1, share).alias("deadline"),
            slot.alias("slot"),
            (slot * block_documents + index % block_documents).alias("position"),
            coalesce(slot < end_slot, lit(False)).alias("selected"),
        )
        .filter(col("selected") | (col("epoch") == 0))
    )


def select_scheduled_documents(schedule: DataFrame) -> DataFrame:
    """Return the selected documents in schedule order, with their original columns."""
    return schedule.filter("selected").orderBy("position").select("document.*")


def schedule_pfair_period(
    shares: Mapping[int, int], required_slots: Mapping[int, int] | None = None
) -> dict[int, list[int]]:
    """Return each group's slots within one period of sum(shares) slots. Deadline ties go to the lowest group id.

    A group is dropped once it has its `required_slots`, so cost scales with the block count, not the period length.
    """
    period = sum(shares.values())
    required_slots = required_slots or shares
    slots: dict[int, list[int]] = {group_id: [] for group_id in shares}
    slot = 0
    unreleased = sorted((0, group_id) for group_id in shares)
    released = []
    while unreleased or released:
        if not released:
            slot = max(slot, unreleased[0][0])
        while unreleased and unreleased[0][0] <= slot:
            _, group_id = heappop(unreleased)
            heappush(
                released,
                (-(-(len(slots[group_id]) + 1) * period // shares[group_id]), group_id),
            )
        _, group_id = heappop(released)
        slots[group_id].append(slot)
        if len(slots[group_id]) < min(shares[group_id], required_slots[group_id]):
            heappush(
                unreleased,
                (len(slots[group_id]) * period // shares[group_id], group_id),
            )
        slot += 1
    return slots


def _check_weights(*weights: float) -> None:
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")


def _to_integer_shares(weights: Mapping[int, float]) -> dict[int, int]:
    """Scale positive weights to integer shares. Small integer weights are preserved exactly."""
    total = math.fsum(weights.values())
    is_exact = total <= SHARE_RESOLUTION and all(
        weight == int(weight) for weight in weights.values()
    )
    scale = (
        1
        if is_exact
        else max(SHARE_RESOLUTION / total, MIN_SHARE / min(weights.values()))
    )
    return {group_id: round(weight * scale) for group_id, weight in weights.items()}


def _assign_source_streams(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's join key and row count, with the id, size and target weight of its stream.

    Streams are numbered by descending weight, so the members of a group have consecutive ids.
    """
    if isinstance(mixture.weights, TableBackedWeights):
        weights = mixture.weights.table
    else:
        weight_rows = [
            (source, float(weight)) for source, weight in mixture.weights.items()
        ]
        weights = literal_table(
            documents.sparkSession, weight_rows, "source string, weight double"
        )
    keyed_weights = weights.select(_source_key(), _source_key().alias("name"), "weight")
    counts = (
        documents.groupBy(_source_key())
        .count()
        .join(keyed_weights, "key", "left")
        .fillna("others", "name")
    )
    target = coalesce("weight", lit(float(mixture.other_sources))).alias("target")
    sizes = counts.groupBy("name", target).agg(F.sum("count").alias("size"))
    streams = with_position(sizes, [desc("target"), xxhash64("name"), "name"], "stream")
    return materialize(
        skew_safe_join(counts, streams, ["name"]).drop("name", "weight"), "sources"
    )


def _build_slot_table(spark: SparkSession, slots: Mapping[int, list[int]]) -> DataFrame:
    """Build a lookup table from (`team`, `turn`) to `slot_in_period`. It is broadcast only if small enough."""
    chunks = [
        (group_id, start, group_slots[start : start + _TURNS_PER_ROW])
        for group_id, group_slots in slots.items()
        for start in range(0, len(group_slots), _TURNS_PER_ROW)
    ]
    slot_table = (
        literal_table(spark, chunks, "team long, start long, slots array<long>")
        .select("team", "start", posexplode("slots").alias("place", "slot_in_period"))
        .select("team", (col("start") + col("place")).alias("turn"), "slot_in_period")
    )
    return slot_table.hint(
        "broadcast" if sum(map(len, slots.values())) <= _BROADCAST_TURNS else "merge"
    )


def _rank_within_streams(streams: DataFrame) -> DataFrame:
    """Add a zero-based rank by the `lot` hash within each stream, without shuffling a stream to a single task.

    Hashes are uniform, so their leading bits split even the largest stream into ordered, evenly sized buckets. Only
    a heavily duplicated id can skew a bucket; a range sort then gives the same ranks but materializes a copy.
    """
    if slices_of_hot_keys(streams, col("lot")):
        return _rank_within_ranges(streams)
    bucket_bits = (4 * shuffle_partitions(streams)).bit_length()
    bucketed = streams.withColumn("bucket", shiftright("lot", 64 - bucket_bits))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy("stream", "bucket")
        .count()
        .select("stream", "bucket", bucket_offset.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("stream", "bucket").orderBy("lot")) - 1
    )
    return bucketed.join(offsets, ["stream", "bucket"]).withColumn(
        "rank", col("before") + rank_in_bucket
    )


def _rank_within_ranges(streams: DataFrame) -> DataFrame:
    """Rank rows with a range sort, breaking hash ties by input partition id, which is stable across task retries."""
    ordered = with_position(
        streams.withColumn("origin", spark_partition_id()),
        ["stream", "lot", "origin"],
        "rank",
    )
    min_ranks = ordered.groupBy("stream").agg(F.min("rank").alias("first"))
    return skew_safe_join(ordered, min_ranks, ["stream"], "left").withColumn(
        "rank", col("rank") - col("first")
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _source_key() -> Column:
    """Return a non-null join key for the source, so documents with a null source still match in joins."""
    return coalesce(concat(lit("="), _source()), lit("none")).alias("key")


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
