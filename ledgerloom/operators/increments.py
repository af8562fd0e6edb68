"""Telling new rows from ones seen before, for tables whose rows are identified by their content."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, unix_date, xxhash64

from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.joins import is_broadcastable, skew_safe_join
from ledgerloom.runtime.scratch import materialize

# The most identities whose 8-byte hashes are broadcast at a time.
BROADCAST_IDENTITIES = 2_000_000

# When stored rows arrived, in days since 1970: before any batch.
_MIN_BATCH_SENTINEL = -(2**31)


def mark_seen(
    rows: DataFrame,
    stored: DataFrame,
    identity: Sequence[Column],
    day: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Add `seen`: whether a stored row, or a row of an earlier batch, has the same identity.

    Equal rows of one batch don't count against each other, so repeats keep their number.

    `identity` is evaluated on both frames, and a null in it matches nothing. `day` names the part of it
    that dates a row, which spares most of a large stored table the comparison. `batch` names a date column
    of `rows`; with it, several batches are judged in one pass as if they had been stored in turn.
    """
    if day and not is_broadcastable(stored):
        stored = possible_matches(stored, rows, identity, day)
    names = [f"_identity_{position}" for position in range(len(identity))]
    keys = [column.alias(name) for column, name in zip(identity, names)]
    arrival = unix_date(batch) if batch else lit(None).cast("int")

    sightings = stored.select(*keys, lit(_MIN_BATCH_SENTINEL).alias("_arrival"))
    if batch:
        dated = rows.filter(col(batch).isNotNull())
        sightings = sightings.unionByName(
            dated.select(*keys, arrival.alias("_arrival"))
        )
    first_sightings = sightings.groupBy(names).agg(F.min("_arrival").alias("_first"))

    matched = skew_safe_join(rows.select("*", *keys), first_sightings, names, "left")
    seen = col("_first").isNotNull() & ~col("_first").eqNullSafe(arrival)
    return matched.select(*rows.columns, seen.alias("seen"))


def unseen(
    rows: DataFrame,
    stored: DataFrame,
    identity: Sequence[Column],
    day: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """The rows that `mark_seen` does not mark."""
    return (
        mark_seen(rows, stored, identity, day, batch).filter(~col("seen")).drop("seen")
    )


def possible_matches(
    stored: DataFrame, rows: DataFrame, identity: Sequence[Column], day: str
) -> DataFrame:
    """Stored rows that include all which equal one of `rows`. Their number follows the delivery, not the history.

    Only re-sent and late rows reach back into the stored days, and other days are skipped. The days that they reach
    are taken in runs whose identities are few enough to broadcast as hashes, which filter the run during its scan.
    So the history is read about once and not shuffled. Only a day with too many rows even alone is taken whole.
    """
    reaching_back = rows.filter(col(day) <= stored.agg(F.max(day)).scalar())
    runs, crowded, room = [], [], 0
    for value, count in sorted(reaching_back.groupBy(day).count().collect()):
        if isinstance(value, datetime.date):
            # As literals, Python's dates fail before the year 1000 and shift in October 1582.
            value = value.isoformat()
        if count > BROADCAST_IDENTITIES:
            crowded.append(value)
            continue
        if count > room:
            runs.append([])
            room = BROADCAST_IDENTITIES
        runs[-1].append(value)
        room -= count

    def matches_on(days: list) -> DataFrame:
        on_days = col(day).isin(days)
        fingerprint = xxhash64(*identity).alias("_fingerprint")
        wanted = broadcast(rows.filter(on_days).select(fingerprint))
        found = (
            stored.filter(on_days)
            .select("*", fingerprint)
            .join(wanted, "_fingerprint", "left_semi")
        )
        # Writing each run's matches keeps one broadcast in use at a time.
        return materialize(found, "possible-matches") if len(runs) > 1 else found

    return union_by_name(
        [stored.filter(col(day).isin(crowded)), *map(matches_on, runs)]
    ).drop("_fingerprint")
