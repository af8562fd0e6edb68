import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerloom.llm import jobs, sql
from ledgerloom.llm.corpus import replicate_rows
from ledgerloom.llm.count_min import CountMin, pack_ascending, unpack_ascending
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from tests.builders import make_dataframe
from tests.comparison import assert_matches_sql, to_multiset, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_by_id,
    max_partition_size,
    prose,
)


def reference_substring_dedup(rows: list[tuple], window_size: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sort_by_id(rows):
        words, duplicate_positions = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window_size + 1):
            if tuple(words[start : start + window_size]) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(tuple(words[start : start + window_size]))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        results[doc_id, len(words), len(duplicate_positions), deduplicated_text] += 1
    return results


@given(st.lists(st.integers(-(2**63), 2**63 - 1)).map(sorted))
@examples(deadline=None, database=None)
def test_integer_packing_round_trip(values):
    assert (
        unpack_ascending(pack_ascending(np.array(values, np.int64))).tolist() == values
    )


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    sketch = CountMin(width=120_000, depth=2, shard_counters=50_000)
    rng = np.random.default_rng(0)
    partitions = [rng.integers(0, 200_000, 10_000).astype(np.uint64) for _ in range(3)]
    messages = defaultdict(dict)
    responses = defaultdict(list)
    for partition_id, hashes in enumerate(partitions):
        for shard, message in sketch.partition_sketch(hashes):
            messages[shard][partition_id] = message
    for _, shard_messages in sorted(messages.items()):
        for partition_id, response in zip(
            shard_messages, sketch.merge(list(shard_messages.values()))
        ):
            responses[partition_id].append(response)

    estimated = np.concatenate(
        [
            sketch.estimated_repeated(partition, responses[i])
            for i, partition in enumerate(partitions)
        ]
    )
    _, inverse, counts = np.unique(
        np.concatenate(partitions), return_inverse=True, return_counts=True
    )
    assert (
        estimated[counts[inverse] > 1].all()
        and estimated[counts[inverse] == 1].mean() < 0.06
    )


@pytest.mark.parametrize(
    "counters_per_byte", [0.7, 0.000001], ids=["a roomy sketch", "a saturated sketch"]
)
def test_deduplication_matches_brute_force(
    spark, many_partitions, plan_of, counters_per_byte
):
    overlapping_rows = [
        (i, f"{prose(i, 30)}\n{prose(0, i % 12)} {prose(-i, 3)}") for i in range(1, 90)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *overlapping_rows,
        (95, "la " * 30),
        (96, prose(0, 12).upper()),
        (None, prose(5, 30)),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows),
        5,
        counters_per_byte,
        chunk_bytes=30_000,
        shard_counters=100_000,
    )
    assert to_multiset(deduplicated_df) == reference_substring_dedup(rows, 5)
    assert plan_of(deduplicated_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("shared_id", [7, None])
def test_texts_sharing_an_id_are_deduplicated_deterministically_without_skew(
    spark, many_partitions, shared_id
):
    rows = [
        (shared_id, f"{prose(seed, 20)} {prose(-1 - seed % 5, 5 + seed % 7)}")
        for seed in range(10, 310)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), 5, chunk_bytes=1_000
    )
    assert to_multiset(deduplicated_df) == reference_substring_dedup(rows, 5)
    assert max_partition_size(deduplicated_df) < len(rows) / 3


def test_heavily_duplicated_rows_match_reference(spark):
    duplicate_rows = [(5, prose(5, 30)), (None, " too\tshort "), (6, None)] * 200
    rows = [*EDGE_CASE_ROWS[:-1], *duplicate_rows, (1, prose(5, 8)), (9, prose(5, 40))]
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows), 5, chunk_bytes=2_000)
    ) == reference_substring_dedup(rows, 5)


def test_replicate_rows_spreads_frequent_row_across_partitions(spark):
    replica_counts = {"never": 0, "once": 1, "one run": 10, None: 1_003}
    replicated_df = replicate_rows(
        make_dataframe(spark, "name string, times long", list(replica_counts.items())),
        "times",
        run_length=10,
    )
    assert to_multiset(replicated_df) == Counter(
        {(name,): count for name, count in replica_counts.items()}
    )
    assert (
        max_partition_size(replicated_df.filter(col("name").isNull()))
        < replica_counts[None] / 3
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "too short"), (2, "too short"), (3, None)]],
    ids=["no rows", "no windows"],
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert Counter(
        to_tuples(remove_repeated_passages(documents(spark, rows)))
    ) == reference_substring_dedup(rows, 20)


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        jobs.repeated_passages(spark, medium_data), sql.REPEATED_PASSAGES, medium_data
    )
