import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.sharding import assign_shards, write_shards
from tests.comparison import to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def group_by_shard(assignment_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(assignment_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_each_node_is_bisected_along_its_widest_dimension(spark, tmp_path):
    # German documents vary by source but not length; English documents vary by length but not source.
    german_rows = [(i, f"{i:012}", "ab"[i % 2], "de") for i in range(12)]
    english_rows = [
        (20 + i, f"{i:0{2 if i < 12 else 22}}", "a", "en") for i in range(16)
    ]
    docs_df = documents(spark, german_rows + english_rows)
    assignment_df = assign_shards(
        docs_df, ["lang", "source", "n_chars"], target_bytes=120
    )
    expected = {
        0: [0, 2, 4, 6, 8, 10],
        1: [1, 3, 5, 7, 9, 11],
        2: list(range(20, 32)),
        3: [32, 33, 34, 35],
    }
    assert {
        shard: [row.doc_id for row in shard_rows]
        for shard, shard_rows in group_by_shard(assignment_df).items()
    } == expected

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    for shard, doc_ids in expected.items():
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert [
            document["doc_id"]
            for document in pq.read_table(file)["document"].to_pylist()
        ] == doc_ids


def test_splits_hot_key_but_colocates_small_duplicate_groups(
    spark, no_broadcast, many_partitions
):
    rows = [
        (doc_id, "hot" if doc_id < 600 else f"{doc_id // 3:03}", "web", None)
        for doc_id in range(900)
    ]
    shards = group_by_shard(
        assign_shards(documents(spark, rows), ["lang", "source"], shards=3)
    )
    assert [len(shard_rows) for shard_rows in shards.values()] == pytest.approx(
        [300] * 3, abs=3
    )
    small_group_counts = Counter(
        (row.doc_id // 3, row.shard)
        for shard_rows in shards.values()
        for row in shard_rows
        if row.doc_id >= 600
    )
    assert set(small_group_counts.values()) == {3}


def test_assigns_slot_to_every_edge_case_row(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assignment_df = assign_shards(docs_df, ["source", "n_chars"], shards=2)
    assigned_docs = Counter(
        (row.doc_id, row.size)
        for shard_rows in group_by_shard(assignment_df).values()
        for row in shard_rows
    )
    assert assigned_docs == Counter(
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in EDGE_CASE_ROWS
    )
    with pytest.raises(ValueError, match="different doc_id"):
        write_shards(docs_df, assignment_df, str(tmp_path / "shards"))


def test_empty_input_returns_no_assignments(spark):
    assert to_tuples(assign_shards(documents(spark, []), ["lang"], shards=2)) == []


def test_job_balances_shard_sizes_to_within_one_duplicate_group(spark, medium_data):
    rows = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    text_by_id = {row["doc_id"]: row["text"].encode() for row in rows}
    shards = group_by_shard(jobs.shard_assignment(spark, medium_data))
    assert sorted(
        (row.doc_id, row.text_crc32)
        for shard_rows in shards.values()
        for row in shard_rows
    ) == [(doc_id, zlib.crc32(text)) for doc_id, text in sorted(text_by_id.items())]
    group_sizes = [
        (len(text) + 8) * count for text, count in Counter(text_by_id.values()).items()
    ]
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(24)]
    assert shard_sizes == pytest.approx(
        [sum(group_sizes) / 24] * 24, abs=max(group_sizes)
    )


@pytest.mark.parametrize("shared_id", [7, None])
def test_splits_identical_rows_exceeding_half_a_shard(spark, shared_id):
    rows = [(shared_id, "same", "web")] * 300 + [
        (doc_id, f"{doc_id:04}", "code") for doc_id in range(100, 200)
    ]
    assigned_slots = to_tuples(
        assign_shards(documents(spark, rows), ["source"], shards=4), "shard", "slot"
    )
    assert sorted(assigned_slots) == [
        (shard, slot) for shard in range(4) for slot in range(100)
    ]
