import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64

from ledgerloom.llm import jobs
from ledgerloom.llm.linking import reduce_to_star_edges
from ledgerloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_by_simhash,
    tile_pairs,
)
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, min_reachable_ids, prose


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    adjacency = np.array(
        [
            [(left ^ right).bit_count() <= 2 for right in fingerprints]
            for left in fingerprints
        ]
    )
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, fingerprints, min_reachable_ids(ids, adjacency)))


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "TWO Éwords", "a b a b a b", "no break\x1fhere\x0bor there"],
)
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_star_edges_preserve_connected_components():
    src, dst = np.random.default_rng(1).integers(0, 300, (2, 200))
    adjacency = np.zeros((300, 300), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    expected = {
        node: min_id
        for node, min_id in enumerate(min_reachable_ids(range(300), adjacency))
        if node != min_id
    }
    assert dict(zip(*reduce_to_star_edges(src, dst))) == expected


@pytest.mark.parametrize("radius, cell_size", [(2, 40), (3, 10_000)])
def test_tile_pairs_cover_hamming_radius_and_prune_by_popcount(
    spark, no_broadcast, radius, cell_size
):
    rng = random.Random(radius)
    centres = (
        [rng.getrandbits(64) for _ in range(30)]
        + [0, 2**64 - 1]
        + [rng.getrandbits(64)] * 30
    )
    fingerprints = {
        centre ^ 1 << rng.randrange(64) ^ rng.getrandbits(1) << rng.randrange(64)
        for centre in centres * 8
    }
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.array(list(fingerprints), np.uint64).view(np.int64)})
    )

    candidate_pairs = set()
    for pair in to_tuples(
        tile_pairs(nodes_df, radius, tile_size=8, cell_size=cell_size)
    ):
        left_tile, right_tile = ([value % 2**64 for value in side] for side in pair)
        assert (
            len(left_tile) < 30
            and abs(left_tile[0].bit_count() - right_tile[0].bit_count()) <= radius
        )
        candidate_pairs |= {frozenset((a, b)) for a in left_tile for b in right_tile}
    assert candidate_pairs >= {
        frozenset((a, b))
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    }


def test_drop_near_duplicates_keeps_one_document_per_group(
    spark, no_broadcast, plan_of
):
    near_duplicates = [
        (doc_id, f"{prose(1, 300)} {prose(doc_id, doc_id % 9)}")
        for doc_id in range(10, 70)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *((doc_id, "The Same") for doc_id in range(100, 400)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(rows, reference_groups(rows))
        if doc_id == component_id
    }
    assert plan_of(deduplicated_df).split("LeftSemi")[0].count("Exchange") == 0
    assert deduplicated_df.columns == docs_df.columns and len(expected) < 40
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_empty_table_has_no_groups(spark):
    assert to_tuples(group_by_simhash(documents(spark, []))) == []


def test_job_matches_all_pairs_reference(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_groups(rows)
    ]
    assert sorted(to_tuples(jobs.simhash_near_copies(spark, medium_data))) == sorted(
        expected
    )
