import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import jobs, sql
from ledgerloom.llm.embedding_dedup import (
    find_similar_pairs,
    group_similar_embeddings,
    compute_principal_axes,
)
from tests.comparison import assert_matches_sql, to_multiset, to_tuples
from tests.llm.corpora import min_reachable_ids, with_conflicting_columns

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]


def table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_clustered_vectors(count: int, dimensions: int = 16) -> np.ndarray:
    """Generate clustered vectors with cosine similarities above and below 0.98. About a third share one centroid."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(30, dimensions)) * np.geomspace(3, 0.3, dimensions)
    return centroids[np.maximum(rng.integers(-15, 30, count), 0)] + rng.normal(
        scale=0.25, size=(count, dimensions)
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("threshold", [-0.5, 0.7, 0.98])
@pytest.mark.parametrize("dimensions", [1, 3, 16])
def test_early_termination_finds_all_similar_pairs(threshold, dimensions):
    left, right = np.split(unit(make_clustered_vectors(200, dimensions)), [70])
    assert list(zip(*find_similar_pairs(left, right, threshold))) == list(
        zip(*np.nonzero(left @ right.T >= threshold))
    )


def test_principal_axes_are_orthonormal_and_sorted_by_descending_energy(spark):
    vectors = unit(make_clustered_vectors(300)[:, ::-1])
    axes = compute_principal_axes(
        spark.createDataFrame(pa.table({"vector": vectors.tolist()}))
    )[16]
    assert np.allclose(axes @ axes.T, np.eye(16))
    assert np.all(np.diff(((vectors @ axes) ** 2).sum(axis=0)) <= 0)


def test_groups_match_brute_force_across_multiple_tiles(spark, no_broadcast):
    vectors = np.concatenate(
        [make_clustered_vectors(1_300), make_clustered_vectors(1_300)[[0] * 200]]
    )
    labels = np.arange(len(vectors)) % 5 // 4
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    ids = list(range(len(vectors), 0, -1))
    expected = list(
        zip(
            ids, (adjacency.sum(axis=1) - 1).tolist(), min_reachable_ids(ids, adjacency)
        )
    )

    edge_cases = {
        (5_000, (3.0, 4.0), 7): (5_000, 3, 5_000),
        (5_001, (3e200, 4e200), 7): (5_001, 3, 5_000),
        (None, (3e-200, 4e-200), 7): (None, 3, 5_000),
        (5_002, (3.0, 4.0, 0.0), 7): (5_002, 0, 5_002),
        (5_003, (1.0, 0.0), 8): (5_003, 1, 5_003),
        (5_004, (0.98, math.sqrt(1 - 0.98**2)), 8): (5_004, 1, 5_003),
    }
    duplicate_row = next(iter(edge_cases))
    rows = [*zip(ids, vectors.tolist(), labels.tolist()), *edge_cases, duplicate_row]
    groups_df = group_similar_embeddings(
        with_conflicting_columns(spark.createDataFrame(table(rows))), tile_size=300
    )
    assert to_multiset(groups_df) == Counter(
        [*expected, *edge_cases.values(), edge_cases[duplicate_row]]
    )


def test_empty_input_returns_no_groups(spark):
    assert to_tuples(group_similar_embeddings(spark.createDataFrame(table([])))) == []


def test_job_matches_reference_sql_with_invalid_embeddings_and_null_labels(
    spark, tmp_path
):
    vectors = [*make_clustered_vectors(150).tolist(), *INVALID_EMBEDDINGS * 6]
    rows = [
        (vec_id, vector, [0, 0, 0, 1, None][vec_id % 5])
        for vec_id, vector in enumerate(vectors)
    ]
    pq.write_table(table(rows), tmp_path / "embeddings.parquet")
    assert_matches_sql(
        jobs.embedding_near_copies(spark, str(tmp_path)),
        sql.EMBEDDING_NEAR_DUPLICATES,
        str(tmp_path),
    )
