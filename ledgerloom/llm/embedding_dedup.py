"""Near-duplicate detection for embeddings: an exact search for same-label pairs that meet a cosine threshold.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates most of the
norm in the leading dimensions. They are then sorted along the first axis and split into tiles. Tile pairs are
compared a few dimensions at a time. The remaining dimensions contribute at most the product of the two suffix norms
to a dot product, so a vector is pruned as soon as none of its pairs can meet the threshold. Tiles that are too far
apart on the first axis are never joined.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from ledgerloom.llm.linking import assign_component_ids, reduce_to_star_edges
from ledgerloom.llm.tasks import Batches, ColumnBatches, map_batches
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.ranking import with_position
from ledgerloom.runtime.scratch import materialize

# Tolerance for double-precision rounding error, so a pair exactly at the threshold still matches.
ROUNDING_TOLERANCE = 1e-13
# Fractions of the dimensions after which the pruning bound is checked.
CHECKPOINTS = (1 / 8, 1 / 4, 1 / 2, 1)

# Number of tile rows compared at a time.
_CHUNK_ROWS = 256


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, tile_size: int = 2048
) -> DataFrame:
    """Return each row's vec_id, n_links (direct neighbor count) and component_id (minimum id in its component).

    Rows match only if they have the same non-null label and the same dimensionality. Null, empty and zero vectors,
    and those with null or non-finite elements, never match. Identical vectors, including duplicate rows, match each
    other and are deduplicated before comparison. Null ids are ignored when choosing a component_id.

    Cost is quadratic in the number of distinct vectors per label and is distributed across tasks by tile pair.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    keyed = _add_vector_keys(embeddings)
    distinct_vectors = (
        keyed.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(
            first("family").alias("family"),
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    distinct_vectors = materialize(distinct_vectors, "different-vectors")
    rotated = map_batches(
        distinct_vectors,
        partial(_rotate, compute_principal_axes(distinct_vectors)),
        "key binary, family string, copies long, least_id long, lead double, vector binary",
    )
    nodes = with_position(rotated, ["family", "lead", "key"], "node")

    edges = map_batches(
        _build_tile_pairs(nodes, threshold, tile_size),
        partial(_compare_tiles, threshold),
        "a long, b long, links long",
    )
    edges = materialize(edges, "vector-links")
    components = assign_component_ids(nodes, edges.filter(col("a") != col("b")))
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    results = (
        nodes.join(components, "node")
        .join(degrees, "node", "left")
        .select(
            "key",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            "component_id",
        )
    )
    return skew_safe_join(
        keyed.select("vec_id", "key"), results, ["key"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def compute_principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Return a principal-axis rotation matrix per `vector` dimensionality, with axes in descending eigenvalue order.

    Spark aggregates the second moments of the unit vectors; only that square matrix is collected to the driver.
    The vectors are not mean-centered, since that would change their cosine similarities.
    """
    cell_keys = ["dimensions", "row", "column"]
    sums = map_batches(
        vectors.select("vector"),
        _compute_second_moments,
        "dimensions int, row int, products array<double>",
    )
    cells = sums.select(
        "dimensions", "row", posexplode("products").alias("column", "product")
    )
    moments = cells.groupBy(cell_keys).agg(F.sum("product").alias("moment")).toArrow()
    moments = moments.sort_by([(name, "ascending") for name in cell_keys])
    axes = {}
    for dim in pc.unique(moments["dimensions"]).to_pylist():
        matrix = (
            moments.filter(pc.field("dimensions") == dim)["moment"]
            .to_numpy()
            .reshape(dim, dim)
        )
        axes[dim] = np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()
    return axes


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `left` and `right` row indices of all unit vector pairs whose dot product meets the threshold."""
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)))
    start = 0
    for fraction in CHECKPOINTS:
        stop = math.ceil(fraction * left.shape[1])
        dot_products += left[rows, start:stop] @ right[columns, start:stop].T
        residual = np.outer(
            np.linalg.norm(left[rows, stop:], axis=1),
            np.linalg.norm(right[columns, stop:], axis=1),
        )
        is_candidate = dot_products + residual >= threshold - ROUNDING_TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        start = stop
        dot_products = dot_products[row_mask][:, column_mask]
        if not len(rows):
            break
    match_rows, match_columns = np.nonzero(
        dot_products >= threshold - ROUNDING_TOLERANCE
    )
    return rows[match_rows], columns[match_columns]


def _add_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Return vec_id, vector, `family` (the blocking key) and `key` (a digest of both, null if the row can't match)."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_comparable = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    blocking_key = concat_ws(":", size(vector), col("label").cast("string"))
    key = when(
        is_comparable, unhex(sha2(concat(vector.cast("string"), blocking_key), 256))
    )
    return embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        blocking_key.alias("family"),
        key.alias("key"),
    )


def _build_tile_pairs(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return candidate (`tile`, `partner`) vector arrays, pruning pairs by their bounds before shuffling the tiles."""
    tiles = nodes.groupBy("family", floor(col("node") / tile_size).alias("number")).agg(
        F.min("lead").alias("low"),
        F.max("lead").alias("high"),
        sort_array(collect_list(struct("node", "copies", "vector"))).alias("tile"),
    )
    tiles = materialize(tiles, "tiles")
    last_tile_ids = tiles.groupBy("family").agg(F.max("number").alias("last"))
    # Euclidean distance between unit vectors at the threshold, which also bounds their distance on any single axis.
    max_distance = math.sqrt(2 - 2 * (threshold - ROUNDING_TOLERANCE))
    pairs = (
        tiles.select("family", "number", "high")
        .join(last_tile_ids, "family")
        .repartition("family", "number")
        .withColumn("other", explode(sequence("number", "last")))
        .join(
            tiles.select("family", col("number").alias("other"), "low"),
            ["family", "other"],
        )
        .filter(col("low") - col("high") <= max_distance)
    )
    right_tiles = tiles.select(
        "family", col("number").alias("other"), col("tile").alias("partner")
    )
    pairs_with_left_tile = pairs.join(
        tiles.select("family", "number", "tile"), ["family", "number"]
    )
    return pairs_with_left_tile.join(right_tiles, ["family", "other"]).select(
        "tile", "partner"
    )


def _normalize_vectors(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by dimensionality and yield each group's rows with their L2-normalized vectors."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dims):
            rows = batch.filter(pc.equal(dims, dim))
            vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
            # Scale first to avoid overflow or underflow when squaring the components.
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_second_moments(batches: Batches) -> ColumnBatches:
    sums: dict[int, np.ndarray] = {}
    for _, vectors in _normalize_vectors(batches):
        sums[vectors.shape[1]] = sums.get(vectors.shape[1], 0) + vectors.T @ vectors
    for dim, matrix in sums.items():
        yield [dim] * dim, range(dim), list(matrix)


def _rotate(axes: Mapping[int, np.ndarray], batches: Batches) -> ColumnBatches:
    for rows, vectors in _normalize_vectors(batches):
        rotated = vectors @ axes[vectors.shape[1]]
        packed = [vector.tobytes() for vector in rotated]
        yield rows["key"], rows["family"], rows["copies"], rows["least_id"], rotated[
            :, 0
        ], packed


def _compare_tiles(threshold: float, batches: Batches) -> ColumnBatches:
    """For each tile pair, yield every matched node `a`, its local component root `b` and its matching row count."""
    for batch in batches:
        for tile, other_tile in zip(batch["tile"], batch["partner"]):
            node_ids, row_counts, packed = pa.concat_arrays(
                [tile.values, other_tile.values]
            ).flatten()
            node_ids = node_ids.to_numpy()
            row_counts = row_counts.to_numpy()
            left, right = np.split(
                np.frombuffer(b"".join(packed.to_pylist())).reshape(len(node_ids), -1),
                [len(tile)],
            )

            degrees = np.zeros(len(node_ids), np.int64)
            roots = np.arange(len(node_ids))
            for start in range(0, len(left), _CHUNK_ROWS):
                rows, columns = find_similar_pairs(
                    left[start : start + _CHUNK_ROWS], right, threshold
                )
                rows, columns = rows + start, columns + len(left)
                upper_triangle = node_ids[rows] < node_ids[columns]
                rows = rows[upper_triangle]
                columns = columns[upper_triangle]
                np.add.at(degrees, rows, row_counts[columns])
                np.add.at(degrees, columns, row_counts[rows])
                leaves, centers = reduce_to_star_edges(roots[rows], roots[columns])
                roots[leaves] = centers
                roots = roots[roots]
            matched = np.flatnonzero(degrees)
            yield node_ids[matched], node_ids[roots[matched]], degrees[matched]
