"""Connected components for graphs of any size and topology."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize


def star_edges(
    memberships: DataFrame, node: str, group_cols: Sequence[str]
) -> DataFrame:
    """Build edges (a, b) from each node to the minimum node of its group.

    A group of n nodes produces n - 1 edges instead of one per pair.
    """
    hubs = memberships.groupBy(*group_cols).agg(
        F.min(node).alias("b"), F.max(node).alias("greatest")
    )
    multi_node_groups = hubs.filter(col("b") != col("greatest")).drop("greatest")
    edges = skew_safe_join(memberships, multi_node_groups, group_cols).select(
        col(node).alias("a"), "b"
    )
    return edges.filter(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (a, b) with a representative node of its `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): until no edges remain, each node merges
    into the first of itself and its neighbours in a random ordering. Each iteration removes a constant
    fraction of the nodes, so even a long chain takes O(log n) progressively cheaper iterations.
    Each ordering is used twice, which fully collapses a star graph of any size.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    merges = []
    for iteration in count():
        merges.append(
            materialize(_choose_representatives(edges, seed=iteration // 2), "merges")
        )
        edges = materialize(_contract(edges, merges[-1]), "edges")
        if edges.isEmpty():
            break

    labels = merges.pop()
    for previous_merges in reversed(merges):
        labels = materialize(
            _relabel_nodes(previous_merges, "component", labels), "labels"
        )
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest hash for `seed`."""

    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _contract(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Map edge endpoints to their representatives, then drop self-loops and duplicate edges."""
    relabeled_edges = _relabel_nodes(
        _relabel_nodes(edges, "a", merges), "b", merges, keys_like=edges
    )
    remaining_edges = relabeled_edges.filter(col("a") != col("b"))
    return remaining_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(
    rows: DataFrame, column: str, merges: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    targets = merges.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined_df = skew_safe_join(rows, targets, [column], "left", keys_like)
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")
