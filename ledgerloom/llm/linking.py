"""Cluster near-duplicate pairs into connected components, each identified by its minimum id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgerloom.llm.tasks import Batches, ColumnBatches, map_batches
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges (src, dst) to one from each node to its component's minimum node, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a component_id: the minimum `least_id` among the nodes reachable through `edges` (a, b)."""
    reduced_edges = map_batches(
        edges.select("a", "b").hint("rebalance", "a"), _reduce_edges, "a long, b long"
    )
    members = materialize(
        nodes.select("node", "least_id").join(
            connected_components(reduced_edges), "node"
        ),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = skew_safe_join(
        members.select("node", "component"), component_ids, ["component"]
    )
    component_id = coalesce("component_id", "least_id").alias("component_id")
    return nodes.join(assignments, "node", "left").select("node", component_id)


def _reduce_edges(batches: Batches) -> ColumnBatches:
    for batch in batches:
        yield reduce_to_star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())
