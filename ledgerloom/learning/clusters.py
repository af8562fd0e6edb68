"""K-means customer segmentation by transaction type mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
)

from ledgerloom.model import TRANSACTION_TYPES
from ledgerloom.runtime.scratch import materialize
from ledgerloom.warehouse.star import Star

CLUSTERS = 4
_SHARE_COLUMNS = tuple(
    f"share_{position}" for position in range(len(TRANSACTION_TYPES))
)

Centroids = dict[int, list[float]]


def cluster_by_behaviour(star: Star, convergence_threshold: float = 0.995) -> DataFrame:
    """Assign each customer a k-means cluster based on their shares of the seven transaction types.

    Clusters are initialised by dominant category: deposits, withdrawals, purchases, or all other types.
    MLlib's KMeans does not accept initial assignments. Using them makes the result reproducible and never worse
    than the initial clustering, and keeps cluster IDs consistent across runs. Each iteration is one
    aggregation, and the loop ends once the fraction of customers with an unchanged cluster reaches
    `convergence_threshold`. Convergence is guaranteed because every reassignment lowers the total distance.
    """
    profiles = materialize(_build_profiles(star), "profiles")
    category_shares = array(
        *_SHARE_COLUMNS[: CLUSTERS - 1], sum(map(col, _SHARE_COLUMNS[CLUSTERS - 1 :]))
    )
    cluster = array_position(category_shares, array_max(category_shares)) - 1
    previous_cluster = lit(-1)
    while True:
        stats = (
            profiles.withColumn("cluster", cluster)
            .groupBy("cluster")
            .agg(
                array(*map(avg, _SHARE_COLUMNS)).alias("centre"),
                count("*").alias("members"),
                count_if(col("cluster") == previous_cluster).alias("stayed"),
            )
            .collect()
        )
        if not stats:
            break
        centroids = {row.cluster: row.centre for row in stats}
        reseeded = _reseed_empty_cluster(profiles, centroids)
        cluster, previous_cluster = (
            _nearest_centroid({**centroids, **reseeded}).cluster,
            cluster,
        )
        if not reseeded and sum(
            row.stayed for row in stats
        ) >= convergence_threshold * sum(row.members for row in stats):
            break
    return profiles.select(
        "client_number", "transactions", cluster.cast("int").alias("cluster_id")
    )


def _build_profiles(star: Star) -> DataFrame:
    """Compute each customer's transaction count and per-type shares, using known transaction types only."""
    txn_type = col("transaction_type")
    shares = (
        (count_if(txn_type == name) / count("*")).alias(share_col)
        for name, share_col in zip(TRANSACTION_TYPES, _SHARE_COLUMNS)
    )
    return (
        star.transactions.filter(txn_type.isin(*TRANSACTION_TYPES))
        .groupBy("client_key")
        .agg(count("*").alias("transactions"), *shares)
        .join(star.clients.select("client_key", "client_number"), "client_key")
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `cluster` ID."""
    candidates = []
    for cluster_id, centroid in centroids.items():
        distance = sum(
            (col(share_col) - value) ** 2
            for share_col, value in zip(_SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))
        )
    return array_min(array(*candidates))


def _reseed_empty_cluster(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty cluster with the profile farthest from its nearest centroid, unless all distances are 0."""
    empty_clusters = sorted(set(range(CLUSTERS)) - set(centroids))
    if not empty_clusters:
        return {}
    distances = profiles.select(
        _nearest_centroid(centroids).distance.alias("distance"),
        array(*_SHARE_COLUMNS).alias("profile"),
    )
    farthest = distances.orderBy(desc("distance"), "profile").first()
    return {empty_clusters[0]: farthest.profile} if farthest.distance > 1e-18 else {}
