"""Exact silhouette coefficient (Rousseeuw, 1987) using Euclidean distance.

A client's score is ``(b - a) / max(a, b)``, where a is its mean intra-cluster distance and b its smallest mean
distance to another cluster. The score is 0 for singleton clusters or if both are 0. MLlib's evaluator uses squared
distances, which is a different metric.

Clients with a null label are excluded.
"""

from collections.abc import Sequence
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from buyerlens.functions.vectors import (
    Block,
    argsort_by_positions,
    distance_sums,
    membership_matrix,
    iter_slices,
)
from buyerlens.operators.points import (
    MAX_SHARED_VALUES,
    Points,
    group_by_block_pair,
    join_on_vector,
)
from buyerlens.support.scratch import materialize

BLOCK_ROWS = 8192
# Each task receives two tiles of up to this many blocks as sparse rows, and densifies two blocks at a time.
BLOCKS_PER_TILE = 32


def add_overall_silhouette(
    cluster_scores: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Derive mean_silhouette and overall_silhouette from each cluster's mean ``score``, partitioned by ``keys``.

    Both are null unless n clients form between 2 and n - 1 clusters.
    """
    window = Window.partitionBy(*keys)
    num_clients = F.sum("clients").over(window)
    num_clusters = count("*").over(window)
    is_defined = num_clusters.between(2, num_clients - 1)
    overall = F.sum(col("clients") * col("score")).over(window) / num_clients
    return cluster_scores.select(
        *keys,
        "cluster",
        "clients",
        when(is_defined, col("score")).alias("mean_silhouette"),
        when(is_defined, overall).alias("overall_silhouette"),
    )


def compute_exact_silhouette(
    points: Points, labelling: str = "cluster", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per cluster: cluster, clients, mean_silhouette and overall_silhouette."""
    scores = _score_members(
        _deduplicate_members(points, labelling), points.rows_per_block(block_rows)
    )
    weighted_mean = expr("sum(copies * silhouette) / sum(copies) AS score")
    return add_overall_silhouette(
        scores.groupBy("cluster").agg(F.sum("copies").alias("clients"), weighted_mean)
    )


def compute_silhouette_samples(
    points: Points, labelling: str = "cluster", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each row_ord's cluster, ``silhouette`` and ``neighbour_cluster`` (nearest other cluster by mean distance).

    The last two are null if there is only one cluster.
    """
    members = _deduplicate_members(points, labelling)
    scores = _score_members(members, points.rows_per_block(block_rows)).join(
        members.select("leader", "features"), "leader"
    )
    rows = points.table.select("row_ord", "features", col(labelling).alias("cluster"))
    scored = join_on_vector(
        rows,
        materialize(scores, "scores"),
        ["features", "cluster"],
        col("copies") / points.count,
    )
    return scored.select("row_ord", "cluster", "silhouette", "neighbour_cluster")


def _deduplicate_members(points: Points, labelling: str) -> DataFrame:
    """Deduplicate the vectors within each cluster, recording their row count in ``copies``."""
    members = points.table.filter(isnotnull(labelling)).groupBy(
        col(labelling).alias("cluster"), "features"
    )
    return materialize(
        members.agg(F.min("row_ord").alias("leader"), count("*").alias("copies")),
        "members",
    )


def _score_members(members: DataFrame, block_rows: int) -> DataFrame:
    """Score the distinct members from all pairwise distances, spreading the quadratic work evenly across tasks.

    Each member is shuffled once per tile, so tiles are as large as a task can hold, provided there are enough to keep
    all cores busy.
    """
    num_members, num_clusters = members.agg(
        count("*"), approx_count_distinct("cluster")
    ).first()
    tile_rows = max(
        min(BLOCKS_PER_TILE * block_rows, MAX_SHARED_VALUES // max(num_clusters, 1)),
        block_rows,
    )
    min_tiles = min(
        isqrt(4 * members.sparkSession.sparkContext.defaultParallelism),
        ceil(num_members / block_rows),
    )
    num_tiles = max(ceil(num_members / tile_rows), min_tiles, 1)
    tiled = members.withColumn("block", pmod(xxhash64("leader"), lit(num_tiles)))
    sums = group_by_block_pair(tiled, num_tiles, with_itself=True).applyInArrow(
        lambda rows: _tile_distance_sums(rows, block_rows),
        "leader bigint, cluster int, copies bigint, target int, members bigint, distance double",
    )
    return (
        sums.groupBy("leader", "cluster", "copies", "target")
        .agg(
            expr(
                "try_divide(sum(distance), sum(members) - int(target = cluster))"
            ).alias("mean_distance")
        )
        .groupBy("leader", "cluster", "copies")
        .agg(
            expr("min(mean_distance) FILTER (WHERE target = cluster)").alias("a"),
            expr("min(mean_distance) FILTER (WHERE target != cluster)").alias("b"),
            expr(
                "min(struct(mean_distance, target)) FILTER (WHERE target != cluster)"
            ).alias("nearest"),
        )
        .selectExpr(
            "leader",
            "cluster",
            "copies",
            "nvl2(b, coalesce(try_divide(b - a, greatest(a, b)), 0), NULL) AS silhouette",
            "nearest.target AS neighbour_cluster",
        )
    )


def _tile_distance_sums(rows: pa.Table, block_rows: int) -> pa.Table:
    """For each row in a pair of tiles, sum its distances to the other tile's members by cluster."""
    labels, copies, tile_ids = (
        rows[name].to_numpy() for name in ("cluster", "copies", "block")
    )
    clusters, cluster_idx = np.unique(labels, return_inverse=True)
    vectors = rows["features"].combine_chunks()
    is_same_tile = tile_ids.min() == tile_ids.max()
    # Sort so that, in most blocks, all rows have the same categories and contribute to a single cluster's sum.
    order = argsort_by_positions(vectors)
    order = order[np.argsort(cluster_idx[order], kind="stable")]
    left = order[tile_ids[order] == tile_ids.min()]
    right = order[tile_ids[order] == tile_ids.max()]

    def iter_blocks(side: np.ndarray):
        for indices in (side[chunk] for chunk in iter_slices(len(side), block_rows)):
            block_clusters, local_idx = np.unique(
                cluster_idx[indices], return_inverse=True
            )
            weights = (
                membership_matrix(local_idx, len(block_clusters)) * copies[indices]
            )
            yield indices, Block.from_arrow(
                vectors.take(indices)
            ), block_clusters, weights

    sums = np.zeros((rows.num_rows, len(clusters)))
    for i, (left_idx, left_block, left_clusters, left_weights) in enumerate(
        iter_blocks(left)
    ):
        for right_idx, right_block, right_clusters, right_weights in iter_blocks(
            right[i * block_rows * is_same_tile :]
        ):
            is_off_diagonal = left_idx[0] != right_idx[0]
            aligned = right_block.aligned_with(left_block)
            left_sums, right_sums = distance_sums(
                *aligned, right_weights, left_weights if is_off_diagonal else None
            )
            sums[np.ix_(left_idx, right_clusters)] += left_sums
            if is_off_diagonal:
                sums[np.ix_(right_idx, left_clusters)] += right_sums

    counts = np.empty(sums.shape, np.int64)
    counts[left], counts[right] = (
        np.bincount(cluster_idx[side], copies[side], len(clusters))
        for side in (right, left)
    )
    row, target = np.nonzero(counts)
    aggregates = {
        "target": clusters[target],
        "members": counts[row, target],
        "distance": sums[row, target],
    }
    return pa.table(
        {name: rows[name].take(row) for name in ("leader", "cluster", "copies")}
        | aggregates
    )
