"""Agglomerative clustering with Ward linkage, which MLlib lacks: an exact tree and a linear-time approximation.

The exact tree is built from a table of clusters that shrinks with each iteration. Clusters are partitioned spatially
into bounded blocks. Each cluster searches nearby blocks for its lowest-cost cross-block neighbour (``rival``), and each
block then performs all merges that no such neighbour can beat. Mutual nearest neighbours in different blocks are merged
too. A cluster's ``leader``, its lowest ``row_ord``, serves as its ID and tie-breaker.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    split,
    struct,
    xxhash64,
)

from buyerlens.functions.linkage import (
    Clusters,
    Merge,
    ExternalNeighbours,
    agglomerate,
    find_nearest_clusters,
    merge_pairs,
)
from buyerlens.functions.vectors import VECTOR_TYPE, Block, iter_slices
from buyerlens.functions.zones import Boxes, Cuts
from buyerlens.operators.microclusters import MicroClusters
from buyerlens.operators.points import Points, join_on_vector, uniform_hash
from buyerlens.support.bounded import create_local_dataframe, prepare_lookup_table
from buyerlens.support.ranking import numbered
from buyerlens.support.scratch import Materializer, materialize, scratch_workspace
from buyerlens.support.session import run_concurrently

BLOCK_ROWS = 8192
# Cross-block queries are shuffled in batches. The batch size is half the distinct vector count, but at least this.
MIN_WAVE_ROWS = 2**19
# The first iteration, which does most of the work, is spread over at least this many blocks.
_MIN_INITIAL_BLOCKS = 4
# A cluster queries the blocks that may hold a neighbour within this multiple of its best local merge cost. Any
# multiple above 1 gives the exact tree; a larger one allows more consecutive merges within one iteration.
_SEARCH_MULTIPLIER = 2
# Cross-block query budget per distinct vector and iteration. A cluster that exceeds its quota is deferred until there
# are fewer blocks, or until the budget doubles because the fraction of clusters merged fell below the ratio below.
_VISITS_PER_VECTOR = 4
_MIN_PROGRESS_RATIO = 0.2
_TASKS_PER_CORE = 2
_BLOCKS_PER_TASK = 8
_VECTOR_SAMPLE_SIZE = 2**16
_ZONES_PER_BLOCK = 8
_MIN_SAMPLES_PER_ZONE = 16
_ROWS_PER_CHUNK = 2048
_ROUTING_CHUNK_ROWS = 512

_MERGES_SCHEMA = "left_leader bigint, right_leader bigint, left_size bigint, right_size bigint, cost double"
_CLUSTERS_SCHEMA = f"leader bigint, size bigint, features {VECTOR_TYPE}, zone int"
_MERGE_RESULT_SCHEMA = f"{_CLUSTERS_SCHEMA}, wanted bigint, {_MERGES_SCHEMA}"
_CLUSTER_COLUMNS = ("leader", "size", "features", "zone")


def _array_lookup(values: np.ndarray, index: Column | str) -> Column:
    """Look up ``index`` in a short integer array, encoded as one string literal to minimize query planning time."""
    return get(
        split(lit(",".join(map(str, values))), ",").try_cast("array<bigint>"), index
    )


def assign_approx_ward_labels(
    encoded: DataFrame, micro_clusters: MicroClusters, k_by_column: dict[str, int]
) -> DataFrame:
    """Replace ``features`` with one label column per ``k_by_column`` entry, using the micro-clusters' Ward tree."""
    members = materialize(
        encoded.withColumn("micro", micro_clusters.nearest()["cluster"]).drop(
            "features"
        ),
        "members",
    )
    return map_micro_clusters_to_ward_labels(members, micro_clusters, k_by_column)


def map_micro_clusters_to_ward_labels(
    members: DataFrame, micro_clusters: MicroClusters, k_by_column: dict[str, int]
) -> DataFrame:
    """Replace the materialized micro-cluster ID column ``micro`` with one label column per ``k_by_column`` entry.

    Only the levels below the micro-clusters are approximate. Each column's labels are numbered from 0 in leader order.
    """
    leaders = np.zeros(len(micro_clusters), np.int64)
    for micro_id, leader in members.groupBy("micro").agg(F.min("row_ord")).collect():
        leaders[micro_id] = leader
    merges = agglomerate(
        Clusters(leaders, micro_clusters.sizes, micro_clusters.coordinates).take(
            np.argsort(leaders)
        )
    ).merges
    merges.sort(key=lambda merge: (merge.cost, merge.left_leader, merge.right_leader))

    def build_label_column(k: int) -> Column:
        roots = leaders.copy()
        for merge in merges[: max(len(micro_clusters) - k, 0)]:
            roots[roots == merge.right_leader] = roots[leaders == merge.left_leader]
        return _array_lookup(np.unique(roots, return_inverse=True)[1], "micro").cast(
            "int"
        )

    return members.withColumns(
        {name: build_label_column(k) for name, k in k_by_column.items()}
    ).drop("micro")


def build_merge_tree(points: Points, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build the exact Ward tree, one row per merge: left_leader, right_leader, left_size, right_size and cost.

    No task holds more than about two blocks, and only one batch of cross-block queries is on disk at a time. Distant
    blocks are never compared, but the work among nearby blocks is still quadratic in their client count.
    """
    block_rows = points.rows_per_block(block_rows)
    cuts = _fit_zone_cuts(points, block_rows)
    with scratch_workspace(points.table.sparkSession, "ward") as store:
        distinct = store(_deduplicate_vectors(points, cuts))
        jobs = [
            partial(_merge_duplicate_vectors, points, distinct),
            partial(_merge_distinct_vectors, distinct, cuts, block_rows),
        ]
        duplicate_merges, iteration_merges = run_concurrently(
            distinct.sparkSession, jobs
        )
    return reduce(DataFrame.union, iteration_merges, duplicate_merges)


def _fit_zone_cuts(points: Points, block_rows: int) -> Cuts:
    """Fit zone boundaries on a bounded sample of the vectors. Every vector, sampled or not, falls into one zone."""
    stride = max(ceil(points.count / points.rows_per_block(_VECTOR_SAMPLE_SIZE)), 1)
    sample = Block.from_arrow(
        points.table.filter(uniform_hash(0) * stride < 1)
        .select("features")
        .toArrow()["features"]
    )
    zone_rows = max(block_rows // (_ZONES_PER_BLOCK * stride), _MIN_SAMPLES_PER_ZONE)
    return Cuts.fit(
        Block(np.unique(sample.matrix, axis=0), sample.positions), zone_rows
    )


def _deduplicate_vectors(points: Points, cuts: Cuts) -> DataFrame:
    """Return one cluster per distinct vector, with its ``zone``."""

    @arrow_udf("int")
    def assign_zones(vectors: pa.Array) -> pa.Array:
        zones = np.empty(len(vectors), np.int32)
        for chunk in iter_slices(len(vectors), _ROWS_PER_CHUNK):
            zones[chunk] = cuts.zones_of(Block.from_arrow(vectors[chunk]))
        return pa.array(zones)

    distinct = points.table.groupBy("features").agg(
        F.min("row_ord").alias("leader"), F.count("*").alias("size")
    )
    return distinct.withColumn("zone", assign_zones("features")).select(
        *_CLUSTER_COLUMNS
    )


def _merge_duplicate_vectors(points: Points, distinct: DataFrame) -> DataFrame:
    """Return one zero-cost merge per duplicate vector into its leader, for any number of duplicates."""
    rows = points.table.select("row_ord", "features")
    duplicated_vectors = distinct.filter("size > 1")
    duplicates = (
        join_on_vector(
            rows, duplicated_vectors, ["features"], col("size") / points.count
        )
        .filter("row_ord != leader")
        .selectExpr("leader AS left_leader", "row_ord AS right_leader")
    )
    return numbered(
        duplicates, "left_leader", ["right_leader"], "left_size"
    ).selectExpr("*", "bigint(1) AS right_size", "double(0) AS cost")


class _ZoneStats(NamedTuple):
    """IDs (ascending), cluster counts and bounding boxes over ``positions`` of the non-empty zones."""

    numbers: np.ndarray
    counts: np.ndarray
    boxes: Boxes
    positions: np.ndarray


class _BlockLayout(NamedTuple):
    """Zone-to-block mapping: each zone's first block and the number of blocks it ``spans``."""

    zones: _ZoneStats
    first_blocks: np.ndarray
    spans: np.ndarray

    @property
    def blocks(self) -> int:
        return int(self.first_blocks[-1] + self.spans[-1])


def _merge_distinct_vectors(
    clusters: DataFrame, cuts: Cuts, block_rows: int
) -> list[DataFrame]:
    """Merge until one cluster remains and return each iteration's merges. Other data is freed by the next iteration."""
    spark, merges = clusters.sparkSession, []
    zone_stats = _compute_zone_stats(clusters, cuts.positions)
    count = int(zone_stats.counts.sum())
    query_budget = _VISITS_PER_VECTOR * count
    batch_rows = max(count // 2, MIN_WAVE_ROWS)
    with ExitStack() as previous_stack:
        while count > 1:
            layout = _plan_block_layout(
                zone_stats,
                (
                    block_rows
                    if merges
                    else min(block_rows, ceil(count / _MIN_INITIAL_BLOCKS))
                ),
            )
            with ExitStack() as current_stack, scratch_workspace(
                spark, "visits"
            ) as store:
                store_clusters = current_stack.enter_context(
                    scratch_workspace(spark, "clusters")
                )
                partitioned = _assign_blocks(clusters, layout)
                if layout.blocks > 1:
                    routed = store(
                        _route_clusters(partitioned, layout, ceil(query_budget / count))
                    )
                    partitioned = _with_rivals(routed, block_rows, batch_rows, store)
                result = _run_merge_round(
                    partitioned, cuts, layout.blocks, store_clusters
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            clusters = result.filter("leader IS NOT NULL").select(*_CLUSTER_COLUMNS)
            jobs = [
                partial(
                    materialize,
                    result.filter("cost IS NOT NULL").select(*Merge._fields),
                    "merges",
                ),
                partial(_compute_zone_stats, clusters, cuts.positions),
            ]
            new_merges, zone_stats = run_concurrently(spark, jobs)
            merges.append(new_merges)
            previous_count, count = count, int(zone_stats.counts.sum())
            if (
                previous_count - count < _MIN_PROGRESS_RATIO * previous_count
                and query_budget < previous_count * layout.blocks
            ):
                query_budget *= 2
    return merges


def _compute_zone_stats(clusters: DataFrame, positions: np.ndarray) -> _ZoneStats:
    """Compute zone statistics in a single pass by treating cluster size as an extra vector entry at position -1."""
    entries = "array_prepend(features.positions, -1), array_prepend(features.values, double(size))"
    ranges = (
        clusters.selectExpr(
            "zone", f"inline(arrays_zip({entries})) AS (position, value)"
        )
        .filter(f"position IN ({', '.join(map(str, [-1, *positions]))})")
        .groupBy("zone", "position")
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    zone, position, entry_counts, mins, maxs = (
        column.to_numpy() for column in ranges.toArrow().sort_by("zone").columns
    )
    is_size = position < 0
    zone_ids = zone[is_size]
    counts = entry_counts[is_size]
    rows = np.searchsorted(zone_ids, zone[~is_size])
    columns = np.searchsorted(positions, position[~is_size])
    has_zeros = entry_counts[~is_size] < counts[rows]
    lows, highs = np.zeros((2, len(zone_ids), len(positions)))
    lows[rows, columns] = np.minimum(mins[~is_size], np.where(has_zeros, 0, np.inf))
    highs[rows, columns] = np.maximum(maxs[~is_size], np.where(has_zeros, 0, -np.inf))
    return _ZoneStats(zone_ids, counts, Boxes(lows, highs, mins[is_size]), positions)


def _plan_block_layout(zone_stats: _ZoneStats, block_rows: int) -> _BlockLayout:
    """Pack whole, consecutive zones into blocks. An oversized zone is split across several dedicated blocks."""
    spans = -(-zone_stats.counts // block_rows)
    first_blocks = []
    num_blocks = remaining_capacity = 0
    for count, span in zip(zone_stats.counts, spans):
        if count > remaining_capacity:
            num_blocks = num_blocks + span
            remaining_capacity = block_rows
        first_blocks.append(num_blocks - span)
        remaining_capacity -= count
    return _BlockLayout(zone_stats, np.array(first_blocks), spans)


def _assign_blocks(clusters: DataFrame, layout: _BlockLayout) -> DataFrame:
    def lookup_by_zone(values: np.ndarray) -> Column:
        return _array_lookup(
            np.bincount(layout.zones.numbers, values).astype(np.int64), "zone"
        )

    block = lookup_by_zone(layout.first_blocks) + pmod(
        xxhash64("leader"), lookup_by_zone(layout.spans)
    )
    return clusters.withColumn("block", block.cast("int"))


def _group_by_block(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group by block and any extra integer keys, spreading the roughly ``num_groups`` groups evenly across tasks."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_groups, max(_TASKS_PER_CORE * num_cores, num_groups // _BLOCKS_PER_TASK)
    )
    task_id = expr(f"int(({' + '.join(['block', *keys])}) % {num_tasks})")
    return (
        df.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "block", *keys)
    )


def _route_clusters(
    partitioned: DataFrame, layout: _BlockLayout, max_queries: int
) -> DataFrame:
    """Add ``visits``, the other blocks each cluster queries, and ``floor``, a lower bound on merge cost in the rest."""
    schema = f"{_CLUSTERS_SCHEMA}, block int, visits array<int>, floor double"
    return _group_by_block(partitioned, layout.blocks).applyInArrow(
        lambda rows: _route_block(rows, layout, max_queries), schema
    )


def _with_rivals(
    routed: DataFrame, block_rows: int, batch_rows: int, store: Materializer
) -> DataFrame:
    """Add each cluster's lowest-cost neighbour among the blocks it queries.

    Each batch of queries is salted (``sitting``) to split up hot blocks. Only one row per cluster is kept per batch.
    """
    columns = (*_CLUSTER_COLUMNS, "block")
    query_counts = prepare_lookup_table(
        routed.select(explode("visits").alias("block")).groupBy("block").count()
    )
    num_blocks, num_queries = query_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    # If the lower bound is below the neighbour's cost, it replaces the neighbour, with the cluster's own ID.
    lower_bound = expr("struct(floor AS rival_cost, leader AS rival)")
    if not num_queries:
        return routed.withColumn("best", lower_bound).select(*columns, "best.*")

    num_batches = ceil(num_queries / batch_rows)
    num_salts_sql = f"ceil(count / {num_batches * block_rows})"
    candidates = routed.join(query_counts, "block").selectExpr(
        *columns, f"explode(sequence(0, {num_salts_sql} - 1))", "false"
    )

    def find_batch_neighbours(batch: int) -> DataFrame:
        queries = routed.filter(
            f"pmod(xxhash64(leader, 0), {num_batches}) = {batch}"
        ).withColumn("block", explode("visits"))
        salted_queries = queries.join(query_counts, "block").selectExpr(
            *columns, f"pmod(hash(leader), {num_salts_sql}) AS sitting", "true AS guest"
        )
        return (
            _group_by_block(
                salted_queries.union(candidates),
                num_blocks + num_queries // (num_batches * block_rows),
                "sitting",
            )
            .applyInArrow(
                _find_cross_block_neighbours,
                "leader bigint, rival_cost double, rival bigint",
            )
            .groupBy("leader")
            .agg(F.min(struct("rival_cost", "rival")).alias("best"))
        )

    neighbours = reduce(
        DataFrame.union,
        (store(find_batch_neighbours(batch)) for batch in range(num_batches)),
    )
    joined = routed.join(neighbours.hint("merge"), "leader", "left")
    return joined.withColumn("best", least("best", lower_bound)).select(
        *columns, "best.*"
    )


def _run_merge_round(
    partitioned: DataFrame, cuts: Cuts, num_blocks: int, store: Materializer
) -> DataFrame:
    """Run one round and return merge rows and remaining cluster rows, each null in the other's columns.

    After the intra-block merges, cross-block candidates are repartitioned by pair to co-locate mutual neighbours.
    """
    intra_block = store(
        _group_by_block(partitioned, num_blocks).applyInArrow(
            lambda rows: _merge_block(rows, cuts), _MERGE_RESULT_SCHEMA
        )
    )
    if num_blocks == 1:
        return intra_block
    pair_bucket = expr(
        f"pmod(xxhash64(least(leader, wanted), greatest(leader, wanted)), {num_blocks})"
    )
    candidates = intra_block.filter("wanted != leader").select(
        *_CLUSTER_COLUMNS, "wanted", pair_bucket.alias("block")
    )
    cross_block = store(
        _group_by_block(candidates, num_blocks).applyInArrow(
            lambda rows: _merge_mutual_neighbours(rows, cuts), _MERGE_RESULT_SCHEMA
        )
    )
    return intra_block.filter("wanted <=> leader").union(cross_block)


def _unpack_clusters(rows: pa.Table) -> tuple[Clusters, np.ndarray]:
    block = Block.from_arrow(rows["features"])
    return (
        Clusters(rows["leader"].to_numpy(), rows["size"].to_numpy(), block.matrix),
        block.positions,
    )


def _route_block(rows: pa.Table, layout: _BlockLayout, max_queries: int) -> pa.Table:
    rows = rows.drop_columns("task").sort_by("leader")
    clusters, positions = _unpack_clusters(rows)
    local_costs = (
        find_nearest_clusters(clusters, clusters)[1]
        if rows.num_rows > 1
        else np.full(1, np.inf)
    )
    cost_limits = _SEARCH_MULTIPLIER * local_costs
    means = Block(clusters.means, positions).at(layout.zones.positions)

    # Expand to one entry per (zone, block) pair.
    zones = np.repeat(np.arange(len(layout.spans)), layout.spans)
    blocks = (
        layout.first_blocks[zones]
        + np.arange(len(zones))
        - np.searchsorted(zones, zones)
    )
    is_other_block = blocks != rows["block"][0].as_py()
    boxes = layout.zones.boxes.take(zones[is_other_block])
    blocks = blocks[is_other_block].astype(np.int32)

    cluster_zones = rows["zone"].to_numpy()
    order = np.lexsort((cost_limits, cluster_zones))
    query_blocks = []
    lower_bounds = []
    for zone_indices in np.split(
        order, np.flatnonzero(np.diff(cluster_zones[order])) + 1
    ):
        for indices in (
            zone_indices[chunk]
            for chunk in iter_slices(len(zone_indices), _ROUTING_CHUNK_ROWS)
        ):
            nearby_boxes, costs, pruned_bound = boxes.least_costs(
                means[indices], clusters.sizes[indices], cost_limits[indices].max()
            )
            target_blocks, block_starts = np.unique(
                blocks[nearby_boxes], return_index=True
            )
            costs = np.minimum.reduceat(costs, block_starts, axis=1)
            should_query = costs <= cost_limits[indices, None]
            should_query[should_query.sum(axis=1) > max_queries] = False
            row, column = np.nonzero(should_query)
            query_blocks.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(row, np.arange(len(indices) + 1)),
                    target_blocks[column],
                )
            )
            lower_bounds.append(
                costs.min(axis=1, where=~should_query, initial=pruned_bound)
            )
    routed = rows.take(order).append_column("visits", pa.concat_arrays(query_blocks))
    return routed.append_column("floor", pa.array(np.concatenate(lower_bounds)))


def _find_cross_block_neighbours(rows: pa.Table) -> pa.Table:
    """Find the lowest-cost neighbour of each query row (``guest``) among the block's own clusters."""
    rows = rows.sort_by("leader")
    clusters, _ = _unpack_clusters(rows)
    is_query = rows["guest"].to_numpy()
    queries = clusters.take(is_query)
    candidates = clusters.take(~is_query)
    nearest_idx, costs = find_nearest_clusters(queries, candidates)
    return pa.table(
        {
            "leader": queries.leaders,
            "rival_cost": costs,
            "rival": candidates.leaders[nearest_idx],
        }
    )


def _merge_block(rows: pa.Table, cuts: Cuts) -> pa.Table:
    """Merge within one block. ``wanted`` is a cluster's cross-block neighbour if provably nearest, else its own ID."""
    rows = rows.sort_by("leader")
    clusters, positions = _unpack_clusters(rows)
    external_neighbours = (
        ExternalNeighbours(rows["rival"].to_numpy(), rows["rival_cost"].to_numpy())
        if "rival" in rows.column_names
        else None
    )
    merges, remaining, merge_targets = agglomerate(clusters, external_neighbours)
    # Once a cluster has grown, the cross-block neighbour recorded for its leader may be stale.
    has_grown = (
        remaining.sizes
        != clusters.sizes[np.searchsorted(clusters.leaders, remaining.leaders)]
    )
    merge_targets = np.where(
        has_grown | np.isin(merge_targets, clusters.leaders),
        remaining.leaders,
        merge_targets,
    )
    return _build_merge_result(merges, remaining, merge_targets, positions, cuts)


def _merge_mutual_neighbours(rows: pa.Table, cuts: Cuts) -> pa.Table:
    """Merge pairs of clusters that are mutual nearest neighbours."""
    rows = rows.sort_by("leader")
    clusters, positions = _unpack_clusters(rows)
    merge_targets = rows["wanted"].to_numpy()
    target_idx = np.searchsorted(clusters.leaders[:-1], merge_targets)
    is_mutual = (clusters.leaders[target_idx] == merge_targets) & (
        merge_targets[target_idx] == clusters.leaders
    )
    is_left = is_mutual & (clusters.leaders < merge_targets)
    merges, merged = merge_pairs(
        clusters.take(is_left), clusters.take(target_idx[is_left])
    )
    remaining = Clusters(*map(np.concatenate, zip(merged, clusters.take(~is_mutual))))
    return _build_merge_result(merges, remaining, remaining.leaders, positions, cuts)


def _build_merge_result(
    merges: list[Merge],
    remaining: Clusters,
    merge_targets: np.ndarray,
    positions: np.ndarray,
    cuts: Cuts,
) -> pa.Table:
    means = Block(remaining.means, positions)
    cluster_columns = [
        remaining.leaders,
        remaining.sizes,
        means.to_arrow(),
        cuts.zones_of(means),
        merge_targets,
    ]
    merge_columns = {
        name: pa.array(
            [merge[index] for merge in merges],
            pa.float64() if name == "cost" else pa.int64(),
        )
        for index, name in enumerate(Merge._fields)
    }
    tables = [
        pa.table(cluster_columns, [*_CLUSTER_COLUMNS, "wanted"]),
        pa.table(merge_columns),
    ]
    return pa.concat_tables(tables, promote_options="default")


def cut_tree(clients: DataFrame, merges: DataFrame, k: int) -> DataFrame:
    """Cut the tree by undoing its last ``k - 1`` merges, and add ``cluster``, numbered from 0 in leader order."""
    top_merges = merges.orderBy(
        desc("cost"), desc("left_leader"), desc("right_leader")
    ).limit(k - 1)
    leaders = (
        clients.select(F.min("row_ord"))
        .dropna()
        .union(top_merges.select("right_leader"))
    )
    roots = sorted(row[0] for row in leaders.collect())
    edges = merges.filter(~col("right_leader").isin(roots)).select(
        "right_leader", "left_leader"
    )
    self_loops = create_local_dataframe(
        clients.sparkSession,
        [(root, root) for root in roots],
        "row_ord bigint, leader bigint",
    )
    resolved = _resolve_roots(self_loops.union(edges), roots)
    cluster_id = array_position(lit(roots).cast("array<bigint>"), col("leader")) - 1
    return clients.join(
        resolved.select("row_ord", cluster_id.cast("int").alias("cluster")), "row_ord"
    )


def _resolve_roots(edges: DataFrame, roots: Sequence[int]) -> DataFrame:
    """Replace each ``leader`` with its root using pointer jumping, which doubles the distance covered at each step.

    Rows that already point to a root are excluded from the join, where they would cause skew on hot keys.
    """
    is_resolved = col("leader").isin(roots)
    with scratch_workspace(edges.sparkSession, "links") as store:
        while True:
            edges = store(edges)
            pending = edges.filter(~is_resolved)
            if pending.isEmpty():
                return materialize(edges, "roots")
            next_hops = pending.join(edges.toDF("leader", "next_leader"), "leader")
            edges = edges.filter(is_resolved).union(
                next_hops.select("row_ord", "next_leader")
            )
