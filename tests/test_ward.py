"""Check Ward linkage against a brute-force reference that merges one pair at a time."""

import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest

from buyerlens.functions.linkage import (
    Clusters,
    ExternalNeighbours,
    agglomerate,
    find_nearest_clusters,
)
from buyerlens.operators import ward
from buyerlens.operators.microclusters import find_micro_clusters
from buyerlens.operators.ward import (
    assign_approx_ward_labels,
    cut_tree,
    build_merge_tree,
)
from buyerlens.support import scratch
from tests import brute_force, builders
from tests.compare import assert_rows_equal


def make_sparse_points(seed: int) -> np.ndarray:
    """Return sparse vectors that include duplicates and an outlier."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(130, 5)) * (rng.random((130, 5)) < 0.7)
    return rng.permutation(
        np.vstack(
            [matrix, np.tile(matrix[3], (40, 1)), matrix[:5], np.full((1, 5), 500.0)]
        )
    )


def make_tied_points(seed: int) -> np.ndarray:
    """Return points on a grid and a simplex, so that most merge costs are tied."""
    grid = np.pad(list(itertools.product(range(5), range(4))), ((0, 0), (0, 10)))
    return np.random.default_rng(seed).permutation(
        np.vstack([grid + 0.1, np.eye(12) + 9])
    )


def make_singleton_clusters(matrix: np.ndarray) -> Clusters:
    return Clusters(np.arange(len(matrix)), np.ones(len(matrix), np.int64), matrix)


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("shape", [make_sparse_points, make_tied_points])
def test_block_merges_are_subset_of_exact_tree(shape, seed):
    matrix = shape(seed)
    expected = brute_force.ward_merges(matrix)
    assert_rows_equal(agglomerate(make_singleton_clusters(matrix)).merges, expected)

    in_block = matrix[:, 0] < np.median(matrix[:, 0])
    block_clusters = make_singleton_clusters(matrix).take(in_block)
    external_clusters = make_singleton_clusters(matrix).take(~in_block)
    nearest_indices, costs = find_nearest_clusters(block_clusters, external_clusters)
    block_merges = {
        merge[:4]
        for merge in agglomerate(
            block_clusters,
            ExternalNeighbours(external_clusters.leaders[nearest_indices], costs),
        ).merges
    }
    assert block_merges and block_merges <= {merge[:4] for merge in expected}


def test_merge_tree_matches_hand_computed_example(spark):
    points = builders.points(spark, [0, 1, 4, 6])
    merges = build_merge_tree(points)
    assert_rows_equal(
        merges, [(0, 1, 1, 1, 0.5), (2, 3, 1, 1, 2.0), (0, 2, 2, 2, 20.25)]
    )
    assert builders.collect_column(
        cut_tree(points.table, merges, 6), "cluster"
    ).tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("shape", "block_rows"), [(make_sparse_points, 40), (make_tied_points, 11)]
)
def test_merge_tree_is_exact_across_multiple_blocks(spark, shape, block_rows):
    matrix = shape(0)
    points = builders.points(spark, matrix)
    expected = brute_force.ward_merges(matrix)
    merges = build_merge_tree(points, block_rows)

    assert_rows_equal(merges, expected)
    labels = builders.collect_column(cut_tree(points.table, merges, 4), "cluster")
    assert np.array_equal(labels, brute_force.ward_labels(expected, 4))


def test_neighbour_search_prunes_distant_blocks(spark, monkeypatch):
    """With four well-separated groups of one block each, the first iteration sends no cluster to another block."""
    probe_counts = []
    original_with_rivals = ward._with_rivals

    def record_probe_count(routed_df, *args):
        probe_counts.append(routed_df.selectExpr("sum(size(visits))").first()[0])
        return original_with_rivals(routed_df, *args)

    monkeypatch.setattr(ward, "_with_rivals", record_probe_count)
    matrix = (
        np.random.default_rng(1).normal(size=(120, 4))
        + 100 * np.eye(4)[np.arange(120) % 4]
    )
    assert_rows_equal(
        build_merge_tree(builders.points(spark, matrix), block_rows=30),
        brute_force.ward_merges(matrix),
    )
    assert probe_counts == [0]


def test_neighbour_search_prunes_blocks_of_other_categories(spark, monkeypatch):
    """Use eight categories of one block each and a numeric feature whose range exceeds the distance between categories."""
    probe_counts = []
    original_with_rivals = ward._with_rivals

    def record_probe_count(routed_df, *args):
        probe_counts.append(routed_df.selectExpr("sum(size(visits))").first()[0])
        return original_with_rivals(routed_df, *args)

    monkeypatch.setattr(ward, "_with_rivals", record_probe_count)
    numeric_feature = np.arange(240) / 40 + np.random.default_rng(1).random(240) / 10
    matrix = np.column_stack([numeric_feature, np.eye(8)[np.arange(240) % 8]])
    assert_rows_equal(
        build_merge_tree(builders.points(spark, matrix), block_rows=30),
        agglomerate(make_singleton_clusters(matrix)).merges,
    )
    assert probe_counts[0] == 0


def test_batched_neighbour_search_is_exact_and_leaves_only_merges_on_disk(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(ward, "MIN_WAVE_ROWS", 50)
    matrix = np.random.default_rng(3).normal(size=(40, 6))
    points = builders.points(spark, matrix)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    assert_rows_equal(
        build_merge_tree(points, block_rows=20), brute_force.ward_merges(matrix)
    )
    columns_per_file = [
        pq.read_schema(path).names for path in tmp_path.rglob("*.parquet")
    ]
    assert columns_per_file and not any(
        "features" in columns for columns in columns_per_file
    )


def test_high_dimensional_vectors_preserve_micro_clusters_and_inertia_bound(spark):
    rng, num_rows = np.random.default_rng(2), 1300
    numeric_features = (
        rng.normal(size=(num_rows, 4))
        + 3 * rng.normal(size=(12, 4))[rng.integers(12, size=num_rows)]
    )
    matrix = np.pad(numeric_features, ((0, 0), (0, 6000)))
    matrix[np.arange(num_rows), 4 + 60 * rng.integers(100, size=num_rows)] = 1
    points = builders.points(spark, matrix)
    compact_matrix = matrix[:, matrix.any(axis=0)]
    micro_clusters = find_micro_clusters(points, seed=1)
    cuts = assign_approx_ward_labels(points.table, micro_clusters, {"k10": 10, "k2": 2})
    exact_merges = sorted(
        agglomerate(make_singleton_clusters(compact_matrix)).merges,
        key=lambda merge: merge.cost,
    )

    assert len(micro_clusters) > 700 and np.allclose(
        micro_clusters.blended(micro_clusters.sizes[None], points.width),
        matrix.mean(axis=0),
    )
    for k in (10, 2):
        exact_inertia = brute_force.inertia(
            compact_matrix, brute_force.ward_labels(exact_merges, k)
        )
        assert (
            brute_force.inertia(compact_matrix, builders.collect_column(cuts, f"k{k}"))
            <= 1.1 * exact_inertia
        )


def test_cut_tree_leaves_one_row_per_client_on_disk(spark, monkeypatch, tmp_path):
    """The tree is a single chain, so resolving the roots takes several iterations."""
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    merges = spark.range(15).selectExpr(
        "id AS left_leader", "id + 1 AS right_leader", "double(15 - id) AS cost"
    )
    labels = builders.collect_column(
        cut_tree(spark.range(16).toDF("row_ord"), merges, 2), "cluster"
    )
    assert labels.tolist() == [0] + [1] * 15
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 16
    )


def test_identical_points_are_split_by_tie_breaking_rule(spark):
    points = builders.points(spark, [2.5] * 6)
    assert builders.collect_column(
        cut_tree(points.table, build_merge_tree(points), 4), "cluster"
    ).tolist() == [0, 0, 0, 1, 2, 3]


def test_approximate_cuts_are_nested_and_close_to_exact_inertia(spark):
    rng = np.random.default_rng(6)
    matrix = (
        rng.normal(size=(1500, 4))
        + 4 * rng.normal(size=(12, 4))[rng.integers(12, size=1500)]
    )
    points = builders.points(spark, matrix)
    cuts = assign_approx_ward_labels(
        points.table,
        find_micro_clusters(points, seed=1, count=200),
        {"k10": 10, "k4": 4, "k2": 2},
    )
    exact_merges = sorted(
        agglomerate(make_singleton_clusters(matrix)).merges,
        key=lambda merge: merge.cost,
    )

    assert cuts.select("k10", "k4", "k2").distinct().count() == 10
    assert cuts.select("k4", "k2").distinct().count() == 4
    for k in (10, 4, 2):
        labels = builders.collect_column(cuts, f"k{k}")
        assert list(dict.fromkeys(labels)) == list(range(k))
        exact_inertia = brute_force.inertia(
            matrix, brute_force.ward_labels(exact_merges, k)
        )
        assert brute_force.inertia(matrix, labels) <= 1.1 * exact_inertia
