"""Tests for K-Means, micro-clusters and centroids against brute-force reference implementations."""

import dataclasses

import numpy as np
import pytest

from buyerlens.functions.vectors import Block
from buyerlens.operators import centroids as centroids_module
from buyerlens.operators import kmeans
from buyerlens.operators import points as points_module
from buyerlens.operators.centroids import (
    Centroids,
    compute_inertia,
    compute_position_moments,
    with_cluster_labels,
)
from buyerlens.operators.kmeans import KMeansSettings, fit_kmeans, refine_centroids
from buyerlens.operators.microclusters import find_micro_clusters
from tests import brute_force, builders
from tests.compare import assert_rows_equal


def fit_models(points, *k_values):
    return fit_kmeans(
        points, find_micro_clusters(points, 42, at_least=max(k_values) + 1), k_values
    )


def predict_labels(points, fit):
    return builders.collect_column(points.table, fit.centroids.label())


@pytest.fixture(scope="module")
def blobs():
    """Three overlapping Gaussian blobs and one extreme outlier. A third of all rows are duplicates of one vector."""
    rng = np.random.default_rng(5)
    groups = [rng.normal(centre, 1, (800, 6)) for centre in 3 * np.eye(6)[:3]]
    return np.vstack(
        [*groups, np.tile(groups[0][0], (1200, 1)), np.full((1, 6), 200.0)]
    )


def test_fit_matches_hand_computed_result(spark):
    points = builders.points(spark, [0, 1, 4, 6])
    fit = fit_models(points, 2)[2]
    labels = predict_labels(points, fit)
    assert labels[0] == labels[1] != labels[2] == labels[3]
    assert fit.inertia == pytest.approx(2.5)


def test_every_k_converges_and_is_as_good_as_single_init_baseline(spark, blobs):
    points = builders.points(spark, blobs)
    for k, fit in fit_models(points, 2, 4, 7).items():
        labels = predict_labels(points, fit)
        assert (
            fit.sizes.min() == 1
            and fit.sizes.tolist() == np.bincount(labels, minlength=k).tolist()
        )
        assert fit.inertia == pytest.approx(brute_force.inertia(blobs, labels))
        assert fit.inertia <= 1.02 * brute_force.median_single_start_inertia(blobs, k)
        assert brute_force.nearest_centroid_agreement(blobs, labels) >= 0.995
        assert (
            np.linalg.norm(
                fit.centroids.centres - brute_force.cluster_means(blobs, labels), axis=1
            ).max()
            <= 0.02
        )


def test_every_initialization_converges_regardless_of_inertia(spark, blobs):
    rng = np.random.default_rng(3)
    initializations = [
        Centroids.numbered(blobs[[*rng.choice(2400, 3), last_index]])
        for last_index in (-1, 5, 900, 1700)
    ]
    fits = kmeans.run_lloyd(
        builders.points(spark, blobs), initializations, KMeansSettings()
    )
    for fit in fits:
        labels = brute_force.pairwise_distances(fit.centroids.centres, blobs).argmin(
            axis=0
        )
        assert brute_force.nearest_centroid_agreement(blobs, labels) >= 0.995
        assert (
            np.linalg.norm(
                fit.centroids.centres - brute_force.cluster_means(blobs, labels), axis=1
            ).max()
            <= 0.02
        )


def test_input_is_scanned_once_across_iterations(spark, blobs):
    points = builders.points(spark, blobs)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_points = dataclasses.replace(
        points, table=points.table.mapInArrow(count_rows, points.table.schema)
    )
    fit = refine_centroids(instrumented_points, Centroids.numbered(blobs[:3]), 3)
    assert (
        fit.sizes.tolist()
        == np.bincount(brute_force.lloyd(blobs, blobs[:3], 3)).tolist()
    )
    assert rows_read.value == len(blobs)


def test_packing_groups_rows_by_category_across_arrow_batches(spark, spark_setting):
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
    matrix = np.column_stack([np.arange(4096.0), np.eye(4)[np.arange(4096) % 4]])
    points = builders.points(spark, matrix)
    with dataclasses.replace(
        points, table=points.table.coalesce(1)
    ).packed() as packed_df:
        blocks = [Block.unpack(row.block) for row in packed_df.collect()]
    assert [block.matrix.shape for block in blocks] == [(1024, 2)] * 4
    assert np.array_equal(
        np.unique(np.vstack([block.widened(5) for block in blocks]), axis=0), matrix
    )


def test_input_is_scanned_once_across_seeding_and_fitting(spark, blobs):
    points = builders.points(spark, blobs)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_points = dataclasses.replace(
        points, table=points.table.mapInArrow(count_rows, points.table.schema)
    )
    with instrumented_points.packed():
        fit = fit_models(instrumented_points, 4)[4]
    assert fit.sizes.tolist() == np.bincount(predict_labels(points, fit)).tolist()
    assert rows_read.value == len(blobs)


def test_packing_is_lossless_and_compresses_binary_and_constant_columns(spark):
    rng = np.random.default_rng(3)
    matrix = np.column_stack(
        [np.arange(1001.0), rng.random((1001, 12)) < 0.5, np.full((1001, 4), -2.5)]
    )
    points = builders.points(spark, matrix)
    with dataclasses.replace(
        points, table=points.table.coalesce(1)
    ).packed() as packed_df:
        (block,) = (row.block for row in packed_df.collect())
    assert np.array_equal(np.unique(Block.unpack(block).widened(17), axis=0), matrix)
    assert len(block) < 20 * len(matrix)


def test_packing_coalesces_small_partitions(spark, blobs):
    points = builders.points(spark, blobs)
    num_cores = spark.sparkContext.defaultParallelism
    with dataclasses.replace(
        points, table=points.table.repartition(3 * num_cores)
    ).packed() as packed_df:
        assert packed_df.rdd.getNumPartitions() == num_cores
        assert sum(len(Block.unpack(row.block)) for row in packed_df.collect()) == len(
            blobs
        )


def test_all_zero_vectors_form_one_cluster(spark):
    assert fit_models(builders.points(spark, [0, 0, 0]), 2)[2].sizes.tolist() == [3]


def test_rejects_non_finite_vectors(spark):
    with pytest.raises(ValueError, match="not finite"):
        refine_centroids(
            builders.points(spark, [0, 1, np.nan]),
            Centroids.numbered(np.array([[0.0], [1.0]])),
        )


def test_large_models_assign_labels_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(centroids_module, "MAX_SHARED_VALUES", 3)
    models = {
        name: Centroids.numbered(np.array([centres], float).T)
        for name, centres in {"a": [0, 9], "b": [6, 1]}.items()
    }
    labelled_df = with_cluster_labels(builders.points(spark, [0, 4, 6]).table, models)
    assert_rows_equal(labelled_df.drop("features"), [(0, 0, 1), (1, 0, 0), (2, 1, 0)])


def test_inertia_is_independent_of_partitioning_and_pass_size_limit(
    spark, blobs, monkeypatch
):
    points = builders.points(spark, blobs)
    baseline_fits = fit_models(points, 3, 4)

    monkeypatch.setattr(points_module, "FAN_IN", 3)
    monkeypatch.setattr(kmeans, "MAX_SHARED_VALUES", 150)
    repartitioned_fits = fit_models(
        dataclasses.replace(points, table=points.table.repartition(11)), 3, 4
    )
    for k in baseline_fits:
        assert repartitioned_fits[k].inertia == pytest.approx(
            baseline_fits[k].inertia, rel=1e-9
        )


def test_rare_vectors_among_duplicates_form_singleton_clusters(spark):
    points = builders.points(spark, [0.1] * 5000 + [0.2, 300, 1e6])
    fits = fit_models(points, 4, 6)
    assert sorted(fits[4].sizes) == sorted(fits[6].sizes) == [1, 1, 1, 5000]
    assert fits[4].inertia == pytest.approx(0, abs=1e-9)


def test_micro_clusters_account_for_every_row(spark, blobs):
    micro_clusters = find_micro_clusters(
        builders.points(spark, blobs), seed=1, count=64
    )
    assert 30 < len(micro_clusters) <= 128 and micro_clusters.sizes.sum() == len(blobs)
    assert np.allclose(
        micro_clusters.sizes @ micro_clusters.coordinates, blobs.sum(axis=0)
    )
    assert micro_clusters.sizes[micro_clusters.coordinates[:, 0].argmax()] == 1


@pytest.mark.parametrize("max_iterations", [2, 300])
def test_refine_centroids_matches_lloyd_and_preserves_cluster_ids(
    spark, blobs, max_iterations
):
    points = builders.points(spark, blobs[:2400])
    initial_centroids = Centroids(
        np.array([-4, 2, 7, 9], np.int32), np.vstack([blobs[:3], np.full(6, -90.0)])
    )
    fit = refine_centroids(points, initial_centroids, max_iterations)

    expected = initial_centroids.clusters[
        brute_force.lloyd(blobs[:2400], initial_centroids.centres, max_iterations)
    ]
    assert np.array_equal(predict_labels(points, fit), expected)
    assert fit.inertia == pytest.approx(brute_force.inertia(blobs[:2400], expected))
    assert fit.sizes[3] == 0 and np.array_equal(
        fit.centroids.centres[3], initial_centroids.centres[3]
    )


def test_nearest_centroid_breaks_ties_by_lowest_cluster_id(spark):
    points = builders.points(spark, [0.2, 0.3])
    centroids = Centroids(
        np.array([3, 5, 8], np.int32), np.array([[0.3], [0.1], [0.3]])
    )
    assert_rows_equal(
        points.table.select(centroids.nearest().alias("found")).select("found.*"),
        [(3, 0.1), (3, 0.0)],
    )


def test_centroids_and_inertia_include_implicit_zeros(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(60, 5)) * (rng.random((60, 5)) < 0.4)
    labels = np.array([9] + [1, 4] * 29 + [1])
    df = builders.points(spark, matrix, cluster=labels.tolist()).table

    centroids = Centroids.from_table(compute_position_moments(df), 5)
    assert np.allclose(centroids.centres, brute_force.cluster_means(matrix, labels))
    assert_rows_equal(
        compute_inertia(df),
        [
            (
                c,
                int(sum(labels == c)),
                brute_force.inertia(matrix[labels == c], labels[labels == c]),
            )
            for c in (1, 4, 9)
        ],
    )


def test_rejects_model_too_large_to_broadcast(spark):
    points = dataclasses.replace(builders.points(spark, [0, 1]), width=10**8)
    with pytest.raises(ValueError, match="category column"):
        fit_models(points, 4)


def test_nested_cache_unpersists_only_on_outermost_exit(spark):
    points = builders.points(spark, [0, 1])
    with points.cached() as outer:
        with points.cached():
            pass
        assert outer.table.storageLevel.useMemory
    assert not outer.table.storageLevel.useMemory
