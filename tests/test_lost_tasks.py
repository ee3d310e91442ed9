"""Tests that the clustering jobs stay correct when tasks fail partway through and are retried."""

import dataclasses

import numpy as np
import pytest
from pyspark import TaskContext

from buyerlens.operators.kmeans import fit_kmeans
from buyerlens.operators.microclusters import find_micro_clusters
from buyerlens.operators.silhouette import compute_exact_silhouette
from buyerlens.operators.silhouette_estimate import estimate_silhouettes
from buyerlens.operators.ward import build_merge_tree
from tests import brute_force, builders
from tests.compare import assert_rows_equal

MATRIX = np.random.default_rng(9).normal(size=(80, 3))
LABELS = np.arange(80) % 3


@pytest.fixture(scope="module")
def flaky(spark):
    """Points for which every scan task fails on its first attempt, after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of this task")

    points = builders.points(spark, MATRIX, cluster=LABELS.tolist())
    return dataclasses.replace(
        points, table=points.table.mapInArrow(fail_first_attempt, points.table.schema)
    )


def test_kmeans_does_not_double_count_rows_on_retry(flaky):
    fit = fit_kmeans(flaky, find_micro_clusters(flaky, seed=1), [3])[3]
    labels = builders.collect_column(flaky.table, fit.centroids.label())
    assert fit.sizes.tolist() == np.bincount(labels).tolist()
    assert fit.inertia == pytest.approx(brute_force.inertia(MATRIX, labels))


def test_silhouettes_are_unchanged_on_retry(flaky):
    expected = pytest.approx(brute_force.silhouette_scores(MATRIX, LABELS).mean())
    assert (
        compute_exact_silhouette(flaky, block_rows=30).first().overall_silhouette
        == expected
    )
    assert (
        estimate_silhouettes(flaky, ["cluster"]).first().overall_silhouette == expected
    )


def test_ward_tree_is_unchanged_on_retry(flaky):
    assert_rows_equal(build_merge_tree(flaky), brute_force.ward_merges(MATRIX))
