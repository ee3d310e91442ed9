"""Tests for exact and estimated silhouette scores, and for comparing clusterings."""

import numpy as np
import pytest

from buyerlens.functions.vectors import (
    distance_sums,
    membership_matrix,
    collapse_constant_columns,
)
from buyerlens.operators import silhouette_estimate
from buyerlens.operators.points import Points
from buyerlens.operators.silhouette import (
    compute_silhouette_samples,
    compute_exact_silhouette,
)
from buyerlens.operators.silhouette_estimate import estimate_silhouettes
from buyerlens.operators.validation import rank_labellings, add_label_agreement
from buyerlens.support.bounded import create_local_dataframe
from tests import brute_force, builders
from tests.compare import assert_rows_equal


def estimate_cluster_silhouettes(points):
    return estimate_silhouettes(points, ["cluster"]).drop("labelling")


def expected_rows(matrix, labels):
    scores = brute_force.silhouette_scores(matrix, labels)
    return [
        (
            int(label),
            int(sum(labels == label)),
            float(scores[labels == label].mean()),
            float(scores.mean()),
        )
        for label in np.unique(labels)
    ]


@pytest.mark.parametrize(
    "method", [compute_exact_silhouette, estimate_cluster_silhouettes]
)
@pytest.mark.parametrize(
    ("values", "labels", "overall"),
    [
        ([0, 1, 4, 6, 99], [0, 0, 1, 1, None], pytest.approx(0.653734, abs=1e-6)),
        ([0.7, 0.7, 0.7, 0.7], [0, 0, 1, 1], 0),
        ([0, 1, 4], [5, 5, 5], None),
        ([0, 1, 4], [1, 2, 3], None),
    ],
    ids=["plain distances", "equal vectors", "one cluster", "only singletons"],
)
def test_silhouette_matches_hand_computed_results(
    spark, method, values, labels, overall
):
    rows = method(builders.points(spark, values, cluster=labels)).collect()
    assert [row.overall_silhouette for row in rows] == [overall] * len(
        set(labels) - {None}
    )


def test_exact_silhouette_across_multiple_blocks(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.5)
    matrix[200:] = matrix[0]
    labels = np.append(rng.choice([-3, 0, 12], 299), 40)
    points = builders.points(spark, matrix, cluster=labels.tolist())
    assert_rows_equal(
        compute_exact_silhouette(points, block_rows=40), expected_rows(matrix, labels)
    )


def test_distance_sums_count_every_pair_in_both_directions():
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(1500, 9)) * (rng.random((1500, 9)) < 0.4)
    matrix[-50:] = matrix[:50]
    group_weights = membership_matrix(rng.integers(4, size=1500), 4) * rng.integers(
        1, 5, 1500
    )
    distances = brute_force.pairwise_distances(matrix[:600], matrix[600:])

    left_sums, right_sums = distance_sums(
        matrix[:600], matrix[600:], group_weights[:, 600:], group_weights[:, :600]
    )
    assert np.allclose(
        left_sums, distances @ group_weights[:, 600:].T, rtol=1e-11, atol=0
    )
    assert np.allclose(
        right_sums, distances.T @ group_weights[:, :600].T, rtol=1e-11, atol=0
    )


def test_collapse_constant_columns_preserves_matrix_product():
    left = np.array([[1.0, 0, 2, 5], [1, 0, 2, 7]])
    right = np.arange(12.0).reshape(4, 3)
    collapsed_left, collapsed_right = collapse_constant_columns(left, right)
    assert collapsed_left.shape == (2, 2) and np.array_equal(
        collapsed_left @ collapsed_right, left @ right
    )


def test_silhouette_samples_are_null_for_single_cluster(spark):
    scores_df = compute_silhouette_samples(
        builders.points(spark, [0, 1, 1], cluster=[5, 5, 5])
    )
    assert_rows_equal(scores_df, [(row_ord, 5, None, None) for row_ord in range(3)])


def test_estimate_measures_distances_to_every_client_in_large_cluster(spark):
    """One outlier among 200,000 clients determines the mean intra-cluster distance. The rest of that cluster scores 1/2."""
    value_expr = (
        "CASE WHEN id = 77777 THEN -199999D * 5 WHEN id < 200000 THEN 0 ELSE 10 END"
    )
    features_expr = f"named_struct('positions', array(0), 'values', array({value_expr})) AS features"
    df = spark.range(0, 200_002, 1, 2).selectExpr(
        "id AS row_ord", features_expr, "int(id >= 200000) AS cluster"
    )
    large_cluster = (
        estimate_cluster_silhouettes(Points(df, 200_002, 1))
        .filter("cluster = 0")
        .first()
    )
    assert large_cluster.mean_silhouette == pytest.approx(0.5, abs=1e-3)


def test_estimate_is_exact_for_small_clusters(spark, small_limit, monkeypatch):
    monkeypatch.setattr(silhouette_estimate, "CLUSTERS_PER_PAGE", 4)
    matrix = np.random.default_rng(4).normal(size=(90, 3))
    labels = np.arange(90) % 7
    assert_rows_equal(
        estimate_cluster_silhouettes(
            builders.points(spark, matrix, cluster=labels.tolist())
        ),
        expected_rows(matrix, labels),
    )


@pytest.mark.parametrize("misfiled_share", [0, 0.15])
def test_estimate_stays_within_error_bounds(spark, monkeypatch, misfiled_share):
    """Mislabelled rows raise the score variance enough to require a second sampling round. A low limit simulates large data."""
    monkeypatch.setattr(silhouette_estimate, "MAX_SHARED_VALUES", 20_000)
    rng = np.random.default_rng(8)
    true_labels = rng.choice(2, 9000, p=[0.8, 0.2])
    matrix = np.vstack(
        [
            rng.normal(size=(9000, 3)) + 6 * true_labels[:, None],
            rng.normal(300, 1, (3, 3)),
        ]
    )
    labels = np.append(true_labels ^ (rng.random(9000) < misfiled_share), [2, 2, 0])

    actual = sorted(
        estimate_cluster_silhouettes(
            builders.points(spark, matrix, cluster=labels.tolist())
        ).collect()
    )
    assert actual == [
        (label, size, pytest.approx(mean, abs=0.02), pytest.approx(overall, abs=0.01))
        for label, size, mean, overall in expected_rows(matrix, labels)
    ]


def test_rank_labellings_breaks_ties_alphabetically(spark):
    labellings = {
        "b": [0, 0, 1, 1],
        "a": [7, 7, 3, 3],
        "worse": [0, 1, 0, 1],
        "unused": [None] * 4,
    }
    ranked_df = rank_labellings(
        builders.points(spark, [0, 1, 4, 6], **labellings), list(labellings)
    )
    expected = [
        ("a", 4, 2, True),
        ("b", 4, 2, False),
        ("worse", 4, 2, False),
        ("unused", 0, 0, False),
    ]
    assert_rows_equal(ranked_df.drop("silhouette"), expected)


def test_agreement_between_two_labellings(spark):
    labels_a = np.array([0, 0, 0, 0, 1, 1, 1, 2])
    labels_b = np.array([1, 1, 3, 3, 0, 2, 2, 2])
    df = create_local_dataframe(
        spark, list(zip(labels_a.tolist(), labels_b.tolist())), "a int, b int"
    )
    expected_ari = brute_force.adjusted_rand(labels_a, labels_b)
    expected = [
        (0, 1, 2, True),
        (0, 3, 2, False),
        (1, 0, 1, False),
        (1, 2, 2, True),
        (2, 2, 1, True),
    ]
    assert_rows_equal(
        add_label_agreement(df, "a", "b").distinct(),
        [(*row, expected_ari) for row in expected],
    )


@pytest.mark.parametrize(
    "rows", [[(0, 0)], [(0, 1), (1, 0)], [(2, 3), (2, 3)], [(0, 1), (0, 1), (1, 0)]]
)
def test_adjusted_rand_is_one_for_equivalent_clusterings(spark, rows):
    assert (
        add_label_agreement(
            create_local_dataframe(spark, rows, "a int, b int"), "a", "b"
        )
        .first()
        .adjusted_rand
        == 1
    )


@pytest.mark.parametrize("listed_clusters", [1, 256])
def test_shortlist_prefilter_does_not_change_estimate(
    spark, monkeypatch, listed_clusters
):
    labels = np.repeat([0, 1, 2], [6000, 300, 3])
    matrix = np.random.default_rng(4).normal(8 * labels[:, None], 1, (len(labels), 2))
    points = builders.points(spark, matrix, cluster=labels.tolist())
    monkeypatch.setattr(silhouette_estimate, "_SHORTLIST_CLUSTERS", listed_clusters)
    shortlisted_df = silhouette_estimate.estimate_silhouettes(points, ["cluster"])

    monkeypatch.setattr(silhouette_estimate, "_SHORTLIST_SHARE", 1.0)
    assert_rows_equal(
        shortlisted_df,
        list(
            map(
                tuple,
                silhouette_estimate.estimate_silhouettes(points, ["cluster"]).collect(),
            )
        ),
    )
