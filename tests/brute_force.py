"""Brute-force reference implementations of the clustering algorithms, following their definitions."""

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        [np.vecdot(diffs, diffs) for diffs in (right - vector for vector in left)]
    )


def cluster_means(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(matrix: np.ndarray, labels: np.ndarray) -> float:
    return float(
        sum(
            matrix[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )
    )


def nearest_centroid_agreement(matrix: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of rows assigned to their nearest centroid."""
    return (
        np.unique(labels)[
            pairwise_distances(cluster_means(matrix, labels), matrix).argmin(axis=0)
        ]
        == labels
    ).mean()


def lloyd(
    matrix: np.ndarray, centroids: np.ndarray, max_iterations: int = 300
) -> np.ndarray:
    centroids, labels = centroids.astype(float), None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = pairwise_distances(centroids, matrix).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        centroids[np.unique(labels)] = cluster_means(matrix, labels)
    return labels


def median_single_start_inertia(
    matrix: np.ndarray, k: int, num_starts: int = 9
) -> float:
    rng, inertias = np.random.default_rng(7), []
    for _ in range(num_starts):
        centroids = matrix[[rng.integers(len(matrix))]]
        while len(centroids) < k:
            weights = pairwise_distances(centroids, matrix).min(axis=0) ** 2
            centroids = np.vstack(
                [centroids, matrix[rng.choice(len(matrix), p=weights / weights.sum())]]
            )
        inertias.append(inertia(matrix, lloyd(matrix, centroids)))
    return float(np.median(inertias))


def silhouette_scores(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = []
    for vector, own_label in zip(matrix, labels):
        (distances,) = pairwise_distances(vector[None], matrix)
        num_other_members = cluster_masks[own_label].sum() - 1
        a = distances[cluster_masks[own_label]].sum() / max(num_other_members, 1)
        b = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != own_label
        )
        scores.append((b - a) / max(a, b) if num_other_members and max(a, b) else 0.0)
    return np.array(scores)


def ward_merges(matrix: np.ndarray) -> list[tuple]:
    """Return the Ward merge sequence, merging the lowest-cost pair at each step.

    A cluster's ID is its lowest row index. Ties are broken by lowest cluster IDs.
    """
    clusters = {row: [row] for row in range(len(matrix))}
    merges = []
    while len(clusters) > 1:
        cluster_ids = list(clusters)
        sizes = np.array([len(rows) for rows in clusters.values()])
        means = np.array([matrix[rows].mean(axis=0) for rows in clusters.values()])
        costs = (
            pairwise_distances(means, means) ** 2
            * np.outer(sizes, sizes)
            / np.add.outer(sizes, sizes)
        )
        costs[np.tril_indices(len(cluster_ids))] = np.inf
        left, right = np.argwhere(costs <= costs.min() * (1 + 1e-12) + 1e-24)[0]
        merges.append(
            (
                cluster_ids[left],
                cluster_ids[right],
                int(sizes[left]),
                int(sizes[right]),
                float(costs[left, right]),
            )
        )
        clusters[cluster_ids[left]] += clusters.pop(cluster_ids[right])
    return merges


def ward_labels(merges: list[tuple], k: int) -> np.ndarray:
    """Apply all but the last ``k - 1`` merges and return labels numbered in cluster ID order."""
    roots = np.arange(len(merges) + 1)
    for left, right, *_ in merges[: max(len(roots) - k, 0)]:
        roots[roots == right] = left
    return np.unique(roots, return_inverse=True)[1]


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    pairs = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        np.equal.outer(labels, labels)[pairs] for labels in (labels_a, labels_b)
    )
    expected_index = same_in_a.sum() * same_in_b.mean()
    max_index = (same_in_a.sum() + same_in_b.sum()) / 2
    return float(
        ((same_in_a & same_in_b).sum() - expected_index) / (max_index - expected_index)
    )
