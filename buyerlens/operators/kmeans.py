"""K-Means with restarts, where all initialisations and all values of k share each pass over the clients.

A sweep of nine values of k with ten initialisations each is ninety fits. MLlib would run them sequentially, with a
dozen or more scans for each. Here every run first converges on the micro-clusters, and then each scan advances all
unconverged runs by one Lloyd iteration over all clients.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buyerlens.functions.vectors import (
    Search,
    Strip,
    membership_matrix,
    iter_slices,
    squared_distances,
    squared_norms,
)
from buyerlens.operators.centroids import Centroids
from buyerlens.operators.microclusters import MicroClusters
from buyerlens.operators.points import (
    MAX_SHARED_VALUES,
    Points,
    check_model_size,
    sum_over_partitions,
)

# Indices of the columns that follow the vector sum in each centroid's row of the per-pass totals.
_SIZE, _SQUARES, _MOVED = -3, -2, -1
# A centroid within this distance of its cluster mean is treated as equal to it.
_SUMMATION_TOLERANCE = 1e-13


@dataclass(frozen=True)
class KMeansSettings:
    """Initialisation settings and convergence criteria.

    A fit has converged once at most ``unsettled_share`` of the clients are closer to another cluster's mean than to
    their own, and no centroid is further than ``centre_tolerance`` from its cluster's mean. Each run continues until it
    converges or reaches ``max_iterations``.
    """

    seed: int = 42
    starts: int = 10
    max_iterations: int = 300
    unsettled_share: float = 0.005
    centre_tolerance: float = 0.02


@dataclass(frozen=True)
class KMeansFit:
    """Centroids, with the cluster sizes and inertia from assigning each client to its nearest centroid."""

    centroids: Centroids
    sizes: np.ndarray
    inertia: float


class _RunState(NamedTuple):
    centroids: Centroids
    # The previous iteration's fit, if its centroid shift was within the convergence tolerance.
    candidate: KMeansFit | None


def fit_kmeans(
    points: Points,
    microclusters: MicroClusters,
    k_values: Iterable[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, KMeansFit]:
    """For each k, the start that ends with the lowest inertia. It has fewer clusters only for lack of vectors."""
    starts = [
        (k, start)
        for k in k_values
        for start in _init_centroids(microclusters, k, points.width, settings)
    ]
    fits = run_lloyd(points, [start for _, start in starts], settings)
    fits_by_k: dict[int, list[KMeansFit]] = {}
    for (k, _), fit in zip(starts, fits):
        fits_by_k.setdefault(k, []).append(fit)
    return {
        k: min(fits, key=lambda fit: (-np.count_nonzero(fit.sizes), fit.inertia))
        for k, fits in fits_by_k.items()
    }


def refine_centroids(
    points: Points,
    start: Centroids,
    max_iterations: int = KMeansSettings.max_iterations,
) -> KMeansFit:
    """Run K-Means from the given centroids, preserving their cluster IDs, until no assignment changes."""
    return run_lloyd(
        points,
        [start],
        KMeansSettings(max_iterations=max_iterations, unsettled_share=0),
    )[0]


def run_lloyd(
    points: Points, starts: Sequence[Centroids], settings: KMeansSettings
) -> list[KMeansFit]:
    """Run Lloyd's algorithm to convergence from each initialisation. Empty clusters keep their centroids."""
    with points.packed() as blocks_df:
        return _iterate_until_converged(
            points, blocks_df.select("block"), starts, settings
        )


def _iterate_until_converged(
    points: Points,
    blocks_df: DataFrame,
    starts: Sequence[Centroids],
    settings: KMeansSettings,
) -> list[KMeansFit]:
    fits = [KMeansFit(start, np.zeros(0, np.int64), 0.0) for start in starts]
    active_runs = {
        index: _RunState(start, None)
        for index, start in enumerate(starts)
        if len(start.clusters)
    }
    for _ in range(settings.max_iterations):
        if not active_runs:
            break
        unconverged_runs = {}
        for (index, run), totals in zip(
            active_runs.items(),
            _compute_cluster_totals(
                blocks_df, list(active_runs.values()), points.width
            ),
        ):
            fits[index], means = _evaluate_centroids(run.centroids, totals)
            max_shift = np.sqrt(
                squared_norms(means.centres - run.centroids.centres).max()
            )
            # Reassignments in this pass measure the convergence of the candidate (previous) fit, not the current one.
            reassigned_fraction = (
                totals[0, _MOVED] / points.count if run.candidate else np.inf
            )
            if reassigned_fraction == 0 or max_shift <= _SUMMATION_TOLERANCE:
                continue
            if reassigned_fraction <= settings.unsettled_share:
                fits[index] = run.candidate
            else:
                unconverged_runs[index] = _RunState(
                    means,
                    fits[index] if max_shift <= settings.centre_tolerance else None,
                )
        active_runs = unconverged_runs
    return fits


def _evaluate_centroids(
    centroids: Centroids, totals: np.ndarray
) -> tuple[KMeansFit, Centroids]:
    """Compute the fit for these centroids and the updated cluster means from one pass's totals."""
    sizes = totals[:, _SIZE]
    means = np.divide(
        totals[:, :_SIZE],
        sizes[:, None],
        out=centroids.centres.copy(),
        where=sizes[:, None] > 0,
    )
    inertia = np.maximum(totals[:, _SQUARES] - sizes * squared_norms(means), 0).sum()
    if not np.isfinite(inertia):
        raise ValueError(
            "K-Means cannot run on vectors that hold values that are not finite"
        )
    return KMeansFit(centroids, sizes.astype(np.int64), float(inertia)), Centroids(
        centroids.clusters, means
    )


def _compute_cluster_totals(
    blocks_df: DataFrame, runs: list[_RunState], width: int
) -> list[np.ndarray]:
    """Compute each run's per-cluster totals in one shared pass, or in batches if there are too many centroids to send."""
    max_k = max(len(run.centroids.clusters) for run in runs)
    results = []
    for batch in iter_slices(
        len(runs), max(MAX_SHARED_VALUES // (2 * max_k * width), 1)
    ):
        current_search = Search.in_each([run.centroids.centres for run in runs[batch]])
        candidate_centres = {
            index: run.candidate.centroids.centres
            for index, run in enumerate(runs[batch])
            if run.candidate
        }
        previous_search = (
            Search.in_each(list(candidate_centres.values()))
            if candidate_centres
            else None
        )
        accumulate_fn = partial(
            _accumulate_assignments,
            current_search,
            list(candidate_centres),
            previous_search,
        )
        results += np.split(
            sum_over_partitions(
                blocks_df, accumulate_fn, (len(current_search.centres), width + 3)
            ),
            current_search.bounds[1:-1],
        )
    return results


def _accumulate_assignments(
    current_search: Search,
    counted: list[int],
    earlier: Search | None,
    totals: np.ndarray,
    rows: pa.Table,
) -> None:
    """Add each vector to the totals of its nearest centroid in every run.

    For the run indices in ``counted``, also count the vectors whose assignment differs from that under ``earlier``.
    """
    for strip in (Strip.unpack(block.as_buffer()) for block in rows["block"]):
        assignments = current_search.places(strip)
        sums = np.empty((len(totals), len(strip.positions) + 2))
        for runs, centres, k in current_search.steps:
            is_member = (
                assignments[runs, None]
                == np.arange(k, dtype=assignments.dtype)[:, None]
            )
            sums[centres] = strip.sums(
                is_member.reshape(-1, len(strip)).view(np.uint8).astype(float)
            )
        totals[:, np.append(strip.positions, [_SQUARES, _SIZE])] += sums
        if counted:
            is_reassigned = assignments[counted] != earlier.places(strip)
            totals[current_search.bounds[counted], _MOVED] += np.count_nonzero(
                is_reassigned, axis=1
            )


def _init_centroids(
    microclusters: MicroClusters, k: int, width: int, settings: KMeansSettings
) -> list[Centroids]:
    """Return the sets of initial centroids for one k.

    Initialisations that group the micro-clusters identically would give the same result, so they are deduplicated.
    """
    check_model_size(k, width)
    if len(microclusters) <= k:
        return [
            Centroids.numbered(microclusters.blended(np.eye(len(microclusters)), width))
        ]
    rng = np.random.default_rng([settings.seed, k])
    weights_by_grouping = {}
    for _ in range(settings.starts):
        centres, labels = _run_weighted_lloyd(
            microclusters,
            _kmeans_plus_plus(microclusters, k, rng),
            settings.max_iterations,
        )
        weights = membership_matrix(labels, k) * microclusters.sizes
        empty_clusters = np.flatnonzero(~weights.any(axis=1))
        weights[
            empty_clusters,
            squared_distances(
                centres[empty_clusters], microclusters.coordinates
            ).argmin(axis=1),
        ] = 1
        _, first_indices, inverse_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        weights_by_grouping.setdefault(
            first_indices[inverse_indices].tobytes(), weights
        )
    return [
        Centroids.numbered(microclusters.blended(weights, width))
        for weights in weights_by_grouping.values()
    ]


def _kmeans_plus_plus(
    microclusters: MicroClusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed with weighted k-means++ (Arthur and Vassilvitskii, 2007), keeping the best of a few trials at each step."""
    centre_indices = []
    min_sq_distances = np.full(len(microclusters), np.inf)
    sampling_weights = microclusters.sizes
    num_trials = 1
    for _ in range(k):
        candidates = rng.choice(
            len(microclusters), num_trials, p=sampling_weights / sampling_weights.sum()
        )
        trial_sq_distances = np.minimum(
            min_sq_distances,
            squared_distances(
                microclusters.coordinates[candidates], microclusters.coordinates
            ),
        )
        best_trial = (trial_sq_distances @ microclusters.sizes).argmin()
        centre_indices.append(candidates[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]
        sampling_weights = microclusters.sizes * min_sq_distances + np.finfo(float).tiny
        num_trials = 2 + int(np.log(k))
    return microclusters.coordinates[centre_indices]


def _run_weighted_lloyd(
    microclusters: MicroClusters, centres: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted Lloyd iterations on the micro-clusters, which avoids most of the full passes over the clients."""
    labels = None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = (
            squared_norms(centres) - 2 * (microclusters.coordinates @ centres.T)
        ).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        weights = membership_matrix(labels, len(centres)) * microclusters.sizes
        sizes = weights.sum(axis=1, keepdims=True)
        centres = np.divide(
            weights @ microclusters.coordinates, sizes, out=centres, where=sizes > 0
        )
    return centres, labels
