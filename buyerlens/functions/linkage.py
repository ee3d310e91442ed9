"""Ward-linkage agglomerative clustering within a single block of bounded size.

Merging clusters of sizes a and b costs ``a * b / (a + b)`` times the squared distance between their means (Ward,
1963). A merge never brings a cluster closer to a third, so reciprocal nearest neighbours can be merged immediately
and in any order. The dendrogram is the same as when the globally cheapest pair is merged first (Murtagh, 1983).
"""

from typing import NamedTuple

import numpy as np

from buyerlens.functions.vectors import (
    augment_for_distances,
    iter_dot_products,
    iter_slices,
    squared_norms,
)

_PAIRS_PER_BATCH = 4096
# The error of a float32 squared distance stays well below this fraction of the squared norm.
_FLOAT32_TOLERANCE = 1e-4
# Costs are quantized to this many mantissa bits so that rounding error doesn't break ties.
_COST_PRECISION_BITS = 36


class Clusters(NamedTuple):
    """Clusters sorted by leader. A cluster's leader is its lowest row number and serves as its id."""

    leaders: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    def take(self, indices) -> "Clusters":
        return Clusters(self.leaders[indices], self.sizes[indices], self.means[indices])


class Merge(NamedTuple):
    """A merge of two clusters. The merged cluster keeps the left leader, which is the lower of the two."""

    left_leader: int
    right_leader: int
    left_size: int
    right_size: int
    cost: float


class ExternalNeighbours(NamedTuple):
    """The nearest neighbour outside the block, and its merge cost, for each cluster in a block."""

    leaders: np.ndarray
    costs: np.ndarray


class AgglomerationResult(NamedTuple):
    """The merges in bottom-up order, the remaining clusters, and the leader of each one's next merge candidate."""

    merges: list[Merge]
    survivors: Clusters
    wanted: np.ndarray


def _merge_costs(left: Clusters, right: Clusters) -> np.ndarray:
    """Compute the Ward cost of merging each left cluster with the right cluster at the same index."""
    return squared_norms(left.means - right.means) / (1 / left.sizes + 1 / right.sizes)


def _quantize_costs(costs: np.ndarray) -> np.ndarray:
    mantissas, exponents = np.frexp(costs)
    return np.ldexp(
        np.rint(np.ldexp(mantissas, _COST_PRECISION_BITS)),
        exponents - _COST_PRECISION_BITS,
    )


def find_nearest_clusters(
    queries: Clusters, candidates: Clusters
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and merge cost of the nearest candidate for each query cluster, excluding itself.

    A float32 matrix product shortlists candidates, whose costs are then recomputed exactly. Ties are broken by the
    lowest leader.
    """
    left, right = (
        factor.astype(np.float32)
        for factor in augment_for_distances(queries.means, candidates.means)
    )
    query_inv_sizes, candidate_inv_sizes = (
        1 / side.sizes.astype(np.float32) for side in (queries, candidates)
    )
    tolerances = (
        _FLOAT32_TOLERANCE * queries.sizes * squared_norms(queries.means)
    ).astype(np.float32)
    self_indices = np.searchsorted(candidates.leaders[:-1], queries.leaders)
    is_candidate = candidates.leaders[self_indices] == queries.leaders

    neighbours = np.empty(len(left), np.int64)
    costs = np.empty(len(left))
    for batch, approx_costs in iter_dot_products(left, right):
        approx_costs /= query_inv_sizes[batch, None] + candidate_inv_sizes
        approx_costs[is_candidate[batch], self_indices[batch][is_candidate[batch]]] = (
            np.inf
        )
        cutoffs = (
            np.abs(approx_costs.min(axis=1)) * (1 + _FLOAT32_TOLERANCE)
            + tolerances[batch]
        )
        rows, columns = np.divmod(
            np.flatnonzero(approx_costs <= cutoffs[:, None]), len(right)
        )

        query_batch = queries.take(batch)
        exact_costs = np.empty(len(rows))
        for pairs in iter_slices(len(rows), _PAIRS_PER_BATCH):
            exact_costs[pairs] = _quantize_costs(
                _merge_costs(
                    query_batch.take(rows[pairs]), candidates.take(columns[pairs])
                )
            )
        best = np.lexsort((columns, exact_costs, rows))[
            np.searchsorted(rows, np.arange(len(approx_costs)))
        ]
        neighbours[batch], costs[batch] = columns[best], exact_costs[best]
    return neighbours, costs


def merge_pairs(left: Clusters, right: Clusters) -> tuple[list[Merge], Clusters]:
    """Merge each left cluster with the right cluster at the same index, which must have the higher leader."""
    columns = (
        left.leaders,
        right.leaders,
        left.sizes,
        right.sizes,
        _quantize_costs(_merge_costs(left, right)),
    )
    sizes = left.sizes + right.sizes
    means = left.means + (right.means - left.means) * (right.sizes / sizes)[:, None]
    return list(map(Merge, *(column.tolist() for column in columns))), Clusters(
        left.leaders, sizes, means
    )


def agglomerate(
    block: Clusters, external: ExternalNeighbours | None = None
) -> AgglomerationResult:
    """Repeatedly merge reciprocal nearest neighbours in the block, unless a cluster outside it could be nearer.

    If ``external`` is omitted, the block is treated as the full dataset and is merged into a single cluster.
    """
    state = Clusters(block.leaders, block.sizes.copy(), block.means.copy())
    num_clusters = len(state.leaders)
    external_leaders = block.leaders if external is None else external.leaders
    external_bounds = (
        np.full(num_clusters, np.inf) if external is None else external.costs.copy()
    )
    neighbours = np.arange(num_clusters)
    costs = np.full(num_clusters, np.inf)
    active = stale = np.arange(num_clusters)
    merges = []

    def is_nearest_local() -> np.ndarray:
        return (costs < external_bounds) | (
            (costs == external_bounds) & (state.leaders[neighbours] < external_leaders)
        )

    while len(active) > 1 and len(stale):
        nearest, costs[stale] = find_nearest_clusters(
            state.take(stale), state.take(active)
        )
        neighbours[stale] = active[nearest]
        is_local = is_nearest_local()
        can_merge = (
            (neighbours[neighbours] == np.arange(num_clusters))
            & is_local
            & is_local[neighbours]
        )
        left_idx = active[can_merge[active] & (active < neighbours[active])]
        right_idx = neighbours[left_idx]

        left = state.take(left_idx)
        right = state.take(right_idx)
        new_merges, merged = merge_pairs(left, right)
        merges += new_merges
        external_bounds[left_idx] = _merged_lower_bounds(
            left.sizes,
            right.sizes,
            external_bounds[left_idx],
            external_bounds[right_idx],
            costs[left_idx],
        )
        state.sizes[left_idx], state.means[left_idx], costs[left_idx] = (
            merged.sizes,
            merged.means,
            np.inf,
        )

        active = np.setdiff1d(active, right_idx, assume_unique=True)
        stale = active[
            np.isin(neighbours[active], np.concatenate([left_idx, right_idx]))
        ]
    nearest_leaders = np.where(
        is_nearest_local(), state.leaders[neighbours], external_leaders
    )
    return AgglomerationResult(merges, state.take(active), nearest_leaders[active])


def _merged_lower_bounds(
    left_sizes, right_sizes, left_bounds, right_bounds, costs
) -> np.ndarray:
    """Minimise the Lance-Williams update over the external cluster's size. The minimum is at 1 or at infinity."""
    singleton_bounds = (
        (left_sizes + 1) * left_bounds + (right_sizes + 1) * right_bounds - costs
    ) / (left_sizes + right_sizes + 1)
    return np.minimum(singleton_bounds, left_bounds + right_bounds - costs) * (
        1 - 2.0 ** (3 - _COST_PRECISION_BITS)
    )
