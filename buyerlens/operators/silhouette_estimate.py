"""Linear-time silhouette estimation using stratified sampling with a measured standard error.

*Probes* are the sampled clients that get scored. Each cluster has its own sampling rate, so small clusters are included
in full. Every probe is compared with every client, so its score is exact and sampling is the only source of
error.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from buyerlens.functions.vectors import (
    Block,
    Strip,
    Targets,
    argsort_by_positions,
    membership_matrix,
    iter_slices,
)
from buyerlens.operators.points import (
    MAX_SHARED_VALUES,
    Points,
    sum_over_partitions,
    uniform_hash,
)
from buyerlens.operators.silhouette import add_overall_silhouette
from buyerlens.support.bounded import collect_if_small
from buyerlens.support.ranking import numbered
from buyerlens.support.scratch import materialize

# Target standard errors: a quarter of the allowed tolerances of 0.01 (overall) and 0.02 (per cluster).
OVERALL_STANDARD_ERROR = 0.0025
CLUSTER_STANDARD_ERROR = 0.005
# Page size used when there are too many clusters to collect at once.
CLUSTERS_PER_PAGE = 2048

# The initial sample is sized for scores with this standard deviation, subject to this minimum size per cluster.
_ASSUMED_STDDEV = 0.125
_MIN_SAMPLE_SIZE = 100
# Later rounds oversample by this factor, so that one extra round is usually enough.
_OVERSAMPLING_FACTOR = 1.25
# Keeps probe sampling independent of other samples that use the same seed.
_SAMPLING_SALT = -1
_ROWS_PER_STRIP = 1024
# The prefilter keeps this fraction of clients, plus all clients of up to this many clusters with higher sampling rates.
_SHORTLIST_SHARE = 0.01
_SHORTLIST_CLUSTERS = 256


@dataclass(frozen=True)
class _Strata:
    """One page of clusters across all labellings, sorted by labelling and cluster, with each one's share of clients."""

    labellings: np.ndarray
    clusters: np.ndarray
    sizes: np.ndarray
    shares: np.ndarray

    @classmethod
    def listing(cls, counts: pa.Table, totals: dict[str, int]) -> "_Strata":
        counts = counts.sort_by([("labelling", "ascending"), ("cluster", "ascending")])
        labellings, clusters, sizes = (
            counts[name].to_numpy() for name in ("labelling", "cluster", "clients")
        )
        return cls(
            labellings, clusters, sizes, sizes / [totals[name] for name in labellings]
        )

    def of(self, rows: pa.Table) -> np.ndarray:
        """Return each row's stratum index per labelling, or ``len(self.sizes)`` if its cluster isn't on this page."""
        stratum_idx = []
        for name, start, count in zip(
            *np.unique(self.labellings, return_index=True, return_counts=True)
        ):
            labels = rows[name].fill_null(0).to_numpy()
            indices = start + np.searchsorted(
                self.clusters[start : start + count - 1], labels
            )
            is_on_page = np.logical_and(
                rows[name].is_valid(), self.clusters[indices] == labels
            )
            stratum_idx.append(np.where(is_on_page, indices, len(self.sizes)))
        return np.array(stratum_idx)


_PageLoaders = list[Callable[[], _Strata]]


def estimate_silhouettes(
    points: Points, labellings: Sequence[str], per_cluster: bool = True, seed: int = 42
) -> DataFrame:
    """Estimate ``compute_exact_silhouette`` for several label columns at once, keyed by the ``labelling`` column.

    Sampling continues until the observed score variance meets the target standard errors. If ``per_cluster`` is false,
    only the overall target applies, which needs fewer samples.
    """
    page_loaders = _paginate_strata(points, labellings)
    page_scores = []
    for load_page in page_loaders:
        strata = load_page()
        columns = {
            "labelling": pa.array(strata.labellings, pa.string()),
            "cluster": strata.clusters,
            "clients": strata.sizes,
            "score": _estimate_mean_scores(
                points, strata, page_loaders, per_cluster, seed
            ),
        }
        scores_df = points.table.sparkSession.createDataFrame(pa.table(columns))
        page_scores.append(
            scores_df
            if load_page is page_loaders[-1]
            else materialize(scores_df, "scores")
        )
    return add_overall_silhouette(reduce(DataFrame.union, page_scores), ["labelling"])


def _paginate_strata(points: Points, labellings: Sequence[str]) -> _PageLoaders:
    counts = (
        points.table.unpivot([], list(labellings), "labelling", "cluster")
        .where("cluster IS NOT NULL")
        .groupBy("labelling", "cluster")
        .agg(F.count("*").alias("clients"))
    )
    if (collected := collect_if_small(counts)) is not None:
        return [
            partial(
                _Strata.listing,
                collected,
                collected.to_pandas().groupby("labelling").clients.sum().to_dict(),
            )
        ]

    indexed = materialize(
        numbered(
            counts.withColumn("all", lit(0)), "all", ["labelling", "cluster"], "place"
        ),
        "strata",
    )
    totals = dict(indexed.groupBy("labelling").sum("clients").collect())

    def load_page(start: int) -> _Strata:
        return _Strata.listing(
            indexed.where(
                col("place").between(start, start + CLUSTERS_PER_PAGE - 1)
            ).toArrow(),
            totals,
        )

    return [
        partial(load_page, start)
        for start in range(1, indexed.count() + 1, CLUSTERS_PER_PAGE)
    ]


def _estimate_mean_scores(
    points: Points,
    strata: _Strata,
    page_loaders: _PageLoaders,
    per_cluster: bool,
    seed: int,
) -> np.ndarray:
    probes_per_variance = strata.shares / OVERALL_STANDARD_ERROR**2
    if per_cluster:
        probes_per_variance = np.maximum(
            probes_per_variance, 1 / CLUSTER_STANDARD_ERROR**2
        )

    def compute_sampling_rates(variances: np.ndarray | float) -> np.ndarray:
        return np.minimum(
            np.maximum(variances * probes_per_variance, _MIN_SAMPLE_SIZE)
            / strata.sizes,
            1,
        )

    # Per-cluster count, sum and sum of squares of the scores.
    moments = np.zeros((3, len(strata.sizes)))
    previous_rates = np.zeros(len(strata.sizes))
    rates = compute_sampling_rates(_ASSUMED_STDDEV**2)
    values_per_probe = max(
        points.width, CLUSTERS_PER_PAGE if len(page_loaders) > 1 else len(strata.sizes)
    )
    while (rates > previous_rates).any():
        for probes in _draw_sample_batches(
            points, strata, previous_rates, rates, values_per_probe, seed
        ):
            scores = _score_samples(points, probes, strata, page_loaders)
            moments += [
                np.bincount(
                    probes["place"].to_numpy(), scores**power, len(strata.sizes)
                )
                for power in range(3)
            ]
        required_rates = compute_sampling_rates(
            moments[2] / moments[0] - (moments[1] / moments[0]) ** 2
        )
        previous_rates = rates
        rates = np.where(
            required_rates > rates,
            np.minimum(_OVERSAMPLING_FACTOR * required_rates, 1),
            rates,
        )
    return moments[1] / moments[0]


def _sampling_prefilter(strata: _Strata, rates: np.ndarray) -> Column:
    """Build a cheap predicate that keeps every probe but drops most clients before the per-labelling rate lookup."""
    threshold = np.sort(rates)[:-_SHORTLIST_CLUSTERS].max(initial=_SHORTLIST_SHARE)
    predicate = col("draw") < float(threshold)
    for name in np.unique(strata.labellings[rates > threshold]):
        predicate |= col(name).isin(
            strata.clusters[(rates > threshold) & (strata.labellings == name)].tolist()
        )
    return predicate


def _draw_sample_batches(
    points: Points,
    strata: _Strata,
    from_rates: np.ndarray,
    to_rates: np.ndarray,
    values_per_probe: int,
    seed: int,
) -> Iterator[pa.Table]:
    """Return the probes between two sampling rates, in batches small enough to send to every task.

    A client has one row per labelling it is sampled for, with its stratum index on the page in ``place``.
    """
    rates = {
        "labelling": strata.labellings,
        "cluster": strata.clusters,
        "low": from_rates,
        "high": to_rates,
    }
    rates = points.table.sparkSession.createDataFrame(
        pa.table(rates | {"place": np.arange(len(strata.sizes))})
    )
    sampled = (
        points.table.withColumn("draw", uniform_hash(seed, _SAMPLING_SALT))
        .where(
            _sampling_prefilter(strata, np.where(to_rates > from_rates, to_rates, 0))
        )
        .unpivot(
            ["row_ord", "features", "draw"],
            np.unique(strata.labellings).tolist(),
            "labelling",
            "cluster",
        )
        .join(broadcast(rates), ["labelling", "cluster"])
        .where("low <= draw AND draw < high")
        .select("row_ord", "features", "place")
    )
    expected_probes = min(
        (to_rates - from_rates) @ strata.sizes, points.count * to_rates.max()
    )
    num_batches = ceil(expected_probes * values_per_probe / MAX_SHARED_VALUES)
    return filter(
        len,
        (
            sampled.where(f"pmod(hash(row_ord), {num_batches}) = {batch}").toArrow()
            for batch in range(num_batches)
        ),
    )


def _score_samples(
    points: Points, probes: pa.Table, strata: _Strata, page_loaders: _PageLoaders
) -> np.ndarray:
    """Compute the probes' exact silhouettes, scanning all clients once per page of clusters."""
    _, first_idx, vector_idx = np.unique(
        probes["row_ord"].to_numpy(), return_index=True, return_inverse=True
    )
    vectors = Block.from_arrow(probes["features"].take(first_idx))
    stratum_idx = probes["place"].to_numpy()
    num_peers = strata.sizes[stratum_idx] - 1
    a = np.zeros(len(stratum_idx))
    b = np.full(len(stratum_idx), np.inf)
    for targets in (load_page() for load_page in page_loaders):
        names = np.unique(targets.labellings)
        accumulate = partial(_accumulate_sample_distances, Targets.of(vectors), targets)
        totals = sum_over_partitions(
            points.table.select("features", *names),
            accumulate,
            (len(vectors), len(targets.sizes) + 1),
        )
        for name in names:
            rows = np.flatnonzero(strata.labellings[stratum_idx] == name)
            columns = np.flatnonzero(targets.labellings == name)
            sums = totals[np.ix_(vector_idx[rows], columns)]
            is_same_cluster = (
                strata.clusters[stratum_idx[rows], None] == targets.clusters[columns]
            )
            a[rows] += sums.sum(axis=1, where=is_same_cluster) / np.maximum(
                num_peers[rows], 1
            )
            b[rows] = np.minimum(
                b[rows],
                np.min(
                    sums / targets.sizes[columns],
                    axis=1,
                    where=~is_same_cluster,
                    initial=np.inf,
                ),
            )
    scale = np.maximum(a, b)
    return np.divide(
        b - a,
        scale,
        out=np.zeros(len(stratum_idx)),
        where=(num_peers > 0) & (scale > 0) & (scale < np.inf),
    )


def _accumulate_sample_distances(
    probes: Targets, targets: _Strata, totals: np.ndarray, rows: pa.Table
) -> None:
    """Add probe-to-row distances to ``totals`` by cluster. The last column holds rows with no cluster on this page.

    Rows with identical labels are pre-aggregated, so each distance is added once rather than once per labelling.
    """
    stratum_idx = targets.of(rows)
    vectors = rows["features"].combine_chunks()
    order = argsort_by_positions(vectors)
    order = order[np.lexsort(stratum_idx[::-1, order])]
    for indices in (order[chunk] for chunk in iter_slices(len(order), _ROWS_PER_STRIP)):
        group_starts = np.flatnonzero(
            np.diff(stratum_idx[:, indices], prepend=-1).any(axis=0)
        )
        strip_strata, local_idx = np.unique(
            stratum_idx[:, indices[group_starts]], return_inverse=True
        )
        membership = membership_matrix(
            local_idx.reshape(len(stratum_idx), len(group_starts)), len(strip_strata)
        )
        totals[:, strip_strata] += (
            probes.distance_sums(
                Strip.of(Block.from_arrow(vectors.take(indices))), group_starts
            )
            @ membership.T
        )
