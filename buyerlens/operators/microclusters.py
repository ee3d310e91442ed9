"""Summarise any number of clients as roughly a thousand micro-clusters in a few passes.

Seeds are sampled as in k-means|| (Bahmani et al., 2012): first uniformly, then with probability proportional to the
squared distance from the existing seeds, so that outliers and small, distant groups get their own seeds. Each client is
then assigned to its nearest seed and contributes to that micro-cluster's size and mean.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from buyerlens.functions.vectors import (
    VECTOR_TYPE,
    Block,
    Search,
    Strip,
    membership_matrix,
    iter_slices,
)
from buyerlens.operators.centroids import nearest_centre
from buyerlens.operators.points import (
    MAX_SHARED_VALUES,
    Points,
    check_model_size,
    sum_over_partitions,
    block_uniform_hashes,
)

DEFAULT_MICRO_CLUSTER_COUNT = 1024

_EXTRA_SAMPLING_ROUNDS = 4
_SAMPLE_SCHEMA = f"features {VECTOR_TYPE}"


@dataclass(frozen=True)
class MicroClusters:
    """The ``seeds`` that determine cluster membership, with each micro-cluster's size and mean vector.

    The means are stored in two forms that stay compact for high-dimensional vectors: ``entries`` holds the non-zero
    values in sparse COO format (row, position, value), and ``coordinates`` is a low-dimensional projection that
    preserves pairwise distances.
    """

    seeds: Block
    sizes: np.ndarray
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    coordinates: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def nearest(self) -> Column:
        """Return a struct of each row's nearest micro-cluster (``cluster``) and the ``distance`` to its seed."""
        return nearest_centre(self.seeds, np.arange(len(self.seeds), dtype=np.int32))

    def blended(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted average of the means for each row of ``weights``, as dense vectors of length ``width``."""
        rows, positions, values = self.entries
        averages = [
            np.bincount(positions, values * weight_row[rows], width) / weight_row.sum()
            for weight_row in weights
        ]
        return np.reshape(averages, (len(weights), width))


def find_micro_clusters(
    points: Points,
    seed: int,
    at_least: int = 2,
    count: int = DEFAULT_MICRO_CLUSTER_COUNT,
) -> MicroClusters:
    """Group clients into about ``count`` micro-clusters. High-dimensional vectors are summed in multiple passes.

    Returns fewer than ``at_least`` micro-clusters only if there are too few distinct vectors.
    """
    check_model_size(1, points.width)
    with points.packed() as blocks:
        seeds = _sample_seeds(
            blocks, points.count, seed, at_least, max(count // 2, at_least)
        )
        return _aggregate_micro_clusters(blocks.select("block"), seeds, points.width)


def _aggregate_micro_clusters(
    blocks: DataFrame, seeds: Block, width: int
) -> MicroClusters:
    entries, coordinates = [], None
    for feature_slice in iter_slices(width, MAX_SHARED_VALUES // max(len(seeds), 1)):
        positions = range(width)[feature_slice]
        accumulate = partial(_accumulate_member_sums, Search.among(seeds), positions)
        totals = sum_over_partitions(
            blocks, accumulate, (len(seeds), len(positions) + 1)
        )
        has_members = totals[:, -1] > 0
        means = totals[has_members, :-1] / totals[has_members, -1:]
        sizes = totals[has_members, -1].astype(np.int64)
        rows, columns = np.nonzero(means)
        entries.append((rows, columns + positions.start, means[rows, columns]))
        coordinates = (
            means
            if coordinates is None
            else np.linalg.qr(np.hstack([coordinates, means]).T, mode="r").T
        )
    used_seeds = Block(seeds.matrix[has_members], seeds.positions)
    return MicroClusters(
        used_seeds, sizes, tuple(map(np.concatenate, zip(*entries))), coordinates
    )


def _sample_seeds(
    blocks: DataFrame, count: int, seed: int, at_least: int, samples_per_round: int
) -> Block:
    """Sample seeds in rounds, selecting rows independently with probabilities summing to at most ``samples_per_round``."""
    samples = []
    seed_search, total_weight = None, float(count)
    # Two rounds are enough unless one mostly samples duplicates of a few vectors or a few outliers dominate the weights.
    for round_idx in range(at_least + _EXTRA_SAMPLING_ROUNDS):
        candidates = blocks.select(
            "block", block_uniform_hashes(seed, round_idx).alias("draws")
        )
        samples.append(
            candidates.mapInArrow(
                partial(_sample_batches, seed_search, total_weight, samples_per_round),
                _SAMPLE_SCHEMA,
            ).toArrow()
        )
        block = Block.from_arrow(pa.concat_tables(samples)["features"])
        seeds = Block(np.unique(block.matrix, axis=0), block.positions)
        if len(seeds) == count or (
            round_idx > 0 and len(seeds) >= 1.5 * samples_per_round
        ):
            break
        if len(seeds):
            seed_search = Search.among(seeds)
            (total_weight,) = sum_over_partitions(
                blocks.select("block"), partial(_accumulate_weights, seed_search), (1,)
            )
        if total_weight == 0:
            break
    return seeds


def _sample_batches(
    seed_search: Search | None,
    total_weight: float,
    samples_per_round: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one round's sample, weighted by squared distance to the nearest seed (uniform if there are no seeds yet)."""
    for batch in batches:
        for packed_block, random_values in zip(batch["block"], batch["draws"]):
            block = Block.unpack(packed_block.as_buffer())
            weights = seed_search.nearest(block)[1] if seed_search else 1.0
            is_sampled = (
                random_values.values.to_numpy() * total_weight
                < weights * samples_per_round
            )
            if is_sampled.any():
                yield pa.record_batch({"features": block.take(is_sampled).to_arrow()})


def _accumulate_weights(seed_search: Search, total: np.ndarray, rows: pa.Table) -> None:
    total += sum(
        seed_search.nearest(Block.unpack(packed_block.as_buffer()))[1].sum()
        for packed_block in rows["block"]
    )


def _accumulate_member_sums(
    seed_search: Search, positions: range, totals: np.ndarray, rows: pa.Table
) -> None:
    for strip in (
        Strip.unpack(packed_block.as_buffer()) for packed_block in rows["block"]
    ):
        seed_indices, labels = np.unique(
            seed_search.places(strip)[0], return_inverse=True
        )
        sums = strip.sums(membership_matrix(labels, len(seed_indices)))
        column_indices = np.flatnonzero(
            (strip.positions >= positions.start) & (strip.positions < positions.stop)
        )
        totals[
            np.ix_(seed_indices, strip.positions[column_indices] - positions.start)
        ] += sums[:, column_indices]
        totals[seed_indices, -1] += sums[:, -1]
