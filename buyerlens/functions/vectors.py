"""Executor-side kernels for converting sparse vectors between Arrow and NumPy and computing distances."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby

import numpy as np
import pyarrow as pa

VECTOR_TYPE = "struct<positions: array<int>, values: array<double>>"

# Squared distances that differ by less than this fraction of the squared norm count as a tie.
_TIE_TOLERANCE = 2e-13
# Shrink norms by more than a dot product's rounding error so that identical vectors never get a positive distance.
_SHRINK_FACTOR = 1 - 1e-14
# Small enough for each batch's result to fit in the CPU cache.
_PRODUCTS_PER_BATCH = 2**18
_PATCH_ROWS, _PATCH_COLUMNS = 256, 384
# Up to this many centres, a vectorised comparison across all vectors is faster than a per-vector argmin.
_SMALL_CENTRE_COUNT = 32
_CENTRES_PER_BATCH = 64


def iter_slices(length: int, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of ``batch_size`` that cover ``length`` items."""
    return (slice(start, start + batch_size) for start in range(0, length, batch_size))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def augment_for_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Augment both matrices so that the dot product of a left and a right row is their squared Euclidean distance."""
    return (
        np.column_stack(
            [-2 * left, _SHRINK_FACTOR * squared_norms(left), np.ones(len(left))]
        ),
        np.column_stack(
            [right, np.ones(len(right)), _SHRINK_FACTOR * squared_norms(right)]
        ),
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between left and right rows with one matrix product."""
    left, right = augment_for_distances(left, right)
    distances = left @ right.T
    return np.maximum(distances, 0, out=distances)


def _argsort_by_sparsity(matrix: np.ndarray) -> np.ndarray:
    """Return row indices ordered so that rows with the same sparsity pattern are adjacent."""
    return np.lexsort(np.packbits(matrix != 0, axis=1).T[::-1])


def iter_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left row indices along with those rows' dot products with all right rows.

    Rows are batched by sparsity pattern so that most indicator columns can be skipped in each product.
    """
    order = _argsort_by_sparsity(left)
    right_t = np.ascontiguousarray(right.T)
    for batch in iter_slices(len(order), max(_PRODUCTS_PER_BATCH // len(right), 1)):
        left_batch = left[order[batch]]
        is_nonzero = left_batch.any(axis=0)
        yield order[batch], left_batch[:, is_nonzero] @ right_t[is_nonzero]


def collapse_constant_columns(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse the constant columns of ``left`` into one bias column, adjusting ``right`` to preserve the product."""
    is_varying = (left != left[0]).any(axis=0)
    is_nonzero_constant = ~is_varying & (left[0] != 0)
    bias = left[0, is_nonzero_constant] @ right[is_nonzero_constant]
    return np.column_stack([left[:, is_varying], np.ones(len(left))]), np.vstack(
        [right[is_varying], bias]
    )


def distance_sums(
    left: np.ndarray,
    right: np.ndarray,
    right_groups: np.ndarray,
    left_groups: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each left row's Euclidean distances to each group of right rows, and vice versa if given ``left_groups``.

    Groups use the ``membership_matrix`` layout and may be weighted. Each pairwise distance is computed once, in tiles
    that fit in the CPU cache. Each tile skips absent groups and collapses columns that are constant in its left rows.
    """
    left, right = augment_for_distances(left, right)
    left_groups = np.zeros((0, len(left))) if left_groups is None else left_groups
    left_order = _argsort_by_sparsity(left)
    right_order = _argsort_by_sparsity(right_groups.T)
    right_t = np.ascontiguousarray(right[right_order].T)
    tiles = []
    for batch in iter_slices(len(right), _PATCH_COLUMNS):
        groups = right_groups[:, right_order[batch]]
        right_group_ids = np.flatnonzero(groups.any(axis=1))
        tiles.append((batch, right_group_ids, groups[right_group_ids]))

    left_sums = np.empty((len(left), len(right_groups)))
    right_sums = np.zeros((len(left_groups), len(right)))
    for rows in (left_order[batch] for batch in iter_slices(len(left), _PATCH_ROWS)):
        left_group_ids = np.flatnonzero(left_groups[:, rows].any(axis=1))
        left_weights = left_groups[np.ix_(left_group_ids, rows)]
        sums = np.zeros((len(right_groups), len(rows)))
        left_batch, factors = collapse_constant_columns(left[rows], right_t)
        for batch, right_group_ids, groups in tiles:
            distances = left_batch @ factors[:, batch]
            if not distances.min() >= 0:
                np.maximum(distances, 0, out=distances)
            np.sqrt(distances, out=distances)
            sums[right_group_ids] += groups @ distances.T
            right_sums[left_group_ids, batch] += left_weights @ distances
        left_sums[rows] = sums.T
    return left_sums, right_sums.T[np.argsort(right_order)]


def membership_matrix(labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Build a 0/1 matrix with one row per label and one column per item. Multiplying by it sums by label.

    ``labels`` may have multiple rows if each item belongs to multiple groups.
    """
    membership = np.zeros((num_labels, labels.shape[-1]))
    membership[labels, np.arange(labels.shape[-1])] = 1
    return membership


def _argmin_middle_axis(values: np.ndarray) -> np.ndarray:
    """Compute ``argmin`` along the middle axis of a 3-D array. That axis must be short enough to index with uint8."""
    is_greater = values > values.min(axis=1, keepdims=True)
    return (
        is_greater.view(np.uint8) * 255
        | np.arange(values.shape[1], dtype=np.uint8)[:, None]
    ).min(axis=1)


def argsort_by_positions(vectors: pa.StructArray) -> np.ndarray:
    """Return row indices ordered so that vectors with the same positions are adjacent, which keeps blocks narrow."""
    positions = vectors.flatten()[0]
    lengths = positions.value_lengths().to_numpy()
    # The low 16 bits of each position are selective enough as a sort key, and are fastest to sort.
    sort_keys = np.zeros((len(vectors), lengths.max(initial=1)), np.uint16)
    sort_keys[np.arange(sort_keys.shape[1]) < lengths[:, None]] = (
        positions.flatten().to_numpy()
    )
    return np.lexsort(sort_keys.T[::-1])


def iter_vector_blocks(
    vectors: pa.StructArray, block_rows: int
) -> Iterator[tuple[np.ndarray, "Block"]]:
    """Yield batches of row indices along with their vectors, grouping vectors that have the same positions."""
    order = argsort_by_positions(vectors)
    for batch in iter_slices(len(order), block_rows):
        yield order[batch], Block.from_arrow(vectors.take(order[batch]))


@dataclass(frozen=True)
class Block:
    """A batch of sparse vectors stored as a dense matrix over only the positions they use."""

    matrix: np.ndarray
    positions: np.ndarray

    def __len__(self) -> int:
        return len(self.matrix)

    @classmethod
    def of(cls, dense: np.ndarray) -> "Block":
        positions = np.flatnonzero(dense.any(axis=0))
        return cls(dense[:, positions], positions)

    @classmethod
    def from_arrow(cls, vectors: pa.Array | pa.ChunkedArray) -> "Block":
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        positions, values = vectors.flatten()
        rows = np.repeat(np.arange(len(vectors)), positions.value_lengths().to_numpy())
        positions = positions.flatten().to_numpy()
        is_used = np.bincount(positions) > 0
        matrix = np.zeros((len(vectors), is_used.sum()))
        matrix[rows, (np.cumsum(is_used) - 1)[positions]] = values.flatten().to_numpy()
        return cls(matrix, np.flatnonzero(is_used))

    @classmethod
    def unpack(cls, packed: bytes | pa.Buffer) -> "Block":
        strip = Strip.unpack(packed)
        shared_values = np.broadcast_to(
            strip.shared[:, None], (len(strip.shared), len(strip))
        )
        order = np.argsort(strip.positions)
        return cls(
            np.vstack([shared_values, strip.factors[:-2]])[order].T,
            strip.positions[order],
        )

    def take(self, rows: np.ndarray) -> "Block":
        return Block(self.matrix[rows], self.positions)

    def to_arrow(self) -> pa.StructArray:
        rows, columns = np.nonzero(self.matrix)
        offsets = np.searchsorted(rows, np.arange(len(self.matrix) + 1)).astype(
            np.int32
        )
        positions = pa.ListArray.from_arrays(
            offsets, self.positions[columns].astype(np.int32)
        )
        values = pa.ListArray.from_arrays(offsets, self.matrix[rows, columns])
        return pa.StructArray.from_arrays([positions, values], ["positions", "values"])

    def widened(self, width: int) -> np.ndarray:
        """Return the vectors as a dense matrix with ``width`` columns."""
        dense = np.zeros((len(self.matrix), width))
        dense[:, self.positions] = self.matrix
        return dense

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the vectors' values at ``positions``, which must be sorted in ascending order."""
        is_selected = np.isin(self.positions, positions)
        values = np.zeros((len(self.matrix), len(positions)))
        values[:, np.searchsorted(positions, self.positions[is_selected])] = (
            self.matrix[:, is_selected]
        )
        return values

    def aligned_with(self, centres: "Block") -> tuple[np.ndarray, np.ndarray]:
        """Return the centres and these vectors as narrow, aligned matrices that preserve centre-to-vector distances.

        One extra column holds each centre's norm over the positions that these vectors don't use.
        """
        is_shared = np.isin(centres.positions, self.positions)
        aligned = np.zeros((len(centres), len(self.positions) + 1))
        aligned[:, np.searchsorted(self.positions, centres.positions[is_shared])] = (
            centres.matrix[:, is_shared]
        )
        aligned[:, -1] = np.sqrt(squared_norms(centres.matrix[:, ~is_shared]))
        return aligned, np.pad(self.matrix, ((0, 0), (0, 1)))


@dataclass(frozen=True)
class Strip:
    """A batch of vectors laid out so that distances or sums take a single narrow matrix product.

    ``shared`` holds the values at the leading ``positions``, which are constant across the batch. ``factors`` has one
    column per vector: its values at the remaining positions, then its squared norm, then 1. The first ``indicators``
    rows of ``factors`` are binary.
    """

    positions: np.ndarray
    shared: np.ndarray
    factors: np.ndarray
    indicators: int

    def __len__(self) -> int:
        return self.factors.shape[1]

    @classmethod
    def of(cls, block: Block) -> "Strip":
        values = np.ascontiguousarray(block.matrix.T)
        is_varying = (values != values[:, :1]).any(axis=1)
        is_indicator = is_varying & ((values == 0) | (values == 1)).all(axis=1)
        varying_rows = np.concatenate(
            [np.flatnonzero(is_indicator), np.flatnonzero(is_varying & ~is_indicator)]
        )
        factors = np.vstack(
            [values[varying_rows], squared_norms(block.matrix), np.ones(len(block))]
        )
        positions = np.concatenate(
            [block.positions[~is_varying], block.positions[varying_rows]]
        )
        return cls(
            positions, values[~is_varying, 0], factors, np.count_nonzero(is_indicator)
        )

    def pack(self) -> bytes:
        """Serialise the strip losslessly, using one bit per indicator value."""
        counts = (len(self), len(self.positions), len(self.shared), self.indicators)
        header = np.array([*counts, *self.positions], np.int64)
        bits = np.packbits(self.factors[: self.indicators] != 0)
        return b"".join(
            part.tobytes()
            for part in (header, self.shared, self.factors[self.indicators : -1], bits)
        )

    @classmethod
    def unpack(cls, packed: bytes | pa.Buffer) -> "Strip":
        num_vectors, width, num_shared, num_indicators = np.frombuffer(
            packed, np.int64, 4
        ).tolist()
        header = np.frombuffer(packed, np.int64, 4 + width)
        factors = np.empty((width - num_shared + 2, num_vectors))
        values = np.frombuffer(
            packed, float, num_shared + factors[num_indicators:-1].size, header.nbytes
        )
        bits = np.frombuffer(packed, np.uint8)[header.nbytes + values.nbytes :]
        factors[:num_indicators] = np.unpackbits(
            bits, count=num_indicators * num_vectors
        ).reshape(num_indicators, num_vectors)
        factors[num_indicators:-1] = values[num_shared:].reshape(-1, num_vectors)
        factors[-1] = 1
        return cls(header[4:], values[:num_shared], factors, num_indicators)

    def sums(self, membership: np.ndarray) -> np.ndarray:
        """Return the vector sum at ``positions``, sum of squared norms and count for each ``membership_matrix`` row."""
        sums = membership @ self.factors.T
        return np.hstack([sums[:, -1:] * self.shared, sums])


@dataclass(frozen=True)
class Targets:
    """Target vectors, precomputed once for distance calculations against many strips.

    ``weights`` has one column per vector and one row per position, plus three extra rows: a zero row for any other
    position, the coefficient of the query vector's squared norm, and the constant term.
    """

    positions: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: Block, penalties: np.ndarray | float = 0.0) -> "Targets":
        """Build the targets. A penalty adds ``penalty * (squared distance + query's squared norm)`` to the result."""
        ones = np.ones(len(vectors))
        weights = np.vstack(
            [
                -2 * vectors.matrix.T,
                0 * ones,
                _SHRINK_FACTOR * ones,
                _SHRINK_FACTOR * squared_norms(vectors.matrix),
            ]
        )
        weights *= 1 + penalties
        weights[-2] += penalties
        return cls(vectors.positions, np.ascontiguousarray(weights))

    def factors_for(self, strip: Strip) -> np.ndarray:
        """Return one column per target, whose dot product with a ``strip.factors`` column is their squared distance."""
        rows = np.searchsorted(self.positions, strip.positions)
        rows[rows == np.searchsorted(self.positions, strip.positions, "right")] = len(
            self.positions
        )
        factors = self.weights[np.append(rows[len(strip.shared) :], [-2, -1])]
        factors[-1] += strip.shared @ self.weights[rows[: len(strip.shared)]]
        return factors

    def distance_sums(self, strip: Strip, offsets: np.ndarray) -> np.ndarray:
        """Sum each target's Euclidean distances to each contiguous group of vectors. Groups start at ``offsets``."""
        factors = self.factors_for(strip).T
        sums = np.empty((len(factors), len(offsets)))
        buffer = np.empty(
            (max(_PATCH_ROWS * _PATCH_COLUMNS // len(strip), 1), len(strip))
        )
        for batch in iter_slices(len(factors), len(buffer)):
            distances = np.matmul(
                factors[batch], strip.factors, out=buffer[: len(sums[batch])]
            )
            if not distances.min() >= 0:
                np.maximum(distances, 0, out=distances)
            np.add.reduceat(
                np.sqrt(distances, out=distances), offsets, axis=1, out=sums[batch]
            )
        return sums


@dataclass(frozen=True)
class Search:
    """Nearest-centre search over one or more sets of ``centres``, delimited by the offsets in ``bounds``."""

    centres: Block
    bounds: np.ndarray

    @classmethod
    def among(cls, centres: Block) -> "Search":
        return cls(centres, np.array([0, len(centres)]))

    @classmethod
    def in_each(cls, centre_sets: Sequence[np.ndarray]) -> "Search":
        return cls(
            Block.of(np.vstack(centre_sets)), np.cumsum([0, *map(len, centre_sets)])
        )

    @cached_property
    def _targets(self) -> Targets:
        """The centres as targets, with a small penalty that grows with the index so that ties go to the first."""
        indices_in_set = np.arange(len(self.centres)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )
        return Targets.of(self.centres, _TIE_TOLERANCE * indices_in_set)

    @cached_property
    def steps(self) -> list[tuple[slice, slice, int]]:
        """Batches of equal-sized sets that fit in the CPU cache, as (set slice, centre slice, set size) tuples."""
        batches, start = [], 0
        for size, group in groupby(np.diff(self.bounds).tolist()):
            for batch in batched(group, max(_CENTRES_PER_BATCH // size, 1)):
                end = start + len(batch)
                batches.append(
                    (
                        slice(start, end),
                        slice(self.bounds[start], self.bounds[end]),
                        size,
                    )
                )
                start = end
        return batches

    def places(self, strip: Strip) -> np.ndarray:
        """Return the index of each vector's nearest centre within each set. Ties go to the lowest index."""
        factors = self._targets.factors_for(strip)
        assignments = np.empty((len(self.bounds) - 1, len(strip)), np.int32)
        for set_slice, centre_slice, size in self.steps:
            if size <= _SMALL_CENTRE_COUNT:
                assignments[set_slice] = _argmin_middle_axis(
                    (factors[:, centre_slice].T @ strip.factors).reshape(
                        -1, size, len(strip)
                    )
                )
            else:
                for batch in iter_slices(
                    len(strip), max(_PATCH_ROWS * _PATCH_COLUMNS // size, 1)
                ):
                    assignments[set_slice, batch] = (
                        strip.factors[:, batch].T @ factors[:, centre_slice]
                    ).argmin(axis=1)
        return assignments

    def nearest(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centre and the squared distance to it.

        Requires a single set of centres. The distance is exactly 0 for a vector that equals its centre.
        """
        (assignments,) = self.places(Strip.of(block))
        unique_indices, inverse = np.unique(assignments, return_inverse=True)
        centres, vectors = block.aligned_with(self.centres.take(unique_indices))
        return assignments, squared_norms(vectors - centres[inverse])
