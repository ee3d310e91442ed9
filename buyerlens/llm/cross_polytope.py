"""Cross-polytope locality-sensitive hashing (LSH) for inner product search (Andoni et al., 2015).

A unit vector is rotated by three rounds of random sign flips and Hadamard transforms, then hashed to the nearest signed
axis. Indexed vectors are first divided by the maximum norm and padded to unit length with an extra coordinate, which is
0 for queries. This reduces maximum inner product search to angular search (Neyshabur and Srebro, 2015).
"""

import numpy as np


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    vectors = np.array(vectors, np.float64, order="C") / np.sqrt(len(vectors))
    for level in range(len(vectors).bit_length() - 1):
        halves = vectors.reshape(2**level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return vectors


def _smallest_k(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(costs, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(costs, indices, axis=1)


class CrossPolytopeLSH:
    """Hash functions for multiple LSH tables, with bucket IDs that are unique across tables.

    Each table starts with one full cross-polytope and adds more until it has at least ``min_buckets`` buckets. The last
    added polytope may use fewer axes.
    """

    def __init__(
        self,
        dimensions: int,
        largest_norm: float,
        tables: int,
        min_buckets: int,
        seed: int,
    ):
        self.largest_norm = largest_norm
        self.width = 2 ** dimensions.bit_length()
        self.axes, self.buckets = [self.width], 2 * self.width
        while self.buckets < min_buckets:
            self.axes.append(min(self.width, -(-min_buckets // (2 * self.buckets))))
            self.buckets *= 2 * self.axes[-1]
        self.signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (tables, len(self.axes), 3, self.width, 1)
        )

    def _padded_columns(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(vectors.T, ((0, self.width - vectors.shape[1]), (0, 0)))

    def _nearness(self, columns: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the projection of each rotated vector onto each signed axis, for every polytope in a table."""
        projections = []
        for sign_flips, num_axes in zip(self.signs[table], self.axes):
            rotated = columns
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            projections.append(np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T)
        return projections

    def buckets_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each indexed vector in each table."""
        columns = self._padded_columns(vectors / self.largest_norm)
        columns[-1] = np.sqrt(np.maximum(1 - (columns**2).sum(axis=0), 0))
        buckets = np.tile(np.arange(len(self.signs)), (len(vectors), 1))
        for table in range(len(self.signs)):
            for projection in self._nearness(columns, table):
                buckets[:, table] = buckets[:, table] * projection.shape[
                    1
                ] + projection.argmax(axis=1)
        return buckets

    def probes_of(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` most likely buckets for each query and table, best first (multi-probe LSH).

        The cost of an axis is the squared difference between its projection and the largest projection. The cost of a
        bucket is the sum of the axis costs over its polytopes.
        """
        columns = self._padded_columns(
            queries / np.abs(queries).max(axis=1, keepdims=True)
        )
        probes = []
        for table in range(len(self.signs)):
            buckets = np.full((len(queries), 1), table)
            costs = np.zeros((len(queries), 1))
            for projection in self._nearness(columns, table):
                axes, axis_costs = _smallest_k(
                    (projection.max(axis=1, keepdims=True) - projection) ** 2,
                    num_probes,
                )
                # Prune pairs: the i-th cheapest prefix with the j-th cheapest axis ranks no better than i * j.
                min_ranks = np.outer(
                    np.arange(costs.shape[1]) + 1, np.arange(axes.shape[1]) + 1
                )
                prefix, axis = np.nonzero(min_ranks <= num_probes)
                best, costs = _smallest_k(
                    costs[:, prefix] + axis_costs[:, axis], num_probes
                )
                buckets = np.take_along_axis(
                    buckets[:, prefix] * projection.shape[1] + axes[:, axis],
                    best,
                    axis=1,
                )
            probes.append(buckets)
        return np.stack(probes, axis=1)
