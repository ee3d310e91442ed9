"""Compute cluster centroids for a given grouping and assign clients to the nearest centroid."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    inline,
    lit,
    var_pop,
)

from buyerlens.functions.vectors import (
    Block,
    Search,
    Strip,
    iter_vector_blocks,
    iter_slices,
    squared_distances,
    squared_norms,
)
from buyerlens.operators.points import MAX_SHARED_VALUES, check_model_size
from buyerlens.support.scratch import materialize

CENTROIDS_SCHEMA = "cluster int, position int, value double"
_NEAREST_CENTRE_TYPE = "struct<cluster: int, distance: double>"
_ROWS_PER_BATCH = 2048
_ROWS_PER_SEARCH_BATCH = 1024


def compute_position_moments(
    labelled: DataFrame, keys: Sequence[str] = ("cluster",)
) -> DataFrame:
    """Compute the group size (``clients``), mean ``value`` and ``squared_error`` per group and stored vector position.

    Every vector must store position 0. The implicit zeros of sparse vectors are added as one pooled term, which avoids
    the catastrophic cancellation caused by subtracting large sums of squares.
    """
    entries = labelled.select(
        *keys, inline(arrays_zip("features.positions", "features.values"))
    )
    stats = entries.groupBy(*keys, col("positions").alias("position")).agg(
        count("*").alias("stored"),
        avg("values").alias("mean"),
        var_pop("values").alias("variance"),
    )
    return stats.withColumn(
        "clients", F.max("stored").over(Window.partitionBy(*keys))
    ).selectExpr(
        *keys,
        "position",
        "clients",
        "mean * (stored / clients) AS value",
        "stored * (variance + mean * mean * (clients - stored) / clients) AS squared_error",
    )


def compute_inertia(
    labelled: DataFrame, keys: Sequence[str] = ("cluster",)
) -> DataFrame:
    """Compute each group's size (``clients``) and ``inertia``, the sum of squared distances to its centroid."""
    return (
        compute_position_moments(labelled, keys)
        .groupBy(*keys)
        .agg(F.max("clients").alias("clients"), F.sum("squared_error").alias("inertia"))
    )


def nearest_centre(centres: Block, cluster_ids: np.ndarray) -> Column:
    """Return the ``cluster`` ID of the centroid nearest to each row's ``features``, and the ``distance`` to it."""
    if not len(centres):
        return lit(None).cast(_NEAREST_CENTRE_TYPE)
    search = Search.among(centres)

    @arrow_udf(_NEAREST_CENTRE_TYPE)
    def nearest_centroid(vectors: pa.Array) -> pa.Array:
        indices = np.empty(len(vectors), np.int64)
        sq_distances = np.empty(len(vectors))
        for batch, block in iter_vector_blocks(vectors, _ROWS_PER_SEARCH_BATCH):
            indices[batch], sq_distances[batch] = search.nearest(block)
        return pa.StructArray.from_arrays(
            [cluster_ids[indices], np.sqrt(sq_distances)], ["cluster", "distance"]
        )

    return nearest_centroid("features")


@dataclass(frozen=True)
class Centroids:
    """Cluster IDs in ascending order and the matching centroid matrix, with one row per cluster."""

    clusters: np.ndarray
    centres: np.ndarray

    @classmethod
    def numbered(cls, centres: np.ndarray) -> "Centroids":
        return cls(np.arange(len(centres), dtype=np.int32), centres)

    @classmethod
    def from_table(cls, table: DataFrame, width: int) -> "Centroids":
        """Collect ``(cluster, position, value)`` rows to the driver, enforcing the model size limit."""
        rows = (
            table.select("cluster", "position", "value")
            .limit(MAX_SHARED_VALUES + 1)
            .toArrow()
        )
        clusters, row_indices = np.unique(
            rows["cluster"].to_numpy(), return_inverse=True
        )
        check_model_size(len(clusters), width)
        centres = np.zeros((len(clusters), width))
        centres[row_indices, rows["position"].to_numpy()] = rows["value"].to_numpy()
        return cls(clusters, centres)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows, positions = np.indices(self.centres.shape, np.int32).reshape(2, -1)
        columns = {
            "cluster": self.clusters[rows],
            "position": positions,
            "value": self.centres.ravel(),
        }
        return spark.createDataFrame(pa.table(columns), CENTROIDS_SCHEMA)

    def nearest(self) -> Column:
        """Return the ``cluster`` nearest to each row's ``features`` and its ``distance``. Ties go to the lowest ID."""
        return nearest_centre(Block.of(self.centres), self.clusters)

    def own_and_nearest_other(self) -> Column:
        """Return each row's ``own_distance`` to the centroid of its ``cluster``, the nearest ``other_cluster``, and the
        ``other_distance`` to that cluster. The last two are null if there is only one cluster.
        """
        clusters = self.clusters
        centres = Block.of(self.centres)

        @arrow_udf("own_distance double, other_cluster int, other_distance double")
        def centroid_distances(vectors: pa.Array, labels: pa.Array) -> pa.Array:
            own_idx = np.searchsorted(clusters, labels.to_numpy())
            other_idx = np.empty_like(own_idx)
            distances = np.empty((2, len(own_idx)))
            for batch in iter_slices(len(vectors), _ROWS_PER_BATCH):
                aligned, matrix = Block.from_arrow(vectors[batch]).aligned_with(centres)
                sq_distances = squared_distances(matrix, aligned)
                sq_distances[np.arange(len(matrix)), own_idx[batch]] = np.inf
                other_idx[batch] = sq_distances.argmin(axis=1)
                distances[:, batch] = [
                    np.sqrt(squared_norms(matrix - aligned[idx[batch]]))
                    for idx in (own_idx, other_idx)
                ]
            other_arrays = (
                pa.array(values, mask=other_idx == own_idx)
                for values in (clusters[other_idx], distances[1])
            )
            names = ["own_distance", "other_cluster", "other_distance"]
            return pa.StructArray.from_arrays([distances[0], *other_arrays], names)

        return centroid_distances("features", "cluster")

    def label(self) -> Column:
        """Return the ID of the nearest cluster."""
        return self.nearest()["cluster"]


def with_cluster_labels(
    encoded: DataFrame,
    models: dict[str, Centroids],
    seeds: dict[str, Block] | None = None,
) -> DataFrame:
    """Add a column per key: the nearest cluster ID for ``models``, and the nearest seed's row index for ``seeds``.

    All labels are computed in a single pass over the vectors, unless the models are too large to send to the executors
    at once, in which case they are split across several passes.
    """
    max_model_size = max(model.centres.size for model in models.values())
    first_batch, *other_batches = map(
        dict,
        batched(models.items(), max(MAX_SHARED_VALUES // max(max_model_size, 1), 1)),
    )
    encoded = _with_labels_single_pass(encoded, first_batch, seeds or {})
    for batch in other_batches:
        encoded = _with_labels_single_pass(materialize(encoded, "labels"), batch, {})
    return encoded


def _with_labels_single_pass(
    encoded: DataFrame, models: dict[str, Centroids], seeds: dict[str, Block]
) -> DataFrame:
    searches = [
        *map(Search.among, seeds.values()),
        Search.in_each([model.centres for model in models.values()]),
    ]
    label_ids = {
        name: np.arange(len(block), dtype=np.int32) for name, block in seeds.items()
    }
    label_ids |= {
        name: model.clusters.astype(np.int32) for name, model in models.items()
    }

    @arrow_udf(", ".join(f"{name} int" for name in label_ids))
    def nearest_clusters(vectors: pa.Array) -> pa.Array:
        indices = np.empty((len(label_ids), len(vectors)), np.int32)
        for batch, block in iter_vector_blocks(vectors, _ROWS_PER_SEARCH_BATCH):
            strip = Strip.of(block)
            indices[:, batch] = np.vstack([search.places(strip) for search in searches])
        return pa.StructArray.from_arrays(
            list(map(np.take, label_ids.values(), indices)), list(label_ids)
        )

    return encoded.withColumn("labels", nearest_clusters("features")).select(
        *encoded.columns, "labels.*"
    )
