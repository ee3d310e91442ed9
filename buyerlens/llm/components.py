"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from buyerlens.llm.arrays import splitmix64
from buyerlens.support.scratch import Materializer

# Approximate number of edges that a task contracts per chunk.
EDGES_AT_ONCE = 250_000


def apply_component_labels(
    table: DataFrame, labels: DataFrame, node: str, name: str
) -> DataFrame:
    """Set the column ``name`` to the component label of ``node``, falling back to the node ID if it has none."""
    lookup = labels.select(col("node").alias(node), col("label").alias("new_label"))
    return (
        table.join(lookup, node, "left")
        .withColumn(name, coalesce("new_label", node))
        .drop("new_label")
    )


def _find_local_roots(edges: pa.Table, salt: int) -> pa.RecordBatch:
    """Run union-find on a chunk of edges and return each node's root (``label``) and the root's hash (``place``).

    The root of a local component is the node with the smallest salted hash.
    """
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(salt)).view(
        np.int64
    )
    unique_hashes, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots, (left, right) = np.arange(len(unique_hashes)), inverse.reshape(2, -1)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch(
        {
            "node": endpoints[first_indices],
            "label": endpoints[first_indices][roots],
            "place": unique_hashes[roots],
        }
    )


def _contract_partition(
    salt: int, chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= chunk_size:
            yield _find_local_roots(pa.Table.from_batches(pending), salt)
            pending = []
    if pending:
        yield _find_local_roots(pa.Table.from_batches(pending), salt)


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``node`` of the materialized integer edges ``(a, b)`` with a ``label``: its component's representative.

    Each iteration draws a new random node order and maps every node to the earliest node it is connected to within any
    one bounded chunk of edges. On average this removes a constant fraction of the nodes, regardless of graph topology,
    and it never adds edges. To limit skew, high-degree nodes are combined with their neighbours only in a partial
    aggregation and in joins that Spark can split.
    """
    label_history = []
    while num_edges := edges.count():
        contract = partial(_contract_partition, len(label_history), EDGES_AT_ONCE)
        roots = edges.coalesce(ceil(num_edges / EDGES_AT_ONCE)).mapInArrow(
            contract, "node long, label long, place long"
        )
        labels = store(
            roots.groupBy("node").agg(min_by("label", "place").alias("label"))
        )
        label_history.append(labels)
        edges = apply_component_labels(
            apply_component_labels(edges, labels, "a", "a"), labels, "b", "b"
        ).filter("a != b")
        edges = store(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    if not label_history:
        return edges.toDF("node", "label")
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = apply_component_labels(previous_labels, labels, "label", "label")
    return store(labels) if label_history else labels
