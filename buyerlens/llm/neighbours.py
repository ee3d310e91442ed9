"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH and exact reranking."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from buyerlens.llm.arrays import list_array
from buyerlens.llm.cross_polytope import CrossPolytopeLSH
from buyerlens.llm.tables import null_safe_join
from buyerlens.support.bounded import prepare_lookup_table
from buyerlens.support.scratch import Materializer, materialize, scratch_workspace

# Target number of rows per bucket, used to size the hash tables.
BUCKET_ROWS = 1024
# Skewed buckets are split into cells of about this many rows and probes. Every probe is still compared with every row
# in its bucket.
CELL_ROWS = 4096
CELL_PROBES = 8192
# Maximum number of elements in an intermediate matrix.
_MAX_VALUES_PER_BATCH = 2**20
_MATCH_SCHEMA = "probe long, id long, score double"


class Search(NamedTuple):
    """Search result: the neighbours, the number of probes per query and table, and the recall on the tuning sample."""

    neighbours: DataFrame
    probes: int
    sample_recall: float


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _batch_slices(count: int, values_per_row: int) -> list[slice]:
    batch_size = max(_MAX_VALUES_PER_BATCH // values_per_row, 1)
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


def _top_k_pairs(
    queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, row indices and scores for each query's top ``count`` rows, breaking ties by smallest id.

    Rounding error in a matrix product depends on the matrix shapes, so the product is only used to select candidates.
    These are then rescored pairwise so that a pair gets the same score in every cell.
    """
    tolerance = 1e-12 * rows.shape[1] * np.abs(rows).max() * np.abs(queries).max(axis=1)
    kth = max(len(rows) - count, 0)
    for chunk in _batch_slices(len(queries), len(rows)):
        approx = queries[chunk] @ rows.T
        query_idx, row_idx = np.nonzero(
            ~(
                approx
                < (np.partition(approx, kth, axis=1)[:, kth] - tolerance[chunk])[
                    :, None
                ]
            )
        )
        query_idx += chunk.start
        pair_slices = _batch_slices(len(query_idx), rows.shape[1])
        scores = np.concatenate(
            [
                (queries[query_idx[part]] * rows[row_idx[part]]).sum(axis=1)
                for part in pair_slices
            ]
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
        ]
        yield query_idx[top_idx], row_idx[top_idx], scores[top_idx]


def _prepare_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    df = table.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _top_k_per_group(matches_df: DataFrame, group_col: str, count: int) -> DataFrame:
    """Return the top ``count`` ids per group with their rank. Spark applies the limit per task before the shuffle."""
    rank = dense_rank().over(Window.partitionBy(group_col).orderBy(desc("score"), "id"))
    return matches_df.withColumn("rank", rank).filter(col("rank") <= count).distinct()


def _hash_to_buckets(
    hash_fn: Callable[[np.ndarray], np.ndarray], dimensions: int, values_per_row: int
) -> Column:
    """Return an array column of the bucket ids computed by applying ``hash_fn`` to the ``vector`` column."""

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for chunk in _batch_slices(len(vectors), values_per_row):
                buckets = hash_fn(_to_matrix(vectors[chunk], dimensions))
                yield list_array(
                    buckets.ravel(), np.arange(len(buckets) + 1) * buckets[0].size
                )

    return arrow_udf(hash_batches, "array<long>")("vector")


def _tune_probe_count(
    index_df: DataFrame,
    sample: pa.Table,
    lsh: CrossPolytopeLSH,
    dimensions: int,
    k: int,
    recall: float,
) -> tuple[int, float]:
    """Return the minimum number of probes per table that reaches ``recall`` on the sample, and the recall achieved."""
    queries = _to_matrix(sample["vector"], dimensions)
    query_ids = sample["probe"].to_numpy()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            for query_idx, row_idx, scores in _top_k_pairs(
                queries, _to_matrix(batch["vector"], dimensions), ids, k + 1
            ):
                matches = {
                    "probe": query_idx,
                    "id": ids[row_idx],
                    "score": scores,
                    "buckets": batch["buckets"].take(row_idx),
                }
                yield pa.record_batch(matches).filter(
                    ids[row_idx] != query_ids[query_idx]
                )

    ground_truth = _top_k_per_group(
        index_df.mapInArrow(scan_partition, f"{_MATCH_SCHEMA}, buckets array<long>"),
        "probe",
        k,
    ).toArrow()
    if not ground_truth.num_rows:
        return 1, 1.0
    max_probes = 32
    while True:
        probes = lsh.probes_of(queries, max_probes)
        hits = np.zeros(probes.shape[2])
        for query_idx, buckets in zip(
            ground_truth["probe"].to_numpy(), ground_truth["buckets"].to_numpy()
        ):
            hits += np.logical_or.accumulate(
                (probes[query_idx] == buckets[:, None]).any(axis=0)
            )
        if len(passing_idx := np.flatnonzero(hits >= recall * ground_truth.num_rows)):
            return int(passing_idx[0]) + 1, hits[passing_idx[0]] / ground_truth.num_rows
        max_probes *= 2


def _probe_buckets(
    index_df: DataFrame, probes_df: DataFrame, dimensions: int, count: int
) -> DataFrame:
    """Return the top ``count`` rows across each probe's ``buckets``."""

    def rerank(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        query_ids = queries["probe"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table(
                {"probe": query_ids[:0], "id": ids[:0], "score": np.zeros(0)}
            )
        pairs = _top_k_pairs(
            _to_matrix(queries["vector"], dimensions),
            _to_matrix(rows["vector"], dimensions),
            ids,
            count,
        )
        query_idx, row_idx, scores = map(np.concatenate, zip(*pairs))
        return pa.table(
            {"probe": query_ids[query_idx], "id": ids[row_idx], "score": scores}
        )

    rows_df, queries_df = (
        df.withColumn("bucket", explode("buckets")).drop("buckets")
        for df in (index_df, probes_df)
    )
    row_parts_df = rows_df.groupBy("bucket").agg(
        ceil(F.count("*") / CELL_ROWS).alias("row_parts")
    )
    probe_parts_df = queries_df.groupBy("bucket").agg(
        ceil(F.count("*") / CELL_PROBES).alias("probe_parts")
    )
    grid_df = prepare_lookup_table(row_parts_df.join(probe_parts_df, "bucket"))

    def group_by_cell(df: DataFrame, key: str, salt_col: str, replica_col: str):
        salted_df = df.join(grid_df, "bucket").select(
            col("bucket").alias("bucket"),
            pmod(xxhash64(key), col(f"{salt_col}s")).alias(salt_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
            key,
            "vector",
        )
        return salted_df.groupBy("bucket", "row_part", "probe_part")

    cells = group_by_cell(rows_df, "id", "row_part", "probe_part").cogroup(
        group_by_cell(queries_df, "probe", "probe_part", "row_part")
    )
    return _top_k_per_group(
        cells.applyInArrow(rerank, _MATCH_SCHEMA), "probe", count
    ).drop("rank")


def _find_nearest_rows(
    index_df: DataFrame,
    queries_df: DataFrame,
    lsh: CrossPolytopeLSH,
    dimensions: int,
    num_probes: int,
    count: int,
    store: Materializer,
) -> DataFrame:
    """Return ``count`` rows per query, retrying with more probes for queries that have too few matches."""
    buckets = _hash_to_buckets(
        lambda vectors: lsh.probes_of(vectors, num_probes),
        dimensions,
        16 * max(lsh.width, num_probes),
    )
    matches_df = store(
        _probe_buckets(
            index_df,
            store(queries_df.withColumn("buckets", buckets)),
            dimensions,
            count,
        )
    )
    if num_probes >= lsh.buckets:
        return matches_df
    complete_df = matches_df.groupBy("probe").count().filter(col("count") >= count)
    incomplete_df = store(queries_df.join(complete_df, "probe", "anti"))
    if incomplete_df.isEmpty():
        return matches_df
    retried_df = _find_nearest_rows(
        index_df,
        incomplete_df,
        lsh,
        dimensions,
        min(8 * num_probes, lsh.buckets),
        count,
        store,
    )
    return matches_df.join(incomplete_df, "probe", "anti").union(retried_df)


def search_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 8,
    recall: float = 0.96,
    sample_queries: int = 256,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Search:
    """Find the top ``k`` rows by inner product for each query, excluding the row with the query's own integer key.

    Every row is indexed in each hash table. The probe count is tuned to the smallest value that reaches ``recall``
    against an exact scan, on a hash-based sample of at most ``sample_queries`` queries. The neighbours have the columns
    ``query_id``, ``rank`` (from 1), the key, and the exact double-precision ``score``, with ties broken by smallest
    key. If there are fewer than ``k`` other rows, all of them are returned.

    Rows are ignored if the key is null, or if the vector is null, all zeros, or contains a null or non-finite value.
    Duplicate keys keep the greatest vector, and shorter vectors are zero-padded. Duplicate query vectors are searched
    once. Duplicate row vectors are indexed only under their k + 1 smallest keys, since no other key can win a tie.
    """
    if not 0 < recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1")
    with scratch_workspace(rows.sparkSession, "neighbours") as store:
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        points_df = store(
            _prepare_vectors(rows, key, vector)
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
            .drop("copy")
        )
        valid_queries_df = store(_prepare_vectors(queries, key, vector))
        distinct_queries_df = store(
            valid_queries_df.groupBy("vector").agg(F.min("id").alias("probe"))
        )

        l2_norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
        count, max_norm = points_df.agg(F.count("*"), F.max(l2_norm)).first()
        dimensions = (
            points_df.union(valid_queries_df).agg(F.max(size("vector"))).first()[0] or 1
        )
        lsh = CrossPolytopeLSH(
            dimensions, max_norm or 1.0, tables, count // BUCKET_ROWS, seed
        )
        index_df = store(
            points_df.withColumn(
                "buckets", _hash_to_buckets(lsh.buckets_of, dimensions, 16 * lsh.width)
            )
        )

        sample = (
            distinct_queries_df.orderBy(xxhash64("probe", lit(seed)))
            .limit(sample_queries)
            .toArrow()
        )
        num_probes, sample_recall = _tune_probe_count(
            index_df, sample, lsh, dimensions, k, recall
        )
        matches_df = _find_nearest_rows(
            index_df,
            distinct_queries_df,
            lsh,
            dimensions,
            num_probes,
            min(k + 1, count),
            store,
        )

        query_to_probe_df = null_safe_join(
            valid_queries_df, distinct_queries_df, ["vector"]
        ).select(col("id").alias("query_id"), "probe")
        ranked_df = _top_k_per_group(
            query_to_probe_df.join(matches_df, "probe").filter("id != query_id"),
            "query_id",
            k,
        )
        neighbours_df = materialize(
            ranked_df.select("query_id", "rank", col("id").alias(key), "score"),
            "neighbours",
        )
    return Search(neighbours_df, num_probes, sample_recall)
