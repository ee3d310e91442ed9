"""Client feature vectors and helpers that distribute NumPy clustering work by partition or by block pair."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from buyerlens.functions.vectors import Strip, iter_vector_blocks

# Maximum number of doubles (32 MiB) sent to or returned from each task in one pass. Callers split larger workloads
# into multiple passes.
MAX_SHARED_VALUES = 2**22
# Maximum number of partial sums merged at each node of the tree aggregation.
FAN_IN = 16

_BYTES_PER_CHUNK = 2**25
_ROWS_PER_PACKED_BLOCK = 1024
# Sorting more vectors together reduces the number of distinct categories in each packed block.
_BATCHES_PER_SORT = 16
# With fewer packed vectors than this, task startup overhead dominates the run time of a pass.
_PACKED_ROWS_PER_TASK = 2**20
_MIN_BLOCK_ROWS = 256
_PAIRS_PER_TASK = 4
_MAX_PAIR_TASKS = 100_000
_MAX_HOT_VECTORS = 10_000


@dataclass(frozen=True)
class Points:
    """A table of ``count`` rows, each with a unique ``row_ord`` and a sparse ``features`` vector of length ``width``.
    The table must be cheap to read repeatedly."""

    table: DataFrame
    count: int
    width: int
    _packed: list[DataFrame] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @contextmanager
    def cached(self) -> Iterator["Points"]:
        """Cache only ``row_ord`` and ``features`` for repeated passes. Lost cache blocks are recomputed."""
        vectors = self.table.select("row_ord", "features")
        if vectors.storageLevel.useMemory:
            yield replace(self, table=vectors)
            return
        try:
            yield replace(self, table=vectors.persist())
        finally:
            vectors.unpersist()

    @contextmanager
    def packed(self) -> Iterator[DataFrame]:
        """Cache the vectors for repeated passes, about a thousand per binary ``block``, along with their ``row_ords``.

        Spark then passes whole blocks to each task instead of converting every vector element on every pass.
        Nested calls reuse the outermost call's cache.
        """
        if self._packed:
            yield self._packed[0]
            return
        vectors = self.table.select("row_ord", "features")
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_cores * (1 + self.count // (num_cores * _PACKED_ROWS_PER_TASK)),
            vectors.rdd.getNumPartitions() or 1,
        )
        schema = f"block binary, row_ords array<{vectors.schema['row_ord'].dataType.simpleString()}>"
        self._packed.append(
            vectors.coalesce(num_tasks).mapInArrow(_pack_batches, schema).persist()
        )
        try:
            yield self._packed[0]
        finally:
            self._packed.pop().unpersist()

    def rows_per_block(self, max_rows: int) -> int:
        """Return the number of vectors a task may hold as a dense matrix, capped at ``max_rows``."""
        return min(max_rows, max(MAX_SHARED_VALUES // self.width, _MIN_BLOCK_ROWS))


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_SORT):
        row_ords, vectors = (
            pa.concat_arrays([batch[name] for batch in batch_group])
            for name in ("row_ord", "features")
        )
        for row_indices, block in iter_vector_blocks(vectors, _ROWS_PER_PACKED_BLOCK):
            block_row_ords = pa.ListArray.from_arrays(
                [0, len(row_indices)], row_ords.take(row_indices)
            )
            yield pa.record_batch(
                {
                    "block": pa.array([Strip.of(block).pack()], pa.binary()),
                    "row_ords": block_row_ords,
                }
            )


def check_model_size(num_centres: int, width: int) -> None:
    """Raise ``ValueError`` if a single model is too large to send to every task."""
    if num_centres * width > MAX_SHARED_VALUES:
        raise ValueError(
            f"{num_centres} centres of {width} features exceed {MAX_SHARED_VALUES} values; "
            "check whether free text has leaked into a category column"
        )


def _uniform_hash_sql(seeds: tuple[int, ...]) -> str:
    return f"shiftrightunsigned(xxhash64(row_ord, {', '.join(map(str, seeds))}), 11) / pow(2, 53)"


def uniform_hash(*seeds: int) -> Column:
    """Hash ``row_ord`` and the seeds to a value in [0, 1) that is deterministic across retries and repartitioning."""
    return expr(_uniform_hash_sql(seeds))


def block_uniform_hashes(*seeds: int) -> Column:
    """Return the ``uniform_hash`` of each row in a packed block."""
    return expr(f"transform(row_ords, row_ord -> {_uniform_hash_sql(seeds)})")


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of bounded size, large enough for sorting to group similar rows together."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_CHUNK:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def sum_over_partitions(
    table: DataFrame, accumulate: Callable[[np.ndarray, pa.Table], None], shape: tuple
) -> np.ndarray:
    """Compute an array sum in one pass. ``accumulate(total, chunk)`` adds a chunk's contribution to ``total`` in place.

    Input rows are not shuffled. Each task emits one partial sum, and these are merged by tree aggregation.
    """

    def sum_buffers(buffers: Iterable[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    def sum_partition(batches):
        total = np.zeros(shape)
        for chunk in _coalesce_batches(batches):
            accumulate(total, chunk)
        yield pa.record_batch({"total": [total.tobytes()]})

    def merge_partial_sums(batches):
        total = sum_buffers(
            scalar.as_buffer() for batch in batches for scalar in batch["total"]
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = table.mapInArrow(sum_partition, "total binary")
    num_tasks = table.rdd.getNumPartitions()
    while num_tasks > FAN_IN:
        num_tasks = ceil(num_tasks / FAN_IN)
        partial_sums = partial_sums.repartitionById(
            num_tasks, spark_partition_id()
        ).mapInArrow(merge_partial_sums, "total binary")
    return sum_buffers(row.total for row in partial_sums.collect())


def join_on_vector(
    df: DataFrame, distinct_vectors: DataFrame, join_keys: list[str], share: Column
) -> DataFrame:
    """Join rows to a materialized table of their distinct vectors. ``share`` is each vector's fraction of all rows.

    The number of hot keys is bounded, so they are handled with a broadcast join to avoid shuffle skew.
    """
    is_hot = share >= 1 / _MAX_HOT_VECTORS
    hot_vectors = broadcast(distinct_vectors.filter(is_hot))
    return df.join(hot_vectors, join_keys).union(
        df.join(hot_vectors, join_keys, "anti").join(
            distinct_vectors.filter(~is_hot), join_keys
        )
    )


def group_by_block_pair(
    df: DataFrame, num_blocks: int, with_itself: bool
) -> GroupedData:
    """Replicate and group rows by their zero-based ``block`` so that each pair of blocks forms exactly one group.

    The exact silhouette score and exact Ward linkage are defined over all pairs of clients. Their tasks compare two
    blocks of bounded size in memory and emit a few values per row, so individual row pairs are never materialized.
    """
    low = "bigint(least(block, other))"
    high = "bigint(greatest(block, other))"
    replicated = df.withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
    if with_itself:
        num_pairs = num_blocks * (num_blocks + 1) // 2
        pair_id_sql = f"{high} * ({high} + 1) div 2 + {low}"
    else:
        num_pairs = num_blocks * (num_blocks - 1) // 2
        pair_id_sql = f"{high} * ({high} - 1) div 2 + {low}"
        replicated = replicated.filter("block != other")
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_pairs, max(num_cores, num_pairs // _PAIRS_PER_TASK), _MAX_PAIR_TASKS
    )
    replicated = replicated.withColumns(
        {"pair": expr(pair_id_sql), "task": expr(f"int(({pair_id_sql}) % {num_tasks})")}
    )
    return (
        replicated.drop("other")
        .repartitionById(num_tasks, "task")
        .groupBy("task", "pair")
    )
