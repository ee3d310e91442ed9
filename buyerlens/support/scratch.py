"""Materialize intermediate tables in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from buyerlens.support import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="buyerlens-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{_shared_folder(spark).rstrip('/')}/buyerlens-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _write_and_reload(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Compute a table once and truncate its lineage.

    Unlike an RDD checkpoint, Parquet allows column pruning in later steps and gives the planner accurate size
    statistics.
    """
    return _write_and_reload(
        table, f"{create_scratch_folder(table.sparkSession, label)}/rows"
    )


@contextmanager
def scratch_workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for the steps of a long job. Its tables are deleted when the block exits.

    Within the block, Spark also removes each step's shuffle files as soon as the step is written. Use ``materialize``
    for any result that must outlive the block.
    """
    folder = create_scratch_folder(spark, label)
    previous_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda table: _write_and_reload(table, f"{folder}/{uuid.uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup_setting)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)
