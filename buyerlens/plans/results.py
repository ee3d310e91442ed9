"""Read and write the result set used by all reports: segmented clients, segment summary and metrics document."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import segments
from buyerlens.operators.encoding import Encoding
from buyerlens.operators.extras import get_extras_columns, unpack_extras
from buyerlens.operators.model import SegmentModel
from buyerlens.schema import METRICS_SCHEMA, SEGMENTED_COLUMNS, SUMMARY_SCHEMA
from buyerlens.sources.tables import (
    read_csv,
    read_json_document,
    write_csv,
    write_json_document,
    write_parquet,
)
from buyerlens.sources.versions import publish_version, get_published_path
from buyerlens.support.session import run_concurrently

MASTER_DIR = "master_dataset"
SEGMENTED_CSV_DIR = "segmented_clients"
SEGMENTED_PARQUET_DIR = "segmented_clients_parquet"
SUMMARY_DIR = "segment_summary"
METRICS_DIR = "metrics"
MODEL_DIR = "model"


@dataclass(frozen=True)
class Results:
    """One complete result set. ``metrics`` has a single row.

    ``segmented`` and ``exported`` hold the same clients. ``segmented`` is read from Parquet, which is splittable and
    supports pruning; ``exported`` is read from the CSV files.
    """

    segmented: DataFrame
    exported: DataFrame
    summary: DataFrame
    metrics: DataFrame


def write_results(
    segmented: DataFrame, optimal_k: int | None, silhouette: float | None, path: str
) -> None:
    """Write the clients as CSV and Parquet, their summary as CSV and the metrics as JSON, into a new version."""

    def write_summary_and_metrics() -> None:
        coalesced_summary = (
            segments.summarize_segments(segmented)
            .coalesce(1)
            .sortWithinPartitions("segment_id")
        )
        summary = write_csv(coalesced_summary, f"{path}/{SUMMARY_DIR}")
        write_json_document(
            segments.build_metrics_document(segmented, summary, optimal_k, silhouette),
            f"{path}/{METRICS_DIR}",
        )

    clients = unpack_extras(
        segmented.select(*SEGMENTED_COLUMNS, *get_extras_columns(segmented))
    )
    write_tasks = [
        write_summary_and_metrics,
        partial(write_csv, clients, f"{path}/{SEGMENTED_CSV_DIR}"),
        partial(write_parquet, clients, f"{path}/{SEGMENTED_PARQUET_DIR}"),
    ]
    run_concurrently(segmented.sparkSession, write_tasks)


def load_results(spark: SparkSession, results_dir: str) -> Results:
    """Load the current result set without schema inference. The client CSV is read with the Parquet schema."""
    path = get_published_path(
        spark,
        results_dir,
        SEGMENTED_CSV_DIR,
        SUMMARY_DIR,
        METRICS_DIR,
        SEGMENTED_PARQUET_DIR,
    )
    segmented = spark.read.parquet(f"{path}/{SEGMENTED_PARQUET_DIR}")
    return Results(
        segmented,
        read_csv(spark, f"{path}/{SEGMENTED_CSV_DIR}", segmented.schema),
        read_csv(spark, f"{path}/{SUMMARY_DIR}", SUMMARY_SCHEMA),
        read_json_document(spark, f"{path}/{METRICS_DIR}", METRICS_SCHEMA),
    )


def publish_model(model: SegmentModel, output_dir: str) -> None:
    """Publish a model as the current version of a dedicated directory."""
    with publish_version(model.segments.sparkSession, output_dir) as version:
        model.save(f"{version.path}/{MODEL_DIR}")


def load_model(spark: SparkSession, base_dir: str) -> SegmentModel:
    """Load the current model from a results or model directory."""
    return SegmentModel.load(
        spark, f"{get_published_path(spark, base_dir, MODEL_DIR)}/{MODEL_DIR}"
    )


def publish_encoding(encoding: Encoding, output_dir: str) -> None:
    """Publish an encoding, without centroids, as the current version of a dedicated directory."""
    with publish_version(encoding.vocabulary.table.sparkSession, output_dir) as version:
        encoding.save(f"{version.path}/{MODEL_DIR}")


def load_encoding(spark: SparkSession, base_dir: str) -> Encoding:
    """Load the current encoding from a results, model or encoding directory."""
    return Encoding.load(
        spark, f"{get_published_path(spark, base_dir, MODEL_DIR)}/{MODEL_DIR}"
    )
