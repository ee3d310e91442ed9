"""Queries that validate and ingest CSV files from branch offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode_outer, lit

from buyerlens.plans.intake import (
    INTAKE_DIR,
    publish_master_from_files,
    publish_segments_from_files,
)
from buyerlens.schema import SEGMENTED_COLUMNS, quote_column_name
from buyerlens.sources.csv_files import (
    CLIENTS,
    PROPERTIES,
    RECORD_ORDER,
    Intake,
    validate_headers,
    parse_csv_files,
)
from buyerlens.sources.feeds import read_table
from buyerlens.support.scratch import create_scratch_folder


def _run_intake(spark: SparkSession, sf_dir: str, feed: str) -> Intake:
    csv_files = read_table(spark, sf_dir, "csv_exports").filter(f"feed = '{feed}'")
    return Intake.store(csv_files, f"{create_scratch_folder(spark, feed)}/{INTAKE_DIR}")


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each file's normalised column names and whether they are valid for its feed."""
    return validate_headers(read_table(spark, sf_dir, "csv_exports"))


def csv_scan_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return client records as strings. Rejected files and records with too many fields are quarantined."""
    return _run_intake(spark, sf_dir, CLIENTS).clients


def csv_scan_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return property records as strings. Rejected files and records with too many fields are quarantined."""
    return _run_intake(spark, sf_dir, PROPERTIES).listings


def csv_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarantined files and records with their raw text and rejection reason, to send back to the branches."""
    return Intake(parse_csv_files(read_table(spark, sf_dir, "csv_exports"))).quarantine


def master_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the master table from the CSV files, publish it and return the published table."""
    return publish_master_from_files(
        read_table(spark, sf_dir, "csv_exports"),
        create_scratch_folder(spark, "results"),
    )


def carry_client_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the segmented table and return each client's passthrough columns, such as notes, in long format."""
    segmented_df = publish_segments_from_files(
        read_table(spark, sf_dir, "csv_exports"),
        create_scratch_folder(spark, "results"),
    )
    known_columns = (*RECORD_ORDER, *SEGMENTED_COLUMNS)
    pairs = [
        (lit(name), col(quote_column_name(name)))
        for name in segmented_df.columns
        if name not in known_columns
    ]
    passthrough_map = create_map(*(expr for pair in pairs for expr in pair)).cast(
        "map<string, string>"
    )
    exploded_entries = explode_outer(passthrough_map).alias("column_name", "value")
    return segmented_df.select(
        "client_id", exploded_entries, *RECORD_ORDER, "cluster", "segment_name"
    )
