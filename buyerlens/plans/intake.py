"""Jobs that publish the master table from the client and listing feeds, or directly from raw CSV files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from buyerlens.functions.parsing import DEFAULT_DATE_FORMATS
from buyerlens.operators.extras import pack_extras, unpack_extras
from buyerlens.operators.master import build_master
from buyerlens.plans.results import MASTER_DIR, SEGMENTED_CSV_DIR
from buyerlens.plans.training import Trainer, TrainingSettings
from buyerlens.sources.csv_files import RECORD_ORDER, Intake
from buyerlens.sources.tables import publish, write_csv
from buyerlens.sources.versions import publish_version
from buyerlens.support.session import run_concurrently

INTAKE_DIR = "intake"


def publish_master(
    raw_clients: DataFrame,
    raw_listings: DataFrame,
    output_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Build the master table, preserving any extra client columns, and publish it as CSV."""
    master = unpack_extras(
        build_master(
            pack_extras(raw_clients), raw_listings, date_forms=date_formats
        ).table
    )
    publish(master, output_dir, MASTER_DIR, write_csv)
    return master


def publish_master_from_files(
    csv_files: DataFrame,
    output_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Validate and split the files, quarantine invalid input, and publish the master table of the valid data as CSV."""
    with publish_version(csv_files.sparkSession, output_dir) as version:
        intake = Intake.store(csv_files, f"{version.path}/{INTAKE_DIR}")
        master = build_master(
            intake.clients, intake.listings, RECORD_ORDER, date_formats
        )
        return write_csv(master.table, f"{version.path}/{MASTER_DIR}")


def publish_segments_from_files(
    csv_files: DataFrame,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Segment the files' clients and publish the master and segmented tables as CSV, preserving extra client columns.

    Returns the segmented table as stored.
    """
    spark = csv_files.sparkSession
    with publish_version(spark, output_dir) as version:
        intake = Intake.store(csv_files, f"{version.path}/{INTAKE_DIR}")
        trainer = Trainer.build(intake.client_feed(), intake.listings, settings)
        tables = {
            SEGMENTED_CSV_DIR: trainer.segment(trainer.fit())[0],
            MASTER_DIR: trainer.master.table,
        }
        write_jobs = (
            partial(write_csv, unpack_extras(table), f"{version.path}/{name}")
            for name, table in tables.items()
        )
        return run_concurrently(spark, write_jobs)[0]
