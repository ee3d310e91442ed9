"""Exactly-once ingestion of raw rows and CSV files into landing tables.

Each streaming job processes the available data and then stops; a scheduler restarts it with the same checkpoint.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from buyerlens.sources.csv_files import (
    ACCEPTED_FILE,
    REJECTED_FILE,
    Intake,
    parse_csv_files,
)
from buyerlens.sources.csv_parts import is_large_file, read_in_chunks
from buyerlens.support import files


def land_stream(
    stream: DataFrame, folder: str, checkpoint: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Append a stream's new rows to a Parquet table, and return all rows landed so far.

    The file sink's metadata log hides the files of uncommitted batches, so a restart neither loses nor duplicates rows.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    writer.start(folder, partitionBy=list(partition_by)).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(folder)


def summarize_daily_arrivals(landed_df: DataFrame, table_name: str) -> DataFrame:
    """Return the row count and ``row_ord`` range for each arrival day."""
    return landed_df.groupBy(
        lit(table_name).alias("table_name"),
        to_date("received_at").alias("received_day"),
    ).agg(
        count("*").alias("landed_rows"),
        F.min("row_ord").alias("first_row_ord"),
        F.max("row_ord").alias("last_row_ord"),
    )


def _land_in_chunks(
    file_stream: DataFrame, small_files_df: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Ingest the files listed by a stream in chunks, and return all landed rows unioned with ``small_files_df``.

    Each batch is written to a hidden staging folder and then renamed. Files that have already landed are skipped, so a
    restart neither loses nor duplicates records.
    """
    spark = file_stream.sparkSession

    def read_landed() -> DataFrame:
        if not files.exists(spark, folder):
            return small_files_df
        return small_files_df.union(
            spark.read.schema(small_files_df.schema)
            .parquet(folder)
            .select(*small_files_df.columns)
        )

    def land_batch(batch_df: DataFrame, _: int) -> None:
        processed_files_df = read_landed().filter(
            col("kind").isin(ACCEPTED_FILE, REJECTED_FILE)
        )
        parsed_df = read_in_chunks(
            batch_df.join(processed_files_df, ["file_id", "feed"], "left_anti")
        )
        if parsed_df is not None:
            write_id = uuid.uuid4()
            Intake.store(parsed_df, f"{folder}/_draft-{write_id}")
            files.rename(
                spark, f"{folder}/_draft-{write_id}", f"{folder}/batch={write_id}"
            )

    writer = file_stream.writeStream.foreachBatch(land_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_landed()


def ingest_csv_files(csv_files: DataFrame, folder: str, checkpoint: str) -> Intake:
    """Validate and parse incoming files, landing their records and rejects in one atomic write per batch.

    If the stream provides each file's ``length`` and ``uri``, large files are read in parallel chunks and land in
    ``<folder>_large``.
    """
    if not {"length", "uri"} <= set(csv_files.columns):
        return Intake(
            land_stream(
                parse_csv_files(csv_files), folder, checkpoint, partition_by=("kind",)
            )
        )
    small_files_df = land_stream(
        parse_csv_files(csv_files.filter(~is_large_file())),
        folder,
        checkpoint,
        partition_by=("kind",),
    )
    large_file_stream = csv_files.filter(is_large_file()).select(
        "file_id", "feed", "uri"
    )
    return Intake(
        _land_in_chunks(
            large_file_stream,
            small_files_df,
            f"{folder.rstrip('/')}_large",
            f"{checkpoint}/large",
        )
    )
