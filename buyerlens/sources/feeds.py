"""Read the raw feeds as DataFrames and track their file order."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
)

from buyerlens.support import files
from buyerlens.support.bounded import prepare_lookup_table
from buyerlens.support.ranking import numbered
from buyerlens.support.session import run_concurrently

# Candidate names for each feed in a source folder. Each may be a single file or a folder of files.
CLIENT_SOURCES = ("buyers_raw.parquet", "clients.parquet", "clients.csv")
LISTING_SOURCES = ("listings_raw.parquet", "properties.parquet", "properties.csv")

_WORTH_SPREADING_BYTES = 2**20
_CLOSED_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A\x{{FEFF}}?+(?!\s++\z){_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
)


class MissingSourceError(FileNotFoundError):
    """Raised when a source feed does not exist at the expected path."""


def require_source(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise MissingSourceError(f"The source {path} does not exist")
    return path


def _spread(table: DataFrame, path: str, *unique_key: Column) -> DataFrame:
    """Repartition a table across all cores if it has too few partitions, since parsing costs more than the shuffle.

    Large tables already have enough partitions and are returned unchanged, unless stored as one unsplittable file.
    """
    spark = table.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if (
        table.rdd.getNumPartitions() < parallelism
        and files.size(spark, path) > _WORTH_SPREADING_BYTES
    ):
        return table.repartition(parallelism, *unique_key)
    return table


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose first column is a unique key."""
    table = spark.read.parquet(require_source(spark, path))
    return _spread(table, path, table[0])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return read_parquet(spark, f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, (partial(read_table, spark, folder, name) for name in names)
    )


def _is_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether CSV files are large enough to split and contain one record per line, checked with a parallel
    text scan."""
    if files.size(spark, path) <= _WORTH_SPREADING_BYTES:
        return False
    return (
        spark.read.text(path)
        .agg(every(col("value").rlike(_COMPLETE_RECORD_PATTERN)))
        .first()[0]
        is True
    )


def read_csv_feed(
    spark: SparkSession, path: str, multi_line: bool = True, ordered: bool = True
) -> DataFrame:
    """Read same-schema CSV files of any size as strings, adding each file's modification time as ``received_at``.

    If ``ordered``, sort by path and position in the file to add ``row_ord``. Spark can only split a file if no quoted
    field contains a line break, so large files are scanned for one first. Pass ``multi_line=False`` to skip the scan
    when there are known to be none. For files with differing schemas, see ``csv_files``.
    """
    require_source(spark, path)
    multi_line = multi_line and not _is_splittable(spark, path)
    # A file whose header differs from the first file's fails the job instead of being misread.
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    raw_df = spark.read.options(**options).csv(path)
    arrival_cols = {
        "received_at": col("_metadata.file_modification_time").cast("timestamp_ntz")
    }
    if not ordered:
        return _spread(raw_df.withColumns(arrival_cols), path)
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
        "_line": monotonically_increasing_id(),
    }
    positioned_df = raw_df.withColumns(arrival_cols | position_cols | {"_feed": lit(0)})
    return numbered(positioned_df, "_feed", list(position_cols), "row_ord").drop(
        "_feed", *position_cols
    )


def _read_source(
    spark: SparkSession,
    folder: str,
    candidate_names: tuple[str, ...],
    multi_line: bool,
    ordered: bool,
) -> DataFrame:
    for path in (f"{folder}/{name}" for name in candidate_names):
        if files.exists(spark, path):
            return (
                read_csv_feed(spark, path, multi_line, ordered)
                if path.endswith(".csv")
                else read_parquet(spark, path)
            )
    raise MissingSourceError(
        f"The source folder {folder} holds none of: {', '.join(candidate_names)}"
    )


def read_listings(
    spark: SparkSession, folder: str, multi_line: bool = True, ordered: bool = False
) -> DataFrame:
    """Read the raw listing feed from a source folder. File order is only needed to find a listing's latest row."""
    return _read_source(spark, folder, LISTING_SOURCES, multi_line, ordered)


def read_sources(
    spark: SparkSession, folder: str, multi_line: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read the raw client and listing feeds from a source folder."""
    return _read_source(spark, folder, CLIENT_SOURCES, multi_line, True), read_listings(
        spark, folder, multi_line
    )


def assign_global_row_order(
    rows: DataFrame, row_ranges: DataFrame | None = None
) -> DataFrame:
    """Combine ``delivery`` and the per-delivery ``row_ord`` into a global ``row_ord`` across all deliveries.

    The first delivery keeps its row numbers, and each later one is offset to start after the previous one. If ``rows``
    contains partial deliveries, ``row_ranges`` must give the ``first`` and ``last`` row number of each.
    """
    if row_ranges is None:
        row_ranges = rows.groupBy("delivery").agg(
            F.min("row_ord").alias("first"), F.max("row_ord").alias("last")
        )
    # The unpartitioned window only holds one row per delivery.
    window = Window.orderBy("delivery")
    gap = coalesce(lag("last").over(window) + 1 - col("first"), lit(0))
    offsets_df = row_ranges.withColumn("gap", gap).select(
        "delivery", F.sum("gap").over(window).alias("shift")
    )
    shifted_df = rows.join(prepare_lookup_table(offsets_df), "delivery").withColumn(
        "row_ord", expr("row_ord + shift")
    )
    return shifted_df.drop("delivery", "shift")


def union_deliveries(*deliveries: DataFrame) -> DataFrame:
    """Union the deliveries of one feed, numbering their rows in the given delivery order."""
    tagged_dfs = (
        df.withColumn("delivery", lit(index)) for index, df in enumerate(deliveries)
    )
    return assign_global_row_order(reduce(DataFrame.unionByName, tagged_dfs))
