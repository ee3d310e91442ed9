"""Write result tables as CSV, JSON or Parquet, and read them back losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyerlens.sources.versions import publish_version

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. A header or record that doesn't match the schema fails the job."""
    # By default a quoted empty field reads as null, like an unquoted one. A null marker that never occurs in the data
    # keeps empty strings distinct from nulls.
    options = _CSV_OPTIONS | {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**options, mode="FAILFAST").csv(path)


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV files with a header, and read it back."""
    table.write.options(**_CSV_OPTIONS).csv(path)
    return read_csv(table.sparkSession, path, table.schema)


def read_json_document(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a single-line or pretty-printed JSON document as one row."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def write_json_document(row: DataFrame, path: str) -> DataFrame:
    """Write a one-row table as a single JSON document, including null fields, and read it back."""
    row.repartition(1).write.json(path, ignoreNullFields=False)
    return read_json_document(row.sparkSession, path, row.schema)


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet files, and read it back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def publish(
    table: DataFrame, folder: str, name: str, write_fn=write_parquet
) -> DataFrame:
    """Publish one table as the folder's new version, replacing the previous version for all readers."""
    with publish_version(table.sparkSession, folder) as version:
        return write_fn(table, f"{version.path}/{name}")
