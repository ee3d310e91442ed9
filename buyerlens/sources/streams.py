"""Read input folders as file streams, validating the columns of every file."""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructField, StructType

from buyerlens.schema import (
    SchemaError,
    normalize_and_validate_columns,
    normalize_column_name,
)
from buyerlens.sources.feeds import require_source
from buyerlens.support import files

# Declared columns that may be missing from a file.
OPTIONAL_COLUMNS = ("tower", "delivery")

# A column missing from a Parquet file reads as its default value. These sentinel defaults distinguish that from a null.
# They lie outside any real column's range, so filters on them are answered from the Parquet footer statistics.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": f"{1 - 2**63}L",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 01:02:03'",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class _ColumnNameVariants:
    """The name variants of each declared column across files. Spark ignores case, but not surrounding whitespace."""

    def __init__(self, schema: str):
        self.declared = StructType.fromDDL(schema)
        self.known = {name: [name] for name in self.declared.names}
        self.required = tuple(
            name for name in self.declared.names if name not in OPTIONAL_COLUMNS
        )

    def _absent(self, name: str) -> str:
        return _MISSING_COLUMN_SENTINELS[self.declared[name].dataType.simpleString()]

    def learn(self, file_df: DataFrame, path: str) -> None:
        """Register one file's column name variants, or reject the file as a batch job would."""
        normalize_and_validate_columns(file_df, self.required, path)
        file_variants = {
            column.lower()
            for column in file_df.columns
            if normalize_column_name(column) in self.known
        }
        new_variants = sorted(
            variant
            for variant in file_variants
            if variant not in self.known[normalize_column_name(variant)]
        )
        if not new_variants:
            raise SchemaError(
                f"The file {path} holds a value that is reserved for marking an absent column"
            )
        for variant in new_variants:
            self.known[normalize_column_name(variant)].append(variant)

    @property
    def schema(self) -> StructType:
        defaults = {
            name: {"EXISTS_DEFAULT": self._absent(name)} for name in self.required
        }
        return StructType(
            [
                StructField(variant, field.dataType, metadata=defaults.get(field.name))
                for field in self.declared
                for variant in self.known[field.name]
            ]
        )

    @property
    def lacks_a_column(self) -> str:
        predicates = (
            [f"`{variant}` = {self._absent(name)}" for variant in self.known[name]]
            for name in self.required
        )
        return " OR ".join(map(" AND ".join, predicates))

    def column(self, name: str) -> Column:
        if name not in self.required:
            return coalesce(*self.known[name]).alias(name)
        cases = (
            f"WHEN NOT `{variant}` <=> {self._absent(name)} THEN `{variant}`"
            for variant in self.known[name]
        )
        error_expr = f"raise_error('A file lacks the required column {name}')"
        return expr(f"CASE {' '.join(cases)} ELSE {error_expr} END AS {name}")


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a folder of incoming Parquet files, as a stream with a declared schema.

    Column names are matched ignoring case and surrounding whitespace. An existing file that lacks a required column
    raises ``SchemaError`` here, before any checkpoint can record it. One that arrives later fails its batch instead.
    """
    if files.is_file(spark, require_source(spark, path)):
        # A streaming source path must be a folder or a glob, so use a glob that matches only this file.
        folder, _, name = path.rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    variants = _ColumnNameVariants(schema)

    def find_mismatched_file() -> str | None:
        mismatched_df = (
            spark.read.schema(variants.schema)
            .parquet(path)
            .filter(variants.lacks_a_column)
        )
        return next(
            (
                unquote(row[0])
                for row in mismatched_df.select("_metadata.file_path").head(1)
            ),
            None,
        )

    while file_path := find_mismatched_file():
        variants.learn(spark.read.parquet(file_path), file_path)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(variants.schema).options(**options).parquet(path)
    return stream.select(*map(variants.column, variants.declared.names))


def stream_csv_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Stream the files in each feed's folder as rows of feed, csv_text and file_id (the file's path).

    A file is only opened if its csv_text is used, so ``length`` and ``uri`` let large files be read in chunks instead.
    """

    def stream_feed_files(feed: str) -> DataFrame:
        folder = require_source(spark, folders[feed])
        stream = spark.readStream.load(
            folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        metadata_cols = ("length", "_metadata.file_path AS uri")
        return stream.selectExpr(
            "path AS file_id",
            f"'{feed}' AS feed",
            "string(content) AS csv_text",
            *metadata_cols,
        )

    return reduce(DataFrame.union, map(stream_feed_files, folders))
