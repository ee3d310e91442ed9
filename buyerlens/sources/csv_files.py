"""Ingest many CSV files with differing column layouts.

Spark's CSV reader applies one column order to all files and can't number records or report why it dropped one. Here
each file is a row (file_id, feed, csv_text), validated and parsed with built-in expressions, so the work is
parallelised across files and stays in the JVM. A large file is split into several such rows; see ``csv_parts``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    map_keys,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    transform_values,
    when,
)

from buyerlens.functions.text import NULL_TOKENS, nullify_tokens, strip
from buyerlens.operators.extras import EXTRAS_COLUMN
from buyerlens.schema import (
    CLIENT_COLUMNS,
    LISTING_COLUMNS,
    REQUIRED_LISTING_COLUMNS,
    SEGMENTED_COLUMNS,
    SchemaError,
)
from buyerlens.sources.csv_parts import (
    FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    RECORD_PATTERN,
    is_large_file,
    read_in_chunks,
)
from buyerlens.sources.feeds import require_source
from buyerlens.support.bounded import collect_if_small, prepare_lookup_table
from buyerlens.support.ranking import numbered, add_running_total

CLIENTS, PROPERTIES = "clients", "properties"
REQUIRED_COLUMNS_BY_FEED = {
    CLIENTS: CLIENT_COLUMNS,
    PROPERTIES: REQUIRED_LISTING_COLUMNS,
}
RECORD_ORDER = ("file_id", "record_no")

# Values of the ``kind`` column for file-level rows and malformed records. Valid records use their feed name.
ACCEPTED_FILE = "accepted_file"
REJECTED_FILE = "rejected_file"
OVERLONG_RECORD = "overlong_record"

_TEXT_COLUMNS = (*CLIENT_COLUMNS, *LISTING_COLUMNS)


def _fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _as_single_chunks(files_df: DataFrame) -> DataFrame:
    return files_df.withColumns(
        {
            "header": regexp_extract("csv_text", RECORD_PATTERN, 0),
            "first_record": lit(0),
        }
    )


def _with_header_validation(files_df: DataFrame) -> DataFrame:
    """Add each file's normalised column ``names``, ``missing`` required columns, and rejection ``reason``, if any."""
    if "first_record" not in files_df.columns:
        files_df = _as_single_chunks(files_df)
    header = nullif("header", lit(""))
    header_names = transform(
        _fields(header), lambda field: lower(strip(_unquote_field(field)))
    )
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN array{tuple(sorted(columns))}"
        for feed, columns in REQUIRED_COLUMNS_BY_FEED.items()
    )
    reason_sql = """
        CASE WHEN size(required) = 0 THEN 'unknown feed'
             WHEN size(names) = 0 THEN 'empty file'
             WHEN size(missing) > 0 THEN concat('missing columns: ', array_join(missing, ','))
             WHEN size(filter(names, name -> array_contains(required, name))) > size(required) THEN 'repeated columns'
        END"""
    # Exploding a single-element array stops the optimiser from inlining the header expression at every use.
    return (
        files_df.withColumn("names", explode(array(coalesce(header_names, array()))))
        .withColumn("required", expr(f"CASE feed {when_clauses} ELSE array() END"))
        .withColumn("missing", array_except("required", "names"))
        .withColumn("reason", expr(reason_sql))
    )


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's column names, missing required columns, and whether every required one occurs exactly once."""
    first_chunks_df = _with_header_validation(files_df).filter("first_record = 0")
    return first_chunks_df.selectExpr(
        "file_id",
        "feed",
        "array_join(names, ',') AS header_names",
        "array_join(missing, ',') AS missing_names",
        "reason IS NULL AS accepted",
    )


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse a batch or stream of CSV files into one row per file and one per record, distinguished by ``kind``.

    Records are numbered from 1 within each file. Short records are padded with nulls; overlong records and rejected
    files keep their raw ``text`` and a ``reason``. Rows from client files carry extra columns in the ``extra_fields`` map.
    """
    reserved_names = ("", *RECORD_ORDER, *SEGMENTED_COLUMNS)
    extra_names_sql = (
        f"array_except(if(feed = '{CLIENTS}', names, array()), array{reserved_names})"
    )
    extra_indices_sql = f"map_from_entries(transform({extra_names_sql}, name -> (name, int(array_position(names, name)) - 1)))"
    extra_fields = transform_values(
        "extra_places", lambda _, field_index: get("fields", field_index)
    )
    # Prepend a newline to later chunks so that a byte-order mark is skipped only at the start of a file.
    split_records = regexp_extract_all(
        expr(r"if(first_record = 0, csv_text, concat('\n', csv_text))"),
        lit(RECORD_PATTERN),
        0,
    )
    records = when(isnull("reason"), split_records).otherwise(array("csv_text"))
    column_indices_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in _TEXT_COLUMNS
    )
    kind_sql = f"""
        CASE WHEN reason IS NOT NULL THEN '{REJECTED_FILE}' WHEN record_no = 0 THEN '{ACCEPTED_FILE}'
             WHEN size(fields) > width THEN '{OVERLONG_RECORD}' ELSE feed END"""
    return (
        _with_header_validation(files_df)
        .selectExpr(
            "*",
            "size(names) AS width",
            f"array({column_indices_sql}) AS places",
            f"{extra_indices_sql} AS extra_places",
        )
        .select("*", posexplode(records).alias("record_no", "text"))
        .withColumn("record_no", expr("first_record + record_no"))
        .withColumn("is_record", expr("record_no > 0 AND reason IS NULL"))
        .withColumn(
            "fields",
            when(col("is_record"), transform(_fields(col("text")), _unquote_field)),
        )
        .selectExpr(
            "*",
            f"{kind_sql} AS kind",
            *(
                f"get(fields, places[{index}]) AS {name}"
                for index, name in enumerate(_TEXT_COLUMNS)
            ),
        )
        .select(
            "file_id",
            expr("bigint(record_no) AS record_no"),
            "feed",
            *(nullify_tokens(name).alias(name) for name in _TEXT_COLUMNS),
            extra_fields.alias("extra_fields"),
            expr("is_record AND size(fields) < width AS is_short"),
            expr(
                f"if(kind = '{OVERLONG_RECORD}', 'more fields than the header', reason) AS reason"
            ),
            expr(
                f"if(kind IN ('{OVERLONG_RECORD}', '{REJECTED_FILE}'), text, NULL) AS text"
            ),
            "kind",
        )
    )


@dataclass(frozen=True)
class Intake:
    """Views over the output of ``parse_csv_files``. Storing it partitioned by ``kind`` enables partition pruning."""

    pieces: DataFrame

    @classmethod
    def store(cls, files_df: DataFrame, path: str) -> "Intake":
        """Parse the files once and write all rows, valid and quarantined, to a new folder partitioned by ``kind``."""
        parsed_df = parse_csv_files(files_df)
        parsed_df.write.partitionBy("kind").parquet(path)
        return cls(files_df.sparkSession.read.schema(parsed_df.schema).parquet(path))

    @property
    def clients(self) -> DataFrame:
        return self.pieces.filter(f"kind = '{CLIENTS}'").select(
            *RECORD_ORDER, *CLIENT_COLUMNS
        )

    def client_feed(self) -> DataFrame:
        """Return the client records as a single training feed, with ``row_ord`` assigned in file and record order.

        The extras struct holds file_id, record_no, and every extra column in the header of any accepted client file.
        """
        headers_df = self.pieces.filter(f"kind = '{ACCEPTED_FILE}'")
        extra_names = collect_if_small(
            headers_df.select(explode(map_keys("extra_fields"))).distinct()
        )
        if extra_names is None:
            raise SchemaError(
                "The client files have more distinct column names than a table can hold"
            )
        extra_fields = {
            name: col("extra_fields")[name]
            for name in sorted(extra_names[0].to_pylist())
        }
        extra_columns = (
            when(~field.isin(*NULL_TOKENS), field).alias(name)
            for name, field in extra_fields.items()
        )

        records_df = self.pieces.filter(f"kind = '{CLIENTS}'")
        file_lengths_df = records_df.groupBy("feed", "file_id").agg(
            F.max("record_no").alias("length")
        )
        end_offsets_df = add_running_total(
            file_lengths_df, "feed", ["file_id"], col("length"), "end"
        )
        return records_df.join(
            prepare_lookup_table(
                end_offsets_df.selectExpr("file_id", "end - length AS before")
            ),
            "file_id",
        ).select(
            expr("before + record_no AS row_ord"),
            *CLIENT_COLUMNS,
            struct(*RECORD_ORDER, *extra_columns).alias(EXTRAS_COLUMN),
        )

    @property
    def listings(self) -> DataFrame:
        return self.pieces.filter(f"kind = '{PROPERTIES}'").select(
            *RECORD_ORDER, *LISTING_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        """The rejected files (record_no 0) and overlong records, with their raw text and rejection reason.

        A large rejected file has one row per chunk, with record_no set to the number of the chunk's first record.
        """
        quarantined_df = self.pieces.filter(
            f"kind IN ('{REJECTED_FILE}', '{OVERLONG_RECORD}')"
        )
        return quarantined_df.select(*RECORD_ORDER, "feed", "reason", "text")

    @property
    def ledger(self) -> DataFrame:
        """One row per file, with its ingestion status and its counts of landed, short and overlong records."""
        return self.pieces.groupBy("file_id", "feed").agg(
            expr(f"if(any(kind = '{REJECTED_FILE}'), 'rejected', 'landed') AS status"),
            expr(f"count_if(kind IN ('{CLIENTS}', '{PROPERTIES}')) AS landed_records"),
            expr("count_if(is_short) AS short_records"),
            expr(f"count_if(kind = '{OVERLONG_RECORD}') AS overlong_records"),
        )


def read_csv_folders(spark: SparkSession, folders_by_feed: dict[str, str]) -> DataFrame:
    """Read the files in each feed's folder as (file_id, feed, csv_text) rows, splitting large files into chunks.

    File IDs are assigned in path order. Spark skips zero-byte and hidden files.
    """

    def read_feed_files(feed: str) -> DataFrame:
        folder = require_source(spark, folders_by_feed[feed])
        binary_files_df = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        )
        return binary_files_df.withColumns(
            {"feed": lit(feed), "uri": col("_metadata.file_path")}
        )

    files_df = reduce(DataFrame.union, map(read_feed_files, folders_by_feed))
    paths_df = files_df.select(lit(0).alias("all"), "feed", "path")
    file_ids_df = prepare_lookup_table(
        numbered(paths_df, "all", ["path", "feed"], "file_id").drop("all")
    )
    files_df = files_df.join(file_ids_df, ["feed", "path"])
    small_files_df = files_df.filter(~is_large_file()).selectExpr(
        "file_id", "feed", "string(content) AS csv_text"
    )
    chunks_df = read_in_chunks(files_df.filter(is_large_file()))
    return (
        small_files_df
        if chunks_df is None
        else _as_single_chunks(small_files_df).unionByName(chunks_df)
    )
