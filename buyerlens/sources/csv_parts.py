"""Split CSV files of any size into chunks of complete records, in parallel.

Spark's text reader splits a file at line feeds, which may fall inside a quoted field. Each block of lines is therefore
evaluated for both starting states, inside and outside quotes, and only those results are combined to resolve its state.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    floor,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from buyerlens.support.bounded import prepare_lookup_table
from buyerlens.support.scratch import materialize, scratch_workspace

# RFC 4180. All quantifiers are possessive, so fields of any length match without backtracking.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}")?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?!\A\x{{FEFF}})(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
_ALL_QUOTES_CLOSED_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\r\n]*+[,\r\n])*+\z'
)

_WHOLE_FILE_BYTES = 8 * 2**20
_BLOCK_BYTES = 2**15


def is_large_file() -> Column:
    """Return a predicate for files whose ``length`` is too large to read as a single value in one task."""
    return col("length") > _WHOLE_FILE_BYTES


def _concat_ordered_text(order: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, "text")))["text"], "")


def _read_line_blocks(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read the files as ``text`` blocks of complete lines, with ``place`` as the sort key within each file."""
    # Escape glob characters, because the reader treats paths as glob patterns.
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    lines_df = spark.read.text(escaped_paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        concat(make_valid_utf8("value"), lit("\n")).alias("text"),
    )
    end_offset = F.sum(octet_length("text")).over(
        Window.partitionBy("uri", "split").orderBy("line")
    )
    lines_by_block = lines_df.withColumn(
        "block", floor(end_offset / _BLOCK_BYTES)
    ).groupBy("uri", "split", "block")
    return lines_by_block.agg(_concat_ordered_text("line").alias("text")).selectExpr(
        "uri", "struct(split, block) AS place", "text"
    )


def _compute_quote_states(blocks_df: DataFrame) -> DataFrame:
    """Compute whether each block starts and ends inside a quoted field. An unterminated quote does not open a field.

    A block either preserves the quote state, toggles it, or resets it to a fixed value regardless of the starting state.
    The state after a block is therefore determined by the most recent reset and the number of toggles since.
    """
    transitions_df = blocks_df.select(
        "uri",
        "place",
        (~col("text").rlike(_ALL_QUOTES_CLOSED_PATTERN)).alias("opens"),
        (~concat(lit('"'), "text").rlike(_ALL_QUOTES_CLOSED_PATTERN)).alias(
            "stays_open"
        ),
        col("text").rlike(rf'\A{QUOTED_TEXT_PATTERN}"').alias("closes"),
    )
    running_window = "OVER (PARTITION BY uri ORDER BY place)"
    reset_offset_sql = f"coalesce(last(if(opens = stays_open, int(opens) - flips, NULL), true) {running_window}, 0)"
    closed_later_sql = (
        "coalesce(place < max(if(closes, place, NULL)) OVER (PARTITION BY uri), false)"
    )
    return (
        transitions_df.selectExpr(
            "*", f"sum(int(opens AND NOT stays_open)) {running_window} AS flips"
        )
        .selectExpr(
            "uri",
            "place",
            f"({reset_offset_sql} + flips) % 2 = 1 AND {closed_later_sql} AS ends_quoted",
        )
        .selectExpr(
            "*", f"lag(ends_quoted, 1, false) {running_window} AS starts_quoted"
        )
    )


def _find_record_boundaries(blocks_df: DataFrame) -> DataFrame:
    """For each block, compute the number of the ``first_record`` that starts in it, and the count of leading characters
    (``head``) that belong to the previous chunk, which starts at ``earlier_record``."""
    prefix = expr("""if(starts_quoted, '"', '\\n')""")
    suffix = expr("""if(ends_quoted, '"', '')""")
    padded_text = concat(prefix, "text", suffix)
    continuation_length = (
        length(regexp_extract(padded_text, rf"{RECORD_PATTERN}[\r\n]*+", 0)) - 1
    )
    head_length = (
        when(col("records") == 0, length("text"))
        .when(col("starts_quoted"), continuation_length)
        .otherwise(0)
    )
    preceding_window = "OVER (PARTITION BY uri ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        blocks_df.withColumn(
            "records",
            regexp_count(padded_text, lit(RECORD_PATTERN))
            - col("starts_quoted").cast("int"),
        )
        .select("uri", "place", "records", head_length.alias("head"))
        .selectExpr(
            "*", f"coalesce(sum(records) {preceding_window}, 0) AS first_record"
        )
        .selectExpr(
            "*",
            f"coalesce(max(if(records > 0, first_record, NULL)) {preceding_window}, 0) AS earlier_record",
        )
    )


def read_in_chunks(files_df: DataFrame) -> DataFrame | None:
    """Read the files listed by file_id, feed and uri as chunks of complete records. Return ``None`` if there are none.

    Each chunk is a row with its file's file_id, feed and ``header``, its own ``csv_text``, and the number of its
    ``first_record``, where the header is record 0.
    """
    spark = files_df.sparkSession
    file_metadata = files_df.select("file_id", "feed", "uri").toArrow()
    if not len(file_metadata):
        return None
    split_block_sql = """inline(array(struct(earlier_record AS first_record, left(text, head) AS text),
                             struct(first_record, substr(text, head + 1) AS text)))"""
    with scratch_workspace(spark, "blocks") as materialize_temp:
        blocks_df = materialize_temp(
            _read_line_blocks(spark, file_metadata["uri"].unique().to_pylist())
        )
        quote_states_df = prepare_lookup_table(
            materialize_temp(_compute_quote_states(blocks_df))
        )
        boundaries_df = prepare_lookup_table(
            materialize_temp(
                _find_record_boundaries(
                    blocks_df.join(quote_states_df, ["uri", "place"])
                )
            )
        )
        fragments_df = (
            blocks_df.join(boundaries_df, ["uri", "place"])
            .selectExpr("uri", "place", split_block_sql)
            .filter("text != ''")
        )
        chunks_df = materialize(
            fragments_df.groupBy("uri", "first_record").agg(
                _concat_ordered_text("place").alias("csv_text")
            ),
            "parts",
        )
    headers_df = chunks_df.filter("first_record = 0").select(
        "uri", regexp_extract("csv_text", RECORD_PATTERN, 0).alias("header")
    )
    return chunks_df.join(
        prepare_lookup_table(
            headers_df.join(spark.createDataFrame(file_metadata), "uri")
        ),
        "uri",
    ).drop("uri")
