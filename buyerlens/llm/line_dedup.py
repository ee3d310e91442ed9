"""Deduplicate repeated runs of lines with a suffix array, keeping the first occurrence. No Python runs on executors.

Text is split on line feeds, and lines are matched exactly using a 128-bit hash. The corpus is ordered by key (nulls
first), then by line number. Rows are treated as the same document only if both their key and their text match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from buyerlens.llm.suffix_array import lcp_intervals, sort_suffixes
from buyerlens.llm.tables import (
    document_identity,
    with_ordered_id,
    null_safe_join,
    with_lookup,
)
from buyerlens.support.scratch import Materializer, materialize, scratch_workspace


def build_line_suffixes(
    docs: DataFrame, key: str, text: str, store: Materializer
) -> DataFrame:
    """Return the lines that occur more than once, with each line's id in ``symbol``.

    A repeated run cannot span a unique line, so ``remaining`` counts the lines up to the next unique line or the end of
    the document. ``chars`` is the line length (0 if blank), and ``chars_so_far`` is its running total per document.
    """
    texts_df = docs.select(
        document_identity(key, text).alias("doc"), col(text).alias("text")
    )
    lines_df = texts_df.select(
        "doc", posexplode(split("text", "\n")).alias("line", "content")
    )
    hash_cols = {"low": xxhash64("content"), "high": xxhash64(lit(1), "content")}
    char_count = when(col("content").rlike(r"\S"), length("content")).otherwise(0)
    lines_df = store(
        lines_df.withColumns(hash_cols | {"chars": char_count}).drop("content")
    )

    duplicates_df = (
        lines_df.groupBy(*hash_cols).count().filter("count > 1").drop("count")
    )
    symbols_df = (
        null_safe_join(
            lines_df,
            with_ordered_id(duplicates_df, list(hash_cols), "symbol"),
            list(hash_cols),
        )
        .drop(*hash_cols)
        .distinct()
    )
    doc_window = Window.partitionBy("doc").orderBy("line")
    symbols_df = symbols_df.withColumns(
        {
            "stretch": col("line") - row_number().over(doc_window),
            "chars_so_far": F.sum("chars").over(doc_window),
        }
    )
    remaining = (
        F.max("line").over(Window.partitionBy("doc", "stretch")) - col("line") + 1
    )
    return store(symbols_df.withColumn("remaining", remaining).drop("stretch"))


def _find_repeated_runs(
    docs: DataFrame, min_lines: int, min_chars: int, key: str, text: str
) -> DataFrame:
    with scratch_workspace(docs.sparkSession, "suffixes") as store:
        suffixes_df = build_line_suffixes(docs, key, text, store)
        repeats_df = lcp_intervals(*sort_suffixes(suffixes_df, store), store)

        # Every line in a repeat also starts a repeat, so this table has rows for each run's first and last lines.
        repeats_df = store(
            repeats_df.join(
                suffixes_df.select("doc", "line", "chars", "chars_so_far"),
                ["doc", "line"],
            )
        )
        ends_df = repeats_df.select(
            "doc", col("line").alias("last"), col("chars_so_far").alias("chars_at_end")
        )
        is_maximal = (
            row_number().over(Window.partitionBy("doc", "last").orderBy("line")) == 1
        )
        runs_df = (
            repeats_df.withColumn("last", expr("line + depth - 1"))
            .join(ends_df, ["doc", "last"])
            .withColumns(
                {
                    "maximal": is_maximal,
                    "chars": expr("chars_at_end - chars_so_far + chars"),
                }
            )
            .filter(
                col("maximal")
                & (col("depth") >= min_lines)
                & (col("chars") >= min_chars)
            )
        )
        run_struct = struct(
            col("line").alias("first_line"),
            col("depth").alias("lines"),
            col("earliest.doc.key").alias("source_key"),
            col("earliest.line").alias("source_line"),
        )
        return materialize(
            runs_df.groupBy("doc").agg(
                sort_array(collect_list(run_struct)).alias("runs")
            ),
            "runs",
        )


def _lines_outside_runs(text: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. Runs must be sorted, and may overlap but not contain one another."""

    def extract_gaps(lines: Column) -> Column:
        starts = array_prepend(
            transform(runs, lambda run: run["first_line"] + run["lines"]), 0
        )
        ends = array_append(runs["first_line"], size(lines))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
        return flatten(segments)

    # Bind the lines to a lambda argument so the text is split once rather than once per gap.
    return transform(array(split(text, "\n")), extract_gaps)[0]


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 1,
    key: str = "doc_id",
    text: str = "text",
    runs: str = "deleted_runs",
) -> DataFrame:
    """Remove from each text every run of lines that also starts at an earlier position in the corpus.

    By default, any repeated run containing a non-whitespace character is removed, however short. Runs of only blank
    lines are kept because they separate paragraphs. A run must have at least ``min_lines`` lines and ``min_chars``
    characters in total, excluding line feeds and blank lines; ``min_chars=0`` removes blank runs too.

    The first occurrence of every line is kept. The column named by ``runs`` lists the maximal runs removed, each with
    ``first_line`` (zero-based), ``lines``, and the ``source_key`` and ``source_line`` of its first occurrence.

    A text becomes empty if all its lines are removed. Null and empty texts are unchanged, and rows with the same key
    and text get the same result.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        doc_runs = match["runs"]
        deduped = when(doc_runs.isNull(), col(text)).otherwise(
            array_join(_lines_outside_runs(col(text), doc_runs), "\n")
        )
        return {text: deduped, runs: coalesce(doc_runs, array())}

    runs_df = _find_repeated_runs(docs, min_lines, min_chars, key, text)
    return with_lookup(
        docs, document_identity(key, text), runs_df, build_output_columns
    )
