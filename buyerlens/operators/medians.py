"""Compute exact column medians.

Spark's ``median`` collects every distinct value in one task, and ``percentile_approx`` is not exact. This module builds
a histogram of value counts first, which reduces ages and scores to thousands of rows regardless of the number of
clients. High-cardinality columns fall back to a distributed sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr

from buyerlens.support import bounded
from buyerlens.support.ranking import add_running_total
from buyerlens.support.scratch import materialize


@dataclass(frozen=True)
class MedianStats:
    """A column's median and its non-null and null counts.

    The median is the mean of the two middle values for an even count, and ``None`` if there are no non-null values.
    """

    value: float | None
    known: int
    missing: int


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, MedianStats]:
    """Compute the exact medians of the given double columns from a histogram built in a single scan."""
    histogram = (
        df.unpivot([], list(columns), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    rows = (
        histogram.limit(bounded.MAX_SMALL_ROWS + 1)
        .groupBy("measure")
        .agg(
            *_count_aggregates(),
            expr("percentile(value, 0.5, count) AS value"),
            expr("count(*) AS distinct_values")
        )
        .collect()
    )
    if sum(row.distinct_values for row in rows) > bounded.MAX_SMALL_ROWS:
        rows = _compute_medians_by_sorting(
            materialize(histogram, "histogram")
        ).collect()
    stats_by_column = {
        row.measure: MedianStats(row.value, row.known, row.missing) for row in rows
    }
    return {
        column: stats_by_column.get(column, MedianStats(None, 0, 0))
        for column in columns
    }


def _count_aggregates() -> list[Column]:
    return [
        expr("sum(nvl2(value, count, 0)) AS known"),
        expr("sum(nvl2(value, 0, count)) AS missing"),
    ]


def _compute_medians_by_sorting(histogram: DataFrame) -> DataFrame:
    counts = histogram.groupBy("measure").agg(*_count_aggregates())
    # Average the one or two values whose cumulative count range includes the midpoint.
    medians = (
        add_running_total(
            histogram.dropna(), "measure", ["value"], col("count"), "reached"
        )
        .join(counts, "measure")
        .filter("2 * reached >= known AND 2 * (reached - count) <= known")
        .groupBy("measure")
        .agg(avg("value").alias("value"))
    )
    return counts.join(medians, "measure", "left")
