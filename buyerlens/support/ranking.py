"""Skew-resistant running totals and row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from buyerlens.schema import quote_column_name
from buyerlens.support.scratch import materialize


def add_running_total(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each non-null ``group_col`` value, including the current row.

    A plain window processes a whole group in one task. Instead, the rows are range-partitioned into roughly equal
    sizes, and each partition is summed independently and offset by the totals of the preceding partitions.
    """
    partitioned_df = df.withColumn("_weight", weight).repartitionByRange(
        group_col, *order
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )

    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            group_col,
            "_range",
            coalesce(F.sum("_weight").over(offset_window), lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum("_weight").over(running_window)
    return partitioned_df.join(offsets_df, [group_col, "_range"]).select(
        *map(quote_column_name, df.columns), running_total.alias(output_col)
    )


def numbered(
    df: DataFrame, group_col: str, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each non-null ``group_col`` value, without sending a whole group to one task."""
    return add_running_total(df, group_col, order, lit(1), output_col)
