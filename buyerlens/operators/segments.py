"""Segment-level summary statistics for the full client base."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
)

from buyerlens.functions.formatting import percent_of, round_like_numpy
from buyerlens.operators import tallies

UNASSIGNED = "Unassigned"

# Decimal places for each metric in the published summary.
SUMMARY_DECIMALS = {
    "avg_age": 2,
    "pct_investment": 1,
    "pct_loan": 1,
    "avg_satisfaction": 2,
    "avg_investment": 2,
    "avg_properties": 2,
}
SILHOUETTE_DECIMALS = 4


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Compute each segment's rounded means and most common origins. ``buyers`` counts clients with a non-null id."""
    group_cols = ["segment_id", "segment_name"]
    return tallies.describe(
        tallies.tally_clients(segmented, [*group_cols, *tallies.MODE_COLUMNS.values()]),
        group_cols,
    ).select(
        *group_cols,
        col("identified").alias("buyers"),
        *(
            round_like_numpy(col(name), decimals).alias(name)
            for name, decimals in SUMMARY_DECIMALS.items()
        ),
        *tallies.MODE_COLUMNS,
    )


def compute_segment_profiles(segmented: DataFrame) -> DataFrame:
    """Compute each segment's mean investment (in thousands), mean satisfaction and loan rate."""
    return (
        tallies.tally_clients(segmented, ["segment_name"])
        .groupBy("segment_name")
        .agg(*tallies.profile_measures())
    )


def compute_segment_shares(
    client_aggregates: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each segment's buyer count, percentage share and size rank per group from ``tally_clients`` output."""
    group_window = Window.partitionBy(*group_cols)
    return (
        client_aggregates.groupBy(*group_cols, "segment_name")
        .agg(tallies.buyer_count())
        .withColumns(
            {
                "share_pct": percent_of(
                    col("buyers"), F.sum("buyers").over(group_window)
                ),
                "size_rank": row_number().over(
                    group_window.orderBy(desc("buyers"), "segment_name")
                ),
            }
        )
    )


def compute_segment_distribution(segmented: DataFrame) -> DataFrame:
    """Compute the distribution of clients across segments."""
    return compute_segment_shares(tallies.tally_clients(segmented, ["segment_name"]))


def build_metrics_document(
    segmented: DataFrame,
    summary: DataFrame,
    optimal_k: int | None,
    silhouette: float | None,
) -> DataFrame:
    """Return one row with the model's quality metrics and an array of segment summaries sorted by segment id."""
    trained_k, total_clients = segmented.selectExpr(
        "count(DISTINCT cluster)", "count(*)"
    ).first()
    return summary.agg(
        lit(optimal_k).cast("int").alias("optimal_k_silhouette"),
        lit(trained_k).cast("int").alias("trained_k"),
        F.round(lit(silhouette).cast("double"), SILHOUETTE_DECIMALS).alias(
            "silhouette_k4"
        ),
        lit(total_clients).cast("bigint").alias("total_clients"),
        sort_array(collect_list(struct(*summary.columns))).alias("segments"),
    )


def compute_segment_migration(clients: DataFrame) -> DataFrame:
    """Aggregate client count and investment by ``from_segment`` (nulls become 'Unassigned') and ``to_segment``."""
    share_pct = percent_of(
        col("clients"), F.sum("clients").over(Window.partitionBy("from_segment"))
    )
    return (
        clients.fillna(UNASSIGNED, ["from_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("clients"),
            F.sum("total_investment").alias("total_investment"),
        )
        .withColumn("share_pct", share_pct)
    )
