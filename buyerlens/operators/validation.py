"""Metrics for comparing clusterings of the same clients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    every,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from buyerlens.operators.centroids import compute_inertia
from buyerlens.operators.points import Points
from buyerlens.operators.silhouette_estimate import estimate_silhouettes
from buyerlens.support.bounded import create_local_dataframe, prepare_lookup_table


def rank_labellings(points: Points, labellings: Sequence[str]) -> DataFrame:
    """Return one row per label column: labelling, clients, k, silhouette and is_best.

    The best labelling has the highest silhouette; ties are broken by smaller k, then by name.
    """
    scores = (
        estimate_silhouettes(points, labellings, per_cluster=False)
        .groupBy("labelling")
        .agg(
            F.sum("clients").alias("clients"),
            count("*").cast("int").alias("k"),
            F.max("overall_silhouette").alias("silhouette"),
        )
    )
    all_labellings = create_local_dataframe(
        points.table.sparkSession, [(name,) for name in labellings], "labelling string"
    )
    # An unpartitioned window is safe here: there is only one row per labelling.
    rank = row_number().over(Window.orderBy(desc("silhouette"), "k", "labelling"))
    return (
        all_labellings.join(scores, "labelling", "left")
        .fillna(0, ["clients", "k"])
        .withColumn("is_best", (rank == 1) & isnotnull("silhouette"))
    )


def compute_labelling_inertias(points: Points, labellings: Sequence[str]) -> DataFrame:
    """Return the total inertia of each label column that has at least one non-null label."""
    labelled = points.table.unpivot(
        "features", list(labellings), "labelling", "cluster"
    ).filter("cluster IS NOT NULL")
    return (
        compute_inertia(labelled, ["labelling", "cluster"])
        .groupBy("labelling")
        .agg(F.sum("inertia").alias("inertia"))
    )


def add_label_agreement(
    clients: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Add agreement metrics for two non-null label columns, computed from their contingency table.

    ``pair_clients`` counts the clients with the same label pair. ``agrees`` is true if the second label is the mode
    within the first (lowest label on ties). ``adjusted_rand`` is the adjusted Rand index (Hubert and Arabie, 1985).
    """
    global_window = Window.partitionBy()
    cell_count = col("pair_clients").cast("double")

    def count_pairs(size_col: str) -> Column:
        return F.sum(cell_count * (col(size_col) - 1) / 2).over(global_window)

    joint_pairs, first_pairs, second_pairs, total_pairs = map(
        count_pairs, ("pair_clients", "first_size", "second_size", "total")
    )
    expected = try_divide(first_pairs * second_pairs, total_pairs)
    is_identical = every(
        (cell_count == col("first_size")) & (cell_count == col("second_size"))
    ).over(global_window)
    ari = when(is_identical, 1.0).otherwise(
        (joint_pairs - expected) / ((first_pairs + second_pairs) / 2 - expected)
    )
    contingency = (
        clients.groupBy(first_col, second_col)
        .agg(count("*").alias("pair_clients"))
        .withColumns(
            {
                "first_size": F.sum(cell_count).over(Window.partitionBy(first_col)),
                "second_size": F.sum(cell_count).over(Window.partitionBy(second_col)),
                "total": F.sum(cell_count).over(global_window),
                "agrees": row_number().over(
                    Window.partitionBy(first_col).orderBy(
                        desc("pair_clients"), second_col
                    )
                )
                == 1,
            }
        )
        .select(
            first_col, second_col, "pair_clients", "agrees", ari.alias("adjusted_rand")
        )
    )
    joined = clients.join(prepare_lookup_table(contingency), [first_col, second_col])
    return joined.select(*clients.columns, "pair_clients", "agrees", "adjusted_rand")
