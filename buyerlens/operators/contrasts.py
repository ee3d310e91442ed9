"""Compare the feature statistics of a group of clients against a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, stddev_pop, struct, when

from buyerlens.operators.encoding import CATEGORICAL_FEATURES, SCALED_FEATURES


def _compute_feature_stats(
    master_rows: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and population standard deviation of each numeric feature and each category's 0/1 indicator."""
    stack_args = [f"'{name}', string(NULL), double({name})" for name in SCALED_FEATURES]
    stack_args += [f"'{name}', {name}, double(NULL)" for name in CATEGORICAL_FEATURES]
    share = col("clients") / F.sum("clients").over(
        Window.partitionBy(*group_cols, "feature")
    )
    is_categorical = col("feature").isin(*CATEGORICAL_FEATURES)
    return (
        master_rows.selectExpr(
            *group_cols,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, category, value)",
        )
        .groupBy(*group_cols, "feature", "category")
        .agg(
            count("*").alias("clients"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
        )
        .select(
            *group_cols,
            struct("feature", "category").alias("trait"),
            when(is_categorical, share).otherwise(col("mean")).alias("mean"),
            when(is_categorical, sqrt(share * (1 - share)))
            .otherwise(col("deviation"))
            .alias("deviation"),
        )
    )


def compute_feature_drift(training_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compare each feature's mean, or each category's share, between training clients and new clients.

    ``shift`` is the difference in units of the training standard deviation. It is null when there was no variance in
    training, such as for a category flagged ``is_unseen``.
    """
    baseline = _compute_feature_stats(training_rows).withColumnRenamed(
        "mean", "training"
    )
    is_categorical = f"trait.feature IN {CATEGORICAL_FEATURES}"
    return (
        baseline.join(
            _compute_feature_stats(new_rows).drop("deviation"), "trait", "full"
        )
        .selectExpr(
            "trait.*",
            f"if({is_categorical}, coalesce(training, 0), training) AS training_mean",
            f"if({is_categorical}, coalesce(mean, 0), mean) AS new_mean",
            "deviation",
            f"{is_categorical} AND training IS NULL AS is_unseen",
        )
        .withColumn("shift", expr("try_divide(new_mean - training_mean, deviation)"))
        .drop("deviation")
    )


def compare_segment_features(segmented: DataFrame) -> DataFrame:
    """Compare each segment's feature means and category shares with those of all segmented clients.

    ``effect`` is the difference in units of the overall standard deviation, so the largest absolute effects identify a
    segment's distinguishing features. Categories absent from a segment have no row.
    """
    overall = _compute_feature_stats(segmented).withColumnRenamed(
        "mean", "overall_mean"
    )
    per_segment = _compute_feature_stats(segmented, ["segment_name"]).drop("deviation")
    return per_segment.join(overall, "trait").selectExpr(
        "segment_name",
        "trait.*",
        "mean AS segment_mean",
        "overall_mean",
        "try_divide(mean - overall_mean, deviation) AS effect",
    )
