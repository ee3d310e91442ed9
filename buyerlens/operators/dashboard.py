"""Tables for the dashboard's four tabs, computed for all views at once.

``aggregates_df`` is the output of ``filters.aggregate_for_views``. A view that matches no clients produces no rows,
except in the two reports that also take ``views_df``.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from buyerlens.functions.formatting import (
    format_count,
    format_decimal,
    format_dollars,
    percent_of,
    format_percent,
    round_like_numpy,
)
from buyerlens.operators import tallies
from buyerlens.operators.filters import FILTER_COLUMNS, options, join_matching_views
from buyerlens.operators.segments import compute_segment_shares

# Bounds and default for the number of regions shown.
MIN_TOP_REGIONS = 5
MAX_TOP_REGIONS = 15
DEFAULT_TOP_REGIONS = 10
MAX_MEMBERS_SHOWN = 50
MISSING_VALUE_TEXT = "N/A"

METRIC_LABELS = {
    "avg_investment_k": "Avg Investment ($K)",
    "avg_satisfaction": "Avg Satisfaction",
    "loan_rate": "Loan Rate (%)",
}
INSIGHT_MEASURES = (
    "avg_age",
    "pct_investment",
    "pct_loan",
    "avg_satisfaction",
    "avg_investment",
)
MEMBER_COLUMNS = (
    "client_id",
    "client_type",
    "country",
    "region",
    "acquisition_purpose",
    "total_investment",
    "num_properties",
    "satisfaction_score",
    "loan_applied",
)


def _count_by(aggregates_df: DataFrame, *columns: str) -> DataFrame:
    return aggregates_df.groupBy("view_id", *columns).agg(tallies.buyer_count())


def _rank_in_view(*order: Column | str) -> Column:
    return row_number().over(Window.partitionBy("view_id").orderBy(*order))


# Overview


def headline_metrics(
    aggregates_df: DataFrame, views_df: DataFrame, metrics: Row
) -> DataFrame:
    """Return buyer and segment counts per view, along with the model's stored quality metrics."""
    counts_df = (
        _count_by(aggregates_df, "segment_name")
        .groupBy("view_id")
        .agg(F.sum("buyers").alias("total_buyers"), F.count("*").alias("segments"))
    )
    quality_columns = {
        "silhouette_k4": lit(metrics.silhouette_k4).cast("double"),
        "optimal_k_silhouette": lit(metrics.optimal_k_silhouette).cast("int"),
    }
    return (
        views_df.select("view_id")
        .join(counts_df, "view_id", "left")
        .fillna(0)
        .withColumns(quality_columns)
    )


def segment_distribution(aggregates_df: DataFrame) -> DataFrame:
    """Return segment sizes per view, with each segment's position in the insight panel's alphabetical list."""
    return compute_segment_shares(aggregates_df, ["view_id"]).withColumn(
        "option_position", _rank_in_view("segment_name")
    )


def profile_metrics(aggregates_df: DataFrame) -> DataFrame:
    """Return three labelled metrics per view and segment, in long format for a grouped chart."""
    group_keys = ["view_id", "segment_name"]
    profiles_df = aggregates_df.groupBy(*group_keys).agg(*tallies.profile_measures())
    metric_columns = [col(name).alias(label) for name, label in METRIC_LABELS.items()]
    return profiles_df.unpivot(group_keys, metric_columns, "metric", "value")


# Investor behaviour


def behavior_metrics(aggregates_df: DataFrame) -> DataFrame:
    """Aggregate spending, investment purpose, loan use and satisfaction per view and segment."""
    return aggregates_df.groupBy("view_id", "segment_name").agg(
        *tallies.behavior_measures()
    )


def buyers_by_purpose(aggregates_df: DataFrame) -> DataFrame:
    """Count buyers per view, segment and non-null acquisition purpose."""
    return _count_by(
        aggregates_df.filter("acquisition_purpose IS NOT NULL"),
        "segment_name",
        "acquisition_purpose",
    )


# Geography


def _top_regions(aggregates_df: DataFrame) -> DataFrame:
    """Return each view's largest regions, with their rank and buyer counts per segment (at most four segments)."""
    clamped_top_n = f"least(greatest(coalesce(top_n, {DEFAULT_TOP_REGIONS}), {MIN_TOP_REGIONS}), {MAX_TOP_REGIONS})"
    return (
        _count_by(aggregates_df, "top_n", "region", "segment_name")
        .groupBy("view_id", "top_n", "region")
        .agg(
            expr("sum(buyers) AS total_buyers"),
            expr("collect_list(struct(segment_name, buyers)) AS segments"),
        )
        .withColumn("region_rank", _rank_in_view(desc("total_buyers"), "region"))
        # The constant bound lets Spark drop the small regions before the shuffle.
        .filter(f"region_rank <= {MAX_TOP_REGIONS} AND region_rank <= {clamped_top_n}")
    )


def _top_region_segments(aggregates_df: DataFrame) -> DataFrame:
    share = round_like_numpy(percent_of(col("buyers"), col("total_buyers")), 1)
    return (
        _top_regions(aggregates_df)
        .selectExpr("*", "inline(segments)")
        .withColumn("share_pct", share)
    )


def rank_top_regions(aggregates_df: DataFrame) -> DataFrame:
    """Rank each view's top regions by buyer count, both descending and (for the bar chart) ascending."""
    return _top_regions(aggregates_df).select(
        "view_id",
        "region",
        col("total_buyers").alias("buyers"),
        "region_rank",
        _rank_in_view(desc("region_rank")).alias("chart_order"),
    )


def region_shares(aggregates_df: DataFrame) -> DataFrame:
    """Return each segment's buyer count and share, rounded to one decimal, in each of a view's top regions."""
    return _top_region_segments(aggregates_df).select(
        "view_id", "region", "segment_name", "buyers", "share_pct"
    )


def top_segment_by_region(aggregates_df: DataFrame) -> DataFrame:
    """Return the largest segment in each of a view's top regions, breaking ties by segment name."""
    rank = row_number().over(
        Window.partitionBy("view_id", "region").orderBy(desc("buyers"), "segment_name")
    )
    return (
        _top_region_segments(aggregates_df)
        .withColumn("segment_rank", rank)
        .filter("segment_rank = 1")
        .select(
            "view_id",
            "region",
            "total_buyers",
            col("segment_name").alias("leading_segment"),
            format_percent(col("share_pct")).alias("leading_share_pct"),
            col("region_rank").alias("position"),
        )
    )


def buyers_by_country(aggregates_df: DataFrame) -> DataFrame:
    """Count buyers per view, country and segment."""
    return _count_by(aggregates_df, "country", "segment_name")


# Segment insights


def _filter_chosen_segment(df: DataFrame) -> DataFrame:
    return df.filter("chosen_segment IS NULL OR chosen_segment = segment_name")


def _filter_first_segment(df: DataFrame) -> DataFrame:
    first_segment = F.min("segment_name").over(Window.partitionBy("view_id"))
    return (
        df.withColumn("picked", first_segment)
        .filter("segment_name = picked")
        .drop("picked")
    )


def _count_selected_segment_by(aggregates_df: DataFrame, column: str) -> DataFrame:
    """Count buyers by ``column`` in each view's selected segment: ``chosen_segment``, or the first by name if null."""
    return _filter_first_segment(
        _count_by(_filter_chosen_segment(aggregates_df), "segment_name", column)
    )


def segment_insights(aggregates_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Return unrounded statistics for each view's selected segment. Requires the referral_channel dimension."""
    stats_df = _filter_first_segment(
        tallies.describe(
            _filter_chosen_segment(aggregates_df), ["view_id", "segment_name"]
        )
    )
    return (
        views_df.select("view_id", "chosen_segment")
        .join(stats_df, "view_id", "left")
        .withColumn("segment_name", coalesce("chosen_segment", "segment_name"))
        .select(
            "view_id",
            "segment_name",
            "buyers",
            *INSIGHT_MEASURES,
            *tallies.MODE_COLUMNS,
        )
        .fillna({"buyers": 0} | dict.fromkeys(tallies.MODE_COLUMNS, MISSING_VALUE_TEXT))
    )


def format_insight_cards(aggregates_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Format the metrics of each non-empty insight for display. Requires the referral_channel dimension."""
    stats_df = tallies.describe(
        aggregates_df, ["view_id", "chosen_segment", "segment_name"]
    )
    with_totals_df = stats_df.withColumn(
        "total_buyers", F.sum("buyers").over(Window.partitionBy("view_id"))
    )
    return _filter_first_segment(_filter_chosen_segment(with_totals_df)).select(
        "view_id",
        "segment_name",
        "buyers",
        format_count(col("total_buyers")).alias("total_buyers"),
        format_decimal(col("avg_age"), 1).alias("avg_age"),
        format_dollars(col("avg_investment")).alias("avg_investment"),
        format_decimal(col("avg_satisfaction"), 2).alias("avg_satisfaction"),
        format_percent(col("pct_investment")).alias("pct_investment"),
        format_percent(col("pct_loan")).alias("pct_loan"),
        *extra_columns,
    )


def build_card_rows(aggregates_df: DataFrame) -> DataFrame:
    """Unpivot each non-empty insight into one display row per card. Requires the referral_channel dimension."""
    cards_df = format_insight_cards(aggregates_df, *tallies.MODE_COLUMNS).withColumn(
        "buyers", col("buyers").cast("string")
    )
    unpivoted_df = cards_df.unpivot("view_id", None, "item", "display_text")
    return unpivoted_df.selectExpr("view_id", "item", "0 AS position", "display_text")


def build_choice_rows(
    unfiltered_aggregates_df: DataFrame, aggregates_df: DataFrame
) -> DataFrame:
    """Return display rows for each view's segment options, plus the filter options and the number of buyers loaded,
    which have a null view_id."""
    loaded_buyers = format_count(coalesce(F.sum("buyers"), lit(0)))
    global_rows_df = options(unfiltered_aggregates_df).union(
        unfiltered_aggregates_df.select(lit("loaded_buyers"), lit(0), loaded_buyers)
    )
    segments_df = aggregates_df.select("view_id", "segment_name").distinct()
    return segments_df.select(
        "view_id",
        lit("segment_option").alias("item"),
        (_rank_in_view("segment_name") - 1).alias("position"),
        col("segment_name").alias("display_text"),
    ).union(global_rows_df.select(lit(None), "*"))


def referral_breakdown(aggregates_df: DataFrame) -> DataFrame:
    """Rank referral channels in each view's selected segment, largest first. Requires the referral_channel dimension."""
    channels_df = _count_selected_segment_by(
        aggregates_df, "referral_channel"
    ).withColumnRenamed("referral_channel", "channel")
    return channels_df.withColumn("position", _rank_in_view(desc("buyers"), "channel"))


def loan_breakdown(aggregates_df: DataFrame) -> DataFrame:
    """Return counts and shares by non-null loan_applied in each view's selected segment. Requires that dimension."""
    share = percent_of(
        col("buyers"), F.sum("buyers").over(Window.partitionBy("view_id"))
    )
    return (
        _count_selected_segment_by(aggregates_df, "loan_applied")
        .filter("loan_applied IS NOT NULL")
        .withColumn("share_pct", share)
    )


def first_segment_members(
    segmented_df: DataFrame, views_df: DataFrame, count: int = MAX_MEMBERS_SHOWN
) -> DataFrame:
    """Return the first ``count`` clients, in file order, of each view's selected segment.

    Only the first ``count`` rows per combination of filter values and segment can qualify. The rest are dropped before
    the shuffle, which avoids sorting all of a view's clients.
    """
    combination_rank = row_number().over(
        Window.partitionBy(*FILTER_COLUMNS, "segment_name").orderBy("row_ord")
    )
    candidates_df = (
        segmented_df.select(
            "row_ord",
            "segment_name",
            *MEMBER_COLUMNS,
            combination_rank.alias("position"),
        )
        .filter(f"position <= {count}")
        .drop("position")
    )
    ranked_df = (
        _filter_chosen_segment(join_matching_views(candidates_df, views_df))
        .withColumn("position", _rank_in_view("segment_name", "row_ord"))
        .filter(f"position <= {count}")
    )
    return _filter_first_segment(ranked_df).select(
        "view_id", "position", *MEMBER_COLUMNS
    )
