"""Market analyses that inform marketing, financing offers and product recommendations.

Shares and ranks use window functions over data already aggregated to one row per combination of categories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    trunc,
    try_divide,
)

from buyerlens.functions.formatting import percent_of
from buyerlens.operators.listings import sum_money, get_sold_listings
from buyerlens.operators.segments import UNASSIGNED

MIX_ATTRIBUTES = (
    "client_type",
    "acquisition_purpose",
    "loan_applied",
    "country",
    "region",
)


def _percent_of_group(column: str, *group_cols: str) -> Column:
    return percent_of(col(column), F.sum(column).over(Window.partitionBy(*group_cols)))


def compute_client_mix(master: DataFrame) -> DataFrame:
    """Compute buyer count, spending and satisfaction for each value of ``MIX_ATTRIBUTES`` in a single scan."""
    metric_cols = [
        "num_properties",
        "total_investment",
        "satisfaction_score",
        "avg_sale_price",
    ]
    avg_exprs = {
        "avg_properties": "avg(num_properties)",
        "avg_investment": "avg(total_investment)",
        "avg_satisfaction": "avg(satisfaction_score)",
        "avg_unit_price": "avg(avg_sale_price) FILTER (WHERE num_properties > 0)",
    }
    return (
        master.unpivot(
            metric_cols, list(MIX_ATTRIBUTES), "attribute", "attribute_value"
        )
        .groupBy("attribute", "attribute_value")
        .agg(
            count("*").alias("buyers"),
            *(expr(expression).alias(name) for name, expression in avg_exprs.items())
        )
        .withColumn("share_pct", _percent_of_group("buyers", "attribute"))
        .select("attribute", "attribute_value", "buyers", "share_pct", *avg_exprs)
    )


def compute_loan_demand_by_age(segmented: DataFrame) -> DataFrame:
    """Aggregate loan applications by segment and age decade, including the number of imputed ages."""
    return segmented.groupBy(
        "segment_name", expr("int(floor(age / 10) * 10) AS age_decade")
    ).agg(
        expr("count(*) AS buyers"),
        expr("count_if(date_of_birth IS NULL) AS imputed_ages"),
        expr("sum(loan_applied_flag) AS loan_applicants"),
        percent_of(F.sum("loan_applied_flag"), count("*")).alias("loan_rate"),
        expr(
            "avg(total_investment) FILTER (WHERE loan_applied_flag = 1) AS avg_applicant_investment"
        ),
    )


def _join_segments(
    buyer_totals: DataFrame, segmented: DataFrame, how: str
) -> DataFrame:
    """Add each buyer's segment. Listings must be pre-aggregated by buyer so that bulk buyers don't skew the join."""
    client_segments = segmented.selectExpr("client_id AS client_ref", "segment_name")
    return buyer_totals.join(client_segments.hint("merge"), "client_ref", how)


def compute_unit_preferences(
    segmented: DataFrame, raw_listings: DataFrame
) -> DataFrame:
    """Aggregate sales by segment and unit category, and flag each segment's most purchased non-null category."""
    buyer_totals = (
        get_sold_listings(raw_listings)
        .groupBy("client_ref", "unit_category")
        .agg(
            count("*").alias("sold_rows"),
            sum_money("sale_price").alias("spent"),
            count("sale_price").alias("priced"),
        )
    )
    total_price = sum_money("spent").cast("double")
    segment_window = Window.partitionBy("segment_name")
    preference_window = segment_window.orderBy(
        isnull("unit_category"), desc("sold_rows"), "unit_category"
    )
    return (
        _join_segments(buyer_totals, segmented, "inner")
        .groupBy("segment_name", "unit_category")
        .agg(
            F.sum("sold_rows").alias("sold_rows"),
            count("*").alias("buyers"),
            total_price.alias("total_price"),
            try_divide(total_price, F.sum("priced")).alias("avg_price"),
        )
        .withColumns(
            {
                "share_pct": _percent_of_group("sold_rows", "segment_name"),
                "is_preferred": (row_number().over(preference_window) == 1)
                & isnotnull("unit_category"),
            }
        )
    )


def compute_regional_density(segmented: DataFrame) -> DataFrame:
    """Rank each segment's regions by buyer count, with its regional density and the lift over its overall density."""
    segment_window = Window.partitionBy("segment_name")
    overall_density = percent_of(
        F.sum("buyers").over(segment_window), lit(segmented.count())
    )
    return (
        segmented.groupBy("segment_name", "country", "region")
        .agg(
            count("*").alias("buyers"),
            F.sum("total_investment").alias("total_investment"),
        )
        .withColumn("density_pct", _percent_of_group("buyers", "country", "region"))
        .withColumns(
            {
                "lift": col("density_pct") / overall_density,
                "place_rank": row_number().over(
                    segment_window.orderBy(desc("buyers"), "country", "region")
                ),
            }
        )
    )


def merge_monthly_sales(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates in the ``aggregate_monthly_sales`` format into one row per segment and month."""
    return totals.groupBy("segment_name", "sale_month").agg(
        F.sum("sold_rows").alias("sold_rows"),
        sum_money("total_price").alias("total_price"),
        F.max("max_price").alias("max_price"),
    )


def aggregate_monthly_sales(segmented: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Aggregate sales by segment and month using exact sums. Buyers without a segment are labelled 'Unassigned'."""
    buyer_totals = (
        get_sold_listings(raw_listings)
        .groupBy("client_ref", trunc("transaction_date", "month").alias("sale_month"))
        .agg(
            count("*").alias("sold_rows"),
            sum_money("sale_price").alias("total_price"),
            F.max("sale_price").alias("max_price"),
        )
    )
    return merge_monthly_sales(
        _join_segments(buyer_totals, segmented, "left").fillna(
            UNASSIGNED, ["segment_name"]
        )
    )
