"""Parse the raw listing feed into typed rows and aggregate them into one purchase portfolio per buyer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnotnull,
    lit,
    sort_array,
    try_divide,
)

from buyerlens.functions.keys import client_key, client_id_from_key
from buyerlens.functions.parsing import (
    DEFAULT_DATE_FORMATS,
    parse_date,
    parse_money,
    parse_number,
)
from buyerlens.functions.text import (
    nullify_tokens,
    is_null_token,
    equals_ignore_case,
    title_case,
)
from buyerlens.schema import REQUIRED_LISTING_COLUMNS, normalize_and_validate_columns

SOLD_STATUS = "Sold"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def normalize_listing_feed(raw_listings_df: DataFrame) -> DataFrame:
    """Normalise the raw listings' column names and validate that the required columns are present."""
    return normalize_and_validate_columns(
        raw_listings_df, REQUIRED_LISTING_COLUMNS, "listing"
    )


def parse_listings(
    raw_listings_df: DataFrame, date_formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> DataFrame:
    """Parse each listing's price, area and date, and normalise its categorical columns. No rows are dropped."""
    feed_df = normalize_listing_feed(raw_listings_df)
    return feed_df.withColumns(
        {
            "listing_id": nullify_tokens("listing_id"),
            "tower": (
                nullify_tokens("tower")
                if "tower" in feed_df.columns
                else lit(None).cast("string")
            ),
            "client_ref": nullify_tokens("client_ref"),
            "listing_status": title_case(nullify_tokens("listing_status")),
            "unit_category": title_case(nullify_tokens("unit_category")),
            # Null tokens never parse as numbers or dates, so these three columns need no null-token check.
            "sale_price": parse_money(col("sale_price").cast("string")),
            "floor_area_sqft": parse_number(col("floor_area_sqft").cast("string")),
            "transaction_date": parse_date(
                col("transaction_date").cast("string"), date_formats
            ),
        }
    )


def get_sold_listings(raw_listings_df: DataFrame) -> DataFrame:
    """Return the parsed listings that are sold and have a buyer reference. Duplicate rows are kept."""
    feed_df = normalize_listing_feed(raw_listings_df)
    # The null check on the raw column is pushed down to the file scan.
    has_buyer = isnotnull("client_ref") & ~is_null_token("client_ref")
    return parse_listings(
        feed_df.filter(
            has_buyer & equals_ignore_case(col("listing_status"), SOLD_STATUS)
        )
    )


def sum_money(column: str) -> Column:
    """Return the exact sum of a money column, or 0 if all values are null."""
    return coalesce(F.sum(column), lit(0)).cast(MONEY_TOTAL_TYPE)


def aggregate_purchase_totals(raw_listings_df: DataFrame) -> DataFrame:
    """Aggregate purchase sums and counts per buyer. Unlike means, these can be merged across batches."""
    return (
        get_sold_listings(raw_listings_df)
        .groupBy(client_key("client_ref"))
        .agg(
            count("listing_id").alias("num_properties"),
            sum_money("sale_price").alias("price_sum"),
            count("sale_price").alias("price_count"),
            F.max("sale_price").alias("price_max"),
            F.sum("floor_area_sqft").alias("area_sum"),
            count("floor_area_sqft").alias("area_count"),
            collect_set("unit_category").alias("categories"),
        )
    )


def merge_purchase_totals(totals_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge ``aggregate_purchase_totals`` output from several batches into one row per buyer, plus any ``extra_aggs``."""
    return totals_df.groupBy("client_key").agg(
        F.sum("num_properties").alias("num_properties"),
        sum_money("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.max("price_max").alias("price_max"),
        F.sum("area_sum").alias("area_sum"),
        F.sum("area_count").alias("area_count"),
        array_distinct(flatten(collect_list("categories"))).alias("categories"),
        *extra_aggs,
    )


def portfolios(totals_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Derive each buyer's six portfolio metrics from ``aggregate_purchase_totals`` output, plus any ``extra_columns``."""
    total_investment = col("price_sum").cast("double")
    return totals_df.select(
        client_id_from_key(),
        "num_properties",
        total_investment.alias("total_investment"),
        try_divide(total_investment, "price_count").alias("avg_sale_price"),
        try_divide("area_sum", "area_count").alias("avg_floor_area"),
        col("price_max").cast("double").alias("max_sale_price"),
        array_join(sort_array("categories"), ",").alias("unit_categories"),
        *extra_columns,
    )
