"""Column definitions for the input feeds and schemas for the stored tables."""

from pyspark.sql import DataFrame

CLIENT_COLUMNS = (
    "client_id",
    "client_type",
    "gender",
    "country",
    "region",
    "date_of_birth",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
    "satisfaction_score",
)
LISTING_COLUMNS = (
    "listing_id",
    "tower",
    "client_ref",
    "listing_status",
    "sale_price",
    "floor_area_sqft",
    "unit_category",
    "transaction_date",
)
REQUIRED_LISTING_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "tower")

PORTFOLIO_MEASURES = (
    "num_properties",
    "total_investment",
    "avg_sale_price",
    "avg_floor_area",
    "max_sale_price",
    "unit_categories",
)
DERIVED_COLUMNS = ("age", "is_investor", "loan_applied_flag", "price_per_sqft")
MASTER_COLUMNS = ("row_ord", *CLIENT_COLUMNS, *PORTFOLIO_MEASURES, *DERIVED_COLUMNS)
SEGMENTED_COLUMNS = (*MASTER_COLUMNS, "cluster", "segment_id", "segment_name")


def _build_feed_schema(text_columns: tuple[str, ...]) -> str:
    return ", ".join(
        [
            "row_ord bigint",
            *(f"{name} string" for name in text_columns),
            "received_at timestamp_ntz",
        ]
    )


CLIENT_FEED_SCHEMA = _build_feed_schema(CLIENT_COLUMNS)
LISTING_FEED_SCHEMA = _build_feed_schema(LISTING_COLUMNS)
CSV_FILES_SCHEMA = (
    "file_id bigint, feed string, received_at timestamp_ntz, csv_text string"
)

SEGMENTED_SCHEMA = """
    row_ord bigint, client_id string, client_type string, gender string, country string, region string,
    date_of_birth date, acquisition_purpose string, loan_applied string, referral_channel string,
    satisfaction_score double, num_properties bigint, total_investment double, avg_sale_price double,
    avg_floor_area double, max_sale_price double, unit_categories string, age double, is_investor int,
    loan_applied_flag int, price_per_sqft double, cluster int, segment_id int, segment_name string
"""
SUMMARY_SCHEMA = """
    segment_id int, segment_name string, buyers bigint, avg_age double, pct_investment double, pct_loan double,
    avg_satisfaction double, avg_investment double, avg_properties double, top_country string, top_region string,
    top_referral string
"""
METRICS_SCHEMA = f"""
    optimal_k_silhouette int, trained_k int, silhouette_k4 double, total_clients bigint,
    segments array<struct<{SUMMARY_SCHEMA}>>
"""


class SchemaError(ValueError):
    """Raised when a required column is missing from a feed or is duplicated."""


def normalize_column_name(column: str) -> str:
    return column.strip().lower()


def quote_column_name(column: str) -> str:
    """Quote a column name with backticks so Spark treats dots and other special characters literally."""
    return f"`{column.replace('`', '``')}`"


def normalize_and_validate_columns(
    df: DataFrame, required_columns: tuple[str, ...], feed_name: str
) -> DataFrame:
    """Strip and lowercase the column names, and check that each required column occurs exactly once."""
    names = list(map(normalize_column_name, df.columns))
    if missing := [name for name in required_columns if name not in names]:
        raise SchemaError(
            f"The {feed_name} feed lacks required columns: {', '.join(missing)}"
        )
    if duplicates := [name for name in required_columns if names.count(name) > 1]:
        raise SchemaError(
            f"The {feed_name} feed holds these columns more than once: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)
