"""Queries that clean and join the client and listing feeds, and audit their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from buyerlens.functions.parsing import EXTENDED_DATE_FORMATS, match_date_format
from buyerlens.operators import quality
from buyerlens.operators.clients import deduplicate_clients
from buyerlens.operators.listings import (
    portfolios,
    aggregate_purchase_totals,
    parse_listings,
)
from buyerlens.operators.master import MEDIAN_IMPUTED_COLUMNS, age_in_years, fill_nulls
from buyerlens.operators.medians import compute_exact_medians
from buyerlens.plans.intake import publish_master
from buyerlens.schema import (
    CLIENT_COLUMNS,
    LISTING_COLUMNS,
    normalize_and_validate_columns,
)
from buyerlens.sources.feeds import read_table, read_tables
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.scratch import create_scratch_folder


def clean_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's first row, with categories normalised, date and score parsed, and nulls imputed."""
    raw_clients = read_table(spark, sf_dir, "buyers_raw")
    score_column = "satisfaction_score"
    median = compute_exact_medians(
        deduplicate_clients(raw_clients, attributes=[score_column]), [score_column]
    )[score_column]
    return fill_nulls(
        deduplicate_clients(raw_clients), {score_column: median.value}
    ).select("row_ord", *CLIENT_COLUMNS)


def clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all listings with price, area and date parsed into typed columns."""
    return parse_listings(read_table(spark, sf_dir, "listings_raw")).select(
        "row_ord", *LISTING_COLUMNS
    )


def clean_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one purchase portfolio per buyer referenced by a sold listing."""
    return portfolios(
        aggregate_purchase_totals(read_table(spark, sf_dir, "listings_raw"))
    )


def master_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per client with attributes, purchases and derived measures, and publish the table as CSV."""
    return publish_master(
        *read_tables(spark, sf_dir, "buyers_raw", "listings_raw"),
        create_scratch_folder(spark, "results")
    )


def imputation_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the medians used to impute missing scores and ages, with the counts of known and imputed values."""
    clients = deduplicate_clients(
        read_table(spark, sf_dir, "buyers_raw"),
        attributes=["date_of_birth", "satisfaction_score"],
    )
    medians = compute_exact_medians(
        clients.withColumn("age", age_in_years(col("date_of_birth"))),
        MEDIAN_IMPUTED_COLUMNS,
    )
    rows = [
        (name, median.known, median.missing, median.value)
        for name, median in medians.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "measure string, known_count bigint, imputed_count bigint, median_value double",
    )


def missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing and unparseable values in each string column of both feeds."""
    clients, listings = read_tables(spark, sf_dir, "buyers_raw", "listings_raw")
    return quality.count_cells_by_validity(clients, "buyers_raw", CLIENT_COLUMNS).union(
        quality.count_cells_by_validity(listings, "listings_raw", LISTING_COLUMNS)
    )


def parse_date_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every birth and sale date using ten formats instead of the default three, and report which one matched."""

    def parse_date_column(table_name: str, column_name: str) -> DataFrame:
        feed = normalize_and_validate_columns(
            read_table(spark, sf_dir, table_name), ("row_ord", column_name), table_name
        )
        date_match = match_date_format(
            col(column_name).cast("string"), EXTENDED_DATE_FORMATS
        )
        return feed.select(
            lit(table_name).alias("table_name"), "row_ord", inline(array(date_match))
        )

    return parse_date_column("buyers_raw", "date_of_birth").union(
        parse_date_column("listings_raw", "transaction_date")
    )


def duplicate_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the client rows dropped by deduplication, and how each differs from the retained row."""
    return quality.find_dropped_duplicates(read_table(spark, sf_dir, "buyers_raw"))


def listing_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile listing counts and amounts against the master table, with the reason for each exclusion."""
    return quality.reconcile_listings(
        *read_tables(spark, sf_dir, "buyers_raw", "listings_raw")
    )
