"""Build the master table: one row per client with cleaned attributes, purchase totals and derived metrics."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, when

from buyerlens.functions.parsing import DEFAULT_DATE_FORMATS
from buyerlens.operators.clients import (
    FILE_ORDER,
    prepare_client_rows,
    deduplicate_clients,
)
from buyerlens.operators.listings import (
    normalize_listing_feed,
    portfolios,
    aggregate_purchase_totals,
)
from buyerlens.operators.medians import compute_exact_medians
from buyerlens.support.bounded import prefilter_by_join_keys
from buyerlens.support.scratch import materialize

# Ages are computed as of a fixed reference date using the average year length, then clipped to a plausible range.
AGE_REFERENCE_DATE = datetime.date(2024, 1, 1)
DAYS_PER_YEAR = 365.25
MIN_AGE, MAX_AGE = 18.0, 100.0

MEDIAN_IMPUTED_COLUMNS = ("satisfaction_score", "age")

# Default values for clients with no purchases.
NO_PURCHASE_DEFAULTS = {
    "num_properties": 0,
    "total_investment": 0.0,
    "avg_sale_price": 0.0,
    "avg_floor_area": 0.0,
    "max_sale_price": 0.0,
    "unit_categories": "None",
}

FillValues = dict[str, float | None]


@dataclass(frozen=True)
class Master:
    """The master table (cheap to read repeatedly), its row count and the medians used to impute nulls."""

    table: DataFrame
    count: int
    fills: FillValues


def age_in_years(date_of_birth: Column) -> Column:
    """Return the unrounded age clipped to [MIN_AGE, MAX_AGE], preserving nulls."""
    years = (
        datediff(lit(AGE_REFERENCE_DATE.isoformat()).cast("date"), date_of_birth)
        / DAYS_PER_YEAR
    )
    return (
        when(years < MIN_AGE, MIN_AGE).when(years > MAX_AGE, MAX_AGE).otherwise(years)
    )


def join_purchases(clients: DataFrame, purchase_totals: DataFrame) -> DataFrame:
    """Join clients to their purchase totals without imputing scores or ages. Extra client columns pass through.

    Both sides have one row per client and are already partitioned by the join key, so there is no skew or extra
    shuffle. Both grow with the input, so neither should be broadcast.
    """
    client_portfolios = portfolios(purchase_totals, "client_key").drop("client_id")
    return (
        clients.join(client_portfolios.hint("merge"), "client_key", "left")
        .drop("client_key", "rows_seen")
        .fillna(NO_PURCHASE_DEFAULTS)
        .withColumns(
            {
                "age": age_in_years(col("date_of_birth")),
                "is_investor": expr("int(acquisition_purpose <=> 'Investment')"),
                "loan_applied_flag": expr("int(loan_applied <=> 'Yes')"),
                "price_per_sqft": expr(
                    "if(avg_floor_area > 0, avg_sale_price / avg_floor_area, 0)"
                ),
            }
        )
    )


def build_unimputed_master_rows(
    raw_clients: DataFrame,
    raw_listings: DataFrame,
    date_forms: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Build master rows for a batch of clients without imputation. ``raw_listings`` may contain the full history."""
    client_refs = prepare_client_rows(raw_clients).selectExpr("client_id AS client_ref")
    purchase_totals = aggregate_purchase_totals(
        prefilter_by_join_keys(normalize_listing_feed(raw_listings), client_refs)
    )
    return join_purchases(
        deduplicate_clients(raw_clients, date_forms=date_forms), purchase_totals
    )


def fill_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls in each column that has a fill value."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def assemble_master(
    clients: DataFrame, purchase_totals: DataFrame, exclude_cols: Sequence[str] = ()
) -> Master:
    """Join deduplicated clients to their purchase totals and impute nulls with medians computed from these clients.

    The join result is materialized before computing the medians, so the raw feeds are read exactly once. Spark cannot
    prune columns across that step, so pass unneeded columns in ``exclude_cols`` to avoid reading or computing them.
    """
    joined = materialize(
        join_purchases(clients, purchase_totals).drop(*exclude_cols), "master"
    )
    medians = compute_exact_medians(joined, MEDIAN_IMPUTED_COLUMNS)
    fill_values = {name: median.value for name, median in medians.items()}
    return Master(
        fill_nulls(joined, fill_values),
        medians["age"].known + medians["age"].missing,
        fill_values,
    )


def build_master(
    raw_clients: DataFrame,
    raw_listings: DataFrame,
    order: Sequence[str] = FILE_ORDER,
    date_forms: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> Master:
    """Build the master table from the raw feeds. ``order`` lists the columns defining the client feed's file order."""
    return assemble_master(
        deduplicate_clients(raw_clients, order, date_forms=date_forms),
        aggregate_purchase_totals(raw_listings),
    )
