"""Data quality audits that report what cleaning imputes, fails to parse or drops from the input feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
)

from buyerlens.functions.parsing import parse_date, parse_money, parse_number
from buyerlens.functions.text import is_null_token, concat_matching_names
from buyerlens.operators.clients import prepare_client_rows
from buyerlens.operators.listings import SOLD_STATUS, sum_money, parse_listings
from buyerlens.schema import CLIENT_COLUMNS, normalize_and_validate_columns

PARSERS: dict[str, Callable[[Column], Column]] = {
    "date_of_birth": parse_date,
    "satisfaction_score": parse_number,
    "sale_price": parse_money,
    "floor_area_sqft": parse_number,
    "transaction_date": parse_date,
}

DEFAULT_PERCENTILES = (1, 25, 50, 75, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# Salting spreads the rows of a single client id across up to this many tasks.
_SALT_BUCKETS = 4096


def count_cells_by_validity(
    feed: DataFrame, table_name: str, columns: tuple[str, ...]
) -> DataFrame:
    """Count nulls, null tokens, unparseable values and usable values for each string column in a single scan."""

    def build_counts_struct(name: str) -> Column:
        is_token = is_null_token(name)
        is_unparseable = (
            ~is_token & PARSERS[name](col(name).cast("string")).isNull()
            if name in PARSERS
            else lit(False)
        )
        return struct(
            expr(f"'{name}' AS column_name"),
            expr("count(*) AS row_count"),
            expr(f"count_if({name} IS NULL) AS null_count"),
            count_if(is_token).alias("token_count"),
            count_if(is_unparseable).alias("unparsed_count"),
        )

    return (
        normalize_and_validate_columns(feed, columns, table_name)
        .agg(array(*map(build_counts_struct, columns)).alias("columns"))
        .select(lit(table_name).alias("table_name"), inline("columns"))
        .withColumn(
            "usable_count",
            expr("row_count - null_count - token_count - unparsed_count"),
        )
    )


def find_dropped_duplicates(raw_clients: DataFrame) -> DataFrame:
    """Return each raw row dropped by deduplication, with the retained row's ordinal and the columns that differ.

    The join is salted, and each retained row is replicated only to the salt values present for its client key.
    """
    compare_cols = [name for name in CLIENT_COLUMNS if name != "client_id"]
    salted_clients = prepare_client_rows(raw_clients).withColumn(
        "salt", expr(f"pmod(hash(row_ord), {_SALT_BUCKETS})")
    )
    retained_rows = (
        salted_clients.groupBy("client_key")
        .agg(
            min_by(struct("row_ord", *compare_cols), "row_ord").alias("kept"),
            collect_set("salt").alias("salts"),
            count("*").alias("rows_seen"),
        )
        .filter("rows_seen > 1")
        .selectExpr("client_key", "kept", "explode(salts) AS salt")
    )
    differences = concat_matching_names(
        {name: expr(f"{name} IS DISTINCT FROM kept.{name}") for name in compare_cols}
    )
    return (
        salted_clients.join(retained_rows.hint("merge"), ["client_key", "salt"])
        .filter("row_ord != kept.row_ord")
        .select(
            "row_ord",
            "client_id",
            expr("kept.row_ord AS kept_row_ord"),
            differences.alias("differing_columns"),
        )
    )


def reconcile_listings(raw_clients: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Aggregate listing counts and amounts by outcome: counted in the master table, or the reason for exclusion."""
    buyer_totals = (
        parse_listings(raw_listings)
        .groupBy("client_ref", expr(f"listing_status <=> '{SOLD_STATUS}' AS sold"))
        .agg(
            expr("count(*) AS listing_rows"),
            expr("count_if(listing_id IS NULL) AS rows_without_id"),
            expr("count_if(sale_price IS NULL) AS rows_without_price"),
            sum_money("sale_price").alias("amount"),
        )
    )
    known_clients = (
        prepare_client_rows(raw_clients)
        .selectExpr("client_id AS client_ref", "true AS known")
        .distinct()
    )
    outcome = expr(
        """CASE WHEN NOT sold THEN 'not_sold' WHEN client_ref IS NULL THEN 'no_client_ref'
                WHEN known THEN 'counted' ELSE 'unknown_client' END AS outcome"""
    )
    return (
        buyer_totals.join(known_clients.hint("merge"), "client_ref", "left")
        .groupBy(outcome)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("listing_rows", "rows_without_id", "rows_without_price")
            ),
            count("client_ref").alias("client_refs"),
            sum_money("amount").alias("amount"),
        )
    )


def compute_approx_quantiles(
    df: DataFrame,
    metric_cols: Sequence[str],
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of each metric, with its exact non-null count, min and max, in a single scan."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    summaries_sql = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS clients, double(min({name})) AS min_value,
                   double(max({name})) AS max_value,
                   percentile_approx(double({name}), array({fractions}), {QUANTILE_ACCURACY}) AS estimates)"""
        for name in metric_cols
    )
    return (
        df.selectExpr(f"array({summaries_sql}) AS summaries")
        .selectExpr("inline(summaries)")
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .selectExpr(
            "measure",
            "percent",
            "clients",
            "min_value",
            "max_value",
            "estimates[index] AS estimate",
        )
    )
