"""Recommend the available units priced closest to each client's average purchase price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    max_by,
    row_number,
    sequence,
    struct,
)

from buyerlens.operators.listings import parse_listings
from buyerlens.operators.market import compute_unit_preferences
from buyerlens.support.bounded import prepare_lookup_table
from buyerlens.support.ranking import add_running_total
from buyerlens.support.scratch import materialize

AVAILABLE_STATUS = "Available"
DEFAULT_RECOMMENDATION_COUNT = 5


def get_available_listings(raw_listings: DataFrame) -> DataFrame:
    """Return listings whose latest record is available and has a positive price."""
    latest_record = max_by(
        struct("listing_status", "unit_category", "sale_price"), "row_ord"
    ).alias("latest")
    listings = (
        parse_listings(raw_listings)
        .filter("listing_id IS NOT NULL")
        .groupBy("listing_id")
        .agg(latest_record)
    )
    available_listings = listings.filter(
        f"latest.listing_status = '{AVAILABLE_STATUS}' AND latest.sale_price > 0"
    )
    return available_listings.select(
        "listing_id", "latest.unit_category", "latest.sale_price"
    )


def find_nearest_listings(
    targets: DataFrame, listings: DataFrame, count: int = DEFAULT_RECOMMENDATION_COUNT
) -> DataFrame:
    """Return the ``count`` closest-priced listings per distinct unit_category and target_price, ranked by ``position``.

    Ties are broken by lower price, then by lower listing id. A single distributed sort ranks the targets among their
    category's distinct prices. Each target is then joined only to the ``count`` prices on either side of it, regardless
    of how many listings share those prices.
    """
    rank_within_price = row_number().over(
        Window.partitionBy("unit_category", "sale_price").orderBy("listing_id")
    )
    prices = (
        listings.withColumn("place", rank_within_price)
        .filter(col("unit_category").isNotNull() & (col("place") <= count))
        .groupBy("unit_category", "sale_price")
        .agg(collect_list("listing_id").alias("listing_ids"))
    )
    prices_and_targets = materialize(
        prices.unionByName(targets.distinct(), allowMissingColumns=True), "prices"
    )
    sort_keys = [coalesce("sale_price", "target_price"), "target_price"]
    is_price = isnotnull("sale_price").cast("int")
    ranked = materialize(
        add_running_total(
            prices_and_targets, "unit_category", sort_keys, is_price, "rung"
        ),
        "rungs",
    )

    candidate_ranks = explode(
        sequence(col("rung") - count + 1, col("rung") + count)
    ).alias("rung")
    exploded_targets = ranked.filter("sale_price IS NULL").select(
        "unit_category", "target_price", candidate_ranks
    )
    distance_sort_keys = (
        F.abs(col("sale_price") - col("target_price")),
        "sale_price",
        "listing_id",
    )
    position = row_number().over(
        Window.partitionBy("unit_category", "target_price").orderBy(*distance_sort_keys)
    )
    return (
        exploded_targets.join(
            ranked.filter("sale_price IS NOT NULL").drop("target_price"),
            ["unit_category", "rung"],
        )
        .select(
            "unit_category",
            "target_price",
            "sale_price",
            explode("listing_ids").alias("listing_id"),
        )
        .withColumn("position", position)
        .filter(col("position") <= count)
    )


def build_recommendations(
    segmented: DataFrame,
    raw_listings: DataFrame,
    count: int = DEFAULT_RECOMMENDATION_COUNT,
) -> DataFrame:
    """For each client with an id, return the listings in its segment's preferred category closest to its target price.

    The target price is the client's mean purchase price, falling back to the segment's mean for that category, rounded
    down to whole dollars.
    """
    preferred_categories = compute_unit_preferences(segmented, raw_listings).filter(
        "is_preferred"
    )
    target_price_sql = (
        "floor(if(avg_sale_price > 0, avg_sale_price, avg_price)) AS target_price"
    )
    clients = (
        segmented.join(
            prepare_lookup_table(
                preferred_categories.select(
                    "segment_name", "unit_category", "avg_price"
                )
            ),
            "segment_name",
        )
        .selectExpr("client_id", "segment_name", "unit_category", target_price_sql)
        .dropna()
    )
    join_keys = ["unit_category", "target_price"]
    # Materialize so that Spark can split the skewed join below: all clients without purchases share their segment's target.
    nearest_listings = materialize(
        find_nearest_listings(
            clients.select(*join_keys), get_available_listings(raw_listings), count
        ),
        "offers",
    )
    return clients.join(nearest_listings, join_keys).select(
        "client_id",
        "position",
        "segment_name",
        "target_price",
        "listing_id",
        "unit_category",
        "sale_price",
    )
