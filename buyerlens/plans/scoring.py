"""Assign newly delivered clients to the existing segments without retraining."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from buyerlens.functions.parsing import DEFAULT_DATE_FORMATS
from buyerlens.operators.listings import normalize_listing_feed
from buyerlens.operators.master import build_unimputed_master_rows
from buyerlens.plans.results import load_model
from buyerlens.schema import REQUIRED_LISTING_COLUMNS
from buyerlens.sources.tables import publish

SCORES_DIR = "scored_clients"
SCORE_COLUMNS = (
    "client_id",
    "cluster",
    "segment_id",
    "segment_name",
    "distance",
    "unseen_values",
)


def union_listing_feeds(*listing_feeds: DataFrame) -> DataFrame:
    """Union listing feeds whose schemas may differ, such as historical data and a new delivery."""
    cast_exprs = [f"string({name}) AS {name}" for name in REQUIRED_LISTING_COLUMNS]
    return reduce(
        DataFrame.union,
        (
            normalize_listing_feed(feed).selectExpr(*cast_exprs)
            for feed in listing_feeds
        ),
    )


def score_delivery(
    raw_clients: DataFrame,
    raw_listings: DataFrame,
    model_dir: str,
    output_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Score each client's first row with a saved model, and publish the scores.

    ``raw_listings`` must contain the full purchase history of these clients.
    """
    model = load_model(raw_clients.sparkSession, model_dir)
    scored = model.score(
        build_unimputed_master_rows(raw_clients, raw_listings, date_formats)
    )
    return publish(scored.select(*SCORE_COLUMNS), output_dir, SCORES_DIR)
