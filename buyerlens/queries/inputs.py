"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators.master import Master, build_master, build_unimputed_master_rows
from buyerlens.plans.labelled import LabelledClients
from buyerlens.plans.results import publish_model
from buyerlens.plans.training import Trainer
from buyerlens.sources.feeds import read_table, read_tables
from buyerlens.support.scratch import create_scratch_folder

_PURCHASE_DETAIL_COLUMNS = (
    "avg_sale_price",
    "avg_floor_area",
    "max_sale_price",
    "unit_categories",
    "price_per_sqft",
)


def load_master(spark: SparkSession, sf_dir: str) -> Master:
    return build_master(*read_tables(spark, sf_dir, "buyers_raw", "listings_raw"))


def load_trainer(spark: SparkSession, sf_dir: str) -> Trainer:
    return Trainer.build(*read_tables(spark, sf_dir, "buyers_raw", "listings_raw"))


def load_labelled_clients(
    spark: SparkSession, sf_dir: str, without: tuple[str, ...] = ()
) -> LabelledClients:
    tables = read_tables(spark, sf_dir, "buyers_raw", "listings_raw", "buyer_labels")
    return LabelledClients.build(*tables, without=without)


def load_reporting_clients(spark: SparkSession, sf_dir: str) -> LabelledClients:
    """Load the labelled clients, dropping the purchase detail columns that segment naming and reports do not use."""
    return load_labelled_clients(spark, sf_dir, without=_PURCHASE_DETAIL_COLUMNS)


def load_all_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of historical and new listings."""
    historical_df, new_df = read_tables(spark, sf_dir, "listings_raw", "new_listings")
    return historical_df.unionByName(new_df)


def load_new_master_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_unimputed_master_rows(
        read_table(spark, sf_dir, "new_buyers"), load_all_listings(spark, sf_dir)
    )


def save_centroid_model(spark: SparkSession, labelled: LabelledClients) -> str:
    """Save the nearest-centroid model of the labelled clients and return its folder path."""
    folder = create_scratch_folder(spark, "model")
    publish_model(labelled.model, folder)
    return folder
