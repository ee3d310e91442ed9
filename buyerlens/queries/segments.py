"""Queries that map staff-assigned clusters to segments, profile the segments, and publish the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from buyerlens.operators import contrasts, market, naming, segments
from buyerlens.operators.clients import attach_labels, deduplicate_clients
from buyerlens.plans.labelled import MAIN_LABELLING
from buyerlens.plans.reporting import publish_recommendations
from buyerlens.plans.results import SEGMENTED_CSV_DIR, SUMMARY_DIR, load_results
from buyerlens.queries.inputs import (
    load_labelled_clients,
    load_master,
    load_reporting_clients,
)
from buyerlens.schema import SEGMENTED_COLUMNS
from buyerlens.sources.feeds import read_table, read_tables
from buyerlens.sources.tables import publish, write_csv
from buyerlens.support.scratch import create_scratch_folder


def attach_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's cluster, taken from its first label row, and its label row count."""
    clients_df, labels_df = read_tables(spark, sf_dir, "buyers_raw", "buyer_labels")
    labelled_df = attach_labels(
        deduplicate_clients(clients_df, attributes=()), labels_df, [MAIN_LABELLING]
    )
    return labelled_df.selectExpr(
        "row_ord", "client_id", f"{MAIN_LABELLING} AS cluster", "label_rows"
    )


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the seven per-cluster means used to name the clusters."""
    return naming.compute_cluster_profiles(
        load_reporting_clients(spark, sf_dir).master.table
    )


def profile_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cluster profile medians that the naming rules use as thresholds."""
    return naming.compute_profile_medians(cluster_profiles(spark, sf_dir))


def name_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the assigned segment and the reason for each cluster in each of the three labellings."""
    labelled = load_reporting_clients(spark, sf_dir)
    clients_df = labelled.master.table.drop("cluster")
    id_columns = [
        name for name in clients_df.columns if name not in labelled.labellings
    ]
    unpivoted_df = clients_df.unpivot(
        id_columns, list(labelled.labellings), "labelling", "cluster"
    )
    return naming.name_clusters(
        naming.compute_cluster_profiles(unpivoted_df, ["labelling"]), ["labelling"]
    )


def segmented_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the labelled clients with their named segments and return the published table."""
    return publish(
        load_labelled_clients(spark, sf_dir).segmented,
        create_scratch_folder(spark, "results"),
        SEGMENTED_CSV_DIR,
    )


def segment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish as CSV and return each segment's size, rounded means, and top country, region and referral channel."""
    summary_df = segments.summarize_segments(
        load_reporting_clients(spark, sf_dir).segmented
    )
    return publish(
        summary_df, create_scratch_folder(spark, "results"), SUMMARY_DIR, write_csv
    )


def segment_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the segments by investment, satisfaction and loan rate."""
    return segments.compute_segment_profiles(
        load_reporting_clients(spark, sf_dir).segmented
    )


def segment_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of clients across segments."""
    return segments.compute_segment_distribution(
        load_reporting_clients(spark, sf_dir).segmented
    )


def metrics_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the metrics document, read it back, and explode it to one row per segment."""
    metrics_df = load_labelled_clients(spark, sf_dir).publish_metrics(
        create_scratch_folder(spark, "results")
    )
    scalar_columns = [name for name in metrics_df.columns if name != "segments"]
    exploded_df = metrics_df.select(
        *scalar_columns, posexplode("segments").alias("position", "entry")
    )
    return exploded_df.select("position", *scalar_columns, "entry.*")


def artifacts_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and reload the results, and return the clients with counts from the reloaded summary and metrics."""
    results_dir = create_scratch_folder(spark, "results")
    load_labelled_clients(spark, sf_dir).publish(results_dir)
    results = load_results(spark, results_dir)
    segment_sizes_df = results.summary.selectExpr(
        "segment_id", "buyers AS segment_buyers"
    )
    total_clients = (
        lit(results.metrics.first().total_clients).cast("bigint").alias("total_clients")
    )
    return results.exported.join(segment_sizes_df, "segment_id").select(
        *SEGMENTED_COLUMNS, "segment_buyers", total_clients
    )


def market_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down the client base by type, purpose, financing, country and region, before clustering."""
    return market.compute_client_mix(load_master(spark, sf_dir).table)


def financing_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute loan demand by segment and age group."""
    return market.compute_loan_demand_by_age(
        load_reporting_clients(spark, sf_dir).segmented
    )


def segment_unit_preferences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate purchases by segment and unit category."""
    return market.compute_unit_preferences(
        load_reporting_clients(spark, sf_dir).segmented,
        read_table(spark, sf_dir, "listings_raw"),
    )


def recommend_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five available units per client, in its segment's preferred category and near its average price."""
    segmented_df = load_labelled_clients(spark, sf_dir).segmented
    listings_df = read_table(spark, sf_dir, "listings_raw")
    return publish_recommendations(
        segmented_df, listings_df, create_scratch_folder(spark, "recommendations")
    )


def regional_targeting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each segment's regional distribution and its lift over the segment's overall share."""
    return market.compute_regional_density(
        load_reporting_clients(spark, sf_dir).segmented
    )


def segment_traits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each segment's feature means with the overall means, since a fallback name may not describe it."""
    return contrasts.compare_segment_features(
        load_labelled_clients(spark, sf_dir).segmented
    )
