"""Dashboard report queries, computed for every saved view."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.operators import dashboard, filters
from buyerlens.plans.reporting import (
    publish_panels,
    publish_reports,
    build_report_inventory,
)
from buyerlens.queries.inputs import load_labelled_clients, load_reporting_clients
from buyerlens.sources.feeds import read_table
from buyerlens.sources.tables import publish
from buyerlens.support.scratch import create_scratch_folder


def _read_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "dashboard_views")


def _load_view_tallies(
    spark: SparkSession, sf_dir: str, *extra_dimensions: str
) -> DataFrame:
    return filters.aggregate_for_views(
        load_reporting_clients(spark, sf_dir).segmented,
        _read_views(spark, sf_dir),
        *extra_dimensions,
    )


def filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the available options for each of the four filters."""
    return filters.options(load_reporting_clients(spark, sf_dir).segmented)


def filter_combinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return segment metrics for every filter combination."""
    cube_df = filters.build_segment_cube(
        load_reporting_clients(spark, sf_dir).segmented
    )
    return publish(
        cube_df, create_scratch_folder(spark, "reports"), "filter_combinations"
    )


def apply_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clients that match each view's filters."""
    matched_df = filters.join_matching_views(
        load_reporting_clients(spark, sf_dir).segmented, _read_views(spark, sf_dir)
    )
    return matched_df.select(
        "view_id",
        "client_id",
        *filters.FILTER_COLUMNS,
        "segment_name",
        "total_investment",
    )


def overview_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each view's buyer and segment counts, with the quality metrics from the published metrics document."""
    labelled = load_labelled_clients(spark, sf_dir)
    views = _read_views(spark, sf_dir)
    metrics = labelled.publish_metrics(create_scratch_folder(spark, "results")).first()
    return dashboard.headline_metrics(
        filters.aggregate_for_views(labelled.segmented, views), views, metrics
    )


def view_segment_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of clients across segments for each view."""
    return dashboard.segment_distribution(_load_view_tallies(spark, sf_dir))


def segment_profile_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each view's segment profiles in long format, one labelled metric per row."""
    return dashboard.profile_metrics(_load_view_tallies(spark, sf_dir))


def investor_behavior(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return spending, investment purpose and loan metrics by view and segment."""
    return dashboard.behavior_metrics(_load_view_tallies(spark, sf_dir))


def purpose_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count buyers by view, segment and acquisition purpose."""
    return dashboard.buyers_by_purpose(_load_view_tallies(spark, sf_dir))


def top_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each view's top regions by client count."""
    return dashboard.rank_top_regions(_load_view_tallies(spark, sf_dir))


def region_segment_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's share of buyers in each view's top regions."""
    return dashboard.region_shares(_load_view_tallies(spark, sf_dir))


def country_segment_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count buyers by view, country and segment."""
    return dashboard.buyers_by_country(_load_view_tallies(spark, sf_dir))


def region_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the largest segment in each of a view's top regions."""
    return dashboard.top_segment_by_region(_load_view_tallies(spark, sf_dir))


def segment_insight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each view's selected segment with the view's filters applied."""
    return dashboard.segment_insights(
        _load_view_tallies(spark, sf_dir, "referral_channel"),
        _read_views(spark, sf_dir),
    )


def segment_insight_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each view's insight metrics formatted for display."""
    return dashboard.format_insight_cards(
        _load_view_tallies(spark, sf_dir, "referral_channel")
    )


def referral_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count buyers by referral channel in each view's selected segment."""
    return dashboard.referral_breakdown(
        _load_view_tallies(spark, sf_dir, "referral_channel")
    )


def financing_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of ``loan_applied`` values in each view's selected segment."""
    return dashboard.loan_breakdown(_load_view_tallies(spark, sf_dir, "loan_applied"))


def segment_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 50 clients in each view's selected segment."""
    return dashboard.first_segment_members(
        load_reporting_clients(spark, sf_dir).segmented, _read_views(spark, sf_dir)
    )


def dashboard_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the results, run the full reporting job on them and list the reports written for each view."""
    folder = create_scratch_folder(spark, "dashboard")
    load_labelled_clients(spark, sf_dir).publish(f"{folder}/results")
    return build_report_inventory(
        publish_reports(
            f"{folder}/results", _read_views(spark, sf_dir), f"{folder}/reports"
        )
    )


def dashboard_panels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the results and build the dashboard's display text (options and cards) from the published files."""
    folder = create_scratch_folder(spark, "dashboard")
    load_labelled_clients(spark, sf_dir).publish(f"{folder}/results")
    panels = publish_panels(
        f"{folder}/results", _read_views(spark, sf_dir), f"{folder}/panels"
    )
    return panels["choices"].union(panels["cards"])
