"""Reporting job: build every dashboard table for every saved view, using only the published results."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from buyerlens.operators import dashboard, tallies
from buyerlens.operators.filters import (
    FILTER_COLUMNS,
    join_matching_views,
    aggregate_for_views,
)
from buyerlens.operators.recommendations import build_recommendations
from buyerlens.plans.results import load_results
from buyerlens.sources.tables import publish, write_parquet
from buyerlens.sources.versions import publish_version
from buyerlens.support.scratch import materialize
from buyerlens.support.session import run_concurrently

RECOMMENDATIONS_DIR = "recommendations"


def _publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    with publish_version(spark, output_dir) as version:
        write_tasks = (
            partial(write_parquet, table, f"{version.path}/{name}")
            for name, table in tables.items()
        )
        return dict(zip(tables, run_concurrently(spark, write_tasks)))


def publish_reports(
    results_dir: str, views: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the twelve reports as a new version, one table each, and return them as stored.

    The clients are scanned only twice: once for the member lists, and once for the aggregates the other reports share.
    """
    spark = views.sparkSession
    results = load_results(spark, results_dir)
    aggregates = aggregate_for_views(
        results.segmented, views, "referral_channel", "loan_applied"
    )
    view_aggregates = materialize(aggregates, "selection")
    reports = {
        "segment_members": dashboard.first_segment_members(results.segmented, views),
        "overview_kpis": dashboard.headline_metrics(
            view_aggregates, views, results.metrics.first()
        ),
        "view_segment_split": dashboard.segment_distribution(view_aggregates),
        "segment_profile_long": dashboard.profile_metrics(view_aggregates),
        "investor_behavior": dashboard.behavior_metrics(view_aggregates),
        "purpose_mix": dashboard.buyers_by_purpose(view_aggregates),
        "region_segment_share": dashboard.region_shares(view_aggregates),
        "country_segment_counts": dashboard.buyers_by_country(view_aggregates),
        "region_summary": dashboard.top_segment_by_region(view_aggregates),
        "segment_insight": dashboard.segment_insights(view_aggregates, views),
        "referral_mix": dashboard.referral_breakdown(view_aggregates),
        "financing_mix": dashboard.loan_breakdown(view_aggregates),
    }
    return _publish_tables(spark, reports, output_dir)


def publish_panels(
    results_dir: str, views: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the dashboard's text content as the ``choices`` and ``cards`` tables, using a single scan."""
    spark = views.sparkSession
    segmented = load_results(spark, results_dir).segmented
    aggregates = materialize(
        tallies.tally_clients(
            segmented, [*FILTER_COLUMNS, "segment_name", "referral_channel"]
        ),
        "tallies",
    )
    view_aggregates = join_matching_views(aggregates, views)
    panels = {
        "choices": dashboard.build_choice_rows(aggregates, view_aggregates),
        "cards": dashboard.build_card_rows(view_aggregates),
    }
    return _publish_tables(spark, panels, output_dir)


def publish_recommendations(
    segmented: DataFrame, raw_listings: DataFrame, output_dir: str
) -> DataFrame:
    """Publish each client's recommended listings as a new version, and return them as stored."""
    return publish(
        build_recommendations(segmented, raw_listings), output_dir, RECOMMENDATIONS_DIR
    )


def build_report_inventory(reports: dict[str, DataFrame]) -> DataFrame:
    """Return the row count for each view and report, with the number of clients the view selects."""
    report_rows = reduce(
        DataFrame.union,
        (
            df.selectExpr("view_id", f"'{name}' AS report")
            for name, df in reports.items()
        ),
    )
    row_counts = report_rows.groupBy("view_id", "report").agg(
        count("*").alias("row_count")
    )
    view_report_pairs = reports["overview_kpis"].withColumn(
        "report", explode(lit(list(reports)))
    )
    return view_report_pairs.join(row_counts, ["view_id", "report"], "left").selectExpr(
        "view_id",
        "report",
        "coalesce(row_count, 0) AS row_count",
        "total_buyers AS selected_buyers",
    )
