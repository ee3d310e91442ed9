"""Refresh jobs that ingest new files and retrain on all landed data if there are new rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.plans.training import TrainingSettings, train
from buyerlens.schema import CLIENT_FEED_SCHEMA, LISTING_FEED_SCHEMA
from buyerlens.sources.feeds import assign_global_row_order
from buyerlens.sources.streams import stream_table
from buyerlens.sources.versions import get_current_version
from buyerlens.streaming.landing import ingest_csv_files, land_stream
from buyerlens.support.session import run_concurrently

_FEEDS = (("clients", CLIENT_FEED_SCHEMA), ("listings", LISTING_FEED_SCHEMA))


def refresh(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    results: str,
    settings: TrainingSettings = TrainingSettings(),
) -> bool:
    """Run one refresh and return whether a new result set was published.

    Parquet files arrive in ``<source>/clients/delivery=<n>`` and ``<source>/listings/delivery=<n>``. Rows are ordered
    by delivery, then by ``row_ord``, and an unpartitioned feed is treated as one delivery. The rows land in
    ``<results>/landed``. Medians, scales, vocabularies and centroids depend on all clients, so they are fully refitted.

    A file that lacks a required column fails the run before anything is landed.
    """
    streams = {
        feed: stream_table(spark, f"{source}/{feed}", f"{schema}, delivery bigint")
        for feed, schema in _FEEDS
    }

    def land_feed(feed: str) -> DataFrame:
        return land_stream(
            streams[feed].fillna(0, ["delivery"]),
            f"{results}/landed/{feed}",
            f"{checkpoint}/{feed}",
        )

    clients, listings = run_concurrently(
        spark, (partial(land_feed, feed) for feed in streams)
    )
    return _retrain_if_new_data(
        clients, partial(assign_global_row_order, clients), listings, results, settings
    )


def refresh_from_files(
    csv_files: DataFrame,
    checkpoint: str,
    results: str,
    settings: TrainingSettings = TrainingSettings(),
) -> bool:
    """Like ``refresh``, but for a stream of CSV files with file_id, feed and csv_text, ordered by file_id.

    Records land in ``<results>/landed/files``, along with rejected files and overlong records and their rejection
    reasons. Output from large files lands in the sibling folder ``files_large``. The published clients keep their
    file_id, record_no and extra columns.
    """
    intake = ingest_csv_files(
        csv_files, f"{results}/landed/files", f"{checkpoint}/files"
    )
    return _retrain_if_new_data(
        intake.clients, intake.client_feed, intake.listings, results, settings
    )


def _retrain_if_new_data(
    clients: DataFrame,
    get_ordered_clients: Callable[[], DataFrame],
    listings: DataFrame,
    results: str,
    settings: TrainingSettings,
) -> bool:
    """Retrain if there are clients and the landed row counts differ from those of the published result set. Comparing
    totals instead of this run's new rows lets the next run recover from a failure between landing and publishing.
    """
    row_counts = {
        "landed_clients": clients.count(),
        "landed_listings": listings.count(),
    }
    current_version = get_current_version(clients.sparkSession, results)
    if not row_counts["landed_clients"] or (
        current_version is not None and current_version.note == row_counts
    ):
        return False
    train(get_ordered_clients(), listings, results, settings, row_counts)
    return True
