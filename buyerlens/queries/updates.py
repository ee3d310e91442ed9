"""Queries that incrementally update stored tables from a new batch or a stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buyerlens.plans.maintenance import (
    CHANGES_DIR,
    ClientTable,
    LabelTable,
    MasterStore,
    PortfolioTable,
)
from buyerlens.plans.results import load_model, load_results
from buyerlens.plans.scoring import score_delivery
from buyerlens.queries.inputs import (
    load_all_listings,
    load_labelled_clients,
    load_reporting_clients,
    save_centroid_model,
)
from buyerlens.schema import (
    CLIENT_COLUMNS,
    CLIENT_FEED_SCHEMA,
    CSV_FILES_SCHEMA,
    LISTING_FEED_SCHEMA,
    SEGMENTED_COLUMNS,
    SEGMENTED_SCHEMA,
)
from buyerlens.sources.csv_files import RECORD_ORDER
from buyerlens.sources.feeds import read_table, read_tables
from buyerlens.sources.streams import stream_table
from buyerlens.streaming import landing, refresh, upkeep
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.scratch import create_scratch_folder
from buyerlens.support.session import run_concurrently

_SCHEMAS = {
    "buyers_raw": CLIENT_FEED_SCHEMA,
    "new_buyers": CLIENT_FEED_SCHEMA,
    "listings_raw": LISTING_FEED_SCHEMA,
    "new_listings": LISTING_FEED_SCHEMA,
    "csv_exports": CSV_FILES_SCHEMA,
}


def _read_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return stream_table(spark, f"{sf_dir}/{table_name}.parquet", _SCHEMAS[table_name])


def _create_table_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"


def merge_new_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the new batch into the client table and return the table. Existing clients are not overwritten."""
    table = ClientTable(spark, create_scratch_folder(spark, "clients"))
    for origin in ("buyers_raw", "new_buyers"):
        table.merge(read_table(spark, sf_dir, origin), origin)
    return table.read().select("origin", "row_ord", *CLIENT_COLUMNS)


def upsert_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the new listings into the portfolio table and return each portfolio with its change type."""
    table = PortfolioTable(spark, create_scratch_folder(spark, "portfolios"))
    for origin in ("listings_raw", "new_listings"):
        table.merge(read_table(spark, sf_dir, origin), origin)
    return table.read()


def master_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clients that the new batch inserts or updates in the master table."""
    store = MasterStore(spark, create_scratch_folder(spark, "master"))
    store.merge(*read_tables(spark, sf_dir, "buyers_raw", "listings_raw"), "history")
    store.merge(*read_tables(spark, sf_dir, "new_buyers", "new_listings"), "delivery")
    return store.read(CHANGES_DIR)


def upsert_segment_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the new clients' scores into the segment label table and return each label with its change type."""
    labelled = load_labelled_clients(spark, sf_dir)
    new_clients_df = read_table(spark, sf_dir, "new_buyers")
    listings_df = load_all_listings(spark, sf_dir)
    scores_df = score_delivery(
        new_clients_df,
        listings_df,
        save_centroid_model(spark, labelled),
        create_scratch_folder(spark, "scores"),
    )
    table = LabelTable(spark, create_scratch_folder(spark, "labels"))
    table.merge(labelled.segmented, "buyers_raw")
    table.merge(scores_df, "new_buyers")
    return table.read()


def stream_land_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream both feeds into landing tables and return a daily ingestion summary."""

    def land_and_summarize(table_name: str) -> DataFrame:
        return landing.summarize_daily_arrivals(
            landing.land_stream(
                _read_stream(spark, sf_dir, table_name),
                *_create_table_and_checkpoint_paths(spark),
            ),
            table_name,
        )

    client_summary_df, listing_summary_df = run_concurrently(
        spark,
        [
            partial(land_and_summarize, "buyers_raw"),
            partial(land_and_summarize, "listings_raw"),
        ],
    )
    return client_summary_df.union(listing_summary_df)


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV files from a stream and return each file's status and record counts."""
    return landing.ingest_csv_files(
        _read_stream(spark, sf_dir, "csv_exports"),
        *_create_table_and_checkpoint_paths(spark),
    ).ledger


def refresh_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV files from a stream, train on all landed records, and return the published segmented clients."""
    results_dir, checkpoint_dir = _create_table_and_checkpoint_paths(spark)
    columns = [*RECORD_ORDER, *SEGMENTED_COLUMNS[1:]]
    if not refresh.refresh_from_files(
        _read_stream(spark, sf_dir, "csv_exports"), checkpoint_dir, results_dir
    ):
        return create_local_dataframe(
            spark, [], f"file_id bigint, record_no bigint, {SEGMENTED_SCHEMA}"
        ).select(*columns)
    return load_results(spark, results_dir).segmented.select(*columns)


def stream_first_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cleaned client table incrementally from the client stream."""
    return upkeep.maintain_clients_table(
        _read_stream(spark, sf_dir, "buyers_raw"),
        *_create_table_and_checkpoint_paths(spark),
    )


def stream_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the portfolio table incrementally from the listing stream."""
    return upkeep.maintain_portfolios_table(
        _read_stream(spark, sf_dir, "listings_raw"),
        *_create_table_and_checkpoint_paths(spark),
    )


def stream_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the master table incrementally from the client and listing streams."""
    clients_df = _read_stream(spark, sf_dir, "buyers_raw")
    listings_df = _read_stream(spark, sf_dir, "listings_raw")
    return upkeep.maintain_master_table(
        clients_df, listings_df, *_create_table_and_checkpoint_paths(spark)
    )


def stream_score_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a stream of new clients with the saved model."""
    model = load_model(
        spark, save_centroid_model(spark, load_labelled_clients(spark, sf_dir))
    )
    clients_df = _read_stream(spark, sf_dir, "new_buyers")
    listings_df = load_all_listings(spark, sf_dir)
    return upkeep.maintain_scores_table(
        clients_df, listings_df, model, *_create_table_and_checkpoint_paths(spark)
    )


def stream_segment_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly sales per segment from a stream of new listings."""
    listings_df = _read_stream(spark, sf_dir, "new_listings")
    segmented_df = load_reporting_clients(spark, sf_dir).segmented
    return upkeep.maintain_segment_sales_table(
        listings_df, segmented_df, *_create_table_and_checkpoint_paths(spark)
    )
