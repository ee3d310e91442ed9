"""Streaming jobs that incrementally maintain keyed tables.

Rows may arrive arbitrarily late, so there can be no watermark, and a state store would grow into a second copy of the
table. The stored table is the only state instead: each micro-batch is reduced to one row per key and committed under
its batch ID, so replaying a batch after a restart is idempotent.
"""

import json
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from buyerlens.functions.keys import client_key
from buyerlens.operators.clients import (
    prepare_client_rows,
    earliest_per_client,
    deduplicate_clients,
)
from buyerlens.operators.listings import (
    normalize_listing_feed,
    aggregate_purchase_totals,
)
from buyerlens.operators.market import merge_monthly_sales, aggregate_monthly_sales
from buyerlens.operators.master import join_purchases
from buyerlens.operators.model import SegmentModel
from buyerlens.plans.maintenance import ClientTable, MasterStore, PortfolioTable
from buyerlens.plans.scoring import SCORE_COLUMNS
from buyerlens.sources.incremental import IncrementalTable
from buyerlens.support import files
from buyerlens.support.bounded import prefilter_by_join_keys
from buyerlens.support.scratch import materialize
from buyerlens.support.session import run_concurrently


def _process_available_batches(
    stream: DataFrame, merge: Callable[[DataFrame, str, int], bool], checkpoint: str
) -> None:
    """Call ``merge(batch_df, query_id, batch_id)`` for every available micro-batch.

    The query ID is read from the checkpoint, since batch IDs are only unique within a query.
    """
    spark, merge_results = stream.sparkSession, []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(files.read_text(spark, f"{checkpoint}/metadata"))["id"]
        merge_results.append(merge(batch_df, query_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if not merge_results:
        # Initialize the table with an empty batch so that it is readable before the first real batch arrives.
        process_batch(spark.createDataFrame([], stream.schema), -1)


def maintain_clients_table(
    raw_clients: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Store each client's earliest row, cleaned, even if it arrives after a duplicate. Return the stored table."""
    table = ClientTable(raw_clients.sparkSession, folder)
    _process_available_batches(raw_clients, table.merge, checkpoint)
    return table.read().drop("origin")


def maintain_portfolios_table(
    raw_listings: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Update each buyer's portfolio from a stream of listings. Return the stored table."""
    table = PortfolioTable(raw_listings.sparkSession, folder)
    _process_available_batches(raw_listings, table.merge, checkpoint)
    return table.read().drop("change_type")


def maintain_master_table(
    raw_clients: DataFrame, raw_listings: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Update the master table from two independent streams. Return the stored table.

    The join runs on the stored tables rather than the streams, so a sale is matched however late its buyer arrives.
    """
    store = MasterStore(raw_clients.sparkSession, folder)
    stream_jobs = [
        partial(
            _process_available_batches,
            raw_clients,
            store.clients.merge,
            f"{checkpoint}/clients",
        ),
        partial(
            _process_available_batches,
            raw_listings,
            store.portfolios.merge,
            f"{checkpoint}/listings",
        ),
    ]
    run_concurrently(store.spark, stream_jobs)
    store.update()
    return store.read()


def maintain_scores_table(
    raw_clients: DataFrame,
    raw_listings: DataFrame,
    model: SegmentModel,
    folder: str,
    checkpoint: str,
) -> DataFrame:
    """Score a stream of clients using each client's earliest row and static listings. Return the stored scores."""
    table = IncrementalTable(raw_clients.sparkSession, folder, earliest_per_client)

    @cache
    def get_purchase_totals() -> DataFrame:
        return materialize(aggregate_purchase_totals(raw_listings), "totals")

    def merge_batch(batch_df: DataFrame, query_id: str, batch_id: int) -> bool:
        # Defer reading the listings until the first non-empty batch.
        totals_df = (
            aggregate_purchase_totals(raw_listings.limit(0))
            if batch_df.isEmpty()
            else get_purchase_totals()
        )
        batch_totals_df = prefilter_by_join_keys(
            totals_df, prepare_client_rows(batch_df).select("client_key")
        )
        scored_df = model.score(
            join_purchases(deduplicate_clients(batch_df), batch_totals_df)
        )
        return table.apply(
            scored_df.select(client_key(), "row_ord", *SCORE_COLUMNS),
            query_id,
            batch_id,
        )

    _process_available_batches(raw_clients, merge_batch, checkpoint)
    return table.read().select(*SCORE_COLUMNS)


def maintain_segment_sales_table(
    raw_listings: DataFrame, segmented_df: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Aggregate a stream of listings by buyer segment and sale month. Return the stored totals."""
    table = IncrementalTable(raw_listings.sparkSession, folder, merge_monthly_sales)

    def merge_batch(batch_df: DataFrame, query_id: str, batch_id: int) -> bool:
        buyers_df = prefilter_by_join_keys(
            segmented_df,
            normalize_listing_feed(batch_df).selectExpr("client_ref AS client_id"),
        )
        return table.apply(
            aggregate_monthly_sales(buyers_df, batch_df), query_id, batch_id
        )

    _process_available_batches(raw_listings, merge_batch, checkpoint)
    return table.read().withColumns(
        {name: col(name).cast("double") for name in ("total_price", "max_price")}
    )
