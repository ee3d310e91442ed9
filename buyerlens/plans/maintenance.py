"""Incrementally update the stored client, portfolio, master and label tables between training runs.

Each delivery is identified by its ``origin``. Merges are idempotent: merging the same origin again is a no-op and
``merge`` returns ``False``. Previously ingested raw feeds are never re-read.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, struct, when

from buyerlens.functions.keys import client_key
from buyerlens.functions.text import concat_matching_names
from buyerlens.operators.clients import (
    FILE_ORDER,
    earliest_per_client,
    deduplicate_clients,
)
from buyerlens.operators.listings import (
    merge_purchase_totals,
    portfolios,
    aggregate_purchase_totals,
)
from buyerlens.operators.master import assemble_master
from buyerlens.plans.results import MASTER_DIR
from buyerlens.schema import normalize_and_validate_columns
from buyerlens.sources.feeds import assign_global_row_order
from buyerlens.sources.incremental import IncrementalTable
from buyerlens.sources.tables import write_parquet
from buyerlens.sources.versions import (
    get_current_version,
    publish_version,
    get_published_path,
)
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.session import run_concurrently

CHANGES_DIR = "changes"

COMPARED_NUMERIC_COLUMNS = (
    "age",
    "satisfaction_score",
    "num_properties",
    "total_investment",
    "avg_sale_price",
    "avg_floor_area",
    "max_sale_price",
    "price_per_sqft",
)
# Differences within this tolerance are ignored, because floating-point sums depend on summation order.
CHANGE_TOLERANCE = 1e-6


class ClientTable:
    """Cleaned, deduplicated clients with their ``origin``. Scores are not imputed, as the median changes over time.

    Deduplication keeps the row from the earliest origin, then the lowest ``row_ord`` within that origin, regardless
    of the order in which its rows arrive.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.stored = IncrementalTable(
            spark,
            table_dir,
            partial(earliest_per_client, order=("delivery", "row_ord")),
        )

    def merge(self, raw_clients: DataFrame, origin: str, batch_id: int = 0) -> bool:
        """Merge a delivery or streaming micro-batch, and record the ``row_ord`` range seen for its origin."""
        feed = normalize_and_validate_columns(raw_clients, FILE_ORDER, "client")
        origins = self.stored.sources
        bounds = [
            *origins.get(origin, {}).get("span", ()),
            *feed.selectExpr("min(row_ord)", "max(row_ord)").first(),
        ]
        bounds = sorted(bound for bound in bounds if bound is not None)
        provenance = {
            "origin": lit(origin),
            "delivery": lit([*origins, origin].index(origin)),
        }
        return self.stored.apply(
            deduplicate_clients(feed).withColumns(provenance),
            origin,
            batch_id,
            span=bounds[:1] + bounds[-1:],
        )

    def read(self) -> DataFrame:
        """Return the clients, with ``row_ord`` relative to each client's origin."""
        return self.stored.read().drop("client_key", "delivery")

    def as_one_feed(self) -> DataFrame:
        """Return the equivalent of running ``deduplicate_clients`` on all origins concatenated into one feed."""
        row_ranges = [
            (delivery_index, *metadata["span"])
            for delivery_index, metadata in enumerate(self.stored.sources.values())
            if metadata["span"]
        ]
        if len(row_ranges) < 2:
            return self.stored.read().drop("origin", "delivery")
        row_ranges = create_local_dataframe(
            self.stored.spark, row_ranges, "delivery int, first bigint, last bigint"
        )
        return assign_global_row_order(self.stored.read().drop("origin"), row_ranges)


class PortfolioTable:
    """Purchase totals per buyer, aggregated incrementally across listing deliveries."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.stored = IncrementalTable(spark, table_dir, self._fold)

    @staticmethod
    def _fold(totals: DataFrame) -> DataFrame:
        write_range_aggs = F.min("first_write").alias("first_write"), F.max(
            "last_write"
        ).alias("last_write")
        return merge_purchase_totals(totals, *write_range_aggs)

    def merge(self, raw_listings: DataFrame, origin: str, batch_id: int = 0) -> bool:
        """Merge a delivery or streaming micro-batch, tracking the first and last write that included each buyer."""
        write_number = lit(self.stored.writes + 1)
        totals = aggregate_purchase_totals(raw_listings).withColumns(
            {"first_write": write_number, "last_write": write_number}
        )
        return self.stored.apply(totals, origin, batch_id)

    def read(self) -> DataFrame:
        """Return the portfolios, with a ``change_type`` showing how the latest delivery affected each one."""
        latest_write = self.stored.writes
        change_type_expr = f"CASE {latest_write} WHEN first_write THEN 'inserted' WHEN last_write THEN 'updated' ELSE 'unchanged' END"
        return portfolios(
            self.stored.read(), expr(change_type_expr).alias("change_type")
        )


class LabelTable:
    """The current segment of each client with an ID, as shown to customer-facing staff. The latest score wins."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.stored = IncrementalTable(spark, table_dir, self._fold)

    @staticmethod
    def _fold(labels: DataFrame) -> DataFrame:
        latest_two_expr = (
            "slice(sort_array(flatten(collect_list(history)), false), 1, 2) AS history"
        )
        return labels.groupBy("client_id").agg(expr(latest_two_expr))

    def merge(self, segmented: DataFrame, origin: str) -> bool:
        """Upsert a delivery of segmented or scored clients, retaining the latest two labels per client."""
        history_entry_expr = (
            f"struct({self.stored.writes + 1} AS write, segment_id, segment_name)"
        )
        labels = segmented.filter("client_id IS NOT NULL").selectExpr(
            "client_id", f"array({history_entry_expr}) AS history"
        )
        return self.stored.apply(labels, origin)

    def read(self) -> DataFrame:
        """Return each client's current label, its segment name before the latest delivery, and the ``change_type``."""
        latest_write = self.stored.writes
        previous_name_expr = (
            f"get(history, int(history[0].write = {latest_write})).segment_name"
        )
        return self.stored.read().selectExpr(
            "client_id",
            "history[0].segment_id AS segment_id",
            "history[0].segment_name AS segment_name",
            f"{previous_name_expr} AS previous_segment_name",
            f"""CASE WHEN history[0].write < {latest_write} THEN 'untouched' WHEN {previous_name_expr} IS NULL THEN 'inserted'
                     WHEN {previous_name_expr} = history[0].segment_name THEN 'confirmed' ELSE 'moved' END AS change_type""",
        )


def find_changed_clients(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    """Return added and changed clients, with the names of the changed columns and selected new values."""
    old_rows = old_master.select(client_key(), struct("*").alias("old"))
    change_conditions = {
        name: expr(
            f"coalesce(abs({name} - old.{name}) > {CHANGE_TOLERANCE}, {name} IS DISTINCT FROM old.{name})"
        )
        for name in COMPARED_NUMERIC_COLUMNS
    }
    changed_columns = concat_matching_names(
        change_conditions
        | {
            "unit_categories": expr(
                "unit_categories IS DISTINCT FROM old.unit_categories"
            )
        }
    )
    return (
        new_master.select(client_key(), "*")
        .join(old_rows.hint("merge"), "client_key", "left")
        .withColumn("changed_columns", when(isnotnull("old"), changed_columns))
        .filter("changed_columns IS DISTINCT FROM ''")
        .selectExpr(
            "client_id",
            "if(old IS NULL, 'added', 'changed') AS change_type",
            "changed_columns",
            "old.total_investment AS old_total_investment",
            "total_investment",
            "num_properties",
            "age",
            "satisfaction_score",
        )
    )


@dataclass(frozen=True)
class MasterStore:
    """A master table kept in sync with its client and portfolio tables, all stored under one directory."""

    spark: SparkSession
    folder: str

    @property
    def clients(self) -> ClientTable:
        return ClientTable(self.spark, f"{self.folder}/clients")

    @property
    def portfolios(self) -> PortfolioTable:
        return PortfolioTable(self.spark, f"{self.folder}/portfolios")

    @property
    def _published(self) -> str:
        return f"{self.folder}/master"

    def merge(
        self, raw_clients: DataFrame, raw_listings: DataFrame, origin: str
    ) -> bool:
        """Ingest one delivery of both feeds and refresh the master table."""
        table_feeds = [(self.clients, raw_clients), (self.portfolios, raw_listings)]
        run_concurrently(
            self.spark,
            (partial(table.merge, feed, origin) for table, feed in table_feeds),
        )
        return self.update()

    def update(self) -> bool:
        """If either source table has changed, publish a new master table and its diff against the previous version.

        The result is equivalent to a full rebuild. All rows are rewritten, because a change in a median affects every
        client imputed with it.
        """
        write_counts = {
            "clients": self.clients.stored.writes,
            "portfolios": self.portfolios.stored.writes,
        }
        previous_version = get_current_version(self.spark, self._published)
        if previous_version is not None and previous_version.note == write_counts:
            return False
        master = assemble_master(
            self.clients.as_one_feed(), self.portfolios.stored.read()
        ).table
        tables = {MASTER_DIR: master} | (
            {CHANGES_DIR: find_changed_clients(self.read(), master)}
            if previous_version
            else {}
        )
        with publish_version(self.spark, self._published, write_counts) as version:
            write_tasks = (
                partial(write_parquet, table, f"{version.path}/{name}")
                for name, table in tables.items()
            )
            run_concurrently(self.spark, write_tasks)
        return True

    def read(self, table_name: str = MASTER_DIR) -> DataFrame:
        """Read the current master table or, given ``CHANGES_DIR``, its diff against the previous version."""
        return self.spark.read.parquet(
            f"{get_published_path(self.spark, self._published, table_name)}/{table_name}"
        )
