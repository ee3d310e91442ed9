"""Check batch merges and streams against a full rebuild, covering late data, multiple batches, failures and restarts."""

from functools import reduce
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from buyerlens.operators.clients import deduplicate_clients
from buyerlens.operators.listings import portfolios, aggregate_purchase_totals
from buyerlens.operators.market import aggregate_monthly_sales
from buyerlens.operators.master import build_master, join_purchases
from buyerlens.plans.labelled import LabelledClients
from buyerlens.plans.maintenance import (
    CHANGES_DIR,
    ClientTable,
    LabelTable,
    MasterStore,
    PortfolioTable,
)
from buyerlens.plans.results import load_results
from buyerlens.plans.scoring import SCORE_COLUMNS
from buyerlens.plans.training import TrainingSettings
from buyerlens.schema import (
    CLIENT_COLUMNS,
    CLIENT_FEED_SCHEMA,
    CSV_FILES_SCHEMA,
    LISTING_COLUMNS,
    LISTING_FEED_SCHEMA,
    MASTER_COLUMNS,
    SchemaError,
)
from buyerlens.sources.csv_files import Intake
from buyerlens.sources.feeds import union_deliveries
from buyerlens.sources.streams import stream_csv_folders, stream_table
from buyerlens.streaming import landing, refresh, upkeep
from tests import builders
from tests.compare import assert_rows_equal, get_file_mtimes


class FileStreamSource:
    """A Parquet input folder, read as a stream with one file per micro-batch."""

    def __init__(self, spark, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.deliveries = []
        folder.mkdir(parents=True)

    def deliver(self, *deliveries: DataFrame) -> None:
        for df in deliveries:
            df.coalesce(1).write.mode("append").parquet(str(self.folder))
            self.deliveries.append(df)

    @property
    def stream(self) -> DataFrame:
        return stream_table(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.union, self.deliveries)


@pytest.fixture
def client_inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "inbox" / "clients", CLIENT_FEED_SCHEMA)


@pytest.fixture
def listing_inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "inbox" / "listings", LISTING_FEED_SCHEMA)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "table"), str(tmp_path / "checkpoint")


@pytest.fixture(scope="module")
def labelled(spark) -> LabelledClients:
    labels = builders.labels(spark, *((f"C{i}", i % 4) for i in range(25)))
    return LabelledClients.build(*builders.make_varied_feeds(spark, range(30)), labels)


def test_client_merge_keeps_existing_rows_and_is_idempotent(spark, tmp_path):
    table = ClientTable(spark, str(tmp_path))
    table.merge(
        builders.clients(
            spark, {"row_ord": 50, "satisfaction_score": "?"}, {"client_id": None}
        ),
        "old",
    )
    delivery = builders.clients(spark, {}, {"client_id": "NA"}, {"client_id": "C2"})
    assert table.merge(delivery, "new")

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        not table.merge(delivery, "new") and get_file_mtimes(tmp_path) == mtimes_before
    )
    assert_rows_equal(
        table.read().select("origin", "row_ord", "client_id", "satisfaction_score"),
        [("old", 50, "C1", None), ("old", 2, None, 3.0), ("new", 3, "C2", 3.0)],
    )


def test_change_types_reflect_latest_delivery(spark, tmp_path):
    portfolio_table = PortfolioTable(spark, str(tmp_path / "owned"))
    label_table = LabelTable(spark, str(tmp_path / "labels"))
    deliveries = {
        "january": {"A": "x", "B": "x", "C": "x", None: "x"},
        "february": {"A": "y", "B": "y", "D": "y"},
        "march": {"B": "y", "C": "z", "E": "z"},
    }
    for name in [*deliveries, "march"]:
        portfolio_table.merge(
            builders.listings(
                spark, *({"client_ref": client_id} for client_id in deliveries[name])
            ),
            name,
        )
        rows = (
            {"client_id": client_id, "segment_name": segment}
            for client_id, segment in deliveries[name].items()
        )
        label_table.merge(builders.segmented(spark, *rows), name)

    assert_rows_equal(
        portfolio_table.read().select("client_id", "num_properties", "change_type"),
        [
            ("A", 2, "unchanged"),
            ("B", 3, "updated"),
            ("C", 2, "updated"),
            ("D", 1, "unchanged"),
            ("E", 1, "inserted"),
        ],
    )
    assert_rows_equal(
        label_table.read().drop("segment_id"),
        [
            ("A", "y", "y", "untouched"),
            ("B", "y", "y", "confirmed"),
            ("C", "z", "x", "moved"),
            ("D", "y", "y", "untouched"),
            ("E", "z", None, "inserted"),
        ],
    )


def test_median_shift_updates_imputed_clients(spark, tmp_path):
    old_clients = builders.clients(
        spark, {}, {"client_id": None, "satisfaction_score": None}, {"client_id": "C3"}
    )
    new_clients = builders.clients(
        spark,
        *(
            {"client_id": client_id, "satisfaction_score": "5"}
            for client_id in ("C1", "C4", "C5")
        ),
    )
    sale = builders.listings(
        spark, {"client_ref": "C3", "sale_price": None, "floor_area_sqft": None}
    )
    store = MasterStore(spark, str(tmp_path))
    store.merge(old_clients, builders.listings(spark), "old")
    store.merge(new_clients, sale, "new")

    assert_rows_equal(
        store.read(),
        build_master(union_deliveries(old_clients, new_clients), sale).table,
    )
    assert_rows_equal(
        store.read(CHANGES_DIR).select("client_id", "change_type", "changed_columns"),
        [
            (None, "changed", "satisfaction_score"),
            ("C3", "changed", "num_properties,unit_categories"),
            ("C4", "added", None),
            ("C5", "added", None),
        ],
    )


def test_ingestion_resumes_after_failed_batch(spark, client_inbox, folders):
    client_inbox.deliver(
        builders.clients(spark, {}, {}),
        builders.clients(spark, {"row_ord": 7}, {"row_ord": 13}),
    )
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        landing.land_stream(
            client_inbox.stream.filter(
                "assert_true(row_ord != 13, 'stopped midway') IS NULL"
            ),
            *folders,
        )
    client_inbox.deliver(builders.clients(spark, {"row_ord": 3}))
    landing.land_stream(client_inbox.stream, *folders)
    assert_rows_equal(
        landing.land_stream(client_inbox.stream, *folders), client_inbox.rows
    )


@pytest.mark.parametrize("good_files_before", [0, 1])
def test_missing_required_column_fails_before_stream_starts(
    spark, listing_inbox, folders, good_files_before
):
    sales = builders.listings(spark, {"sale_price": None}, {})
    listing_inbox.deliver(*[sales] * good_files_before)
    upkeep.maintain_portfolios_table(listing_inbox.stream, *folders)
    mtimes_before = [get_file_mtimes(Path(folder)) for folder in folders]
    late_file = listing_inbox.folder / "late one.parquet"

    parquet.write_table(sales.drop("sale_price").toArrow(), late_file)
    with pytest.raises(
        SchemaError, match="late one.parquet.*lacks required columns: sale_price"
    ):
        upkeep.maintain_portfolios_table(listing_inbox.stream, *folders)
    assert [get_file_mtimes(Path(folder)) for folder in folders] == mtimes_before

    parquet.write_table(
        sales.drop("tower").withColumnRenamed("sale_price", " Sale_Price ").toArrow(),
        late_file,
    )
    actual = upkeep.maintain_portfolios_table(listing_inbox.stream, *folders)
    assert_rows_equal(
        actual,
        portfolios(
            aggregate_purchase_totals(
                reduce(DataFrame.union, [sales] * (good_files_before + 1))
            )
        ),
    )


def test_invalid_file_arriving_after_schema_validation_fails_batch(
    spark, client_inbox, folders
):
    stream = client_inbox.stream
    client_inbox.deliver(builders.clients(spark, {}).drop("country"))
    with pytest.raises(
        StreamingQueryException, match="lacks the required column country"
    ):
        landing.land_stream(stream, *folders)


def test_csv_files_are_ingested_exactly_once_across_restarts(spark, tmp_path, folders):
    csv_text = ",".join(CLIENT_COLUMNS) + "\nC1\n" + "," * 10
    inbox = FileStreamSource(spark, tmp_path / "inbox", CSV_FILES_SCHEMA)
    inbox.deliver(
        builders.make_csv_files(
            spark, ("clients", csv_text), ("properties", csv_text), first_id=5
        )
    )
    landing.ingest_csv_files(inbox.stream, *folders)
    inbox.deliver(builders.make_csv_files(spark, ("clients", csv_text)))
    intake = landing.ingest_csv_files(inbox.stream, *folders)

    assert_rows_equal(
        intake.ledger.drop("feed"),
        [(1, "landed", 1, 1, 1), (5, "landed", 1, 1, 1), (6, "rejected", 0, 0, 0)],
    )
    assert_rows_equal(
        intake.clients.select("file_id", "client_id"), [(1, "C1"), (5, "C1")]
    )
    assert_rows_equal(
        intake.quarantine.select("file_id", "record_no"), [(1, 2), (5, 2), (6, 0)]
    )


def test_late_arriving_first_row_replaces_stored_duplicate(
    spark, client_inbox, folders
):
    client_inbox.deliver(
        builders.clients(spark, {"row_ord": 9, "region": "Repeat"}, {"client_id": None})
    )
    assert (
        upkeep.maintain_clients_table(client_inbox.stream, *folders)
        .filter("region = 'Repeat'")
        .count()
        == 1
    )

    client_inbox.deliver(
        builders.clients(spark, {"client_type": None}),
        builders.clients(spark, {"row_ord": 5}),
    )
    actual = upkeep.maintain_clients_table(client_inbox.stream, *folders)
    assert_rows_equal(actual, deduplicate_clients(client_inbox.rows).drop("client_key"))


def test_batch_replayed_after_failure_is_not_double_counted(
    spark, listing_inbox, folders, monkeypatch
):
    listing_inbox.deliver(
        *(builders.make_varied_feeds(spark, range(start, 10))[1] for start in range(3))
    )
    original_merge = PortfolioTable.merge

    def merge_then_fail(table, rows, origin, batch):
        original_merge(table, rows, origin, batch)
        if batch == 1:
            raise RuntimeError("stopped before the batch was acknowledged")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PortfolioTable, "merge", merge_then_fail)
        upkeep.maintain_portfolios_table(listing_inbox.stream, *folders)
    actual = upkeep.maintain_portfolios_table(listing_inbox.stream, *folders)
    assert_rows_equal(actual, portfolios(aggregate_purchase_totals(listing_inbox.rows)))


def test_sales_join_to_late_arriving_clients(
    spark, client_inbox, listing_inbox, folders
):
    def update_master() -> DataFrame:
        return upkeep.maintain_master_table(
            client_inbox.stream, listing_inbox.stream, *folders
        )

    clients, listings = builders.make_varied_feeds(spark, range(20))
    listing_inbox.deliver(listings.filter("row_ord % 2 = 0"))
    assert update_master().count() == 0

    client_inbox.deliver(clients.filter("row_ord > 12"))
    assert update_master().count() == 8

    client_inbox.deliver(clients.filter("row_ord <= 12"))
    listing_inbox.deliver(listings.filter("row_ord % 2 = 1"))
    assert_rows_equal(update_master(), build_master(clients, listings).table)


def test_streaming_scores_are_independent_of_batch_boundaries(
    spark, labelled, client_inbox, folders
):
    clients, listings = builders.make_varied_feeds(spark, range(25, 40))
    duplicate_client = builders.clients(
        spark, {"row_ord": 99, "client_id": "C25", "region": "Mars"}
    )
    client_inbox.deliver(duplicate_client, clients.filter("row_ord > 7"))
    upkeep.maintain_scores_table(
        client_inbox.stream, listings, labelled.model, *folders
    )
    client_inbox.deliver(clients.filter("row_ord <= 7"))

    expected = labelled.model.score(
        join_purchases(
            deduplicate_clients(clients), aggregate_purchase_totals(listings)
        )
    )
    actual = upkeep.maintain_scores_table(
        client_inbox.stream, listings, labelled.model, *folders
    )
    assert_rows_equal(actual, expected.select(*SCORE_COLUMNS))


def test_listings_are_not_read_while_client_stream_is_empty(
    spark, labelled, client_inbox, folders
):
    unreadable_listings = (
        builders.listings(spark, {})
        .repartition(1)
        .filter("assert_true(rand() > 1, 'read') IS NULL")
    )
    assert (
        upkeep.maintain_scores_table(
            client_inbox.stream, unreadable_listings, labelled.model, *folders
        ).count()
        == 0
    )


def test_late_sales_are_aggregated_by_event_month(
    spark, labelled, listing_inbox, folders
):
    for start in range(2):
        listing_inbox.deliver(builders.make_varied_feeds(spark, range(start, 30))[1])
        actual = upkeep.maintain_segment_sales_table(
            listing_inbox.stream, labelled.segmented, *folders
        )
    expected = aggregate_monthly_sales(labelled.segmented, listing_inbox.rows)
    assert_rows_equal(
        actual,
        expected.selectExpr(
            *expected.columns[:3], "double(total_price)", "double(max_price)"
        ),
    )


def test_refresh_trains_only_on_new_data_and_resumes_failed_run(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    results = tmp_path / "results"
    deliveries = {
        9: builders.make_varied_feeds(spark, range(20)),
        10: builders.make_varied_feeds(spark, range(15, 30)),
    }

    def write_delivery(delivery_id: int) -> None:
        for feed, df in zip(("clients", "listings"), deliveries[delivery_id]):
            df.write.parquet(str(source / feed / f"delivery={delivery_id}"))

    def run_refresh() -> bool:
        settings = TrainingSettings(swept_ks=[2])
        return refresh.refresh(
            spark, str(source), str(tmp_path / "checkpoint"), str(results), settings
        )

    def fail_training(*_):
        raise RuntimeError("stopped after landing")

    for feed in ("clients", "listings"):
        (source / feed).mkdir(parents=True)
    assert not run_refresh()

    write_delivery(9)
    assert run_refresh()
    mtimes_before = get_file_mtimes(results)
    assert not run_refresh() and get_file_mtimes(results) == mtimes_before

    invalid_file = source / "listings" / "delivery=9" / "broken.parquet"
    parquet.write_table(
        deliveries[9][1].drop("received_at", "row_ord").toArrow(), invalid_file
    )
    with pytest.raises(SchemaError, match="row_ord, received_at"):
        run_refresh()
    assert get_file_mtimes(results) == mtimes_before
    invalid_file.unlink()

    write_delivery(10)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped after landing"
    ):
        patch.setattr(refresh, "train", fail_training)
        run_refresh()
    assert load_results(spark, str(results)).segmented.count() == 20

    assert run_refresh()
    (old_clients, old_listings), (new_clients, new_listings) = deliveries.values()
    expected = build_master(
        union_deliveries(old_clients, new_clients), old_listings.union(new_listings)
    )
    assert_rows_equal(
        load_results(spark, str(results)).segmented.select(*MASTER_COLUMNS),
        expected.table,
    )


def test_refresh_accepts_unpartitioned_feeds(spark, tmp_path):
    for feed, df in zip(
        ("clients", "listings"), builders.make_varied_feeds(spark, range(6))
    ):
        df.write.parquet(str(tmp_path / "source" / feed))
    source, checkpoint, results = (
        str(tmp_path / name) for name in ("source", "checkpoint", "results")
    )
    assert refresh.refresh(
        spark, source, checkpoint, results, TrainingSettings(swept_ks=[])
    )
    assert load_results(spark, results).segmented.count() == 6


def test_refresh_from_csv_ingests_late_files_and_quarantines_invalid_ones(
    spark, tmp_path
):
    inboxes = {feed: tmp_path / feed for feed in ("clients", "properties")}
    results = tmp_path / "results"
    header = ",".join(CLIENT_COLUMNS)

    def run_refresh() -> bool:
        file_stream = stream_csv_folders(
            spark, {feed: str(folder) for feed, folder in inboxes.items()}
        )
        return refresh.refresh_from_files(
            file_stream,
            str(tmp_path / "checkpoint"),
            str(results),
            TrainingSettings(swept_ks=[]),
        )

    for folder in inboxes.values():
        folder.mkdir()
    (inboxes["properties"] / "1.csv").write_text(
        ",".join(LISTING_COLUMNS) + "\nL1,,C2,Sold,70"
    )
    assert not run_refresh()
    (inboxes["clients"] / "5.csv").write_text(f"{header}\nC1,later\nC2,only")
    (inboxes["clients"] / "6.csv").write_text("client_id\nC3")
    assert run_refresh()
    (inboxes["clients"] / "4.csv").write_text(
        f"Notes,{header},notes\nfirst,C1,earlier,,,,,,,,,second"
    )
    assert run_refresh()
    mtimes_before = get_file_mtimes(results)
    assert not run_refresh() and get_file_mtimes(results) == mtimes_before

    assert_rows_equal(
        load_results(spark, str(results)).segmented.select(
            "client_id", "client_type", "total_investment", "notes"
        ),
        [("C1", "Earlier", 0.0, "first"), ("C2", "Only", 70.0, None)],
    )
    (quarantined,) = Intake(
        spark.read.parquet(str(results / "landed" / "files"))
    ).quarantine.collect()
    assert quarantined.file_id.endswith("6.csv") and quarantined.reason.startswith(
        "missing columns"
    )
