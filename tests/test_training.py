"""Tests for the training, scoring and reporting jobs, mostly run through the CLI."""

import csv
import datetime
import os
from pathlib import Path

import pytest

from buyerlens import cli
from buyerlens.operators import segments
from buyerlens.operators.master import build_unimputed_master_rows
from buyerlens.plans import training
from buyerlens.plans.labelled import LabelledClients
from buyerlens.plans.results import load_model, load_results
from buyerlens.plans.training import (
    Trainer,
    TrainingSettings,
    retrain_when_stale,
    train,
)
from buyerlens.sources.versions import get_published_path
from tests import builders
from tests.compare import assert_rows_equal, get_file_mtimes


def write_csv_file(path: Path, defaults: dict, overrides: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(
            file,
            [name for name in defaults if name != "received_at"],
            extrasaction="ignore",
        )
        writer.writeheader()
        writer.writerows(defaults | override for override in overrides)


def run(job: str, **options) -> int:
    return cli.main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def read_published_table(spark, folder: Path, name: str):
    return spark.read.parquet(f"{get_published_path(spark, str(folder), name)}/{name}")


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("source")
    client_rows, listing_rows = builders.make_varied_rows(range(60))
    write_csv_file(
        folder / "clients.csv" / "export.csv", builders.DEFAULT_CLIENT, client_rows
    )
    write_csv_file(
        folder / "properties.csv" / "export.csv", builders.DEFAULT_LISTING, listing_rows
    )
    return folder


@pytest.fixture(scope="module")
def results(spark, source, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("results")
    assert run("train", source=source, results=folder) == 0
    return folder


def test_saved_model_reproduces_training_segments(spark, source, results, tmp_path):
    assert run("score", source=source, results=results, output=tmp_path) == 0
    columns = ["client_id", "cluster", "segment_name"]
    expected = load_results(spark, str(results)).segmented.select(columns)
    assert_rows_equal(
        read_published_table(spark, tmp_path, "scored_clients").select(columns),
        expected,
    )


def test_scoring_includes_purchase_history_of_returning_clients(
    spark, source, results, tmp_path
):
    client_rows, old_sales = builders.make_varied_rows(range(60))
    new_sales = [{"client_ref": "C3"}]
    write_csv_file(tmp_path / "clients.csv", builders.DEFAULT_CLIENT, client_rows[:10])
    write_csv_file(tmp_path / "properties.csv", builders.DEFAULT_LISTING, new_sales)
    assert (
        run(
            "score",
            source=tmp_path,
            history=source,
            results=results,
            output=tmp_path / "scores",
        )
        == 0
    )

    master_df = build_unimputed_master_rows(
        builders.clients(spark, *client_rows[:10]),
        builders.listings(spark, *old_sales, *new_sales),
    )
    scores = read_published_table(spark, tmp_path / "scores", "scored_clients")
    assert_rows_equal(
        scores, load_model(spark, str(results)).score(master_df).select(scores.columns)
    )


def test_panels_and_recommendations_use_training_results(
    spark, source, results, tmp_path
):
    assert (
        run("panels", results=results, output=tmp_path / "panels", region="Quebec") == 0
    )
    assert read_published_table(spark, tmp_path / "panels", "cards").count() == 11
    assert (
        read_published_table(spark, tmp_path / "panels", "choices")
        .filter("item = 'loaded_buyers'")
        .first()
        .display_text
        == "60"
    )

    available_listings = [
        {
            "listing_id": category,
            "unit_category": category,
            "listing_status": "Available",
        }
        for category in ("Apartment", "Office")
    ]
    write_csv_file(
        tmp_path / "properties.csv",
        builders.DEFAULT_LISTING,
        builders.make_varied_rows(range(60))[1] + available_listings,
    )
    assert (
        run("recommend", source=tmp_path, results=results, output=tmp_path / "offers")
        == 0
    )
    assert (
        read_published_table(spark, tmp_path / "offers", "recommendations").count()
        == 60
    )


def test_training_preserves_extra_columns_and_accepts_custom_date_formats(
    spark, tmp_path
):
    notes = [' "quoted",\nagain ', "NA", "discarded"]
    rows = [
        {"client_id": client_id, " Sales.Note ": note}
        for client_id, note in zip(("C1", "C2", "C2"), notes)
    ]
    defaults = builders.DEFAULT_CLIENT | {
        "date_of_birth": "9.3.1984",
        " Sales.Note ": "",
        "features": "own",
    }
    write_csv_file(tmp_path / "clients.csv", defaults, rows)
    write_csv_file(tmp_path / "properties.csv", builders.DEFAULT_LISTING, [{}])
    assert (
        run(
            "train",
            source=tmp_path,
            results=tmp_path / "results",
            date_forms="{day}.{month}.{year}",
        )
        == 0
    )

    birth_date = datetime.date(1984, 3, 9)
    exported = load_results(spark, str(tmp_path / "results")).exported
    assert_rows_equal(
        exported.select("client_id", "date_of_birth", "`sales.note`", "features"),
        [("C1", birth_date, notes[0], "own"), ("C2", birth_date, None, "own")],
    )
    master_df = spark.read.csv(
        f"{get_published_path(spark, str(tmp_path / 'results'))}/master_dataset",
        header=True,
    )
    assert master_df.columns[-2:] == ["sales.note", "features"]


def test_extreme_values_are_standardized_and_clustered(spark):
    client_rows, listing_rows = builders.make_varied_rows(range(30))
    clients = builders.clients(
        spark, {"client_id": "X", "satisfaction_score": "1e200"}, *client_rows
    )
    trainer = Trainer.build(
        clients,
        builders.listings(spark, {"floor_area_sqft": "-1.7e308"}, *listing_rows),
    )
    scaled = builders.collect_matrix(trainer.points)[:, :10]

    assert scaled.mean(axis=0) == pytest.approx(0, abs=1e-9) and scaled.var(
        axis=0
    ) == pytest.approx(1)
    assert (trainer.fit().sizes > 0).tolist() == [True] * 4


def test_report_applies_filter_options(spark, results, tmp_path):
    assert (
        run("report", results=results, output=tmp_path, region="Quebec", top_n=5) == 0
    )
    expected = (
        load_results(spark, str(results)).segmented.filter("region = 'Quebec'").count()
    )
    assert (
        read_published_table(spark, tmp_path, "overview_kpis").first().total_buyers
        == expected
        > 0
    )


def test_retraining_is_noop_when_sources_are_unchanged(source, results, capsys):
    mtimes_before = get_file_mtimes(results)
    assert run("retrain", source=source, results=results) == 0
    assert run("status", source=source, results=results) == 0
    assert capsys.readouterr().out.count("up to date") == 2
    assert get_file_mtimes(results) == mtimes_before


def test_status_reports_missing_results_as_stale(spark, source, tmp_path, capsys):
    assert run("status", source=source, results=tmp_path) == 0
    assert "stale" in capsys.readouterr().out


def test_failed_retraining_preserves_previous_results(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    settings = TrainingSettings(swept_ks=[2])
    old_feeds = builders.make_varied_feeds(spark, range(20))
    new_feeds = builders.make_varied_feeds(
        spark,
        range(30),
        builders.DEFAULT_RECEIVED_AT + datetime.timedelta(microseconds=1),
    )
    assert retrain_when_stale(*old_feeds, folder, settings) == (True, "trained", None)

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(training, "write_csv", raise_disk_full)
        is_stale, status, error = retrain_when_stale(*new_feeds, folder, settings)
    assert (is_stale, status, str(error)) == (True, "failed", "disk full")
    assert load_results(spark, folder).segmented.count() == 20

    assert retrain_when_stale(*new_feeds, folder, settings) == (True, "trained", None)
    assert load_results(spark, folder).segmented.count() == 30


def test_master_jobs_publish_and_merge_is_idempotent(spark, source, tmp_path, capsys):
    folders = {
        "clients": source / "clients.csv",
        "properties": source / "properties.csv",
    }
    assert run("master-from-csv", **folders, output=tmp_path / "master") == 0
    assert run("master", source=source, output=tmp_path / "master") == 0
    for _ in range(2):
        assert (
            run("merge", source=source, store=tmp_path / "store", delivery="june") == 0
        )
    stdout = capsys.readouterr().out
    assert (
        stdout.count("60 clients published") == 2
        and "updated" in stdout
        and "june was merged before" in stdout
    )


def test_follow_job_streams_client_and_listing_folders(spark, tmp_path, capsys):
    folders = {
        name: tmp_path / name for name in ("clients", "listings", "store", "checkpoint")
    }
    for feed_df, folder in zip(
        builders.make_varied_feeds(spark, range(9)), folders.values()
    ):
        feed_df.write.parquet(str(folder))
    assert run("follow", **folders) == 0
    assert "9 clients" in capsys.readouterr().out


def test_adopt_labels_job_publishes_results_and_model(spark, source, tmp_path):
    labels = builders.labels(spark, *((f"C{i}", i % 3) for i in range(40)))
    labels.write.parquet(str(tmp_path / "labels"))
    assert (
        run(
            "adopt-labels",
            source=source,
            labels=tmp_path / "labels",
            results=tmp_path / "results",
        )
        == 0
    )

    assert load_results(spark, str(tmp_path / "results")).segmented.count() == 40
    assert load_model(spark, str(tmp_path / "results")).centroids.clusters.tolist() == [
        0,
        1,
        2,
    ]


def test_missing_inputs_fail_job_with_clear_error(spark, tmp_path, capsys):
    assert run("train", source=tmp_path, results=tmp_path / "results") == 1
    assert "holds none of" in capsys.readouterr().err

    write_csv_file(tmp_path / "clients.csv", {"client_id": "C1"}, [{}])
    write_csv_file(tmp_path / "properties.csv", builders.DEFAULT_LISTING, [{}])
    assert run("train", source=tmp_path, results=tmp_path / "results") == 1
    assert "lacks required columns: client_type" in capsys.readouterr().err

    assert run("report", results=tmp_path / "results", output=tmp_path / "reports") == 1
    assert "Nothing has been published" in capsys.readouterr().err


def test_training_with_fewer_distinct_clients_than_clusters(spark, tmp_path):
    clients = builders.clients(
        spark, {}, {"client_id": None}, {"client_id": "C3", "client_type": "Company"}
    )
    results = train(clients, builders.listings(spark), str(tmp_path))
    assert_rows_equal(
        results.segmented.select("client_id", "segment_name"),
        [
            ("C1", "Global Investors"),
            (None, "Global Investors"),
            ("C3", "Corporate Buyers"),
        ],
    )
    assert results.metrics.first()[:4] == (None, 2, 0.6667, 3)


def test_training_without_clients_publishes_empty_results(spark, tmp_path):
    results = train(builders.clients(spark), builders.listings(spark), str(tmp_path))
    assert results.segmented.count() == 0
    assert tuple(results.metrics.first()) == (None, 0, None, 0, [])


def test_sweep_limits_k_to_below_distinct_vector_count(spark):
    rows = [{"client_id": f"C{i}", "satisfaction_score": str(i % 5)} for i in range(20)]
    sweep = Trainer.build(
        builders.clients(spark, *rows), builders.listings(spark)
    ).sweep()
    assert [row.k for row in sweep.curves.collect()] == [2, 3, 4]


def test_null_labels_yield_empty_segments_and_null_scores(spark):
    clients, listings = builders.make_varied_feeds(spark, range(5))
    labelled = LabelledClients.build(
        clients, listings, builders.labels(spark, ("C1", None))
    )

    assert labelled.segmented.count() == labelled.refitted().count() == 0
    assert labelled.quality() == (None, None)
    scored = labelled.model.score(build_unimputed_master_rows(clients, listings))
    assert_rows_equal(
        scored.select("cluster", "segment_name", "distance"), [(None, None, None)] * 5
    )
