"""Tests for publishing, loading and incremental tables. The edge-case strings are synthetic test data."""

import datetime
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from buyerlens.plans.results import (
    METRICS_DIR,
    SEGMENTED_CSV_DIR,
    load_results,
    write_results,
)
from buyerlens.sources import incremental
from buyerlens.sources.incremental import IncrementalTable
from buyerlens.sources.tables import write_csv
from buyerlens.sources.versions import (
    MissingResultError,
    get_current_version,
    publish_version,
)
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.scratch import materialize, create_scratch_folder
from tests import builders
from tests.compare import assert_rows_equal


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " pad ",
        "None",
        "null",
        '"',
        '""',
        'a"b',
        '"a"',
        '",',
        "a,b",
        "\\",
        'x\\"',
        "#c",
        "星😀",
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "\t",
        ' "a" ',
        "a\x00b",
        chr(0xFEFF) + "x",
        "long, " * 50_000,
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -1.7e308, 123456789.12]
    dates = [None, datetime.date.min, datetime.date.max, datetime.date(1582, 10, 10)]
    rows = [(text, numbers[i % 5], dates[i % 4], text) for i, text in enumerate(texts)]
    df = create_local_dataframe(
        spark, rows, "first string, number double, day date, last string"
    )
    assert set(map(tuple, write_csv(df, str(tmp_path / "table")).collect())) == set(
        rows
    )


def test_readers_see_latest_committed_version(spark, tmp_path):
    folder = str(tmp_path)
    assert get_current_version(spark, folder) is None
    with publish_version(spark, folder, {"run": 1}):
        pass
    with pytest.raises(RuntimeError), publish_version(
        spark, folder, {"run": 2}
    ) as version:
        spark.range(1).write.parquet(f"{version.path}/half")
        raise RuntimeError("stopped midway")
    assert get_current_version(spark, folder).note == {"run": 1}

    with publish_version(spark, folder, {"run": 3}) as version:
        spark.range(1).write.parquet(f"{version.path}/half")
    assert get_current_version(spark, folder).note == {"run": 3}


def test_results_round_trip_with_pretty_printed_metrics(spark, tmp_path):
    clients = builders.segmented(
        spark, {"region": "Île", "unit_categories": "None", "client_type": ""}
    )
    for silhouette in (0.5, 0.123456):
        with publish_version(spark, str(tmp_path)) as version:
            write_results(clients, None, silhouette, version.path)

    (metrics_file,) = Path(version.path, METRICS_DIR).glob("*.json")
    metrics = json.loads(metrics_file.read_text(encoding="utf-8"))
    assert list(metrics.items())[:4] == [
        ("optimal_k_silhouette", None),
        ("trained_k", 1),
        ("silhouette_k4", 0.1235),
        ("total_clients", 1),
    ]
    metrics_file.rename(metrics_file.with_name("edited.json")).write_text(
        json.dumps(metrics, indent=2)
    )

    results = load_results(spark, str(tmp_path))
    assert_rows_equal(results.segmented, clients)
    assert results.metrics.first().segments == results.summary.collect()
    assert results.summary.first().top_region == "Île"


def test_load_results_error_names_missing_result(spark, tmp_path):
    with pytest.raises(MissingResultError, match="Nothing has been published"):
        load_results(spark, str(tmp_path))
    with publish_version(spark, str(tmp_path)) as version:
        write_csv(builders.segmented(spark, {}), f"{version.path}/{SEGMENTED_CSV_DIR}")
    with pytest.raises(MissingResultError, match="segment_summary"):
        load_results(spark, str(tmp_path))


def test_incremental_table_applies_batches_exactly_once_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_PARTS", 3)
    table = IncrementalTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
    )
    for batch_id in range(7):
        batch_df = spark.range(batch_id + 1).selectExpr("id", "bigint(1) AS amount")
        assert table.apply(batch_df, "feed", batch_id)
        assert not table.apply(batch_df, "feed", batch_id)

    with pytest.raises(Exception, match="stopped midway"):
        table.apply(
            spark.range(1).selectExpr(
                "id", "bigint(raise_error('stopped midway')) AS amount"
            ),
            "feed",
            7,
        )
    assert len(get_current_version(spark, str(tmp_path)).note["parts"]) <= 3
    assert_rows_equal(table.read(), [(key, 7 - key) for key in range(7)])


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "example"
        )
