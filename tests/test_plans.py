"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame

from buyerlens.operators import dashboard, filters
from buyerlens.operators.clients import attach_labels, deduplicate_clients
from buyerlens.operators.listings import aggregate_purchase_totals
from buyerlens.operators.master import build_unimputed_master_rows, join_purchases
from buyerlens.plans.results import load_results, write_results
from buyerlens.sources.feeds import read_tables
from buyerlens.sources.versions import publish_version
from buyerlens.support import bounded
from buyerlens.support.scratch import materialize
from tests import builders
from tests.compare import assert_rows_equal


@pytest.fixture
def plan_of(spark_setting, capsys):
    """Provide a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def joined(spark, small_data) -> DataFrame:
    clients, listings, labels = read_tables(
        spark, small_data, "buyers_raw", "listings_raw", "buyer_labels"
    )
    return join_purchases(
        attach_labels(deduplicate_clients(clients), labels, ["desk_group"]),
        aggregate_purchase_totals(listings),
    )


def test_each_feed_is_partially_aggregated_then_shuffled_once(joined, plan_of):
    plan = plan_of(joined)
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange .*\n.*Aggregate.*partial_", plan))
        == 3
    )
    assert "IsNotNull(client_ref)" in plan and "Python" not in plan
    assert not re.search("tower|transaction_date|received_at|fine_group", plan)


def test_codegen_methods_stay_within_jit_size_limit(joined, plan_of, spark_setting):
    """The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them nearly doubles the join stage's runtime."""
    spark_setting("spark.sql.adaptive.enabled", "false")
    assert (
        max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(joined, "codegen")))
        )
        <= 8000
    )


def test_clients_are_reduced_before_joining_views(spark, plan_of):
    clients = materialize(builders.segmented(spark, {}), "clients")
    views = filters.build_views_table(spark, filters.View())
    metrics_plan = plan_of(
        dashboard.behavior_metrics(filters.aggregate_for_views(clients, views))
    )
    members_plan = plan_of(dashboard.first_segment_members(clients, views))

    assert re.search(r"Generate explode[\s\S]*partial_", metrics_plan)
    assert re.search(r"Generate explode[\s\S]*WindowGroupLimit.*Partial", members_plan)
    assert not re.search("NestedLoop|Cartesian", metrics_plan + members_plan)


@pytest.mark.parametrize("bloom_words", [0, bounded.MAX_BLOOM_WORDS])
def test_client_batch_is_broadcast_only_within_size_limits(
    spark, plan_of, small_limit, monkeypatch, bloom_words
):
    monkeypatch.setattr(bounded, "MAX_BLOOM_WORDS", bloom_words)
    clients, _ = builders.make_varied_feeds(spark, range(5, 9))
    _, listings = builders.make_varied_feeds(spark, range(30))
    master_df = build_unimputed_master_rows(clients, listings)

    assert ("Broadcast" in plan_of(master_df)) == (
        bounded.MAX_SMALL_ROWS > 0 or bloom_words > 0
    )
    assert_rows_equal(
        master_df,
        join_purchases(
            deduplicate_clients(clients), aggregate_purchase_totals(listings)
        ),
    )


def test_prefilter_counts_distinct_keys_and_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", 10)
    df = spark.range(0, 20_000, 1, 2)
    assert_rows_equal(
        bounded.prefilter_by_join_keys(df, df.selectExpr("nullif(id % 3, 0) AS id")),
        [(1,), (2,)],
    )
    retained_ids = {
        row.id
        for row in bounded.prefilter_by_join_keys(df, df.filter("id < 1000")).collect()
    }
    assert retained_ids >= set(range(1000)) and len(retained_ids) < 2000


def test_collect_if_small_enforces_byte_limit_on_long_strings(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_SMALL_BYTES", 1000)
    assert (
        bounded.collect_if_small(
            spark.range(3).selectExpr("repeat('x', 300) AS text")
        ).num_rows
        == 3
    )
    assert (
        bounded.collect_if_small(
            spark.range(4).selectExpr("array(repeat('x', 300)) AS texts")
        )
        is None
    )


def test_view_join_avoids_shuffle_and_explodes_only_used_filter_masks(spark, plan_of):
    clients = materialize(builders.segmented(spark, {}), "clients")
    views = filters.build_views_table(
        spark,
        filters.View(1),
        filters.View(2, country="Usa"),
        filters.View(3, country="Peru"),
    )
    plan = plan_of(filters.join_matching_views(clients, views))
    assert "explode([0,8])" in plan and "Exchange hashpartitioning" not in plan


def test_reports_scan_parquet_with_column_pruning(spark, plan_of, tmp_path):
    with publish_version(spark, str(tmp_path)) as version:
        write_results(builders.segmented(spark, {}), None, None, version.path)
    plan = plan_of(filters.options(load_results(spark, str(tmp_path)).segmented))
    assert "FileScan parquet" in plan and not re.search(
        "FileScan csv|total_investment", plan
    )
