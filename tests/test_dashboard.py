"""Test dashboard filters and reports against hand-computed results, covering ties, nulls and empty selections."""

from pyspark.sql import Row

from buyerlens.operators import dashboard, filters, segments
from buyerlens.operators.filters import View, build_views_table
from tests import builders
from tests.compare import assert_rows_equal

CORPORATE_SEGMENT = {"segment_id": 2, "segment_name": "Corporate Buyers"}


def test_filters_match_exactly_and_never_match_null(spark):
    clients = builders.segmented(
        spark, {}, {"country": "All"}, {"country": ""}, {"client_type": None}
    )
    views = build_views_table(
        spark,
        View(1, "All", "", None),
        View(2, "Usa"),
        View(3, "usa"),
        View(4, "Usa", "Oregon", "Home", "Individual"),
        View(5, "all"),
    )
    assert_rows_equal(
        filters.join_matching_views(clients, views).select("view_id", "row_ord"),
        [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 4), (4, 1)],
    )
    assert_rows_equal(
        filters.options(clients).filter("filter_name = 'country'").drop("filter_name"),
        [(0, "All"), (1, ""), (2, "All"), (3, "Usa")],
    )


def test_region_shares_tie_breaking_and_top_n_cutoff(spark):
    rows = [{"region": "Big"}] * 15 + [{"region": "Big"} | CORPORATE_SEGMENT]
    rows += [{"region": "Even"}, {"region": "Even"} | CORPORATE_SEGMENT] * 2 + [
        {"region": name} for name in "EDCBA"
    ]
    selection = filters.aggregate_for_views(
        builders.segmented(spark, *rows), build_views_table(spark, View(top_n=1))
    )

    assert_rows_equal(
        dashboard.region_shares(selection).filter("region = 'Big'").select("share_pct"),
        [(6.2,), (93.8,)],
    )
    assert_rows_equal(
        dashboard.top_segment_by_region(selection).drop("view_id"),
        [
            ("Big", 16, "Global Investors", "93.8%", 1),
            ("Even", 4, "Corporate Buyers", "50.0%", 2),
        ]
        + [
            (name, 1, "Global Investors", "100.0%", rank)
            for rank, name in enumerate("ABC", start=3)
        ],
    )


def test_reports_handle_views_with_no_matching_clients(spark):
    clients = builders.segmented(spark, {}, CORPORATE_SEGMENT | {"loan_applied": None})
    views = build_views_table(
        spark, View(1), View(2, "Nowhere"), View(3, chosen_segment="Holiday Buyers")
    )
    selection = filters.aggregate_for_views(
        clients, views, "referral_channel", "loan_applied"
    )

    assert_rows_equal(
        dashboard.segment_insights(selection, views).select(
            "view_id", "segment_name", "buyers", "avg_age", "top_region"
        ),
        [
            (1, "Corporate Buyers", 1, 40.0, "Oregon"),
            (2, None, 0, None, "N/A"),
            (3, "Holiday Buyers", 0, None, "N/A"),
        ],
    )
    assert_rows_equal(
        dashboard.headline_metrics(
            selection, views, Row(silhouette_k4=None, optimal_k_silhouette=2)
        ),
        [(1, 2, 2, None, 2), (2, 0, 0, None, 2), (3, 2, 2, None, 2)],
    )
    assert_rows_equal(
        dashboard.format_insight_cards(selection).select("view_id", "total_buyers"),
        [(1, "2")],
    )
    assert_rows_equal(dashboard.loan_breakdown(selection), [])


def test_first_members_of_selected_segment_are_ranked_across_all_filter_values(spark):
    rows = [
        {"client_id": f"C{i}", "region": f"R{i % 3}", "row_ord": -i} for i in range(12)
    ]
    clients = builders.segmented(spark, *rows, CORPORATE_SEGMENT | {"client_id": None})
    views = build_views_table(
        spark, View(1), View(2, chosen_segment="Global Investors")
    )
    assert_rows_equal(
        dashboard.first_segment_members(clients, views, count=3).select(
            "view_id", "position", "client_id"
        ),
        [(1, 1, None), (2, 1, "C11"), (2, 2, "C10"), (2, 3, "C9")],
    )


def test_summary_counts_non_null_ids_and_breaks_ties_by_name(spark):
    rows = [{"region": name} for name in "bacbac"] + [
        {"region": "z", "client_id": None, "age": 47.0}
    ]
    summary = segments.summarize_segments(builders.segmented(spark, *rows))
    assert_rows_equal(
        summary.select("buyers", "avg_age", "top_region"), [(6, 41.0, "a")]
    )
