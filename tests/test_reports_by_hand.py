"""Tests for the reports against hand-computed results for five clients, covering nulls, empty strings and ties."""

import math
from decimal import Decimal

import pytest

from buyerlens.operators import contrasts, dashboard, filters, market, quality, tallies
from buyerlens.operators.filters import View
from buyerlens.operators.recommendations import build_recommendations
from buyerlens.support.scratch import materialize
from tests import builders
from tests.compare import assert_rows_equal

INVESTOR = {"acquisition_purpose": "Investment", "is_investor": 1}
BORROWER = {"loan_applied": "Yes", "loan_applied_flag": 1}
NO_PURCHASES = {"num_properties": 0, "total_investment": 0.0, "avg_sale_price": 0.0}


@pytest.fixture(scope="module")
def clients(spark):
    """Five clients. Defaults unless overridden: age 40, Oregon, Usa, satisfaction score 3 and one unit bought for 100,000."""
    rows = [
        {
            "client_id": "C1",
            "segment_name": "A",
            "age": 29.9,
            "satisfaction_score": 5.0,
            **INVESTOR,
            **BORROWER,
        },
        {
            "client_id": "C2",
            "segment_name": "A",
            "num_properties": 2,
            "total_investment": 5e5,
            "avg_sale_price": 2.5e5,
        },
        {
            "client_id": None,
            "segment_name": "A",
            "acquisition_purpose": None,
            "date_of_birth": None,
            **NO_PURCHASES,
        },
        {
            "client_id": "C4",
            "segment_name": "B",
            "country": "",
            "referral_channel": "Agency",
            **INVESTOR,
        },
        {
            "client_id": "C5",
            "segment_name": "B",
            "client_type": None,
            "age": 100.0,
            **NO_PURCHASES,
            **BORROWER,
        },
    ]
    return materialize(builders.segmented(spark, *rows).coalesce(1), "clients")


@pytest.fixture(scope="module")
def selection(spark, clients):
    views = [
        View(1, chosen_segment="B"),
        View(2, country="Usa", acquisition_purpose="Investment"),
        View(3, region="Mars"),
    ]
    return materialize(
        filters.aggregate_for_views(
            clients, filters.build_views_table(spark, *views), "referral_channel"
        ),
        "views",
    )


def test_missing_values(spark):
    raw_df = builders.clients(
        spark,
        *(
            {"satisfaction_score": value, "region": value}
            for value in (None, "", "NA", " NA", " 4")
        ),
    )
    counts_df = quality.count_cells_by_validity(
        raw_df, "t", ("region", "satisfaction_score")
    )
    assert_rows_equal(
        counts_df,
        [("t", "region", 5, 1, 2, 0, 2), ("t", "satisfaction_score", 5, 1, 2, 1, 1)],
    )


def test_market_mix(clients):
    assert_rows_equal(
        market.compute_client_mix(clients).filter(
            "attribute IN ('client_type', 'country')"
        ),
        [
            ("client_type", "Individual", 4, 80.0, 1.0, 175_000.0, 3.5, 150_000.0),
            ("client_type", None, 1, 20.0, 0.0, 0.0, 3.0, None),
            ("country", "Usa", 4, 80.0, 0.75, 150_000.0, 3.5, 175_000.0),
            ("country", "", 1, 20.0, 1.0, 100_000.0, 3.0, 100_000.0),
        ],
    )


def test_financing_by_age(clients):
    assert_rows_equal(
        market.compute_loan_demand_by_age(clients),
        [
            ("A", 20, 1, 0, 1, 100.0, 100_000.0),
            ("A", 40, 2, 1, 0, 0.0, None),
            ("B", 40, 1, 0, 0, 0.0, None),
            ("B", 100, 1, 0, 1, 100.0, 0.0),
        ],
    )


def test_unit_preferences(spark, clients):
    unknown_category = {"unit_category": None, "sale_price": "?"}
    other_sales = [
        {"unit_category": "office", "client_ref": "C2", "sale_price": "7"},
        {"client_ref": "C4", "unit_category": " "},
    ]
    ignored = [
        {"client_ref": None},
        {"client_ref": "C9"},
        {"listing_status": "Reserved", "unit_category": "Office"},
    ]
    assert_rows_equal(
        market.compute_unit_preferences(
            clients,
            builders.listings(
                spark, {}, unknown_category, unknown_category, *other_sales, *ignored
            ),
        ),
        [
            ("A", "Apartment", 1, 1, 100_000.0, 100_000.0, 25.0, True),
            ("A", "Office", 1, 1, 7.0, 7.0, 25.0, False),
            ("A", None, 2, 1, 0.0, None, 50.0, False),
            ("B", "", 1, 1, 100_000.0, 100_000.0, 100.0, True),
        ],
    )


def test_regional_targeting(clients):
    assert_rows_equal(
        market.compute_regional_density(clients),
        [
            ("A", "Usa", "Oregon", 3, 600_000.0, 75.0, 1.25, 1),
            ("B", "", "Oregon", 1, 100_000.0, 100.0, 2.5, 1),
            ("B", "Usa", "Oregon", 1, 0.0, 25.0, 0.625, 2),
        ],
    )


def test_filter_combinations(clients):
    assert_rows_equal(
        filters.build_segment_cube(clients).filter("filter_mask IN (0, 11)"),
        [
            (
                0,
                "All",
                "All",
                "All",
                "All",
                "A",
                3,
                200_000.0,
                1.0,
                100 / 3,
                100 / 3,
                11 / 3,
            ),
            (0, "All", "All", "All", "All", "B", 2, 50_000.0, 0.5, 50.0, 50.0, 3.0),
            (
                11,
                "Usa",
                "All",
                "Investment",
                "Individual",
                "A",
                1,
                100_000.0,
                1.0,
                100.0,
                100.0,
                5.0,
            ),
            (
                11,
                "Usa",
                "All",
                "Home",
                "Individual",
                "A",
                1,
                500_000.0,
                2.0,
                0.0,
                0.0,
                3.0,
            ),
            (
                11,
                "",
                "All",
                "Investment",
                "Individual",
                "B",
                1,
                100_000.0,
                1.0,
                100.0,
                0.0,
                3.0,
            ),
        ],
    )


def test_segment_profile_long(selection):
    metric_values = {
        (1, "A"): (200.0, 11 / 3, 100 / 3),
        (1, "B"): (50.0, 3.0, 50.0),
        (2, "A"): (100.0, 5.0, 100.0),
    }
    labels = ("Avg Investment ($K)", "Avg Satisfaction", "Loan Rate (%)")
    expected = [
        (*key, *metric)
        for key, values in metric_values.items()
        for metric in zip(labels, values)
    ]
    assert_rows_equal(dashboard.profile_metrics(selection), expected)


def test_investor_behavior(selection):
    assert_rows_equal(
        dashboard.behavior_metrics(selection),
        [
            (1, "A", 200_000.0, 1.0, 100 / 3, 100 / 3, 11 / 3),
            (1, "B", 50_000.0, 0.5, 50.0, 50.0, 3.0),
            (2, "A", 100_000.0, 1.0, 100.0, 100.0, 5.0),
        ],
    )


def test_purpose_mix(selection):
    view_1_rows = [
        (1, segment, purpose, 1)
        for segment in "AB"
        for purpose in ("Home", "Investment")
    ]
    assert_rows_equal(
        dashboard.buyers_by_purpose(selection),
        [*view_1_rows, (2, "A", "Investment", 1)],
    )


def test_country_segment_counts(selection):
    assert_rows_equal(
        dashboard.buyers_by_country(selection),
        [(1, "Usa", "A", 3), (1, "Usa", "B", 1), (1, "", "B", 1), (2, "Usa", "A", 1)],
    )


def test_referral_mix(selection):
    expected = [
        (1, "B", "Agency", 1, 1),
        (1, "B", "Website", 1, 2),
        (2, "A", "Website", 1, 1),
    ]
    assert_rows_equal(dashboard.referral_breakdown(selection), expected)


def test_filter_choices_and_kpi_cards(clients, selection):
    choices_df = dashboard.build_choice_rows(
        tallies.tally_clients(clients, filters.FILTER_COLUMNS), selection
    )
    assert_rows_equal(
        choices_df.filter("item IN ('country', 'loaded_buyers', 'segment_option')"),
        [
            *((None, "country", *option) for option in enumerate(["All", "", "Usa"])),
            (None, "loaded_buyers", 0, "5"),
            *(
                (view_id, "segment_option", *option)
                for view_id, *option in [(1, 0, "A"), (1, 1, "B"), (2, 0, "A")]
            ),
        ],
    )
    cards = {
        row.item: row.display_text
        for row in dashboard.build_card_rows(selection).filter("view_id = 1").collect()
    }
    assert len(cards) == 11
    assert (
        cards.items()
        >= {
            "buyers": "2",
            "total_buyers": "5",
            "avg_investment": "$50,000",
            "top_country": "",
        }.items()
    )


def test_feature_drift(spark, clients):
    incoming_df = builders.segmented(
        spark, {"country": "Peru", "num_properties": 3}, {"num_properties": 1}
    )
    assert_rows_equal(
        contrasts.compute_feature_drift(clients, incoming_df).filter(
            "feature IN ('country', 'num_properties', 'price_per_sqft')"
        ),
        [
            ("country", "Usa", 0.8, 0.5, False, -0.75),
            ("country", "", 0.2, 0.0, False, -0.5),
            ("country", "Peru", 0.0, 0.5, True, None),
            ("num_properties", None, 0.8, 2.0, False, 1.2 / math.sqrt(0.56)),
            ("price_per_sqft", None, 100.0, 100.0, False, None),
        ],
    )


def test_compare_segment_features(clients):
    assert_rows_equal(
        contrasts.compare_segment_features(clients).filter(
            "feature IN ('client_type', 'satisfaction_score')"
        ),
        [
            ("A", "client_type", "Individual", 1.0, 0.8, 0.5),
            ("B", "client_type", "Individual", 0.5, 0.8, -0.75),
            ("B", "client_type", None, 0.5, 0.2, 0.75),
            ("A", "satisfaction_score", None, 11 / 3, 3.4, 1 / 3),
            ("B", "satisfaction_score", None, 3.0, 3.4, -0.5),
        ],
    )


def test_recommendations(spark, clients):
    """C5 has no purchases, so it falls back to its segment's price. Ties are broken by lower price, then smaller listing ID."""
    listing_prices = {
        "L7": "99999",
        "L6": "99999",
        "L5": "100001",
        "L4": "250000.01",
        "L3": "0",
        "L2": "100000",
        "L8": "10",
    }
    rows = [
        {"listing_id": listing_id, "sale_price": price, "listing_status": "available"}
        for listing_id, price in listing_prices.items()
    ]
    listings = builders.listings(
        spark, *rows, {"listing_id": "L2"}, {"client_ref": "C4", "sale_price": "20.99"}
    )
    closest_matches = [
        (1, 100_000, "L6", Decimal(99_999)),
        (2, 100_000, "L7", Decimal(99_999)),
    ]
    assert_rows_equal(
        build_recommendations(clients, listings, count=2).drop(
            "segment_name", "unit_category"
        ),
        [
            *(
                (client_id, *recommendation)
                for client_id in ("C1", "C4")
                for recommendation in closest_matches
            ),
            ("C2", 1, 250_000, "L4", Decimal("250000.01")),
            ("C2", 2, 250_000, "L5", Decimal(100_001)),
            ("C5", 1, 20, "L8", Decimal(10)),
            ("C5", 2, 20, "L6", Decimal(99_999)),
        ],
    )
