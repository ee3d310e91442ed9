"""Test cleaning, the master table and data quality audits against hand-computed results."""

import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from buyerlens.operators import quality
from buyerlens.operators.clients import attach_labels, deduplicate_clients
from buyerlens.operators.listings import portfolios, aggregate_purchase_totals
from buyerlens.operators.master import build_master
from buyerlens.operators.medians import MedianStats, compute_exact_medians
from buyerlens.schema import MASTER_COLUMNS, SchemaError
from buyerlens.sources.feeds import union_deliveries, read_sources
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.ranking import numbered
from tests import builders
from tests.compare import assert_rows_equal

# Synthetic clients and sales with deliberate data quality issues.
CLIENTS_CSV = """\
 Client_ID ,client_type,gender,country,region,date_of_birth,acquisition_purpose,loan_applied,referral_channel,\
satisfaction_score
C1, individual ,f,USA,california,1984-01-01,home,YES,website,1
C2,COMPANY,,france,ile-de-france,5/11/1968,INVESTMENT,no,,2
C1,Company,m,Canada,quebec,1950-01-01,Investment,No,Agency,5
C3,Individual,unknown,NA,,2010-06-01,Home,No,Agency,bad
C4,Individual,M,usa,oregon,1900-01-01,,,Website,4
C5,,M,Canada,quebec,not a date,Investment,Yes,Agency,5
"""
PROPERTIES_CSV = """\
listing_id,client_ref,listing_status,sale_price,floor_area_sqft,unit_category,transaction_date
1,C1,sold,"$100,000.00",1000,office,2024-01-05
2,C1, SOLD ,"$500,000.00",2000,apartment,2024-02-05
3,C1,Available,"$900,000.00",900,Apartment,2024-03-05
4,C2,Sold,TBD,800,Office,bad
5,C3,Sold,"$250,000.50",0,Apartment,2024-04-05
,C3,Sold,"$50,000.00",0,Apartment,2024-04-06
7,,Sold,"$70,000.00",700,Apartment,2024-05-05
8,C9,Sold,"$80,000.00",800,Apartment,2024-06-05
"""


@pytest.mark.parametrize("multi_line", [True, False])
def test_builds_master_table_from_csv_files(spark, tmp_path, multi_line):
    (tmp_path / "clients.csv").write_text(CLIENTS_CSV)
    (tmp_path / "properties.csv").write_text(PROPERTIES_CSV)
    master = build_master(*read_sources(spark, str(tmp_path), multi_line)).table

    expected = {
        "row_ord": [1, 2, 4, 5, 6],
        "client_type": ["Individual", "Company", "Individual", "Individual", None],
        "gender": ["F", "Unknown", "UNKNOWN", "M", "M"],
        "country": ["Usa", "France", "Unknown", "Usa", "Canada"],
        "region": ["California", "Ile-De-France", "Unknown", "Oregon", "Quebec"],
        "satisfaction_score": [1, 2, 3, 4, 5],
        "num_properties": [2, 1, 1, 0, 0],
        "total_investment": [600000, 0, 300000.5, 0, 0],
        "avg_sale_price": [300000, 0, 150000.25, 0, 0],
        "avg_floor_area": [1500, 800, 0, 0, 0],
        "max_sale_price": [500000, 0, 250000.5, 0, 0],
        "unit_categories": ["Apartment,Office", "Office", "Apartment", "None", "None"],
        "age": pytest.approx([40, 55.641342, 18, 100, 47.820671]),
        "is_investor": [0, 1, 0, 0, 1],
        "loan_applied_flag": [1, 0, 0, 0, 1],
        "price_per_sqft": [200, 0, 0, 0, 0],
    }
    assert tuple(master.columns) == MASTER_COLUMNS
    assert (
        master.orderBy("client_id").select(*expected).toArrow().to_pydict() == expected
    )


def test_deduplication_keeps_entire_first_row_and_matches_ids_exactly(spark):
    raw_clients = builders.clients(
        spark,
        {"row_ord": 9, "client_type": "Company", "region": "Later"},
        {"row_ord": -2, "client_type": None},
        {"client_id": "C1 "},
        {"client_id": "c1"},
        {"client_id": "N/A", "region": "First"},
        {"client_id": None},
        {"client_id": ""},
    )
    assert_rows_equal(
        deduplicate_clients(raw_clients).select(
            "client_id", "client_type", "region", "rows_seen"
        ),
        [
            ("C1", None, "Oregon", 2),
            ("C1 ", "Individual", "Oregon", 1),
            ("c1", "Individual", "Oregon", 1),
            (None, "Individual", "First", 3),
        ],
    )


def test_portfolios_skip_nulls_and_count_duplicates(spark):
    raw_listings = builders.listings(
        spark,
        {},
        {},
        {
            "listing_id": "NULL",
            "sale_price": "-$50,000",
            "floor_area_sqft": "x",
            "unit_category": " ",
        },
        {
            "client_ref": "C2",
            "sale_price": None,
            "floor_area_sqft": None,
            "unit_category": "n/a",
        },
        {"client_ref": "nan"},
        {"listing_status": None},
    )
    assert_rows_equal(
        portfolios(aggregate_purchase_totals(raw_listings)),
        [
            ("C1", 2, 150_000.0, 50_000.0, 1000.0, 100_000.0, ",Apartment"),
            ("C2", 1, 0.0, None, None, None, ""),
        ],
    )


def test_nulls_are_not_imputed_when_median_is_undefined(spark):
    raw_clients = builders.clients(
        spark, {"client_id": None, "date_of_birth": None, "satisfaction_score": "five"}
    )
    master = build_master(
        raw_clients, builders.listings(spark, {"client_ref": None})
    ).table
    assert_rows_equal(
        master.select("age", "satisfaction_score", "num_properties"), [(None, None, 0)]
    )


def test_schema_error_names_missing_or_duplicate_columns(spark):
    clients = builders.clients(spark)
    listings = builders.listings(spark)
    with pytest.raises(
        SchemaError, match="client feed lacks required columns: gender, region"
    ):
        build_master(clients.drop("gender", "region"), listings)
    with pytest.raises(SchemaError, match="more than once: sale_price"):
        build_master(clients, listings.withColumn(" Sale_Price", lit("1")))


def test_attach_labels_uses_first_label_row_per_client(spark):
    raw_clients = builders.clients(
        spark, {}, {"client_id": "C2"}, {"client_id": "C3"}, {"client_id": "NA"}
    )
    labels = builders.labels(
        spark,
        ("", 5),
        ("NA", 6),
        ("C1", None),
        ("C1", 1),
        ("C2", -7),
        (None, 2),
        ("C9", 3),
    )
    assert_rows_equal(
        attach_labels(deduplicate_clients(raw_clients), labels, ["desk_group"]).select(
            "client_id", "desk_group", "label_rows"
        ),
        [("C1", None, 2), ("C2", -7, 1), ("C3", None, 0), (None, 2, 1)],
    )


def test_union_deliveries_preserves_file_order(spark):
    first = builders.clients(spark, {"row_ord": 5}, {"row_ord": 90})
    second = builders.clients(
        spark, {"row_ord": -3, "region": "B"}, {"row_ord": 1, "region": "B"}
    )
    combined = union_deliveries(
        first, second, builders.clients(spark), builders.clients(spark, {"region": "C"})
    )
    assert_rows_equal(
        combined.select("row_ord", "region"),
        [(5, "Oregon"), (90, "Oregon"), (91, "B"), (95, "B"), (96, "C")],
    )


def test_medians_are_exact(spark, small_limit):
    rng = np.random.default_rng(1)
    columns = {
        "even": [*rng.normal(size=200).tolist(), None],
        "odd": rng.integers(0, 9, 201).astype(float).tolist(),
        "split": [1.0] * 100 + [4.0] * 100 + [None],
        "empty": [None] * 201,
    }
    df = create_local_dataframe(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} double" for name in columns),
    )
    non_null_values = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    assert compute_exact_medians(df, list(columns)) == {
        name: MedianStats(
            statistics.median(values) if values else None,
            len(values),
            201 - len(values),
        )
        for name, values in non_null_values.items()
    }


def test_row_numbers_for_skewed_group_spanning_range_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("id", "if(id < 2990, 'hot', 'cold') AS kind")
    assert_rows_equal(
        numbered(df, "kind", [desc("id")], "number").select("id", "number"),
        [(key, 2990 - key if key < 2990 else 3000 - key) for key in range(3000)],
    )


def test_every_dropped_duplicate_is_compared_with_retained_row(spark):
    duplicates = [
        {"region": "oregon", "gender": None} if i % 2 else {"country": "NULL"}
        for i in range(500)
    ]
    raw_clients = builders.clients(
        spark, {"country": None}, *duplicates, {"client_id": "C2"}
    )
    assert_rows_equal(
        quality.find_dropped_duplicates(raw_clients),
        [
            (i + 2, "C1", 1, "country,gender,region" if i % 2 else "")
            for i in range(500)
        ],
    )


def test_reconciliation_assigns_first_matching_outcome_to_each_listing(spark):
    listings = builders.listings(
        spark,
        {"listing_status": None, "client_ref": None},
        {"listing_status": "Reserved"},
        {"client_ref": "NA", "listing_id": None},
        {"client_ref": "C1 ", "sale_price": "tbd"},
        {},
        {},
    )
    assert_rows_equal(
        quality.reconcile_listings(
            builders.clients(spark, {}, {}, {"client_id": None}), listings
        ),
        [
            ("not_sold", 2, 0, 0, 1, Decimal("200000.00")),
            ("no_client_ref", 1, 1, 0, 0, Decimal("100000.00")),
            ("unknown_client", 1, 0, 1, 1, Decimal("0.00")),
            ("counted", 2, 0, 0, 1, Decimal("200000.00")),
        ],
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    count = 200_000
    df = spark.range(1, count + 1, numPartitions=7).selectExpr(
        "id AS rank", "double(NULL) AS nothing"
    )
    for row in quality.compute_approx_quantiles(df, ["rank", "nothing"]).collect():
        if row.measure == "nothing":
            assert row[2:] == (0, None, None, None)
        else:
            assert row[2:5] == (count, 1, count)
            assert (
                row.estimate.is_integer()
                and abs(row.estimate - count * row.percent / 100) <= count / 1000
            )
