"""Builders for small test inputs. All people, places and amounts are synthetic."""

import datetime
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from buyerlens.functions.vectors import VECTOR_TYPE, Block
from buyerlens.operators.points import Points
from buyerlens.schema import (
    CLIENT_FEED_SCHEMA,
    CSV_FILES_SCHEMA,
    LISTING_FEED_SCHEMA,
    SEGMENTED_SCHEMA,
)
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.scratch import materialize

DEFAULT_RECEIVED_AT = datetime.datetime(2023, 6, 1, 8)

DEFAULT_CLIENT = {
    "client_id": "C1",
    "client_type": "Individual",
    "gender": "F",
    "country": "Usa",
    "region": "Oregon",
    "date_of_birth": "1984-01-01",
    "acquisition_purpose": "Home",
    "loan_applied": "No",
    "referral_channel": "Website",
    "satisfaction_score": "3",
    "received_at": DEFAULT_RECEIVED_AT,
}
DEFAULT_LISTING = {
    "listing_id": "L1",
    "tower": "North",
    "client_ref": "C1",
    "listing_status": "Sold",
    "sale_price": "$100,000.00",
    "floor_area_sqft": "1000",
    "unit_category": "Apartment",
    "transaction_date": "2023-05-20",
    "received_at": DEFAULT_RECEIVED_AT,
}
DEFAULT_SEGMENTED_CLIENT = {
    name: value for name, value in DEFAULT_CLIENT.items() if name != "received_at"
} | {
    "date_of_birth": datetime.date(1984, 1, 1),
    "satisfaction_score": 3.0,
    "num_properties": 1,
    "total_investment": 100_000.0,
    "avg_sale_price": 100_000.0,
    "avg_floor_area": 1000.0,
    "max_sale_price": 100_000.0,
    "unit_categories": "Apartment",
    "age": 40.0,
    "is_investor": 0,
    "loan_applied_flag": 0,
    "price_per_sqft": 100.0,
    "cluster": 0,
    "segment_id": 0,
    "segment_name": "Global Investors",
}


def _table(
    spark: SparkSession, defaults: dict, overrides: tuple[dict, ...], schema: str
) -> DataFrame:
    rows = [
        {"row_ord": row_ord} | defaults | override
        for row_ord, override in enumerate(overrides, start=1)
    ]
    return create_local_dataframe(spark, [tuple(row.values()) for row in rows], schema)


def clients(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw client feed with one row per dict of overrides to ``DEFAULT_CLIENT``."""
    return _table(spark, DEFAULT_CLIENT, overrides, CLIENT_FEED_SCHEMA)


def listings(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _table(spark, DEFAULT_LISTING, overrides, LISTING_FEED_SCHEMA)


def segmented(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _table(spark, DEFAULT_SEGMENTED_CLIENT, overrides, SEGMENTED_SCHEMA)


def labels(spark: SparkSession, *rows: tuple[str | None, int | None]) -> DataFrame:
    """Build a label table from (client ID, group) pairs, with the same value in all three group columns."""
    schema = "row_ord bigint, client_id string, desk_group int, coarse_group int, fine_group int"
    return create_local_dataframe(
        spark,
        [
            (row_ord, client_id, *[group] * 3)
            for row_ord, (client_id, group) in enumerate(rows)
        ],
        schema,
    )


def make_csv_files(
    spark: SparkSession, *files: tuple[str, str | None], first_id: int = 1
) -> DataFrame:
    rows = [
        (file_id, feed, DEFAULT_RECEIVED_AT, text)
        for file_id, (feed, text) in enumerate(files, start=first_id)
    ]
    return create_local_dataframe(spark, rows, CSV_FILES_SCHEMA)


def make_varied_rows(
    ids: range, received_at: datetime.datetime = DEFAULT_RECEIVED_AT
) -> tuple[list[dict], list[dict]]:
    """Generate random overrides for ``clients`` and ``listings``, including missing and invalid values."""
    rng = random.Random(ids.start)
    client_rows = [
        {
            "client_id": f"C{client_number}",
            "client_type": rng.choice(["Individual", "individual ", "Company", None]),
            "region": rng.choice(["Oregon", "quebec", "NA"]),
            "date_of_birth": rng.choice(
                [f"{rng.randint(1940, 2000)}-03-09"] * 5 + ["?"]
            ),
            "acquisition_purpose": rng.choice(["Home", "Investment"]),
            "loan_applied": rng.choice(["Yes", "No"]),
            "satisfaction_score": rng.choice(["1", "2", "3.5", "5", "good"]),
            "received_at": received_at,
        }
        for client_number in ids
    ]
    listing_rows = [
        {
            "client_ref": f"C{rng.randrange(ids.stop + 5)}",
            "sale_price": rng.choice(
                [str(Decimal(rng.randrange(10**7, 10**8)) / 100)] * 9 + ["tbd"]
            ),
            "floor_area_sqft": str(rng.randint(400, 2000)),
            "unit_category": rng.choice(["Apartment", "office", None]),
            "transaction_date": f"2023-{rng.randint(1, 13)}-05",
            "received_at": received_at,
        }
        for _ in range(3 * len(ids))
    ]
    return client_rows, listing_rows


def make_varied_feeds(
    spark: SparkSession, ids: range, received_at=DEFAULT_RECEIVED_AT
) -> tuple[DataFrame, DataFrame]:
    client_rows, listing_rows = make_varied_rows(ids, received_at)
    return clients(spark, *client_rows), listings(spark, *listing_rows)


def points(spark: SparkSession, matrix, **label_columns) -> Points:
    """Convert matrix rows to ``Points`` with a zero-based ``row_ord`` and optional label columns."""
    matrix = np.asarray(matrix, float).reshape(len(matrix), -1)
    rows = []
    for row_ord, vector in enumerate(matrix):
        positions = sorted({0, *np.flatnonzero(vector).tolist()})
        features = {"positions": positions, "values": vector[positions].tolist()}
        rows.append(
            (row_ord, features, *(column[row_ord] for column in label_columns.values()))
        )
    schema = ", ".join(
        [
            f"row_ord bigint, features {VECTOR_TYPE}",
            *(f"{name} int" for name in label_columns),
        ]
    )
    return Points(
        materialize(create_local_dataframe(spark, rows, schema), "points"),
        *matrix.shape,
    )


def collect_matrix(encoded: Points) -> np.ndarray:
    """Collect the feature vectors as a dense matrix, ordered by ``row_ord``."""
    return Block.from_arrow(
        encoded.table.orderBy("row_ord").toArrow()["features"]
    ).widened(encoded.width)


def collect_column(df: DataFrame, column) -> np.ndarray:
    """Collect one column as an array, ordered by ``row_ord``."""
    return np.array([row[1] for row in sorted(df.select("row_ord", column).collect())])
