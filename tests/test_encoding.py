"""Test fitting, saving and applying the feature encoding."""

import numpy as np
import pytest

from buyerlens.operators.clients import deduplicate_clients
from buyerlens.operators.encoding import Encoding
from buyerlens.operators.listings import aggregate_purchase_totals
from buyerlens.operators.master import build_master, fill_nulls, join_purchases
from buyerlens.plans.results import load_encoding, publish_encoding
from tests import builders
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def master(spark):
    null_dob = {"date_of_birth": None}
    raw_clients = builders.clients(
        spark,
        null_dob
        | {
            "satisfaction_score": "1",
            "acquisition_purpose": "Investment",
            "region": "😀",
        },
        null_dob
        | {
            "satisfaction_score": "2",
            "client_id": "C2",
            "client_type": None,
            "region": chr(0xFF21),
        },
        null_dob
        | {
            "satisfaction_score": "3",
            "client_id": None,
            "client_type": " ",
            "acquisition_purpose": None,
        },
    )
    return build_master(raw_clients, builders.listings(spark))


def test_feature_vectors_match_expected_layout(master, small_limit):
    encoding = Encoding.fit(master)
    vectors = builders.collect_matrix(encoding.points(master))

    scaled = np.zeros((3, 10))
    scaled[:, 1] = -1.224745, 0, 1.224745
    scaled[:, 8] = 1.414214, -0.707107, -0.707107
    client_type = [[0, 1, 0], [0, 0, 1], [1, 0, 0]]
    region = [[0, 0, 1], [0, 1, 0], [1, 0, 0]]
    channel_and_country = np.ones((3, 2))
    codes = [[1, 0], [0, 0], [2, 0]]
    assert np.allclose(
        vectors, np.hstack([scaled, client_type, region, channel_and_country, codes])
    )


def test_inlined_and_joined_category_lookups_can_be_mixed(master, monkeypatch):
    inlined_vectors = builders.collect_matrix(Encoding.fit(master).points(master))
    monkeypatch.setattr("buyerlens.operators.encoding.MAX_SHORT_LIST", 1)
    mixed_encoding = Encoding.fit(master)

    assert set(mixed_encoding.vocabulary.short_lists) == {
        "referral_channel",
        "country",
        "gender",
    }
    assert np.array_equal(
        builders.collect_matrix(mixed_encoding.points(master)), inlined_vectors
    )


def test_load_encoding_returns_latest_published_version(
    spark, master, tmp_path, small_limit
):
    encoding = Encoding.fit(master)
    publish_encoding(
        Encoding({"age": 1.0}, encoding.scales, encoding.vocabulary), str(tmp_path)
    )
    publish_encoding(encoding, str(tmp_path))
    loaded = load_encoding(spark, str(tmp_path))

    assert (loaded.fills, loaded.scales) == (encoding.fills, encoding.scales)
    assert_rows_equal(
        loaded.encode_long(master.table), encoding.encode_long(master.table)
    )


def test_new_clients_are_imputed_with_training_medians_and_allow_unseen_categories(
    spark, master
):
    encoding = Encoding.fit(master)
    raw_clients = builders.clients(
        spark,
        {
            "satisfaction_score": None,
            "region": "Mars",
            "gender": "X",
            "client_type": None,
        },
    )
    imputed_df = fill_nulls(
        join_purchases(
            deduplicate_clients(raw_clients),
            aggregate_purchase_totals(builders.listings(spark)),
        ),
        encoding.fills,
    )

    entries = {
        row.feature: (row.position, row.value)
        for row in encoding.encode_long(imputed_df).collect()
    }
    assert len(entries) == 15 and "region" not in entries
    assert [
        entries[name] for name in ("age", "satisfaction_score", "client_type", "gender")
    ] == [
        (0, 0),
        (1, 0),
        (12, 1),
        (19, 1),
    ]
    assert encoding.encode(imputed_df).first().unseen_values == 2
