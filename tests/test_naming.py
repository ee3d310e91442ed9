"""Tests for the cluster naming rules."""

import pytest

from buyerlens.operators.naming import (
    RULE_MEASURES,
    compute_profile_medians,
    name_clusters,
)
from buyerlens.support.bounded import create_local_dataframe
from tests.compare import assert_rows_equal

SCHEMA = "cluster int, " + ", ".join(f"{name} double" for name in RULE_MEASURES)

# cluster, corporate_rate, investment_rate, avg_investment, avg_satisfaction, loan_rate
CLUSTER_PROFILES = [
    (0, 0.04, 0.0, 1.0e6, 2.9, 0.41),
    (1, 0.06, 1.0, 1.1e6, 3.0, 0.38),
    (2, 0.05, 0.1, 1.6e6, 3.3, 0.28),
    (3, 0.08, 0.3, 1.5e6, 3.0, 0.37),
]


@pytest.mark.parametrize(
    ("profiles", "expected"),
    [
        (
            CLUSTER_PROFILES,
            [
                (3, 2, "matched"),
                (2, 0, "fallback"),
                (1, 3, "fallback"),
                (0, 1, "matched"),
            ],
        ),
        (CLUSTER_PROFILES[:2], [(1, 2, "matched"), (0, 0, "fallback")]),
        (
            [(cluster, 0.1, 0.5, 1e6, 3.0, 0.4) for cluster in (8, -1, 3, 5, 6, 7)],
            [
                (-1, 2, "fallback"),
                (3, 0, "fallback"),
                (5, 3, "matched"),
                (6, 1, "fallback"),
            ]
            + [(7, 0, "leftover"), (8, 0, "leftover")],
        ),
        (
            [(cluster, 0.1, 0.5, 1e6, None, 0.4) for cluster in range(3)],
            [(0, 2, "fallback"), (1, 0, "fallback"), (2, 3, "fallback")],
        ),
        ([], []),
    ],
    ids=[
        "four clusters",
        "fewer clusters",
        "more clusters, all tied",
        "null meets no condition",
        "no clusters",
    ],
)
def test_naming_rules_apply_in_priority_order(spark, profiles, expected):
    named_df = name_clusters(create_local_dataframe(spark, profiles, SCHEMA))
    assert_rows_equal(named_df.select("cluster", "segment_id", "reason"), expected)


def test_profile_medians_are_null_for_empty_input(spark):
    assert_rows_equal(
        compute_profile_medians(create_local_dataframe(spark, [], SCHEMA)),
        [(0, None, None, None, None, None)],
    )
