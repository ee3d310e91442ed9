"""Tests for near-duplicate groups, checked against an all-pairs comparison of shingle sets."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from buyerlens.llm import components, jaccard_join
from buyerlens.llm.components import connected_components
from buyerlens.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from buyerlens.llm.queries import near_duplicate_groups
from buyerlens.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.scratch import scratch_workspace
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    generate_words,
)


def brute_force_groups(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    groups = [{index} for index in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and left not in groups[right]
            and overlap
            >= threshold
            * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
        ):
            for index in (merged := groups[left] | groups[right]):
                groups[index] = merged
    group_ids = (
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    )
    return [
        (row[0], len(shingles), group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def apply_random_edits(
    base_words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(base_words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(20)}"
        ] * rng.randint(0, 1)
    return edited


def make_near_threshold_rows(width: int) -> list[tuple]:
    """Generate groups of similar documents with pairwise similarities on both sides of the threshold.

    Document lengths vary widely, and one group is large enough to span several blocks.
    """
    rng, texts = random.Random(width), []
    for seed, length in enumerate(
        [1, 3, 5, 8, 9, 12, 19, 20, 33, 36, 64, 68, 75, 130, 260, 2100, 4200]
    ):
        base_words = generate_words(length, seed)
        texts += [
            apply_random_edits(
                base_words, rng.randint(0, 1 + length // (4 * width)), rng
            )
            for _ in range(8)
        ]
        texts += [
            base_words[: round(length * fraction)] for fraction in (0.65, 0.8, 0.82)
        ]
    texts += [
        apply_random_edits(generate_words(66, 99), rng.randint(1, 24 // width), rng)
        for _ in range(600)
    ]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(4, 5)), (2, Fraction(2, 3))]
)
def test_groups_match_brute_force(spark, width, threshold):
    distinct_words = [f"w{index}" for index in range(14)]
    cases = [
        " ".join(distinct_words),
        " ".join(distinct_words[:12]),
        "É A",
        "é a",
        "É a",
        "a b",
        "a b",
        "",
        generate_text(30, 994),
    ]
    rows = [
        *make_near_threshold_rows(width),
        *make_edge_case_rows(),
        *enumerate(cases, 2000),
    ]
    actual = find_near_duplicate_groups(
        with_clashing_columns(make_documents(spark, rows)), width, float(threshold)
    )
    assert_rows_equal(actual, brute_force_groups(rows, width, threshold))


def test_large_near_duplicate_group_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified_links = jaccard_join.verified_links

    def spy_verified_links(masks, *args, **kwargs):
        candidate_counts.append(
            masks.selectExpr("coalesce(sum(bit_count(probe_mask)), 0)").first()[0]
        )
        return original_verified_links(masks, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "verified_links", spy_verified_links)
    base_words = generate_words(150, 1)
    num_duplicates = 3000
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *base_words[: doc_id % 150],
                    f"own{doc_id}",
                    *base_words[doc_id % 150 :],
                ]
            ),
        )
        for doc_id in range(num_duplicates)
    ]
    edge_cases = [
        (5000, None),
        (5001, None),
        (5002, "a b"),
        (5002, "a b"),
        (None, "c"),
        (5003, "C"),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, [*rows, *edge_cases]))
    ).collect()

    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [0, 5000, 5001, 5002, None]
    ) and preserves_clashing_columns(deduplicated)
    assert sum(candidate_counts) < 10 * num_duplicates


def test_deduplication_shuffles_texts_once_after_partial_group_limit(
    spark, spark_setting
):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        *((1, generate_text(30, 1), f"feed {index:02}") for index in range(50)),
        (2, generate_text(30, 1), "a"),
        (3, None, None),
    ]
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows[::-1], ", identity string")
    )
    plan_lines = (
        deduplicated._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    limit_index = next(
        index
        for index, line in enumerate(plan_lines)
        if "WindowGroupLimit" in line and line.endswith("Partial")
    )
    scan_index = next(index for index, line in enumerate(plan_lines) if "Scan" in line)

    assert [
        index < limit_index
        for index in range(scan_index)
        if "Exchange" in plan_lines[index]
    ] == [True]
    assert deduplicated.columns == ["doc_id", "text", "identity"]
    assert_rows_equal(deduplicated, [rows[0], rows[-1]])


def test_connected_components_handles_long_chains(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 20)
    nodes = random.Random(0).sample(range(10**6), 300)
    edges = [
        pair
        for chain in (nodes[:200], nodes[200:])
        for pair in itertools.pairwise(chain)
    ]
    edges.sort()
    with scratch_workspace(spark, "test") as workspace:
        labels = dict(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long"), workspace
            )
            .select("node", "label")
            .collect()
        )
    assert [labels[node] for node in nodes] == [labels[nodes[0]]] * 200 + [
        labels[nodes[-1]]
    ] * 100
    assert labels[nodes[0]] in nodes[:200] and labels[nodes[-1]] in nodes[200:]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        near_duplicate_groups(spark, medium_data), NEAR_DUPLICATE_GROUPS, medium_data
    )
