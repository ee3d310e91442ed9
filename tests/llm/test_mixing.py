"""Tests for source mixing: targets against iterative redistribution, and cube method balance and inclusion probabilities."""

import random
from collections import Counter

import numpy as np
import pytest

from buyerlens.llm import mixing
from buyerlens.llm.mixing import (
    assign_round_robin_weights,
    run_flight_phase,
    mix_sources,
    plan_mix,
)
from buyerlens.support.bounded import create_local_dataframe
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    with_clashing_columns,
)


def expected_capped_targets(sizes: dict, weights: dict, cap: int) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            cap * sizes[name] for name in capped
        )
        scale = remaining_budget / sum(weights[name] for name in {*sizes} - capped)
        if not (
            over_cap := {
                name
                for name in {*sizes} - capped
                if scale * weights[name] > cap * sizes[name]
            }
        ):
            return {
                name: cap * sizes[name] if name in capped else scale * weights[name]
                for name in sizes
            }
        capped |= over_cap


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 12)
    word_counts = [90, 40, 40, 40, 31, 20, 9, 9, 5, 2, 0, 0]
    samples = np.array(
        [
            run_flight_phase(probabilities, word_counts, [1] * 12, rng.random(12))
            for _ in range(4000)
        ]
    )

    assert samples @ word_counts == pytest.approx(
        probabilities @ word_counts
    ) and samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.03)


def test_each_source_meets_target_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 32)
    rng = random.Random(0)
    doc_counts = {"Z": 3, "a": 900, "b": 200, "c": 60, "é": 300, None: 150}
    sources = Counter(doc_counts).elements()
    rows = [
        (doc_id, "w\t" * int(rng.paretovariate(2) * 10), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_documents(spark, rows, ", source string")
    weights = assign_round_robin_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights).collect()

    sizes = {
        name: sum(len(text.split()) for _, text, source in rows if source == name)
        for name in doc_counts
    }
    targets = expected_capped_targets(sizes, dict(zip(doc_counts, [5, 2, 1] * 2)), 3)
    assert len(plan) == len(rows) and targets["c"] == 3 * sizes["c"]
    for name, target in targets.items():
        source_rows, sampling_rate = [
            row for row in plan if row.source == name
        ], target / sizes[name]
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.taken == row.size * row.copies
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )
    assert sorted(plan_mix(docs.repartition(5), weights).collect()) == sorted(plan)


def test_mix_contains_planned_copies_of_edge_case_rows(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [
        (1, None, "wordless"),
        (2, "a b", "unweighted"),
        *[(3, "a", None)] * 2,
    ]
    docs = with_clashing_columns(make_documents(spark, rows, ", source string"))
    weights = create_local_dataframe(
        spark,
        [("odd", 1.0), ("wordless", 1.0), (None, 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    plan = plan_mix(docs, weights, share=2).collect()
    mix = mix_sources(docs, weights, share=2).collect()

    assert (
        len(plan) == len(rows)
        and preserves_clashing_columns(mix)
        and list(mix[0].asDict()) == docs.columns
    )
    assert {row.source: row.copies for row in plan if row.source != "odd"} == {
        "wordless": 0,
        "unweighted": 0,
        None: 3,
    }
    assert Counter(row.doc_id for row in mix) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_empty_input(spark):
    docs = make_documents(spark, [], ", source string")
    assert plan_mix(docs, assign_round_robin_weights(docs, [1])).collect() == []
