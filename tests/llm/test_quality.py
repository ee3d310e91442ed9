"""Test the SVM solver against projected gradient ascent and check accuracy on held-out documents."""

import numpy as np
import pytest

from buyerlens.llm import quality
from buyerlens.llm.quality import (
    fit_linear_svm,
    log_count_ratios,
    train_quality_model,
    with_quality,
)
from buyerlens.llm.queries import quality_scores
from buyerlens.support.bounded import create_local_dataframe
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    generate_words,
)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def make_sample_text(doc_id: int) -> str:
    """Return prose for odd IDs and synthetic low-quality text for even IDs."""
    return (
        generate_text(40, doc_id)
        if doc_id % 2
        else "!! ".join(generate_words(40, doc_id)).upper()
    )


def test_log_count_ratios_favour_class_with_higher_frequency():
    ratios = log_count_ratios(np.array([[3.0, 0, 0, 1], [0, 9, 0, 3]]))
    assert ratios[0] < 0 < ratios[1] and ratios[2] == 0 and abs(ratios[3]) < 0.1


def test_coordinate_descent_converges_to_optimum(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-6)
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 20_000)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((40, 12)) < 0.4
    ratios = rng.normal(size=12)
    classes = rng.integers(0, 2, 40)
    feature_mask[:, 0] = True
    model = fit_linear_svm(
        [np.flatnonzero(row) for row in feature_mask], classes, ratios, cost=2
    )

    scaled = (
        feature_mask
        * ratios
        / np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True)
    )
    signed = np.column_stack([scaled, np.ones(40)]) * (2 * classes[:, None] - 1)
    duals = np.zeros(40)
    for _ in range(50_000):
        duals = np.clip(duals + 0.02 * (1 - signed @ (signed.T @ duals)), 0, 2)
    assert [*model.weights, model.bias] == pytest.approx(signed.T @ duals, abs=1e-3)


def test_trains_on_bounded_sample_and_scores_edge_case_rows(spark, small_limit):
    rows = [
        *((doc_id, make_sample_text(doc_id)) for doc_id in range(200)),
        *make_edge_case_rows(),
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(100)),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (1000, 0),
        (999, 1),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    model = train_quality_model(
        docs, labels(spark, label_rows), sample_rows=60, sample_features=3000
    )
    actual = with_quality(docs, model).collect()

    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    assert np.count_nonzero(model.weights) <= 3000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in actual
        if row.doc_id in range(100, 200)
    )
    assert len({row.score for row in actual if not row.text}) == 1


@pytest.mark.parametrize(("marks", "score"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, score
):
    docs = make_documents(spark, [(0, make_sample_text(0)), (1, make_sample_text(1))])
    model = train_quality_model(docs, labels(spark, marks))
    assert [row.score for row in with_quality(docs, model).collect()] == pytest.approx(
        [score, score]
    )
    assert with_quality(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_per_class(spark, medium_data):
    ground_truth = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out = (
        quality_scores(spark, medium_data)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )
