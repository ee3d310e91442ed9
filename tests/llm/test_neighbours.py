"""Tests for cross-polytope LSH and for nearest-neighbour recall against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from buyerlens.llm import neighbours
from buyerlens.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from buyerlens.llm.neighbours import search_neighbours
from buyerlens.llm.queries import nearest_embeddings
from buyerlens.support.bounded import create_local_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_clashing_columns


def make_embeddings(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).coalesce(2)


def validate_and_compute_recall(results, vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that each query has ``k`` correctly ordered neighbours with exact scores."""
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    for query_id, rows in results_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1)) and ids == [
            vec_id for vec_id in exact_ranking if vec_id in ids
        ]
        assert [row.score for row in rows] == pytest.approx(scores[ids], rel=1e-12)
        hits += len({*ids} & {*exact_ranking[:k]})
    return hits / (k * len(results_by_query))


def test_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(50, 7))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lsh = CrossPolytopeLSH(7, 1.0, tables=2, min_buckets=1000, seed=0)
    probes = lsh.probes_of(vectors, lsh.buckets)

    assert lsh.axes == [8, 8, 2]
    assert np.array_equal(probes[:, :, 0], lsh.buckets_of(vectors))
    assert np.array_equal(probes[:, :, :20], lsh.probes_of(vectors, 20))
    assert sorted(probes[0].ravel()) == list(range(2 * lsh.buckets))


def test_recall_with_varying_norms_skew_and_split_buckets(spark, monkeypatch):
    for name, value in {"BUCKET_ROWS": 8, "CELL_ROWS": 64, "CELL_PROBES": 16}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[0]
    embeddings = make_embeddings(spark, list(enumerate(vectors.tolist())))
    search_result = search_neighbours(
        embeddings,
        embeddings.filter("vec_id % 10 = 0"),
        k=10,
        tables=4,
        sample_queries=40,
    )
    actual = search_result.neighbours.collect()

    assert (
        len(actual) == 1500 and validate_and_compute_recall(actual, vectors, 10) >= 0.9
    )
    assert search_result.sample_recall >= 0.96 and search_result.probes < 64


def test_skips_invalid_vectors_and_finds_all_neighbours_in_small_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = with_clashing_columns(
        make_embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    actual = search_neighbours(
        embeddings,
        embeddings.filter("vec_id = 0 OR vec_id >= 10"),
        tables=1,
        recall=0.3,
    ).neighbours
    assert_rows_equal(actual, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


def test_empty_input(spark):
    assert (
        search_neighbours(
            make_embeddings(spark, []), make_embeddings(spark, [])
        ).neighbours.collect()
        == []
    )


def test_nearest_embeddings_recall(spark, medium_data):
    embedding_rows = (
        spark.read.parquet(f"{medium_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    actual = nearest_embeddings(spark, medium_data).collect()
    assert (
        len(actual) == len(embedding_rows)
        and validate_and_compute_recall(
            actual, np.array([row.embedding for row in embedding_rows]), 20
        )
        >= 0.9
    )
