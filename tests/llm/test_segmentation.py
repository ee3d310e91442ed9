"""Test sampled SentencePiece segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import col, element_at, lit

from buyerlens.llm.pieces import DEFAULT_MODEL, load_vocabulary
from buyerlens.llm.segmentation import (
    decode_piece_ids,
    sample_segmentations,
    segment_repeats_distinctly,
)
from buyerlens.support.bounded import create_local_dataframe
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def enumerate_segmentations(text: str, vocabulary, alpha: float) -> dict[tuple, float]:
    surfaces = enumerate(vocabulary.surfaces.to_pylist())
    piece_ids = {
        surface: piece_id
        for piece_id, surface in surfaces
        if vocabulary.ordinary[piece_id]
    }

    def enumerate_splits(data: bytes) -> list[tuple]:
        ends = [end for end in range(1, len(data) + 1) if data[:end] in piece_ids]
        return (
            [
                (piece_ids[data[:end]], *rest)
                for end in ends
                for rest in enumerate_splits(data[end:])
            ]
            if data
            else [()]
        )

    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in enumerate_splits(f" {text}".encode())
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_large_sample_size_returns_every_segmentation_once(spark, vocabulary):
    expected = enumerate_segmentations("the cat", vocabulary, 0.5)
    actual = (
        sample_segmentations(
            make_documents(spark, [(1, "the cat")]), vocabulary, len(expected) + 5
        )
        .first()
        .segmentations
    )

    assert len(actual) == len(expected)
    assert {tuple(seg.ids): math.exp(seg.log_prob) for seg in actual} == pytest.approx(
        expected
    )
    assert all(seg.log_inclusion == 0 for seg in actual)


def test_samples_without_replacement_with_unbiased_weights(spark, vocabulary):
    probs = enumerate_segmentations("at in", vocabulary, 0.15)
    num_rows = 8000
    docs = spark.range(0, num_rows, 1, 2).select(
        col("id").alias("doc_id"), lit("at in").alias("text")
    )
    samples = [
        row.segmentations
        for row in sample_segmentations(docs, vocabulary, 3, alpha=0.15).collect()
    ]
    first_counts, second_counts = (
        Counter(tuple(sample[rank].ids) for sample in samples) for rank in (0, 1)
    )
    weights = Counter()
    for seg in (seg for sample in samples for seg in sample):
        weights[tuple(seg.ids)] += math.exp(seg.log_prob - seg.log_inclusion)

    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for other_ids, first_prob in probs.items()
            if other_ids != ids
        )
        for counts, expected in (
            (first_counts, prob),
            (second_counts, second_prob),
            (weights, prob),
        ):
            assert counts[ids] / num_rows == pytest.approx(
                expected, abs=4.5 * math.sqrt(expected / num_rows)
            )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = make_edge_case_rows()
    encoded = sample_segmentations(
        with_clashing_columns(make_documents(spark, rows)), vocabulary
    )
    actual = encoded.withColumn(
        "restored", decode_piece_ids(element_at("segmentations", -1)["ids"], vocabulary)
    ).collect()
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )

    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    for row in actual:
        assert row.round_trip and row.restored == (row.text or "")
        assert {model.decode(seg.ids) for seg in row.segmentations} == {row.text or ""}
        assert len({tuple(seg.ids) for seg in row.segmentations}) == len(
            row.segmentations
        )
        assert len(row.segmentations) == 3 or len(row.text or "") < 5
        assert all(-math.inf < seg.log_inclusion <= 0 for seg in row.segmentations)


def test_sampling_is_seeded_by_key_and_independent_of_other_rows(spark, vocabulary):
    text = generate_text(200, 1)
    batch_df = sample_segmentations(
        make_documents(
            spark, [(3, generate_text(90, 2)), (1, text), (2, text)]
        ).coalesce(1),
        vocabulary,
    )
    _, first, second = batch_df.collect()
    assert (
        first
        == sample_segmentations(make_documents(spark, [(1, text)]), vocabulary).first()
    )
    assert first.segmentations != second.segmentations


def test_duplicate_documents_get_distinct_segmentations(spark, vocabulary):
    rows = (
        [(1, generate_text(50, 1))] * 3
        + [(2, "")] * 2
        + [(None, None)]
        + [(3, generate_text(50, 2))] * 70
    )
    encoded = segment_repeats_distinctly(make_documents(spark, rows), vocabulary)
    assert (
        encoded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    actual = encoded.collect()

    assert Counter(row.doc_id for row in actual) == {1: 3, 2: 2, None: 1, 3: 70}
    assert sorted(row.repeat for row in actual if row.doc_id == 3) == list(range(1, 71))
    assert len({tuple(row.ids) for row in actual}) == 3 + 1 + 70


def test_decoding_skips_control_null_and_out_of_range_ids(spark, vocabulary):
    lead_byte_id = int(vocabulary.id_of_byte[0xC3])
    ids_df = create_local_dataframe(
        spark,
        [(None,), ([],), ([1, 272, None, -4, 10**6, 2],), ([lead_byte_id],)],
        "ids array<int>",
    )
    assert [
        row[0]
        for row in ids_df.coalesce(1)
        .select(decode_piece_ids("ids", vocabulary))
        .collect()
    ] == [None, "", "the", "�"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert sample_segmentations(make_documents(spark, []), vocabulary).collect() == []
