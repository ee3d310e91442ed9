"""Tests for language identification: code lengths against a bytewise reference coder, and held-out accuracy."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from buyerlens.llm.language_id import train_language_model, with_language
from buyerlens.llm.queries import document_languages
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Two synthetic languages.
TRAINING_ROWS = [
    *((doc_id, generate_text(40, doc_id), "one") for doc_id in range(5)),
    *(
        (doc_id, generate_text(40, doc_id, syllables="sch ö ein ba keit zu"), "two")
        for doc_id in range(5, 10)
    ),
    (None, "b", "one"),
    (11, None, "three"),
    (12, generate_text(40, 12), None),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for position, byte in enumerate(data):
            for length in range(min(order, position) + 1):
                counts_by_context[data[position - length : position]][byte] += 1
    bits, data = 0.0, text.encode()
    for position, byte in enumerate(data):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context[data[position - length : position]]
                for length in range(min(order, position), -1, -1)
            ),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    model = train_language_model(
        make_documents(spark, TRAINING_ROWS, ", lang string"), order
    )
    texts = ["", "b", generate_text(30, 77), "schöba QX 日本 keit", ""]
    assert list(model.trees) == ["one", "two"]
    for lang, actual in zip(model.trees, model.code_lengths(pa.array(texts)).T):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        assert actual == pytest.approx(
            [reference_code_length(training_texts, text, order) for text in texts]
        )


def test_pruned_model_respects_max_ngrams_and_probabilities_sum_to_one(spark):
    model = train_language_model(
        make_documents(spark, TRAINING_ROWS, ", lang string"), max_ngrams=200
    )
    assert (
        100
        < sum(len(level.ngrams) for tree in model.trees.values() for level in tree)
        <= 200
    )
    for context in (b"ba ", b"sch", b"eba", b"???"):
        bits = model.code_lengths(
            pa.array([context, *(context + bytes([byte]) for byte in range(256))])
        )
        assert (2 ** (bits[0] - bits[1:])).sum(axis=0) == pytest.approx([1, 1])


def test_prunes_only_ngrams_exceeding_model_wide_limit(spark):
    docs = make_documents(
        spark,
        [(1, generate_text(200, 1), "large"), (2, "xy", "small")],
        ", lang string",
    )

    def train_ngram_bits(**kwargs) -> dict[str, dict]:
        trees = train_language_model(docs, **kwargs).trees
        return {
            lang: dict(
                pair for level in trees[lang] for pair in zip(level.ngrams, level.bits)
            )
            for lang in trees
        }

    unpruned = train_ngram_bits()
    num_ngrams = sum(map(len, unpruned.values()))
    assert train_ngram_bits(max_ngrams=num_ngrams) == unpruned

    pruned = train_ngram_bits(max_ngrams=num_ngrams - 100)
    assert (
        pruned["small"] == unpruned["small"]
        and len(pruned["large"]) == len(unpruned["large"]) - 100
    )
    assert pruned["large"].items() <= unpruned["large"].items()


def test_edge_case_rows_and_tie_breaking(spark):
    tied_rows = [
        (1, generate_text(40, 1), "later"),
        (1, generate_text(40, 1), "earlier"),
    ]
    model = train_language_model(
        with_clashing_columns(make_documents(spark, tied_rows, ", lang string"))
    )
    rows = [*make_edge_case_rows(), (1, "12 + 3 🙂")]
    actual = with_language(
        with_clashing_columns(make_documents(spark, rows)), model
    ).collect()

    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    for row in actual:
        assert (row.lang_pred, row.score) == (
            ("earlier", 0.5) if any(map(str.isalpha, row.text or "")) else ("und", 0)
        )


def test_empty_inputs(spark):
    model = train_language_model(make_documents(spark, [], ", lang string"))
    assert (
        with_language(make_documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    assert with_language(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_data):
    ground_truth = spark.read.parquet(f"{medium_data}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert len(held_out) > 200 and sum(
        row.lang == row.lang_pred for row in held_out
    ) >= 0.97 * len(held_out)
