"""Tests for closed syncmer fingerprints, checked against a reference implementation."""

import numpy as np
import pytest

from buyerlens.llm.fingerprints import (
    SyncmerConfig,
    compare_texts,
    find_duplicate_passages,
    with_fingerprints,
)
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def closed_syncmer_positions(text: str, config: SyncmerConfig) -> list[int]:
    smer_hashes = config.inner_hashes(text).tolist()
    windows = (
        smer_hashes[start : start + config.k - config.s + 1]
        for start in range(len(text) - config.k + 1)
    )
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(k=7, s=3), SyncmerConfig(k=2, s=1)]
)
def test_anchors_are_closed_syncmers_hashed_by_content(spark, syncmers):
    rows = [
        *make_edge_case_rows(),
        *((size, generate_text(12, size)[:size]) for size in range(45)),
    ]
    actual = with_fingerprints(
        with_clashing_columns(make_documents(spark, rows)), syncmers
    ).collect()
    assert len(actual) == len(rows) and preserves_clashing_columns(actual)

    kmer_hash_pairs = set()
    for row in actual:
        text = row.text or ""
        positions = closed_syncmer_positions(text, syncmers)
        assert [anchor.position for anchor in row.anchors] == (positions or [0])
        assert np.diff(positions).max(initial=0) <= syncmers.k - syncmers.s
        kmer_hash_pairs |= {
            (text[position:][: syncmers.k], anchor.hash)
            for position, anchor in zip(positions[:3000], row.anchors)
        }
    assert (
        len(kmer_hash_pairs)
        == len(dict(kmer_hash_pairs))
        == len({kmer_hash for _, kmer_hash in kmer_hash_pairs})
    )
    assert len({(row.text or "", row.fingerprint) for row in actual}) == len(
        {row.text or "" for row in actual}
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(600, 1)
    unrelated = generate_text(600, 2)
    half_overlap = text[: len(text) // 2] + unrelated[: len(text) // 2]
    pairs = [
        (text, text),
        (text, f"Before: {text}"),
        (text, half_overlap),
        (text, unrelated),
        (None, ""),
        ("a", "b"),
        (text, None),
    ]
    docs = make_documents(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], ", second string"
    )
    actual = compare_texts(docs, {"other": "second"}).orderBy("doc_id").collect()

    assert [row.near_other for row in actual] == pytest.approx(
        [1, 1, 1 / 3, 0, 1, 0, 0], abs=0.04
    )
    assert [
        row.doc_id for row in actual if row.fingerprint == row.other_fingerprint
    ] == [0, 4]


def test_duplicate_passages_reference_first_occurrence(spark):
    passage = generate_text(80, 0)
    prefixes = {
        doc_id: generate_text(5 + doc_id % 40, doc_id) + " " for doc_id in range(1, 60)
    }
    rows = [
        (doc_id, f"{prefix}{passage} {generate_text(40, 100 + doc_id)}")
        for doc_id, prefix in prefixes.items()
    ]
    actual = find_duplicate_passages(
        make_documents(spark, [*rows, *make_edge_case_rows()])
    ).collect()

    assert sorted(row.doc_id for row in actual) == list(range(2, 60))
    for row in actual:
        assert (row.source_key, row.source_start - len(prefixes[1])) == (
            1,
            row.start - len(prefixes[row.doc_id]),
        )
        assert row.length == pytest.approx(len(passage), abs=30)


def test_empty_input(spark):
    assert (
        with_fingerprints(make_documents(spark, [])).collect()
        == find_duplicate_passages(make_documents(spark, [])).collect()
        == []
    )
