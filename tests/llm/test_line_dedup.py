"""Tests for the suffix array and line deduplication, checked against brute-force suffix sorting and comparison."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, xxhash64

from buyerlens.llm.line_dedup import delete_repeated_runs, build_line_suffixes
from buyerlens.llm.suffix_array import sort_suffixes
from buyerlens.support.scratch import scratch_workspace
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def make_overlapping_run_rows() -> list[tuple]:
    """Generate documents from a few distinct lines, so that runs nest, overlap and repeat within a document."""
    rng = random.Random(5)
    lines = ["", "a", "bb", generate_text(4, 1), generate_text(12, 2)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(40)]
    return list(
        enumerate(
            [
                *texts,
                texts[3],
                f"only here\n{texts[7]}\nand here\n{texts[9]}",
                "\n".join([lines[3]] * 11),
            ]
        )
    )


def expected_results(docs, min_lines: int, min_chars: int) -> dict[tuple, tuple]:
    results, seen_suffixes = {}, []
    for doc_id, text in (
        docs.select("doc_id", "text")
        .distinct()
        .orderBy("doc_id", xxhash64("text"))
        .collect()
    ):
        lines, runs, max_end = [] if text is None else text.split("\n"), [], 0
        for start in range(len(lines)):
            lcp_lengths = [
                len(commonprefix([lines[start:], suffix]))
                for suffix, _, _ in seen_suffixes
            ]
            length = max(lcp_lengths, default=0)
            if (
                start + length > max_end
                and length >= min_lines
                and len("".join(lines[start:][:length])) >= min_chars
            ):
                runs.append(
                    (start, length, *seen_suffixes[lcp_lengths.index(length)][1:])
                )
            max_end = max(max_end, start + length)
            seen_suffixes.append((lines[start:], doc_id, start))
        retained_lines = [
            line
            for index, line in enumerate(lines)
            if not any(0 <= index - run[0] < run[1] for run in runs)
        ]
        results[doc_id, text] = (
            None if text is None else "\n".join(retained_lines),
            runs,
        )
    return results


def test_ranks_order_suffixes_lexicographically(spark):
    with scratch_workspace(spark, "test") as workspace:
        suffixes = build_line_suffixes(
            make_documents(spark, make_overlapping_run_rows()),
            "doc_id",
            "text",
            workspace,
        )
        symbols = {(row.doc, row.line): row.symbol for row in suffixes.collect()}
        ranked = sort_suffixes(suffixes, workspace)[0].orderBy("ranks").collect()
    symbol_sequences = [
        tuple(symbols[row.doc, row.line + offset] for offset in range(row.remaining))
        for row in ranked
    ]

    assert len(symbol_sequences) == len(symbols) and symbol_sequences == sorted(
        symbol_sequences
    )
    assert len(set(symbol_sequences)) == len({tuple(row.ranks) for row in ranked})


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 50), (3, 0)])
def test_deleted_runs_match_brute_force(spark, min_lines, min_chars):
    rows = [
        *make_overlapping_run_rows(),
        *make_edge_case_rows(),
        (None, generate_text(12, 2)),
        make_overlapping_run_rows()[5],
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "before", col("text")
    )
    expected = expected_results(docs, min_lines, min_chars)
    actual = delete_repeated_runs(docs, min_lines, min_chars).collect()

    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    assert {
        (row.doc_id, row.before): (row.text, list(map(tuple, row.deleted_runs)))
        for row in actual
    } == expected


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(60, 0)
    rows = [
        (doc_id, f"{generate_text(20, doc_id)}\n{passage}\nYes.")
        for doc_id in range(1, 300)
    ]
    deduplicated = delete_repeated_runs(make_documents(spark, [*rows, (300, "Yes.")]))

    assert "Python" not in deduplicated._jdf.queryExecution().executedPlan().toString()
    expected = {doc_id: generate_text(20, doc_id) for doc_id, _ in rows} | dict(
        [rows[0], (300, "")]
    )
    assert dict(deduplicated.select("doc_id", "text").collect()) == expected


def test_removes_short_duplicate_lines_and_preserves_paragraph_breaks(spark):
    bodies = {
        doc_id: f"{generate_text(9, doc_id)}\n\n{generate_text(9, doc_id + 50)}\n \r\nPage {doc_id}"
        for doc_id in range(30)
    }
    rows = [(doc_id, f"Home\n{body}\n(c) 2020") for doc_id, body in bodies.items()]
    rare_duplicate_rows = [
        (30, "one\nOk\ntwo\n42"),
        (31, "three\nOk\nfour\n42\nfive\nthree"),
    ]
    deduplicated = delete_repeated_runs(
        make_documents(spark, [*rows, *rare_duplicate_rows])
    )

    expected = bodies | dict(
        [rows[0], rare_duplicate_rows[0], (31, "three\nfour\nfive")]
    )
    assert dict(deduplicated.select("doc_id", "text").collect()) == expected


def test_empty_input(spark):
    assert delete_repeated_runs(make_documents(spark, [])).collect() == []
