"""Tests for the corpus pipeline, using synthetic documents with known defects."""

from collections import Counter

import corpus_pipeline
from buyerlens.llm.pieces import load_vocabulary
from buyerlens.llm.segmentation import decode_piece_ids
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.scratch import materialize
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    generate_words,
)

EXTRA_COLUMNS_SCHEMA = ", source string, score string, n_chars long"


def write_labels(spark, data_dir, rows) -> None:
    create_local_dataframe(spark, rows, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(120, doc_id) for doc_id in range(40)}
    # Synthetic low-quality documents.
    low_quality = {
        doc_id: "$$$ ".join(generate_words(60, doc_id)).upper()
        for doc_id in range(40, 60)
    }
    passage = generate_text(60, 500)
    duplicates = {
        100: clean[0],
        101: f"{clean[1]} ba",
        102: f"{generate_text(80, 102)}\n{passage}",
        103: f"{passage}\n{generate_text(80, 103)}",
    }
    rows = [*(clean | low_quality | duplicates).items(), *make_edge_case_rows()]
    rows = [
        (*row, [None, "a", "b"][index % 3], "own", len(row[1] or ""))
        for index, row in enumerate(rows)
    ]
    write_labels(
        spark,
        tmp_path,
        [(doc_id, int(doc_id in clean)) for doc_id in range(10, 55)] + [(1000, 1)],
    )
    docs = with_clashing_columns(make_documents(spark, rows, EXTRA_COLUMNS_SCHEMA))
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_outputs.append(docs.collect())

    after_quality_filter, after_line_dedup, after_near_dedup = (
        {row.doc_id: row.text for row in output if row.doc_id in range(1000)}
        for output in stage_outputs[:3]
    )
    assert after_quality_filter == clean | duplicates
    assert after_line_dedup == clean | {
        101: duplicates[101],
        102: duplicates[102],
        103: generate_text(80, 103),
    }
    assert after_near_dedup == clean | {
        102: duplicates[102],
        103: generate_text(80, 103),
    }
    mix = stage_outputs[3]
    assert preserves_clashing_columns(mix) and {row.score for row in mix} == {"own"}
    assert all(row.n_chars == len(row.text or "") for row in stage_outputs[1])
    assert max(Counter(row.doc_id for row in mix if row.doc_id in clean).values()) == 3
    decoded = docs.select(
        "doc_id", decode_piece_ids("ids", load_vocabulary())
    ).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text or "") for row in mix
    )


def test_short_footer_is_kept_only_in_first_document(spark, tmp_path):
    rows = [
        (doc_id, f"{generate_text(20, doc_id)}\nBack to top") for doc_id in range(20)
    ]
    deduplicated = corpus_pipeline.deduplicate_lines(
        spark, make_documents(spark, [*rows, (20, "Back to top")]), str(tmp_path)
    )
    assert dict(deduplicated.collect()) == {
        doc_id: generate_text(20, doc_id) for doc_id, _ in rows
    } | dict(rows[:1])


def test_empty_corpus(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    make_documents(spark, [], EXTRA_COLUMNS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
