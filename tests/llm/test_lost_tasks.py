"""Tests that corpus operators return the same results when tasks fail and are retried."""

from pyspark import TaskContext

from buyerlens.llm.language_id import train_language_model, with_language
from buyerlens.llm.pieces import load_vocabulary
from buyerlens.llm.segmentation import sample_segmentations
from buyerlens.support.scratch import materialize
from tests.llm.corpus import make_documents, generate_text


def with_first_attempt_failure(df):
    """Wrap ``df`` so that every task scanning it fails on its first attempt, after emitting all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of this task")

    return df.mapInArrow(fail_once, df.schema)


def test_task_retries_do_not_change_counts_or_random_samples(spark):
    rows = [
        (doc_id, generate_text(30, doc_id), "ab"[doc_id % 2]) for doc_id in range(20)
    ]
    docs = materialize(make_documents(spark, rows, ", lang string"), "docs")
    vocabulary = load_vocabulary()

    def run_operators(df) -> list:
        return sorted(
            sample_segmentations(
                with_language(df, train_language_model(df)), vocabulary
            ).collect()
        )

    assert run_operators(with_first_attempt_failure(docs)) == run_operators(docs)
