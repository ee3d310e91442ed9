"""Pipeline that turns raw documents into token IDs for language model training.

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and is materialized as Parquet.
All stages but the last preserve their input columns. Nulls, empty texts and duplicate rows are handled as documented by
each operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from buyerlens.llm.jaccard_join import drop_near_duplicates
from buyerlens.llm.line_dedup import delete_repeated_runs
from buyerlens.llm.mixing import assign_round_robin_weights, mix_sources
from buyerlens.llm.pieces import load_vocabulary
from buyerlens.llm.quality import with_quality
from buyerlens.llm.queries import SOURCE_WEIGHTS, train_quality_model_with_holdout
from buyerlens.llm.segmentation import segment_repeats_distinctly
from buyerlens.llm.tables import unused_column_name
from buyerlens.sources.feeds import read_table
from buyerlens.support.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the ``labels`` table in ``sf_dir``."""
    scored_df = with_quality(
        docs.select(struct("*").alias("row")),
        train_quality_model_with_holdout(docs, sf_dir),
        text="row.text",
    )
    return scored_df.filter("predicted = 1").select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents.
    """
    runs_col = unused_column_name(docs, "runs")
    is_unchanged = size(runs_col) == 0
    deduped_df = delete_repeated_runs(docs, runs=runs_col).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped_df.drop(runs_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs, with a different segmentation for each repeat of a document."""
    return segment_repeats_distinctly(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", resample_by_source_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
