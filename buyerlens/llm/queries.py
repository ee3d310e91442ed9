"""Predefined ``(spark, sf_dir) -> DataFrame`` queries, each applying one corpus operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from buyerlens.llm.jaccard_join import find_near_duplicate_groups
from buyerlens.llm.language_id import train_language_model, with_language
from buyerlens.llm.line_dedup import delete_repeated_runs
from buyerlens.llm.mixing import assign_round_robin_weights, plan_mix
from buyerlens.llm.neighbours import search_neighbours
from buyerlens.llm.pieces import load_vocabulary
from buyerlens.llm.quality import QualityModel, train_quality_model, with_quality
from buyerlens.llm.segmentation import sample_segmentations
from buyerlens.llm.url_filter import classify_urls, build_rule_table
from buyerlens.llm.warc_records import REVISIT
from buyerlens.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from buyerlens.sources.feeds import read_table
from buyerlens.support.scratch import materialize, create_scratch_folder

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
# Weights assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document and check that they all decode to its text."""
    encoded = sample_segmentations(
        read_table(spark, sf_dir, "documents"), load_vocabulary()
    )
    return encoded.select("doc_id", "segmentations", "round_trip")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report the runs deleted from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return delete_repeated_runs(docs).select("doc_id", "text", "deleted_runs")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    classified = classify_urls(
        spark.read.parquet(f"{sf_dir}/pages.parquet"),
        build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with 25% of the documents held out."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    predictions = with_language(docs, train_language_model(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and read back each record's metadata, resolving revisits to their original response."""
    archives = write_archives(
        spark.read.parquet(f"{sf_dir}/pages.parquet"),
        create_scratch_folder(spark, "archives"),
    )
    records = read_records(read_index(archives)).withColumns(
        {
            "page_id": col("page_id").cast("long"),
            "payload_bytes": length("payload").cast("long"),
        }
    )
    records = materialize(records.drop("archive", "url", "payload"), "records")
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == REVISIT, col("original.page_id")).alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    result = search_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)
    return result.neighbours.orderBy("query_id", "rank")


def train_quality_model_with_holdout(docs: DataFrame, sf_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``sf_dir``, holding out 20% of them."""
    return train_quality_model(
        docs,
        docs.sparkSession.read.parquet(f"{sf_dir}/labels.parquet").filter(
            ~_in_fold(0, 5)
        ),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the filter threshold."""
    docs = read_table(spark, sf_dir, "documents")
    scored = with_quality(docs, train_quality_model_with_holdout(docs, sf_dir))
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a corpus-sized mix, with at most three copies of each."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
