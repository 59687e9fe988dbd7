"""Corpus jobs: each applies one operator to a whole table of a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, credentials, decontamination, jaccard, nearest, passages, quality, sharding, toxicity, warc
from quayside.llm.common import read_table
from quayside.session import run_path

SHARDS = 24


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 24 shards of equal row counts along a Hilbert curve."""
    placed = sharding.hilbert_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).select(
        F.col("query_id").cast("long"), "rank", F.col("vec_id").cast("long"), "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier fitted on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return quality.score_quality(documents, quality.train_quality(documents, read_table(spark, folder, "labels")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share it holds."""
    return decontamination.contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    return credentials.secret_report(read_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list every capture by URL and time.

    The pages have no capture time, so they are dated by their ids: one second apart, within 68 years.
    """
    captured = F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 31)))
    index = warc.archive_index(read_table(spark, folder, "pages"), captured, run_path(spark, "archive"))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "file", "offset", "length"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests."""
    return bpe.token_report(read_table(spark, folder, "documents"), vocabulary_file())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a classifier fitted on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, read_table(spark, folder, "labels")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return jaccard.similar_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of every document."""
    return passages.passage_report(read_table(spark, folder, "documents"))
