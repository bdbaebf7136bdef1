"""Ready-to-run jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbill.llm import (
    decontaminate,
    fill_middle,
    language_model,
    near_duplicates,
    page_text,
    pii,
    quality,
    repeats,
    segmentation,
    sharding,
    token_counts,
    whitening,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), width=4)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards."""
    return sharding.shard_documents(_documents(spark, folder), 24)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language model's log probability of every document."""
    return language_model.score_documents(_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.leaks(_documents(spark, folder), items).drop("text_hash")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document when every 100-byte string stays once."""
    return repeats.remove_repeats(_documents(spark, folder)).drop("kept")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the byte-level BPE tokenizer."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.find_personal_data(_documents(spark, folder))


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segmentation.segmentation_report(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(_documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight strongest uncorrelated components."""
    return whitening.whitening_report(spark.read.parquet(f"{folder}/embeddings.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.page_text_report(spark.read.parquet(f"{folder}/pages.parquet"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """A fill-in-the-middle example of every document."""
    return fill_middle.fill_in_middle_report(_documents(spark, folder))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Every document as the piece ids of its sampled segmentations, with what is needed to weight them."""
    return segmentation.sample_segmentations(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "sample", F.col("ids").alias("piece_ids"), "log_inclusion", "exact"
    )
