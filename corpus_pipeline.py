"""Corpus preprocessing pipeline: quality filtering, deduplication, secret redaction, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the
last preserve the input schema. Each output is written to Parquet before the next stage reads it, so an
executor failure only recomputes part of one stage. See the operator docstrings for edge case handling.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.llm import bpe, jaccard_join, mixing, quality, secret_scan
from facetrank.llm.jobs import read_table
from facetrank.runtime import scratch


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including null or empty text."""
    return _refresh_char_count(quality.filter_by_quality(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest `doc_id` per cluster. Texts with no words are not clustered."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null text stays null."""
    return _refresh_char_count(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source; texts with no words are dropped."""
    return mixing.resample_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` for every row, including duplicates. Null text yields no tokens."""
    return bpe.encode_documents(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", clean_lines),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the stage outputs are retained on disk."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch.new_scratch_path(spark, name)
        with scratch.scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
