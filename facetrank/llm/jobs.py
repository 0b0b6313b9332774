"""Jobs that apply the operators to tables in a data directory and compute digests for comparing runs.

Each job takes a Spark session and a directory that contains its input as `<table>.parquet`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm import (
    bpe,
    chat,
    jaccard_join,
    mixing,
    neighbours,
    quality,
    secret_scan,
    suffix_dedup,
    warc,
)
from facetrank.llm.batches import rows_to_batches, iter_rows, slice_batches
from facetrank.llm.capture_index import page_prefix
from facetrank.llm.frames import checkpoint_and_release_shuffles
from facetrank.runtime import files, scratch
from facetrank.runtime.concurrency import ensure_parallelism

# Vectors whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_SAMPLE_INTERVAL = 100

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_escaped_turns": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the examples.

    Digests are order-dependent, so the examples of a multi-block conversation are shuffled to one
    partition, sorted and streamed. Other conversations are hashed in the partition that formats them.
    """
    keyed_turns = turns.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("conversation")
    )
    multi_block_keys = checkpoint_and_release_shuffles(
        keyed_turns.where(chat.turn_block_id(F.col("turn")) != 0)
        .select("conversation")
        .distinct()
    )
    digest_fn = partial(_digest_examples, template)
    schema = from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    single_block_examples = chat.format_conversations(
        keyed_turns.join(multi_block_keys, "conversation", "left_anti"), template
    )
    multi_block_examples = chat.format_conversations(
        keyed_turns.join(multi_block_keys, "conversation", "left_semi"), template
    )
    sorted_examples = multi_block_examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return single_block_examples.mapInArrow(digest_fn, schema).unionByName(
        sorted_examples.mapInArrow(digest_fn, schema)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (by kind) and hash each document's strong findings, and list all findings as `kind:start:end`."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *[count_findings(detector.kind) for detector in secret_scan.STRONG_DETECTORS],
        F.sha2(
            format_spans(F.filter("secrets", lambda finding: finding.strong)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda finding: finding.linked))
        .cast("long")
        .alias("n_linked"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    return suffix_dedup.remove_duplicate_substrings(
        ensure_parallelism(read_texts(spark, data_dir))
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up each one in the capture index and return its WARC record metadata."""
    pages = read_table(spark, data_dir, "pages")
    collection_dir = out_dir or scratch.new_scratch_path(spark, "collection")
    warc.write_collection(pages, collection_dir)
    lookup_prefixes = pages.select(page_prefix("url", F.col("page_id")).alias("prefix"))
    return warc.read_captures(lookup_prefixes, collection_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, what the line filters remove, and whether it is kept."""
    return quality.assess_quality(read_texts(spark, data_dir)).drop(
        "text", "clean_text"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.decode_documents(
        bpe.encode_documents(ensure_parallelism(read_texts(spark, data_dir)))
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is directly linked to."""
    return jaccard_join.cluster_near_duplicates(
        ensure_parallelism(read_texts(spark, data_dir))
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document sample in a temperature mix whose token budget equals the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    token_counts = checkpoint_and_release_shuffles(
        documents.select(
            "doc_id", "source", mixing.word_count().cast("long").alias("n_tokens")
        )
    )
    return mixing.mix_sources(token_counts, tokens=F.col("n_tokens"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of `QUERY_SAMPLE_INTERVAL`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=10
    )


def _digest_examples(template: chat.ChatTemplate, batches: Iterator[pa.RecordBatch]):
    def digest_conversation(conv_id: int | None, examples: Iterator[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_escaped = 0
        for *_, escaped_turns, text, loss_spans in examples:
            for turn in template.parse(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(text)
            n_escaped += escaped_turns
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            n_escaped,
        )

    conversations = groupby(
        iter_rows(slice_batches(batches, "text")), key=lambda example: example[0]
    )
    return rows_to_batches(
        (digest_conversation(*conversation) for conversation in conversations),
        _CHAT_DIGEST_SCHEMA,
    )
