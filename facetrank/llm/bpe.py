"""Distributed BPE encoding by tree concatenation, and decoding.

Long texts are recursively halved into short leaves, regardless of token boundaries, and the leaves are
encoded in parallel. Adjacent spans are then merged bottom-up. Tokens near a split may be incorrect, so
a window around it is re-encoded, doubling in size until its outer tokens match both spans.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm.batches import (
    SLICE_BYTES,
    rows_to_batches,
    to_list_array,
    iter_rows,
    slice_batches,
)
from facetrank.llm.frames import null_to_empty
from facetrank.llm.tokenizer import Codec, broadcast_tokenizer
from facetrank.runtime.concurrency import get_parallelism

# Consecutive tokens that must match between a window and a span. Longer than any special token or contraction.
_MIN_MATCHING_TOKENS = 32
_INITIAL_RADIUS = 128

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_LEAF_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "leaf": pa.int32(),
        "text": pa.string(),
    }
)


class EncodedSpan(NamedTuple):
    """A text span and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, leaf_bytes: int = 2**15
) -> DataFrame:
    """Return `doc_id` and the token `ids` of `text`, matching the `tokenizers` library's output for the full text.

    Texts of up to `leaf_bytes` are encoded as a single leaf without a shuffle. Null or empty text yields no ids.
    Each input row produces one output row, including duplicate rows and null or non-unique `doc_id` values.
    Other columns are ignored, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    rows = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    is_short = F.octet_length("text") <= leaf_bytes
    encoded_short = rows.where(is_short).mapInArrow(
        partial(_encode_batches, definition, ["doc_id"]), _ENCODED_SCHEMA
    )

    leaves = rows.where(~is_short).mapInArrow(
        partial(_split_into_leaves, leaf_bytes), from_arrow_schema(_LEAF_SCHEMA)
    )
    leaves = leaves.groupBy(*_LEAF_SCHEMA.names).agg(F.count("*").alias("copies"))
    encoded_leaves = leaves.mapInArrow(
        partial(_encode_batches, definition, leaves.columns),
        f"{leaves.schema.toDDL()}, ids array<int>",
    )
    partitioned = encoded_leaves.repartition(
        get_parallelism(docs.sparkSession), "doc_id", "digest"
    )
    encoded_long = partitioned.sortWithinPartitions(
        "doc_id", "digest", "leaf"
    ).mapInArrow(partial(_merge_leaves, definition), _ENCODED_SCHEMA)
    return encoded_short.unionByName(encoded_long)


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text` for each row, including special tokens.

    Null or empty `ids` decode to an empty string, and unknown ids are skipped. Other columns are ignored.
    """
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(
        partial(_decode_batches, definition), f"{_ENCODED_SCHEMA}, text string"
    )


def merge_spans(codec: Codec, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan:
    """Merge adjacent spans by re-encoding their boundary. In the worst case, both are re-encoded in full."""
    text = left.text + right.text
    boundary = len(left.text)
    radius = _INITIAL_RADIUS
    while True:
        start, stop = max(boundary - radius, 0), min(boundary + radius, len(text))
        radius *= 2
        # Unicode normalisation reorders a sequence of combining marks as a unit, so the window must not split one.
        if any(
            0 < edge < len(text) and unicodedata.category(text[edge]).startswith("M")
            for edge in (start, stop)
        ):
            continue
        chunks = text[start:boundary], text[boundary:stop], text[start:stop]
        left_half, right_half, window = (
            np.array(codec.encode(chunk), np.int32) for chunk in chunks
        )
        # Each half matches its own span near the boundary, and the full window away from the boundary.
        replaced_left = _common_prefix_length(left_half[::-1], left.ids[::-1])
        replaced_right = _common_prefix_length(right_half, right.ids)
        unmatched_left = len(left_half) - replaced_left
        unmatched_right = len(right_half) - replaced_right
        left_matches = (
            start == 0
            or _common_prefix_length(left_half, window) - unmatched_left
            >= _MIN_MATCHING_TOKENS
        )
        right_matches = (
            stop == len(text)
            or _common_prefix_length(right_half[::-1], window[::-1]) - unmatched_right
            >= _MIN_MATCHING_TOKENS
        )
        if left_matches and right_matches:
            boundary_ids = window[unmatched_left : len(window) - unmatched_right]
            prefix_ids = left.ids[: len(left.ids) - replaced_left]
            suffix_ids = right.ids[replaced_right:]
            return EncodedSpan(
                text, np.concatenate([prefix_ids, boundary_ids, suffix_ids])
            )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _encode_batches(
    definition: Broadcast, carried: list[str], batches: Iterator[pa.RecordBatch]
):
    codec = None
    for batch in slice_batches(batches, "text"):
        codec = codec or Codec(definition.value)
        yield batch.select(carried).append_column(
            "ids", codec.encode_all(batch["text"])
        )


def _split_into_leaves(leaf_bytes: int, batches: Iterator[pa.RecordBatch]):
    def split_text(text: str, size: int) -> list[str]:
        if size <= leaf_bytes or len(text) < 2:
            return [text]
        return split_text(text[: len(text) // 2], size // 2) + split_text(
            text[len(text) // 2 :], size // 2
        )

    def iter_leaves() -> Iterator[tuple]:
        for doc_id, text in iter_rows(slice_batches(batches, "text")):
            data = text.encode()
            digest = hashlib.sha256(data).digest()
            yield from (
                (doc_id, digest, index, leaf)
                for index, leaf in enumerate(split_text(text, len(data)))
            )

    return rows_to_batches(iter_leaves(), _LEAF_SCHEMA)


def _merge_leaves(definition: Broadcast, batches: Iterator[pa.RecordBatch]):
    def iter_leaves() -> Iterator[tuple[tuple, EncodedSpan]]:
        for batch in slice_batches(batches, "text"):
            for (*key, text), ids in zip(
                iter_rows([batch.select(["doc_id", "digest", "copies", "text"])]),
                batch["ids"],
            ):
                yield tuple(key), EncodedSpan(text, ids.values.to_numpy())

    def merge_tree(spans: list[EncodedSpan]) -> EncodedSpan:
        middle = len(spans) // 2
        return (
            merge_spans(codec, merge_tree(spans[:middle]), merge_tree(spans[middle:]))
            if middle
            else spans[0]
        )

    codec = None
    for (doc_id, _, copies), doc_leaves in groupby(
        iter_leaves(), key=lambda leaf: leaf[0]
    ):
        codec = codec or Codec(definition.value)
        ids = merge_tree([span for _, span in doc_leaves]).ids
        row = pa.record_batch(
            [
                pa.array([doc_id], pa.int64()),
                to_list_array(ids, np.array([0, len(ids)])),
            ],
            ["doc_id", "ids"],
        )
        yield from (row for _ in range(copies))


def _decode_batches(definition: Broadcast, batches: Iterator[pa.RecordBatch]):
    codec = None
    for batch in batches:
        codec = codec or Codec(definition.value)
        step = max(len(batch) * SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), step):
            rows = batch.slice(start, step)
            yield rows.append_column("text", codec.decode_all(rows["ids"]))
