"""Incremental token counting: update counts after edits without re-encoding entire documents.

Text is split into segments at guaranteed pre-token boundaries, where ASCII whitespace follows a
non-whitespace character. This holds for common word-level and byte-level BPE vocabularies. Two segment
trees store the code point and token counts. An edit searches the first tree for the affected
segments, re-encodes only those, and updates the sums in their ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import add

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm.batches import rows_to_batches, iter_rows, slice_batches
from facetrank.llm.frames import null_to_empty
from facetrank.llm.tokenizer import Codec, broadcast_tokenizer

SEGMENT_CHARS = 128

_SEGMENT_PATTERN = re.compile(
    rf"(?s).{{1,{SEGMENT_CHARS}}}.*?(?:(?<=\S)(?=[ \t-\r])|\Z)"
)
_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "token_change": pa.int64(),
        "encoded_chars": pa.int64(),
        "char_tree": pa.list_(pa.int32()),
        "token_tree": pa.list_(pa.int32()),
    }
)


@dataclass
class CountTree:
    """Two array-backed segment trees of sums. The root is node 1, node n has children 2n and 2n + 1, and leaves may be empty."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: Sequence[int], tokens: Sequence[int]) -> CountTree:
        def build_tree(leaves: Sequence[int]) -> list[int]:
            level = [
                *leaves,
                *[0] * (2 ** max(len(leaves) - 1, 0).bit_length() - len(leaves)),
            ]
            nodes = level
            while len(level) > 1:
                level = list(map(add, level[::2], level[1::2]))
                nodes = level + nodes
            return [0, *nodes]

        return cls(build_tree(chars), build_tree(tokens))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position`, clamped to the text, and that leaf's start offset in code points."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


@dataclass
class _EditRegion:
    """A contiguous range of leaves affected by edits, with their updated text split into segments."""

    leaves: range
    segments: list[str]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `text` and `n_tokens`, plus the `char_tree` and `token_tree` required by `apply_edits`.

    `encoded_chars` is the number of characters encoded in this step, and `token_change` is the change in
    token count. Null text becomes empty and has no tokens; long text is not truncated. Each input row produces
    one output row, regardless of `doc_id`. Other columns are ignored, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    input_df = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return input_df.mapInArrow(
        partial(_count_batch_tokens, definition), from_arrow_schema(_TOKEN_COUNT_SCHEMA)
    )


def apply_edits(counts_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply the `edits` column to the output of `count_tokens` or `apply_edits`, returning the same output schema.

    `edits` is an array of `start`, exclusive `end` and `replacement`, with positions in code points of the
    current text. Edits are applied sorted by those fields. Positions are clamped between the end of the previous
    edit and the end of the text, so overlapping edits delete a character once and each inserts its replacement.
    A null replacement deletes, a null `end` inserts, and a null `start`, edit or array is a no-op.
    """
    definition = broadcast_tokenizer(counts_df.sparkSession, tokenizer_path)

    def normalize_edit(edit):
        start = edit["start"].cast("long")
        end = F.coalesce(edit["end"], edit["start"]).cast("long")
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            null_to_empty(edit["replacement"]).alias("replacement"),
        )

    edits = F.sort_array(
        F.transform(
            F.filter("edits", lambda edit: edit["start"].isNotNull()), normalize_edit
        )
    )
    input_df = counts_df.select(
        "doc_id", "text", "char_tree", "token_tree", edits.alias("edits")
    )
    return input_df.mapInArrow(
        partial(_apply_batch_edits, definition), from_arrow_schema(_TOKEN_COUNT_SCHEMA)
    )


def _count_batch_tokens(definition: Broadcast, batches: Iterator[pa.RecordBatch]):
    codec = None
    for batch in slice_batches(batches, "text"):
        codec = codec or Codec(definition.value)
        docs = [
            (doc_id, text, _SEGMENT_PATTERN.findall(text))
            for doc_id, text in iter_rows([batch])
        ]
        token_counts = _count_segment_tokens(
            codec, [segment for *_, segments in docs for segment in segments]
        )
        rows = []
        for doc_id, text, segments in docs:
            tree = CountTree.over(
                list(map(len, segments)), list(islice(token_counts, len(segments)))
            )
            rows.append(
                (
                    doc_id,
                    text,
                    tree.tokens[1],
                    tree.tokens[1],
                    len(text),
                    tree.chars,
                    tree.tokens,
                )
            )
        yield from rows_to_batches(rows, _TOKEN_COUNT_SCHEMA)


def _apply_batch_edits(definition: Broadcast, batches: Iterator[pa.RecordBatch]):
    codec = None
    for batch in slice_batches(batches, "text"):
        codec = codec or Codec(definition.value)
        docs = []
        for doc_id, text, chars, tokens, edits in iter_rows([batch]):
            tree = CountTree(chars, tokens)
            docs.append((doc_id, tree, *_touched(tree, text, edits or [])))
        token_counts = _count_segment_tokens(
            codec,
            [
                segment
                for *_, regions in docs
                for region in regions
                for segment in region.segments
            ],
        )
        rows = []
        for doc_id, tree, text, regions in docs:
            previous_count = tree.tokens[1]
            encoded_chars = sum(
                len(segment) for region in regions for segment in region.segments
            )
            tree = _update_tree(tree, regions, token_counts)
            rows.append(
                (
                    doc_id,
                    text,
                    tree.tokens[1],
                    tree.tokens[1] - previous_count,
                    encoded_chars,
                    tree.chars,
                    tree.tokens,
                )
            )
        yield from rows_to_batches(rows, _TOKEN_COUNT_SCHEMA)


def _count_segment_tokens(codec: Codec, segments: list[str]) -> Iterator[int]:
    return iter(codec.count_all(pa.array(segments, pa.string())).tolist())


def _touched(
    tree: CountTree, text: str, edits: list[dict]
) -> tuple[str, list[_EditRegion]]:
    """Apply the edits and return the updated text and the affected regions.

    Each region extends one character past its edits on both sides. The two characters that define each
    outer segment boundary are therefore unchanged, so the neighbouring segments' counts remain valid.
    """
    parts, cursor, length_delta, spans = [], 0, 0, []
    for edit in edits:
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["end"], start), len(text))
        (first_leaf, region_start), (last_leaf, last_leaf_start) = tree.locate(
            start - 1
        ), tree.locate(end)
        region_start += length_delta
        if spans and first_leaf <= spans[-1][1]:
            first_leaf, _, region_start, _ = spans.pop()
        length_delta += len(edit["replacement"]) - (end - start)
        spans.append(
            (
                first_leaf,
                last_leaf,
                region_start,
                last_leaf_start + tree.chars[last_leaf] + length_delta,
            )
        )
        parts += [text[cursor:start], edit["replacement"]]
        cursor = end
    edited_text = "".join([*parts, text[cursor:]])
    return edited_text, [
        _EditRegion(
            range(first_leaf, last_leaf + 1),
            _SEGMENT_PATTERN.findall(edited_text[lo:hi]),
        )
        for first_leaf, last_leaf, lo, hi in spans
    ]


def _update_tree(
    tree: CountTree, regions: list[_EditRegion], token_counts: Iterator[int]
) -> CountTree:
    """Distribute each region's segments across its leaves, rebuilding the tree if any leaf receives more than two."""
    overfull_leaves = {}
    for region in regions:
        segment_sizes = [
            (len(segment), next(token_counts)) for segment in region.segments
        ]
        segments_per_leaf = -(-len(segment_sizes) // len(region.leaves))
        for i, leaf in enumerate(region.leaves):
            assigned_sizes = segment_sizes[
                i * segments_per_leaf : (i + 1) * segments_per_leaf
            ]
            tree.put(
                leaf,
                sum(chars for chars, _ in assigned_sizes),
                sum(tokens for _, tokens in assigned_sizes),
            )
            if len(assigned_sizes) > 2:
                overfull_leaves[leaf] = assigned_sizes
    if not overfull_leaves:
        return tree
    leaves = [
        leaf
        for leaf in range(len(tree.chars) // 2, len(tree.chars))
        if tree.chars[leaf]
    ]
    new_leaf_sizes = [
        sizes
        for leaf in leaves
        for sizes in overfull_leaves.get(leaf, [(tree.chars[leaf], tree.tokens[leaf])])
    ]
    return CountTree.over(*zip(*new_leaf_sizes))
