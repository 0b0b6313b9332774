"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

Sorting every suffix would shuffle fifty times the corpus size. Instead, each window of `min_length` bytes
selects an *anchor* (a minimizer): its 12-byte substring with the smallest hash. Identical windows select
the same anchor, and adjacent windows usually share one, so only about one suffix in twenty is sorted.
The sort key is the suffix up to the end of its last window, followed by the windows' bytes before the
anchor in reverse order. Hashes only select anchors and buckets; duplicates are detected by comparing
bytes, so the result is exact.

Tasks build sorted runs of these keys and shuffle them as front-coded chunks, one per bucket. Each bucket's
chunks are merged into a sparse suffix array and its LCP array, which identify the duplicate windows. Large
corpora use several exchanges, so that no run is split into more than `fan_out` chunks. The anchors are
divided into two shards per exchange and the shards are sorted sequentially, which keeps the shuffle files
on disk at about the size of the input text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm import sorted_runs
from facetrank.llm.batches import (
    rows_to_batches,
    flatten_text_bytes,
    iter_rows,
    mix64,
    slice_batches,
)
from facetrank.llm.frames import null_to_empty, checkpoint_and_release_shuffles
from facetrank.llm.sorted_runs import SortedRun
from facetrank.runtime.concurrency import get_parallelism

ANCHOR_BYTES = 12

_BLOCK_WINDOWS = 2**16
_SHARDS_PER_EXCHANGE = 2
# Sentinel for the byte count before the anchor: the key is a single window and is bucketed by its full hash.
_SINGLETON_WINDOW = 255
_SAMPLE_INTERVAL = 64
_MAX_HOT_ANCHORS = 2**17
_NO_ANCHORS = np.zeros(0, np.uint64)

_ENCODED_RUN_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "salt": pa.int64(), "piece": pa.binary()}
)
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, run_keys: int = 2**18, fan_out: int = 512
) -> DataFrame:
    """Remove from `text` every substring of `min_length` bytes that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` spans (end
    exclusive), and the `kept` UTF-8 bytes, which may be split mid-character. Matches are computed on the
    original input. Duplicates within a document, or between rows with the same `doc_id`, are retained. Null
    text is treated as empty, and rows with a null `doc_id` are excluded from matching. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.

    `run_keys` is the number of suffixes a task sorts or merges at a time.
    """
    if not ANCHOR_BYTES < min_length <= _SINGLETON_WINDOW or fan_out < 2:
        raise ValueError(
            f"min_length must be from {ANCHOR_BYTES + 1} to {_SINGLETON_WINDOW}, and fan_out at least 2."
        )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    corpus_bytes, has_duplicate_ids = texts_df.agg(
        F.sum(F.length("text")), F.count("doc_id") > F.count_distinct("doc_id")
    ).first()
    # Byte positions start at the row's `origin`, which distinguishes different texts with the same ID.
    origin = (
        F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), 33), 32)
        if has_duplicate_ids
        else F.lit(0).cast("long")
    )
    texts_df = texts_df.withColumn("origin", origin)
    valid_df = texts_df.where(F.col("doc_id").isNotNull())

    sorter = _MergeSort.sized(
        corpus_bytes or 0,
        min_length,
        run_keys,
        fan_out,
        get_parallelism(docs.sparkSession),
    )
    sorter = replace(sorter, crowded=sorter.crowded_anchors(valid_df))
    shards = [replace(sorter, share=shard_id) for shard_id in range(sorter.shares)]
    spans_df = reduce(
        DataFrame.union,
        [
            checkpoint_and_release_shuffles(shard.repeated_spans(valid_df))
            for shard in shards
        ],
    )
    doc_spans_df = spans_df.groupBy(
        "doc_id", F.shiftleft(F.shiftright("start", 32), 32).alias("origin")
    ).agg(
        F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias("edges")
    )
    joined_df = texts_df.join(
        checkpoint_and_release_shuffles(doc_spans_df), ["doc_id", "origin"], "left"
    ).select("doc_id", "origin", "text", "edges")
    return joined_df.mapInArrow(_remove_spans, from_arrow_schema(_RESULT_SCHEMA))


@dataclass(frozen=True)
class _MergeSort:
    """Merge sort plan for all anchors, or for one shard (`share`). Exchange n produces `fan_out ** n` buckets.

    Each key is labelled with its `doc_id` and anchor position. Equal keys are deduplicated eagerly: all
    but the first document's are converted to spans, so even a very common passage is emitted only once
    per run. These spans are shuffled alongside the encoded chunks, under a negative bucket number.
    """

    window: int
    run_keys: int
    fan_out: int
    exchanges: int
    crowded: np.ndarray
    share: int | None = None

    @classmethod
    def sized(
        cls,
        corpus_bytes: int,
        window: int,
        run_keys: int,
        max_fan_out: int,
        num_tasks: int,
    ) -> _MergeSort:
        estimated_runs = 2 * corpus_bytes / (window - ANCHOR_BYTES + 2) / run_keys
        for exchanges in count(1):
            fan_out = ceil(
                (estimated_runs / _SHARDS_PER_EXCHANGE / exchanges) ** (1 / exchanges)
            )
            if fan_out <= max_fan_out:
                min_fan_out = min(ceil(num_tasks ** (1 / exchanges)), max_fan_out)
                return cls(
                    window, run_keys, max(fan_out, min_fan_out), exchanges, _NO_ANCHORS
                )

    @property
    def shares(self) -> int:
        return _SHARDS_PER_EXCHANGE * self.exchanges

    @property
    def lead(self) -> int:
        """Maximum number of bytes before the anchor in a window."""
        return self.window - ANCHOR_BYTES

    @property
    def width(self) -> int:
        """Key width, including two trailing bytes for the prefix length (before the anchor) and suffix length."""
        return self.window + self.lead + 2

    def crowded_anchors(self, docs: DataFrame) -> np.ndarray:
        """Return the hot anchors: those estimated from a sample to have enough distinct keys to fill half a bucket.

        Their windows are sorted individually, which spreads them across all buckets without changing the result.
        """

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, _, _ in self._keys(batches):
                yield pa.record_batch(
                    [
                        _hash_anchors(keys).view(np.int64),
                        _hash_keys(keys).view(np.int64),
                    ],
                    ["anchor", "key"],
                )

        sample_df = docs.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_INTERVAL)) == 0
        )
        counts_df = (
            sample_df.mapInArrow(hash_batches, "anchor bigint, key bigint")
            .distinct()
            .groupBy("anchor")
            .count()
        )
        hot_anchors_df = counts_df.where(
            F.col("count") > max(self.run_keys / 2 / _SAMPLE_INTERVAL, 2)
        )
        top_anchors = (
            hot_anchors_df.orderBy(F.desc("count"), "anchor")
            .limit(_MAX_HOT_ANCHORS)
            .collect()
        )
        return np.array([row.anchor for row in top_anchors], np.int64).view(np.uint64)

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the duplicate spans. Task input is sorted so that retries produce the same runs and chunks."""

        def shuffle_chunks(chunks_df: DataFrame) -> DataFrame:
            num_partitions = get_parallelism(docs.sparkSession)
            partitioned_df = chunks_df.repartitionById(
                num_partitions,
                F.pmod(F.col("bucket") + F.col("salt"), F.lit(num_partitions)).cast(
                    "int"
                ),
            )
            return partitioned_df.sortWithinPartitions("bucket", "salt", "piece")

        def make_merge_fn(exchange: int):
            return lambda batches: rows_to_batches(
                self._merge_further(exchange, batches), _ENCODED_RUN_SCHEMA
            )

        schema = from_arrow_schema(_ENCODED_RUN_SCHEMA)
        sorted_df = docs.sortWithinPartitions("doc_id", "origin")
        chunks_df = sorted_df.mapInArrow(
            lambda batches: rows_to_batches(
                self._sort_runs(batches), _ENCODED_RUN_SCHEMA
            ),
            schema,
        )
        for exchange in range(2, self.exchanges + 1):
            chunks_df = shuffle_chunks(chunks_df).mapInArrow(
                make_merge_fn(exchange), schema
            )
        spans_df = shuffle_chunks(chunks_df).mapInArrow(
            lambda batches: map(_spans_to_batch, self._merge_finally(batches)),
            _SPAN_SCHEMA,
        )
        return (
            spans_df.repartition("doc_id")
            .sortWithinPartitions("doc_id", "start")
            .mapInArrow(_merge_span_batches, _SPAN_SCHEMA)
        )

    def _sort_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key_blocks in _chunk_by_size(
            self._keys(batches), lambda block: len(block[0]), self.run_keys
        ):
            run = sorted_runs.build_sorted_run(*map(np.concatenate, zip(*key_blocks)))
            key_blocks.clear()
            yield from self._deal(run, exchange=1)

    def _merge_further(
        self, exchange: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        for bucket, rows in groupby(
            iter_rows(slice_batches(batches, "piece")), key=lambda row: row[0]
        ):
            if bucket < 0:
                yield from rows
                continue
            for merge_inputs in _chunk_by_size(
                (chunk for *_, chunk in rows), sorted_runs.strings_in, self.run_keys
            ):
                yield from self._deal(
                    sorted_runs.merge_runs(merge_inputs, self.width), exchange
                )

    def _merge_finally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for bucket, rows in groupby(
            iter_rows(slice_batches(batches, "piece")), key=lambda row: row[0]
        ):
            chunks, run = (chunk for *_, chunk in rows), None
            if bucket < 0:
                yield from (
                    np.frombuffer(zlib.decompress(chunk), "<i8").reshape(3, -1)
                    for chunk in chunks
                )
                continue
            for merge_inputs in _chunk_by_size(
                chunks, sorted_runs.strings_in, 3 * self.run_keys // 2
            ):
                if run:
                    merge_inputs += [
                        chunk
                        for _, chunk in sorted_runs.front_encode(
                            run, np.zeros(len(run.keys), int)
                        )
                    ]
                run, duplicate_spans = self._without_copies(
                    sorted_runs.merge_runs(merge_inputs, self.width)
                )
                yield duplicate_spans
            yield from self._shared_windows(run)

    def _deal(self, run: SortedRun, exchange: int) -> Iterator[tuple]:
        """Partition a run into chunks. Before the last exchange, buckets are too large for one task and are salted."""
        run, duplicate_spans = self._without_copies(run)
        if duplicate_spans.size:
            chunk = zlib.compress(
                _merge_adjacent_spans(duplicate_spans).astype("<i8").tobytes(), 1
            )
            yield -1, zlib.crc32(chunk), chunk
        partition_hashes = _hash_anchors(run.keys)
        singleton_rows = np.flatnonzero(
            run.keys[np.arange(len(partition_hashes)), run.lengths - 2]
            == _SINGLETON_WINDOW
        )
        partition_hashes[singleton_rows] = _hash_keys(run.keys[singleton_rows])
        num_buckets = self.fan_out**exchange
        num_salts = self.fan_out ** (self.exchanges - exchange)
        for bucket, chunk in sorted_runs.front_encode(
            run, mix64(partition_hashes) % np.uint64(num_buckets)
        ):
            yield bucket, zlib.crc32(chunk[-64:]) % num_salts * num_buckets, chunk

    def _keys(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of keys with their lengths and labels. Every window belongs to exactly one key."""
        for batch in slice_batches(batches, "text"):
            (data, offsets), doc_ids = (
                flatten_text_bytes(batch["text"]),
                batch["doc_id"].to_numpy(),
            )
            shifts = batch["origin"].to_numpy() - offsets[:-1]
            padded = np.pad(data, self.window)
            for block_start in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
                rows, anchors, starts, ends, is_singleton = self._stretches(
                    data, offsets, block_start
                )
                keys, lengths = self._spell(
                    padded, anchors, anchors - starts, ends - anchors
                )
                keys[is_singleton == 1, self.window] = _SINGLETON_WINDOW
                if len(keys):
                    yield keys, lengths, np.column_stack(
                        [doc_ids[rows], anchors + shifts[rows]]
                    )

    def _stretches(
        self, data: np.ndarray, offsets: np.ndarray, block_start: int
    ) -> np.ndarray:
        """Group a block's consecutive windows by anchor; return each group's row, anchor, start, end and singleton flag."""
        window_anchors = block_start + _pick_anchors(
            data[block_start : block_start + _BLOCK_WINDOWS + self.window - 1],
            self.window,
        )
        boundaries = np.flatnonzero(
            np.concatenate([[True], window_anchors[1:] != window_anchors[:-1], [True]])
        )
        anchors = window_anchors[boundaries[:-1]]
        rows = np.searchsorted(offsets, anchors, side="right") - 1
        starts = np.maximum(block_start + boundaries[:-1], offsets[rows])
        ends = np.minimum(
            block_start + boundaries[1:] - 1 + self.window, offsets[rows + 1]
        )

        hashes = _hash_anchors(sliding_window_view(data, ANCHOR_BYTES)[anchors])
        window_counts = ends - starts - self.window + 1
        if self.share is not None:
            window_counts[
                (mix64(hashes) >> np.uint64(48)) % np.uint64(self.shares) != self.share
            ] = 0
        is_hot = np.isin(hashes, self.crowded)
        regular_groups = np.stack([rows, anchors, starts, ends, is_hot])[
            :, (window_counts > 0) & ~is_hot
        ]
        group_indices, window_offsets = np.nonzero(
            np.arange(self.lead + 1) < window_counts[is_hot, None]
        )
        hot_starts = starts[is_hot][group_indices] + window_offsets
        return np.hstack(
            [
                regular_groups,
                [
                    rows[is_hot][group_indices],
                    hot_starts,
                    hot_starts,
                    hot_starts + self.window,
                    np.ones_like(hot_starts),
                ],
            ]
        )

    def _spell(
        self,
        padded: np.ndarray,
        anchors: np.ndarray,
        prefix_lengths: np.ndarray,
        suffix_lengths: np.ndarray,
    ):
        keys = np.zeros((len(anchors) + 1, self.width), np.uint8)
        keys[:-1, : self.window] = sliding_window_view(padded, self.window)[
            anchors + self.window
        ]
        rows = np.arange(len(anchors))
        lengths = prefix_lengths + suffix_lengths + 2
        reversed_prefixes = sliding_window_view(padded, self.lead)[
            anchors + ANCHOR_BYTES, ::-1
        ]
        sliding_window_view(keys.ravel(), self.lead, writeable=True)[
            rows * self.width + suffix_lengths
        ] = reversed_prefixes
        keys = keys[:-1] * np.tri(self.width + 1, self.width, -1, np.uint8).take(
            lengths, axis=0
        )
        keys[rows, lengths - 2], keys[rows, lengths - 1] = (
            prefix_lengths,
            suffix_lengths,
        )
        return keys, lengths

    def _reach(self, run: SortedRun, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected keys' prefix lengths (before the anchor) and suffix lengths (from the anchor on)."""
        prefix_lengths, suffix_lengths = (
            run.keys[rows, run.lengths[rows] - offset].astype(np.int64)
            for offset in (2, 1)
        )
        return (
            np.where(prefix_lengths == _SINGLETON_WINDOW, 0, prefix_lengths),
            suffix_lengths,
        )

    def _without_copies(self, run: SortedRun) -> tuple[SortedRun, np.ndarray]:
        """Drop keys that also occur in an earlier document; return the remaining run and the dropped keys' spans."""
        doc_ids, positions = run.labels.T
        is_group_start = run.lcp < self.width
        is_duplicate = _duplicate_mask(doc_ids, is_group_start)
        duplicate_rows = np.flatnonzero(is_duplicate)
        retained_rows = np.flatnonzero(~is_duplicate)
        prefix_lengths, suffix_lengths = self._reach(run, duplicate_rows)
        lcp = np.minimum.reduceat(
            run.lcp[: retained_rows[-1] + 1], np.append(0, retained_rows[:-1] + 1)
        )
        deduplicated_run = SortedRun(
            run.keys.take(retained_rows, axis=0),
            run.lengths[retained_rows],
            run.labels[retained_rows],
            lcp,
        )
        return deduplicated_run, np.stack(
            [
                doc_ids[duplicate_rows],
                positions[duplicate_rows] - prefix_lengths,
                positions[duplicate_rows] + suffix_lengths,
            ]
        )

    def _shared_windows(self, run: SortedRun) -> Iterator[np.ndarray]:
        """Yield the spans of duplicate windows shared by non-identical keys.

        Two keys share the window starting n bytes before their anchors if they match on n bytes
        backwards and on the remaining bytes forwards. Each condition corresponds to an LCP interval.
        """
        max_forward_lcp = np.maximum(run.lcp, np.append(run.lcp[1:], 0))
        rows = np.flatnonzero(max_forward_lcp >= ANCHOR_BYTES)
        prefix_lengths, suffix_lengths = self._reach(run, rows)
        rows, prefix_lengths, suffix_lengths = np.stack(
            [rows, prefix_lengths, suffix_lengths]
        )[:, prefix_lengths + max_forward_lcp[rows] >= self.window]
        if not len(rows):
            return
        reversed_prefixes = sliding_window_view(run.keys.ravel(), self.lead)[
            rows * self.width + suffix_lengths
        ]
        backward_keys = np.column_stack(
            [run.keys[rows, :ANCHOR_BYTES], reversed_prefixes]
        )
        order = np.argsort(sorted_runs.as_strings(backward_keys), kind="stable")
        backward_lcp = sorted_runs.lcp_array(backward_keys[order]) - ANCHOR_BYTES
        rows = rows[order]
        max_offsets = np.minimum(
            prefix_lengths[order],
            np.maximum(backward_lcp, np.append(backward_lcp[1:], -1)),
        )
        min_offsets = self.window - np.minimum(
            suffix_lengths[order], max_forward_lcp[rows]
        )
        candidates = np.flatnonzero(min_offsets <= max_offsets)
        duplicate_spans = []
        for offset in range(self.lead + 1):
            eligible = candidates[
                (min_offsets[candidates] <= offset)
                & (offset <= max_offsets[candidates])
            ]
            if len(eligible):
                forward_intervals = np.searchsorted(
                    np.flatnonzero(run.lcp < self.window - offset),
                    rows[eligible],
                    side="right",
                )
                window_ids = forward_intervals * len(rows) + np.searchsorted(
                    np.flatnonzero(backward_lcp < offset), eligible, side="right"
                )
                window_order = np.argsort(window_ids)
                doc_ids, positions = run.labels[rows[eligible[window_order]]].T
                is_duplicate = _duplicate_mask(
                    doc_ids, np.diff(window_ids[window_order], prepend=-1) != 0
                )
                duplicate_spans.append(
                    np.stack(
                        [doc_ids, positions - offset, positions - offset + self.window]
                    )[:, is_duplicate]
                )
        if duplicate_spans:
            yield _merge_adjacent_spans(np.hstack(duplicate_spans))


def _hash_words(data: np.ndarray, count: int, stride: int) -> np.ndarray:
    """Hash `count` 12-byte strings starting `stride` bytes apart, reading each as two overlapping 64-bit words."""
    if not count:
        return _NO_ANCHORS
    low, high = (
        np.ndarray(count, "<u8", data, offset, (stride,))
        for offset in (0, ANCHOR_BYTES - 8)
    )
    return low * np.uint64(0x9E3779B97F4A7C15) + high * np.uint64(0xC2B2AE3D27D4EB4F)


def _hash_anchors(keys: np.ndarray) -> np.ndarray:
    return _hash_words(keys, *keys.shape)


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return np.einsum(
        "ij,j->i", keys, mix64(np.arange(1, keys.shape[1] + 1, dtype=np.uint64))
    )


def _pick_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum-hash anchor for each window in a block, taking the leftmost on ties."""
    position_mask = np.uint64(2 * _BLOCK_WINDOWS - 1)
    num_candidates = window - ANCHOR_BYTES + 1
    minimizers = _hash_words(data, len(data) - ANCHOR_BYTES + 1, 1) & ~position_mask
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while step := min(covered, num_candidates - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return (minimizers & position_mask).view(np.int64)


def _duplicate_mask(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose `doc_id` exceeds their group's minimum."""
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _chunk_by_size(items: Iterable, size_fn, target_size: int) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once it reaches `target_size`. The last may be smaller."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        if (total := total + size_fn(item)) >= target_size:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge each with the previous one if they overlap or touch. Array rows are `doc_id`, start and end."""
    if not spans.size:
        return spans
    doc_ids, starts, ends = spans[:, np.lexsort((spans[1], spans[0]))]
    group_starts = np.flatnonzero(
        np.append(True, (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1]))
    )
    return np.stack(
        [
            doc_ids[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(spans), ["doc_id", "start", "end"])


def _merge_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _spans_to_batch(
            _merge_adjacent_spans(
                np.stack([column.to_numpy() for column in batch.columns])
            )
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def remove_doc_spans(
        doc_id: int | None, origin: int, text: bytes, boundaries: list[int] | None
    ) -> tuple:
        removed_spans = []
        parts = []
        cursor = 0
        positions = (boundary - origin for boundary in boundaries or ())
        for start, end in zip(positions, positions):
            if removed_spans and start <= cursor:
                start = removed_spans.pop()[0]
            else:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
            removed_spans.append((start, cursor))
        deduplicated_text = b"".join([*parts, text[cursor:]])
        return (
            doc_id,
            len(text),
            len(text) - len(deduplicated_text),
            removed_spans,
            deduplicated_text,
        )

    return rows_to_batches(
        (remove_doc_spans(*row) for row in iter_rows(slice_batches(batches, "text"))),
        _RESULT_SCHEMA,
    )
