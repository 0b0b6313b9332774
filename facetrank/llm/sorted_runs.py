"""Sorted runs of byte strings with longest common prefix (LCP) arrays: front coding and LCP-aware loser tree merging.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
A merge splits the key range into many partitions and advances their loser trees in lockstep, so
every step is vectorised.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from facetrank.llm.batches import lengths_to_offsets

_MIN_TREE_LOAD = 128
_EXHAUSTED = -1


class SortedRun(NamedTuple):
    """Sorted strings stored as rows of `keys`, zero-padded beyond their `lengths`, each with two integer `labels`.

    `lcp` is the common prefix length in bytes with the previous row: 0 for the first, the full width for a duplicate.
    """

    keys: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    lcp: np.ndarray


def as_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of corresponding rows."""
    differs = left != right
    first_mismatch = differs.argmax(axis=1)
    return np.where(
        differs[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        left.shape[1],
    )


def lcp_array(keys: np.ndarray) -> np.ndarray:
    return np.append(0, common_prefix_lengths(keys[1:], keys[:-1]))[: len(keys)]


def build_sorted_run(
    keys: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> SortedRun:
    order = np.argsort(as_strings(keys), kind="stable")
    keys = keys.take(order, axis=0)
    return SortedRun(keys, lengths[order], labels.take(order, axis=0), lcp_array(keys))


def front_encode(run: SortedRun, buckets: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Yield each bucket's id and compressed run, omitting the prefix each string shares with its predecessor."""
    order = np.argsort(buckets, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    masks = _prefix_masks(run.keys.shape[1])
    for bucket_rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        keys = run.keys.take(bucket_rows, axis=0)
        lengths = run.lengths[bucket_rows]
        lcp = lcp_array(keys)
        metadata = np.column_stack(
            [lcp, lengths, run.labels.take(bucket_rows, axis=0)]
        ).astype("<i8")
        # Group bytes of equal significance (byte shuffle) to improve compression.
        header = compressor.compress(metadata.view(np.uint8).T.tobytes())
        suffixes = compressor.compress(
            keys[masks.take(lengths, axis=0) > masks.take(lcp, axis=0)]
        )
        yield int(buckets[bucket_rows[0]]), np.array(
            [len(bucket_rows), len(header)], "<i4"
        ).tobytes() + header + suffixes


def strings_in(piece: bytes) -> int:
    return int.from_bytes(piece[:4], "little")


def decode_runs(
    encoded_runs: Sequence[bytes], width: int
) -> tuple[SortedRun, np.ndarray]:
    """Decode and concatenate runs, returning them with their offsets. A padding row of zeros follows the last key."""
    offsets = lengths_to_offsets([strings_in(encoded) for encoded in encoded_runs])
    decompressor = zstandard.ZstdDecompressor()
    keys = np.zeros((offsets[-1] + 1, width), np.uint8)
    metadata = np.empty((offsets[-1], 4), "<i8")
    masks = _prefix_masks(width)
    for encoded, (start, stop) in zip(encoded_runs, pairwise(offsets)):
        suffix_offset = 8 + int.from_bytes(encoded[4:8], "little")
        run_metadata = metadata[start:stop]
        run_metadata.view(np.uint8).T[:] = np.frombuffer(
            decompressor.decompress(encoded[8:suffix_offset]), np.uint8
        ).reshape(32, -1)
        is_suffix = masks.take(run_metadata[:, 1], axis=0) > masks.take(
            run_metadata[:, 0], axis=0
        )
        keys[start:stop][is_suffix] = np.frombuffer(
            decompressor.decompress(encoded[suffix_offset:]), np.uint8
        )

    # Forward-fill each omitted prefix byte from the nearest preceding row that stores it.
    lcp = metadata[:, 0].copy()
    lengths = metadata[:, 1].copy()
    prefix_lengths = np.minimum(lcp, lengths)
    target_rows = np.arange(len(lcp))
    for column in range(prefix_lengths.max()):
        target_rows = target_rows[prefix_lengths[target_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(target_rows, prepend=-1) > 1, target_rows - 1, 0)
        )
        keys[:, column][target_rows] = keys[:, column][source_rows]
    return SortedRun(keys, lengths, metadata[:, 2:], lcp), offsets


def merge_runs(encoded_runs: Sequence[bytes], width: int) -> SortedRun:
    """Merge front-coded runs into a single sorted run."""
    runs, offsets = decode_runs(encoded_runs, width)
    strings = as_strings(runs.keys[:-1])
    rows_per_tree = max(len(encoded_runs), _MIN_TREE_LOAD)
    splitters = np.unique(
        strings[
            np.random.default_rng(0).integers(
                len(strings), size=len(strings) // rows_per_tree * 8
            )
        ]
    )[7::8]
    bounds = [
        np.concatenate(
            [[start], start + np.searchsorted(strings[start:stop], splitters), [stop]]
        )
        for start, stop in pairwise(offsets)
    ]
    order, lcp = _LoserTrees(runs, np.column_stack(bounds)).drain()
    return SortedRun(
        runs.keys.take(order, axis=0), runs.lengths[order], runs.labels[order], lcp
    )


class _LoserTrees:
    """One loser tree per key range partition. Tree t merges rows `bounds[t, r]:bounds[t + 1, r]` of every run r.

    Each node stores the loser of its comparison and its LCP with the winner. For all nodes on the path of
    the last output string, and for that string's successor in its run, the LCP is relative to that string.
    The key with the longer LCP is therefore the smaller one, and bytes are compared only on a tie, starting
    after the common prefix.
    """

    def __init__(self, runs: SortedRun, bounds: np.ndarray) -> None:
        self.runs, self.width = runs, runs.keys.shape[1]
        self.tails = sliding_window_view(runs.keys.ravel(), self.width)
        self.leaves = 2 ** (bounds.shape[1] - 1).bit_length()
        self.leaf_of = self.leaves + np.repeat(
            np.arange(bounds.shape[1]), bounds[-1] - bounds[0]
        )
        self.next_lcp = np.append(runs.lcp[1:], _EXHAUSTED)
        self.next_lcp[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = _EXHAUSTED

        # Sort trees by descending row count so the active trees always form a prefix.
        row_counts = np.diff(bounds, axis=0).sum(axis=1)
        trees = np.argsort(-row_counts, kind="stable")
        self.loads = row_counts[trees]
        self.output_at = lengths_to_offsets(row_counts)[trees]
        padding = ((0, 0), (0, self.leaves - bounds.shape[1]))
        rows = np.pad(bounds[trees], padding).ravel()
        lcp = np.where(
            np.pad(bounds[trees + 1] > bounds[trees], padding), 0, _EXHAUSTED
        ).ravel()
        losers, loser_lcp = (
            np.zeros((len(trees), self.leaves), np.int64) for _ in range(2)
        )
        while len(rows) > len(trees):
            rows, lcp, level_losers, level_lcp = self._play(
                rows[::2], lcp[::2], rows[1::2], lcp[1::2]
            )
            level = slice(len(rows) // len(trees), 2 * len(rows) // len(trees))
            losers[:, level], loser_lcp[:, level] = level_losers.reshape(
                len(trees), -1
            ), level_lcp.reshape(len(trees), -1)
        self.winners = rows
        self.winner_lcp = lcp
        self.losers = losers.ravel()
        self.loser_lcp = loser_lcp.ravel()

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Run the merge to completion and return the row indices in sorted order with their LCP array."""
        order, order_lcp = (np.empty(len(self.runs.lcp), np.int64) for _ in range(2))
        rows = self.winners
        lcp = self.winner_lcp
        tree_offsets = np.arange(len(self.loads)) * self.leaves
        for step, n_active in enumerate(
            np.searchsorted(-self.loads, -np.arange(self.loads[0]))
        ):
            rows = rows[:n_active]
            output_idx = self.output_at[:n_active] + step
            order[output_idx], order_lcp[output_idx] = rows, lcp[:n_active]
            leaves = self.leaf_of[rows]
            lcp = self.next_lcp[rows]
            rows = rows + 1
            for height in range(1, self.leaves.bit_length()):
                nodes = tree_offsets[:n_active] + (leaves >> height)
                comparison = self._play(
                    rows, lcp, self.losers[nodes], self.loser_lcp[nodes]
                )
                rows, lcp, self.losers[nodes], self.loser_lcp[nodes] = comparison
        boundaries = self.output_at[(self.output_at > 0) & (self.loads > 0)]
        order_lcp[boundaries] = common_prefix_lengths(
            self.runs.keys[order[boundaries]], self.runs.keys[order[boundaries - 1]]
        )
        return order, order_lcp

    def _play(
        self,
        left_rows: np.ndarray,
        left_lcp: np.ndarray,
        right_rows: np.ndarray,
        right_lcp: np.ndarray,
    ):
        """Compare rows pairwise and return the winners, winner LCPs, losers and loser LCPs."""
        left_wins = left_lcp > right_lcp
        loser_lcp = np.minimum(left_lcp, right_lcp)
        ties = np.flatnonzero(
            (left_lcp == right_lcp) & (left_lcp != _EXHAUSTED) & (left_lcp < self.width)
        )
        if len(ties):
            known_lcp = left_lcp[ties]
            left_pos = left_rows[ties] * self.width + known_lcp
            right_pos = right_rows[ties] * self.width + known_lcp
            extra_lcp = np.minimum(
                common_prefix_lengths(self.tails[left_pos], self.tails[right_pos]),
                self.width - known_lcp,
            )
            left_wins[ties] = (
                self.tails[left_pos + extra_lcp, 0]
                < self.tails[right_pos + extra_lcp, 0]
            )
            loser_lcp[ties] = known_lcp + extra_lcp
        winners = np.where(left_wins, left_rows, right_rows)
        return (
            winners,
            np.maximum(left_lcp, right_lcp),
            left_rows + right_rows - winners,
            loser_lcp,
        )


def _prefix_masks(width: int) -> np.ndarray:
    """Return a boolean matrix in which row n selects the first n columns."""
    return np.tri(width + 1, width, -1, dtype=bool)
