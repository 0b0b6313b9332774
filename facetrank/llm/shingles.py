"""Hashed word shingles and task-local operations on shingle sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from facetrank.llm.batches import flatten_text_bytes, lengths_to_offsets, mix64

SKETCH_TOKENS = 128

_PERMUTATIONS = mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_SHINGLES_PER_CHUNK = 1024


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` lowercased words.

    Words are split on ASCII whitespace. A shorter text gives one shingle, and a text with no words gives none.
    """
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    data, offsets = flatten_text_bytes(tokens.flatten())
    is_word = np.diff(offsets) > 0
    hashes = _hash_words(data, offsets[:-1][is_word], offsets[1:][is_word])
    multipliers = mix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.pad(hashes, (0, shingle_size))
    shingles = mix64(
        sum(
            padded[i : i + len(hashes)] * multiplier
            for i, multiplier in enumerate(multipliers)
        )
    )
    for start, stop in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        if stop - start >= shingle_size:
            text_shingles = np.sort(shingles[start : stop - shingle_size + 1])
            yield text_shingles[
                np.append(True, text_shingles[1:] != text_shingles[:-1])
            ]
        else:
            yield mix64(
                np.cumsum(hashes[start:stop] * multipliers[: stop - start])[-1:]
            )


def compute_minhash(shingles: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of 16-bit tokens. The token match rate of two sets estimates their Jaccard similarity."""
    min_hashes = np.full(SKETCH_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        permuted = (
            shingles[start : start + _SHINGLES_PER_CHUNK, None].astype(np.uint32)
            * _PERMUTATIONS
        )
        min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
    return min_hashes.astype("<u2")


def compute_jaccard_matrix(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left and right set by multiplying incidence matrices."""
    sizes = np.array([len(shingle_set) for shingle_set in (*left_sets, *right_sets)])
    shingles = np.concatenate([*left_sets, *right_sets])
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = set_ids[order]
    group_starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    counts = np.diff(group_starts, append=len(shingles))
    # Keep shingles present on both sides. Sort by first set id so each chunk spans few sets, unless all are similar.
    shared = np.flatnonzero(
        (set_ids[group_starts] < len(left_sets))
        & (set_ids[group_starts + counts - 1] >= len(left_sets))
    )
    shared = shared[np.argsort(set_ids[group_starts[shared]], kind="stable")]

    intersections = np.zeros((len(left_sets), len(right_sets)))
    for start in range(0, len(shared), _SHINGLES_PER_CHUNK):
        chunk = shared[start : start + _SHINGLES_PER_CHUNK]
        columns = np.repeat(np.arange(len(chunk)), counts[chunk])
        entries = (
            np.arange(len(columns))
            + (group_starts[chunk] - lengths_to_offsets(counts[chunk])[:-1])[columns]
        )
        in_chunk = np.bincount(set_ids[entries], minlength=len(sizes)) > 0
        incidence = np.zeros((in_chunk.sum(), len(chunk)), np.float32)
        incidence[lengths_to_offsets(in_chunk)[set_ids[entries]], columns] = 1
        left_idx = np.flatnonzero(in_chunk[: len(left_sets)])
        right_idx = np.flatnonzero(in_chunk[len(left_sets) :])
        intersections[np.ix_(left_idx, right_idx)] += (
            incidence[: len(left_idx)] @ incidence[len(left_idx) :].T
        )
    return intersections / (
        sizes[: len(left_sets), None] + sizes[len(left_sets) :] - intersections
    )


def label_adjacency_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by mixing its 8-byte blocks with their distance from the word's end and summing them."""
    block_counts = (ends - starts + 7) // 8
    block_offsets = lengths_to_offsets(block_counts)
    byte_offsets = np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    ) + 8 * np.arange(block_offsets[-1])
    remaining = (np.repeat(ends, block_counts) - byte_offsets).view(np.uint64)
    values = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))[
        byte_offsets
    ]
    values <<= np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    return np.add.reduceat(
        mix64(values + remaining * np.uint64(0x9E3779B97F4A7C15)), block_offsets[:-1]
    )
