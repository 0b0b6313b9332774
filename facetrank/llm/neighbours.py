"""Nearest neighbour search using a block matrix join on int8-quantised vectors.

Each tile pairs a block of queries with a block of candidates and multiplies their int8 codes. By the
triangle inequality, the error of a quantised distance is at most the sum of the two quantisation errors.
Only pairs whose lower bound does not exceed the query's k-th smallest upper bound are rescored in double
precision, which keeps the result exact. Per-tile top-k lists are merged with one heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm.batches import (
    rows_to_batches,
    to_list_array,
    lengths_to_offsets,
    iter_rows,
)
from facetrank.runtime.concurrency import get_parallelism

_INT8_MAX = 127
# Limit on the distances, or vector components of rescored pairs, that a task holds in memory at once.
_CELLS_PER_CHUNK = 2**21
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class QuantisedVectors(NamedTuple):
    """Vectors quantised to int8 `codes`, with a scale and an L2 quantisation error bound per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _INT8_MAX, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        # The second term allows for floating-point rounding in `compute_distance_bounds`.
        errors = np.linalg.norm(
            vectors - codes * scales[:, None], axis=1
        ) + 1e-6 * np.linalg.norm(vectors, axis=1)
        return cls(codes, scales, errors)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    query_block: int = 2**15,
    candidate_block: int = 2**15,
) -> DataFrame:
    """Return each query's `k` nearest `vectors`: `query_id`, 1-based `rank`, `vec_id` and Euclidean distance `score`.

    Both inputs need `vec_id` and `embedding`. A query is not compared with rows that have the same id or
    a different dimension. Ties are broken by ascending `vec_id`. A row is skipped if its id is null, or
    its vector is null, empty or zero or has a null or non-finite component. Rows are deduplicated;
    different vectors with the same query id are ranked separately. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    n_query_blocks = max(ceil(queries.count() / query_block), 1)
    n_partitions = get_parallelism(vectors.sparkSession)
    n_candidate_blocks = max(
        ceil(vectors.count() / candidate_block), ceil(n_partitions / n_query_blocks)
    )

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        return (
            _filter_valid_vectors(df)
            .withColumn(
                block_col,
                F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)).cast("int"),
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .repartition(n_partitions, "row", "column")
            .groupBy("row", "column")
        )

    grouped_queries = group_by_tile(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    )
    grouped_candidates = group_by_tile(
        vectors, "column", n_candidate_blocks, "row", n_query_blocks
    )
    tile_top_k = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda tile_queries, tile_candidates: _search_tile(
            k, tile_queries, tile_candidates
        ),
        "query_id bigint, version bigint, scores array<double>, vec_ids array<bigint>",
    )
    by_query = tile_top_k.repartition("query_id", "version").sortWithinPartitions(
        "query_id", "version"
    )
    return by_query.mapInArrow(
        partial(_merge_top_k, k), from_arrow_schema(_NEIGHBOUR_SCHEMA)
    )


def compute_distance_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of lower and upper bounds on the exact pairwise distances."""
    # Floats represent these integer dot products exactly and, unlike integers, use BLAS for multiplication.
    dtype = np.float32 if queries.codes.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    left = queries.codes.astype(dtype)
    right = candidates.codes.astype(dtype)
    sq_distances = (left @ right.T) * (-2 * queries.scales[:, None]) * candidates.scales
    sq_distances += (np.einsum("ij,ij->i", left, left) * queries.scales**2)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right) * candidates.scales**2
    distances = np.sqrt(np.maximum(sq_distances, 0))
    errors = queries.errors[:, None] + candidates.errors
    return distances - errors, distances + errors


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_df = (
        df.select(F.col("vec_id").cast("long"), "embedding").where(is_valid).distinct()
    )
    return valid_df.withColumn("version", F.xxhash64("embedding"))


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    def filter_by_dim(table: pa.Table, dim: int) -> tuple[pa.Table, np.ndarray]:
        filtered = table.filter(get_dims(table) == dim).sort_by("vec_id")
        return filtered, filtered[
            "embedding"
        ].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, dim)

    def get_dims(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().value_lengths().to_numpy()

    def build_result(
        query_rows: pa.Table,
        query_idx: np.ndarray,
        scores: np.ndarray,
        vec_ids: np.ndarray,
    ) -> pa.Table:
        offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(query_rows)))
        columns = [
            query_rows["vec_id"],
            query_rows["version"],
            to_list_array(scores, offsets),
            to_list_array(vec_ids, offsets),
        ]
        return pa.table(columns, ["query_id", "version", "scores", "vec_ids"])

    results = [
        build_result(queries[:0], np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64))
    ]
    for dim in np.intersect1d(get_dims(queries), get_dims(candidates)):
        (query_rows, query_vecs), (candidate_rows, candidate_vecs) = filter_by_dim(
            queries, dim
        ), filter_by_dim(candidates, dim)
        # Among identical vectors only the first k can be in the top k; keep one extra in case one is the query.
        is_eligible = (
            _rank_within_group(
                np.unique(candidate_vecs, axis=0, return_inverse=True)[1].ravel()
            )
            <= k
        )
        candidate_vecs = candidate_vecs[is_eligible]
        candidate_ids = candidate_rows["vec_id"].to_numpy()[is_eligible]
        quantised_candidates = QuantisedVectors.of(candidate_vecs)
        chunk_size = max(_CELLS_PER_CHUNK // len(candidate_vecs), 1)
        for start in range(0, len(query_vecs), chunk_size):
            chunk_rows = query_rows[start : start + chunk_size]
            chunk_vecs = query_vecs[start : start + chunk_size]
            lower, upper = compute_distance_bounds(
                QuantisedVectors.of(chunk_vecs), quantised_candidates
            )
            is_self = chunk_rows["vec_id"].to_numpy()[:, None] == candidate_ids
            upper[is_self] = np.inf
            kth = min(k, len(candidate_vecs)) - 1
            query_idx, candidate_idx = np.nonzero(
                ~(lower > np.partition(upper, kth, axis=1)[:, [kth]]) & ~is_self
            )
            scores = _compute_distances(
                chunk_vecs, query_idx, candidate_vecs, candidate_idx
            )
            order = np.lexsort((candidate_idx, scores, query_idx))
            top_k = order[_rank_within_group(query_idx[order]) < k]
            results.append(
                build_result(
                    chunk_rows,
                    query_idx[top_k],
                    scores[top_k],
                    candidate_ids[candidate_idx[top_k]],
                )
            )
    return pa.concat_tables(results)


def _rank_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based rank within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks


def _compute_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each indexed pair's Euclidean distance, summing sequentially so it does not depend on the tiling."""
    distances = np.empty(len(left_idx))
    chunk_size = max(_CELLS_PER_CHUNK // left.shape[1], 1)
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        distances[chunk] = np.sqrt(
            np.cumsum((left[left_idx[chunk]] - right[right_idx[chunk]]) ** 2, axis=1)[
                :, -1
            ]
        )
    return distances


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]):
    def iter_ranked_rows() -> Iterator[tuple]:
        for (query_id, _), group in groupby(
            iter_rows(batches), key=lambda row: row[:2]
        ):
            nearest = heapq.nsmallest(
                k,
                (
                    pair
                    for *_, scores, vec_ids in group
                    for pair in zip(scores, vec_ids)
                ),
            )
            yield from (
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(nearest, 1)
            )

    return rows_to_batches(iter_ranked_rows(), _NEIGHBOUR_SCHEMA)
