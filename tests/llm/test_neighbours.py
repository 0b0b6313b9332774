from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from facetrank.llm import jobs
from facetrank.llm.neighbours import (
    QuantisedVectors,
    compute_distance_bounds,
    find_nearest_neighbours,
)
from tests.llm.corpus import to_multiset, make_df, sample

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, every, k=10):
    def euclidean_distance(left, right):
        return math.sqrt(
            list(accumulate((a - b) * (a - b) for a, b in zip(left, right)))[-1]
        )

    valid_vectors = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query in valid_vectors:
        if query_id % every == 0:
            scored = sorted(
                (euclidean_distance(query, vector), vec_id)
                for vec_id, vector in valid_vectors
                if vec_id != query_id and len(vector) == len(query)
            )
            yield from (
                (query_id, rank, vec_id, distance)
                for rank, (distance, vec_id) in enumerate(scored[:k], 1)
            )


def test_matches_brute_force_across_multiple_tiles(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(300, 8)) * rng.choice([1e-3, 1, 1e3], (300, 1))).tolist()
        )
    )
    rows += [(vec_id, [1.0] * 8) for vec_id in range(300, 450)]
    rows += [
        rows[5],
        (0, [2.0] * 8),
        (None, [1.0] * 8),
        (500, None),
        (505, []),
        (510, [0.0] * 8),
        (515, [None] * 8),
    ]
    rows += [
        (520, [math.nan] * 8),
        (525, [1.0] * 7 + [-math.inf]),
        (530, [1.0] * 2000),
        (531, [3.0] * 2000),
        (535, [1.0]),
    ]
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    neighbours = find_nearest_neighbours(
        vectors.filter("vec_id % 5 = 0"), vectors, query_block=40, candidate_block=100
    )
    assert to_multiset(neighbours) == to_multiset(brute_force(rows, every=5))


def test_bounds_hold_and_are_tight_enough_to_prune():
    vectors = np.random.default_rng(1).normal(size=(500, 64))
    lower, upper = compute_distance_bounds(
        QuantisedVectors.of(vectors[:20]), QuantisedVectors.of(vectors)
    )
    exact_distances = np.linalg.norm(vectors[:20, None] - vectors, axis=2)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
    assert (lower <= np.sort(upper)[:, [10]]).mean() < 0.1


def test_empty_tables(spark):
    non_empty_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(non_empty_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, non_empty_df).isEmpty()
    )


def test_job_has_full_recall(spark, test_data):
    expected = to_multiset(
        brute_force(sample(test_data, "embeddings", "vec_id", "embedding"), every=100)
    )
    assert (
        to_multiset(jobs.embedding_neighbours(spark, str(test_data / "sf0.01")))
        == expected
    )
