"""Set-similarity searches for related people and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from facetrank.operators.overlap import (
    find_top_k_similar,
    jaccard_self_join,
    overlap_self_join,
)
from facetrank.operators.ratings import is_liked


def find_frequent_collaborators(
    appearances: DataFrame, min_movies: int = 3
) -> DataFrame:
    """Return pairs of people who share at least `min_movies` movies, with the fraction of their movies in common."""
    pairs = overlap_self_join(appearances, "personId", "movieId", min_movies)
    return pairs.toDF("person_a", "person_b", "shared_movies", "overlap")


def find_movies_with_similar_credits(
    appearances: DataFrame, threshold: float = 0.6, min_people: int = 3
) -> DataFrame:
    """Return all movie pairs with similar credits, such as sequels and duplicates, using an exact Jaccard join."""
    pairs = jaccard_self_join(appearances, "movieId", "personId", threshold, min_people)
    return pairs.toDF("movie_a", "movie_b", "shared_people", "similarity")


def find_co_liked_movies(
    ratings: DataFrame, k: int = 10, min_fans: int = 3
) -> DataFrame:
    """Return each movie's top `k` neighbours by fan overlap, among movies sharing at least `min_fans` fans."""
    neighbours = find_top_k_similar(
        ratings.filter(is_liked()), "movieId", "userId", k, min_fans
    )
    return neighbours.toDF("movieId", "rank", "other_id", "shared_fans", "similarity")
