"""Run a single search. Predicate pushdown limits the scans to the requested genre partitions and name pages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrank.functions.keys import name_key
from facetrank.operators.credits import ACTOR, CREW
from facetrank.operators.skew import join_summary, map_side_limit, top_k_per_group
from facetrank.runtime.scratch import materialize
from facetrank.search import scoring
from facetrank.search.catalogue import Catalogue
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.terms import (
    DEFAULT_K,
    GENRE,
    MATCH_COUNT_COLUMNS,
    Search,
    match_counts,
)


def match_candidates(catalogue: Catalogue, search: Search) -> DataFrame:
    """Return every candidate, matched or not, with counts of requested and matched names and genres."""
    term = F.col("term")
    is_requested = F.when(
        F.col("term_kind") == GENRE, term.isin(*search.genre_keys)
    ).otherwise(term.isin(*search.name_keys))
    # A presence flag per genre ignores duplicate index rows, avoiding a shuffle to deduplicate them.
    genre_flags = [
        F.max((F.col("term_kind") == GENRE) & (term == genre)).cast("bigint")
        for genre in set(search.genre_keys)
    ]
    name_count, _, crew_count = match_counts()
    postings = catalogue.postings(repeats=True).filter(is_requested)
    hit_counts = postings.groupBy("movieId").agg(
        name_count,
        sum(genre_flags, F.lit(0).cast("bigint")).alias("matched_genres"),
        crew_count,
    )
    return (
        catalogue.candidates.join(hit_counts, "movieId", "left")
        .fillna(0, MATCH_COUNT_COLUMNS)
        .withColumns(
            {
                "matched_actors": F.col("matched_names"),
                "n_names": F.lit(len(search.name_keys)),
                "n_genres": F.lit(len(search.genre_keys)),
            }
        )
    )


def has_all_names() -> Column:
    return F.col("matched_names") == F.col("n_names")


def has_all_genres() -> Column:
    return F.col("matched_genres") == F.col("n_genres")


def score(
    matches: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
    rating_col: str = "vote_average",
) -> DataFrame:
    """Add the four components and the `score`. Rating and recency are scaled relative to `matches`."""
    return scoring.with_scaled_columns(matches, rating_col).withColumns(
        {
            "name_match": scoring.name_match(),
            "genre_match": scoring.genre_match(),
            "score": weights.score(),
        }
    )


def top_k(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task keeps a local top `k`, avoiding a global sort."""
    if k < 0:
        raise ValueError(f"The number of results cannot be negative, got {k}.")
    order = scoring.result_order()
    if k > map_side_limit(scored):
        return top_k_per_group(scored, [], order, k).orderBy("rank")
    return (
        scored.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def rank(
    catalogue: Catalogue,
    search: Search,
    k: int = DEFAULT_K,
    weights: Weights = STANDARD_WEIGHTS,
    *,
    all_names: bool = False,
    all_genres: bool = False,
) -> DataFrame:
    """Return the top `k` candidates. Unmatched movies are eligible unless `all_names` or `all_genres` excludes them."""
    matches = match_candidates(catalogue, search)
    if all_names:
        matches = matches.filter(has_all_names())
    if all_genres:
        matches = matches.filter(has_all_genres())
    return top_k(score(matches, weights), k)


def rank_by_user_ratings(
    catalogue: Catalogue,
    search: Search,
    ratings: DataFrame,
    k: int = DEFAULT_K,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Rank as in `rank`, but over rated candidates only, using `mean_rating` instead of the vote average."""
    rating_stats = ratings.groupBy("movieId").agg(
        F.avg("rating").alias("mean_rating"), F.count("*").alias("rating_count")
    )
    rated_catalogue = replace(
        catalogue,
        movies=materialize(join_summary(catalogue.candidates, rating_stats, "movieId")),
    )
    return top_k(
        score(match_candidates(rated_catalogue, search), weights, "mean_rating"), k
    )


def find_movies_crediting_all(
    movies: DataFrame, roles: DataFrame, search: Search
) -> DataFrame:
    """Return the movies that credit every requested name, with cast and crew match counts.

    Reads the Roles table because the actor index does not distinguish cast from crew.
    """
    credit_counts = (
        roles.withColumn("name_norm", name_key("name"))
        .filter(F.col("name_norm").isin(*search.name_keys))
        .groupBy("movieId", "name_norm")
        .agg(
            F.max(F.col("role") == ACTOR).alias("acts"),
            F.max(F.col("role") == CREW).alias("crews"),
        )
        .groupBy("movieId")
        .agg(
            F.count("*").alias("matched_names"),
            F.count_if("acts").alias("matched_cast"),
            F.count_if("crews").alias("matched_crew"),
        )
    )
    return (
        join_summary(
            movies.filter(F.isnotnull("movieId")), credit_counts, "movieId", "left"
        )
        .fillna(0, ["matched_names", "matched_cast", "matched_crew"])
        .filter(F.col("matched_names") == len(search.name_keys))
    )
