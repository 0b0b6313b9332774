"""Precomputed rankings: top movies per genre and name, similar movies, and user recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.functions.keys import name_key
from facetrank.operators.credits import ACTOR
from facetrank.operators.indexes import genre_pairs, collect_genre_sets
from facetrank.operators.ratings import build_genre_profiles, is_liked
from facetrank.operators.skew import join_summary, top_k_per_group
from facetrank.operators.unseen import get_top_k_unseen
from facetrank.runtime.concurrency import (
    ensure_parallelism,
    tasks_for,
    run_concurrently,
)
from facetrank.runtime.scratch import materialize
from facetrank.search import scoring
from facetrank.search.batch import Ranker
from facetrank.search.catalogue import Catalogue
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.terms import DEFAULT_K


def get_top_movies_by_genre(
    catalogue: Catalogue, k: int = DEFAULT_K, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return the top `k` movies per genre, scored as in a search for that genre alone."""
    return _get_top_movies_by_term(
        catalogue,
        genre_pairs(catalogue.genre_index),
        "genre",
        weights.genre_match,
        weights,
        k,
    )


def get_top_movies_by_name(
    catalogue: Catalogue, k: int = DEFAULT_K, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return the top `k` movies per name, scored as in a search for that name alone."""
    name_index = catalogue.actor_index.filter(F.col("name_norm") != "")
    return _get_top_movies_by_term(
        catalogue, name_index, "name_norm", weights.name_match, weights, k
    )


def similar_movies(
    catalogue: Catalogue,
    credit_entries: DataFrame,
    k: int = DEFAULT_K,
    num_lead_actors: int = 2,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """For each movie (`source_id`), return the top `k` other movies in a search for its genres and top-billed actors."""
    actors = (
        credit_entries.filter(F.col("role") == ACTOR)
        .groupBy("movieId", name_key("name").alias("name_norm"))
        .agg(F.min("billing_order").alias("billing_order"))
        .filter(F.col("name_norm") != "")
    )
    lead_actors = _collect_top_terms(
        actors,
        "movieId",
        "name_norm",
        F.asc_nulls_last("billing_order"),
        num_lead_actors,
    )
    movie_terms = lead_actors.join(
        collect_genre_sets(catalogue.genre_index), "movieId", "full"
    )
    terms, ranker = _materialize_and_prepare_ranker(movie_terms, catalogue, weights, k)
    # Over-fetch by the source movie's row count, since self-matches are filtered out below.
    searches = (
        ranker.prepared_ids.groupBy("movieId")
        .agg((F.count("*") + k).cast("int").alias("k"))
        .join(terms, "movieId", "left")
        .select(
            F.col("movieId").alias("source_id"),
            "k",
            *_search_columns(F.col("leading"), F.col("genre_set")),
        )
    )
    searches = materialize(searches)
    similar_movies = ranker.rank(ensure_parallelism(searches), rows_per_movie=k).filter(
        F.col("movieId") != F.col("source_id")
    )
    similar_movies = similar_movies.repartition(
        tasks_for(searches.sparkSession, k * searches.count()), "source_id"
    )
    ranked = top_k_per_group(
        similar_movies.withColumnRenamed("rank", "place"),
        ["source_id"],
        [F.asc("place")],
        k,
    )
    return ranked.select("source_id", "rank", "score", "movieId")


def recommend_for_users(
    catalogue: Catalogue,
    ratings: DataFrame,
    k: int = DEFAULT_K,
    num_top_genres: int = 2,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """For each user with a liked movie, return the top `k` unrated movies in a search for their most liked genres."""
    genre_profiles = build_genre_profiles(
        ratings.filter(is_liked()), catalogue.genre_index
    )
    top_genres = _collect_top_terms(
        genre_profiles, "userId", "genre", F.desc("liked_count"), num_top_genres
    ).toDF("userId", "chart")
    user_genres, ranker = _materialize_and_prepare_ranker(
        top_genres, catalogue, weights, k
    )

    def rank_for_genre_sets(genre_sets: DataFrame, depth: int) -> DataFrame:
        searches = genre_sets.select(
            "chart",
            F.lit(depth).alias("k"),
            *_search_columns(F.lit(None), F.col("chart")),
        )
        return ranker.rank(searches, rows_per_movie=k)

    return get_top_k_unseen(
        user_genres, ratings.select("userId", "movieId"), k, rank_for_genre_sets
    )


def _materialize_and_prepare_ranker(
    df: DataFrame, catalogue: Catalogue, weights: Weights, k: int
) -> list:
    """Materialize `df` and prepare a ranker concurrently."""
    return run_concurrently(
        df.sparkSession,
        lambda: materialize(df),
        lambda: Ranker(catalogue, weights).prepare(k),
    )


def _get_top_movies_by_term(
    catalogue: Catalogue,
    index: DataFrame,
    term_col: str,
    match_weight: float,
    weights: Weights,
    k: int,
) -> DataFrame:
    scored = scoring.with_scaled_columns(catalogue.candidates).withColumn(
        "score", match_weight + weights.merit()
    )
    # Cap the rows per id before the join, so a heavily duplicated id does not fan out across all its terms.
    candidates = top_k_per_group(scored, ["movieId"], scoring.result_order(), k).drop(
        "rank"
    )
    term_candidates = join_summary(
        index.select(term_col, "movieId"), candidates, "movieId"
    )
    return top_k_per_group(
        term_candidates, [term_col], scoring.result_order(), k
    ).select(term_col, *scoring.RESULT_COLUMNS)


def _collect_top_terms(
    df: DataFrame, group_col: str, term_col: str, order: Column, num_terms: int
) -> DataFrame:
    """Collect each group's top `num_terms` terms into the sorted array `leading`, breaking ties by ascending term."""
    top_terms = top_k_per_group(df, [group_col], [order, F.asc(term_col)], num_terms)
    return top_terms.groupBy(group_col).agg(
        F.sort_array(F.collect_list(term_col)).alias("leading")
    )


def _search_columns(name_keys: Column, genre_keys: Column) -> list[Column]:
    names, genres = (
        F.coalesce(keys, F.array().cast("array<string>"))
        for keys in (name_keys, genre_keys)
    )
    return [
        names.alias("name_keys"),
        genres.alias("genre_keys"),
        F.size(names).alias("n_names"),
        F.size(genres).alias("n_genres"),
    ]
