"""Jobs that run and analyse single and batch searches of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.dataset import evaluation, queries
from facetrank.operators import indexes, updates
from facetrank.operators.credits import get_role_names
from facetrank.plans.inputs import Inputs
from facetrank.runtime import files
from facetrank.runtime.concurrency import run_concurrently
from facetrank.runtime.scratch import materialize
from facetrank.search import request_log, scoring, shelves, single, standing
from facetrank.search.batch import Ranker
from facetrank.search.catalogue import Catalogue
from facetrank.search.counting import count_matches
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.strict import rank_strict_matches
from facetrank.search.terms import DEFAULT_K, Search
from facetrank.sources import parquet

# Default search terms, used when the caller provides none.
DEFAULT_NAME = "Ilvane Quarrowen"
DEFAULT_NAMES = "Ilvane Quarrowen, Tavrek Dunmorrel"
DEFAULT_GENRES = "Drama, Romance"
EXTENDED_GENRES = "Drama, Romance, Comedy"


def search_top_k(
    spark: SparkSession,
    data_dir: str,
    names: str = DEFAULT_NAMES,
    genres: str = DEFAULT_GENRES,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Write the dataset and return the top k movies for the given names and genres, each with an explanation."""
    return queries.search_movies(
        spark, Inputs(spark, data_dir).stored_catalogue().folder, names, genres, k
    )


def search_candidates(
    spark: SparkSession,
    data_dir: str,
    names: str = DEFAULT_NAMES,
    genres: str = EXTENDED_GENRES,
) -> DataFrame:
    """Write the dataset and list every movie with its name and genre match counts."""
    return queries.list_candidates(
        spark, Inputs(spark, data_dir).stored_catalogue().folder, names, genres
    )


def search_score_components(
    spark: SparkSession,
    data_dir: str,
    names: str = DEFAULT_NAMES,
    genres: str = DEFAULT_GENRES,
) -> DataFrame:
    """Return every movie's score and its four components for a single search."""
    matches = single.match_candidates(
        Inputs(spark, data_dir).catalogue(), Search.parse(spark, names, genres)
    )
    return single.score(matches).select(
        "movieId", "title", *scoring.COMPONENTS, "score"
    )


def search_strict_genres(
    spark: SparkSession, data_dir: str, genres: str = DEFAULT_GENRES
) -> DataFrame:
    """Return the movies that have every requested genre."""
    catalogue = Catalogue.of(Inputs(spark, data_dir).movies())
    matches = single.match_candidates(catalogue, Search.parse(spark, genres=genres))
    return matches.filter(single.has_all_genres()).select(catalogue.movies.columns)


def search_strict_names(
    spark: SparkSession, data_dir: str, names: str = DEFAULT_NAMES
) -> DataFrame:
    """Return the movies that credit every requested person, reporting cast and crew matches separately."""
    inputs = Inputs(spark, data_dir)
    matches = single.find_movies_crediting_all(
        inputs.movies(), inputs.roles(), Search.parse(spark, names)
    )
    return matches.select("movieId", "title", "year", "matched_cast", "matched_crew")


def search_by_user_ratings(
    spark: SparkSession,
    data_dir: str,
    names: str = DEFAULT_NAMES,
    genres: str = DEFAULT_GENRES,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Run a single search, scoring with user ratings instead of the exported vote average."""
    inputs = Inputs(spark, data_dir)
    ranked = single.rank_by_user_ratings(
        inputs.catalogue(), Search.parse(spark, names, genres), inputs.ratings(), k
    )
    return ranked.select(*scoring.RESULT_COLUMNS, "mean_rating", "rating_count")


def evaluation_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset and run the standard benchmark: four table loads, two match queries and one ranking query."""
    dataset_dir = Inputs(spark, data_dir).stored_catalogue(out_dir).folder
    match_queries = {
        "q1": Search.parse(spark, DEFAULT_NAME, "Drama"),
        "q2": Search.parse(spark, DEFAULT_NAMES, EXTENDED_GENRES),
    }
    ranking_queries = {"q3": Search.parse(spark, DEFAULT_NAMES, DEFAULT_GENRES)}
    return evaluation.evaluate(spark, dataset_dir, match_queries, ranking_queries).drop(
        "checked_at", "ranking", "seconds"
    )


def evaluation_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset and log the runtime of one ranking query: uncached, cached, and cached with broadcast joins."""
    dataset_dir = Inputs(spark, data_dir).stored_catalogue(out_dir).folder
    return evaluation.compare_scenarios(
        spark, dataset_dir, Search.parse(spark, DEFAULT_NAMES, DEFAULT_GENRES)
    ).drop("checked_at", "seconds")


def search_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged request's raw name and genre lists into index keys."""
    return Inputs(spark, data_dir).logged_searches()


def search_batch_top_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset and compute the top k results, with explanations, for all logged requests in one batch."""
    inputs = Inputs(spark, data_dir)
    dataset_dir = inputs.stored_catalogue(out_dir).folder
    return queries.answer_requests(
        spark,
        dataset_dir,
        inputs.table("search_requests"),
        files.join(dataset_dir, "Answers"),
    )


def search_batch_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset and run each logged request in three strict match modes: all names, all genres, and both."""
    inputs = Inputs(spark, data_dir)
    must_match = F.col("must_match")
    dataset_dir = inputs.stored_catalogue(out_dir).folder
    searches = inputs.logged_searches().withColumn(
        "must_match", F.explode(F.lit(["names", "genres", "both"]))
    )
    searches = searches.withColumns(
        {"all_names": must_match != "genres", "all_genres": must_match != "names"}
    )
    ranked = rank_strict_matches(queries.load_catalogue(spark, dataset_dir), searches)
    return parquet.write_and_reload(
        scoring.format_results(ranked, "query_id", "must_match"),
        files.join(dataset_dir, "StrictAnswers"),
    )


def search_batch_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged request, count the movies that match any of its terms and those that match all."""
    inputs = Inputs(spark, data_dir)
    counts = count_matches(inputs.catalogue(), inputs.logged_searches())
    return counts.select("query_id", "any_name", "any_genre", "any_term", "all_terms")


def search_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested names and genres that are missing from the indexes."""
    inputs = Inputs(spark, data_dir)
    return request_log.unknown_terms(
        inputs.catalogue(), inputs.logged_searches("requested_at")
    )


def search_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest indexed names that are one typo away from unmatched requested names."""
    inputs = Inputs(spark, data_dir)
    return request_log.name_suggestions(
        indexes.actor_index(inputs.roles()), inputs.logged_searches()
    )


def search_corrected_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelt names in logged requests and return the top k results for the corrected requests."""
    inputs = Inputs(spark, data_dir)
    catalogue = inputs.catalogue()
    ranker, corrected = run_concurrently(
        spark,
        lambda: Ranker(catalogue),
        lambda: materialize(
            request_log.corrected_searches(
                catalogue.actor_index, inputs.logged_searches()
            )
        ),
    )
    return scoring.format_results(ranker.rank(corrected), "query_id", "name_keys")


def search_result_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often movies appear in the results of logged requests, and how often they do so without matching a term."""
    inputs = Inputs(spark, data_dir)
    return request_log.result_exposure(
        Ranker(inputs.catalogue()), inputs.logged_searches()
    )


def search_relevance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relevance metrics per request, using the movies the user selected as ground truth."""
    inputs = Inputs(spark, data_dir)
    ranker = Ranker(inputs.catalogue())
    return request_log.relevance_metrics(
        ranker, inputs.logged_searches(), inputs.table("search_feedback")
    )


def search_strict_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the movies that match all terms of each saved search, with explanations."""
    inputs = Inputs(spark, data_dir)
    return scoring.format_results(
        standing.compute_strict_rankings(inputs.catalogue(), inputs.saved_searches()),
        "search_id",
    )


def search_genre_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre facet counts over the movies matching each saved search's names, to suggest genre filters."""
    inputs = Inputs(spark, data_dir)
    return standing.compute_genre_facets(inputs.catalogue(), inputs.saved_searches())


def search_weight_ablation(
    spark: SparkSession, data_dir: str, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Rerank each saved search with one score component disabled at a time, to measure each weight's contribution."""
    inputs = Inputs(spark, data_dir)
    return standing.run_weight_ablation(
        inputs.catalogue(), inputs.saved_searches(), weights
    )


def search_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the pending movie and credit updates would change the results of each saved search."""
    inputs = Inputs(spark, data_dir)
    old_catalogue, changed_movies, changed_credits = run_concurrently(
        spark,
        inputs.catalogue,
        lambda: materialize(updates.get_latest_updates(inputs.table("movie_updates"))),
        lambda: materialize(updates.get_latest_updates(inputs.table("credit_updates"))),
    )
    new_catalogue = old_catalogue.updated(changed_movies, changed_credits)
    return standing.compute_rank_shift(
        old_catalogue, new_catalogue, inputs.saved_searches()
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles for each saved search, to help choose score thresholds."""
    inputs = Inputs(spark, data_dir)
    return standing.estimate_score_quantiles(
        inputs.catalogue(), inputs.saved_searches()
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies for each genre."""
    return shelves.get_top_movies_by_genre(
        Catalogue.of(Inputs(spark, data_dir).movies())
    )


def person_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies for each indexed name."""
    return shelves.get_top_movies_by_name(Inputs(spark, data_dir).catalogue())


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten similar movies for each movie by searching for its two top-billed actors and its genres."""
    inputs = Inputs(spark, data_dir)
    entries = materialize(inputs.entries("character", "billing_order"))
    return shelves.similar_movies(
        Catalogue.of(inputs.movies(), get_role_names(entries)), entries
    )


def personal_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies each user has not rated by searching for their two favourite genres."""
    inputs = Inputs(spark, data_dir)
    catalogue, ratings = run_concurrently(
        spark,
        lambda: Catalogue.of(inputs.movies()),
        lambda: materialize(inputs.ratings()),
    )
    return shelves.recommend_for_users(catalogue, ratings)
