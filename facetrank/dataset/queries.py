"""Entry points for searching a stored dataset by its directory path."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.dataset import store
from facetrank.dataset.store import Dataset
from facetrank.learning.identities import expand_aliases
from facetrank.operators import updates
from facetrank.search import scoring, single
from facetrank.search.batch import Ranker, with_cast_counts
from facetrank.search.catalogue import Catalogue
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.strict import rank_strict_matches
from facetrank.search.terms import DEFAULT_K, Search, logged_searches
from facetrank.sources import parquet


def load_catalogue(
    spark: SparkSession, dataset_dir: str, aliases: bool = False
) -> Catalogue:
    """Load Movies and the indexes. With `aliases`, any name variant in Identities matches all of that person's credits."""
    dataset = Dataset(spark, dataset_dir)
    catalogue = Catalogue(*dataset.read_all(*store.SEARCH_TABLES))
    return (
        catalogue.naming(
            expand_aliases(*dataset.read_all(store.ROLES, store.IDENTITIES))
        )
        if aliases
        else catalogue
    )


def read_movies_as_of(
    spark: SparkSession, history_path: str, as_of: datetime
) -> DataFrame:
    """Read a point-in-time snapshot of Movies from its version history table."""
    return updates.get_snapshot_as_of(
        parquet.read_table(spark, history_path, schemas.MOVIE_VERSIONS), as_of
    )


def load_weights(spark: SparkSession, dataset_dir: str) -> Weights:
    """Load the dataset's latest learned scoring weights."""
    learned_weights = dict(
        Dataset(spark, dataset_dir).read(store.SCORE_WEIGHTS).collect()
    )
    return Weights(
        **{component: learned_weights[component] for component in scoring.COMPONENTS}
    )


def list_candidates(
    spark: SparkSession, dataset_dir: str, names: str = "", genres: str = ""
) -> DataFrame:
    """Return every movie with its match counts for the comma-separated `names` and `genres`."""
    return single.match_candidates(
        load_catalogue(spark, dataset_dir), Search.parse(spark, names, genres)
    ).select(
        "movieId",
        "matched_genres",
        "matched_names",
        "matched_actors",
        "matched_crew",
        "title",
        "year",
        "genres",
        "vote_average",
        "vote_count",
    )


def search_movies(
    spark: SparkSession,
    dataset_dir: str,
    names: str = "",
    genres: str = "",
    k: int = DEFAULT_K,
    weights: Weights = STANDARD_WEIGHTS,
    *,
    all_names: bool = False,
    all_genres: bool = False,
    cast_only: bool = False,
    aliases: bool = False,
) -> DataFrame:
    """Return the top `k` movies for the comma-separated `names` and `genres`, each with an explanation.

    With `cast_only`, the explanation's actor count only includes names with a cast credit. Scores are unaffected.
    """
    catalogue = load_catalogue(spark, dataset_dir, aliases)
    search = Search.parse(spark, names, genres)
    ranked_df = single.rank(
        catalogue, search, k, weights, all_names=all_names, all_genres=all_genres
    )
    if cast_only:
        ranked_df = ranked_df.withColumn(
            "name_keys", F.lit(list(search.name_keys)).cast("array<string>")
        )
        ranked_df = with_cast_counts(
            ranked_df, Dataset(spark, dataset_dir).read(store.ROLES)
        ).orderBy("rank")
    return scoring.format_results(ranked_df)


def rank_searches(
    spark: SparkSession,
    dataset_dir: str,
    searches: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
    *,
    all_names: bool = False,
    all_genres: bool = False,
    cast_only: bool = False,
    aliases: bool = False,
) -> DataFrame:
    """Rank candidates for a batch of searches with normalized keys, using the same ranking as `search_movies`."""
    catalogue = load_catalogue(spark, dataset_dir, aliases)
    if all_names or all_genres:
        match_all_flags = {
            "all_names": F.lit(all_names),
            "all_genres": F.lit(all_genres),
        }
        ranked_df = rank_strict_matches(
            catalogue, searches.withColumns(match_all_flags), weights
        )
    else:
        ranked_df = Ranker(catalogue, weights).rank(searches)
    return (
        with_cast_counts(ranked_df, Dataset(spark, dataset_dir).read(store.ROLES))
        if cast_only
        else ranked_df
    )


def answer_requests(
    spark: SparkSession,
    dataset_dir: str,
    requests: DataFrame,
    output_path: str,
    weights: Weights = STANDARD_WEIGHTS,
    **options: bool,
) -> DataFrame:
    """Run a batch of search requests (`query_id`, `actors`, `genres`, `top_k`), then write and reload the results.

    Results and `options` (`all_names`, `all_genres`, `cast_only`, `aliases`) are the same as for `search_movies`.
    """
    ranked_df = rank_searches(
        spark, dataset_dir, logged_searches(requests), weights, **options
    )
    return parquet.write_and_reload(
        scoring.format_results(ranked_df, "query_id"), output_path
    )
