"""Batch ranking for searches that require all of their names, all of their genres, or both to match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.runtime.scratch import materialize, materialize_all
from facetrank.search import scoring
from facetrank.search.batch import (
    DISPLAY_COLUMNS,
    PoolRanker,
    validate_weights,
    weighted_score_columns,
    with_near_ties,
)
from facetrank.search.catalogue import Catalogue
from facetrank.search.matcher import (
    COMMON_TERM_COLUMNS,
    TermMatcher,
    TermSplit,
    search_key,
    with_common_matches,
)
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.single import has_all_genres, has_all_names
from facetrank.search.terms import match_counts


def rank_strict_matches(
    catalogue: Catalogue,
    searches: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
    term_split: TermSplit | None = None,
) -> DataFrame:
    """Return the top `k` candidates that satisfy each parsed search's `all_names` and `all_genres` flags.

    Rating and recency are scaled over the eligible candidates only. Searches with the same required terms
    share one candidate pool, within which their remaining terms are ranked using shortlists.
    """
    validate_weights(weights)

    def required_keys(flag_col: str, keys_col: str) -> Column:
        return F.when(F.col(flag_col), F.col(keys_col)).otherwise(F.array())

    names = required_keys("all_names", "name_keys")
    genres = required_keys("all_genres", "genre_keys")
    searches = materialize(
        searches.filter(F.col("k") > 0).withColumn("demand", search_key(names, genres))
    )
    requirements = searches.withColumns(
        {
            "name_keys": names,
            "genre_keys": genres,
            "n_names": F.size(names),
            "n_genres": F.size(genres),
        }
    )
    matcher = TermMatcher(catalogue, term_split)
    # Use a compact numeric pool ID, since it is carried on every candidate row and every hit.
    split_requirements, movies = materialize_all(
        matcher.split_searches(requirements).withColumn(
            "pool", F.monotonically_increasing_id()
        ),
        matcher.with_codes(catalogue.candidates.select("movieId").distinct()),
    )
    eligible = materialize(
        _find_eligible_candidates(matcher, split_requirements, movies).join(
            catalogue.candidates.select(DISPLAY_COLUMNS), "movieId"
        )
    )
    pool_stats = materialize(eligible.groupBy("pool").agg(scoring.scaling_stats()))
    scaled = eligible.join(pool_stats, "pool").withColumns(scoring.scaled_columns())
    pool_lookup = split_requirements.join(pool_stats, "pool", "left_semi").select(
        F.col("search_key").alias("demand"), "pool"
    )
    pools, searches = materialize_all(
        scaled.select("pool", *DISPLAY_COLUMNS, *weighted_score_columns(weights)),
        searches.join(pool_lookup, "demand").drop("demand"),
    )
    return PoolRanker(matcher, with_near_ties(pools)).rank(searches).drop("pool")


def _find_eligible_candidates(
    matcher: TermMatcher, split_requirements: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return a (`pool`, `movieId`) row for each encoded movie that has all of a pool's required terms.

    Candidates are looked up by the pool's rarest terms.
    """
    hits = (
        matcher.rare_hits(split_requirements)
        .groupBy("pool", *COMMON_TERM_COLUMNS, "movieId")
        .agg(*match_counts())
    )
    rare_term_matches = with_common_matches(hits.join(movies, "movieId")).filter(
        has_all_names() & has_all_genres()
    )

    common_only = split_requirements.withColumn(
        "combination", F.sort_array(F.concat("name_codes", "genre_codes"))
    )
    common_only = common_only.filter(
        F.size("combination") == F.col("n_names") + F.col("n_genres")
    )
    common_term_matches = matcher.holders(
        common_only.select("combination"), movies
    ).join(common_only, "combination")
    return rare_term_matches.select("pool", "movieId").union(
        common_term_matches.select("pool", "movieId")
    )
