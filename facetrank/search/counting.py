"""Count the matching movies for each search in a batch without enumerating them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize_all
from facetrank.search.catalogue import Catalogue
from facetrank.search.matcher import (
    COMMON_TERM_COLUMNS,
    TermMatcher,
    TermSplit,
    search_key,
    count_shared_codes,
)
from facetrank.search.terms import match_counts

_COUNT_COLUMNS = ["any_name", "any_genre", "any_term", "all_terms"]


def count_matches(
    catalogue: Catalogue, searches: DataFrame, term_split: TermSplit | None = None
) -> DataFrame:
    """Add the candidate match counts `any_name`, `any_genre`, `any_term` and `all_terms` to each keyed search."""
    matcher = TermMatcher(catalogue, term_split)
    movie_row_counts = catalogue.candidates.groupBy("movieId").agg(
        F.count("*").alias("rows")
    )
    split_searches, movies = materialize_all(
        matcher.split_searches(searches),
        matcher.with_codes(movie_row_counts).drop("crew_codes"),
    )
    partial_counts = _count_common_term_matches(
        matcher, split_searches, movies
    ).unionByName(_count_rare_term_matches(matcher, split_searches, movies))
    keyed_searches = searches.withColumn("search_key", search_key())
    counts = partial_counts.groupBy("search_key").agg(*_sum_counts())
    return (
        join_summary(keyed_searches, counts, "search_key", "left")
        .fillna(0, _COUNT_COLUMNS)
        .drop("search_key")
    )


def _count_common_term_matches(
    matcher: TermMatcher, split_searches: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count each search's matches assuming no rare-term hits, using inclusion-exclusion over term combinations."""
    combinations = matcher.with_combinations(
        split_searches.select(*COMMON_TERM_COLUMNS).distinct()
    )
    matching_movies = matcher.holders(
        combinations.select("combination").distinct(), movies
    )
    support_counts = matching_movies.groupBy("combination").agg(
        F.sum("rows").alias("rows")
    )

    term_count = F.size("combination")
    name_count = count_shared_codes("combination", "name_codes")
    signed_count = F.col("rows") * F.when(term_count == 0, 0).otherwise(-F.col("sign"))
    partial_counts = join_summary(combinations, support_counts, "combination").select(
        *COMMON_TERM_COLUMNS,
        *_conditional_counts(
            signed_count,
            any_name=name_count == term_count,
            any_genre=name_count == 0,
            any_term=F.lit(True),
        ),
        *_conditional_counts(F.col("rows"), all_terms=_matches_all_terms(term_count)),
    )
    return join_summary(
        split_searches,
        partial_counts.groupBy(*COMMON_TERM_COLUMNS).agg(*_sum_counts()),
        COMMON_TERM_COLUMNS,
    ).select("search_key", *_COUNT_COLUMNS)


def _count_rare_term_matches(
    matcher: TermMatcher, split_searches: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return count increments for movies that match a rare term, excluding matches already counted by common terms."""
    hits = (
        matcher.rare_hits(split_searches)
        .groupBy("search_key", *COMMON_TERM_COLUMNS, "movieId")
        .agg(*match_counts())
    )
    rare_name_count = F.col("matched_names")
    rare_genre_count = F.col("matched_genres")
    common_name_count = count_shared_codes("codes", "name_codes")
    common_genre_count = count_shared_codes("codes", "genre_codes")
    increments = _conditional_counts(
        F.col("rows"),
        any_name=(rare_name_count > 0) & (common_name_count == 0),
        any_genre=(rare_genre_count > 0) & (common_genre_count == 0),
        any_term=common_name_count + common_genre_count == 0,
        all_terms=_matches_all_terms(
            rare_name_count + rare_genre_count + common_name_count + common_genre_count
        ),
    )
    return hits.join(movies, "movieId").select("search_key", *increments)


def _matches_all_terms(match_count: Column) -> Column:
    return match_count == F.col("n_names") + F.col("n_genres")


def _conditional_counts(row_count: Column, **conditions: Column) -> list[Column]:
    return [
        F.when(condition, row_count).otherwise(0).alias(column)
        for column, condition in conditions.items()
    ]


def _sum_counts() -> list[Column]:
    return [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
