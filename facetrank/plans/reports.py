"""Jobs that summarise movies, people and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetrank.operators import indexes, ratings, reports
from facetrank.plans.inputs import Inputs
from facetrank.runtime.scratch import materialize


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user rating statistics for each movie, alongside the exported vote average."""
    inputs = Inputs(spark, data_dir)
    return ratings.compute_movie_rating_stats(
        inputs.ratings(), inputs.distinct_movies()
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's genre preference profile from their ratings."""
    inputs = Inputs(spark, data_dir)
    return ratings.build_genre_profiles(
        materialize(inputs.ratings().drop("ts")), inputs.genre_index()
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rate each genre, per year and overall."""
    inputs = Inputs(spark, data_dir)
    return ratings.estimate_genre_audience(
        ratings.valid_ratings(inputs.raw_ratings()), inputs.genre_index()
    )


def movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one display record per movie, with its top-billed cast and directors, for use in search results."""
    inputs = Inputs(spark, data_dir)
    return reports.build_movie_cards(
        inputs.distinct_movies(), inputs.entries("job", "billing_order")
    )


def genre_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalogue by genre and decade, with subtotals, to show which genres score well on rating and recency."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_genre_decade_stats(
        inputs.distinct_movies(), inputs.genre_index()
    )


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each person's movies, active years, mean rating and main genre."""
    inputs = Inputs(spark, data_dir)
    return reports.summarize_careers(
        inputs.entries(), inputs.distinct_movies(), inputs.genre_index()
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names with the longest posting lists in the name index, which make searches slow and unselective."""
    return reports.find_frequent_names(
        indexes.actor_index(Inputs(spark, data_dir).roles())
    )
