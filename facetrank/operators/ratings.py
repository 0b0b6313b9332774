"""Parse, validate and deduplicate user ratings, and aggregate them by movie and by user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrank.functions import cells
from facetrank.operators.indexes import collect_genre_sets
from facetrank.operators.skew import join_summary, look_up
from facetrank.runtime.concurrency import tasks_for
from facetrank.runtime.scratch import materialize

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
MIN_LIKED_RATING = 4.0

# 2^14 HyperLogLog registers estimate distinct users with a standard error of 0.8%.
_AUDIENCE_SKETCH_BITS = 14


def is_liked() -> Column:
    return F.col("rating") >= MIN_LIKED_RATING


def parse_ratings(raw_ratings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed row per raw row, with `passthrough_cols` first. Unparseable values become null."""
    return raw_ratings.select(*passthrough_cols, *_parse_numeric_columns()).withColumn(
        "ts", cells.epoch_to_timestamp(F.col("ts"))
    )


def validate_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return each row's `raw` struct, typed columns and `is_valid` flag.

    A valid row has a user id, a movie id, a timestamp and a rating from 0.5 to 5.
    """
    # Filters are not pushed below a generator, so each cell is parsed once rather than once per predicate.
    parsed = raw_ratings.select(
        F.struct("*").alias("raw"),
        F.inline(F.array(F.struct(*_parse_numeric_columns()))),
    )
    is_complete = (
        F.isnotnull("userId")
        & F.isnotnull("movieId")
        & F.isnotnull("rating")
        & F.isnotnull("ts")
    )
    is_valid = is_complete & F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    return parsed.withColumn("ts", cells.epoch_to_timestamp(F.col("ts"))).withColumn(
        "is_valid", is_valid
    )


def valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the valid ratings as typed rows."""
    return validate_ratings(raw_ratings).filter("is_valid").drop("raw", "is_valid")


def split_ratings_by_validity(raw_ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into typed valid rows and raw invalid rows, parsing the input only once."""
    is_valid = F.col("is_valid")
    validated = materialize(
        validate_ratings(raw_ratings).withColumn("raw", F.when(~is_valid, F.col("raw")))
    )
    return validated.filter(is_valid).drop("raw", "is_valid"), validated.filter(
        ~is_valid
    ).select("raw.*")


def get_latest_ratings(
    ratings: DataFrame, max_input_rows: int | None = None
) -> DataFrame:
    """Deduplicate valid ratings to the latest per user and movie, breaking ties by highest rating.

    Few ratings are superseded, so map-side aggregation would hold a whole split in memory for no benefit.
    Rows are repartitioned first, with the partition count based on `max_input_rows` if given, or else a row count.
    """
    num_partitions = tasks_for(
        ratings.sparkSession,
        ratings.count() if max_input_rows is None else max_input_rows,
    )
    # Pack timestamp and rating into one numeric sort key. Unlike a struct, it lets Spark aggregate without sorting.
    # The encoding is exact, since any double from 0.5 to 5 is n * 2^-53 for an integer n below 2^56.
    precedence = F.unix_micros("ts").cast("decimal(19)") * 2**56 + (
        F.col("rating") * 2**53
    ).cast("long")
    return (
        ratings.repartition(num_partitions, "userId", "movieId")
        .withColumn("precedence", precedence)
        .groupBy("userId", "movieId")
        .agg(F.max_by("rating", "precedence").alias("rating"), F.max("ts").alias("ts"))
    )


def get_current_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie."""
    return get_latest_ratings(valid_ratings(raw_ratings), raw_ratings.count())


def compute_movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each movie's rating count, mean, standard deviation and exact median, and join its exported vote average.

    The statistics come from a histogram of rating values, so even the most rated movie takes only a few rows.
    `movies` must have one row per movie.
    """
    histogram = ratings.groupBy("movieId", "rating").agg(
        F.count("*").alias("raters"), F.max("ts").alias("ts")
    )
    rating = F.col("rating")
    frequency = F.col("raters")
    mean = F.sum(frequency * rating) / F.sum(frequency)
    variance = F.greatest(
        F.sum(frequency * rating * rating) / F.sum(frequency) - mean * mean, F.lit(0.0)
    )
    stats = histogram.groupBy("movieId").agg(
        F.sum(frequency).alias("rating_count"),
        mean.alias("mean_rating"),
        F.when(F.count("*") == 1, 0.0)
        .otherwise(F.sqrt(variance))
        .alias("rating_stddev"),
        F.percentile(rating, 0.5, frequency).alias("median_rating"),
        F.max("ts").alias("last_rated"),
    )
    return stats.join(
        movies.select("movieId", "vote_average"), "movieId", "left"
    ).withColumn("scaled_rating", 2 * F.col("mean_rating"))


def build_genre_profiles(ratings: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Aggregate ratings by user and genre, with each genre's `share` of the user's ratings of movies that have genres.

    `ratings` should be materialized, as it is counted to choose the number of partitions.
    """
    user_genre_stats = (
        look_up(ratings, materialize(collect_genre_sets(genre_index)), "movieId")
        .repartition(tasks_for(ratings.sparkSession, ratings.count()), "userId")
        .select("userId", "rating", F.posexplode("genre_set").alias("place", "genre"))
        .groupBy("userId", "genre")
        .agg(
            F.count("*").alias("rating_count"),
            F.count_if(is_liked()).alias("liked_count"),
            F.avg("rating").alias("mean_rating"),
            # Count each rating under its movie's first genre only, to avoid double counting in the user's total.
            F.count_if(F.col("place") == 0).alias("counted_here"),
        )
    )
    user_total = F.sum("counted_here").over(Window.partitionBy("userId"))
    return user_genre_stats.withColumn(
        "share", F.col("rating_count") / user_total
    ).drop("counted_here")


def estimate_genre_audience(ratings: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per UTC year and overall (null year).

    Users are aggregated into fixed-size HyperLogLog sketches, and the yearly sketches are merged for the overall count.
    """
    yearly_sketches = (
        join_summary(ratings, collect_genre_sets(genre_index), "movieId")
        .select(
            "userId",
            F.year(cells.to_utc_date("ts")).alias("rating_year"),
            F.explode("genre_set").alias("genre"),
        )
        .groupBy("genre", "rating_year")
        .agg(F.hll_sketch_agg("userId", _AUDIENCE_SKETCH_BITS).alias("users"))
    )
    return yearly_sketches.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("audience"))


def _parse_numeric_columns() -> list[Column]:
    return [
        cells.parse_integer("user_id").alias("userId"),
        cells.parse_integer("movie_id").alias("movieId"),
        cells.parse_double("rating").alias("rating"),
        cells.parse_integer("rated_epoch").alias("ts"),
    ]
