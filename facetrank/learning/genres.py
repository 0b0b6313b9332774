"""Genre prediction based on the other movies of a movie's cast and crew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.operators.indexes import collect_genre_sets
from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize, materialize_all

# Points split evenly among a movie's genres. Integer points can be subtracted without floating-point error.
_POINTS_PER_MOVIE = 1_000_000
# Pseudocount added to a person's movie count when computing genre shares, to down-weight short careers.
_CAREER_SMOOTHING = 2
# Votes are divided by the genre's size raised to this power, since large genres receive more votes by chance.
_SIZE_DISCOUNT = 0.25


def predict_genres(
    movies: DataFrame, genre_index: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Return `has_genres` and `predicted_genre` for each movie with credits.

    Each person votes with the genre shares of their other movies. A movie's own genres are excluded
    from every count used in its prediction, so labelled movies form a leave-one-out test. Movies with
    no votes fall back to the most frequent genre among the other movies.
    """
    movie_genres = materialize(
        movies.filter(F.isnotnull("movieId"))
        .select("movieId")
        .distinct()
        .join(collect_genre_sets(genre_index), "movieId", "left")
        .select(
            "movieId",
            F.coalesce("genre_set", F.array().cast("array<string>")).alias("own"),
        )
    )
    labels = movie_genres.select(F.explode("own").alias("genre"))
    credits_with_genres, genre_counts = materialize_all(
        appearances.join(movie_genres, "movieId"),
        labels.groupBy("genre").agg(F.count("*").alias("size")),
    )

    other_movie_count = F.col("size") - F.col("is_own").cast("int")
    best_genre = F.min(
        F.struct(
            -F.round(F.col("votes") / other_movie_count**_SIZE_DISCOUNT, 9), "genre"
        )
    )["genre"]
    vote_predictions = (
        _compute_genre_votes(credits_with_genres)
        .join(genre_counts, "genre")
        .groupBy("movieId")
        .agg(best_genre.alias("genre"))
    )

    # Leaving out a movie with n genres lowers only those n counts, so its fallback is among the top n + 1 genres.
    max_genres_per_movie = movie_genres.agg(F.max(F.size("own"))).first()[0] or 0
    top_genres = genre_counts.orderBy(F.desc("size"), "genre").limit(
        max_genres_per_movie + 1
    )
    predicted_genre = F.coalesce(
        "genre", F.array_min(F.transform("largest", _leave_one_out_sort_key))["genre"]
    )
    return (
        movie_genres.join(credits_with_genres.select("movieId").distinct(), "movieId")
        .join(vote_predictions, "movieId", "left")
        .withColumn(
            "largest",
            top_genres.agg(F.collect_list(F.struct("size", "genre"))).scalar(),
        )
        .select(
            "movieId",
            (F.size("own") > 0).alias("has_genres"),
            predicted_genre.alias("predicted_genre"),
        )
    )


def _compute_genre_votes(credits_with_genres: DataFrame) -> DataFrame:
    """Sum the cast and crew `votes` per movie and `genre`, flagging the movie's own genres with `is_own`."""
    has_genres = F.size("own") > 0
    is_own_genre = F.array_contains("own", F.col("genre"))
    points_per_genre = F.ceil(F.try_divide(F.lit(_POINTS_PER_MOVIE), F.size("own")))
    movie_counts = (
        credits_with_genres.filter(has_genres)
        .groupBy("personId")
        .agg(F.count("*").alias("career"))
    )
    person_genre_points = (
        credits_with_genres.select(
            "personId",
            points_per_genre.alias("points"),
            F.explode("own").alias("genre"),
        )
        .groupBy("personId", "genre")
        .agg(F.sum("points").alias("points"))
    )
    other_movie_points = F.col("points") - F.when(
        is_own_genre, points_per_genre
    ).otherwise(0)
    other_movie_count = F.col("career") - has_genres.cast("int")
    return (
        join_summary(
            credits_with_genres,
            person_genre_points.join(movie_counts, "personId"),
            "personId",
        )
        .filter(other_movie_points > 0)
        .groupBy("movieId", "genre", is_own_genre.alias("is_own"))
        .agg(
            F.sum(
                other_movie_points
                / _POINTS_PER_MOVIE
                / (other_movie_count + _CAREER_SMOOTHING)
            ).alias("votes")
        )
    )


def _leave_one_out_sort_key(entry: Column) -> Column:
    is_own_genre = F.array_contains("own", entry["genre"]).cast("int")
    return F.struct(is_own_genre - entry["size"], entry["genre"].alias("genre"))
