"""Movie recommendations based on popularity within user segments.

Users are segmented by genre preference, movies are ranked by likes within each segment, and each user gets
their segment's top movies, excluding those already rated. Cost scales with ratings, not with users times movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetrank.operators.ratings import build_genre_profiles, is_liked
from facetrank.operators.skew import join_summary, top_k_per_group
from facetrank.operators.unseen import get_top_k_unseen
from facetrank.runtime.scratch import materialize

_DEFAULT_SEGMENT = ""


def segment_users_by_genre(ratings: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Assign each user a segment (`circle`): the genre most significantly overrepresented in their activity."""
    interest = (F.col("rating_count") + F.col("liked_count")).alias("interest")
    profiles = materialize(
        build_genre_profiles(ratings, genre_index).select("userId", "genre", interest)
    )
    genre_totals = materialize(
        profiles.groupBy("genre").agg(F.sum("interest").alias("genre_interest"))
    )
    global_share = (
        F.col("genre_interest") / genre_totals.agg(F.sum("genre_interest")).scalar()
    )
    expected = global_share * F.sum("interest").over(Window.partitionBy("userId"))
    segments = (
        profiles.join(genre_totals, "genre")
        .withColumn("excess", (F.col("interest") - expected) / F.sqrt(expected + 1))
        .groupBy("userId")
        .agg(F.max(F.struct("excess", "genre"))["genre"].alias("circle"))
    )
    return (
        ratings.select("userId")
        .distinct()
        .join(segments, "userId", "left")
        .fillna({"circle": _DEFAULT_SEGMENT})
    )


def recommend(
    ratings: DataFrame, movies: DataFrame, genre_index: DataFrame, k: int = 10
) -> DataFrame:
    """Return `k` distinct unrated `movies`, with their `rank`, for each user in the materialized `ratings`."""
    movie_ids = movies.filter(F.isnotnull("movieId")).select("movieId").distinct()
    segments = materialize(segment_users_by_genre(ratings, genre_index))
    segment_likes = materialize(
        join_summary(ratings.filter(is_liked()), movie_ids, "movieId", "left_semi")
        .join(segments, "userId")
        .groupBy("circle", "movieId")
        .agg(F.count("*").alias("score"))
    )
    popularity = segment_likes.groupBy("movieId").agg(F.sum("score").alias("fame"))
    popularity = materialize(movie_ids.join(popularity, "movieId", "left").fillna(0))

    def rank_movies(requested_segments: DataFrame, limit: int) -> DataFrame:
        # There is one segment per genre, so the collected list is small.
        segment_ids = requested_segments.agg(F.collect_list("chart")).scalar()
        segment_scores = segment_likes.withColumnRenamed("circle", "chart").join(
            popularity, "movieId"
        )
        # Fall back to globally popular movies when a segment has too few liked movies.
        fallback = top_k_per_group(
            popularity, [], [F.desc("fame"), F.asc("movieId")], limit
        ).withColumn("charts", segment_ids)
        candidates = (
            fallback.select(
                F.explode("charts").alias("chart"),
                "movieId",
                "fame",
                F.lit(0).alias("score"),
            )
            .unionByName(segment_scores)
            .groupBy("chart", "movieId", "fame")
            .agg(F.max("score").alias("score"))
        )
        return top_k_per_group(
            candidates,
            ["chart"],
            [F.desc("score"), F.desc("fame"), F.asc("movieId")],
            limit,
        )

    return get_top_k_unseen(
        segments.toDF("userId", "chart"),
        ratings.select("userId", "movieId"),
        k,
        rank_movies,
    ).drop("score")
