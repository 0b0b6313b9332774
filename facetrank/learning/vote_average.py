"""Estimate movie vote averages that are missing, invalid or based on too few votes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.functions import cells
from facetrank.operators.movies import HIGHEST_VOTE, LOWEST_VOTE, distinct_movies
from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize

_FEATURES = ("constant", "liking", "audience", "age")
_VOTE_MIDPOINT = (LOWEST_VOTE + HIGHEST_VOTE) / 2
# Pseudo-count of average ratings added when computing smoothed means.
_RATING_SMOOTHING = 3
_RIDGE_PENALTY = 0.1


def estimate_vote_averages(
    raw_movies: DataFrame, ratings: DataFrame, min_votes: int = 10, folds: int = 5
) -> DataFrame:
    """Return `vote_average`, `is_labelled` and `estimate` for every parseable movie id.

    Fits a ridge regression on user ratings and release year, using movies with at least `min_votes`
    votes. Movies are hashed into `folds` and predicted out of fold, so a movie's own vote average
    cannot leak into its estimate. `ratings` must be a materialized table of current ratings.
    """
    fold = F.pmod(F.xxhash64("movieId"), folds).cast("int")
    votes = distinct_movies(raw_movies).select("movieId", "vote_average", "vote_count")
    movies = materialize(
        _build_features(raw_movies, ratings)
        .join(votes, "movieId", "left")
        .withColumns(
            {
                "is_labelled": (F.col("vote_count") >= min_votes).eqNullSafe(True),
                "fold": fold,
            }
        )
    )
    coefficients = _fit_fold_models(movies.filter("is_labelled"), folds)

    estimate = F.lit(_VOTE_MIDPOINT)
    for feature, coefficients_by_fold in zip(_FEATURES, coefficients.T.tolist()):
        estimate += F.get(F.lit(coefficients_by_fold), "fold") * F.col(feature)
    clipped = F.greatest(F.lit(LOWEST_VOTE), F.least(F.lit(HIGHEST_VOTE), estimate))
    return movies.select(
        "movieId", "vote_average", "is_labelled", clipped.alias("estimate")
    )


def _build_features(raw_movies: DataFrame, ratings: DataFrame) -> DataFrame:
    def smoothed_mean(value: Column) -> Column:
        return F.sum(value) / (F.count("*") + _RATING_SMOOTHING)

    residual = F.col("rating") - (ratings.agg(F.avg("rating")).first()[0] or 0.0)
    user_biases = ratings.groupBy("userId").agg(
        smoothed_mean(residual).alias("generosity")
    )
    rating_features = (
        join_summary(ratings, user_biases, "userId")
        .groupBy("movieId")
        .agg(
            smoothed_mean(residual - F.col("generosity")).alias("liking"),
            F.log1p(F.count("*")).alias("audience"),
        )
    )
    # Use all raw rows to avoid target leakage: the row kept by deduplication depends on the vote average.
    release_features = (
        raw_movies.groupBy(cells.parse_integer("id").alias("movieId"))
        .agg(
            F.tanh((2000 - F.max(cells.parse_year("release_date"))) / 100).alias("age")
        )
        .filter(F.isnotnull("movieId"))
    )
    return (
        release_features.join(rating_features, "movieId", "left")
        .withColumn("constant", F.lit(1.0))
        .fillna(0.0, list(_FEATURES))
    )


def _fit_fold_models(labelled: DataFrame, folds: int) -> np.ndarray:
    """Return one row of coefficients per fold, aggregating the normal equations for all folds in a single pass."""
    columns = [*map(F.col, _FEATURES), F.col("vote_average") - _VOTE_MIDPOINT]
    products = F.array(
        *[F.sum(F.col(feature) * column) for feature in _FEATURES for column in columns]
    )
    fold_sums = np.zeros((folds, len(_FEATURES), len(columns)))
    for fold, values in labelled.groupBy("fold").agg(products).collect():
        fold_sums[fold] = np.reshape(values, fold_sums.shape[1:])
    training_sums = [
        np.delete(fold_sums, fold, axis=0).sum(axis=0) for fold in range(folds)
    ]
    return np.array(
        [
            np.linalg.solve(
                matrix[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), matrix[:, -1]
            )
            for matrix in training_sums
        ]
    )
