"""Baseline rating model: the global mean plus a user offset and a movie offset (bias terms)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.graph.bipartite import BipartiteSystem
from facetrank.operators.ratings import HIGHEST_RATING, LOWEST_RATING
from facetrank.operators.skew import join_summary

# One thousandth of the lowest rating, so every adjusted rating is accurate to within 0.1%.
_TOLERANCE = LOWEST_RATING / 1000


class RatingOffsets:
    """User and movie offsets fitted by least squares with L2 penalty `ridge`, each accurate to within `tolerance`.

    Regularization shrinks estimates for users and movies with few ratings towards the mean. `ratings`
    must be materialized and have one rating per user and movie.
    """

    def __init__(self, ratings: DataFrame, ridge: float, tolerance: float = _TOLERANCE):
        self.mean = (
            ratings.agg(F.avg("rating")).first()[0]
            or (LOWEST_RATING + HIGHEST_RATING) / 2
        )
        edges = ratings.select("userId", "movieId", F.col("rating") - self.mean).toDF(
            "left", "right", "load"
        )
        self._system = BipartiteSystem(edges, coupling=-1.0, ridge=ridge)
        self._movies = self._system.solve_right(tolerance)

    @property
    def movies(self) -> DataFrame:
        return self._movies.toDF("movieId", "rating_count", "movie_offset")

    @property
    def users(self) -> DataFrame:
        return self._system.solve_left(self._movies).toDF(
            "userId", "rating_count", "user_offset"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the `predicted` rating to user-movie pairs. Unseen users and movies get an offset of zero."""
        with_offsets = pairs.join(self.movies.drop("rating_count"), "movieId", "left")
        with_offsets = join_summary(
            with_offsets, self.users.drop("rating_count"), "userId", "left"
        )
        estimate = (
            self.mean + F.zeroifnull("user_offset") + F.zeroifnull("movie_offset")
        )
        clipped = F.greatest(
            F.lit(LOWEST_RATING), F.least(F.lit(HIGHEST_RATING), estimate)
        )
        return with_offsets.select(*pairs.columns, clipped.alias("predicted"))


def compute_debiased_ratings(ratings: DataFrame, ridge: float = 10.0) -> DataFrame:
    """Return each movie's rating, corrected for user bias and shrunk towards the mean when it has few ratings."""
    model = RatingOffsets(ratings, ridge)
    return model.movies.select(
        "movieId",
        "rating_count",
        (model.mean + F.col("movie_offset")).alias("adjusted_rating"),
    )


def predict_ratings(
    training_ratings: DataFrame, pairs: DataFrame, ridge: float = 3.0
) -> DataFrame:
    """Add the `predicted` rating to `pairs`, using a model fitted only on `training_ratings`."""
    return RatingOffsets(training_ratings, ridge).predict(pairs)
