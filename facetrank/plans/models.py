"""Jobs that train models on ratings, credits and search feedback."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.dataset import queries, store
from facetrank.learning import identities, rating_offsets, score_weights
from facetrank.learning.genres import predict_genres
from facetrank.learning.recommendations import recommend
from facetrank.learning.vote_average import estimate_vote_averages
from facetrank.operators.indexes import genre_index
from facetrank.plans.inputs import Inputs, output_dataset, output_path
from facetrank.runtime.scratch import materialize, materialize_all
from facetrank.search import scoring, standing
from facetrank.search.catalogue import Catalogue
from facetrank.sources import parquet

# Ratings at or after this cutoff are held out of training for model evaluation.
TRAINING_END = datetime(2024, 7, 1, tzinfo=UTC)


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's user rating, adjusted for rater bias and low vote counts."""
    return rating_offsets.compute_debiased_ratings(
        materialize(Inputs(spark, data_dir).ratings().drop("ts"))
    )


def learn_rating_prediction(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on ratings before `training_end` and return each holdout rating with its prediction."""
    ratings = Inputs(spark, data_dir).ratings()
    ratings = materialize(
        ratings.withColumn("is_training", F.col("ts") < training_end).drop("ts")
    )
    holdout = ratings.filter(~F.col("is_training")).drop("is_training")
    return rating_offsets.predict_ratings(ratings.filter("is_training"), holdout)


def learn_user_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Recommend ten unseen movies per user based on what similar users liked, and write the results."""
    inputs = Inputs(spark, data_dir)
    training, movies = materialize_all(
        inputs.ratings().filter(F.col("ts") < training_end).drop("ts"),
        inputs.movies().select("movieId", "genres"),
    )
    recommendations = recommend(training, movies, genre_index(movies))
    return parquet.write_and_reload(
        recommendations, output_path(spark, out_dir, "Recommendations")
    )


def learn_score_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the four score weights on search feedback and write them to the dataset for searches to load."""
    inputs = Inputs(spark, data_dir)
    return _fit_and_store_weights(
        inputs, inputs.catalogue(), output_dataset(spark, out_dir)
    )


def learn_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's genre from its cast and crew, to impute missing genres and validate existing ones."""
    inputs = Inputs(spark, data_dir)
    return predict_genres(inputs.movies(), inputs.genre_index(), inputs.appearances())


def learn_missing_vote_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a vote average for every movie, so that those without a reliable one can be ranked."""
    inputs = Inputs(spark, data_dir)
    return estimate_vote_averages(
        inputs.table("raw_movies"), materialize(inputs.ratings().drop("ts"))
    )


def search_learned_top_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset, fit score weights, and compare learned and standard rankings for the saved searches."""
    inputs = Inputs(spark, data_dir)
    dataset = inputs.stored_catalogue(out_dir)
    catalogue = queries.load_catalogue(spark, dataset.folder)
    coefficients = dict(_fit_and_store_weights(inputs, catalogue, dataset).collect())
    weights = queries.load_weights(spark, dataset.folder)
    feature_aliases = zip(
        [*scoring.COMPONENTS, "intercept"],
        ["w_name", "w_genre", "w_rating", "w_recency", "intercept"],
    )
    return standing.compare_with_standard_ranks(
        catalogue, inputs.saved_searches(), weights
    ).select(
        "search_id",
        *scoring.RESULT_COLUMNS,
        "standard_score",
        "standard_rank",
        *[
            F.lit(coefficients[feature]).alias(alias)
            for feature, alias in feature_aliases
        ],
    )


def person_identity_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a mapping of person ids and name variants to resolved identities, so alias searches find all credits."""
    inputs = Inputs(spark, data_dir)
    resolved_identities = identities.resolve_identities(
        inputs.entries(*identities.ENTRY_DETAIL_FIELDS), inputs.genre_index()
    )
    return output_dataset(spark, out_dir).write(store.IDENTITIES, resolved_identities)


def _fit_and_store_weights(
    inputs: Inputs, catalogue: Catalogue, dataset: store.Dataset
) -> DataFrame:
    examples = score_weights.build_training_examples(
        catalogue, inputs.logged_searches(), inputs.table("search_feedback")
    )
    return dataset.write(
        store.SCORE_WEIGHTS, score_weights.fit_weights(examples).coalesce(1)
    )
