"""Learn score weights from user feedback on search results."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize
from facetrank.search import scoring
from facetrank.search.catalogue import Catalogue
from facetrank.search.request_log import reactions
from facetrank.search.terms import TERM_COLUMNS, match_counts, requested_terms
from facetrank.sources.literals import literal_table

# Weight of the synthetic example added for each label to keep the coefficients finite for any feedback.
_ANCHOR_WEIGHT = 1e-6


def build_training_examples(
    catalogue: Catalogue, searches: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return score components and `label` per impression and candidate row, with a `count` of identical examples."""
    impressions = (
        reactions(feedback)
        .groupBy("query_id", "movieId")
        .agg(F.max("chosen").cast("double").alias("label"))
    )
    impression_columns = ["query_id", "movieId", "label", "n_names", "n_genres"]
    matches = (
        join_summary(impressions, searches, "query_id")
        .select(*impression_columns, F.inline_outer(requested_terms()))
        .join(catalogue.postings(), [*TERM_COLUMNS, "movieId"], "left")
        .groupBy(*impression_columns)
        .agg(*match_counts())
        .withColumns(
            {"name_match": scoring.name_match(), "genre_match": scoring.genre_match()}
        )
        .groupBy("movieId", "label", "name_match", "genre_match")
        .agg(F.count("*").alias("offers"))
    )
    candidate_features = (
        scoring.with_scaled_columns(catalogue.candidates)
        .groupBy("movieId", "rating_z", "recency")
        .count()
    )
    return matches.join(candidate_features, "movieId").select(
        *scoring.COMPONENTS,
        "label",
        (F.col("offers") * F.col("count").cast("double")).alias("count"),
    )


def fit_weights(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression of `label` on the components; return a `weight` per `feature` and the intercept."""
    spark = examples.sparkSession
    schema = ", ".join(f"{column} double" for column in examples.columns)
    anchors = literal_table(
        spark,
        [(0.0, 0.0, 0.0, 0.0, label, _ANCHOR_WEIGHT) for label in (0.0, 1.0)],
        schema,
    )
    training_data = materialize(examples.unionByName(anchors))
    model = LogisticRegression(weightCol="count", family="binomial", tol=1e-5).fit(
        training_data.withColumn(
            "features", array_to_vector(F.array(*scoring.COMPONENTS))
        )
    )
    weights = [
        *zip(scoring.COMPONENTS, model.coefficients.toArray().tolist()),
        ("intercept", model.intercept),
    ]
    return literal_table(spark, weights, schemas.SCORE_WEIGHTS)
