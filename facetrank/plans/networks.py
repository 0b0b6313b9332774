"""Jobs that analyse the collaboration and user rating graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.functions.keys import name_key
from facetrank.graph import components, distance, neighbours
from facetrank.graph.communities import detect_communities
from facetrank.graph.prominence import compute_prominence
from facetrank.operators.credits import get_role_names
from facetrank.plans.inputs import Inputs
from facetrank.plans.searches import DEFAULT_NAME
from facetrank.runtime.scratch import materialize


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of people who share at least three movies, as candidates for two-name searches."""
    return neighbours.find_frequent_collaborators(Inputs(spark, data_dir).appearances())


def approx_similar_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies with nearly identical cast and crew, such as sequels and duplicate listings."""
    return neighbours.find_movies_with_similar_credits(
        Inputs(spark, data_dir).appearances()
    )


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, find the ten movies most often liked by the same users."""
    return neighbours.find_co_liked_movies(Inputs(spark, data_dir).ratings())


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph, to identify isolated parts of the catalogue."""
    return components.find_collaboration_components(
        Inputs(spark, data_dir).appearances()
    )


def collaboration_distance(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME
) -> DataFrame:
    """Compute each person's shortest-path distance, in shared-movie hops, from anyone with the given name."""
    roles = materialize(
        get_role_names(Inputs(spark, data_dir).entries("character")).select(
            "personId", "movieId", "name"
        )
    )
    sources = roles.filter(name_key("name") == name_key(F.lit(name)))
    return distance.compute_collaboration_distance(roles.drop("name"), sources)


def credit_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each person and movie in the credit graph, as a prominence signal for ranking."""
    return compute_prominence(Inputs(spark, data_dir).appearances())


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people and movies in the credit graph, as an alternative to browsing by genre."""
    return detect_communities(Inputs(spark, data_dir).appearances())
