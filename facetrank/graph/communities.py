"""Community detection on the bipartite graph of people and movies.

Modularity is optimized Louvain-style, alternating between moving individual nodes and merging whole
communities. Because the graph is bipartite, all nodes on one side can be updated at once without
labels oscillating between neighbours. Labels propagate only along credits, so no community spans
more than one connected component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize

_PERSON, _MOVIE = "person", "movie"
_CONVERGENCE_RATIO = 0.75


def detect_communities(appearances: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Assign a `community_id` to each person and movie.

    Stops once an iteration improves modularity by less than `min_gain` and retains most communities.
    On a large graph, early iterations merge many communities for little gain and must not end the run.
    Termination is guaranteed because modularity is bounded and the community count never increases.
    """
    edges = materialize(
        appearances.select(
            F.col("personId").alias(_PERSON), F.col("movieId").alias(_MOVIE)
        )
    )
    edge_count = edges.count()
    degrees = [
        edges.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
        for side in (_PERSON, _MOVIE)
    ]
    edges = materialize(
        join_summary(join_summary(edges, degrees[0], _PERSON), degrees[1], _MOVIE)
    )

    # Each movie starts in the community of its highest-degree person.
    movies = edges.groupBy(_MOVIE).agg(
        F.count("*").alias("degree"),
        F.max(F.struct("person_degree", _PERSON))[_PERSON].alias("community"),
    )
    movies = materialize(movies)
    modularity = 0.0
    community_count = edge_count
    people = _reassign_nodes(edges, _PERSON, _MOVIE, movies, edge_count)
    while edge_count:
        community_edges = _count_community_edges(edges, people, movies)
        previous_modularity = modularity
        previous_count = community_count
        modularity, community_count = _compute_modularity_and_count(
            community_edges, edge_count
        )
        if (
            modularity - previous_modularity < min_gain
            and community_count > _CONVERGENCE_RATIO * previous_count
        ):
            break
        movies = _reassign_nodes(
            edges,
            _MOVIE,
            _PERSON,
            _merge_communities(people, community_edges, edge_count),
            edge_count,
        )
        people = _reassign_nodes(edges, _PERSON, _MOVIE, movies, edge_count)

    def format_nodes(labels: DataFrame, side: str) -> DataFrame:
        return labels.select(F.lit(side), side, "community").toDF(
            "node_kind", "node_id", "community_id"
        )

    return format_nodes(people, _PERSON).unionByName(format_nodes(movies, _MOVIE))


def _reassign_nodes(
    edges: DataFrame,
    side: str,
    other_side: str,
    other_labels: DataFrame,
    edge_count: int,
) -> DataFrame:
    """Assign each node on one side to the community with the highest modularity gain (actual minus expected edges)."""
    volumes = other_labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    neighbour_counts = (
        edges.join(other_labels.select(other_side, "community"), other_side)
        .groupBy(side, F.col(f"{side}_degree").alias("degree"), "community")
        .count()
    )
    gain = F.col("count") - F.col("degree") * (F.col("volume") / edge_count)
    return materialize(
        join_summary(neighbour_counts, volumes, "community")
        .groupBy(side, "degree")
        .agg(F.max(F.struct(gain, "community"))["community"].alias("community"))
    )


def _count_community_edges(
    edges: DataFrame, people: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count the edge endpoints (`ends`) from each `community` to each `other` community, including itself."""
    labelled_edges = edges.join(people.select(_PERSON, "community"), _PERSON).join(
        movies.select(_MOVIE, F.col("community").alias("other")), _MOVIE
    )
    both_directions = F.stack(
        F.lit(2), "community", "other", "other", "community"
    ).alias("community", "other")
    return materialize(
        labelled_edges.select(both_directions)
        .groupBy("community", "other")
        .agg(F.count("*").alias("ends"))
    )


def _compute_modularity_and_count(
    community_edges: DataFrame, edge_count: int
) -> tuple[float, int]:
    edge_fraction = F.col("ends") / (2 * edge_count)
    internal_fraction = F.sum(
        F.when(F.col("community") == F.col("other"), edge_fraction).otherwise(0.0)
    )
    terms = community_edges.groupBy("community").agg(
        (internal_fraction - F.sum(edge_fraction) ** 2).alias("term")
    )
    return terms.agg(F.sum("term"), F.count("*")).first()


def _merge_communities(
    labels: DataFrame, community_edges: DataFrame, edge_count: int
) -> DataFrame:
    """Relabel each community as the larger neighbour with the highest positive modularity gain, if any."""
    volumes = community_edges.groupBy("community").agg(F.sum("ends").alias("volume"))
    edges_with_volumes = join_summary(
        join_summary(community_edges, volumes, "community"),
        volumes.toDF("other", "other_volume"),
        "other",
    )
    gain = F.col("ends") - F.col("volume") * (F.col("other_volume") / (2 * edge_count))
    other_is_larger = F.struct("other_volume", "other") > F.struct(
        "volume", "community"
    )
    merge_targets = materialize(
        edges_with_volumes.filter(other_is_larger & (gain > 0))
        .groupBy("community")
        .agg(F.max(F.struct(gain, "other"))["other"].alias("target"))
    )
    return labels.join(merge_targets, "community", "left").withColumn(
        "community", F.coalesce("target", "community")
    )
