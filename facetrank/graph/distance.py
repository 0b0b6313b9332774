"""Shortest-path distances between people, measured in shared movies.

People and movies form a graph that is contracted on every iteration. Each iteration settles the nodes
nearest to the sources, as in breadth-first search, and contracts at least a third of the nodes with
degree two or less (Miller and Reif, 1985). The iteration count therefore equals the depth of a dense
graph and is logarithmic in the length of a path graph. Distances of contracted nodes are computed last.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.runtime.scratch import materialize


def compute_collaboration_distance(
    appearances: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each person's distance in shared movies to the nearest `personId` in `sources`, or null if unreachable."""
    person = _make_node("personId", is_person=True)
    movie = _make_node("movieId", is_person=False)
    both_directions = F.stack(F.lit(2), person, movie, movie, person).alias(
        "node", "other"
    )
    # An edge with a null `other` holds the node's tentative distance: the shortest to any source found so far.
    source_distances = sources.select(person.alias("node"), F.lit(0).alias("length"))
    edges = appearances.select(both_directions, F.lit(1).alias("length")).unionByName(
        source_distances, allowMissingColumns=True
    )

    edges = _keep_shortest_edges(edges)
    settled = [source_distances.limit(0)]
    contracted = []
    for seed in count():
        frontier = edges.filter(F.isnull("other")).drop("other")
        if (min_distance := frontier.agg(F.min("length")).first()[0]) is None:
            break
        # These distances are final, since any other path is at least one edge longer than the minimum distance.
        settled.append(frontier.filter(F.col("length") <= min_distance + 1))
        contracted.append(
            materialize(_select_low_degree_nodes(edges, min_distance + 1, seed))
        )
        edges = _keep_shortest_edges(
            _contract_settled_nodes(
                _contract_low_degree_nodes(edges, contracted[-1]), settled[-1]
            )
        )

    known_distances = [materialize(reduce(DataFrame.union, settled))]
    for low_degree_nodes in reversed(contracted):
        outgoing_edges = low_degree_nodes.select("node", F.inline("edges"))
        candidate_paths = outgoing_edges.join(
            reduce(DataFrame.union, known_distances).toDF("other", "further"),
            "other",
            "left",
        )
        length = F.min(
            F.col("length") + F.when(F.isnull("other"), 0).otherwise(F.col("further"))
        )
        known_distances.append(
            materialize(candidate_paths.groupBy("node").agg(length.alias("length")))
        )
    people = reduce(DataFrame.union, known_distances).filter("node.is_person")
    distances = people.select(
        F.col("node.id").alias("personId"),
        (F.col("length") / 2).cast("int").alias("distance"),
    )
    return appearances.select("personId").distinct().join(distances, "personId", "left")


def _make_node(column: str, is_person: bool) -> Column:
    return F.struct(F.lit(is_person).alias("is_person"), F.col(column).alias("id"))


def _keep_shortest_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "other").agg(F.min("length").alias("length"))
    )


def _select_low_degree_nodes(
    edges: DataFrame, max_settled_distance: int, seed: int
) -> DataFrame:
    """Select an independent set of unsettled nodes with degree two or less, each with its `edges`."""
    tentative_distance = F.min(F.when(F.isnull("other"), F.col("length")))
    degrees = edges.groupBy("node").agg(
        F.count("other").alias("degree"), tentative_distance.alias("way")
    )
    candidates = degrees.filter(
        (F.col("degree") <= 2)
        & (F.isnull("way") | (F.col("way") > max_settled_distance))
    ).select("node")
    candidate_neighbours = candidates.select(
        F.col("node").alias("other"), F.lit(True).alias("is_rival")
    )
    node_rank, other_rank = (
        F.struct(F.xxhash64(column, F.lit(seed)), F.col(column).alias("end"))
        for column in ("node", "other")
    )
    return (
        edges.join(candidates, "node")
        .join(candidate_neighbours, "other", "left")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("other", "length")).alias("edges"),
            F.count_if(F.col("is_rival") & (other_rank < node_rank)).alias("defeats"),
        )
        .filter(F.col("defeats") == 0)
    )


def _contract_low_degree_nodes(
    edges: DataFrame, low_degree_nodes: DataFrame
) -> DataFrame:
    """Remove the given nodes, replacing each pair of a node's edges with a shortcut edge."""
    edge_pairs = low_degree_nodes.select(
        F.explode("edges").alias("inward"), "edges"
    ).withColumn("onward", F.explode("edges"))
    length = F.col("inward.length") + F.col("onward.length")
    shortcuts = edge_pairs.select("inward.other", "onward.other", length).toDF(
        "node", "other", "length"
    )
    shortcuts = shortcuts.filter(
        F.isnotnull("node") & ~F.col("node").eqNullSafe(F.col("other"))
    )
    removed_nodes = low_degree_nodes.select("node")
    return (
        edges.join(removed_nodes, "node", "left_anti")
        .join(removed_nodes.toDF("other"), "other", "left_anti")
        .unionByName(shortcuts)
    )


def _contract_settled_nodes(edges: DataFrame, settled: DataFrame) -> DataFrame:
    """Remove settled nodes, converting each of their incoming edges into a tentative distance."""
    remaining_edges = edges.join(settled, "node", "left_anti").join(
        settled.toDF("other", "further"), "other", "left"
    )
    other = F.when(F.isnull("further"), F.col("other"))
    return remaining_edges.select(
        "node",
        other.alias("other"),
        (F.col("length") + F.zeroifnull("further")).alias("length"),
    )
