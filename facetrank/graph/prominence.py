"""PageRank over the graph of people and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.graph.bipartite import BipartiteSystem
from facetrank.runtime.scratch import materialize


def compute_prominence(
    appearances: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute each person's and movie's PageRank `prominence` within the relative `tolerance`. Scores average 1.

    A node's score is 1 - `damping`, plus `damping` times the sum of score / degree over its neighbours.
    """
    edges = appearances.select(
        F.col("personId").alias("left"), F.col("movieId").alias("right")
    )
    # Solve for the per-edge contribution (score / degree), which makes the system symmetric.
    system = BipartiteSystem(
        materialize(edges).withColumn("load", F.lit(0.0)), damping, base=1 - damping
    )
    movies = system.solve_right(tolerance, relative=True)

    def score_nodes(solution: DataFrame, kind: str, id_column: str) -> DataFrame:
        score = F.col("degree") * F.col("value")
        return solution.select(
            F.lit(kind).alias("node_kind"),
            F.col(id_column).alias("node_id"),
            score.alias("prominence"),
        )

    return score_nodes(system.solve_left(movies), "person", "left").unionByName(
        score_nodes(movies, "movie", "right")
    )
