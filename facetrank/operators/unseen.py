"""Per-user top-k selection from shared rankings, excluding movies the user has already seen."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.operators.skew import top_k_per_group
from facetrank.runtime.concurrency import get_parallelism, ensure_parallelism, tasks_for
from facetrank.runtime.scratch import materialize

Ranking = Callable[[DataFrame, int], DataFrame]

_INITIAL_DEPTH = 200
_DEPTH_GROWTH_FACTOR = 4
_NUM_SALTS = 32
_RESULT_COLUMNS = ["userId", "rank", "score", "movieId"]


def get_top_k_unseen(
    users: DataFrame, seen: DataFrame, k: int, ranking_fn: Ranking
) -> DataFrame:
    """Return each user's top `k` entries whose `movieId` they have not `seen`, with `rank` renumbered from 1.

    `users` is a materialized table mapping each `userId` to a ranking key, `chart`. `ranking_fn(charts, depth)`
    returns the top `depth` entries of each ranking, with `rank`, `score` and `movieId`.

    Most users need only the initial depth: collect the positions they have seen, then look up the first
    unseen positions. Only users who have seen almost all of those entries are retried at a greater depth.
    """
    depth = _INITIAL_DEPTH + k
    top_entries = _materialize_rankings(users, ranking_fn, depth)
    seen_in_top = materialize(
        seen.join(top_entries.select("movieId").distinct(), "movieId", "left_semi")
    )
    num_partitions = tasks_for(users.sparkSession, seen_in_top.count() + users.count())
    users = users.repartition(num_partitions, "userId")
    seen_positions = (
        seen_in_top.repartition(num_partitions, "userId")
        .join(users, "userId")
        .join(top_entries, ["chart", "movieId"])
        .groupBy("userId")
        .agg(F.collect_list("place").alias("met"))
    )
    users_with_seen = materialize(
        users.join(seen_positions, "userId", "left").withColumn(
            "met", F.coalesce("met", F.array())
        )
    )

    required_depth = F.size("met") + k
    unseen_positions = F.slice(
        F.array_except(F.sequence(F.lit(1), required_depth), "met"), 1, k
    )
    results = (
        ensure_parallelism(users_with_seen.filter(required_depth <= depth))
        .select(
            "userId", "chart", F.posexplode(unseen_positions).alias("before", "place")
        )
        .join(top_entries, ["chart", "place"])
        .withColumn("rank", F.col("before") + 1)
        .select(_RESULT_COLUMNS)
    )

    pending_users = users_with_seen.filter(required_depth > depth).select(
        "userId", "chart"
    )
    while not pending_users.isEmpty():
        depth *= _DEPTH_GROWTH_FACTOR
        entries = _materialize_rankings(pending_users, ranking_fn, depth)
        seen = materialize(seen.join(pending_users, "userId", "left_semi"))
        unseen = _join_full_rankings(pending_users, entries).join(
            seen, ["userId", "movieId"], "left_anti"
        )
        top_unseen = materialize(
            top_k_per_group(unseen, ["userId"], [F.asc("place")], k)
        )
        users_below_k = pending_users.join(
            top_unseen.filter(F.col("rank") == k), "userId", "left_anti"
        )
        pending_users = materialize(
            users_below_k.join(
                entries.filter(F.col("place") == depth), "chart", "left_semi"
            )
        )
        results = results.union(
            top_unseen.join(pending_users, "userId", "left_anti").select(
                _RESULT_COLUMNS
            )
        )
    return results


def _materialize_rankings(
    users: DataFrame, ranking_fn: Ranking, depth: int
) -> DataFrame:
    ranked = ranking_fn(users.select("chart").distinct(), depth)
    return materialize(
        ranked.select("chart", F.col("rank").alias("place"), "score", "movieId")
    )


def _join_full_rankings(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each user to every entry of their ranking, salting the join to spread hot keys across tasks."""
    salted = users.withColumn("salt", F.pmod(F.hash("userId"), F.lit(_NUM_SALTS)))
    replicated = entries.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    # The join's output far exceeds its input, so its partitions must not be coalesced based on input size.
    return salted.repartition(
        get_parallelism(users.sparkSession), "chart", "salt"
    ).join(replicated, ["chart", "salt"])
