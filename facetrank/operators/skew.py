"""Ranking and join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrank.runtime.concurrency import get_parallelism, ensure_parallelism
from facetrank.runtime.scratch import materialize

# Spark's built-in limit moves all its rows to a single partition.
_MAX_DIRECT_LIMIT = 100_000


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table that has just been grouped or ranked by the join key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle. A freshly grouped side would keep its partitioning and pin the key to one task, so
    `summary_df` is round-robin repartitioned first.
    """
    return df.join(summary_df.repartition(get_parallelism(df.sparkSession)), on, how)


def look_up(df: DataFrame, lookup_df: DataFrame, on: str | list[str]) -> DataFrame:
    """Shuffle hash join `df` to a much smaller `lookup_df`. `df` is not sorted, so a hot key needs no extra memory."""
    return df.join(lookup_df.hint("shuffle_hash"), on)


def map_side_limit(df: DataFrame) -> int:
    """Return the largest `k` for which Spark limits each group to its top `k` rows map-side, before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    When `k` exceeds `map_side_limit`, rows are range-partitioned and numbered using per-partition offsets.
    Neither path forces a whole group through one task. An empty `group_cols` ranks all rows together.
    """
    if k <= map_side_limit(df):
        ranked = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_col) <= k)

    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn(
        "group_key", F.struct(*group_cols or [F.lit(0)])
    )
    running_count = F.sum("count").over(
        Window.partitionBy("group_key").orderBy("range")
    )
    offsets = (
        partitioned.groupBy("group_key", "range")
        .count()
        .select("group_key", "range", (running_count - F.col("count")).alias("offset"))
        .filter(F.col("offset") < k)
    )
    rank_in_group = F.col("offset") + F.row_number().over(
        Window.partitionBy("group_key", "range").orderBy(*order_by)
    )
    ranked = partitioned.join(offsets, ["group_key", "range"]).select(
        *df.columns, rank_in_group.alias(rank_col)
    )
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int" if k < 2**31 else "bigint")
    )


def materialize_limit(df: DataFrame, limit: int) -> DataFrame:
    """Materialize up to `limit` arbitrary rows, so that every downstream step sees the same ones."""
    if limit > _MAX_DIRECT_LIMIT:
        with_row_ids = materialize(
            df.withColumn("row", F.monotonically_increasing_id())
        )
        return materialize(
            top_k_per_group(with_row_ids, [], [F.asc("row")], limit).select(df.columns)
        )
    return ensure_parallelism(materialize(df.limit(limit)))
