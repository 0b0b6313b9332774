"""Helpers for running Spark actions concurrently and tuning parallelism."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group, scheduler pool and scratch scope.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's task parallelism, at least its shuffle partition count as executors may still be starting.

    In local mode, return the default parallelism.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to group or sort the given number of rows with bounded memory per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))


def ensure_parallelism(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan across all cores before expensive work, unless it already has enough partitions.

    Uses round-robin partitioning, or cheaper hash partitioning if `partition_columns` are given.
    Their values must be evenly distributed.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_columns)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )
