"""Intermediate tables in the cluster's shared checkpoint directory.

A result reused by several steps is written once as Parquet. This truncates its lineage, survives executor
loss, and gives the planner accurate size statistics, so a join side is broadcast only when it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from facetrank.runtime import files
from facetrank.runtime.concurrency import is_local, run_concurrently

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_LOCAL_FOLDERS: list[tempfile.TemporaryDirectory] = []


@cache
def _get_local_temp_folder() -> str:
    """Return a temporary directory for local sessions that is removed on process exit."""
    _LOCAL_FOLDERS.append(
        tempfile.TemporaryDirectory(prefix="facetrank-", ignore_cleanup_errors=True)
    )
    return f"file://{_LOCAL_FOLDERS[0].name}"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch directory."""
    return files.join(
        _scope_folder.get() or get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created inside the block to a new directory, and delete it on exit.

    Lazy DataFrames that depend on these tables cannot be read after the block exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = files.locate(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back using `spark`, which defaults to the DataFrame's session."""
    spark = spark or rows.sparkSession
    table_path = new_scratch_path(spark, "table")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, table) for table in tables]
    )
