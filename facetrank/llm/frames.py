"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.runtime.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(""))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer cannot inline into later filters or lambdas, avoiding re-evaluation on each use."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns and rename the input columns to `<index>:<name>` to avoid name collisions."""
    packed_names = [f"{index}:{name}" for index, name in enumerate(rows.columns)]
    return rows.select("*", *columns.values()).toDF(*packed_names, *columns)


def get_packed_column(rows: DataFrame, name: str) -> Column:
    """Look up an input column renamed by `pack_columns`, given its original name in lowercase."""
    return next(
        column
        for original_name, column in _list_packed_columns(rows)
        if original_name.lower() == name
    )


def unpack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input columns renamed by `pack_columns` and add `columns`, replacing any with the same name."""
    restored_columns = [
        columns.pop(name.lower(), column).alias(name)
        for name, column in _list_packed_columns(rows)
    ]
    return rows.select(
        *restored_columns, *[column.alias(name) for name, column in columns.items()]
    )


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _list_packed_columns(rows: DataFrame) -> list[tuple[str, Column]]:
    return [
        (name.partition(":")[2], F.col(f"`{name.replace('`', '``')}`"))
        for name in rows.columns
        if ":" in name
    ]
