"""Deterministic aggregates that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_struct(*columns: str) -> Column:
    """Return a struct of `columns` from the first row when sorted by those columns, nulls last."""
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"{column}_is_null"), F.col(column)]
    return F.min(F.struct(*fields))


def stable_stddev_pop(column: str) -> Column:
    """Return the population standard deviation, using exactly 0 for constant input to avoid floating-point error."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.stddev_pop(column))
