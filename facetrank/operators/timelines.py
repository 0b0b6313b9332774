"""Skew-tolerant running aggregates and interval joins over microsecond timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrank.runtime.scratch import materialize

_TIME_BUCKET_MICROS = 10 * 60 * 10**6
# Aggregate name -> (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)),
}
_BITS_PER_SIZE_CLASS = 4


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    time_col: Column,
    inclusive: bool = True,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add per-group running aggregates, such as `total=("sum", "amount")`, ordered by `time_col`.

    To limit skew, each window partition sorts only a ten-minute bucket of a group, and earlier buckets
    are merged in as partial aggregates. `group_cols` must be non-null, and `rows` is read twice.
    """
    rows = rows.withColumn("stretch", F.floor(time_col / _TIME_BUCKET_MICROS))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "stretch")
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, inclusive - 1)
    )
    bucket_aggs = []
    preceding_aggs = []
    running_aggs = {}
    for name, (agg_type, column) in aggregates.items():
        agg_fn, merge_fn = _AGGREGATES[agg_type]
        bucket_aggs.append(agg_fn(column).alias(name))
        preceding_aggs.append(agg_fn(name).over(preceding_window).alias(name))
        running_aggs[name] = merge_fn(
            F.col("carried")[name], agg_fn(column).over(bucket_window)
        )
    buckets = rows.groupBy(*group_cols, "stretch").agg(*bucket_aggs)
    buckets = buckets.select(
        *group_cols, "stretch", F.struct(*preceding_aggs).alias("carried")
    )
    return (
        rows.join(buckets, [*group_cols, "stretch"])
        .withColumns(running_aggs)
        .drop("stretch", "carried")
    )


def interval_join(
    points: DataFrame, intervals: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join points to intervals on `join_keys` where `since` <= `moment` < `until`.

    Each interval is assigned to bins of roughly its own length, and each point probes one bin per bin size.
    This keeps the number of non-matching candidates small, however many intervals share a key.
    """

    def get_bin_index(time_col: Column) -> Column:
        return F.call_function("shiftright", time_col, F.col("bin_bits"))

    bin_bits = (
        F.ceil(F.log2(F.col("until") - F.col("since")) / _BITS_PER_SIZE_CLASS)
        * _BITS_PER_SIZE_CLASS
    )
    intervals = materialize(intervals.withColumn("bin_bits", bin_bits.cast("int")))
    size_classes = F.lit(intervals.agg(F.collect_set("bin_bits")).first()[0]).cast(
        "array<int>"
    )
    binned = intervals.withColumn(
        "bin",
        F.explode(
            F.sequence(get_bin_index(F.col("since")), get_bin_index(F.col("until") - 1))
        ),
    )
    probes = points.withColumn("bin_bits", F.explode(size_classes)).withColumn(
        "bin", get_bin_index(F.col("moment"))
    )
    joined = probes.join(binned, [*join_keys, "bin_bits", "bin"]).drop(
        "bin_bits", "bin"
    )
    return joined.filter(
        (F.col("since") <= F.col("moment")) & (F.col("moment") < F.col("until"))
    )
