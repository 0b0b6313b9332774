"""Parallel record boundary detection for CSV files of any size.

Spark cannot split a multiline CSV file, because a task cannot tell whether its split starts inside
quotes. Files are therefore split as plain text lines. Each line's quote state transition depends only on
that line, and a first pass aggregates the transitions per split. Once its initial state is known, each split
merges its own lines into records. Only the summaries and the records that cross split boundaries are
shuffled, and only the splits that contain such records are read a third time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetrank.runtime.scratch import materialize

# A longer record indicates an unbalanced quote. Fail the job rather than silently merge the following records into it.
LONGEST_RECORD = 64 * 2**20

_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}\z'
)
# A line's state transition (`effect`): 1 if it ends inside quotes when starting outside, plus 2 if it does from inside.
_ENDS_OUTSIDE_ALWAYS, _FLIPS, _CHANGES_NOTHING, _ENDS_INSIDE_ALWAYS = range(4)
_RECORD_COLUMNS = ["file", "is_header", "record"]


def read_file_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: every `record` with `file` and `is_header`, and the first `record` per `file`, if any."""
    scan = _scan(spark, path)
    splits = materialize(_compute_split_states(_lines(scan)))
    has_open_quotes, boundary_tasks = splits.agg(
        F.max("opens"), F.collect_set(F.when(F.col("has_edge"), F.col("task")))
    ).first()
    lines = _with_split_state(_lines(scan), splits)
    is_fragment = F.col("continues") | F.col("is_unfinished")
    records = (
        _merge_multiline_records(lines).filter(~is_fragment)
        if has_open_quotes
        else lines.withColumnRenamed("line", "record")
    )
    records = records.filter(_is_non_empty("record")).select(_RECORD_COLUMNS)

    is_empty_file = F.isnull("header_at") & (F.col("block") == 0)
    has_simple_header = (F.col("block") == F.col("header_at.block")) & ~F.col(
        "has_edge"
    )
    empty_files = splits.filter(is_empty_file).select("file", F.lit(True), "first.line")
    headers = splits.filter(is_empty_file | has_simple_header).select(
        "file", F.lit(True), "first.line"
    )
    if boundary_tasks:
        split_records = _merge_multiline_records(
            _with_split_state(_lines(scan, boundary_tasks), splits.filter("has_edge"))
        )
        boundary_records = materialize(
            split_records.filter(is_fragment | F.col("is_header"))
        )
        headers = headers.union(
            boundary_records.filter(~is_fragment).select(_RECORD_COLUMNS)
        )
        if not boundary_records.filter(is_fragment).isEmpty():
            reassembled = materialize(
                _merge_cross_split_fragments(boundary_records.filter(is_fragment))
            )
            records = records.union(reassembled)
            headers = headers.union(reassembled.filter("is_header"))
    validated = records.withColumn(
        "record", _enforce_max_length(F.octet_length("record"), F.col("record"))
    )
    return validated.union(empty_files), headers.toDF(*_RECORD_COLUMNS).drop(
        "is_header"
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its partition ID as `task`. `block` and `position` give its order within its `file`."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )


def _lines(scan: DataFrame, tasks: list[int] | None = None) -> DataFrame:
    """Return a scan's lines with their `split` and `effect`, optionally pruned to the partitions in `tasks`."""
    spark = scan.sparkSession
    # Split sizes depend on the cores available at planning time. Plan once so that every pass uses the same splits.
    rdd = scan._jdf.rdd()
    if tasks is not None:
        partition_ids = spark._jvm.PythonUtils.toSeq(tasks).toSet()
        rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
            rdd, partition_ids
        )
    planned_scan = DataFrame(
        spark._jsparkSession.createDataFrame(rdd, scan._jdf.schema()), spark
    )
    line = F.col("line")
    has_unescaped_quote = F.replace(line, F.lit('""')).contains('"')
    from_outside, from_inside = (
        text.rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
        for text in (line, F.concat(F.lit('"'), line))
    )
    transition = F.when(has_unescaped_quote, from_outside + 2 * from_inside).otherwise(
        _CHANGES_NOTHING
    )
    return planned_scan.withColumns(
        {
            "split": F.xxhash64("file", "block"),
            "has_lone_quote": has_unescaped_quote,
            "effect": transition,
        }
    )


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split `starts_inside` quotes, and locate its file's header and last unescaped quote.

    The quote state after a line is set by the last line that resets it, then toggled by each `_FLIPS` line since.
    `has_edge` marks splits that may start or end mid-record, or contain a multiline header.
    """
    transition = F.col("effect")
    position = F.col("position")
    is_reset = transition.isin(_ENDS_OUTSIDE_ALWAYS, _ENDS_INSIDE_ALWAYS)
    summaries = lines.groupBy("file", "block", "split", "task").agg(
        F.max(
            F.when(is_reset, F.struct(position, (transition % 2).alias("state")))
        ).alias("forced"),
        F.collect_list(F.when(transition == _FLIPS, position)).alias("flips"),
        F.max(F.when(F.col("has_lone_quote"), F.struct("block", position))).alias(
            "lone_quote"
        ),
        F.min(
            F.when(_is_non_empty("line"), F.struct(position, "line", transition))
        ).alias("first"),
        F.max(transition % 2 == 1).alias("opens"),
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flip_count = F.size(
        F.filter("flips", lambda flip: flip > F.coalesce("forced.position", F.lit(-1)))
    )
    base_state = F.last(
        F.col("forced.state") - F.col("earlier_flips"), ignorenulls=True
    ).over(preceding_window)
    first_location = F.when(
        F.isnotnull("first"),
        F.struct("block", F.col("first.position").alias("position")),
    )
    ends_inside = F.lead("starts_inside", default=0).over(file_window.orderBy("block"))
    has_multiline_header = F.col("block").eqNullSafe(F.col("header_at.block")) & (
        F.col("first.effect") % 2 == 1
    )
    return (
        summaries.withColumn("flips", flip_count)
        .withColumn(
            "earlier_flips", F.zeroifnull(F.sum("flips").over(preceding_window))
        )
        .withColumn(
            "starts_inside",
            F.pmod(F.zeroifnull(base_state) + F.col("earlier_flips"), F.lit(2)),
        )
        .withColumns(
            {
                "last_lone_quote": F.max("lone_quote").over(file_window),
                "header_at": F.min(first_location).over(file_window),
            }
        )
        .withColumn(
            "has_edge",
            (F.col("starts_inside") == 1) | (ends_inside == 1) | has_multiline_header,
        )
    )


def _with_split_state(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the lines of the given splits with their split's initial quote state and an `is_header` flag."""
    split_states = splits.select(
        "split", "starts_inside", "last_lone_quote", "header_at"
    )
    location = F.struct("block", "position")
    # An unterminated quoted cell must not consume the rest of the file.
    transition = F.when(location < F.col("last_lone_quote"), F.col("effect")).otherwise(
        _ENDS_OUTSIDE_ALWAYS
    )
    starts_inside = F.when(
        F.col("block") <= F.col("last_lone_quote.block"), F.col("starts_inside")
    ).otherwise(0)
    # Safe to broadcast: a few numbers per split is less than the query plan already stores for it.
    return lines.join(F.broadcast(split_states), "split").withColumns(
        {
            "is_header": location.eqNullSafe(F.col("header_at")),
            "effect": transition,
            "starts_inside": starts_inside,
        }
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records within each split.

    A fragment is flagged `continues` if its record starts before the split, and `is_unfinished` if it ends after it.
    """
    passthrough_cols = ["file", "block", "position", "is_header"]
    error_message = _record_too_long_message()

    def merge_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        in_quotes, current_split = 0, None
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(batch)]
            ):
                split_lines = batch.slice(start, stop - start)
                if split_ids[start] != current_split:
                    in_quotes = split_lines["starts_inside"][0].as_py()
                    current_split = split_ids[start]
                transitions = np.append(
                    in_quotes * _ENDS_INSIDE_ALWAYS, split_lines["effect"].to_numpy()
                )
                flip_counts = np.cumsum(transitions == _FLIPS)
                is_reset = np.isin(
                    transitions, (_ENDS_OUTSIDE_ALWAYS, _ENDS_INSIDE_ALWAYS)
                )
                last_reset = np.maximum.accumulate(
                    np.arange(len(transitions)) * is_reset
                )
                states = (
                    transitions[last_reset] + flip_counts - flip_counts[last_reset]
                ) % 2 == 1
                offsets = np.concatenate(
                    [[0], np.flatnonzero(~states[1:-1]) + 1, [len(split_lines)]]
                )
                in_quotes = int(states[-1])
                records = pc.binary_join(
                    pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), split_lines["line"]
                    ),
                    "\n",
                )
                columns = [
                    *split_lines.select(passthrough_cols).take(offsets[:-1]).columns,
                    states[offsets[:-1]],
                    states[offsets[1:]],
                    records,
                ]
                yield pa.record_batch(
                    columns, [*passthrough_cols, "continues", "is_unfinished", "record"]
                )

    def concat_fragments(fragments: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(fragments).to_pylist()
        merged = {
            "is_unfinished": rows[-1]["is_unfinished"],
            "record": "\n".join(row["record"] for row in rows),
        }
        return pa.RecordBatch.from_pylist([rows[0] | merged], fragments[0].schema)

    def merge_across_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, _), split_batches in groupby(
            merge_within_batches(batches),
            lambda batch: (batch["file"][0], batch["block"][0]),
        ):
            pending, pending_bytes = [], 0
            # Only the first and last records of a batch can be fragments.
            for chunk in (
                chunk
                for batch in split_batches
                for chunk in (batch[:1], batch[1:-1], batch[1:][-1:])
                if len(chunk)
            ):
                if chunk["is_unfinished"][0].as_py():
                    pending.append(chunk.take([0]))
                    pending_bytes += pc.binary_length(chunk["record"])[0].as_py()
                    if pending_bytes > LONGEST_RECORD:
                        raise ValueError(f"{file}{error_message}")
                else:
                    yield concat_fragments([*pending, chunk]) if pending else chunk
                    pending, pending_bytes = [], 0
            if pending:
                yield concat_fragments(pending)

    schema = f"{lines.select(passthrough_cols).schema.toDDL()}, continues boolean, is_unfinished boolean, record string"
    return lines.select(
        *passthrough_cols, "split", "starts_inside", "effect", "line"
    ).mapInArrow(merge_across_batches, schema)


def _merge_cross_split_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span splits, validating their lengths before any text is concatenated."""
    location_cols = ["file", "block", "position"]
    record_number = F.count_if(~F.col("continues")).over(
        Window.partitionBy("file").orderBy("block", "position")
    )
    record_length = (
        F.sum(F.col("length") + 1).over(Window.partitionBy("file", "number")) - 1
    )
    fragment_lengths = fragments.select(
        *location_cols, "continues", F.octet_length("record").alias("length")
    ).withColumn("number", record_number)
    numbered = materialize(
        fragment_lengths.select(
            *location_cols,
            _enforce_max_length(record_length, F.col("number")).alias("number"),
        )
    )
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("block", "position", "record"))
    )["record"]
    grouped = fragments.join(numbered, location_cols).groupBy("file", "number")
    return grouped.agg(
        F.max("is_header").alias("is_header"),
        F.array_join(sorted_texts, "\n").alias("record"),
    ).drop("number")


def _enforce_max_length(length: Column, value: Column) -> Column:
    return F.when(
        length > LONGEST_RECORD,
        F.raise_error(F.concat("file", F.lit(_record_too_long_message()))),
    ).otherwise(value)


def _record_too_long_message() -> str:
    return f" has a record of over {LONGEST_RECORD} bytes. Is a quote missing?"


def _is_non_empty(column: str) -> Column:
    return ~F.col(column).isin("", "\r")
