"""Read CSV exports, resolving columns from each file's own header.

Spark's CSV source assumes one column order for all files in a directory, but the order varies between exports.
Files are therefore read as text, and cells are selected by the column names in each file's first record.

Cells are comma-delimited. A quoted cell may contain commas, line breaks and doubled quotes. A quote
starts a quoted cell only at the beginning of the cell, and only if it has a closing quote. Other quotes and
backslashes are literal characters. Records end with LF or CRLF. A byte order mark and empty lines are skipped.
Empty and missing cells are null, extra cells are ignored, and whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.runtime import files
from facetrank.sources import csv_splits

_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+")?(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def parse_text_records(texts: DataFrame) -> DataFrame:
    """Parse the whole-file contents in the `text` column into one row per record, keeping the other columns.

    Each row has its file's lowercased `header`, an `is_header` flag and its raw `cells`.
    A file with no records produces a single header row of nulls.
    """
    text = F.col("text")
    return (
        texts.withColumn(
            "text",
            F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text),
        )
        .withColumn(
            "header", _parse_header(F.regexp_substr("text", F.lit(_RECORD_PATTERN)))
        )
        .select(
            "*",
            F.posexplode_outer(
                F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0)
            ).alias("number", "record"),
        )
        .withColumns(
            {
                "is_header": F.coalesce("number", F.lit(0)) == 0,
                "cells": _split_cells(F.col("record")),
            }
        )
        .drop("text", "number", "record")
    )


def read_folder_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `file` in a path, directory or glob into the `parse_text_records` format, regardless of its size."""
    records, first_records = csv_splits.read_file_records(spark, path)
    headers = first_records.select(
        "file", _parse_header(F.col("record")).alias("header")
    )
    return (
        records.join(headers, "file")
        .withColumn("cells", _split_cells(F.col("record")))
        .drop("record")
    )


def read_export(
    spark: SparkSession, path: str, kind: str, strict: bool = False
) -> DataFrame:
    """Read the raw rows of the `movies`, `credits` or `ratings` files under `path`, adding a `file_name` column.

    A file whose header is missing a required column is skipped, or fails the job if `strict` is set.
    """
    column_mapping = {
        header.lower(): name for header, name in schemas.EXPORT_HEADERS[kind].items()
    }
    has_required_cols = F.size(
        F.array_intersect("header", F.lit(list(column_mapping)))
    ) == len(column_mapping)
    selected_cols = [
        _unquote_cell(
            F.get("cells", F.array_position("header", header).cast("int") - 1)
        ).alias(name)
        for header, name in column_mapping.items()
    ]
    # Use a generator instead of a filter, or downstream predicates would be pushed down and re-parse each record.
    rows = F.when(
        has_required_cols & ~F.col("is_header"), F.array(F.struct(*selected_cols))
    )
    if strict:
        error_message = F.concat(
            "file", F.lit(f" lacks one of the columns {', '.join(column_mapping)}.")
        )
        rows = rows.when(
            F.isnotnull("header") & ~has_required_cols, F.raise_error(error_message)
        )
    return read_folder_records(spark, path).select(
        file_name(spark, path, "file").alias("file_name"), F.inline(rows)
    )


def read_escaped_export(
    spark: SparkSession, path: str, kind: str, escape: str
) -> DataFrame:
    """Like `read_export`, but for files that escape quotes with `escape`, as Spark's CSV writer does.

    Uses Spark's CSV source, so all files must have the same header.
    """
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape=escape, enforceSchema=False
    )
    renamed_cols = [
        F.col(header).alias(name)
        for header, name in schemas.EXPORT_HEADERS[kind].items()
    ]
    return raw_df.select(
        file_name(spark, path, "_metadata.file_path").alias("file_name"), *renamed_cols
    )


def file_name(spark: SparkSession, path: str, uri_col: str) -> Column:
    """Return a file's URL-decoded path relative to the directory `path`, or its base name for a file or glob."""
    file_system, location = files.locate(spark, path)
    prefix = files.join(file_system.makeQualified(location).toUri().getRawPath(), "")
    start = F.instr(uri_col, prefix)
    name = F.when(start > 0, F.substr(F.col(uri_col), start + len(prefix))).otherwise(
        F.substring_index(uri_col, "/", -1)
    )
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _split_cells(record: Column) -> Column:
    """Split a record into raw cells. A comma is prepended so that the pattern also matches empty cells."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )


def _parse_header(record: Column) -> Column:
    return F.transform(
        _split_cells(record),
        lambda cell: F.lower(F.coalesce(_unquote_cell(cell), F.lit(""))),
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"') & cell.endswith('"'), unquoted)
        .otherwise(cell)
    )
