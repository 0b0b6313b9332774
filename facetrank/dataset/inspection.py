"""Row counts and sample rows for a stored dataset."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.dataset import store
from facetrank.dataset.build import BuildResult
from facetrank.dataset.store import Dataset, Table
from facetrank.runtime.concurrency import run_concurrently
from facetrank.sources.literals import literal_table

logger = logging.getLogger(__name__)


def get_table_sizes(
    dataset: Dataset, tables: Sequence[Table] = store.CORE_TABLES
) -> DataFrame:
    """Return the row count and distinct movie count for each table."""
    movie_id_dfs = [
        dataset.read(table).select(F.lit(table.name).alias("table_name"), "movieId")
        for table in tables
    ]
    counts_df = (
        reduce(DataFrame.unionByName, movie_id_dfs)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("movieId").alias("movie_count"),
        )
    )
    table_names_df = literal_table(
        dataset.spark, [(table.name,) for table in tables], "table_name string"
    )
    return table_names_df.join(counts_df, "table_name", "left").fillna(0)


def get_ingestion_counts(build_result: BuildResult) -> DataFrame:
    """Return the input record count and output row count for each export in a build."""

    def count_rows(input_name: str, raw_df: DataFrame, table: Table) -> DataFrame:
        output_count = build_result.dataset.read(table).agg(F.count("*")).scalar()
        input_count_df = raw_df.agg(F.count("*").alias("records_taken"))
        return input_count_df.select(
            F.lit(input_name).alias("input_name"),
            "records_taken",
            output_count.alias("rows_stored"),
        )

    return count_rows("movies", build_result.raw_movies, store.MOVIES).unionByName(
        count_rows("credits", build_result.raw_credits, store.ROLES)
    )


def preview(
    dataset: Dataset, sample_size: int = 5, tables: Sequence[Table] = store.CORE_TABLES
) -> DataFrame:
    """Return each table's row count and sample rows as JSON, skipping missing or unreadable tables."""

    def sample_table(table: Table) -> list[tuple]:
        try:
            df = dataset.read(table)
            json_rows = (
                df.limit(sample_size)
                .select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
                .collect()
            )
            row_count = df.count()
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            logger.warning("Skipping %s: %s", table.name, str(error).partition("\n")[0])
            return []
        return [
            (table.name, sample_no, row_count, row_json)
            for sample_no, (row_json,) in enumerate(json_rows, start=1)
        ]

    table_samples = run_concurrently(
        dataset.spark, *[partial(sample_table, table) for table in tables]
    )
    return literal_table(
        dataset.spark,
        [row for rows in table_samples for row in rows],
        "table_name string, sample_no int, row_count bigint, sample_row string",
    )
