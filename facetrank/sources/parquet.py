"""Read and write plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from facetrank.runtime import files

_SUCCESS_MARKER = "_SUCCESS"


def write_table(
    rows: DataFrame, path: str, folder_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write rows as Parquet, partitioned by the `folder_by` columns.

    Overwriting replaces the whole table, including partitions that no longer have any rows.
    """
    (
        rows.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .partitionBy(*folder_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with an explicit schema.

    Partition columns keep their declared type and position, e.g. genre `035` stays a string.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(spark_schema).parquet(path).select(*spark_schema.names)


def write_and_reload(
    rows: DataFrame, path: str, folder_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write a table and read it back. Rebalancing splits only the large partitions across multiple tasks."""
    write_table(
        rows.hint("rebalance", *folder_by) if folder_by else rows, path, folder_by, mode
    )
    return read_table(rows.sparkSession, path, rows.schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `write_table` completed, based on the `_SUCCESS` marker."""
    return files.exists(spark, files.join(path, _SUCCESS_MARKER))
