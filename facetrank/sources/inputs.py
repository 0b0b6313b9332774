"""Read input tables from a data directory, where each is a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetrank import schemas
from facetrank.runtime import files
from facetrank.runtime.concurrency import get_parallelism

TABLE_SCHEMAS = {
    "raw_movies": schemas.RAW_MOVIES,
    "raw_credits": schemas.RAW_CREDITS,
    "raw_ratings": schemas.RAW_RATINGS,
    "export_files": schemas.EXPORT_FILES,
    "movie_updates": schemas.MOVIE_UPDATES,
    "credit_updates": schemas.CREDIT_UPDATES,
    "search_requests": schemas.SEARCH_REQUESTS,
    "search_feedback": schemas.SEARCH_FEEDBACK,
    "saved_searches": schemas.SAVED_SEARCHES,
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        files.join(data_dir, f"{table}.parquet")
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream the table's files, oldest first. A backlog is split into micro-batches sized for the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * get_parallelism(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source accepts a single file only when the path is a glob.
    return reader.parquet(files.join(data_dir, f"{{{table}.parquet}}"))
