"""SparkSession setup for the CLI. The library itself accepts any session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder tuned for jobs with many short stages. The caller configures the master and resources."""
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Iterative jobs and micro-batches repeat their plans, so enlarge the codegen cache to avoid recompiling.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Capturing the Python call site of each expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
