"""Jobs that write tables and then update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetrank.dataset import refresh, store
from facetrank.operators.updates import build_movie_versions
from facetrank.plans.inputs import Inputs, output_dataset, output_path
from facetrank.sources import parquet


def movies_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Movies table, then merge inserts, updates and deletes into it."""
    inputs = Inputs(spark, data_dir)
    dataset = output_dataset(spark, out_dir)
    refresh.reset_feed(dataset, refresh.MOVIE_FEED)
    dataset.write(store.MOVIES, inputs.movies())
    refresh.apply_updates(dataset, refresh.MOVIE_FEED, inputs.table("movie_updates"))
    return dataset.read(store.MOVIES)


def roles_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Roles table, then replace the cast and crew of movies whose credits changed."""
    inputs = Inputs(spark, data_dir)
    dataset = output_dataset(spark, out_dir)
    refresh.reset_feed(dataset, refresh.CREDIT_FEED)
    dataset.write(store.ROLES, inputs.roles())
    refresh.apply_updates(dataset, refresh.CREDIT_FEED, inputs.table("credit_updates"))
    return dataset.read(store.ROLES)


def index_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset, apply movie and credit updates, and report the index entries that changed."""
    inputs = Inputs(spark, data_dir)
    dataset = inputs.stored_catalogue(out_dir)
    return refresh.refresh_indexes(
        dataset, inputs.table("movie_updates"), inputs.table("credit_updates")
    )


def movies_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each movie with its validity period (SCD Type 2), for point-in-time queries."""
    inputs = Inputs(spark, data_dir)
    versions = build_movie_versions(inputs.movies(), inputs.table("movie_updates"))
    return parquet.write_and_reload(
        versions, output_path(spark, out_dir, "MoviesHistory")
    )
