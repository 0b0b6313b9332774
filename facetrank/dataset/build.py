"""Build the dataset's Parquet tables from CSV exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from facetrank.dataset import store
from facetrank.dataset.refresh import CREDIT_FEED, MOVIE_FEED, reset_feed
from facetrank.dataset.store import Dataset
from facetrank.functions.keys import name_key
from facetrank.operators import credits
from facetrank.operators.movies import clean_movies
from facetrank.operators.ratings import parse_ratings
from facetrank.operators.skew import materialize_limit
from facetrank.runtime.concurrency import ensure_parallelism, run_concurrently
from facetrank.sources import csv_files, parquet

DEFAULT_PARTITIONS = 8


@dataclass(frozen=True)
class BuildResult:
    """The built dataset and its raw input records."""

    dataset: Dataset
    raw_movies: DataFrame
    raw_credits: DataFrame


def build_dataset(
    spark: SparkSession,
    movies_csv: str,
    credits_csv: str,
    dataset_dir: str,
    *,
    ratings_csv: str | None = None,
    with_people: bool = False,
    limit: int | None = None,
    partitions: int | None = DEFAULT_PARTITIONS,
    escape: str | None = None,
) -> BuildResult:
    """Write Movies, Roles and the three indexes to `dataset_dir`, overwriting any previous build.

    Each export is a CSV file or a directory of CSV files. Ratings and People are optional, and any
    previous versions are invalidated. `limit` caps the raw records read from each export for trial
    runs; 0 means no limit. Set `escape` for exports that escape quotes instead of doubling them.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"The limit cannot be negative, got {limit}.")
    dataset = Dataset(spark, dataset_dir, partitions)

    def read_csv(path: str, kind: str) -> DataFrame:
        if escape:
            raw_df = csv_files.read_escaped_export(spark, path, kind, escape)
        else:
            raw_df = csv_files.read_export(spark, path, kind, strict=True)
        return materialize_limit(raw_df, limit) if limit else ensure_parallelism(raw_df)

    raw_movies, raw_credits = run_concurrently(
        spark,
        lambda: read_csv(movies_csv, "movies"),
        lambda: read_csv(credits_csv, "credits"),
    )
    dataset.withdraw(*store.CORE_TABLES, store.RATINGS)
    write_catalogue(dataset, raw_movies, raw_credits)
    if with_people:
        dataset.write(store.PEOPLE, credits.people(dataset.read(store.ROLES)))
    if ratings_csv:
        dataset.write(store.RATINGS, parse_ratings(read_csv(ratings_csv, "ratings")))
    return BuildResult(dataset, raw_movies, raw_credits)


def write_catalogue(
    dataset: Dataset, raw_movies: DataFrame, raw_credits: DataFrame
) -> Dataset:
    """Build and write the five core tables from raw records, discarding updates logged against a previous build."""
    run_concurrently(
        dataset.spark,
        lambda: write_movies(dataset, raw_movies),
        lambda: write_credits(dataset, raw_credits),
    )
    return dataset


def write_movies(dataset: Dataset, raw_movies: DataFrame) -> None:
    """Write Movies, then index the written table to avoid parsing the input twice."""
    reset_feed(dataset, MOVIE_FEED)
    dataset.write_all(
        store.build_movie_indexes(dataset.write(store.MOVIES, clean_movies(raw_movies)))
    )


def write_credits(dataset: Dataset, raw_credits: DataFrame) -> None:
    """Write Roles and the two name indexes, parsing the input only once."""
    dataset.withdraw(store.PEOPLE, store.IDENTITIES)
    reset_feed(dataset, CREDIT_FEED)
    roles = credits.flatten_roles(raw_credits)
    if not dataset.partitions:
        # Spark does not size cached partitions adaptively, so build the indexes from the written Roles table.
        dataset.write_all(store.build_role_indexes(dataset.write(store.ROLES, roles)))
        return
    # Range partitioning on the index key balances tasks and co-locates each key's roles, so all three tables reuse it.
    roles = roles.repartitionByRange(
        dataset.partitions, name_key("name"), "movieId"
    ).persist(StorageLevel.DISK_ONLY)
    try:
        dataset.write(store.ROLES, roles, shuffle=False)
        dataset.write_all(store.build_role_indexes(roles), shuffle=False)
    finally:
        roles.unpersist()


def ingest_export(
    spark: SparkSession, kind: str, csv_dir: str, table_path: str
) -> DataFrame:
    """Clean a directory of `movies`, `credits` or `ratings` CSV files, write them to Parquet and reload the table.

    Files missing a required column are skipped. Movies and ratings retain the `file_name` column.
    """
    cleaners = {
        "movies": lambda raw_df: clean_movies(raw_df, "file_name"),
        "credits": credits.flatten_roles,
        "ratings": lambda raw_df: parse_ratings(raw_df, "file_name"),
    }
    return parquet.write_and_reload(
        cleaners[kind](ensure_parallelism(csv_files.read_export(spark, csv_dir, kind))),
        table_path,
    )
