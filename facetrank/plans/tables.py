"""Jobs that build the cleaned tables and indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from facetrank.dataset import inspection, store
from facetrank.operators import credits, indexes, ratings, reports
from facetrank.plans.inputs import Inputs, output_dataset, output_path
from facetrank.runtime import files
from facetrank.runtime.concurrency import run_concurrently
from facetrank.sources import parquet


def movies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with typed columns, release year and genre names, dropping rows with an invalid vote average."""
    return Inputs(spark, data_dir).movies()


def movies_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies by id, keeping the row with the most votes. Reports and models use this catalogue."""
    return Inputs(spark, data_dir).distinct_movies()


def movies_by_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder_by: Sequence[str] = ("year",),
    mode: str = "overwrite",
) -> DataFrame:
    """Write the Movies table, partitioned by release year by default, and return a per-year summary."""
    path = output_path(spark, out_dir, "MoviesByYear")
    return reports.summarize_by_year(
        parquet.write_and_reload(
            Inputs(spark, data_dir).movies(), path, folder_by, mode
        )
    )


def credit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per valid cast or crew entry, including all fields and all jobs."""
    return credits.parse_credit_entries(Inputs(spark, data_dir).raw_credits())


def roles_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Roles table: the validated, deduplicated union of every movie's cast and crew."""
    return Inputs(spark, data_dir).roles()


def people_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the People table, with one row per credited person."""
    return output_dataset(spark, out_dir).write(
        store.PEOPLE, credits.people(Inputs(spark, data_dir).roles())
    )


def ratings_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all raw user ratings and write the Ratings table, without filtering or deduplication."""
    parsed_ratings = ratings.parse_ratings(Inputs(spark, data_dir).raw_ratings())
    return output_dataset(spark, out_dir).write(store.RATINGS, parsed_ratings)


def ratings_current(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid rating per user and movie, and quarantine invalid raw rows in a separate table."""
    folder = output_path(spark, out_dir)
    valid, rejected = ratings.split_ratings_by_validity(
        Inputs(spark, data_dir).raw_ratings()
    )
    latest_ratings, _ = run_concurrently(
        spark,
        lambda: parquet.write_and_reload(
            ratings.get_latest_ratings(valid), files.join(folder, "CurrentRatings")
        ),
        lambda: parquet.write_table(rejected, files.join(folder, "RejectedRatings")),
    )
    return latest_ratings


def genre_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the genre-to-movie index, partitioned by genre."""
    return output_dataset(spark, out_dir).write(
        store.GENRE_INDEX, Inputs(spark, data_dir).genre_index()
    )


def actor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name-to-movie index over all credits, including both cast and crew."""
    return indexes.actor_index(Inputs(spark, data_dir).roles())


def crew_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name-to-movie index for crew members, with a job and department per entry."""
    return indexes.crew_index(Inputs(spark, data_dir).roles())


def dataset_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dataset and return each table's row count and five sample rows."""
    return inspection.preview(Inputs(spark, data_dir).stored_catalogue(out_dir))
