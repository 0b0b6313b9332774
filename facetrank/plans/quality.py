"""Data quality jobs that find invalid, dropped or duplicate records in the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetrank.operators import audits, credits, movies
from facetrank.operators.ratings import parse_ratings
from facetrank.plans.inputs import Inputs, output_path
from facetrank.sources import parquet


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered CSV file for missing columns and inconsistent field counts before it is loaded."""
    return audits.audit_deliveries(Inputs(spark, data_dir).table("export_files"))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genre ids and names in the export, with their frequency and number of spelling variants."""
    return movies.genre_vocabulary(Inputs(spark, data_dir).raw_movies())


def movies_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw movie rows that no search can return, each with its rejection reason."""
    rejected = movies.get_quarantined_movies(
        Inputs(spark, data_dir).table("raw_movies")
    )
    quarantined = parquet.write_and_reload(
        rejected, output_path(spark, out_dir, "QuarantinedMovies")
    )
    return quarantined.select("id", "title", "vote_average", "reason")


def credits_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every credit cell and entry that is dropped or merged when building the Roles table."""
    return audits.audit_dropped_credits(Inputs(spark, data_dir).raw_credits())


def list_cell_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of genre, cast and crew cells, and count the entries a standard JSON parser would drop."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_list_formats(inputs.raw_movies(), inputs.raw_credits())


def orphan_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits and ratings with no matching movie, and movies with no credits."""
    inputs = Inputs(spark, data_dir)
    ratings = parse_ratings(inputs.table("raw_ratings"))
    return audits.find_orphan_movie_ids(
        inputs.table("raw_movies"), inputs.roles(), ratings
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple people, which make name searches ambiguous."""
    return credits.find_name_collisions(Inputs(spark, data_dir).roles())


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that appear to be listed under multiple ids, causing duplicate search results."""
    return movies.find_duplicate_listings(Inputs(spark, data_dir).distinct_movies())
