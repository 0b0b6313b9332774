"""Streaming jobs that process all available input and return the stored result.

When rerun with the same `out_dir`, a job resumes and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.dataset import build, store
from facetrank.dataset.queries import load_catalogue
from facetrank.dataset.refresh import CREDIT_FEED, MOVIE_FEED
from facetrank.dataset.store import Dataset
from facetrank.plans.inputs import Inputs, output_dataset, output_path
from facetrank.runtime.concurrency import run_concurrently
from facetrank.search.batch import Ranker
from facetrank.sources.inputs import stream_input
from facetrank.streaming import catalogue, ratings, searches
from facetrank.streaming.runner import StreamJob


def stream_ratings_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse, validate, deduplicate and store a stream of user ratings."""
    return ratings.ingest_ratings(
        _create_stream_job(spark, out_dir, "ratings"),
        stream_input(spark, data_dir, "raw_ratings"),
    )


def stream_movie_rating_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's vote count and mean user rating as new and updated ratings arrive."""
    job = _create_stream_job(spark, out_dir, "movie_totals")
    return ratings.track_movie_totals(job, stream_input(spark, data_dir, "raw_ratings"))


def stream_genre_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track rating activity per genre over sliding seven-day windows."""
    job = _create_stream_job(spark, out_dir, "genre_activity")
    ratings_stream = stream_input(spark, data_dir, "raw_ratings")
    return ratings.track_genre_activity(
        job, ratings_stream, Inputs(spark, data_dir).genre_index()
    )


def stream_catalogue_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a stream of movie updates to the Movies table and the genre index, and return the index."""
    dataset = output_dataset(spark, out_dir)
    _bootstrap_movies(dataset, data_dir)
    job = _create_stream_job(spark, dataset.folder, "movie_updates")
    catalogue.apply_update_stream(
        job, dataset, MOVIE_FEED, stream_input(spark, data_dir, "movie_updates")
    )
    return dataset.read(store.GENRE_INDEX)


def stream_name_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a stream of credit updates to the actor and crew indexes, and return their entries."""
    dataset = output_dataset(spark, out_dir)
    _bootstrap_credits(dataset, data_dir)
    job = _create_stream_job(spark, dataset.folder, "credit_updates")
    catalogue.apply_update_stream(
        job, dataset, CREDIT_FEED, stream_input(spark, data_dir, "credit_updates")
    )
    join_keys = ["name_norm", "movieId"]
    crew = dataset.read(store.CREW_INDEX).select(
        *join_keys, F.lit(True).alias("in_crew")
    )
    return (
        dataset.read(store.ACTOR_INDEX)
        .select(join_keys)
        .join(crew, join_keys, "left")
        .fillna(False)
    )


def stream_search_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answer a stream of search requests against a stored dataset."""
    folder = _bootstrap_dataset(spark, data_dir, out_dir).folder
    ranker = Ranker(load_catalogue(spark, folder))
    return searches.answer_searches(
        _create_stream_job(spark, folder, "answers"),
        ranker,
        stream_input(spark, data_dir, "search_requests"),
    )


def stream_search_live_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answer a stream of search requests while applying movie and credit update streams to the dataset."""
    dataset = _bootstrap_dataset(spark, data_dir, out_dir)
    streams = [
        stream_input(spark, data_dir, table)
        for table in ("movie_updates", "credit_updates", "search_requests")
    ]
    return catalogue.search_live(
        _create_stream_job(spark, dataset.folder, "live_answers"), dataset, *streams
    )


def stream_trending_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each day's five most searched names and genres."""
    job = _create_stream_job(spark, out_dir, "trending_terms")
    return searches.track_trending_terms(
        job, stream_input(spark, data_dir, "search_requests")
    )


def stream_search_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join feedback events to search requests to find which searches lead to a selection within 30 minutes."""
    requests, feedback = (
        stream_input(spark, data_dir, table)
        for table in ("search_requests", "search_feedback")
    )
    return searches.join_requests_with_feedback(
        _create_stream_job(spark, out_dir, "choices"), requests, feedback
    )


def _create_stream_job(
    spark: SparkSession, out_dir: str | None, name: str
) -> StreamJob:
    return StreamJob(spark, output_path(spark, out_dir, "Streams", name))


def _bootstrap_movies(dataset: Dataset, data_dir: str) -> None:
    """Write the initial movie tables unless they all exist, since an earlier run may have applied updates."""
    if not all(map(dataset.has, MOVIE_FEED.tables)):
        build.write_movies(dataset, Inputs(dataset.spark, data_dir).raw_movies())


def _bootstrap_credits(dataset: Dataset, data_dir: str) -> None:
    if not all(map(dataset.has, CREDIT_FEED.tables)):
        build.write_credits(dataset, Inputs(dataset.spark, data_dir).raw_credits())


def _bootstrap_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Dataset:
    dataset = output_dataset(spark, out_dir)
    run_concurrently(
        spark,
        lambda: _bootstrap_movies(dataset, data_dir),
        lambda: _bootstrap_credits(dataset, data_dir),
    )
    return dataset
