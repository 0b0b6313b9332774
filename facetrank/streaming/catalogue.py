"""Streaming jobs for movie and credit updates."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.dataset.refresh import (
    CREDIT_FEED,
    MOVIE_FEED,
    UpdateFeed,
    apply_updates,
    load_history,
)
from facetrank.dataset.store import Dataset
from facetrank.runtime.concurrency import run_concurrently
from facetrank.search import scoring
from facetrank.search.live import rank_as_of
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.terms import parse_search_requests
from facetrank.streaming.runner import StreamJob, deduplicate_requests


def apply_update_stream(
    job: StreamJob, dataset: Dataset, feed: UpdateFeed, updates: DataFrame
) -> None:
    """Apply one feed's update stream to a dataset, bringing its tables up to date with every micro-batch."""
    job.run(updates, lambda batch, _: apply_updates(dataset, feed, batch))


def search_live(
    job: StreamJob,
    dataset: Dataset,
    movie_updates: DataFrame,
    credit_updates: DataFrame,
    requests: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Write each request's results to `Answers` exactly once while applying updates to the dataset.

    Rankings and their statistics use a point-in-time view of the dataset as of each request's `requested_at`.
    It includes every received update made by that time and excludes later ones, even if the request arrives late.
    """
    streams = {
        MOVIE_FEED.name: movie_updates,
        CREDIT_FEED.name: credit_updates,
        "requests": deduplicate_requests(requests),
    }
    # Union the streams under one checkpoint so that a replayed batch contains the same rows from all three.
    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            stream.select(F.struct(*stream.columns).alias(name))
            for name, stream in streams.items()
        ],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows_by_stream = {
            name: batch.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in streams
        }
        feeds = (MOVIE_FEED, CREDIT_FEED)
        run_concurrently(
            job.spark,
            *[
                partial(apply_updates, dataset, feed, rows_by_stream[feed.name])
                for feed in feeds
            ],
        )
        if not (
            rows_by_stream["requests"].isEmpty() or job.has_batch("Answers", batch_id)
        ):
            searches = parse_search_requests(
                rows_by_stream["requests"], "query_id", "requested_at"
            )
            ranked = rank_as_of(load_history(dataset), searches, weights)
            job.write_batch(
                "Answers",
                batch_id,
                scoring.format_results(ranked, "query_id", "requested_at"),
            )

    job.run(events, process_batch)
    return job.read("Answers", f"{schemas.ANSWERS}, requested_at timestamp")
