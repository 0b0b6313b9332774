"""Streaming jobs for raw user ratings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.functions.cells import to_utc_date
from facetrank.operators.indexes import collect_genre_sets
from facetrank.operators.ratings import validate_ratings, valid_ratings
from facetrank.runtime.concurrency import run_concurrently
from facetrank.runtime.scratch import materialize
from facetrank.sources import parquet
from facetrank.sources.versions import KeyedTable
from facetrank.streaming.runner import StreamJob

_RATING_COLUMNS = ["userId", "movieId", "rating", "ts"]
_MONTHLY_RATINGS_SCHEMA = f"{schemas.RATINGS}, month int"

MOVIE_TOTALS = KeyedTable(
    "MovieTotals",
    "movieId bigint, vote_count bigint, rating_sum double, mean_rating double, last_rated timestamp",
    key=("movieId",),
)
GENRE_ACTIVITY = KeyedTable(
    "GenreActivity",
    "window_start date, genre string, rating_count bigint, rating_sum double, mean_rating double",
    key=("window_start",),
)


def ingest_ratings(job: StreamJob, raw_ratings: DataFrame) -> DataFrame:
    """Append deduplicated valid ratings to `Ratings` and invalid raw rows to `RejectedRatings`.

    Ratings are deduplicated against the target table, so the stream is stateless and duplicates are
    dropped however late they arrive. Only the month partitions present in a batch are read.
    """

    def append_new_ratings(valid_ratings: DataFrame) -> None:
        day = to_utc_date("ts")
        incoming = materialize(
            valid_ratings.distinct().withColumn(
                "month", F.year(day) * 100 + F.month(day)
            )
        )
        months = incoming.agg(F.collect_set("month")).first()[0]
        existing = job.read("Ratings", _MONTHLY_RATINGS_SCHEMA).filter(
            F.col("month").isin(months)
        )
        new_ratings = incoming.join(
            existing.join(incoming, _RATING_COLUMNS, "left_semi"),
            _RATING_COLUMNS,
            "left_anti",
        )
        parquet.write_table(
            new_ratings.hint("rebalance", "month"),
            job.path("Ratings"),
            ["month"],
            mode="append",
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            job.spark,
            lambda: append_new_ratings(
                batch.filter("is_valid").select(_RATING_COLUMNS)
            ),
            lambda: job.write_batch(
                "RejectedRatings",
                batch_id,
                batch.filter(~F.col("is_valid")).select("raw.*"),
            ),
        )

    job.run(
        validate_ratings(raw_ratings).withColumn(
            "raw", F.when(~F.col("is_valid"), F.col("raw"))
        ),
        process_batch,
    )
    return job.read("Ratings", _MONTHLY_RATINGS_SCHEMA).drop("month")


def track_movie_totals(job: StreamJob, raw_ratings: DataFrame) -> DataFrame:
    """Maintain each movie's vote count, mean rating and latest vote time in `MovieTotals`.

    Each user has one vote per movie. The streaming state holds the ratings per user and movie along with their
    batch times, so a batch finds the votes it supersedes by looking up only its own keys. The resulting
    deltas are then applied to the totals of the affected movies only.
    """
    # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
    batch_time = F.current_timestamp()
    votes = (
        _deduplicate_within_arrow_batches(valid_ratings(raw_ratings))
        .withColumn("arrived", batch_time)
        .groupBy("userId", "movieId")
        .agg(F.collect_set(F.struct("ts", "rating", "arrived")).alias("given"))
        .withColumn("now", batch_time)
        .select(
            "movieId",
            F.array_max("given").alias("vote"),
            F.array_max(
                F.filter("given", lambda rating: rating.arrived != F.col("now"))
            ).alias("replaced"),
        )
    )

    def aggregate_totals(rows: DataFrame) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in ("vote_count", "rating_sum")]
        return _with_mean(
            rows.groupBy("movieId").agg(*sums, F.max("last_rated").alias("last_rated")),
            "vote_count",
        )

    def compute_deltas(batch: DataFrame) -> DataFrame:
        delta_cols = {
            "vote_count": F.isnull("replaced").cast("bigint"),
            "rating_sum": F.col("vote.rating") - F.zeroifnull("replaced.rating"),
            "last_rated": F.col("vote.ts"),
        }
        return aggregate_totals(batch.withColumns(delta_cols))

    return job.keep_current(
        MOVIE_TOTALS, votes, compute_deltas, aggregate_totals, "update"
    ).drop("rating_sum")


def track_genre_activity(
    job: StreamJob, raw_ratings: DataFrame, genre_index: DataFrame, window_days: int = 7
) -> DataFrame:
    """Maintain each genre's rating count and mean in `GenreActivity` over sliding windows of `window_days`.

    A window starts at each UTC midnight. Each batch is pre-aggregated by movie and day before the genre join,
    which reduces skew from popular movies, and by genre and day before it is exploded into windows. The sums
    are added to the stored totals, so a rating updates its windows however late it arrives.
    """
    genres = materialize(collect_genre_sets(genre_index))
    sums = [F.sum(column).alias(column) for column in ("rating_count", "rating_sum")]

    def aggregate_totals(rows: DataFrame) -> DataFrame:
        return _with_mean(
            rows.groupBy("window_start", "genre").agg(*sums), "rating_count"
        )

    def compute_deltas(batch: DataFrame) -> DataFrame:
        by_movie = batch.groupBy("movieId", to_utc_date("ts").alias("day")).agg(
            F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
        )
        by_genre = by_movie.join(genres, "movieId").withColumn(
            "genre", F.explode("genre_set")
        )
        window_starts = F.transform(
            F.sequence(F.lit(0), F.lit(window_days - 1)),
            lambda offset: F.date_sub("day", offset),
        )
        return aggregate_totals(
            by_genre.groupBy("day", "genre")
            .agg(*sums)
            .withColumn("window_start", F.explode(window_starts))
        )

    ratings = valid_ratings(raw_ratings).drop("userId")
    return job.keep_current(
        GENRE_ACTIVITY, ratings, compute_deltas, aggregate_totals
    ).drop("rating_sum")


def _deduplicate_within_arrow_batches(ratings: DataFrame) -> DataFrame:
    """Keep the latest rating per user and movie in each Arrow batch, to limit state growth during bursts."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = pa.table(batch).sort_by(
                [("ts", "ascending"), ("rating", "ascending")]
            )
            grouped = ordered.append_column(
                "row", pa.array(np.arange(len(ordered)))
            ).group_by(["userId", "movieId"])
            yield from ordered.take(
                grouped.aggregate([("row", "max")])["row_max"]
            ).to_batches()

    return ratings.mapInArrow(deduplicate, ratings.schema)


def _with_mean(totals: DataFrame, count_col: str) -> DataFrame:
    return totals.withColumn("mean_rating", F.try_divide("rating_sum", count_col))
