"""Apply movie and credit updates. Each update contains a movie's full record, so the latest one takes precedence."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.functions import cells
from facetrank.operators.movies import clean_movies
from facetrank.operators.skew import join_summary
from facetrank.operators.timelines import with_running_aggregates
from facetrank.runtime.scratch import materialize

_VALIDITY_COLUMNS = ("update_id", "valid_from", "valid_to")


def version_key() -> Column:
    """Return the sort key for a movie's updates: timestamp, then the source's sequence number."""
    return F.struct("changed_at", "update_id")


def filter_valid_movie_ids(updates: DataFrame) -> DataFrame:
    """Parse `id` into `movieId`, dropping updates whose id cannot be parsed."""
    return updates.withColumn("movieId", cells.parse_integer("id")).filter(
        F.isnotnull("movieId")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each `movieId`, regardless of arrival order."""
    return _get_latest_per_key(updates, "movieId")


def get_effective_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates on `movieId` and `changed_at`, keeping the highest `update_id`."""
    return _get_latest_per_key(updates, "movieId", "changed_at")


def parse_movie_updates(
    deduplicated_updates: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Parse deduplicated updates into Movies rows, dropping deletes and updates with an invalid rating."""
    return clean_movies(
        deduplicated_updates.filter(~F.col("is_deleted")), *passthrough_cols
    )


def build_movie_versions(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of Movies, with each version's `update_id`, `valid_from` and `valid_to`.

    A version is valid until the movie's next update of any kind. Open-ended bounds are null.
    """
    changes = materialize(
        get_effective_updates(updates).withColumnRenamed("changed_at", "valid_from")
    )
    end_dated = with_running_aggregates(
        changes,
        ["movieId"],
        -F.unix_micros("valid_from"),
        inclusive=False,
        valid_to=("min", "valid_from"),
    )
    first_changes = changes.groupBy("movieId").agg(
        F.min("valid_from").alias("valid_to")
    )
    new_versions = parse_movie_updates(end_dated, *_VALIDITY_COLUMNS)
    versions = join_summary(movies, first_changes, "movieId", "left").unionByName(
        new_versions, allowMissingColumns=True
    )
    return versions.select(*movies.columns, *_VALIDITY_COLUMNS)


def get_snapshot_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of Movies from the output of `build_movie_versions`."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    has_ended = F.isnotnull("valid_to") & (F.col("valid_to") <= as_of)
    return versions.filter(has_started & ~has_ended).drop(*_VALIDITY_COLUMNS)


def replace_rows(
    target: DataFrame, latest_updates: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return `target` with all rows of the updated movies replaced by `new_rows`."""
    unchanged = target.join(latest_updates.select("movieId"), "movieId", "left_anti")
    return unchanged.select(target.columns).unionByName(new_rows.select(target.columns))


def diff_indexes(
    old_index: DataFrame, new_index: DataFrame, movies: DataFrame, term_col: str
) -> DataFrame:
    """Return the (term, movieId) pairs added or removed between two versions of an index, limited to `movies`."""
    old_pairs = old_index.select(
        F.col(term_col).alias("term"), "movieId", F.lit(False).alias("is_new")
    )
    new_pairs = new_index.select(
        F.col(term_col).alias("term"), "movieId", F.lit(True).alias("is_new")
    )
    return (
        old_pairs.unionByName(new_pairs)
        .join(movies, "movieId", "left_semi")
        .filter(F.isnotnull("term"))
        .groupBy("term", "movieId")
        .agg(F.min("is_new").alias("only_new"), F.max("is_new").alias("any_new"))
        .filter(F.col("only_new") == F.col("any_new"))
        .select(
            "term",
            "movieId",
            F.when(F.col("only_new"), "added")
            .otherwise("removed")
            .alias("change_kind"),
        )
    )


def _get_latest_per_key(updates: DataFrame, *key_cols: str) -> DataFrame:
    valid_updates = filter_valid_movie_ids(updates)
    return (
        valid_updates.groupBy(*key_cols)
        .agg(F.max_by(F.struct(*valid_updates.columns), version_key()).alias("update"))
        .select("update.*")
    )
