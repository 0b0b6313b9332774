"""Incremental updates and version history for a stored dataset.

Applying updates reads and writes only the buckets of the affected movies, and commits a feed's tables
and update log atomically. Duplicate and stale updates leave the tables unchanged, so an interrupted
run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.dataset import store
from facetrank.dataset.store import Dataset, Table
from facetrank.operators import updates
from facetrank.operators.credits import flatten_roles
from facetrank.runtime.concurrency import run_concurrently
from facetrank.runtime.scratch import materialize
from facetrank.search.live import CatalogueHistory
from facetrank.sources.versions import KeyedTable

_INDEX_TERM_COLUMNS = {
    store.GENRE_INDEX: "genre",
    store.ACTOR_INDEX: "name_norm",
    store.CREW_INDEX: "name_norm",
}


@dataclass(frozen=True)
class UpdateFeed:
    """A change feed with its target `tables` and a `new_rows` function that builds their rows from the latest updates."""

    name: str
    schema: str
    log: KeyedTable
    tables: tuple[Table, ...]
    new_rows: Callable[[DataFrame], dict[Table, DataFrame]]


def _build_movie_tables(winners: DataFrame) -> dict[Table, DataFrame]:
    movies = materialize(updates.parse_movie_updates(winners))
    return {store.MOVIES: movies, **store.build_movie_indexes(movies)}


def _build_credit_tables(winners: DataFrame) -> dict[Table, DataFrame]:
    roles = materialize(flatten_roles(winners))
    return {store.ROLES: roles, **store.build_role_indexes(roles)}


MOVIE_FEED = UpdateFeed(
    "movies",
    schemas.MOVIE_UPDATES,
    store.MOVIE_LOG,
    (store.MOVIES, store.GENRE_INDEX),
    _build_movie_tables,
)
CREDIT_FEED = UpdateFeed(
    "credits",
    schemas.CREDIT_UPDATES,
    store.CREDIT_LOG,
    (store.ROLES, store.ACTOR_INDEX, store.CREW_INDEX),
    _build_credit_tables,
)


def apply_updates(dataset: Dataset, feed: UpdateFeed, arrived: DataFrame) -> None:
    """Merge updates into the feed's tables that exist in the dataset. Updates may arrive out of order."""
    tables = [table for table in feed.tables if dataset.has(table)]
    if not tables:
        raise FileNotFoundError(
            f"{dataset.folder} has no table for updates of {feed.name}."
        )
    arrived = updates.filter_valid_movie_ids(arrived)
    if arrived.isEmpty():
        return
    merged_log_df = materialize(
        dataset.versions.look_up(feed.log, arrived).unionByName(arrived).distinct()
    )
    latest_updates_df = materialize(updates.get_latest_updates(merged_log_df))
    new_rows = feed.new_rows(latest_updates_df)
    changes = {table.changes: new_rows[table] for table in tables}
    dataset.versions.replace(
        latest_updates_df.select("movieId"), {feed.log: merged_log_df, **changes}
    )


def refresh_indexes(
    dataset: Dataset, movie_updates: DataFrame, credit_updates: DataFrame
) -> DataFrame:
    """Apply movie and credit updates and return the added and removed index entries."""

    def apply_and_diff(feed: UpdateFeed, arrived: DataFrame) -> list[DataFrame]:
        indexes = [table for table in feed.tables if table in _INDEX_TERM_COLUMNS]
        previous_snapshots = dataset.read_all(*indexes)
        apply_updates(dataset, feed, arrived)
        valid_updates_df = updates.filter_valid_movie_ids(arrived)
        return [
            updates.diff_indexes(
                old_df, new_df, valid_updates_df, _INDEX_TERM_COLUMNS[table]
            ).select(F.lit(table.name).alias("index_name"), "*")
            for table, old_df, new_df in zip(
                indexes, previous_snapshots, dataset.read_all(*indexes)
            )
        ]

    genre_diffs, name_diffs = run_concurrently(
        dataset.spark,
        partial(apply_and_diff, MOVIE_FEED, movie_updates),
        partial(apply_and_diff, CREDIT_FEED, credit_updates),
    )
    return reduce(DataFrame.union, genre_diffs + name_diffs)


def reset_feed(dataset: Dataset, feed: UpdateFeed) -> None:
    """Invalidate a feed's tables and clear its update log. Required before rebuilding the tables."""
    dataset.withdraw(*feed.tables)
    dataset.versions.commit({feed.log.name: None})


def load_history(dataset: Dataset) -> CatalogueHistory:
    """Load the version history of the search tables since the last build."""
    manifest = dataset.versions.manifest()
    logs = [
        dataset.versions.read(feed.log, manifest) for feed in (MOVIE_FEED, CREDIT_FEED)
    ]
    return CatalogueHistory.of(
        *map(dataset.as_built, (store.MOVIES, store.ACTOR_INDEX, store.CREW_INDEX)),
        *logs,
    )
