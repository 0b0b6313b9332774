"""Incremental updates match a full rebuild, regardless of update order or where a run is interrupted."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from facetrank.dataset import refresh, store
from facetrank.dataset.build import write_catalogue, write_movies
from facetrank.dataset.queries import list_candidates, read_movies_as_of
from facetrank.dataset.refresh import CREDIT_FEED, MOVIE_FEED
from facetrank.dataset.store import Dataset
from facetrank.operators.credits import people
from facetrank.plans.maintenance import movies_history
from facetrank.sources import parquet
from facetrank.sources.versions import KeyedTable, VersionedStore
from tests import samples
from tests.samples import timestamp_at, genres
from tests.support import assert_same_rows, table

MOVIES = [
    ("1", "One", "2001", genres("Western"), "5"),
    ("2", "Two", "2002", genres("Drama"), "5"),
    ("2.0", "Two again", "2002", genres("Drama"), "6"),
    (None, "No id", "2003", genres("035"), "5"),
]
UPDATES = [
    (5, timestamp_at(2), True, "1"),
    (4, timestamp_at(2), False, "1", "Outdated", "2001", genres("Western"), "5"),
    (1, timestamp_at(3), False, "+2", "Newest", "2002", genres("Comedy"), "7"),
    (9, timestamp_at(1), False, "2", "Outdated", "2002", genres("Drama"), "7"),
]


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    stored_dataset = Dataset(spark, str(tmp_path))
    write_movies(stored_dataset, table(spark, "raw_movies", MOVIES))
    return stored_dataset


def update(dataset: Dataset, rows: list[tuple]) -> None:
    refresh.apply_updates(
        dataset, MOVIE_FEED, table(dataset.spark, "movie_updates", rows)
    )


def assert_updated(dataset: Dataset) -> None:
    assert_same_rows(
        dataset.read(store.MOVIES).select("movieId", "title"),
        [(2, "Newest"), (None, "No id")],
    )
    assert_same_rows(dataset.read(store.GENRE_INDEX), [("Comedy", 2), ("035", None)])


def test_stale_and_duplicate_updates_are_ignored(dataset):
    update(dataset, UPDATES[::2])
    update(dataset, UPDATES[1::2])
    assert_updated(dataset)
    update(dataset, UPDATES * 2)
    assert_updated(dataset)
    assert dataset.read(store.GENRE_INDEX).filter("genre = 'Western'").isEmpty()


def test_single_update_rewrites_one_bucket_with_snapshot_isolation(dataset):
    update(
        dataset,
        [
            (
                movie_id,
                timestamp_at(0),
                False,
                str(movie_id),
                "Added",
                "2000",
                None,
                "5",
            )
            for movie_id in range(10, 90)
        ],
    )
    before_df = dataset.read(store.MOVIES)
    update(dataset, [(99, timestamp_at(1), False, "10", "Changed", "2000", None, "5")])
    after_df = dataset.read(store.MOVIES)
    replaced_files = [
        Path(file) for file in set(before_df.inputFiles()) - set(after_df.inputFiles())
    ]
    assert sorted(file.parents[2].name for file in replaced_files) == [
        "ChangedMovies",
        "MovieUpdates",
    ]
    assert [
        df.filter("movieId = 10").first().title for df in (before_df, after_df)
    ] == ["Added", "Changed"]


def run_with_write_failure(monkeypatch, table_name: str, action) -> None:
    """Run `action` with a failure injected into the write of `table_name`, and assert that it raises."""
    write_table = parquet.write_table

    def failing_write(df, path, *args):
        write_table(
            (
                df.filter("assert_true(movieId < 0, 'stop') IS NULL")
                if table_name in path
                else df
            ),
            path,
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(parquet, "write_table", failing_write)
        action()


def test_interrupted_update_is_atomic_and_can_be_retried(dataset, monkeypatch):
    run_with_write_failure(
        monkeypatch, "ChangedGenreIndex", lambda: update(dataset, UPDATES)
    )
    assert (
        dataset.read(store.MOVIES).count() == len(MOVIES)
        and dataset.versions.unused_folders()
    )
    update(dataset, UPDATES)
    assert_updated(dataset)


def test_interrupted_rebuild_never_serves_stale_rows(spark, dataset, monkeypatch):
    update(dataset, UPDATES)
    run_with_write_failure(
        monkeypatch,
        "Movies",
        lambda: write_movies(dataset, table(spark, "raw_movies", MOVIES)),
    )
    assert not dataset.has(store.MOVIES) and not dataset.has(store.GENRE_INDEX)


def test_rebuild_discards_earlier_updates(spark, dataset):
    update(dataset, UPDATES)
    write_movies(dataset, table(spark, "raw_movies", MOVIES))
    update(dataset, UPDATES[3:])
    assert_same_rows(
        dataset.read(store.MOVIES).select("title"),
        [("One",), ("Outdated",), ("No id",)],
    )


def test_updates_propagate_to_searches_people_and_copies(spark, dataset, tmp_path):
    write_catalogue(
        dataset,
        table(spark, "raw_movies", MOVIES),
        table(spark, "raw_credits", samples.CREDITS[:2]),
    )
    dataset.write(store.PEOPLE, people(dataset.read(store.ROLES)))
    credit_updates = [
        (
            1,
            timestamp_at(0),
            "2",
            None,
            samples.list_cell(samples.person(30, "Di Fox")),
        ),
        (2, timestamp_at(0), "1", "junk"),
    ]
    update(dataset, UPDATES)
    refresh.apply_updates(
        dataset, CREDIT_FEED, table(spark, "credit_updates", credit_updates)
    )

    matches_df = list_candidates(spark, dataset.folder, "Ada Stone, Di Fox", "Comedy")
    assert_same_rows(
        matches_df.select("title", "matched_genres", "matched_names", "matched_crew"),
        [("Newest", 1, 1, 1)],
    )
    assert_same_rows(dataset.read(store.PEOPLE), [(30, "Di Fox", 1, 1)])
    dataset.copy_to(Dataset(spark, str(tmp_path / "copy")))
    assert {path.name for path in tmp_path.glob("copy/GenreIndex/genre=*")} == {
        "genre=035",
        "genre=Comedy",
    }


def test_lookup_scan_size_stays_bounded_as_table_grows(spark, tmp_path):
    versioned_store = VersionedStore(
        spark, str(tmp_path), bucket_rows=50, retention=timedelta(0)
    )
    numbers_table = KeyedTable("Numbers", "id bigint", ("id",))
    rows_scanned = []
    for df in (spark.range(300), spark.range(200, 3000), spark.range(1)):
        versioned_store.replace(df, {numbers_table: df})
        rows_scanned.append(
            spark.read.parquet(
                *versioned_store.look_up(numbers_table, spark.range(1)).inputFiles()
            ).count()
        )
    assert max(rows_scanned) < 100
    assert_same_rows(versioned_store.read(numbers_table), spark.range(3000))
    # The only unreferenced bucket left is the one replaced by the last write.
    assert len(versioned_store.unused_folders()) == 1


def test_history_supports_point_in_time_reads(spark, tmp_path: Path):
    data_dir = samples.write_data_folder(
        spark, tmp_path / "data", {"raw_movies": MOVIES, "movie_updates": UPDATES * 2}
    )
    movies_history(spark, data_dir, str(tmp_path))
    expected = {
        0.9: ["One", "Two", "Two again"],
        1: ["One", "Outdated"],
        2: ["Outdated"],
        3: ["Newest"],
    }
    for minute, titles in expected.items():
        snapshot_df = read_movies_as_of(
            spark, str(tmp_path / "MoviesHistory"), timestamp_at(minute)
        )
        assert_same_rows(snapshot_df.select("title"), zip([*titles, "No id"]))


def test_updates_require_an_existing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        update(Dataset(spark, str(tmp_path)), UPDATES)
