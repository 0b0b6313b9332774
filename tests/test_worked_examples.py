"""Check reports and stored auxiliary tables for a small synthetic catalogue against hand-computed values."""

from __future__ import annotations

from math import log2

import pytest

from facetrank.plans import quality, reports, searches, tables
from tests import samples
from tests.samples import timestamp_at, genres
from tests.support import assert_same_rows

REJECTED_MOVIES = [
    ("8", "Too Good", "1999", "[]", "10.5", "5", "fr", "Over\nthe top"),
    ("x", "No Id", "1999", "junk", "5", None, None, "Lost"),
]
REJECTED_RATINGS = [
    ("1", "2", "5.5", "10"),
    ("guest", "2", "4", "10"),
    ("guest", "2", "4", "10"),
]
TABLES = {
    "raw_movies": [
        ("1", "Harbor Lights", "1990", genres("Drama", "Romance"), "8", "100"),
        ("2", "Night Ferry", "2000", genres("Drama"), "6", "50"),
        ("3", "Paper Moons", "2010", genres("Comedy", "Romance"), "4", "20"),
        ("4", "Untitled Reel", None, "[]", "6", "1"),
        *REJECTED_MOVIES,
    ],
    "raw_credits": samples.CREDITS,
    "raw_ratings": [("1", "2", "3", "10"), ("1", "2", "4", "20"), *REJECTED_RATINGS],
    "search_requests": [
        (1, timestamp_at(0), "Ada Stone, Ben Cole", "Drama", 3),
        (2, timestamp_at(0), "ada ston, Ben Cloe, cy pork"),
    ],
    "search_feedback": [
        (1, "2", timestamp_at(1), True),
        (1, "4", timestamp_at(1), True),
        (1, "1", timestamp_at(1), False),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return samples.write_data_folder(spark, tmp_path_factory.mktemp("worked"), TABLES)


def test_movie_cards(spark, data_dir):
    expected = [
        (1, ["Ada Stone", "Ben Cole"], ["Cy Park"], 2, 1),
        (2, ["Ada Stone"], [], 1, 1),
        (3, [], ["Ben Cole"], 0, 1),
        (4, [], [], 0, 0),
    ]
    assert_same_rows(
        reports.movie_cards(spark, data_dir).drop("title", "year", "genres"), expected
    )


def test_careers_exclude_unknown_movies(spark, data_dir):
    expected = [
        (10, 2, 2, 1, 1990, 2000, 7.0, "Drama"),
        (11, 2, 1, 1, 1990, 2010, 6.0, "Romance"),
        (20, 1, 0, 1, 1990, 1990, 8.0, "Drama"),
    ]
    assert_same_rows(reports.person_careers(spark, data_dir), expected)


def test_relevance_metrics_for_single_hit_at_rank_two(spark, data_dir):
    dcg = 1 / log2(3)
    assert_same_rows(
        searches.search_relevance_metrics(spark, data_dir),
        [(1, 2, 1, 0.5, 0.5, dcg / (1 + dcg))],
    )


def test_suggestions_have_edit_distance_one_and_exclude_transpositions(spark, data_dir):
    expected = [("ada ston", "ada stone", 1, 1, 3), ("cy pork", "cy park", 1, 1, 1)]
    assert_same_rows(searches.search_name_suggestions(spark, data_dir), expected)


def test_rejected_rows_are_stored_with_all_columns(spark, data_dir, tmp_path):
    quality.movies_quarantine(spark, data_dir, str(tmp_path))
    expected = [
        (*REJECTED_MOVIES[0], "rating_out_of_range"),
        (*REJECTED_MOVIES[1], "id_unreadable"),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "QuarantinedMovies")), expected)
    assert_same_rows(
        tables.ratings_current(spark, data_dir, str(tmp_path)).drop("ts"), [(1, 2, 4.0)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "RejectedRatings")), REJECTED_RATINGS
    )


def test_year_partitions_and_save_modes(spark, data_dir, tmp_path):
    for options, expected_count in (({}, 1), ({"mode": "append"}, 2), ({}, 1)):
        summary_df = tables.movies_by_year(spark, data_dir, str(tmp_path), **options)
        assert_same_rows(
            summary_df.filter("year = 1990"), [(1990, expected_count, 1, 8.0)]
        )
    years = {
        path.name.removeprefix("year=") for path in tmp_path.glob("MoviesByYear/year=*")
    }
    assert years == {"1990", "1999", "2000", "2010", "__HIVE_DEFAULT_PARTITION__"}
    tables.movies_by_year(spark, data_dir, str(tmp_path), folder_by=["vote_count"])
    assert (tmp_path / "MoviesByYear" / "vote_count=100").is_dir() and not list(
        tmp_path.glob("MoviesByYear/year=*")
    )
