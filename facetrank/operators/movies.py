"""Clean raw movie rows into the Movies table and deduplicate them by movie id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.functions import cells
from facetrank.functions.keys import capitalised, name_key
from facetrank.functions.record_lists import parse_record_list
from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize

LOWEST_VOTE, HIGHEST_VOTE = 0.0, 10.0


def clean_movies(raw_movies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return typed rows with a vote average from 0 to 10, `passthrough_cols` first. Keeps duplicates and null ids."""
    return _parse_movie_columns(raw_movies, *passthrough_cols).withColumn(
        "genres", _parse_genre_names("genres")
    )


def get_quarantined_movies(raw_movies: DataFrame) -> DataFrame:
    """Return the complete raw rows that are excluded from search, with the first `reason` that applies."""
    vote_average = cells.parse_double("vote_average")
    reason = (
        F.when(F.isnull("vote_average"), "rating_missing")
        .when(
            vote_average.isNull() | F.col("vote_average").rlike("NaN|Infinity"),
            "rating_unreadable",
        )
        .when(~vote_average.between(LOWEST_VOTE, HIGHEST_VOTE), "rating_out_of_range")
        .when(cells.parse_integer("id").isNull(), "id_unreadable")
    )
    return raw_movies.withColumn("reason", reason).filter(F.isnotnull("reason"))


def distinct_movies(raw_movies: DataFrame) -> DataFrame:
    """Deduplicate clean rows by movie id, recording the original row count in `source_rows`.

    Keeps the row with the most votes. Ties are broken by highest vote average, latest year,
    minimum title and minimum genres cell, with nulls last in each case.
    """
    sort_key = F.struct(
        F.isnull("vote_count"),
        F.bitwise_not("vote_count"),
        F.negative("vote_average"),
        F.isnull("year"),
        F.negative("year"),
        F.isnull("title"),
        "title",
        F.isnull("genres"),
        "genres",
        "year",
        "vote_average",
        "vote_count",
    )
    return (
        _parse_movie_columns(raw_movies)
        .filter(F.isnotnull("movieId"))
        .groupBy("movieId")
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("source_rows"))
        .select(
            "movieId",
            "kept.title",
            "kept.year",
            _parse_genre_names("kept.genres").alias("genres"),
            "kept.vote_average",
            "kept.vote_count",
            "source_rows",
        )
    )


def find_duplicate_listings(movies: DataFrame) -> DataFrame:
    """Find movies sharing a title key and year, with the group's minimum id as `group_id`. Expects one row per movie."""
    listings = materialize(
        movies.select("movieId", name_key("title").alias("title_key"), "year").filter(
            (F.col("title_key") != "") & F.isnotnull("year")
        )
    )
    duplicate_groups = (
        listings.groupBy("title_key", "year")
        .agg(F.min("movieId").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return join_summary(listings, duplicate_groups, ["title_key", "year"]).select(
        *listings.columns, "group_id", "group_size"
    )


def genre_vocabulary(raw_movies: DataFrame) -> DataFrame:
    """Count the occurrences and spelling variants of each (genre id, name) pair in the export."""
    return (
        raw_movies.select(F.inline(parse_record_list("genres", schemas.GENRE_FIELDS)))
        .groupBy("id", "name")
        .count()
        .groupBy(F.col("id").alias("genre_id"), capitalised("name").alias("genre"))
        .agg(
            F.sum("count").alias("entry_count"), F.count("name").alias("spelling_count")
        )
    )


def _parse_movie_columns(raw_movies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return typed rows with a valid vote average, leaving `genres` unparsed."""
    return raw_movies.select(
        *passthrough_cols,
        cells.parse_integer("id").alias("movieId"),
        "title",
        cells.parse_year("release_date").alias("year"),
        "genres",
        cells.parse_double("vote_average").alias("vote_average"),
        cells.parse_integer("vote_count").alias("vote_count"),
    ).filter(F.col("vote_average").between(LOWEST_VOTE, HIGHEST_VOTE))


def _parse_genre_names(genres_col: str) -> Column:
    return F.transform(
        parse_record_list(genres_col, {"name": "string"}),
        lambda genre: capitalised(genre["name"]),
    )
