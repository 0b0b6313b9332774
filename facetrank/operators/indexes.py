"""Inverted indexes from genres and names to movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.functions.aggregates import min_struct
from facetrank.functions.keys import name_key
from facetrank.operators.credits import CREW


def genre_index(movies: DataFrame) -> DataFrame:
    """Return one row per listed genre, keeping duplicates. The genre is null for blank names and movies with no genres."""
    exploded = movies.select(F.explode_outer("genres").alias("genre"), "movieId")
    return exploded.withColumn("genre", F.nullif("genre", F.lit("")))


def actor_index(roles: DataFrame) -> DataFrame:
    """Return one row per name key and movie, covering both cast and crew."""
    return _build_name_index(roles, "character")


def crew_index(roles: DataFrame) -> DataFrame:
    """Return one row per name key and movie, for crew only. Every entry is also in the actor index."""
    return _build_name_index(roles.filter(F.col("role") == CREW), "job", "department")


def genre_pairs(index: DataFrame) -> DataFrame:
    """Drop nulls and duplicates from the genre index."""
    return index.filter(F.isnotnull("genre") & F.isnotnull("movieId")).distinct()


def collect_genre_sets(index: DataFrame) -> DataFrame:
    """Collect a sorted `genre_set` for each movie that has genres. Its size is bounded by the genre vocabulary."""
    return (
        index.filter(F.isnotnull("genre") & F.isnotnull("movieId"))
        .groupBy("movieId")
        .agg(F.sort_array(F.collect_set("genre")).alias("genre_set"))
    )


def _build_name_index(roles: DataFrame, *detail_cols: str) -> DataFrame:
    # The grouping keys match the sort order of the stored files, so the aggregation and the write can share one sort.
    return (
        roles.groupBy(name_key("name").alias("name_norm"), "movieId")
        .agg(min_struct(*detail_cols, "name").alias("kept"))
        .select(
            "kept.name",
            "name_norm",
            "movieId",
            *[f"kept.{detail_col}" for detail_col in detail_cols],
        )
    )
