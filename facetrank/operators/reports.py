"""Summaries of the catalogue by year, genre, movie, person and name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.functions.aggregates import stable_stddev_pop
from facetrank.operators.credits import ACTOR, CREW
from facetrank.operators.indexes import collect_genre_sets
from facetrank.operators.skew import join_summary, top_k_per_group
from facetrank.runtime.scratch import materialize


def summarize_by_year(movies: DataFrame) -> DataFrame:
    """Compute the row count, distinct movie count and mean vote average per release year."""
    return movies.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("movieId").alias("movie_count"),
        F.avg("vote_average").alias("mean_vote_average"),
    )


def compute_genre_decade_stats(movies: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Aggregate vote averages by genre and decade, with subtotals and a grand total. Expects one row per movie.

    A cube over exploded genres would count a movie once per genre in the subtotals, so each movie
    is exploded into an explicit list of grouping keys instead.
    """
    null_genre = F.lit(None).cast("string")
    null_decade = F.lit(None).cast("int")
    genres = F.coalesce("genre_set", F.array(null_genre))
    decade = F.col("year") - F.col("year") % 10

    def build_group_key(level: str, genre_col: Column, decade_col: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            genre_col.alias("genre"),
            decade_col.alias("decade"),
        )

    group_keys = F.concat(
        F.transform(
            genres, lambda genre: build_group_key("genre_decade", genre, decade)
        ),
        F.transform(genres, lambda genre: build_group_key("genre", genre, null_decade)),
        F.array(
            build_group_key("decade", null_genre, decade),
            build_group_key("total", null_genre, null_decade),
        ),
    )
    return (
        movies.join(collect_genre_sets(genre_index), "movieId", "left")
        .select("vote_average", F.inline(group_keys))
        .groupBy("level", "genre", "decade")
        .agg(
            F.count("*").alias("movie_count"),
            F.avg("vote_average").alias("mean_rating"),
            stable_stddev_pop("vote_average").alias("rating_stddev"),
        )
    )


def build_movie_cards(
    movies: DataFrame, credit_entries: DataFrame, top_cast_size: int = 5
) -> DataFrame:
    """Build a display record per movie with its `top_cast_size` top-billed actors, directors, and cast and crew sizes."""
    is_actor = F.col("role") == ACTOR
    movie_people = materialize(
        credit_entries.groupBy("movieId", "personId").agg(
            F.min("billing_order").alias("billing_order"),
            F.min(F.when(is_actor, F.col("name"))).alias("actor_name"),
            F.min(F.when(F.col("job") == "Director", F.col("name"))).alias(
                "director_name"
            ),
            F.max(~is_actor).alias("is_crew"),
        )
    )

    billing_order = [F.asc_nulls_last("billing_order"), F.asc("personId")]
    top_cast = (
        top_k_per_group(
            movie_people.filter(F.isnotnull("actor_name")),
            ["movieId"],
            billing_order,
            top_cast_size,
        )
        .groupBy("movieId")
        .agg(_collect_sorted_names("actor_name", "rank").alias("top_cast"))
    )
    credit_summary = movie_people.groupBy("movieId").agg(
        _collect_sorted_names("director_name", "personId").alias("directors"),
        F.count("actor_name").alias("cast_size"),
        F.count_if("is_crew").alias("crew_size"),
    )

    empty_array = F.array().cast("array<string>")
    return (
        movies.select("movieId", "title", "year", "genres")
        .join(top_cast, "movieId", "left")
        .join(credit_summary, "movieId", "left")
        .withColumns(
            {
                col_name: F.coalesce(col_name, empty_array)
                for col_name in ("top_cast", "directors")
            }
        )
        .fillna(0, ["cast_size", "crew_size"])
    )


def summarize_careers(
    credit_entries: DataFrame, movies: DataFrame, genre_index: DataFrame
) -> DataFrame:
    """Compute each person's movie counts, year range, mean rating and most frequent genre over known movies."""
    person_movies = credit_entries.groupBy("personId", "movieId").agg(
        F.max(F.col("role") == ACTOR).alias("acted"),
        F.max(F.col("role") == CREW).alias("crewed"),
    )
    movie_attributes = movies.select("movieId", "year", "vote_average").join(
        collect_genre_sets(genre_index), "movieId", "left"
    )
    filmography = materialize(
        join_summary(person_movies, movie_attributes, "movieId").drop("movieId")
    )

    career_stats = filmography.groupBy("personId").agg(
        F.count("*").alias("movie_count"),
        F.count_if("acted").alias("acted_count"),
        F.count_if("crewed").alias("crew_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("vote_average").alias("mean_rating"),
    )
    main_genres = (
        filmography.select("personId", F.explode("genre_set").alias("genre"))
        .groupBy("personId", "genre")
        .count()
        .groupBy("personId")
        .agg(F.min(F.struct(F.negative("count"), "genre"))["genre"].alias("main_genre"))
    )
    return career_stats.join(main_genres, "personId", "left")


def find_frequent_names(actor_index: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find names that account for at least `min_share` of the index's non-blank entries, with exact counts."""
    name_counts = materialize(
        actor_index.filter(F.col("name_norm") != "")
        .groupBy("name_norm")
        .agg(F.count("*").alias("movie_count"))
    )
    total_entries = name_counts.agg(F.sum("movie_count")).scalar()
    return name_counts.filter(F.col("movie_count") / total_entries >= min_share)


def _collect_sorted_names(name_col: str, order_col: str) -> Column:
    return F.sort_array(
        F.collect_list(F.when(F.isnotnull(name_col), F.struct(order_col, name_col)))
    )[name_col]
