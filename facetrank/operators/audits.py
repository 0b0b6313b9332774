"""Data quality audits for malformed, dropped and orphaned records in the exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.functions import cells
from facetrank.functions.record_lists import parse_record_list
from facetrank.operators.credits import ACTOR, CREW, unpivot_credits, get_entry_fields
from facetrank.operators.movies import clean_movies
from facetrank.sources import csv_files
from facetrank.sources.literals import literal_table


def audit_deliveries(export_files: DataFrame) -> DataFrame:
    """Report total, short and long record counts and missing required columns for each delivered CSV file."""
    csv_texts = export_files.select(
        F.col("file_name").alias("file"), "file_kind", F.col("csv_text").alias("text")
    )
    return _audit_files(csv_files.parse_text_records(csv_texts))


def audit_folder(spark: SparkSession, path: str, file_kind: str) -> DataFrame:
    """Run the `audit_deliveries` checks on a folder of files of one kind. Spark does not list zero-byte files."""
    audit = _audit_files(
        csv_files.read_folder_records(spark, path).withColumn(
            "file_kind", F.lit(file_kind)
        )
    )
    return audit.withColumn("file_name", csv_files.file_name(spark, path, "file_name"))


def _audit_files(records: DataFrame) -> DataFrame:
    empty_array = F.array().cast("array<string>")
    required_cols = F.coalesce(
        *[
            F.when(F.col("file_kind") == kind, F.lit(list(names)))
            for kind, names in schemas.EXPORT_HEADERS.items()
        ],
        empty_array,
    )
    missing_cols = F.filter(
        required_cols,
        lambda name: ~F.array_contains(
            F.coalesce("header", empty_array), F.lower(name)
        ),
    )
    cell_count_diff = F.col("surplus")
    return (
        records.withColumn("surplus", F.array_size("cells") - F.array_size("header"))
        .groupBy("file", "file_kind", "header", "surplus")
        .agg(F.count_if(~F.col("is_header")).alias("records"))
        .groupBy("file", missing_cols.alias("missing_columns"))
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(F.when(cell_count_diff < 0, F.col("records")).otherwise(0)).alias(
                "short_records"
            ),
            F.sum(F.when(cell_count_diff > 0, F.col("records")).otherwise(0)).alias(
                "long_records"
            ),
        )
        .select(
            F.col("file").alias("file_name"),
            "record_count",
            "short_records",
            "long_records",
            "missing_columns",
        )
    )


def audit_dropped_credits(raw_credits: DataFrame) -> DataFrame:
    """Count the cast and crew cells and entries that are dropped, merged or kept when building Roles."""
    entries = (
        unpivot_credits(raw_credits)
        .select(
            "*",
            parse_record_list("cell", get_entry_fields(["character"])).alias("entries"),
        )
        .select(
            "movieId",
            "role",
            F.isnull("cell").alias("is_null"),
            F.isnull("entries").alias("is_unreadable"),
            "entries",
        )
        .select(
            "movieId",
            "role",
            "is_null",
            "is_unreadable",
            F.posexplode_outer("entries").alias("place", "entry"),
        )
    )
    status = (
        F.when(F.col("is_null"), "null_cell")
        .when(F.col("is_unreadable"), "unreadable_cell")
        .when(F.isnull("place"), "empty_cell")
        .when(F.isnull("movieId"), "bad_movie")
        .when(F.isnull("entry.id") | F.isnull("entry.name"), "bad_person")
        .otherwise("valid")
    )
    # Group by the Roles key, so each valid group is one Roles row and the cells are parsed only once.
    character = F.when(F.col("role") == ACTOR, F.col("entry.character"))
    group_counts = entries.groupBy(
        "role", status.alias("fate"), "movieId", "entry.id", character
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("cells"),
    )

    def count_with_status(*statuses: str) -> Column:
        return F.sum(F.when(F.col("fate").isin(*statuses), F.col("rows")).otherwise(0))

    valid_role_count = F.count_if(F.col("fate") == "valid")
    totals = group_counts.groupBy("role").agg(
        F.sum("cells").alias("cell_count"),
        count_with_status("null_cell").alias("null_cells"),
        count_with_status("unreadable_cell").alias("unreadable_cells"),
        count_with_status("empty_cell").alias("empty_cells"),
        count_with_status("bad_movie", "bad_person", "valid").alias("entry_count"),
        count_with_status("bad_movie").alias("bad_movie_entries"),
        count_with_status("bad_person").alias("bad_person_entries"),
        (count_with_status("valid") - valid_role_count).alias("merged_entries"),
        valid_role_count.alias("kept_roles"),
    )
    role_types = literal_table(
        raw_credits.sparkSession, [(ACTOR,), (CREW,)], "role string"
    )
    return role_types.join(totals, "role", "left").fillna(0)


def audit_list_formats(raw_movies: DataFrame, raw_credits: DataFrame) -> DataFrame:
    """Count the cells and entries of each list column by format: `missing`, `unreadable`, `plain` or `repaired`.

    `repaired` cells parse only after repair, so a plain JSON reader would silently drop their entries.
    """
    list_cells = raw_credits.unpivot(
        [], ["cast_list", "crew_list"], "list_column", "cell"
    ).union(raw_movies.select(F.lit("genres"), "genres"))
    id_schema = {"id": "bigint"}
    cell_format = (
        F.when(F.isnull("cell"), "missing")
        .when(F.isnull("entries"), "unreadable")
        .when(parse_record_list("cell", id_schema, repair=False).isNull(), "repaired")
        .otherwise("plain")
    )
    return (
        list_cells.withColumn(
            "entries", F.array_size(parse_record_list("cell", id_schema))
        )
        .groupBy("list_column", cell_format.alias("cell_format"))
        .agg(
            F.count("*").alias("cell_count"),
            F.zeroifnull(F.sum("entries")).alias("entry_count"),
        )
    )


def find_orphan_movie_ids(
    raw_movies: DataFrame, roles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Find movie ids that are credited or rated but missing from Movies, and movies that have no credits."""
    tables = {
        "raw_rows": raw_movies.select(cells.parse_integer("id").alias("movieId")),
        "movie_rows": clean_movies(raw_movies),
        "role_rows": roles,
        "rating_rows": ratings,
    }
    ids_by_source = [
        table.select("movieId", F.lit(name).alias("source"))
        for name, table in tables.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, ids_by_source)
        .groupBy("movieId")
        .agg(
            *[
                F.count(F.when(F.col("source") == name, F.col("movieId"))).alias(name)
                for name in tables
            ]
        )
    )
    movie_rows = F.col("movie_rows")
    role_rows = F.col("role_rows")
    rating_rows = F.col("rating_rows")
    problem = (
        F.when(movie_rows > 0, "no_credits")
        .when(F.col("raw_rows") > 0, "movie_rejected")
        .otherwise("movie_unknown")
    )
    return counts.filter(
        (F.least(movie_rows, role_rows) == 0)
        & (movie_rows + role_rows + rating_rows > 0)
    ).select("movieId", problem.alias("problem"), movie_rows, role_rows, rating_rows)
