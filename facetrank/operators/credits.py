"""Transform raw cast and crew lists into credits, roles and people."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.functions import cells
from facetrank.functions.aggregates import min_struct
from facetrank.functions.keys import capitalised, name_key
from facetrank.functions.record_lists import parse_record_list
from facetrank.runtime.scratch import materialize

ACTOR, CREW = "actor", "crew"
ROLE_KEY = ("movieId", "personId", "role", "character")

# Maps each optional credit column to its source field and the role it applies to (None for both).
_DETAIL_FIELDS = {
    "character": ("character", ACTOR),
    "job": ("job", CREW),
    "department": ("department", CREW),
    "billing_order": ("order", ACTOR),
    "cast_id": ("cast_id", ACTOR),
    "credit_id": ("credit_id", None),
    "gender": ("gender", None),
    "profile_path": ("profile_path", None),
}


def unpivot_credits(raw_credits: DataFrame) -> DataFrame:
    """Unpivot cast and crew into separate (`movieId`, `role`, `cell`) rows, so a malformed list cannot affect the other."""
    return raw_credits.select(
        cells.parse_integer("id").alias("movieId"), "cast_list", "crew_list"
    ).select(
        "movieId",
        F.stack(F.lit(2), F.lit(ACTOR), "cast_list", F.lit(CREW), "crew_list").alias(
            "role", "cell"
        ),
    )


def get_entry_fields(detail_cols: Iterable[str]) -> dict[str, str]:
    """Return the source field names and types for a credit's person id, name and `detail_cols`."""
    field_names = [
        "id",
        "name",
        *[_DETAIL_FIELDS[detail_col][0] for detail_col in detail_cols],
    ]
    return {field: schemas.CREDIT_FIELDS[field] for field in field_names}


def parse_credit_entries(
    raw_credits: DataFrame, detail_cols: Iterable[str] = tuple(_DETAIL_FIELDS)
) -> DataFrame:
    """Return one row per list entry that has a movie id, a person id and a name, without deduplicating.

    Only the requested `detail_cols` are parsed; the default is all of them.
    """
    detail_exprs = []
    for detail_col in detail_cols:
        field, required_role = _DETAIL_FIELDS[detail_col]
        value = (
            F.when(F.col("role") == required_role, F.col(field))
            if required_role
            else F.col(field)
        )
        detail_exprs.append(value.alias(detail_col))
    return (
        unpivot_credits(raw_credits)
        .filter(F.isnotnull("movieId"))
        .select(
            "movieId",
            "role",
            F.inline(parse_record_list("cell", get_entry_fields(detail_cols))),
        )
        .filter(F.isnotnull("id") & F.isnotnull("name"))
        .select(
            "movieId",
            F.col("id").alias("personId"),
            capitalised("name").alias("name"),
            "role",
            *detail_exprs,
        )
    )


def flatten_roles(raw_credits: DataFrame) -> DataFrame:
    """Return one row per movie, person, role and character. Distinct characters stay separate; crew jobs are merged.

    Keeps the minimum name and the minimum (job, department) pair.
    """
    return (
        parse_credit_entries(raw_credits, ("character", "job", "department"))
        .groupBy(*ROLE_KEY)
        .agg(F.min("name").alias("name"), min_struct("job", "department").alias("work"))
        .select(
            "movieId",
            "personId",
            "name",
            "role",
            "character",
            "work.job",
            "work.department",
        )
    )


def get_role_names(credit_entries: DataFrame) -> DataFrame:
    """Build the `flatten_roles` rows, without job and department, from already parsed entries."""
    return credit_entries.groupBy(*ROLE_KEY).agg(F.min("name").alias("name"))


def appearances(raw_credits: DataFrame) -> DataFrame:
    """Return the distinct (`personId`, `movieId`) pairs, which are the edges of the credit graph."""
    return (
        parse_credit_entries(raw_credits, ()).select("personId", "movieId").distinct()
    )


def people(roles: DataFrame) -> DataFrame:
    """Return one row per person with their minimum name and counts of distinct name keys and movies."""
    return roles.groupBy("personId").agg(
        F.min("name").alias("name"),
        F.count_distinct(name_key("name")).alias("name_count"),
        F.count_distinct("movieId").alias("movie_count"),
    )


def find_name_collisions(roles: DataFrame) -> DataFrame:
    """Find name keys shared by multiple people, and count the movies in which the name index merges them."""
    keyed_roles = materialize(
        roles.select(name_key("name").alias("name_norm"), "personId", "movieId").filter(
            F.col("name_norm") != ""
        )
    )
    collisions = (
        keyed_roles.select("name_norm", "personId")
        .distinct()
        .groupBy("name_norm")
        .agg(F.sort_array(F.collect_list("personId")).alias("person_ids"))
        .filter(F.size("person_ids") > 1)
    )
    movie_counts = (
        keyed_roles.groupBy("name_norm", "movieId")
        .agg((F.min("personId") < F.max("personId")).alias("is_merged"))
        .groupBy("name_norm")
        .agg(
            F.count("*").alias("movie_count"),
            F.count_if("is_merged").alias("merged_movies"),
        )
    )
    return collisions.join(movie_counts, "name_norm")
