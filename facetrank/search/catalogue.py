"""The tables and indexes used to serve searches."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.functions.keys import name_key
from facetrank.operators import indexes, updates
from facetrank.operators.credits import CREW, flatten_roles
from facetrank.runtime.scratch import materialize, materialize_all
from facetrank.search.terms import GENRE, NAME, TERM_COLUMNS
from facetrank.sources.literals import literal_table

_NAME_INDEX_COLUMNS = ["name_norm", "movieId"]


@dataclass(frozen=True)
class Catalogue:
    """The Movies table and its three indexes. The name indexes only need `name_norm` and `movieId`.

    If the actor index also has an `in_crew` column, the crew index must equal the rows where it is true.
    """

    movies: DataFrame
    genre_index: DataFrame
    actor_index: DataFrame
    crew_index: DataFrame

    @classmethod
    def of(cls, movies: DataFrame, roles: DataFrame | None = None) -> Catalogue:
        """Build a catalogue from cleaned movies and roles not stored as a dataset. Without roles, no names match."""
        if roles is None:
            movies = materialize(movies)
            name_index = literal_table(
                movies.sparkSession,
                [],
                "name_norm string, movieId bigint, in_crew boolean",
            )
        else:
            movies, name_index = materialize_all(
                movies, _build_combined_name_index(roles)
            )
        return cls(
            movies, indexes.genre_index(movies), *_resolve_name_indexes(name_index)
        )

    def updated(
        self, latest_movie_updates: DataFrame, latest_credit_updates: DataFrame
    ) -> Catalogue:
        """Return a catalogue with the latest movie and credit updates applied. Stored tables are not modified."""
        new_name_entries = _build_combined_name_index(
            flatten_roles(latest_credit_updates)
        )
        name_changes = zip(self._name_tables, _resolve_name_indexes(new_name_entries))
        movies, *name_indexes = materialize_all(
            updates.replace_rows(
                self.movies,
                latest_movie_updates,
                updates.parse_movie_updates(latest_movie_updates),
            ),
            *[
                updates.replace_rows(table, latest_credit_updates, new_rows)
                for table, new_rows in name_changes
            ],
        )
        return Catalogue(
            movies, indexes.genre_index(movies), *_resolve_name_indexes(*name_indexes)
        )

    def for_searches(self, searches: DataFrame) -> Catalogue:
        """Return a copy with the name indexes filtered to the searches' `name_keys`. Their results are unaffected."""
        requested_names = searches.select(F.explode("name_keys").alias("name_norm"))
        name_indexes = materialize_all(
            *[
                table.join(requested_names, "name_norm", "left_semi")
                for table in self._name_tables
            ]
        )
        return Catalogue(
            self.movies, self.genre_index, *_resolve_name_indexes(*name_indexes)
        )

    def naming(self, roles: DataFrame) -> Catalogue:
        """Return a copy with the name indexes rebuilt from `roles`."""
        name_index = _build_combined_name_index(roles)
        return replace(
            self, actor_index=name_index, crew_index=name_index.filter("in_crew")
        )

    @property
    def tables(self) -> tuple[DataFrame, ...]:
        return self.movies, self.genre_index, self.actor_index, self.crew_index

    @property
    def candidates(self) -> DataFrame:
        """The searchable movie rows: those with a non-null id, including duplicates."""
        return self.movies.filter(F.isnotnull("movieId"))

    def postings(self, repeats: bool = False) -> DataFrame:
        """Return one row per `term_kind`, `term` and `movieId`, plus a `from_crew` row for names in the crew.

        Set `repeats` to allow duplicates and nulls from the genre index, which avoids a shuffle.
        """

        def to_postings(
            index: DataFrame, term_kind: str, term_column: str, from_crew: bool = False
        ) -> DataFrame:
            return index.select(
                F.lit(term_kind), term_column, "movieId", F.lit(from_crew)
            )

        genres = self.genre_index if repeats else indexes.genre_pairs(self.genre_index)
        return (
            to_postings(self.actor_index, NAME, "name_norm")
            .union(to_postings(self.crew_index, NAME, "name_norm", from_crew=True))
            .union(to_postings(genres, GENRE, "genre"))
            .toDF(*TERM_COLUMNS, "movieId", "from_crew")
        )

    @property
    def _name_tables(self) -> list[DataFrame]:
        """The combined name index if available, otherwise the separate actor and crew indexes."""
        if "in_crew" in self.actor_index.columns:
            return [self.actor_index.select(*_NAME_INDEX_COLUMNS, "in_crew")]
        return [
            self.actor_index.select(_NAME_INDEX_COLUMNS),
            self.crew_index.select(_NAME_INDEX_COLUMNS),
        ]


def _resolve_name_indexes(
    name_index: DataFrame, crew_index: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the actor and crew indexes from either one combined table or two separate tables."""
    return name_index, (
        name_index.filter("in_crew") if crew_index is None else crew_index
    )


def _build_combined_name_index(roles: DataFrame) -> DataFrame:
    """Build a single table for both name indexes, with crew entries flagged by `in_crew`."""
    grouped_roles = roles.groupBy(name_key("name").alias("name_norm"), "movieId")
    return grouped_roles.agg(F.max(F.col("role") == CREW).alias("in_crew"))
