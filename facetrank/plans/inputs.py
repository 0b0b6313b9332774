"""Access to the input tables in a data directory and the cleaned tables that most jobs start from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from facetrank.dataset.build import write_catalogue
from facetrank.dataset.store import Dataset
from facetrank.operators import credits, indexes
from facetrank.operators.movies import clean_movies, distinct_movies
from facetrank.operators.ratings import get_current_ratings
from facetrank.runtime import files, scratch
from facetrank.runtime.concurrency import ensure_parallelism
from facetrank.search.catalogue import Catalogue
from facetrank.search.terms import parse_search_requests, logged_searches
from facetrank.sources.inputs import read_input


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def raw_movies(self) -> DataFrame:
        return self._to_parse("raw_movies")

    def raw_credits(self) -> DataFrame:
        return self._to_parse("raw_credits")

    def raw_ratings(self) -> DataFrame:
        return self._to_parse("raw_ratings")

    def movies(self) -> DataFrame:
        return clean_movies(self.raw_movies())

    def distinct_movies(self) -> DataFrame:
        return distinct_movies(self.raw_movies())

    def genre_index(self) -> DataFrame:
        return indexes.genre_index(self.movies())

    def entries(self, *detail_fields: str) -> DataFrame:
        return credits.parse_credit_entries(self.raw_credits(), detail_fields)

    def roles(self) -> DataFrame:
        return credits.flatten_roles(self.raw_credits())

    def appearances(self) -> DataFrame:
        return credits.appearances(self.raw_credits())

    def ratings(self) -> DataFrame:
        return get_current_ratings(self.raw_ratings())

    def logged_searches(self, *passthrough_cols: str) -> DataFrame:
        return logged_searches(self.table("search_requests"), *passthrough_cols)

    def saved_searches(self) -> DataFrame:
        return parse_search_requests(self.table("saved_searches"), "search_id")

    def catalogue(self) -> Catalogue:
        return Catalogue.of(self.movies(), self.roles())

    def stored_catalogue(self, out_dir: str | None = None) -> Dataset:
        return write_catalogue(
            output_dataset(self.spark, out_dir), self.raw_movies(), self.raw_credits()
        )

    def _to_parse(self, name: str) -> DataFrame:
        return ensure_parallelism(self.table(name), "_metadata.row_index")


def output_dataset(spark: SparkSession, out_dir: str | None) -> Dataset:
    return Dataset(spark, output_path(spark, out_dir))


def output_path(spark: SparkSession, out_dir: str | None, *path_parts: str) -> str:
    """Return a path under `out_dir`, or under a new scratch directory if `out_dir` is not set."""
    return files.join(out_dir or scratch.new_scratch_path(spark, "output"), *path_parts)
