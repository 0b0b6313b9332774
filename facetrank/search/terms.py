"""Parse user-entered comma-separated lists into normalized index keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.functions import keys
from facetrank.sources.literals import literal_table

NAME, GENRE = "name", "genre"
TERM_COLUMNS = ["term_kind", "term"]
DEFAULT_K = 10
MATCH_COUNT_COLUMNS = ["matched_names", "matched_genres", "matched_crew"]


@dataclass(frozen=True)
class Search:
    """The normalized keys of one search.

    Duplicate and unknown keys count as requested, but each key matches at most once.
    """

    name_keys: tuple[str, ...] = ()
    genre_keys: tuple[str, ...] = ()

    @classmethod
    def parse(
        cls, spark: SparkSession, names: str | None = None, genres: str | None = None
    ) -> Search:
        """Parse comma-separated names and genres with the same expressions that build the index keys."""
        raw_search = literal_table(
            spark, [(names, genres)], "names string, genres string"
        )
        return cls(
            *map(
                tuple,
                raw_search.select(
                    keys.name_keys("names"), keys.genre_keys("genres")
                ).first(),
            )
        )


def parse_search_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse `actors`, `genres` and `top_k` into `name_keys`, `genre_keys`, `n_names`, `n_genres` and `k`."""
    return requests.select(
        *passthrough_cols,
        keys.name_keys("actors").alias("name_keys"),
        keys.genre_keys("genres").alias("genre_keys"),
        F.size(keys.split_comma_list("actors")).alias("n_names"),
        F.size(keys.split_comma_list("genres")).alias("n_genres"),
        F.coalesce("top_k", F.lit(DEFAULT_K)).alias("k"),
    )


def logged_searches(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse a request log, deduplicating redelivered requests to one row per `query_id`."""
    deduplicated = requests.select(
        "query_id", *passthrough_cols, "actors", "genres", "top_k"
    ).distinct()
    return parse_search_requests(deduplicated, "query_id", *passthrough_cols)


def requested_terms() -> Column:
    """Return a parsed search's distinct names and genres as an array of (`term_kind`, `term`) structs."""

    def to_term_structs(kind: str, keys_col: str) -> Column:
        return F.transform(
            F.array_distinct(keys_col),
            lambda key: F.struct(F.lit(kind).alias("term_kind"), key.alias("term")),
        )

    return F.concat(
        to_term_structs(NAME, "name_keys"), to_term_structs(GENRE, "genre_keys")
    )


def match_counts() -> list[Column]:
    """Return the aggregate expressions that compute `MATCH_COUNT_COLUMNS` from a movie's matched postings."""
    kind = F.col("term_kind")
    from_crew = F.col("from_crew")
    conditions = [(kind == NAME) & ~from_crew, (kind == GENRE) & ~from_crew, from_crew]
    return [
        F.count_if(condition).alias(name)
        for condition, name in zip(conditions, MATCH_COUNT_COLUMNS)
    ]
