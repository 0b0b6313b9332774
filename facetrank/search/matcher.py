"""Match a table of searches without joining each search to every movie it matches.

A single genre covers 40% of movies, so joining searches to the index would scale with searches times
movies. Terms are therefore handled in two ways:

* A *rare* term has a short posting list, which is joined to each search that contains the term.
* *Common* terms are looked up in combinations. Each distinct combination is resolved once, however
  many searches contain it, and callers immediately reduce its movies to a count or a top-k list.

The strategy for a term depends only on the length of its posting list and never affects the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.runtime.concurrency import ensure_parallelism
from facetrank.runtime.scratch import materialize
from facetrank.search.catalogue import Catalogue
from facetrank.search.terms import GENRE, NAME, TERM_COLUMNS, requested_terms

# The columns of a split search that determine the score of its common terms.
COMMON_TERM_COLUMNS = ["name_codes", "genre_codes", "n_names", "n_genres"]

# A term code's low bits hold a unique id. Its high bits hold the posting list length on a log scale.
_SERIAL_BITS = 55
_STEPS_PER_DOUBLING = 4
_MOVIES_PER_SALT = 2**16
_MAX_ENUMERATED_MEMBERS = 6
_TERM_SETS_TYPE = "array<struct<codes:array<bigint>,sign:bigint>>"


@dataclass(frozen=True)
class TermSplit:
    """Limits on a rare term's posting list length, and on a search's names or genres for full subset enumeration."""

    longest_rare_list: int = 100
    most_terms_listed_out: int = 5


class TermMatcher:
    """Assigns frequency-ordered codes to a catalogue's common terms and provides lookups based on them."""

    def __init__(self, catalogue: Catalogue, split: TermSplit | None = None):
        self._split = split or TermSplit()
        self._catalogue = catalogue
        frequency_bucket = F.ceil(_STEPS_PER_DOUBLING * F.log2("count"))
        self._common = materialize(
            catalogue.postings(repeats=True)
            .filter(~F.col("from_crew"))
            .groupBy(*TERM_COLUMNS)
            .count()
            .filter(F.col("count") > self._split.longest_rare_list)
            .select(
                *TERM_COLUMNS,
                (
                    F.shiftleft(frequency_bucket, _SERIAL_BITS)
                    + F.monotonically_increasing_id()
                ).alias("code"),
            )
        )

    def split_searches(self, searches: DataFrame, *group_cols: str) -> DataFrame:
        """Deduplicate keyed searches by `search_key` and `group_cols`, keeping the largest `k`, and split their terms.

        Common terms go in `name_codes` and `genre_codes`, and all others in `rare_terms`.
        """
        terms = F.sort_array(
            F.collect_set(F.when(F.isnotnull("term"), F.struct("code", *TERM_COLUMNS)))
        )
        common_terms = F.filter("terms", lambda term: term["code"].isNotNull())

        def get_codes(kind: str) -> Column:
            return F.filter("common", lambda term: term["term_kind"] == kind)["code"]

        return (
            searches.withColumn("search_key", search_key())
            .select(
                "search_key",
                *group_cols,
                "n_names",
                "n_genres",
                "k",
                F.inline_outer(requested_terms()),
            )
            .join(self._common, TERM_COLUMNS, "left")
            .groupBy("search_key", *group_cols, "n_names", "n_genres")
            .agg(F.max("k").alias("k"), terms.alias("terms"))
            .withColumn("common", common_terms)
            .withColumns(
                {
                    "name_codes": get_codes(NAME),
                    "genre_codes": get_codes(GENRE),
                    "rare_terms": F.array_except("terms", "common"),
                }
            )
            .drop("terms", "common")
        )

    def with_codes(self, movies: DataFrame) -> DataFrame:
        """Add `codes` for each movie's common terms, and `crew_codes` for the common names in its crew."""
        from_crew = F.col("from_crew")
        code = F.col("code")
        movie_codes = (
            self._catalogue.postings(repeats=True)
            .join(self._common, TERM_COLUMNS)
            .groupBy("movieId")
            .agg(
                F.collect_set(F.when(~from_crew, code)).alias("codes"),
                F.collect_set(F.when(from_crew, code)).alias("crew_codes"),
            )
        )
        empty_array = F.array().cast("array<bigint>")
        return movies.join(movie_codes, "movieId", "left").withColumns(
            {
                column: F.coalesce(column, empty_array)
                for column in ("codes", "crew_codes")
            }
        )

    def with_combinations(self, searches: DataFrame) -> DataFrame:
        """Explode each split search into one row per `combination` of its common terms that a movie could match exactly.

        Over the combinations a movie contains, `sign` sums to 1 if it matches no term and to 0 otherwise.
        The same holds for names or genres alone, so movies can be counted by inclusion-exclusion.
        """
        max_terms = self._split.most_terms_listed_out
        code_lists = searches.select(
            F.explode(F.array("name_codes", "genre_codes")).alias("list")
        )
        long_lists = code_lists.filter(F.size("list") > max_terms)
        observed_subsets = (
            None
            if long_lists.isEmpty()
            else materialize(self._held_sets(long_lists.distinct()))
        )
        for codes_col in ("name_codes", "genre_codes"):
            subsets = _all_subsets(F.col(codes_col))
            if observed_subsets is not None:
                searches = searches.join(
                    observed_subsets.toDF(codes_col, "held"), codes_col, "left"
                )
                subsets = F.when(F.size(codes_col) <= max_terms, subsets).otherwise(
                    F.col("held")
                )
            searches = searches.withColumn(f"of_{codes_col}", F.explode(subsets)).drop(
                "held"
            )
        names = F.col("of_name_codes")
        genres = F.col("of_genre_codes")
        combination_columns = {
            "combination": F.sort_array(F.concat(names.codes, genres.codes)),
            "sign": names.sign * genres.sign,
        }
        return searches.withColumns(combination_columns).drop(
            "of_name_codes", "of_genre_codes"
        )

    def holders(
        self,
        combinations: DataFrame,
        encoded_movies: DataFrame,
        *group_cols: str,
        tasks: int | None = None,
    ) -> DataFrame:
        """Join each `combination` to the movies containing all its terms, using its least frequent term as the join key.

        Long posting lists are salted in proportion to their length. The empty combination is always returned,
        with every movie. Callers that sort the result pass `tasks` to set the number of join partitions.
        """
        posting_count = F.pow(
            2, F.shiftright("code", _SERIAL_BITS) / _STEPS_PER_DOUBLING
        )
        num_salts = F.ceil(posting_count / _MOVIES_PER_SALT)
        keyed_combinations = combinations.filter(F.size("combination") > 0).withColumn(
            "code", F.get("combination", 0)
        )
        keyed_combinations = keyed_combinations.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        postings = (
            encoded_movies if tasks else ensure_parallelism(encoded_movies)
        ).withColumn("code", F.explode("codes"))
        postings = postings.withColumn("salt", F.pmod(F.xxhash64("movieId"), num_salts))
        if tasks:
            postings, keyed_combinations = (
                df.repartition(tasks, "code", "salt", *group_cols)
                for df in (postings, keyed_combinations)
            )
        # Unroll the per-term checks, because a higher-order function would disable codegen for the join.
        members = [F.get("combination", i) for i in range(1, _MAX_ENUMERATED_MEMBERS)]
        conditions = [
            member.isNull() | F.array_contains("codes", member) for member in members
        ]
        conditions.append(
            (F.size("combination") <= _MAX_ENUMERATED_MEMBERS)
            | (F.size(F.array_except("combination", "codes")) == 0)
        )
        matches = (
            postings.join(keyed_combinations, ["code", "salt", *group_cols])
            .filter(reduce(and_, conditions))
            .drop("code", "salt")
        )
        return matches.unionByName(
            encoded_movies.withColumn("combination", F.array().cast("array<bigint>"))
        )

    def rare_hits(self, split_searches: DataFrame) -> DataFrame:
        """Join each split search to the postings of its rare terms, dropping the `term` column."""
        terms = split_searches.select("*", F.inline("rare_terms")).drop(
            "rare_terms", "code"
        )
        return terms.join(self._catalogue.postings(), TERM_COLUMNS).drop("term")

    def _held_sets(self, code_lists: DataFrame) -> DataFrame:
        """Return each `list` of names or genres with the distinct subsets of it that occur in movies."""

        @F.udf(_TERM_SETS_TYPE, useArrow=True)
        def assign_signs(subsets):
            signs = {frozenset(): 1}
            for subset in sorted(
                (frozenset(map(int, codes)) for codes in subsets), key=len
            ):
                signs[subset] = -sum(
                    sign for other, sign in signs.items() if other < subset
                )
            return [
                {"codes": sorted(subset), "sign": sign}
                for subset, sign in signs.items()
            ]

        members = code_lists.withColumn("code", F.explode("list"))
        movie_codes = (
            self._catalogue.postings(repeats=True)
            .join(self._common.join(members, "code", "left_semi"), TERM_COLUMNS)
            .groupBy("movieId", "term_kind")
            .agg(F.sort_array(F.collect_set("code")).alias("held"))
        )
        overlaps = (
            movie_codes.select("held")
            .distinct()
            .withColumn("code", F.explode("held"))
            .join(members, "code")
        )
        subsets = overlaps.groupBy("list").agg(
            F.collect_set(F.array_intersect("held", "list")).alias("sets")
        )
        return subsets.select("list", assign_signs("sets").alias("held"))


def search_key(
    names: Column | str = "name_keys", genres: Column | str = "genre_keys"
) -> Column:
    """Return a hash of a keyed search's terms that is independent of term order and `k`."""
    return F.unhex(
        F.sha1(F.to_json(F.array(F.sort_array(names), F.sort_array(genres))))
    )


def with_common_matches(matches: DataFrame) -> DataFrame:
    """Add the common-term matches between an encoded movie and a split search to the rare-term match counts."""
    return matches.withColumns(
        {
            "matched_names": F.col("matched_names")
            + count_shared_codes("codes", "name_codes"),
            "matched_genres": F.col("matched_genres")
            + count_shared_codes("codes", "genre_codes"),
            "matched_crew": F.col("matched_crew")
            + count_shared_codes("crew_codes", "name_codes"),
        }
    )


def count_shared_codes(left_col: str, right_col: str) -> Column:
    """Count the codes present in both array columns."""
    return F.size(F.array_intersect(left_col, right_col))


def _all_subsets(codes: Column) -> Column:
    def build_subset(mask: Column) -> Column:
        selected_codes = F.filter(codes, lambda _, i: F.bit_get(mask, i) == 1)
        return F.struct(selected_codes, 1 - 2 * (F.bit_count(mask) % 2))

    return F.transform(
        F.sequence(F.lit(0), F.pow(2, F.size(codes)).cast("int") - 1), build_subset
    ).cast(_TERM_SETS_TYPE)
