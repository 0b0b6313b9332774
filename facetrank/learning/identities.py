"""Entity resolution: merge the ids and name spellings of one person while keeping namesakes separate.

Ids are match candidates only if they share a blocking key: a name without accents, punctuation or middle
initials. A match also requires shared evidence, weighted by rarity, with a higher threshold for common
names. At least one piece of evidence must be strong, since unrelated people also share department, genre
and gender. An identity never has conflicting genders or portraits, even through transitive matches.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.functions.keys import name_key
from facetrank.graph.components import find_connected_components
from facetrank.operators.indexes import collect_genre_sets
from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize, materialize_all

ENTRY_DETAIL_FIELDS = ("job", "department", "gender", "profile_path")

_STRONG_EVIDENCE_KINDS = ("portrait", "movie", "director")
# Evidence shared by one in 2^n people is worth n bits. A placeholder portrait or ubiquitous director is not strong.
_STRONG_EVIDENCE_BITS = 4.0
# Evidence required when only two ids share a name. Each doubling of the other candidates adds one bit.
_MATCH_THRESHOLD_BITS = 8.0
# A small catalogue is treated as a sample from a population of at least this many people.
_MIN_POPULATION = 1000
_IDENTITY_ATTRIBUTES = ("gender", "portrait")
_UNKNOWN_GENDER = 0

# Accented Latin letters and their unaccented equivalents.
_ACCENTED_CHARS = "".join(
    letter
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_CHARS
)


def name_blocking_key(key: Column | str) -> Column:
    """Strip accents, punctuation and middle initials from a name key: `maëlvi r. o'tarn` becomes `maelvi otarn`."""
    unaccented = F.regexp_replace(
        F.translate(key, _ACCENTED_CHARS, _UNACCENTED_CHARS), r"[\u0300-\u036f'’]", ""
    )
    words = F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.regexp_replace(words, r" \p{Ll}(?= )", "")


def resolve_identities(entries: DataFrame, genre_index: DataFrame) -> DataFrame:
    """Resolve credit entries that have the `ENTRY_DETAIL_FIELDS`, returning one row per person id and spelling.

    `identity_id` is the identity's smallest person id and `identity_name` is its most frequent name.
    `movie_count` covers all of its ids. `evidence` lists what matched this id to a more popular one.
    """
    entries = materialize(entries.withColumn("name_norm", name_key("name")))
    spellings, persons = materialize_all(
        entries.groupBy("personId", "name_norm").agg(
            F.count("*").alias("uses"), _most_frequent("name")
        ),
        entries.groupBy("personId").agg(
            F.count("*").alias("credits"),
            F.max(F.nullif("gender", F.lit(_UNKNOWN_GENDER))).alias("gender"),
            F.min(F.nullif("profile_path", F.lit(""))).alias("portrait"),
        ),
    )
    evidence = _extract_evidence(entries, persons, genre_index)
    matches, identities = _resolve_cluster_conflicts(
        materialize(
            _match_candidates(_find_match_candidates(spellings, persons), evidence)
        ),
        persons,
    )

    def add_identity_id(df: DataFrame) -> DataFrame:
        joined = df.join(identities, "personId", "left")
        return joined.withColumn("identity_id", F.coalesce("identity_id", "personId"))

    canonical_names = (
        add_identity_id(spellings)
        .groupBy("identity_id")
        .agg(
            F.min(F.struct(F.col("name_norm") == "", F.negative("uses"), "name"))[
                "name"
            ].alias("identity_name")
        )
    )
    movie_counts = (
        add_identity_id(entries)
        .groupBy("identity_id")
        .agg(F.count_distinct("movieId").alias("movie_count"))
    )
    return (
        add_identity_id(spellings.join(matches, "personId", "left"))
        .join(canonical_names, "identity_id")
        .join(movie_counts, "identity_id")
        .select(
            "personId",
            "name_norm",
            "identity_id",
            "identity_name",
            "movie_count",
            "evidence",
        )
    )


def expand_aliases(roles: DataFrame, identities: DataFrame) -> DataFrame:
    """Add a copy of each role for every alias of its identity, so that an index lookup by any alias finds all roles."""
    identity_mapping = identities.select("personId", "identity_id").distinct()
    spellings = identities.select(
        "identity_id", F.col("name_norm").alias("name")
    ).distinct()
    aliased_roles = (
        roles.drop("name")
        .join(identity_mapping, "personId")
        .join(spellings, "identity_id")
    )
    return roles.union(aliased_roles.select(roles.columns))


def _most_frequent(column: str) -> Column:
    return F.mode(column, deterministic=True).alias(column)


def _find_match_candidates(spellings: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one row per person and blocking key shared with other ids, with the block size as `bearers`."""
    blocking_keys = (
        spellings.select("personId", name_blocking_key("name_norm").alias("loose"))
        .filter(F.col("loose") != "")
        .distinct()
    )
    shared_keys = (
        blocking_keys.groupBy("loose")
        .agg(F.count("*").alias("bearers"))
        .filter(F.col("bearers") > 1)
    )
    return join_summary(blocking_keys, shared_keys, "loose").join(persons, "personId")


def _popularity_sort_key() -> Column:
    """Build a sort key that ranks ids by credit count, breaking ties in favour of the smaller id."""
    return F.struct(
        "credits",
        F.bitwise_not("personId").alias("seniority"),
        "personId",
        *_IDENTITY_ATTRIBUTES,
    )


def _extract_evidence(
    entries: DataFrame, persons: DataFrame, genre_index: DataFrame
) -> DataFrame:
    """Return one row per person and distinct piece of evidence, with its `kind`, `value` and weight in `bits`."""
    directors = (
        entries.filter(F.col("job") == "Director")
        .groupBy("movieId")
        .agg(F.min("personId").alias("director"))
    )
    person_credits = entries.select(
        "personId", "movieId", F.coalesce("department", "role").alias("trade")
    )
    movies = directors.join(collect_genre_sets(genre_index), "movieId", "full")
    person_credits = join_summary(
        person_credits.join(persons, "personId"), movies, "movieId", "left"
    )

    def make_evidence(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))

    attribute_evidence = [
        make_evidence(kind, F.col(kind))
        for kind in ("portrait", "director", "trade", "gender")
    ]
    genre_evidence = F.transform(
        F.coalesce("genre_set", F.array().cast("array<string>")),
        lambda genre: make_evidence("genre", genre),
    )
    evidence_columns = F.inline(
        F.concat(
            F.array(make_evidence("movie", F.col("movieId")), *attribute_evidence),
            genre_evidence,
        )
    )
    evidence = materialize(
        person_credits.select("personId", evidence_columns)
        .filter(F.isnotnull("value"))
        .distinct()
    )
    population = max(persons.count(), _MIN_POPULATION)
    weights = evidence.groupBy("kind", "value").agg(
        F.log2(population / F.count("*")).alias("bits")
    )
    return join_summary(evidence, weights, ["kind", "value"])


def _match_candidates(candidates: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return each id that matches a more popular (`better_known`) id, with the supporting `evidence`.

    An id is compared only with the most popular id sharing each piece of evidence, never with its whole block.
    Evidence of the same kind is correlated, so only the rarest value of each kind is scored.
    """
    evidence_keys = ["loose", "kind", "value"]
    pair_keys = ["personId", "bearers", "better_known"]
    evidence = materialize(evidence.join(candidates, "personId"))
    most_popular = evidence.groupBy(*evidence_keys).agg(
        F.max(_popularity_sort_key()).alias("best")
    )
    compatibility_checks = [
        F.coalesce(F.col(attr) == F.col(f"best.{attr}"), F.lit(True))
        for attr in _IDENTITY_ATTRIBUTES
    ]
    is_strong = F.col("kind").isin(*_STRONG_EVIDENCE_KINDS) & (
        F.col("bits") >= _STRONG_EVIDENCE_BITS
    )
    margin = F.round(
        F.sum("bits") - _MATCH_THRESHOLD_BITS - F.log2(F.col("bearers") - 1), 9
    )
    return (
        join_summary(evidence, most_popular, evidence_keys)
        .withColumn("better_known", F.col("best.personId"))
        .filter(
            reduce(
                and_, compatibility_checks, F.col("personId") != F.col("better_known")
            )
        )
        .groupBy(*pair_keys, "kind")
        .agg(F.max("bits").alias("bits"))
        .groupBy(*pair_keys)
        .agg(
            margin.alias("margin"),
            F.max(is_strong).alias("is_specific"),
            F.collect_set("kind").alias("kinds"),
        )
        .filter(F.col("is_specific") & (F.col("margin") >= 0))
        .groupBy("personId")
        .agg(
            F.max(
                F.struct("margin", "better_known", F.sort_array("kinds").alias("kinds"))
            ).alias("link")
        )
        .select(
            "personId",
            "link.better_known",
            F.array_join("link.kinds", ", ").alias("evidence"),
        )
    )


def _resolve_cluster_conflicts(
    matches: DataFrame, persons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split clusters with conflicting attributes and return the remaining matches and each matched id's `identity_id`.

    A cluster takes each attribute from its most popular member with a non-null value. Members that differ are split off.
    """
    while True:
        edges = matches.select("personId", "better_known").toDF("node", "other")
        clusters = find_connected_components(
            edges.select(F.explode(F.array("node", "other")).alias("node")).distinct(),
            edges,
        )
        identities = materialize(
            clusters.select("node", "group_id").toDF("personId", "identity_id")
        )
        members = identities.join(persons, "personId")
        canonical_values = [
            F.max(F.when(F.isnotnull(attr), _popularity_sort_key()))[attr].alias(
                f"usual_{attr}"
            )
            for attr in _IDENTITY_ATTRIBUTES
        ]
        mismatches = [
            F.when(F.col(attr) != F.col(f"usual_{attr}"), attr)
            for attr in _IDENTITY_ATTRIBUTES
        ]
        members_with_canonical = join_summary(
            members,
            members.groupBy("identity_id").agg(*canonical_values),
            "identity_id",
        )
        conflicts = members_with_canonical.select(
            "personId", F.concat_ws(",", *mismatches).alias("dissent")
        )
        conflicts = materialize(conflicts.filter(F.col("dissent") != ""))
        if conflicts.isEmpty():
            return matches, identities
        flagged_matches = matches.join(conflicts, "personId", "left").join(
            conflicts.toDF("better_known", "other"), "better_known", "left"
        )
        matches = materialize(
            flagged_matches.filter(F.col("dissent").eqNullSafe(F.col("other"))).select(
                matches.columns
            )
        )
