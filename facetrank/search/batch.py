"""Exact top-k ranking for a batch of searches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.functions.keys import name_key
from facetrank.operators.credits import ACTOR
from facetrank.operators.skew import (
    join_summary,
    look_up,
    map_side_limit,
    top_k_per_group,
)
from facetrank.runtime.concurrency import tasks_for, run_concurrently
from facetrank.runtime.scratch import materialize
from facetrank.search import scoring
from facetrank.search.catalogue import Catalogue
from facetrank.search.matcher import (
    COMMON_TERM_COLUMNS,
    TermMatcher,
    TermSplit,
    search_key,
    count_shared_codes,
    with_common_matches,
)
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.terms import MATCH_COUNT_COLUMNS, match_counts

DISPLAY_COLUMNS = ["movieId", "title", "year", "vote_average", "vote_count"]

# `merit` values that differ by more than this cannot tie after scores are rounded.
TIE_MARGIN = 2 * 10.0**-scoring.SCORE_DECIMALS
_NEAR_TIE_COLUMN = "nearly_ties"


class PoolRanker:
    """Ranks the candidates in each search's `pool`, built with `weighted_score_columns` and `with_near_ties`.

    Movies that match the same terms are ordered by `merit`, the query-independent rating and recency
    component of the score. A top-k result therefore either matches a rare term or is in the top `k`
    by `merit` for its combination of common terms: any `k` movies ahead of it in that list would match
    at least as many terms and outrank it. Only these candidates are scored.
    """

    def __init__(self, matcher: TermMatcher, pools: DataFrame):
        self._matcher, self._candidates = matcher, pools
        self._prepared: DataFrame | None = None
        self._prepared_depth = 0

    def prepare(self, k: int) -> Self:
        """Precompute the candidates for reuse by later calls that request up to `k` results."""
        self._prepared, self._prepared_depth = self._rows(k), k
        return self

    @property
    def prepared_ids(self) -> DataFrame:
        """The `movieId` of each candidate row retained by `prepare`."""
        return self._prepared.select("movieId")

    def rank(self, searches: DataFrame, rows_per_movie: int | None = None) -> DataFrame:
        """Return the top `k` candidates for each keyed search, with their `rank`, `score` and match counts.

        Pass `rows_per_movie` if at most that many rows per movie id are needed. Rows beyond
        that limit may then be omitted.
        """
        # Rank searches with a very large k in a separate pass, so they do not inflate every other shortlist.
        k = F.col("k")
        is_large_k = k > map_side_limit(searches)
        k_filters = [(k > 0) & ~is_large_k, is_large_k]
        max_small_k, max_large_k = searches.agg(
            *[F.max(F.when(condition, k)) for condition in k_filters]
        ).first()
        ranked = self._rank(
            searches.filter(k_filters[0]), max_small_k or 1, rows_per_movie
        )
        return (
            ranked.union(
                self._rank(searches.filter(is_large_k), max_large_k, rows_per_movie)
            )
            if max_large_k
            else ranked
        )

    def _rank(
        self, searches: DataFrame, max_k: int, rows_per_movie: int | None
    ) -> DataFrame:
        spark = searches.sparkSession
        search_id = F.monotonically_increasing_id()
        split_searches, candidates = run_concurrently(
            spark,
            lambda: materialize(
                self._matcher.split_searches(searches, "pool").withColumn(
                    "search", search_id
                )
            ),
            lambda: self._rows(rows_per_movie or max_k),
        )
        # Each search has dozens of hits, so hits carry only the search id and its terms are joined back for ranking.
        hit_keys = ["search", "pool", "movieId"]
        rare_hits = self._matcher.rare_hits(split_searches).select(
            *hit_keys, "term_kind", "from_crew"
        )
        all_hits = materialize(
            rare_hits.unionByName(
                self._best_by_common_terms(split_searches, candidates, max_k),
                allowMissingColumns=True,
            )
        )
        num_partitions = tasks_for(spark, all_hits.count())
        hit_counts = (
            all_hits.repartition(num_partitions, "search")
            .groupBy(*hit_keys)
            .agg(*match_counts())
        )
        matches = (
            look_up(hit_counts, candidates, ["pool", "movieId"])
            .drop("pool")
            .repartition(num_partitions, "search")
        )
        top_matches = _select_top_k(
            with_common_matches(matches.join(split_searches, "search")),
            ["search"],
            max_k,
        )
        join_keys = ["search_key", "pool"]
        rankings = materialize(
            top_matches.select(
                *join_keys, "rank", "score", *DISPLAY_COLUMNS, *MATCH_COUNT_COLUMNS
            )
        )
        results = searches.withColumn("search_key", search_key()).join(
            rankings, join_keys
        )
        return results.filter(F.col("rank") <= F.col("k")).drop("search_key")

    def _rows(self, rows_per_movie: int) -> DataFrame:
        """Return candidates with term codes, pruning rows that cannot be in their movie id's top `rows_per_movie`."""
        if rows_per_movie <= self._prepared_depth:
            return self._prepared
        pruned_candidates = self._best_by_merit(
            self._candidates, "movieId", rows_per_movie, scoring.tie_breakers()
        ).drop("place")
        return materialize(self._matcher.with_codes(pruned_candidates))

    def _best_by_common_terms(
        self, split_searches: DataFrame, candidates: DataFrame, max_k: int
    ) -> DataFrame:
        """Return each search's top movies using only its common terms, computed once for equivalent searches."""
        group_keys = [*COMMON_TERM_COLUMNS, "pool"]
        shortlist_keys = ["combination", "pool"]
        combinations = self._matcher.with_combinations(
            split_searches.groupBy(*group_keys).agg(F.max("k").alias("k"))
        )
        num_partitions = tasks_for(
            split_searches.sparkSession,
            _estimate_shortlist_rows(split_searches, candidates),
        )
        matching_movies = self._matcher.holders(
            combinations.select(shortlist_keys).distinct(),
            candidates,
            "pool",
            tasks=num_partitions,
        )
        # Only movie ids are returned, so rows with the same id need no tie-breaker.
        shortlists = self._best_by_merit(
            matching_movies.drop(*DISPLAY_COLUMNS[1:], "crew_codes"),
            "combination",
            max_k,
            [F.asc("movieId")],
        )
        combinations = combinations.withColumns(
            {
                "matched_names": count_shared_codes("combination", "name_codes"),
                "matched_genres": count_shared_codes("combination", "genre_codes"),
                "other_codes": F.array_except(
                    F.concat("name_codes", "genre_codes"), "combination"
                ),
            }
        )
        # A movie can be on several shortlists per search. Keep the one that covers all its matched common terms.
        shortlisted = join_summary(combinations, shortlists, shortlist_keys).filter(
            (F.col("place") <= F.col("k")) & ~F.arrays_overlap("codes", "other_codes")
        )
        scored = shortlisted.select(
            *group_keys,
            "k",
            "movieId",
            F.round(_score(), scoring.SCORE_DECIMALS).alias("score"),
        )
        ranked = top_k_per_group(
            scored.repartition(num_partitions, *group_keys),
            group_keys,
            [F.desc("score"), F.asc("movieId")],
            max_k,
        )
        ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "movieId")))[
            "movieId"
        ]
        top_movies = (
            ranked.filter(F.col("rank") <= F.col("k"))
            .groupBy(*group_keys)
            .agg(ranked_ids.alias("best"))
        )
        top_k_ids = F.explode(F.slice("best", 1, F.col("k"))).alias("movieId")
        return join_summary(split_searches, top_movies, group_keys).select(
            "search", "pool", top_k_ids
        )

    def _best_by_merit(
        self, candidates: DataFrame, key: str, k: int, tie_breakers: Sequence[Column]
    ) -> DataFrame:
        """Return rows that can reach the top `k` per key and pool given equal matches, with their best `place`."""
        group_keys = [key, "pool"]
        top_candidates = top_k_per_group(
            candidates, group_keys, [F.desc("merit"), *tie_breakers], k, "place"
        )
        if _NEAR_TIE_COLUMN not in candidates.columns:
            return top_candidates
        # A row with slightly lower `merit` can tie after rounding and win on its id, so keep near ties too.
        top_candidates = materialize(top_candidates)
        cutoffs = top_candidates.filter(F.col("place") == k).select(
            *group_keys, (F.col("merit") - TIE_MARGIN).alias("floor")
        )
        near_ties = candidates.filter(_NEAR_TIE_COLUMN).join(
            cutoffs, group_keys, "left"
        )
        near_ties = near_ties.filter(
            F.isnull("floor") | (F.col("merit") >= F.col("floor"))
        ).drop("floor")
        top_near_ties = top_k_per_group(
            near_ties, [*group_keys, "merit"], tie_breakers, k, "place"
        )
        return top_candidates.filter(~F.col(_NEAR_TIE_COLUMN)).unionByName(
            top_near_ties
        )


class Ranker(PoolRanker):
    """Ranks a batch of searches under each of the `weightings`, with the same results as running them individually."""

    def __init__(
        self,
        catalogue: Catalogue,
        *weightings: Weights,
        term_split: TermSplit | None = None,
    ):
        self._weightings = weightings or (STANDARD_WEIGHTS,)
        validate_weights(*weightings)
        matcher, pools = run_concurrently(
            catalogue.movies.sparkSession,
            lambda: TermMatcher(catalogue, term_split),
            lambda: _build_pool_per_weighting(catalogue.candidates, self._weightings),
        )
        super().__init__(matcher, pools)

    def rank(self, searches: DataFrame, rows_per_movie: int | None = None) -> DataFrame:
        """Return the rankings for all weightings, identified by a zero-based `weighting` index."""
        pooled_searches = searches.withColumn(
            "pool", F.explode(F.lit(list(range(len(self._weightings)))))
        )
        return (
            super()
            .rank(pooled_searches, rows_per_movie)
            .withColumnRenamed("pool", "weighting")
        )


def validate_weights(*weightings: Weights) -> None:
    if any(min(weights.name_match, weights.genre_match) < 0 for weights in weightings):
        raise ValueError(
            "Ranking a table of searches needs match weights that are not negative."
        )


def weighted_score_columns(weights: Weights) -> list[Column]:
    """Return the scoring columns that a pool stores for each scaled candidate alongside `DISPLAY_COLUMNS`."""
    return [
        F.lit(float(weights.name_match)).alias("name_weight"),
        F.lit(float(weights.genre_match)).alias("genre_weight"),
        weights.merit().alias("merit"),
    ]


def with_near_ties(pools: DataFrame) -> DataFrame:
    """Flag rows whose `merit` may nearly tie with a higher value in their pool. Omit the flag if there are none.

    Near ties fall in the same or adjacent buckets of width `TIE_MARGIN`.
    """
    bucket = F.floor(F.col("merit") / TIE_MARGIN)
    bucketed = pools.select(
        "pool", "merit", F.explode(F.array(bucket, bucket + 1)).alias("cell")
    )
    bucket_flags = bucketed.groupBy("pool", "cell").agg(
        (F.max("merit") > F.min("merit")).alias(_NEAR_TIE_COLUMN)
    )
    near_tie_buckets = materialize(bucket_flags.filter(_NEAR_TIE_COLUMN))
    if near_tie_buckets.isEmpty():
        return pools
    flagged = pools.withColumn("cell", bucket + 1).join(
        near_tie_buckets, ["pool", "cell"], "left"
    )
    return flagged.drop("cell").fillna(False, [_NEAR_TIE_COLUMN])


def with_cast_counts(results: DataFrame, roles: DataFrame) -> DataFrame:
    """Set `matched_actors` to the number of each result's `name_keys` found in the movie's cast."""
    results = materialize(results.drop("matched_actors"))
    join_keys = ["name_keys", "movieId"]
    cast = roles.filter(F.col("role") == ACTOR).select(
        "movieId", name_key("name").alias("name_norm")
    )
    requested_names = (
        results.select(join_keys)
        .distinct()
        .withColumn("name_norm", F.explode(F.array_distinct("name_keys")))
    )
    cast_matches = requested_names.join(cast, ["movieId", "name_norm"], "left_semi")
    counts = cast_matches.groupBy(*join_keys).agg(F.count("*").alias("matched_actors"))
    return join_summary(results, counts, join_keys, "left").fillna(
        0, ["matched_actors"]
    )


def _estimate_shortlist_rows(split_searches: DataFrame, candidates: DataFrame) -> int:
    """Estimate the number of rows sorted into shortlists or read from them, whichever is larger."""
    input_estimate = candidates.agg(F.sum(2 * F.size("codes") + 1).alias("rows"))
    search_groups = split_searches.groupBy(*COMMON_TERM_COLUMNS, "pool").agg(
        F.least(F.max("k"), F.lit(map_side_limit(split_searches))).alias("k")
    )
    output_estimate = search_groups.agg(
        F.sum(F.col("k") * (F.size("name_codes") + F.size("genre_codes") + 1))
    )
    return input_estimate.union(output_estimate).agg(F.max("rows")).first()[0] or 0


def _score() -> Column:
    return scoring.total_score(
        F.col("name_weight"), F.col("genre_weight"), F.col("merit")
    )


def _select_top_k(
    matches: DataFrame, group_keys: Sequence[str], max_k: int
) -> DataFrame:
    ranked = top_k_per_group(
        matches.withColumn("score", _score()), group_keys, scoring.result_order(), max_k
    )
    return ranked.filter(F.col("rank") <= F.col("k"))


def _build_pool_per_weighting(
    candidates: DataFrame, weightings: Sequence[Weights]
) -> DataFrame:
    # Inline the scaling statistics as literals so that every later job computes identical `merit` values.
    statistics = candidates.agg(scoring.scaling_stats()).first()["scale"].asDict()
    scale = F.struct(
        *[F.lit(value).cast("double").alias(name) for name, value in statistics.items()]
    )
    scaled = candidates.withColumn("scale", scale).withColumns(scoring.scaled_columns())
    pool_structs = [
        F.struct(F.lit(pool_id).alias("pool"), *weighted_score_columns(weights))
        for pool_id, weights in enumerate(weightings)
    ]
    return with_near_ties(
        scaled.select(*DISPLAY_COLUMNS, F.inline(F.array(*pool_structs)))
    )
