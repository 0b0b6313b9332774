"""Analyses of standing searches, a small set of saved queries that is rerun after each build.

All functions take keyed searches with a unique `search_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.operators.indexes import genre_pairs
from facetrank.operators.skew import join_summary, top_k_per_group
from facetrank.runtime.concurrency import ensure_parallelism, run_concurrently
from facetrank.runtime.scratch import materialize
from facetrank.search import scoring
from facetrank.search.batch import DISPLAY_COLUMNS, Ranker
from facetrank.search.catalogue import Catalogue
from facetrank.search.matcher import count_shared_codes
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.strict import rank_strict_matches
from facetrank.search.terms import GENRE, NAME, TERM_COLUMNS, requested_terms

# The rank error of the quantile sketch is the number of candidates divided by this value.
_QUANTILE_ACCURACY = 2_000
_SEARCHES_PER_PASS = 1_000


def compute_strict_rankings(
    catalogue: Catalogue, searches: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return each search's top `k` among candidates matching all its terms, scaling scores over those candidates only."""
    strict_flags = {"all_names": F.lit(True), "all_genres": F.lit(True)}
    return rank_strict_matches(catalogue, searches.withColumns(strict_flags), weights)


def compare_with_standard_ranks(
    catalogue: Catalogue, searches: DataFrame, weights: Weights
) -> DataFrame:
    """Return each search's top `k` under weights of any sign, with their `standard_score` and best `standard_rank`.

    Standard ranks are computed only down to the lowest standard score among those results.
    """
    searches = searches.filter(F.col("k") > 0)
    scores = {"score": weights.score(), "standard_score": STANDARD_WEIGHTS.score()}
    scored = (
        _match_all_searches(catalogue, searches, *DISPLAY_COLUMNS)
        .withColumns(scores)
        .select("search_id", "k", *DISPLAY_COLUMNS, *scores)
    )
    ranked = top_k_per_group(
        scored,
        ["search_id"],
        scoring.result_order(),
        searches.agg(F.max("k")).first()[0] or 1,
    )
    results = materialize(ranked.filter(F.col("rank") <= F.col("k")))

    standard_score = F.round("standard_score", scoring.SCORE_DECIMALS)
    thresholds = materialize(
        results.groupBy("search_id").agg(F.min(standard_score).alias("lowest"))
    )
    candidates = scored.join(thresholds, "search_id").filter(
        standard_score >= F.col("lowest")
    )
    candidates = materialize(
        candidates.select("search_id", "movieId", standard_score.alias("score"))
    )
    standard_ranks = top_k_per_group(
        candidates,
        ["search_id"],
        [F.desc("score"), F.asc("movieId")],
        max(candidates.count(), 1),
    )
    best_ranks = standard_ranks.groupBy("search_id", "movieId").agg(
        F.min("rank").cast("bigint").alias("standard_rank")
    )
    return results.join(best_ranks, ["search_id", "movieId"])


def compute_genre_facets(catalogue: Catalogue, searches: DataFrame) -> DataFrame:
    """For each search, count the movies matching any of its names by genre, and flag the genres it already requests."""
    names = searches.select("search_id", F.explode("name_keys").alias("name_norm"))
    movies = (
        names.join(catalogue.actor_index, "name_norm")
        .select("search_id", "movieId")
        .distinct()
    )
    return (
        movies.join(genre_pairs(catalogue.genre_index), "movieId")
        .groupBy("search_id", "genre")
        .agg(F.count("*").alias("movie_count"))
        .join(searches, "search_id")
        .withColumn("is_requested", F.array_contains("genre_keys", F.col("genre")))
        .select("search_id", "genre", "movie_count", "is_requested")
    )


def run_weight_ablation(
    catalogue: Catalogue, searches: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Rank each search with the full `weights`, and again with each component `dropped` in turn."""
    variants = {
        "none": weights,
        **{component: weights.without(component) for component in scoring.COMPONENTS},
    }
    dropped = F.get(F.lit(list(variants)), "weighting").alias("dropped")
    return (
        Ranker(catalogue, *variants.values())
        .rank(searches)
        .select("search_id", dropped, "rank", "score", "movieId")
    )


def compute_rank_shift(
    old_catalogue: Catalogue,
    new_catalogue: Catalogue,
    searches: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Return each movie in a search's top `k` in either catalogue, with its best `old_rank` and `new_rank`."""
    # Compute the keys once for both rankings. For a literal table, Spark evaluates them during planning, which is not thread-safe.
    searches = materialize(searches)

    def rank_catalogue(catalogue: Catalogue, rank_col: str) -> DataFrame:
        # Filter the name indexes first: the ranker scans them several times, and these searches need few of the names.
        ranked = Ranker(catalogue.for_searches(searches), weights).rank(searches)
        return ranked.select("search_id", "movieId", F.col("rank").alias(rank_col))

    old_ranks, new_ranks = run_concurrently(
        searches.sparkSession,
        partial(rank_catalogue, old_catalogue, "old_rank"),
        partial(rank_catalogue, new_catalogue, "new_rank"),
    )
    return (
        old_ranks.unionByName(new_ranks, allowMissingColumns=True)
        .groupBy("search_id", "movieId")
        .agg(F.min("old_rank").alias("old_rank"), F.min("new_rank").alias("new_rank"))
    )


def estimate_score_quantiles(
    catalogue: Catalogue,
    searches: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Estimate the percentiles (`pct`) of each search's `score` over all candidates.

    Scores are aggregated map-side into one quantile sketch per search, so only the sketches are shuffled.
    """
    sketch = F.percentile_approx(
        weights.score(),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    quantiles = (
        _match_all_searches(catalogue, searches)
        .groupBy("search_id")
        .agg(sketch.alias("score"))
    )
    return quantiles.select(
        "search_id",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "score")),
    )


def _match_all_searches(
    catalogue: Catalogue, searches: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Pair every scaled candidate with every search. Eagerly counts the searches to form batches of about 1,000."""
    num_batches = searches.count() // _SEARCHES_PER_PASS + 1
    batches = [
        searches.filter(F.pmod(F.xxhash64("search_id"), num_batches) == batch_id)
        for batch_id in range(num_batches)
    ]
    return reduce(
        DataFrame.union,
        [_match_search_batch(catalogue, batch, passthrough_cols) for batch in batches],
    )


def _match_search_batch(
    catalogue: Catalogue, searches: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    def collect_terms(kind: str) -> Column:
        return F.collect_list(F.when(F.col("term_kind") == kind, F.col("term")))

    movie_terms = (
        catalogue.postings()
        .filter(~F.col("from_crew"))
        .join(searches.select(F.inline(requested_terms())), TERM_COLUMNS, "left_semi")
        .groupBy("movieId")
        .agg(
            collect_terms(NAME).alias("held_names"),
            collect_terms(GENRE).alias("held_genres"),
        )
    )
    all_searches = searches.agg(F.collect_list(F.struct(*searches.columns))).scalar()
    empty_array = F.array().cast("array<string>")
    candidate_cols = [
        *passthrough_cols,
        "rating_z",
        "recency",
        "held_names",
        "held_genres",
    ]
    candidates = join_summary(
        scoring.with_scaled_columns(catalogue.candidates),
        movie_terms,
        "movieId",
        "left",
    )
    return (
        ensure_parallelism(materialize(candidates.select(candidate_cols)))
        .withColumns(
            {
                column: F.coalesce(column, empty_array)
                for column in ("held_names", "held_genres")
            }
        )
        .withColumn("searches", all_searches)
        .select(*candidate_cols, F.inline("searches"))
        .withColumns(
            {
                "matched_names": count_shared_codes("held_names", "name_keys"),
                "matched_genres": count_shared_codes("held_genres", "genre_keys"),
            }
        )
    )
