"""Point-in-time ranking: rank each search against the catalogue as of its request time.

A *state* is a version of a movie, valid between two changes to its record or credits. States are
indexed and matched like movies, and each search is joined to the states valid at its request time.
Rating and year statistics are running sums over the changes. They shift every movie's merit slightly,
so candidates are pruned using merit bounds: a row is dropped only if enough rows that are valid for
the whole period outrank it throughout.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.operators import indexes, updates
from facetrank.operators.credits import flatten_roles
from facetrank.operators.skew import look_up, top_k_per_group
from facetrank.operators.timelines import interval_join, with_running_aggregates
from facetrank.runtime.concurrency import tasks_for, run_concurrently
from facetrank.runtime.scratch import materialize, materialize_all
from facetrank.search import scoring
from facetrank.search.batch import TIE_MARGIN, validate_weights
from facetrank.search.catalogue import Catalogue
from facetrank.search.matcher import (
    COMMON_TERM_COLUMNS,
    TermMatcher,
    search_key,
    with_common_matches,
)
from facetrank.search.scoring import STANDARD_WEIGHTS, Weights
from facetrank.search.terms import match_counts

# A row's `version` is its update timestamp, or this sentinel for rows from the initial build.
_INITIAL_VERSION = -(2**62)
_MAX_VOTE = 10.0
# Votes are summed as integer multiples of this unit, so subtracting one leaves no rounding error.
_VOTE_UNIT = 1e-12
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
_OTHER_YEARS = -1
_MAX_PERIODS = 1024


@dataclass(frozen=True)
class CatalogueHistory:
    """Every `version` of the movie rows and both name indexes, plus a per-movie change log in `changes`."""

    movies: DataFrame
    actor_index: DataFrame
    crew_index: DataFrame
    changes: DataFrame

    @classmethod
    def of(
        cls,
        movies: DataFrame,
        actor_index: DataFrame,
        crew_index: DataFrame,
        movie_updates: DataFrame,
        credit_updates: DataFrame,
    ) -> CatalogueHistory:
        def union_versions(base: DataFrame, updated: DataFrame) -> DataFrame:
            return base.withColumn("version", F.lit(_INITIAL_VERSION)).unionByName(
                updated.select(*base.columns, "version")
            )

        version = F.unix_micros("changed_at")
        record_versions, credit_versions = materialize_all(
            updates.get_effective_updates(movie_updates).withColumn("version", version),
            updates.get_effective_updates(credit_updates).withColumns(
                {"version": version, "number": F.monotonically_increasing_id()}
            ),
        )
        # Index each credit update as a separate movie under a surrogate key, then restore its real id.
        roles = flatten_roles(
            credit_versions.withColumn("id", F.col("number").cast("string"))
        )
        id_mapping = credit_versions.select("number", "movieId", "version")
        actors, crew = (
            build_index(roles)
            .withColumnRenamed("movieId", "number")
            .join(id_mapping, "number")
            for build_index in (indexes.actor_index, indexes.crew_index)
        )
        changes = record_versions.select(
            "movieId", F.col("version").alias("record")
        ).unionByName(
            credit_versions.select("movieId", F.col("version").alias("credits")),
            allowMissingColumns=True,
        )
        movies = union_versions(
            movies.filter(F.isnotnull("movieId")),
            updates.parse_movie_updates(record_versions, "version"),
        )
        return cls(
            movies,
            union_versions(actor_index, actors),
            union_versions(crew_index, crew),
            changes,
        )


def rank_as_of(
    history: CatalogueHistory, searches: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return each keyed search's top `k` candidates as of its `requested_at`, ignoring later updates.

    Searches must have a unique `query_id`. The result is equivalent to rebuilding the dataset for each search.
    """
    validate_weights(weights)
    key_columns = {"moment": F.unix_micros("requested_at"), "search_key": search_key()}
    searches = materialize(searches.filter(F.col("k") > 0).withColumns(key_columns))
    start_ts, end_ts, max_k = (
        searches.agg(F.min("moment"), F.max("moment"), F.max("k")).fillna(1).first()
    )

    states = materialize(_build_movie_states(history, start_ts, end_ts))
    catalogue = _build_state_catalogue(states, history)
    matcher, stats = run_concurrently(
        searches.sparkSession,
        lambda: TermMatcher(catalogue),
        lambda: materialize(
            _compute_scaling_stats(
                catalogue.movies, searches.select("moment").distinct(), start_ts, end_ts
            )
        ),
    )
    candidates = matcher.with_codes(catalogue.movies).withColumnsRenamed(
        {"movieId": "state", "real_id": "movieId"}
    )
    candidates = top_k_per_group(
        candidates, ["state", "vote_average", "year"], scoring.tie_breakers(), max_k
    ).drop("rank", "genres")
    candidates, split_searches = materialize_all(
        candidates, matcher.split_searches(searches)
    )
    encoded_searches = searches.join(
        split_searches.select("search_key", "name_codes", "genre_codes"), "search_key"
    )

    rare_hits = matcher.rare_hits(split_searches).select(
        "search_key", F.col("movieId").alias("state"), "term_kind", "from_crew"
    )
    request_times = searches.select("query_id", "search_key", "moment")
    rare_matches, common_matches = run_concurrently(
        searches.sparkSession,
        lambda: interval_join(
            request_times, rare_hits.join(states, "state"), ["search_key"]
        ),
        lambda: _shortlist_candidates(
            matcher,
            encoded_searches,
            candidates,
            stats,
            _choose_period_starts(states, start_ts),
            weights,
            max_k,
        ),
    )
    all_hits = rare_matches.unionByName(
        common_matches.select("query_id", "state"), allowMissingColumns=True
    )
    all_hits = materialize(
        all_hits.select("query_id", "state", "term_kind", "from_crew")
    )
    num_partitions = tasks_for(searches.sparkSession, all_hits.count())
    hit_counts = (
        all_hits.repartition(num_partitions, "query_id")
        .groupBy("query_id", "state")
        .agg(*match_counts())
    )
    matches = look_up(hit_counts, candidates, "state").repartition(
        num_partitions, "query_id"
    )
    matches = matches.join(encoded_searches.join(stats, "moment"), "query_id")
    scaled = with_common_matches(matches).withColumns(scoring.scaled_columns())
    ranked = top_k_per_group(
        scaled.withColumn("score", weights.score()),
        ["query_id"],
        scoring.result_order(),
        max_k,
    )
    return ranked.filter(F.col("rank") <= F.col("k"))


def _build_movie_states(
    history: CatalogueHistory, start_ts: int, end_ts: int
) -> DataFrame:
    """Build each movie's states in the time range: its `record` and `credits` versions, valid over [`since`, `until`)."""
    initial_versions = history.movies.select(
        "movieId",
        F.lit(_INITIAL_VERSION).alias("record"),
        F.lit(_INITIAL_VERSION).alias("credits"),
    )
    changes = history.changes.union(initial_versions).withColumn(
        "since", F.greatest("record", "credits", F.lit(start_ts))
    )
    latest_versions = [F.max(column).alias(column) for column in ("record", "credits")]
    changes = (
        changes.filter(F.col("since") <= end_ts)
        .groupBy("movieId", "since")
        .agg(*latest_versions)
    )
    states = with_running_aggregates(
        changes,
        ["movieId"],
        F.col("since"),
        record=("max", "record"),
        credits=("max", "credits"),
    )
    states = with_running_aggregates(
        materialize(states),
        ["movieId"],
        -F.col("since"),
        inclusive=False,
        until=("min", "since"),
    )
    return states.withColumns(
        {
            "until": F.coalesce("until", F.lit(end_ts + 1)),
            "state": F.monotonically_increasing_id(),
        }
    )


def _build_state_catalogue(states: DataFrame, history: CatalogueHistory) -> Catalogue:
    """Build a catalogue that treats each state as a separate movie."""

    def key_by_state(df: DataFrame, version_col: str) -> DataFrame:
        state_versions = states.select(
            "movieId", F.col(version_col).alias("version"), "state", "since", "until"
        )
        return df.join(state_versions, ["movieId", "version"]).withColumnsRenamed(
            {"movieId": "real_id", "state": "movieId"}
        )

    name_indexes = [
        key_by_state(index, "credits").select("name_norm", "movieId")
        for index in (history.actor_index, history.crew_index)
    ]
    movies, actor_index, crew_index = materialize_all(
        key_by_state(history.movies, "record"), *name_indexes
    )
    return Catalogue(movies, indexes.genre_index(movies), actor_index, crew_index)


def _compute_scaling_stats(
    movies: DataFrame, request_times: DataFrame, start_ts: int, end_ts: int
) -> DataFrame:
    """Compute the `scale` statistics over the rows valid at each `moment`.

    Only years outside the range of the always-valid rows can change the minimum or maximum year, so each
    is counted separately. There are usually none, and four-digit years limit them to 10,000.
    """
    always_valid = movies.filter(
        (F.col("since") == start_ts) & (F.col("until") > end_ts)
    )
    base_min_year, base_max_year = map(
        F.lit, always_valid.agg(F.min("year"), F.max("year")).first()
    )
    is_out_of_range = F.isnotnull("year") & ~F.col("year").between(
        base_min_year, base_max_year
    ).eqNullSafe(True)
    movies = movies.withColumn(
        "outer", F.when(is_out_of_range, F.col("year")).otherwise(_OTHER_YEARS)
    )
    year_buckets = F.lit(movies.agg(F.collect_set("outer")).first()[0]).cast(
        "array<int>"
    )

    sign = F.col("sign")
    vote = F.round(F.col("vote_average") / _VOTE_UNIT).cast("decimal(14, 0)")
    delta_exprs = {"n": sign, "total": sign * vote, "squares": sign * vote * vote}
    boundary_events = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "moment", "sign"
    )
    deltas = movies.select("outer", "vote_average", boundary_events).groupBy(
        "outer", "moment"
    )
    deltas = deltas.agg(
        *[
            F.sum(expr.cast(_INTEGER_DECIMAL_TYPE)).alias(name)
            for name, expr in delta_exprs.items()
        ]
    )
    probes = request_times.select(
        "moment", F.explode(year_buckets).alias("outer"), F.lit(True).alias("is_probe")
    )
    timeline = deltas.unionByName(probes, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        timeline,
        ["outer"],
        F.col("moment"),
        **{name: ("sum", name) for name in delta_exprs},
    ).filter("is_probe")

    active_year = F.when(
        (F.col("n") > 0) & (F.col("outer") != _OTHER_YEARS), F.col("outer")
    )
    first_year = F.least(F.min(active_year), base_min_year)
    last_year = F.greatest(F.max(active_year), base_max_year)
    n = F.nullif(F.sum("n"), F.lit(0))
    total = F.sum("total")
    sum_squares = F.sum("squares")
    # Centre the sum of squares on the floored mean, so identical votes have exactly zero deviation.
    centre = F.floor(total / n).cast(_INTEGER_DECIMAL_TYPE)
    remainder = total - n * centre
    row_count = n.cast("double")
    centred_sum_squares = (sum_squares - centre * total - centre * remainder).cast(
        "double"
    )
    stats = F.struct(
        (total.cast("double") / row_count * _VOTE_UNIT).alias("mean"),
        (
            F.sqrt(
                centred_sum_squares / row_count
                - (remainder.cast("double") / row_count) ** 2
            )
            * _VOTE_UNIT
        ).alias("deviation"),
        first_year.alias("first_year"),
        (last_year - first_year).alias("year_span"),
    )
    return running_totals.groupBy("moment").agg(stats.alias("scale"))


def _choose_period_starts(states: DataFrame, start_ts: int) -> list[int]:
    """Choose timestamps that split a backlog into periods in which most movies are unchanged. Affects performance only."""
    changes = states.filter(F.col("since") > start_ts)
    num_changes, num_movies = states.agg(
        F.count_if(F.col("since") > start_ts), F.count_if(F.col("since") == start_ts)
    ).first()
    num_periods = min(ceil(2 * num_changes / max(num_movies, 1)), _MAX_PERIODS)
    quantiles = [period / num_periods for period in range(1, num_periods)]
    return (
        changes.agg(F.percentile_approx("since", quantiles)).first()[0]
        if quantiles
        else []
    )


def _shortlist_candidates(
    matcher: TermMatcher,
    searches: DataFrame,
    candidates: DataFrame,
    stats: DataFrame,
    period_starts: list[int],
    weights: Weights,
    max_k: int,
) -> DataFrame:
    """Join each search to the states that could reach its top `k` if its rare terms matched nothing."""

    def get_period_index(timestamp: Column) -> Column:
        return F.size(
            F.filter(
                F.lit(period_starts).cast("array<bigint>"),
                lambda start: start <= timestamp,
            )
        )

    periods = stats.groupBy(get_period_index(F.col("moment")).alias("period")).agg(
        *_merit_term_ranges(weights)
    )
    spans_period = (F.col("since") <= F.col("moments")[0]) & (
        F.col("until") > F.col("moments")[1]
    )
    candidates = candidates.withColumn(
        "period",
        F.explode(
            F.sequence(
                get_period_index(F.col("since")), get_period_index(F.col("until") - 1)
            )
        ),
    )
    candidates = (
        candidates.join(periods, "period")
        .withColumns({"lasts": spans_period, **_merit_bounds()})
        .drop(*periods.columns[1:])
    )

    # Bucket the shortlist sizes, so a search with a very large `k` does not enlarge the other shortlists.
    depth = F.least(F.pow(4, F.ceil(F.log(4.0, F.col("k") + 0.5))), F.lit(max_k)).cast(
        "int"
    )
    searches = searches.select(
        "query_id",
        "moment",
        *COMMON_TERM_COLUMNS,
        get_period_index(F.col("moment")).alias("period"),
        depth.alias("depth"),
    )
    search_combinations = materialize(
        matcher.with_combinations(searches).drop(*COMMON_TERM_COLUMNS)
    )
    group_keys = ["combination", "period"]
    shortlist_keys = ["combination", "period", "depth"]
    matches = materialize(
        matcher.holders(
            search_combinations.select("combination").distinct(),
            materialize(candidates),
        )
    )
    thresholds = top_k_per_group(
        matches.filter("lasts"), group_keys, [F.desc("least_merit")], max_k, "depth"
    )
    thresholds = thresholds.select(
        *shortlist_keys, (F.col("least_merit") - TIE_MARGIN).alias("floor")
    )
    shortlist_thresholds = materialize(
        search_combinations.select(shortlist_keys)
        .distinct()
        .join(thresholds, shortlist_keys, "left")
    )
    eligible = matches.join(shortlist_thresholds, group_keys).filter(
        F.isnull("floor") | (F.col("most_merit") >= F.col("floor"))
    )

    # Rows with the same vote average and year always tie, so only those with the smallest ids can qualify.
    tie_keys = [*shortlist_keys, "vote_average", "tied_year"]
    eligible = eligible.withColumn("tied_year", F.coalesce("year", F.lit(_OTHER_YEARS)))
    cutoff_ids = top_k_per_group(
        eligible.filter("lasts"), tie_keys, [F.asc("movieId")], max_k
    ).filter(F.col("rank") == F.col("depth"))
    eligible = eligible.join(
        materialize(cutoff_ids.select(*tie_keys, F.col("movieId").alias("last_id"))),
        tie_keys,
        "left",
    )
    shortlisted = eligible.filter(
        F.isnull("last_id") | (F.col("movieId") <= F.col("last_id"))
    )
    return interval_join(
        search_combinations,
        shortlisted.select(*shortlist_keys, "state", "since", "until").distinct(),
        shortlist_keys,
    )


def _merit_term_ranges(weights: Weights) -> list[Column]:
    """Return [min, max] aggregates of the request time and of each time-varying merit term."""
    exprs = {
        "moments": F.col("moment"),
        "per_vote": F.zeroifnull(
            F.try_divide(F.lit(weights.rating_z), "scale.deviation")
        ),
        "per_year": F.zeroifnull(
            F.try_divide(F.lit(weights.recency), "scale.year_span")
        ),
        "first_years": F.col("scale.first_year"),
    }
    return [
        F.array(F.min(expr), F.max(expr)).alias(name) for name, expr in exprs.items()
    ]


def _merit_bounds() -> dict[str, Column]:
    """Bound a row's merit relative to a row with the maximum vote and no year, using `_merit_term_ranges`."""
    bound_indices = (0, 1)
    ratings = [
        (F.col("vote_average") - _MAX_VOTE) * F.col("per_vote")[i]
        for i in bound_indices
    ]
    year_offsets = [
        F.zeroifnull(F.col("year") - F.col("first_years")[i]) for i in bound_indices
    ]
    recencies = [
        offset * F.col("per_year")[i] for offset in year_offsets for i in bound_indices
    ]
    return {
        "least_merit": F.least(*ratings) + F.least(*recencies),
        "most_merit": F.greatest(*ratings) + F.greatest(*recencies),
    }
