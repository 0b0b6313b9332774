"""Tests that optimized batch search exactly matches brute-force scoring of every movie for every search."""

from __future__ import annotations

import random
from copy import copy
from dataclasses import replace
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from facetrank import Weights, schemas
from facetrank.operators.updates import get_latest_updates
from facetrank.search import shelves, standing
from facetrank.search.batch import Ranker
from facetrank.search.catalogue import Catalogue
from facetrank.search.counting import count_matches
from facetrank.search.live import CatalogueHistory, rank_as_of
from facetrank.search.matcher import TermMatcher, TermSplit
from facetrank.search.strict import rank_strict_matches
from facetrank.search.terms import parse_search_requests
from facetrank.sources.literals import literal_table
from tests import samples
from tests.support import assert_same_rows, settings, table

TERM_SPLITS = {
    "all rare": TermSplit(longest_rare_list=10**6),
    "all common": TermSplit(longest_rare_list=0),
    "mixed": TermSplit(longest_rare_list=12),
    "held sets only": TermSplit(longest_rare_list=0, most_terms_listed_out=1),
}


class SearchScenario:
    """A random catalogue with many ties and duplicate IDs, plus searches and a brute-force reference ranking."""

    def __init__(self, ratings: list[float]):
        rng = random.Random(3)
        names = [f"n{i}" for i in range(14)]
        genres = list("ABCDE")
        name_weights = [1 / (i + 1) for i in range(len(names))]
        self.movies = [
            (
                movie_id,
                f"t{i}",
                rng.choice([1990, 2000, 2020]),
                rng.sample(genres, rng.randrange(4)),
                rating,
                1,
            )
            for i, rating in enumerate(rng.choices(ratings, k=150))
            for movie_id in [rng.choice([0, rng.randrange(90), rng.randrange(90)])]
        ]
        self.roles = [
            (movie_id, name, rng.choice(["actor", "crew"]))
            for movie_id in range(95)
            for name in rng.choices(names, name_weights, k=3)
        ]
        self.searches = [
            (
                rng.choices(
                    [*names, "nobody"], [*name_weights, 0.2], k=rng.randrange(5)
                ),
                rng.choices([*genres, "Z"], k=rng.randrange(4)),
                rng.choice([0, 1, 2, 5]),
            )
            for _ in range(250)
        ] + [(names, genres, 4)]

    def catalogue(self, spark) -> Catalogue:
        roles_df = literal_table(
            spark, self.roles, "movieId bigint, name string, role string"
        )
        return Catalogue.of(literal_table(spark, self.movies, schemas.MOVIES), roles_df)

    def keyed(self, spark):
        search_rows = [
            (search_id, ",".join(names), ",".join(genres), k)
            for search_id, (names, genres, k) in enumerate(self.searches)
        ]
        return parse_search_requests(
            table(spark, "saved_searches", search_rows), "search_id"
        )

    def ranking(
        self, names: list[str], genres: list[str], weights: Weights
    ) -> list[tuple]:
        ratings = [movie[4] for movie in self.movies]
        mean, stddev = fmean(ratings), pstdev(ratings)
        scored = []
        for movie_id, title, year, _, rating, _ in self.movies:
            credits = {
                (name, role)
                for role_movie_id, name, role in self.roles
                if role_movie_id == movie_id and name in names
            }
            matched_names = len(dict(credits))
            matched_crew = sum(role == "crew" for _, role in credits)
            matched_genres = len(
                {genre for row in self.movies if row[0] == movie_id for genre in row[3]}
                & set(genres)
            )
            score = (
                weights.name_match * matched_names / max(len(names), 1)
                + weights.genre_match * matched_genres / max(len(genres), 1)
                + weights.rating_z * (rating - mean) / stddev
                + weights.recency * (year - 1990) / 30
            )
            scored.append(
                (score, movie_id, title, matched_names, matched_genres, matched_crew)
            )
        return sorted(scored, key=lambda row: (-round(row[0], 9), row[1], row[2]))

    def assert_ranked_exactly(
        self, spark, split: TermSplit, *weightings: Weights
    ) -> None:
        ranked_df = Ranker(self.catalogue(spark), *weightings, term_split=split).rank(
            self.keyed(spark)
        )
        expected = [
            (weighting_index, search_id, rank, *row)
            for weighting_index, weights in enumerate(weightings)
            for search_id, (names, genres, k) in enumerate(self.searches)
            for rank, row in enumerate(
                self.ranking(names, genres, weights)[:k], start=1
            )
        ]
        columns = ["weighting", "search_id", "rank", "score", "movieId", "title"]
        assert_same_rows(
            ranked_df.select(
                *columns, "matched_names", "matched_genres", "matched_crew"
            ),
            expected,
        )


@pytest.fixture(scope="module")
def world() -> SearchScenario:
    return SearchScenario([2.0, 5.5, 6.0, 9.0])


@pytest.mark.parametrize("split", TERM_SPLITS)
def test_rankings_match_brute_force(spark, world, split):
    world.assert_ranked_exactly(
        spark, TERM_SPLITS[split], Weights(), Weights(0.0, 2.0, -0.3, 0.0)
    )


def test_rounded_score_ties_are_broken_by_movie_id(spark):
    near_tie_scenario = SearchScenario([2.0, *[9.0 + step * 7e-9 for step in range(5)]])
    near_tie_scenario.assert_ranked_exactly(spark, TERM_SPLITS["mixed"], Weights())


def test_top_k_above_window_group_limit_threshold(spark, world):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 2}):
        world.assert_ranked_exactly(spark, TERM_SPLITS["mixed"], Weights())


def test_rejects_negative_match_weights(spark, world):
    with pytest.raises(ValueError, match="negative"):
        Ranker(world.catalogue(spark), Weights(name_match=-1))


@pytest.fixture
def winners(spark):
    """Return the latest movie and credit updates.

    The feeds delete movie 5, clear the credits of movie 7 and replace those of movie 0 with a
    duplicated update. Two updates have a null movie ID.
    """
    updated_at = samples.timestamp_at(0)
    credit_update = (
        1,
        updated_at,
        "0",
        "[{'id': 1, 'name': 'nobody'}]",
        "[{'id': 2, 'name': 'n3'}]",
    )
    movies_df = table(
        spark, "movie_updates", [(1, updated_at, True, "5"), (2, updated_at, True)]
    )
    credits_df = table(
        spark,
        "credit_updates",
        [credit_update, credit_update, (2, updated_at, "7"), (3, updated_at)],
    )
    return get_latest_updates(movies_df), get_latest_updates(credits_df)


@pytest.mark.parametrize(
    "apart", [False, True], ids=["one name table", "two name tables"]
)
def test_rank_shifts_match_brute_force(spark, world, winners, apart):
    before = copy(world)
    before.roles = [*world.roles, (None, "n0", "actor"), (3, None, "crew")]
    before.searches = [
        (["n0", "n3", "n3"], ["A"], 60),
        (["nobody"], [], 5),
        ([], ["B"], 3),
        (["n1"], [], 0),
    ]
    after = copy(before)
    after.movies = [row for row in before.movies if row[0] != 5]
    after.roles = [row for row in before.roles if row[0] not in (0, 7)] + [
        (0, "nobody", "actor"),
        (0, "n3", "crew"),
    ]
    expected = {}
    for version, scenario in enumerate([before, after]):
        for search_id, (names, genres, k) in enumerate(scenario.searches):
            for rank, row in enumerate(
                scenario.ranking(names, genres, Weights())[:k], start=1
            ):
                expected.setdefault((search_id, row[1]), {}).setdefault(version, rank)

    old_catalogue = before.catalogue(spark)
    if apart:
        old_catalogue = Catalogue(
            *[index_df.drop("in_crew") for index_df in old_catalogue.tables]
        )
    new_catalogue = old_catalogue.updated(*winners)
    expected_crew = {
        (name, movie_id) for movie_id, name, role in after.roles if role == "crew"
    }
    assert_same_rows(
        new_catalogue.crew_index.select("name_norm", "movieId"), expected_crew
    )
    shifts_df = standing.compute_rank_shift(
        old_catalogue, new_catalogue, before.keyed(spark)
    )
    assert_same_rows(
        shifts_df,
        [(*key, ranks.get(0), ranks.get(1)) for key, ranks in expected.items()],
    )


def test_name_index_is_scanned_once_for_update_and_once_for_ranking(
    spark, world, winners
):
    catalogue = world.catalogue(spark)
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda name: rows_read.add(1) or name, "string"
    ).asNondeterministic()
    names_df = catalogue.actor_index.withColumn(
        "name_norm", count_reads_udf("name_norm")
    )
    baseline = replace(
        catalogue, actor_index=names_df, crew_index=names_df.filter("in_crew")
    )
    searches_df = parse_search_requests(
        table(spark, "saved_searches", [(1, "n0", "A", 3), (2,)]), "search_id"
    )
    assert {
        row.search_id
        for row in standing.compute_rank_shift(
            baseline, baseline.updated(*winners), searches_df
        ).collect()
    } == {1, 2}
    assert rows_read.value == 2 * catalogue.actor_index.count()


@pytest.mark.parametrize("split", TERM_SPLITS)
def test_match_counts_equal_brute_force(spark, world, split):
    expected = []
    for search_id, (names, genres, _) in enumerate(world.searches):
        matches = [row[3:5] for row in world.ranking(names, genres, Weights())]
        match_flags = [
            (n > 0, g > 0, n + g > 0, (n, g) == (len(names), len(genres)))
            for n, g in matches
        ]
        expected.append((search_id, *map(sum, zip(*match_flags))))
    counts_df = count_matches(
        world.catalogue(spark), world.keyed(spark), TERM_SPLITS[split]
    )
    assert_same_rows(
        counts_df.select("search_id", "any_name", "any_genre", "any_term", "all_terms"),
        expected,
    )


@pytest.mark.parametrize("split", ["all common", "mixed"])
def test_strict_rankings_are_independent_of_term_split(spark, world, split):
    searches_df = world.keyed(spark).selectExpr(
        "*", "search_id % 3 > 0 AS all_names", "search_id % 3 < 2 AS all_genres"
    )
    ranked_df, expected_df = (
        rank_strict_matches(
            world.catalogue(spark), searches_df, term_split=TERM_SPLITS[key]
        )
        for key in (split, "all rare")
    )
    assert_same_rows(ranked_df, expected_df)


def test_long_posting_lists_do_not_cause_join_fanout(spark):
    # 5,000 names with posting lists above the rare-term threshold, and searches with nine genres each.
    genres_expr = "filter(transform(sequence(0, 8), g -> concat('G', g)), (g, at) -> id % (at + 2) = 0) AS genres"
    movies_df = spark.range(3000).selectExpr("id AS movieId", genres_expr)
    roles_df = spark.range(20_000).selectExpr(
        "id % 2999 AS movieId", "concat('n', id % 5000) AS name", "'actor' AS role"
    )
    matcher = TermMatcher(
        Catalogue.of(movies_df, roles_df), TermSplit(longest_rare_list=3)
    )
    search_rows = [
        (i, f"n{i}", ",".join(f"G{genre}" for genre in range(9))) for i in range(5000)
    ]
    split_searches = matcher.split_searches(
        parse_search_requests(table(spark, "saved_searches", search_rows))
    )
    assert matcher.rare_hits(split_searches).count() == 0
    assert (
        matcher.with_combinations(split_searches).count()
        == 5000 * 2 * movies_df.select("genres").distinct().count()
    )


@pytest.mark.parametrize(
    ("updates", "weights"), [(60, Weights()), (900, Weights(0.4, 0.3, -0.2, 0.5))]
)
def test_point_in_time_rankings_match_brute_force(spark, updates, weights):
    rng = random.Random(updates)

    def make_movie() -> tuple:
        year = rng.choices(
            [rng.randrange(1990, 1996), rng.randrange(1000, 3000), None], [60, 1, 3]
        )[0]
        return year, rng.sample("ABC", rng.randrange(3)), rng.randrange(12) / 2

    base_movies = {movie_id: make_movie() for movie_id in range(400)}
    changes = [
        (
            rng.randrange(900),
            update_id,
            rng.choice([0, *rng.sample(range(420), 2)]),
            make_movie(),
        )
        for update_id in range(updates)
    ]
    queries = [
        (
            query_id,
            rng.randrange(900),
            rng.sample("ABC", rng.randrange(3)),
            rng.choice([1, 3, 7]),
        )
        for query_id in range(80)
    ]

    expected = []
    for query_id, query_minute, query_genres, k in queries:
        snapshot = base_movies | {
            movie_id: update_id % 9 and row
            for minute, update_id, movie_id, row in sorted(changes)
            if minute <= query_minute
        }
        snapshot = {movie_id: row for movie_id, row in snapshot.items() if row}
        years = [row[0] for row in snapshot.values() if row[0]]
        ratings = [row[2] for row in snapshot.values()]
        mean, stddev, min_year, year_span = (
            fmean(ratings),
            pstdev(ratings),
            min(years),
            max(years) - min(years),
        )
        scores = {
            movie_id: weights.genre_match
            * len({*genres} & {*query_genres})
            / max(len(query_genres), 1)
            + weights.rating_z * (rating - mean) / stddev
            + weights.recency * ((year or min_year) - min_year) / year_span
            for movie_id, (year, genres, rating) in snapshot.items()
        }
        top_k = sorted(
            scores, key=lambda movie_id: (-round(scores[movie_id], 9), movie_id)
        )[:k]
        expected += [
            (query_id, rank, movie_id, scores[movie_id])
            for rank, movie_id in enumerate(top_k, 1)
        ]

    movie_rows = [(movie_id, "t", *row, 1) for movie_id, row in base_movies.items()]
    update_rows = [
        (
            update_id,
            samples.timestamp_at(minute),
            update_id % 9 == 0,
            str(movie_id),
            "t",
            str(year),
            samples.genres(*genres),
            str(rating),
        )
        for minute, update_id, movie_id, (year, genres, rating) in changes
    ]
    names_df = literal_table(spark, [], "name_norm string, movieId bigint")
    update_feeds = table(spark, "movie_updates", update_rows), table(
        spark, "credit_updates", []
    )
    history = CatalogueHistory.of(
        literal_table(spark, movie_rows, schemas.MOVIES),
        names_df,
        names_df,
        *update_feeds,
    )
    requests = [
        (query_id, samples.timestamp_at(minute), None, ",".join(genres), k)
        for query_id, minute, genres, k in queries
    ]
    searches_df = parse_search_requests(
        table(spark, "search_requests", requests), "query_id", "requested_at"
    )
    assert_same_rows(
        rank_as_of(history, searches_df, weights).select(
            "query_id", "rank", "movieId", "score"
        ),
        expected,
    )


def test_custom_weight_results_include_standard_ranks(spark, world):
    weights = Weights(-0.2, 0.1, -1.0, 0.0)
    expected = []
    for search_id, (names, genres, k) in enumerate(world.searches[:30]):
        standard_order = [row[1] for row in world.ranking(names, genres, Weights())]
        top_k = enumerate(world.ranking(names, genres, weights)[:k], 1)
        expected += [
            (search_id, rank, score, movie_id, standard_order.index(movie_id) + 1)
            for rank, (score, movie_id, *_) in top_k
        ]
    ranked_df = standing.compare_with_standard_ranks(
        world.catalogue(spark), world.keyed(spark).filter("search_id < 30"), weights
    )
    assert_same_rows(
        ranked_df.select("search_id", "rank", "score", "movieId", "standard_rank"),
        expected,
    )


def test_score_quantiles_are_observed_scores_within_rank_tolerance(
    spark, world, monkeypatch
):
    monkeypatch.setattr(standing, "_SEARCHES_PER_PASS", 200)
    quantiles = standing.estimate_score_quantiles(
        world.catalogue(spark), world.keyed(spark)
    ).collect()
    assert len(quantiles) == 5 * len(world.searches)
    all_scores = [
        [row[0] for row in world.ranking(names, genres, Weights())]
        for names, genres, _ in world.searches
    ]
    for search_id, pct, score in quantiles:
        ranks = [
            rank
            for rank, observed in enumerate(sorted(all_scores[search_id]), 1)
            if abs(observed - score) < 1e-9
        ]
        assert min(abs(rank - len(world.movies) * pct / 100) for rank in ranks) <= 1


def test_recommends_full_list_when_user_has_rated_all_top_movies(spark):
    movies = [
        (movie_id, "t", 2000, ["A"], 10 - movie_id / 100, 1) for movie_id in range(400)
    ]
    ratings = (
        [(1, movie_id, 5.0) for movie_id in range(300)]
        + [(2, 1, 4.0)]
        + [(3, movie_id, 4.0) for movie_id in range(398)]
    )
    recommendations_df = shelves.recommend_for_users(
        Catalogue.of(literal_table(spark, movies, schemas.MOVIES)),
        literal_table(spark, ratings, "userId bigint, movieId bigint, rating double"),
        k=3,
    )
    expected = {1: [300, 301, 302], 2: [0, 2, 3], 3: [398, 399]}
    assert_same_rows(
        recommendations_df.drop("score"),
        [
            (user_id, *entry)
            for user_id, movie_ids in expected.items()
            for entry in enumerate(movie_ids, 1)
        ],
    )
