"""Partition counts scale with input size, regardless of the session's shuffle partition setting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from facetrank.graph import bipartite
from facetrank.graph.bipartite import BipartiteSystem
from facetrank.learning.rating_offsets import predict_ratings
from facetrank.operators import unseen
from facetrank.operators.ratings import build_genre_profiles, get_latest_ratings
from facetrank.runtime import concurrency
from facetrank.runtime.scratch import materialize
from facetrank.search import batch, shelves
from facetrank.search.catalogue import Catalogue
from facetrank.search.live import CatalogueHistory, rank_as_of
from facetrank.search.terms import parse_search_requests
from tests import samples
from tests.support import assert_same_rows, max_partition_rows, shuffled_bytes, table


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(concurrency, "ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def catalogue(spark) -> Catalogue:
    """200 movies in a single genre, with vote_average decreasing as movieId increases."""
    columns = [
        "id movieId",
        "'t' title",
        "2000 year",
        "array('A') genres",
        "9 - id / 50 vote_average",
        "1L vote_count",
    ]
    return Catalogue.of(spark.range(200).selectExpr(*columns))


@pytest.fixture
def ratings(spark):
    """Ratings from 1,000 users who each like two of the first seven movies."""
    return spark.range(2000).selectExpr(
        "id div 2 userId", "id % 7 movieId", "4D + id % 2 rating"
    )


def test_similar_movies_are_ranked_in_small_partitions(spark, catalogue):
    credits_df = spark.range(0).selectExpr(
        "id movieId", "'' name", "'' role", "0 billing_order"
    )
    similar_df = shelves.similar_movies(catalogue, credits_df)
    neighbours = {
        source: [movie for movie in range(11) if movie != source][:10]
        for source in range(200)
    }
    assert_same_rows(
        similar_df.drop("score"),
        [
            (key, *entry)
            for key in neighbours
            for entry in enumerate(neighbours[key], 1)
        ],
    )
    assert max_partition_rows(similar_df) < 250


def test_genre_profiles_are_aggregated_in_small_partitions(catalogue, ratings):
    profiles_df = build_genre_profiles(ratings, catalogue.genre_index)
    assert_same_rows(profiles_df, [(user, "A", 2, 2, 4.5, 1.0) for user in range(1000)])
    assert max_partition_rows(profiles_df) < 100


def test_top_k_unseen_uses_small_partitions(spark, ratings, monkeypatch):
    def rank_charts(charts_df, depth):
        return charts_df.crossJoin(
            spark.range(depth).selectExpr("int(id + 1) rank", "-id score", "id movieId")
        )

    materialized_dfs = []
    monkeypatch.setattr(
        unseen, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    users_df = spark.range(1000).selectExpr("id userId", "'A' chart")
    top_k_df = unseen.get_top_k_unseen(
        materialize(users_df.coalesce(1)), ratings.drop("rating"), 1, rank_charts
    )
    expected = [
        (user, min({0, 1, 2} - {2 * user % 7, (2 * user + 1) % 7}))
        for user in range(1000)
    ]
    assert_same_rows(top_k_df.select("userId", "movieId"), expected)
    (intermediate_df,) = [df for df in materialized_dfs if "met" in df.columns]
    assert max_partition_rows(intermediate_df) < 100


def test_live_searches_are_ranked_in_small_partitions(spark, catalogue):
    names_df = catalogue.actor_index.select("name_norm", "movieId")
    feeds = table(spark, "movie_updates", []), table(spark, "credit_updates", [])
    requests_df = table(
        spark,
        "search_requests",
        [
            (query_id, samples.timestamp_at(query_id), None, "A", 10)
            for query_id in range(200)
        ],
    )
    searches_df = parse_search_requests(requests_df, "query_id", "requested_at")
    ranked_df = rank_as_of(
        CatalogueHistory.of(catalogue.movies, names_df, names_df, *feeds), searches_df
    )
    ranked_df = ranked_df.select("query_id", "rank", "movieId")
    assert_same_rows(
        ranked_df,
        [
            (query_id, movie + 1, movie)
            for query_id in range(200)
            for movie in range(10)
        ],
    )
    assert max_partition_rows(ranked_df) < 250


def test_near_ties_flag_only_rows_that_could_rank_higher(spark):
    expected = [
        (0, 1.0, True),
        (0, 1.0 + 1e-10, False),
        (0, 0.5, False),
        (0, 0.5, False),
        (1, 1.0, False),
    ]
    pools_df = spark.createDataFrame(
        [row[:2] for row in expected], "pool bigint, merit double"
    )
    assert_same_rows(batch.with_near_ties(pools_df), expected)


def test_offsets_are_solved_in_small_blocks(spark):
    edges_df = spark.range(8000).selectExpr(
        "id div 2 AS left", "id % 2 AS right", "2D * (id % 2) - 1 AS load"
    )
    system = BipartiteSystem(edges_df, coupling=-1.0, ridge=10.0)
    right_df = system.solve_right(1e-9)
    assert_same_rows(right_df, [(0, 4000, -4000 / 4010), (1, 4000, 4000 / 4010)])
    left_df = system.solve_left(right_df)
    assert_same_rows(left_df, [(node, 2, 0.0) for node in range(4000)])
    assert max_partition_rows(left_df) < 1000


def test_training_scans_ratings_only_once(spark, ratings):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda user: rows_read.add(1) or user, "bigint"
    ).asNondeterministic()
    predictions = predict_ratings(
        ratings.withColumn("userId", counting_udf("userId")), ratings
    ).collect()
    assert len(predictions) == 2000 and all(
        4 < row.predicted < 5 for row in predictions
    )
    assert rows_read.value == 2000


def test_solver_iteration_shuffles_values_but_not_edges(spark, monkeypatch):
    num_users = 200
    num_movies = 1000
    num_blocks = 6
    bytes_per_iteration = []

    def materialize_spy(df):
        if "image" in df.columns:
            bytes_per_iteration.append(shuffled_bytes(df))
        return materialize(df)

    monkeypatch.setattr(bipartite, "materialize", materialize_spy)
    monkeypatch.setattr(bipartite, "tasks_for", lambda *_: num_blocks)
    columns = [
        f"id div {num_movies} AS left",
        f"id % {num_movies} AS right",
        "2D * (id % 2) - 1 AS load",
    ]
    system = BipartiteSystem(
        spark.range(num_users * num_movies).selectExpr(*columns),
        coupling=-1.0,
        ridge=3.0,
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    expected = [
        (movie, num_users, (2 * (movie % 2) - 1) * num_users / (num_users + 3))
        for movie in range(num_movies)
    ]
    assert_same_rows(system.solve_right(1e-9), expected)
    # One 8-byte double in each direction per (block, movie) pair, plus per-movie state.
    assert (
        16 * num_blocks * num_movies
        <= max(bytes_per_iteration)
        <= (16 * num_blocks + 128) * num_movies
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_ratings_are_deduplicated_in_small_partitions(ratings):
    earlier_df = ratings.withColumns(
        {"rating": F.lit(1.0), "ts": F.timestamp_seconds(F.lit(1))}
    )
    latest_df = get_latest_ratings(
        ratings.withColumn("ts", F.timestamp_seconds(F.lit(2))).union(earlier_df)
    )
    assert_same_rows(latest_df.drop("ts"), ratings)
    assert max_partition_rows(latest_df) < 100
