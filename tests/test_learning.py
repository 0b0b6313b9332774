"""Test that models converge to the optimum or beat a simple baseline on held-out data, without target leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from facetrank import schemas
from facetrank.dataset.queries import search_movies, load_weights
from facetrank.learning import identities
from facetrank.learning.genres import predict_genres
from facetrank.learning.rating_offsets import compute_debiased_ratings
from facetrank.learning.recommendations import recommend
from facetrank.learning.vote_average import estimate_vote_averages
from facetrank.operators.credits import parse_credit_entries
from facetrank.operators.indexes import genre_index
from facetrank.plans import models, reports
from facetrank.plans.inputs import Inputs
from facetrank.search.scoring import COMPONENTS
from facetrank.sources.literals import literal_table
from tests.samples import list_cell, edge_case_tables, person, write_data_folder
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    table,
)

RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double"
TRAINING_END = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


def rmse(predictions, labels) -> float:
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2)))


def test_debiased_ratings_match_ridge_solution(spark):
    rng = random.Random(7)
    pairs = {
        (rng.choice([0, rng.randrange(60)]), rng.choice([0, rng.randrange(30)]))
        for _ in range(2500)
    }
    rows = [(user, movie, (1 + user % 5 + movie % 6) / 2) for user, movie in pairs] + [
        (60, 30, 0.5)
    ]
    design = np.zeros((len(rows), 61 + 31))
    for row_index, (user, movie, _) in enumerate(rows):
        design[row_index, [user, 61 + movie]] = 1
    ratings = np.array([row[2] for row in rows])
    biases = np.linalg.solve(
        design.T @ design + 10 * np.eye(92), design.T @ (ratings - ratings.mean())
    )
    actual = compute_debiased_ratings(
        literal_table(spark, rows, RATINGS_SCHEMA)
    ).collect()
    assert {row.movieId: row.rating_count for row in actual} == Counter(
        row[1] for row in rows
    )
    expected = dict(enumerate(ratings.mean() + biases[61:]))
    assert {row.movieId: row.adjusted_rating for row in actual} == pytest.approx(
        expected, rel=1e-3
    )


def test_predicted_ratings_beat_movie_mean_baseline(spark, data_dir):
    ratings = run_sql_definition(data_dir, "ratings_current").to_pandas()
    training = ratings[ratings.ts < TRAINING_END]
    result = models.learn_rating_prediction(spark, data_dir).toArrow().to_pandas()
    baseline = result.movieId.map(training.groupby("movieId").rating.mean()).fillna(
        training.rating.mean()
    )
    assert (
        len(result) == len(ratings) - len(training)
        and result.predicted.between(0.5, 5).all()
    )
    assert rmse(result.predicted, result.rating) <= 0.95 * rmse(baseline, result.rating)


def test_learned_weights_minimise_log_loss_and_can_be_loaded(spark, data_dir, tmp_path):
    examples = (
        run_sql_definition(data_dir, "choice_examples")
        .to_pandas()
        .assign(intercept=1.0)
    )
    feature_names = [*COMPONENTS, "intercept"]
    features = examples[feature_names].to_numpy()
    labels = examples.label.to_numpy()
    optimal_weights = np.zeros(5)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ optimal_weights))
        optimal_weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )

    def log_loss(weights) -> float:
        return np.mean(
            np.logaddexp(0, features @ weights) - labels * (features @ weights)
        )

    learned_weights = dict(
        models.learn_score_weights(spark, data_dir, str(tmp_path)).collect()
    )
    assert log_loss(
        np.array([learned_weights[name] for name in feature_names])
    ) <= 1.001 * log_loss(optimal_weights)
    assert load_weights(spark, str(tmp_path)).recency == learned_weights["recency"]


def test_recommendations_are_unseen_personalised_and_meet_popularity_baseline(
    spark, data_dir
):
    catalogue_ids = set(
        run_sql_definition(data_dir, "movies_dedup")["movieId"].to_pylist()
    )
    rated = defaultdict(set)
    holdout_likes = defaultdict(set)
    like_counts = Counter()
    for user, movie, rating, ts in collect_sorted_rows(
        run_sql_definition(data_dir, "ratings_current")
    ):
        if ts < TRAINING_END:
            rated[user].add(movie)
            like_counts[movie] += rating >= 4
        elif rating >= 4 and movie in catalogue_ids:
            holdout_likes[user].add(movie)
    recommendations = defaultdict(set)
    for user, _, movie in models.learn_user_recommendations(spark, data_dir).collect():
        recommendations[user].add(movie)
    assert recommendations.keys() == rated.keys()
    assert all(
        len(movies & catalogue_ids - rated[user]) == 10
        for user, movies in recommendations.items()
    )

    eval_users = [user for user in holdout_likes if len(rated[user]) >= 5]
    popular_movies = sorted(
        catalogue_ids, key=lambda movie: (-like_counts[movie], movie)
    )
    baseline = {
        user: set([movie for movie in popular_movies if movie not in rated[user]][:10])
        for user in eval_users
    }
    hits, baseline_hits = (
        sum(bool(recs[user] & holdout_likes[user]) for user in eval_users)
        for recs in (recommendations, baseline)
    )
    assert hits >= baseline_hits
    recommendation_counts = Counter(
        movie for user in eval_users for movie in recommendations[user]
    )
    assert (
        sum(count for _, count in recommendation_counts.most_common(10))
        <= recommendation_counts.total() / 2
    )


def test_recommendations_include_all_unrated_movies_in_small_catalogue(spark):
    movies_df = literal_table(
        spark,
        [(1, ["A"]), (2, None), (2, []), (3, ["B"])],
        "movieId bigint, genres array<string>",
    )
    ratings_df = literal_table(
        spark, [(7, 1, 5.0), (7, 3, 1.0), (8, 99, 5.0)], RATINGS_SCHEMA
    )
    assert_same_rows(
        recommend(ratings_df, movies_df, genre_index(movies_df)),
        [(7, 1, 2), (8, 1, 1), (8, 2, 2), (8, 3, 3)],
    )


def test_predicted_genres_beat_most_frequent_genre_baseline(spark, data_dir):
    labels = set(collect_sorted_rows(run_sql_definition(data_dir, "genre_pairs")))
    labelled = [
        row
        for row in models.learn_missing_genres(spark, data_dir).collect()
        if row.has_genres
    ]
    num_correct = sum((row.predicted_genre, row.movieId) in labels for row in labelled)
    assert num_correct - max(
        Counter(genre for genre, _ in labels).values()
    ) >= 0.3 * len(labelled)


def test_genre_prediction_has_no_target_leakage(spark):
    credits_df = literal_table(
        spark, [(1, 1), (1, 2), (2, 3)], "personId bigint, movieId bigint"
    )

    def predict(target_genres: list[str]) -> dict[int, str]:
        rows = [
            (1, target_genres),
            (2, ["War"]),
            (3, target_genres),
            (4, ["Drama", "War"]),
            (5, ["Drama", "War"]),
        ]
        movies_df = literal_table(spark, rows, "movieId bigint, genres array<string>")
        return {
            row[0]: row[2]
            for row in predict_genres(
                movies_df, genre_index(movies_df), credits_df
            ).collect()
        }

    for target_genres in ([], ["Drama"]):
        assert predict(target_genres)[1] == "War"
    # Movie 3 has no neighbour votes. Counting movie 1 but not movie 3, Drama ties with War and wins alphabetically.
    assert predict(["Drama"])[3] == "Drama" and predict(["Zoo"])[3] == "War"


def test_estimated_vote_averages_beat_mean_baseline(spark, data_dir):
    result = models.learn_missing_vote_average(spark, data_dir).toArrow().to_pandas()
    labelled = result[result.is_labelled]
    assert (
        result.estimate.between(0, 10).all()
        and result.movieId.is_unique
        and result.vote_average.isna().any()
    )
    assert rmse(
        labelled.estimate, labelled.vote_average
    ) <= 0.6 * labelled.vote_average.std(ddof=0)


def test_vote_average_estimate_has_no_target_leakage(spark):
    rating_rows = [
        (user, movie, 1.0 + movie % 5) for user in range(4) for movie in range(30)
    ]
    ratings_df = literal_table(spark, rating_rows, RATINGS_SCHEMA)

    def estimate(vote_average: str) -> float:
        other_movies = [
            (str(movie), "t", "2000", None, str(2 + movie % 5), "10")
            for movie in range(1, 30)
        ]
        raw_df = table(
            spark,
            "raw_movies",
            [("0", "t", "1950", None, vote_average, "99"), *other_movies],
        )
        return (
            estimate_vote_averages(raw_df, ratings_df)
            .where("movieId = 0")
            .first()
            .estimate
        )

    assert estimate("10") == pytest.approx(estimate("n/a"), abs=1e-9)


def test_audience_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            run_sql_definition(data_dir, "exact_genre_audience")
        )
    }
    estimated = {
        row[:2]: row[2]
        for row in reports.approx_genre_audience(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_identity_resolution_requires_evidence_beyond_name(spark):
    casts = {
        1: [
            person(1, "Éva Lind", gender=1, profile_path="/a.jpg"),
            person(5, "Bo Ek"),
            person(6, "bo  ek"),
        ],
        2: [person(1, "Éva Lind", gender=1)],
        3: [
            person(2, "E\u0301va R. Lind", gender=0, profile_path="/a.jpg"),
            person(8, ""),
            person(9, ""),
        ],
        4: [person(3, "Eva Lind", gender=1, profile_path="/b.jpg"), person(7, "Bo Ek")],
        5: [person(4, "Eva Lind", gender=2), person(1, "Eva Lind")],
    }
    raw_df = table(
        spark,
        "raw_credits",
        [(str(movie), list_cell(*cast)) for movie, cast in casts.items()],
    )
    genre_index_df = literal_table(
        spark, [("Drama", movie) for movie in casts], schemas.GENRE_INDEX
    )
    entries_df = parse_credit_entries(raw_df, identities.ENTRY_DETAIL_FIELDS)
    identities_df = identities.resolve_identities(entries_df, genre_index_df)
    resolved = identities_df.collect()
    assert {row.personId: row.identity_id for row in resolved} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 7,
        8: 8,
        9: 9,
    }
    assert {
        (row.identity_name, row.movie_count) for row in resolved if row.identity_id == 1
    } == {("Éva Lind", 4)}
    assert "portrait" in next(row.evidence for row in resolved if row.personId == 2)
    filmography_df = (
        identities.expand_aliases(entries_df, identities_df)
        .where("name = 'eva lind' AND personId < 3")
        .select("movieId")
    )
    assert_same_rows(filmography_df.distinct(), [(1,), (2,), (3,), (5,)])


def test_distinct_people_are_not_merged_and_alias_search_returns_full_filmography(
    spark, tmp_path
):
    casts = {
        1: [
            person(1, "John Smith", gender=2),
            person(10, "Zoë Hart", profile_path="/z.jpg"),
        ],
        2: [
            person(2, "John Smith", gender=2),
            person(11, "Zoe K. Hart", profile_path="/z.jpg"),
        ],
        # ID 3 has no gender or profile image and shares a movie with each of two conflicting IDs that must not merge.
        3: [
            person(3, "Kim Lee"),
            person(4, "Kim Lee", gender=1, profile_path="/a.jpg"),
        ],
        4: [
            person(3, "Kim Lee"),
            person(5, "Kim Lee", gender=2, profile_path="/b.jpg"),
        ],
    }
    tables = {
        "raw_credits": [
            (str(movie), list_cell(*cast)) for movie, cast in casts.items()
        ],
        "raw_movies": [
            (str(movie), "t", "2000", list_cell({"id": 1, "name": "Drama"}), "5")
            for movie in casts
        ],
    }
    data_dir = write_data_folder(spark, tmp_path / "data", tables)
    dataset_dir = str(tmp_path / "dataset")
    Inputs(spark, data_dir).stored_catalogue(dataset_dir)
    resolved = models.person_identity_resolution(spark, data_dir, dataset_dir).collect()
    assert {row.personId: row.identity_id for row in resolved} == {
        1: 1,
        2: 2,
        3: 3,
        4: 3,
        5: 5,
        10: 10,
        11: 10,
    }
    for name, use_aliases, expected_ids in (
        ("Zoë Hart", False, {1}),
        ("Zoë Hart", True, {1, 2}),
        ("zoe k. hart", True, {1, 2}),
    ):
        assert {
            row.movieId
            for row in search_movies(
                spark, dataset_dir, name, aliases=use_aliases
            ).collect()
            if row.score
        } == expected_ids


@pytest.mark.parametrize(
    "job", [models.learn_rating_prediction, models.learn_user_recommendations]
)
def test_holdout_ratings_do_not_leak_into_training(spark, tmp_path, job):
    tables = edge_case_tables()

    def run_job(holdout_rating: str):
        holdout_rows = [
            (str(user), str(movie), holdout_rating, "1730000001")
            for user in range(12)
            for movie in (user, 30)
        ]
        input_tables = {
            "raw_movies": tables["raw_movies"],
            "raw_ratings": tables["raw_ratings"] + holdout_rows,
        }
        return job(
            spark, write_data_folder(spark, tmp_path / holdout_rating, input_tables)
        ).drop("rating")

    assert_same_rows(run_job("1"), run_job("5"))
