"""End-to-end tests on a small catalogue, from CSV ingestion to manually calculated search results."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from facetrank import (
    Dataset,
    Weights,
    answer_requests,
    build_dataset,
    cli,
    list_candidates,
    search_movies,
)
from facetrank.dataset import evaluation, inspection, store
from facetrank.dataset.build import write_credits
from facetrank.operators.credits import flatten_roles
from facetrank.search.terms import Search
from facetrank.sources import parquet
from tests import samples
from tests.support import (
    assert_same_rows,
    executed_plan,
    settings,
    shuffled_bytes,
    table,
)

NAMES = "Ada Stone, Ben Cole"
GENRES = "Drama, Romance"
EXPECTED_TABLE_SIZES = [
    ("Movies", 8, 7),
    ("Roles", 8, 4),
    ("GenreIndex", 11, 7),
    ("ActorIndex", 6, 4),
    ("CrewIndex", 3, 3),
]


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> tuple[str, str]:
    export_dir = tmp_path_factory.mktemp("exports")
    (export_dir / "movies.csv").write_text(samples.MOVIES_CSV)
    (export_dir / "credits.csv").write_text(samples.CREDITS_CSV)
    return str(export_dir / "movies.csv"), str(export_dir / "credits.csv")


@pytest.fixture(scope="module")
def folder(spark, exports, tmp_path_factory) -> str:
    return build_dataset(
        spark, *exports, str(tmp_path_factory.mktemp("dataset"))
    ).dataset.folder


def test_build_writes_five_tables(spark, folder):
    dataset = Dataset(spark, folder)
    assert_same_rows(inspection.get_table_sizes(dataset), EXPECTED_TABLE_SIZES)
    assert Path(folder, "GenreIndex", "genre=Tv Movie").is_dir()
    assert_same_rows(
        dataset.read(store.CREW_INDEX).filter("movieId = 1"),
        [("Cy Park", "cy park", 1, "Director", "Directing")],
    )


def test_rebuild_with_limit_overwrites_existing_dataset(
    spark, exports, folder, tmp_path
):
    shutil.copytree(folder, tmp_path, dirs_exist_ok=True)
    build = build_dataset(spark, *exports, str(tmp_path), limit=2, partitions=1)
    assert_same_rows(
        inspection.get_ingestion_counts(build), [("movies", 2, 2), ("credits", 2, 6)]
    )
    assert {row.genre for row in build.dataset.read(store.GENRE_INDEX).collect()} == {
        "Drama",
        "Romance",
    }
    assert len(list((tmp_path / "Roles").glob("*.parquet"))) == 1


def test_build_fails_on_missing_required_column(spark, exports, tmp_path):
    (tmp_path / "no_crew.csv").write_text("id,cast\n1,[]\n")
    out_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="no_crew.csv lacks"):
        build_dataset(spark, exports[0], str(tmp_path / "no_crew.csv"), out_dir)
    with pytest.raises(FileNotFoundError, match="no complete"):
        search_movies(spark, out_dir)
    assert_same_rows(
        inspection.get_table_sizes(build_dataset(spark, *exports, out_dir).dataset),
        EXPECTED_TABLE_SIZES,
    )


def test_people_and_ratings_tables_are_optional(spark, exports, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2.0,9,x\n"
    )
    dataset = build_dataset(
        spark,
        *exports,
        str(tmp_path / "out"),
        limit=0,
        with_people=True,
        ratings_csv=str(tmp_path / "ratings.csv"),
    ).dataset
    assert_same_rows(inspection.get_table_sizes(dataset), EXPECTED_TABLE_SIZES)
    assert_same_rows(dataset.read(store.RATINGS), [(1, 2, 9.0, None)])
    expected_people = [
        (10, "Ada Stone", 1, 3),
        (11, "Ben Cole", 1, 2),
        (20, "Cy Park", 1, 1),
    ]
    assert_same_rows(dataset.read(store.PEOPLE), expected_people)
    build_dataset(spark, *exports, dataset.folder)
    assert not dataset.has(store.PEOPLE) and not dataset.has(store.RATINGS)


def test_search_reads_plain_parquet_directories(spark, folder, tmp_path):
    shutil.copytree(
        folder, tmp_path, dirs_exist_ok=True, ignore=shutil.ignore_patterns("_*", ".*")
    )
    paths_before = set(tmp_path.rglob("*"))
    results = search_movies(
        spark, str(tmp_path), NAMES, GENRES, k=3, cast_only=True
    ).collect()
    assert [row.explanation[-15:] for row in results] == [
        "actors=2 crew=0",
        "actors=1 crew=1",
        "actors=0 crew=1",
    ]
    assert set(tmp_path.rglob("*")) == paths_before


def test_name_index_files_are_range_partitioned(spark, tmp_path):
    entries_df = spark.range(5000).selectExpr(
        "'' AS name", "md5(string(id % 900)) AS name_norm", "id AS movieId"
    )
    stored_df = Dataset(spark, str(tmp_path), partitions=8).write(
        store.ACTOR_INDEX, entries_df
    )
    ranges = (
        stored_df.groupBy("_metadata.file_name")
        .agg(F.min("name_norm"), F.max("name_norm"))
        .collect()
    )
    assert (
        len(ranges) == 8
        and max(
            sum(low <= name <= high for _, low, high in ranges) for _, name, _ in ranges
        )
        <= 2
    )


def test_roles_and_name_indexes_share_one_shuffle(spark, tmp_path, monkeypatch):
    def write_with_metrics(df, path, *options):
        metrics[Path(path).name] = shuffled_bytes(df), df.inputFiles()
        write_table(df, path, *options)

    metrics = {}
    write_table = parquet.write_table
    dataset = Dataset(spark, str(tmp_path), partitions=8)
    monkeypatch.setattr(parquet, "write_table", write_with_metrics)
    # Skew the data so that one name accounts for half of all roles.
    lead_cast = "[{'id': 0, 'name': 'Ada Stone'}]"
    credits = [
        (str(movie), lead_cast, str([{"id": movie, "name": f"n{movie % 90}"}]))
        for movie in range(400)
    ]
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    write_credits(dataset, table(spark, "raw_credits", credits))
    assert metrics["ActorIndex"] == metrics["CrewIndex"] == (0, [])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    sort_key = F.struct("name_norm", "movieId")
    file_stats = (
        dataset.read(store.ACTOR_INDEX)
        .groupBy("_metadata.file_name")
        .agg(F.min(sort_key), F.max(sort_key), F.count("*"))
    )
    file_stats = sorted(file_stats.collect())
    bounds = [bound for _, low, high, _ in file_stats for bound in (low, high)]
    assert (
        len(file_stats) == 8
        and bounds == sorted(bounds)
        and max(row_count for *_, row_count in file_stats) < 150
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_fixed_partition_count_preserves_edge_case_credits(spark, tmp_path, copies):
    # Synthetic values: two spellings of the same name, a blank name, a null name and a truncated list.
    people = str(
        [
            {"id": person_id, "name": name}
            for person_id, name in enumerate(["Ada Stone", "ada  STONE", " ", None])
        ]
    )
    edge_cases = [
        ("1", people, people),
        (None, people, people),
        ("2", None, people),
        ("3", "[{'id': 1"),
        ("4", "[]"),
        (),
    ]
    credits_df = table(spark, "raw_credits", edge_cases * copies)
    dataset = Dataset(spark, str(tmp_path), partitions=3)
    write_credits(dataset, credits_df)
    roles_df = flatten_roles(credits_df)
    for stored_table, expected_df in {
        store.ROLES: roles_df,
        **store.build_role_indexes(roles_df),
    }.items():
        assert_same_rows(dataset.read(stored_table), expected_df)


def test_matching_shuffles_each_side_once(spark, folder):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            executed_plan(list_candidates(spark, folder, NAMES, GENRES)).count(
                "Exchange"
            )
            == 2
        )


@pytest.mark.parametrize(
    ("names", "genres", "demand"),
    [("Ben Cole", GENRES, "all_names"), (NAMES, "Comedy", "all_genres")],
)
def test_batch_search_can_require_all_terms(
    spark, folder, tmp_path, names, genres, demand
):
    requests_df = table(
        spark, "search_requests", [(1, samples.timestamp_at(0), names, genres)]
    )
    answers_df = answer_requests(
        spark, folder, requests_df, str(tmp_path), **{demand: True}
    ).drop("query_id")
    assert answers_df.count() == 2
    assert_same_rows(
        answers_df, search_movies(spark, folder, names, genres, **{demand: True})
    )


def test_ranking_and_explanations(spark, folder):
    results = search_movies(spark, folder, NAMES, GENRES).collect()
    assert [(row.rank, row.movieId) for row in results] == list(
        enumerate([1, 2, 3, 5, 4, 7, 6], start=1)
    )
    expected_scores = [
        0.930170,
        0.439709,
        0.349248,
        0.270631,
        0.014709,
        0.014709,
        -0.294174,
    ]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-6)
    assert [results[index].explanation for index in (2, 4)] == [
        "Matches 1/2 names (actor/crew), 1/2 genres; rating 4.0 (20 votes); 2010 | hits: actors=1 crew=1",
        "Matches 0/2 names (actor/crew), 0/2 genres; rating 6.0 (null votes); null | hits: actors=0 crew=0",
    ]


@pytest.mark.parametrize(
    ("search", "leading"),
    [
        ({}, {5: 0.270631, 1: 0.130170, 2: 0.039709}),
        ({"names": "Ada Stone, ada  stone"}, {1: 0.355170, 5: 0.270631, 2: 0.264709}),
        ({"genres": "comedy"}, {7: 0.364709, 3: 0.299248, 5: 0.270631}),
        (
            {"names": NAMES, "genres": GENRES, "all_names": True, "all_genres": True},
            {1: 0.8},
        ),
        ({"genres": "Drama, Heist", "all_genres": True}, {}),
        ({"weights": Weights(0, 0, 0, 1)}, {5: 1.0, 3: 0.75, 2: 0.5}),
    ],
)
def test_search_options_return_expected_top_scores(spark, folder, search, leading):
    results = search_movies(spark, folder, k=3, **search).collect()
    assert {row.movieId: row.score for row in results} == pytest.approx(
        leading, abs=1e-6
    )


def test_k_may_be_zero_but_not_negative(spark, folder):
    assert search_movies(spark, folder, k=0).collect() == []
    with pytest.raises(ValueError, match="negative"):
        search_movies(spark, folder, k=-1)


def test_candidates_include_unmatched_movies(spark, folder):
    counts_df = list_candidates(spark, folder, NAMES, GENRES).select(
        "movieId", "matched_genres", "matched_names"
    )
    assert_same_rows(
        counts_df,
        [(1, 2, 2), (2, 1, 1), (3, 1, 1), *[(movie, 0, 0) for movie in (4, 5, 6, 7)]],
    )


def test_search_uses_predicate_pushdown_and_partition_pruning(spark, folder):
    plan = executed_plan(search_movies(spark, folder, NAMES, GENRES))
    assert "In(name_norm, [ada stone,ben cole])" in plan
    assert any(
        "IN (Drama,Romance)" in part.split("]")[0]
        for part in plan.split("PartitionFilters: [")[1:]
    )
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "NestedLoop" not in plan


def test_batch_search_matches_single_search(spark, folder, tmp_path):
    requests = [
        (1, samples.timestamp_at(0), NAMES, GENRES),
        (2, samples.timestamp_at(0), NAMES, GENRES, 2**31 - 1),
    ]
    answers_df = answer_requests(
        spark, folder, table(spark, "search_requests", requests * 2), str(tmp_path)
    )
    single_results = search_movies(spark, folder, NAMES, GENRES).collect()
    assert_same_rows(
        answers_df, [(query_id, *row) for query_id in (1, 2) for row in single_results]
    )


def test_preview_skips_missing_and_unreadable_tables(spark, folder, tmp_path):
    for name in ("Movies", "CrewIndex"):
        shutil.copytree(Path(folder, name), tmp_path / name)
    (tmp_path / "Roles").mkdir()
    (tmp_path / "Roles" / "part-0.parquet").write_text(
        "made-up bytes that are not Parquet"
    )
    (tmp_path / "Roles" / "_SUCCESS").touch()
    preview_rows = inspection.preview(Dataset(spark, str(tmp_path))).collect()
    assert [row[:3] for row in preview_rows] == [
        *[("Movies", row_number, 8) for row_number in range(1, 6)],
        *[("CrewIndex", row_number, 3) for row_number in range(1, 4)],
    ]
    assert {len(json.loads(row.sample_row)) for row in preview_rows[:5]} == {6}


def test_evaluation_appends_to_log(spark, folder, tmp_path):
    search = Search.parse(spark, NAMES, GENRES)
    log_path = str(tmp_path / "log")
    checks_df = evaluation.evaluate(
        spark, folder, {"a": search}, {"b": search}, log_path
    )
    search_checks_df = checks_df.filter("test != 'load'").drop(
        "checked_at", "ranking", "seconds"
    )
    assert_same_rows(
        search_checks_df, [("candidates", "a", 7, 4, 4), ("ranking", "b", 7, 4, 4)]
    )
    scenarios_df = evaluation.compare_scenarios(
        spark, folder, search, log_path=log_path
    )
    assert_same_rows(
        scenarios_df.select("detail", "name_hits"),
        [(label, 4) for label in evaluation.SCENARIOS],
    )
    (ranking,) = {row.ranking for row in scenarios_df.collect()}
    assert [entry[:7] for entry in ranking.split()[:3]] == [
        "1:0.930",
        "2:0.439",
        "3:0.349",
    ]
    assert spark.read.parquet(log_path).filter("seconds > 0").count() == 9


def test_cli_commands(spark, exports, test_data, tmp_path, capsys):
    dataset_dir = str(tmp_path / "dataset")
    commands = [
        (["jobs"], "similar_movies"),
        (["build", *exports, dataset_dir, "--partitions", "0"], "GenreIndex"),
        (
            ["search", dataset_dir, "--names", "cy park", "--top-k", "1"],
            "Harbor Lights",
        ),
        (["preview", dataset_dir, "--rows", "1"], "CrewIndex"),
        (["audit", "movies", exports[0]], "movies.csv"),
        (["ingest", "movies", exports[0], str(tmp_path / "movies")], "Night Ferry"),
        (
            [
                "update",
                dataset_dir,
                "--movies",
                str(test_data / "sf0.001" / "movie_updates.parquet"),
            ],
            "Movies",
        ),
        (["copy", dataset_dir, str(tmp_path / "copy")], "ActorIndex"),
        (
            [
                "run",
                "genre_vocabulary",
                str(test_data / "sf0.001"),
                "--save",
                str(tmp_path / "genres"),
            ],
            "Drama",
        ),
    ]
    for arguments, expected in commands:
        cli.main(arguments)
        assert expected in capsys.readouterr().out
