"""Test that streaming results match batch results with out-of-order rows, multiple micro-batches and batch replay."""

from __future__ import annotations

import random
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pytest
from pyspark.sql.streaming import StreamingQuery

from facetrank.plans import streams
from facetrank.sources.inputs import stream_input
from facetrank.streaming.runner import StreamJob
from tests import samples
from tests.samples import timestamp_at, genres
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    append_input_file,
    collect_sorted_rows,
)

STREAMED_TABLES = {
    "stream_search_answers": ["search_requests"],
    "stream_name_index": ["credit_updates"],
    "stream_catalogue_refresh": ["movie_updates"],
    "stream_ratings_ingest": ["raw_ratings"],
    "stream_movie_rating_totals": ["raw_ratings"],
    "stream_genre_activity": ["raw_ratings"],
    "stream_trending_terms": ["search_requests"],
    "stream_search_feedback": ["search_requests", "search_feedback"],
}


def remove_last_checkpoint_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    (commits_dir,) = out_dir.glob("Streams/*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_deliveries(spark, folder: Path, name: str):
    tables = samples.edge_case_tables(seed=1)
    streamed_tables = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
    data_dir = samples.write_data_folder(spark, folder / "data", tables)
    for rows in streamed_tables.values():
        random.Random(5).shuffle(rows)
    for batch_index in range(3):
        for table, rows in streamed_tables.items():
            append_input_file(spark, folder / "data", table, rows[batch_index::3])
        result_df = getattr(streams, name)(spark, data_dir, str(folder / "out"))
        if batch_index == 1:
            remove_last_checkpoint_commit(folder / "out")
    return result_df.toArrow(), folder


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> dict[str, Future]:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                run_in_deliveries, spark, tmp_path_factory.mktemp(name), name
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_result_despite_reordering_and_restarts(finished, name):
    result, folder = finished[name].result()
    assert_same_rows(result, run_sql_definition(folder / "data", name))


def test_invalid_ratings_are_quarantined_exactly_once(spark, finished):
    _, folder = finished["stream_ratings_ingest"].result()
    rejected_df = spark.read.parquet(
        str(folder / "out" / "Streams" / "ratings" / "RejectedRatings")
    )
    raw_count, valid_count = (
        run_sql_definition(folder / "data", name).num_rows
        for name in ("ratings_load", "valid_ratings")
    )
    assert rejected_df.count() == raw_count - valid_count > 0


def test_live_search_applies_only_updates_up_to_request_time(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    movies = [
        ("1", "Old", "2000", genres("Drama"), "5"),
        ("2", "Other", "2000", genres("War"), "5"),
    ]
    title_updates = [
        (1, timestamp_at(500), False, "1", "New", "2000", genres("Drama"), "5")
    ]
    samples.write_data_folder(
        spark, data_dir, {"raw_movies": movies, "movie_updates": title_updates}
    )

    def submit_requests(minutes_by_id: dict[int, int]):
        requests = [
            (query_id, timestamp_at(minute), "Di Fox", "Drama", 1)
            for query_id, minute in minutes_by_id.items()
        ]
        append_input_file(spark, data_dir, "search_requests", requests)
        return streams.stream_search_live_catalogue(spark, str(data_dir), str(out_dir))

    submit_requests({1: 0, 2: 1000})
    remove_last_checkpoint_commit(out_dir)
    append_input_file(
        spark, data_dir, "movie_updates", [(2, timestamp_at(400), True, "1")]
    )
    append_input_file(
        spark,
        data_dir,
        "credit_updates",
        [(1, timestamp_at(1500), "2", samples.list_cell(samples.person(3, "Di Fox")))],
    )
    answers_df = submit_requests({1: 0, 3: 1100, 4: 2000})
    expected = [
        (1, "Old", 0.35),
        (2, "New", 0.35),
        (3, "New", 0.35),
        (4, "Other", 0.45),
    ]
    assert_same_rows(answers_df.select("query_id", "title", "score"), expected)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_live_search_matches_point_in_time_rebuild(spark, tmp_path, deliveries):
    tables = samples.edge_case_tables(seed=2)
    change_feeds = ("movie_updates", "credit_updates")
    static_tables = {name: tables[name] for name in ("raw_movies", "raw_credits")}
    data_dir = samples.write_data_folder(spark, tmp_path / "data", static_tables)
    ingested = {name: [] for name in (*change_feeds, "search_requests")}
    expected = []
    for batch_index in range(deliveries):
        new_requests = set(tables["search_requests"][batch_index::deliveries]) - set(
            ingested["search_requests"]
        )
        for name, rows in ingested.items():
            append_input_file(
                spark, tmp_path / "data", name, tables[name][batch_index::deliveries]
            )
            rows += tables[name][batch_index::deliveries]
        answers_df = streams.stream_search_live_catalogue(
            spark, data_dir, str(tmp_path / "out")
        )
        for index, requested_at in enumerate({row[1] for row in new_requests}):
            snapshot = {
                name: [row for row in ingested[name] if row[1] <= requested_at]
                for name in change_feeds
            }
            snapshot["search_requests"] = [
                row for row in new_requests if row[1] == requested_at
            ]
            snapshot_dir = samples.write_data_folder(
                spark, tmp_path / f"{batch_index}-{index}", static_tables | snapshot
            )
            expected += collect_sorted_rows(
                run_sql_definition(snapshot_dir, "updated_search_answers")
            )
    assert_same_rows(answers_df.drop("requested_at"), expected)


@pytest.mark.parametrize(
    "name",
    ["search_answers", "trending_terms", "search_feedback", "movie_rating_totals"],
)
def test_stateful_streams_use_rocksdb_state_store(spark, finished, name):
    _, folder = finished[f"stream_{name}"].result()
    suffixes = {
        path.suffix for path in folder.glob("out/Streams/*/checkpoint/state/**/*")
    }
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_single_rating_update_rewrites_one_totals_bucket(spark, tmp_path):
    def update_totals(rows: list[tuple]):
        append_input_file(spark, tmp_path, "raw_ratings", rows)
        return streams.stream_movie_rating_totals(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    before_df = update_totals(
        [
            (str(user), str(movie), "3", "100")
            for user in range(2)
            for movie in range(80)
        ]
    )
    after_df = update_totals([("0", "7", "5", "200")])
    assert len(set(before_df.inputFiles()) ^ set(after_df.inputFiles())) == 2
    assert after_df.filter("movieId = 7").first()[1:3] == (2, 4.0)


def test_repeated_rating_updates_keep_state_bounded(spark, tmp_path):
    append_input_file(
        spark,
        tmp_path,
        "raw_ratings",
        [("1", "2", str(1 + second % 4), str(second)) for second in range(30_000)],
    )
    assert streams.stream_movie_rating_totals(
        spark, str(tmp_path), str(tmp_path / "out")
    ).first()[:3] == (2, 1, 4.0)
    assert max(path.stat().st_size for path in tmp_path.rglob("*.changelog")) < 1000


def test_rating_state_store_skips_row_count_tracking(spark, tmp_path, monkeypatch):
    progress_reports = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress_reports.extend(query.recentProgress)
        or original_stop(query),
    )
    append_input_file(
        spark,
        tmp_path,
        "raw_ratings",
        [(str(user), "2", "3", "100") for user in range(50)],
    )
    assert streams.stream_movie_rating_totals(
        spark, str(tmp_path), str(tmp_path / "out")
    ).first()[:3] == (2, 50, 3.0)
    (state_metrics,) = progress_reports[0].stateOperators
    assert state_metrics.numRowsUpdated == 50 and state_metrics.numRowsTotal <= 0


def test_polling_job_runs_until_stopped(spark, tmp_path):
    append_input_file(spark, tmp_path, "search_requests", [(1, timestamp_at(0))])
    batch_sizes: Queue[int] = Queue()
    job = StreamJob(spark, str(tmp_path / "out"), poll_interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        requests_df = stream_input(spark, str(tmp_path), "search_requests")
        future = pool.submit(
            job.run, requests_df, lambda batch_df, _: batch_sizes.put(batch_df.count())
        )
        try:
            assert batch_sizes.get(timeout=120) == 1
            append_input_file(
                spark,
                tmp_path,
                "search_requests",
                [(2, timestamp_at(0)), (3, timestamp_at(0))],
            )
            assert batch_sizes.get(timeout=120) == 2 and not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
