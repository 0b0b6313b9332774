"""Smoke tests and benchmarks for loading, matching and ranking on a stored dataset."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.dataset import store
from facetrank.dataset.queries import load_catalogue
from facetrank.runtime import files
from facetrank.search import single
from facetrank.search.catalogue import Catalogue
from facetrank.search.terms import Search
from facetrank.sources import parquet
from facetrank.sources.literals import literal_table

LOG_TABLE = "EvaluationLog"
LOG_SCHEMA = (
    "checked_at timestamp, test string, detail string, row_count bigint, name_hits bigint, genre_hits bigint, "
    "ranking string, seconds double"
)


@dataclass(frozen=True)
class Scenario:
    """A benchmark configuration: whether tables are cached, and the broadcast join threshold."""

    cached: bool
    broadcast_threshold: str


SCENARIOS = {
    "plain": Scenario(cached=False, broadcast_threshold="-1"),
    "cached": Scenario(cached=True, broadcast_threshold="-1"),
    "cached_and_broadcast": Scenario(cached=True, broadcast_threshold="100MB"),
}


def evaluate(
    spark: SparkSession,
    dataset_dir: str,
    candidate_searches: Mapping[str, Search],
    ranking_searches: Mapping[str, Search],
    log_path: str | None = None,
) -> DataFrame:
    """Benchmark loading the four search tables and running the labelled candidate and ranking searches.

    Results are returned and appended to the log, which defaults to a table under `dataset_dir`.
    Match counts are summed because Spark would optimize the matching away for a plain count.
    """
    catalogue = load_catalogue(spark, dataset_dir)
    results = [
        _time_query("load", table.name, df)
        for table, df in zip(store.SEARCH_TABLES, catalogue.tables)
    ]
    results += [
        _time_query("candidates", label, single.match_candidates(catalogue, search))
        for label, search in candidate_searches.items()
    ]
    results += [
        _time_query("ranking", label, single.rank(catalogue, search))
        for label, search in ranking_searches.items()
    ]
    return _append_to_log(
        spark, results, log_path or files.join(dataset_dir, LOG_TABLE)
    )


def compare_scenarios(
    spark: SparkSession,
    dataset_dir: str,
    search: Search,
    scenarios: Mapping[str, Scenario] = SCENARIOS,
    log_path: str | None = None,
) -> DataFrame:
    """Benchmark a ranking query in a separate session per scenario and log the results as `evaluate` does.

    The `ranking` column lists movie IDs and scores so that results can be compared across scenarios.
    """
    base_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    results = []
    for label, scenario in scenarios.items():
        session = spark.newSession()
        for key, value in (
            base_conf
            | {"spark.sql.autoBroadcastJoinThreshold": scenario.broadcast_threshold}
        ).items():
            session.conf.set(key, value)
        catalogue = load_catalogue(session, dataset_dir)
        results.append(_time_ranking(label, catalogue, search, scenario.cached))
    return _append_to_log(
        spark, results, log_path or files.join(dataset_dir, LOG_TABLE)
    )


def _time_ranking(
    label: str, catalogue: Catalogue, search: Search, use_cache: bool
) -> tuple:
    cached_tables = catalogue.tables if use_cache else ()
    try:
        for table in cached_tables:
            table.persist().count()
        return _time_query("scenario", label, single.rank(catalogue, search))
    finally:
        for table in cached_tables:
            table.unpersist()


def _time_query(test_name: str, detail: str, df: DataFrame) -> tuple:
    hit_totals = [
        (
            F.coalesce(F.sum(count_col), F.lit(0))
            if count_col in df.columns
            else F.lit(None)
        )
        for count_col in ("matched_names", "matched_genres")
    ]
    entry = F.struct(
        "rank", F.format_string("%d:%.9f", "movieId", "score").alias("text")
    )
    ranking = (
        F.array_join(F.sort_array(F.collect_list(entry))["text"], " ")
        if "rank" in df.columns
        else F.lit(None)
    )
    checked_at = datetime.now(UTC)
    start_time = time.perf_counter()
    metrics = df.agg(F.count("*"), *hit_totals, ranking).first()
    return (checked_at, test_name, detail, *metrics, time.perf_counter() - start_time)


def _append_to_log(
    spark: SparkSession, results: list[tuple], log_path: str
) -> DataFrame:
    results_df = literal_table(spark, results, LOG_SCHEMA)
    parquet.write_table(results_df.coalesce(1), log_path, mode="append")
    return results_df
