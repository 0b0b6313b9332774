"""Streaming jobs over search requests and user feedback on search results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank import schemas
from facetrank.functions.cells import to_utc_date
from facetrank.operators.skew import top_k_per_group
from facetrank.search import scoring
from facetrank.search.batch import Ranker
from facetrank.search.request_log import reactions
from facetrank.search.terms import TERM_COLUMNS, parse_search_requests, requested_terms
from facetrank.sources.versions import KeyedTable
from facetrank.streaming.runner import StreamJob, deduplicate_requests

TRENDING_TERMS = KeyedTable(
    "TrendingTerms",
    "request_day date, term_kind string, rank int, term string, request_count bigint",
    ("request_day",),
)

_MATCHES_SCHEMA = "query_id bigint, movieId bigint, wait_seconds bigint"


def answer_searches(
    job: StreamJob, ranker: Ranker, requests: DataFrame, expected_k: int = 100
) -> DataFrame:
    """Append each request's ranked results and their explanations to `Answers` exactly once.

    Candidates are precomputed once and reused for every micro-batch whose requests ask for at most `expected_k` results.
    """
    ranker.prepare(expected_k)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = ranker.rank(parse_search_requests(batch, "query_id"))
        job.write_batch("Answers", batch_id, scoring.format_results(ranked, "query_id"))

    job.run(deduplicate_requests(requests), process_batch)
    return job.read("Answers", schemas.ANSWERS)


def track_trending_terms(job: StreamJob, requests: DataFrame, k: int = 5) -> DataFrame:
    """Maintain the `k` most requested names and `k` most requested genres per UTC day in `TrendingTerms`.

    Counts never decrease, so the new top k can be computed from the previous top k and the terms updated in a batch.
    """
    counts = (
        parse_search_requests(deduplicate_requests(requests), "requested_at")
        .select("requested_at", F.inline(requested_terms()))
        .groupBy(to_utc_date("requested_at").alias("request_day"), *TERM_COLUMNS)
        .agg(F.count("*").alias("request_count"))
    )

    def get_top_terms(df: DataFrame) -> DataFrame:
        latest = df.groupBy("request_day", *TERM_COLUMNS).agg(
            F.max("request_count").alias("request_count")
        )
        return top_k_per_group(
            latest,
            ["request_day", "term_kind"],
            [F.desc("request_count"), F.asc("term")],
            k,
        )

    return job.keep_current(
        TRENDING_TERMS, counts, get_top_terms, get_top_terms, "update"
    )


def join_requests_with_feedback(
    job: StreamJob,
    requests: DataFrame,
    feedback: DataFrame,
    join_window: timedelta = timedelta(minutes=30),
    num_salts: int = 8,
) -> DataFrame:
    """Join each request to the movies chosen within `join_window` and their wait times, or to nulls if none match.

    Either side may arrive first. A stream-stream outer join would emit an unmatched request only
    after its state expires. Instead, `Matches` stores a null row for every request plus every match,
    and the null row is filtered out on read once the request has a match. Feedback for a single
    request is salted across `num_salts` state partitions.
    """
    unique_requests = deduplicate_requests(requests.select("query_id", "requested_at"))
    selections = (
        reactions(feedback)
        .filter("chosen")
        .select(F.col("query_id").alias("answers"), "movieId", "reacted_at")
    )

    requested_at = F.col("requested_at")
    reacted_at = F.col("reacted_at")
    matches = unique_requests.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    ).join(
        selections.withColumn(
            "own_salt", F.pmod(F.hash("movieId", "reacted_at"), num_salts)
        ),
        (F.col("answers") == F.col("query_id"))
        & (F.col("own_salt") == F.col("salt"))
        & reacted_at.between(requested_at, requested_at + join_window),
    )
    wait_seconds = F.floor(
        (F.unix_micros(reacted_at) - F.unix_micros(requested_at)) / 1_000_000
    )
    events = matches.select(
        "query_id", "movieId", wait_seconds.alias("wait_seconds")
    ).unionByName(requests.select("query_id"), allowMissingColumns=True)
    job.run(
        events,
        lambda batch, batch_id: job.write_batch(
            "Matches", batch_id, _get_earliest_matches(batch)
        ),
    )

    match_log = job.read("Matches", _MATCHES_SCHEMA)
    matched = match_log.filter(F.isnotnull("movieId"))
    unmatched = match_log.filter(F.isnull("movieId")).join(
        matched.select("query_id").distinct(), "query_id", "left_anti"
    )
    return _get_earliest_matches(matched.unionByName(unmatched))


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("query_id", "movieId").agg(
        F.min("wait_seconds").alias("wait_seconds")
    )
