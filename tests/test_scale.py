"""Tests for behaviour on a cluster: hot key splitting, shared scratch storage and scratch cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from facetrank.operators.ratings import get_current_ratings
from facetrank.operators.skew import join_summary, materialize_limit, top_k_per_group
from facetrank.runtime import scratch
from facetrank.runtime.concurrency import run_concurrently
from tests.support import assert_same_rows, executed_plan, settings, table

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 1)) AS key"
    )


def test_join_summary_uses_skew_join_for_hot_key(spark, skewed):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in executed_plan(
            join_summary(skewed, skewed.groupBy("key").count(), "key")
        )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = executed_plan(top_k_per_group(skewed, ["key"], [F.desc("id")], 3))
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize("second", [-62_000_000_000, 0, 253_402_300_799])
def test_latest_rating_is_exact_without_sorting(spark, second):
    ratings = [
        ("5", second - 1),
        ("0.5", second),
        ("0.5000000000000001", second),
        ("0.5", second),
    ]
    current_df = get_current_ratings(
        table(
            spark,
            "raw_ratings",
            [("1", "2", rating, str(ts)) for rating, ts in ratings],
        )
    )
    current_df = current_df.select("rating", F.unix_seconds("ts"))
    assert "Sort" not in executed_plan(current_df)
    assert current_df.collect() == [(0.5000000000000001, second)]


def test_range_partitioned_top_k_matches_window_ranks_for_large_k(spark, skewed):
    order_by = [F.desc("id")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        range_ranked_df = top_k_per_group(skewed, ["key"], order_by, 15_000)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 15_000}):
        assert_same_rows(
            range_ranked_df, top_k_per_group(skewed, ["key"], order_by, 15_000)
        )


@pytest.mark.parametrize("limit", [7, 120_000, 10**10])
def test_materialize_limit_supports_small_and_large_limits(spark, limit):
    assert materialize_limit(spark.range(150_000), limit).distinct().count() == min(
        limit, 150_000
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        (materialized_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
