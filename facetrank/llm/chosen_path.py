"""Chosen Path similarity join over MinHash sketches (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all nodes in one bucket. A bucket is split by the tokens at sampled positions, with
the sample count chosen so that a pair at the threshold shares one child bucket in expectation. Small
buckets are searched by brute force. Buckets that remain large after the final split are treated as
near-duplicates, and all their members are connected. Buckets too large for a single task are split
with Spark; the remaining splits run locally within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count
from math import comb, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.llm.batches import flatten_text_bytes, mix64
from facetrank.llm.frames import checkpoint_and_release_shuffles
from facetrank.llm.shingles import SKETCH_TOKENS
from facetrank.runtime.concurrency import get_parallelism

_NUM_SPLITS = 9
# Checking bucket sizes requires a shuffle, so only do it every few splits.
_SPLITS_PER_CHECK = 3
_MEMBERS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class PathSearch:
    """Search parameters. `recall` applies to pairs exactly at `threshold`; more similar pairs have higher recall."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 128
    task_bucket: int = 2**14
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1).")

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens. This filter uses up to 10% of the false negative budget."""
        return sum(
            miss_prob <= (1 - self.recall) / 10
            for miss_prob in accumulate(self._agreement_odds())
        )

    @property
    def runs(self) -> int:
        """Number of independent runs needed to reach the target recall."""
        match_probs = list(enumerate(self._agreement_odds()))[self.least_agreement :]
        outcomes = [
            (prob, self._separation_odds(n_matches / SKETCH_TOKENS))
            for n_matches, prob in match_probs
        ]
        recalls = (
            sum(prob * (1 - miss_prob**runs) for prob, miss_prob in outcomes)
            for runs in count()
        )
        return next(
            runs for runs, recall in enumerate(recalls) if recall >= self.recall
        )

    @property
    def band_tokens(self) -> int:
        """Largest LSH band width for which similar pairs sharing no band use at most 0.1% of the false negative budget."""
        max_miss_prob = (1 - self.recall) / 1000
        for width in range(SKETCH_TOKENS, 0, -1):
            if (1 - self.threshold**width) ** (SKETCH_TOKENS // width) <= max_miss_prob:
                return width
        return 0

    def _agreement_odds(self) -> list[float]:
        """Return the binomial distribution of the matching token count for a pair at the threshold."""
        p, n = self.threshold, SKETCH_TOKENS
        return [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]

    def _separation_odds(self, similarity: float) -> float:
        """Return the probability that a pair shares no bucket after a run (extinction of a branching process)."""
        n_samples, extra_sample_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(_NUM_SPLITS):
            branch_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**n_samples * (
                1 - extra_sample_prob + extra_sample_prob * branch_miss_prob
            )
        return miss_prob


def find_candidate_edges(sketches: DataFrame, search: PathSearch) -> DataFrame:
    """Return star graph edges (`node`, `other`) connecting every pair found by any run. Runs execute in lockstep."""
    roots = F.array(
        *[F.xxhash64(F.lit(search.seed), F.lit(run)) for run in range(search.runs)]
    )
    members = sketches.withColumn("path", F.explode(roots))
    local_buckets = []
    dense_edges = []
    fits_in_task = F.col("size") <= search.task_bucket
    for splits in range(_SPLITS_PER_CHECK, _NUM_SPLITS + 1, _SPLITS_PER_CHECK):
        for _ in range(_SPLITS_PER_CHECK):
            members = _split(members, search.threshold)
        sizes = checkpoint_and_release_shuffles(
            members.groupBy("path")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        local_buckets.append(
            members.join(sizes.filter(fits_in_task), "path").select(
                "path", "node", F.lit(splits).alias("splits")
            )
        )
        if sizes.filter(~fits_in_task).isEmpty():
            break
        oversized = checkpoint_and_release_shuffles(
            members.join(
                checkpoint_and_release_shuffles(sizes.filter(~fits_in_task)), "path"
            ).select("path", "node")
        )
        members = oversized.join(sketches, "node")
    else:
        representatives = checkpoint_and_release_shuffles(
            oversized.groupBy("path").agg(F.min("node").alias("other"))
        )
        dense_edges.append(oversized.join(representatives, "path").drop("path"))

    local_members = reduce(DataFrame.union, local_buckets).join(sketches, "node")
    local_members = local_members.repartition(
        get_parallelism(sketches.sparkSession), "path"
    ).sortWithinPartitions("path")
    local_edges = local_members.mapInArrow(
        partial(_search_buckets, search), "node bigint, other bigint"
    )
    return reduce(DataFrame.unionByName, dense_edges, local_edges)


def hash_sketch_bands(search: PathSearch) -> Column:
    """Hash the LSH bands of the `sketch` column. If the threshold is too low for safe banding, all rows share one hash."""
    band_bytes = 2 * search.band_tokens
    starts = (
        range(1, 2 * SKETCH_TOKENS - band_bytes + 2, band_bytes) if band_bytes else [1]
    )
    return F.array(
        *[
            F.xxhash64(F.lit(start), F.substring("sketch", start, band_bytes))
            for start in starts
        ]
    )


def _split(members: DataFrame, threshold: float) -> DataFrame:
    """Assign members to child buckets, sampling `1 / threshold` token positions per bucket on average."""
    uniform_draw = F.shiftrightunsigned("path", 11) / 2**53
    samples = F.sequence(
        F.lit(1), floor(1 / threshold) + (uniform_draw < 1 / threshold % 1).cast("int")
    )
    branch = F.xxhash64("path", "sample")
    token = F.substring(
        "sketch", (2 * F.pmod(branch, F.lit(SKETCH_TOKENS)) + 1).cast("int"), F.lit(2)
    )
    return (
        members.withColumn("sample", F.explode(samples))
        .withColumn("path", F.xxhash64(branch, token))
        .drop("sample")
    )


def _search_buckets(
    search: PathSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search the input in chunks of complete buckets. Rows must be sorted by bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        paths = buffer["path"].to_numpy()
        if (
            last_bucket_start := np.searchsorted(paths, paths[-1])
        ) >= _MEMBERS_PER_CHUNK:
            yield _descend(search, buffer[:last_bucket_start])
            buffer = buffer[last_bucket_start:]
    if buffer is not None:
        yield _descend(search, buffer)


def _descend(search: PathSearch, buckets: pa.RecordBatch) -> pa.RecordBatch:
    nodes, first_rows, members = np.unique(
        buckets["node"].to_numpy(), return_index=True, return_inverse=True
    )
    tokens = (
        flatten_text_bytes(buckets["sketch"])[0]
        .view("<u2")
        .reshape(-1, SKETCH_TOKENS)[first_rows]
    )
    paths, splits = (
        buckets["path"].to_numpy().view(np.uint64),
        buckets["splits"].to_numpy(),
    )
    roots = np.arange(len(nodes))
    min_matches = search.least_agreement
    while len(members):
        order = np.argsort(paths, kind="stable")
        members, paths, splits = members[order], paths[order], splits[order]
        starts, ends = (
            np.searchsorted(paths, paths, side) for side in ("left", "right")
        )
        is_small = ends - starts <= search.small_bucket

        rows = np.flatnonzero(is_small)
        for offset in count(1):
            if not len(rows := rows[rows + offset < ends[rows]]):
                break
            pairs = np.stack([members[rows], members[rows + offset]])
            pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
            n_matches = np.count_nonzero(tokens[pairs[0]] == tokens[pairs[1]], axis=1)
            roots = _union_components(roots, pairs[:, n_matches >= min_matches])
        is_dense = ~is_small & (splits == _NUM_SPLITS)
        roots = _union_components(
            roots, np.stack([members, members[starts]])[:, is_dense]
        )

        n_samples = np.floor(1 / search.threshold + paths / 2.0**64) * ~(
            is_small | is_dense
        )
        rows, sample_ids = np.nonzero(np.arange(n_samples.max()) < n_samples[:, None])
        branches = mix64(paths[rows] + sample_ids.astype(np.uint64))
        members, splits = members[rows], splits[rows] + 1
        paths = mix64(branches + tokens[members, branches % np.uint64(SKETCH_TOKENS)])
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[is_non_root], nodes[roots][is_non_root]], ["node", "other"]
    )


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the components linked by `pairs` (union-find) and return each node's root, the smallest in its component."""
    while (pairs := roots[pairs][:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
