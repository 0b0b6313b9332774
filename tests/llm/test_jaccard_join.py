from __future__ import annotations

import random
from itertools import combinations

import pytest

from facetrank.llm import jaccard_join, jobs
from facetrank.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    to_multiset,
    make_df,
    edge_case_documents,
    random_text,
    sample,
)


def brute_force(rows):
    doc_words = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]
    degrees = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingles[left] & shingles[right]) >= 4 * (min_size + max_size)
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    for (doc_id, _), members, degree in zip(rows, clusters, degrees):
        yield doc_id, min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        ), len(members), degree


def near_duplicate_documents():
    rng = random.Random(0)
    base_words = random_text(20, 120).split()
    chain_words = random_text(21, 400).split()
    rows = []
    for i in range(150):
        edited = base_words.copy()
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(base_words))] = f"typo{i}"
        rows.append((i, " ".join(edited)))
    rows += [
        (200 + step, " ".join(chain_words[8 * step : 8 * step + 120]))
        for step in range(30)
    ]
    # The truncated copies keep 40 of 50 shingles (exactly the 0.8 threshold) and 39 (just below it).
    for doc_id, prefix_length in ((300, 44), (310, 43)):
        rows += [
            (doc_id, random_text(doc_id, 54)),
            (doc_id + 1, " ".join(random_text(doc_id, 54).split()[:prefix_length])),
        ]
    return [
        *rows,
        (400, "Two words"),
        (401, " two\nWORDS "),
        (402, "two"),
        (403, ""),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(small_bucket=4, task_bucket=30, block_shingles=8000),
        JoinSettings(block_shingles=700, few_blocks=1),
    ],
)
def test_matches_brute_force_with_small_and_tiled_groups(spark, settings):
    rows = near_duplicate_documents()
    assert to_multiset(
        cluster_near_duplicates(make_df(spark, rows), settings)
    ) == to_multiset(brute_force(rows))


def test_keeps_one_row_per_cluster(spark):
    docs = make_df(spark, edge_case_documents())
    deduplicated = drop_near_duplicates(docs)
    duplicates = to_multiset(
        [
            (None, random_text(1, 40)),
            (904, random_text(2, 40)),
            (905, random_text(2, 40)),
        ]
    )
    assert (
        deduplicated.columns == docs.columns
        and to_multiset(deduplicated.select("doc_id", "text"))
        == to_multiset(edge_case_documents()) - duplicates
    )


def test_tiled_group_keeps_lowest_doc_id(spark):
    rows = near_duplicate_documents()[:180]
    deduplicated = drop_near_duplicates(
        make_df(spark, rows), JoinSettings(block_shingles=3000)
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        {cluster_id for _, cluster_id, *_ in brute_force(rows)}
    )


def test_nearly_identical_documents_skip_tile_verification(spark, monkeypatch):
    def assert_no_tiles(settings, batches):
        assert not list(batches)
        yield from ()

    monkeypatch.setattr(jaccard_join, "_verify_tiles", assert_no_tiles)
    docs = make_df(spark, [(i, f"{random_text(1, 100)} page{i}") for i in range(6000)])
    assert to_multiset(cluster_near_duplicates(docs).drop("doc_id")) == {
        (0, 6000, 5999): 6000
    }


def test_revision_chain_cost_is_linear_in_edge_count(spark, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)
    verify_tiles = jaccard_join._verify_tiles

    def count_rows(batch):
        rows_processed.add(len(batch))
        return batch

    monkeypatch.setattr(
        jaccard_join,
        "_verify_tiles",
        lambda settings, batches: verify_tiles(settings, map(count_rows, batches)),
    )
    # Each revision slides the window by six words, so it matches only the previous and next revisions.
    num_revisions = 2000
    words = random_text(5, 12_100).split()
    docs = make_df(
        spark,
        [
            (step, " ".join(words[6 * step : 6 * step + 80]))
            for step in range(num_revisions)
        ],
    )
    clusters = cluster_near_duplicates(docs, JoinSettings(block_shingles=4000))
    assert to_multiset(clusters.drop("doc_id")) == {
        (0, num_revisions, 2): num_revisions - 2,
        (0, num_revisions, 1): 2,
    }
    # The chain spans 166 blocks, but each revision overlaps only 24 others.
    assert rows_processed.value <= 25 * num_revisions


def test_band_size_decreases_with_lower_threshold():
    assert [
        JoinSettings(threshold).band_tokens for threshold in (1, 0.8, 0.5, 0.05)
    ] == [128, 4, 2, 0]


def test_higher_recall_requires_more_runs():
    assert (
        1
        == JoinSettings(threshold=1).runs
        < JoinSettings(recall=0.9).runs
        < JoinSettings().runs
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, test_data):
    expected = to_multiset(
        brute_force(sample(test_data, "documents", "doc_id", "text"))
    )
    assert (
        to_multiset(jobs.near_duplicate_classes(spark, str(test_data / "sf0.01")))
        == expected
    )
