from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from facetrank.llm import jobs, sorted_runs
from facetrank.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    to_multiset,
    make_df,
    edge_case_documents,
    random_text,
    sample,
)


def brute_force(rows, length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - length + 1):
            min_doc_ids.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[data[offset : offset + length]] < doc_id:
                mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(data), mask.count(b"x"), spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def overlapping_documents():
    """Return documents that share substrings of a few source texts, including periodic texts and texts with null bytes."""
    rng = random.Random(1)
    sources = [
        random_text(11, 60),
        random_text(12, 60),
        "ab" * 100,
        "\x00" * 120,
        "".join(rng.choices("a\x00", k=400)),
    ]

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 45, 49, 50, 51, 70, 150])]

    rows = [
        (i, "".join(sample_substring() for _ in range(rng.randint(1, 5))))
        for i in range(300)
    ]
    # Repeat one phrase in many different contexts so that its anchors become hot keys.
    rows += [
        (
            1000 + i,
            " ".join(
                f"{random_text(i % 250 * 9 + j, 3)} a phrase that is on every single page"
                for j in range(6)
            ),
        )
        for i in range(300)
    ]
    return rows + edge_case_documents()


@pytest.mark.parametrize(
    "length, run_keys, fan_out", [(50, 2**18, 512), (50, 300, 4), (20, 4000, 8)]
)
def test_matches_brute_force_regardless_of_shuffle_count(
    spark, length, run_keys, fan_out
):
    rows = overlapping_documents()
    assert to_multiset(
        remove_duplicate_substrings(make_df(spark, rows), length, run_keys, fan_out)
    ) == to_multiset(brute_force(rows, length))


@pytest.mark.parametrize("runs", [1, 2, 7, 33])
def test_loser_trees_merge_front_coded_runs(runs):
    rng, encoded_runs, all_entries = np.random.default_rng(runs), [], []
    for run_index in range(runs):
        lengths = rng.integers(0, 13, rng.integers(1, 400))
        keys = (
            rng.integers(0, 2, (len(lengths), 12))
            * 200
            * (np.arange(12) < lengths[:, None])
        ).astype(np.uint8)
        labels = np.column_stack([0 * lengths - run_index, np.arange(len(lengths))])
        all_entries += zip(map(bytes, keys), labels.tolist())
        encoded_runs += [
            run
            for _, run in sorted_runs.front_encode(
                sorted_runs.build_sorted_run(keys, lengths, labels), 0 * lengths
            )
        ]
    merged = sorted_runs.merge_runs(encoded_runs, 12)
    assert list(map(bytes, merged.keys)) == sorted(key for key, _ in all_entries)
    assert sorted(zip(map(bytes, merged.keys), merged.labels.tolist())) == sorted(
        all_entries
    )
    assert merged.lcp.tolist() == sorted_runs.lcp_array(merged.keys).tolist()


def test_empty_table_and_texts_shorter_than_window(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).isEmpty()
    rows = [(doc_id, "x" * 49) for doc_id in range(9)]
    assert to_multiset(
        remove_duplicate_substrings(make_df(spark, rows))
    ) == to_multiset(brute_force(rows))


def test_job_matches_brute_force(spark, test_data):
    rows = brute_force(sample(test_data, "documents", "doc_id", "text"))
    expected = to_multiset(
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in rows
    )
    assert (
        to_multiset(jobs.repeated_passages(spark, str(test_data / "sf0.01")))
        == expected
    )
