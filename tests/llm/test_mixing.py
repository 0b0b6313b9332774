from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from facetrank.llm import jobs
from facetrank.llm.mixing import (
    MixTarget,
    choose_exponent,
    mix_sources,
    resample_sources,
)
from tests.llm.corpus import to_multiset, make_df, edge_case_documents, sample

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
TOKENS = np.array([900.0, 100.0])
SOURCES = np.array([1.0, 1.0])


def test_exponent_reaches_target_entropy_or_stops_at_max_epochs():
    # At exponent 1/2 the weights are 3/4 and 1/4, so the small source is sampled for 2.5 epochs.
    entropy = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))
    assert choose_exponent(
        TOKENS, SOURCES, 1000, MixTarget(entropy, max_epochs=9)
    ) == pytest.approx(0.5)
    assert choose_exponent(
        TOKENS, SOURCES, 1000, MixTarget(1.0, max_epochs=2.5)
    ) == pytest.approx(0.5)
    assert choose_exponent(TOKENS, SOURCES, 1000, MixTarget(0.1)) == 1
    with pytest.raises(ValueError):
        choose_exponent(TOKENS, SOURCES, 3000, MixTarget(max_epochs=2))


def test_meets_token_budgets_regardless_of_partitioning(spark):
    docs = make_df(
        spark,
        [(doc_id, "one", "large" if doc_id < 900 else None) for doc_id in range(1000)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    target = MixTarget(1.0, max_epochs=2.5)
    samples = mix_sources(docs, target).collect()
    assert to_multiset(samples) == to_multiset(mix_sources(docs.repartition(7), target))
    source_counts = Counter(row.source for row in samples)
    assert source_counts["large"] in (749, 750) and source_counts[None] in (249, 250)
    doc_counts = Counter(row.doc_id for row in samples)
    assert {doc_counts[doc_id] for doc_id in range(900)} == {0, 1} and {
        doc_counts[doc_id] for doc_id in range(900, 1000)
    } == {2, 3}
    assert sum(
        row.source is None for row in samples if row.position < 0.5
    ) == pytest.approx(125, abs=20)
    epoch_orders = [
        [
            row.doc_id
            for row in sorted(samples, key=lambda row: (row.position, row.doc_id))
            if row.source is None and row.epoch == epoch
        ]
        for epoch in (0, 1)
    ]
    assert epoch_orders[0] != epoch_orders[1] and sorted(epoch_orders[0]) == sorted(
        epoch_orders[1]
    )


def test_proportional_mix_samples_each_non_blank_row_once(spark):
    rows = [
        (doc_id, text, None if doc_id == 904 else "web")
        for doc_id, text in edge_case_documents()
    ]
    docs = make_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    mixed = resample_sources(docs, MixTarget(entropy=0))
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.select("doc_id", "text", "source")) == to_multiset(
        row for row in rows if (row[1] or "").strip()
    )


def test_empty_table(spark):
    assert mix_sources(
        make_df(spark, [], SOURCE_DOCUMENTS_SCHEMA), MixTarget(budget=100)
    ).isEmpty()


def test_job_token_counts_match_source_weights(spark, test_data):
    token_counts = [
        len(text.encode().split()) for text, in sample(test_data, "documents", "text")
    ]
    samples = jobs.training_mix(spark, str(test_data / "sf0.01")).collect()
    weights = {row.source: row.weight for row in samples}
    assert sum(weights.values()) == pytest.approx(1)
    assert (
        -sum(weight * math.log(weight, len(weights)) for weight in weights.values())
        >= MixTarget().entropy - 1e-9
    )
    for source, weight in weights.items():
        assert (
            -1e-6
            <= weight * sum(token_counts)
            - sum(row.n_tokens for row in samples if row.source == source)
            <= max(token_counts)
        )
