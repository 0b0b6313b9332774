from __future__ import annotations

import re
from collections import Counter

from facetrank.llm import jobs
from facetrank.llm.quality import assess_quality, filter_by_quality
from tests.llm.corpus import (
    to_multiset,
    make_df,
    edge_case_documents,
    random_text,
    uses_python_workers,
    sample,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rows = [
        *edge_case_documents(),
        (1, "a " * 8),
        (2, "a " * 9),
        (3, "x\n\nx\n \n \nx\r\n#<b> &"),
        (4, f"{random_text(5, 9)} {random_text(6, 42)}\t{random_text(5, 9)}"),
        (5, f"{random_text(5, 9)} {random_text(6, 41)}\n{random_text(5, 9)}"),
        (6, (random_text(7, 50) + "\n") * 400),
    ]
    assert to_multiset(
        assess_quality(make_df(spark, rows)).select(BASE_COLUMNS)
    ) == to_multiset(expected_metrics(*row) for row in rows)


def test_filters_lines_then_rejects_documents_that_lose_too_much_text(spark):
    # Synthetic page boilerplate followed by synthetic body text.
    body = random_text(1, 120)
    menu = "Home | Shop | Blog | Help"
    page_lines = [
        menu,
        "Read more",
        "This site uses cookies.",
        "BUY!! NOW!! CHEAP!!",
        "a heading",
        "",
        body,
    ]
    docs = make_df(
        spark,
        [
            (1, "\n".join(page_lines)),
            (2, f"{random_text(2, 30)}\n{random_text(3, 30).replace(' ', ' | ')}"),
            (3, body[:-1] + ". cut off"),
        ],
    )
    assessments = assess_quality(docs).select(
        "doc_id",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "base_failed",
        "kept",
    )
    assert to_multiset(assessments) == to_multiset(
        [
            (1, 2, 1, 2, False, True),
            (2, 1, 0, 0, False, False),
            (3, 0, 0, 0, False, True),
        ]
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert to_multiset(filtered.select("doc_id", "text", "row")) == to_multiset(
        [(1, f"\n{body}", "extra"), (3, body[:-1] + ". cut off", "extra")]
    )


def test_output_columns_replace_input_columns_with_same_name(spark):
    result = assess_quality(
        make_df(
            spark, [(1, "a b", "stale")], "doc_id bigint, text string, N_WORDS string"
        )
    )
    assert result.select("n_words").first()[0] == 2


def test_supports_selecting_subset_of_input_columns(spark, tmp_path):
    make_df(spark, [(1, "a b")]).write.parquet(str(tmp_path / "docs"))
    assert (
        assess_quality(spark.read.parquet(str(tmp_path / "docs")))
        .drop("text", "clean_text")
        .first()["a.b"]
        == "extra"
    )


def test_empty_table(spark):
    assert (
        assess_quality(make_df(spark, [])).isEmpty()
        and filter_by_quality(make_df(spark, [])).isEmpty()
    )


def test_job_avoids_python_workers_and_keeps_high_quality_documents(spark, test_data):
    result = jobs.quality_verdicts(spark, str(test_data / "sf0.01"))
    assert not uses_python_workers(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert to_multiset(
        [row[name] for name in BASE_COLUMNS] for row in rows_by_id.values()
    ) == to_multiset(
        expected_metrics(*row)
        for row in sample(test_data, "documents", "doc_id", "text")
    )
    labelled = [
        (rows_by_id[doc_id].kept, label)
        for doc_id, label in sample(test_data, "labels", "doc_id", "quality")
        if not rows_by_id[doc_id].base_failed
    ]
    assert sum(
        prediction == bool(label) for prediction, label in labelled
    ) >= 0.97 * len(labelled)
