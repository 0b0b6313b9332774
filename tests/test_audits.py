"""Tests for audits that have no SQL definition. The malformed values are synthetic."""

from __future__ import annotations

from facetrank.operators.audits import audit_list_formats
from tests.support import assert_same_rows, table


def test_counts_list_cells_by_parse_status(spark):
    genres = [None, "[]", "[{'id': 1}, {'id': 2}]", "not listed"]
    movies_df = table(spark, "raw_movies", [("1", "t", None, cell) for cell in genres])
    credits_df = table(
        spark,
        "raw_credits",
        [(None, "[{'id': 1}, {'id': None}]", r"{'name': 'a\xa0b'}")] * 2,
    )
    expected = [
        ("genres", "missing", 1, 0),
        ("genres", "plain", 2, 2),
        ("genres", "unreadable", 1, 0),
        ("cast_list", "repaired", 2, 4),
        ("crew_list", "repaired", 2, 2),
    ]
    assert_same_rows(audit_list_formats(movies_df, credits_df), expected)
