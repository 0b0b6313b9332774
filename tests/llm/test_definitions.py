"""Check that jobs match their reference SQL on sample data and edge cases."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from facetrank.llm import definitions, jobs
from tests.llm.corpus import make_df, edge_case_documents, random_text
from tests.support import assert_same_rows

CASES = {
    "passages": (
        jobs.repeated_passages,
        "documents",
        definitions.REPEATED_PASSAGES_SQL,
    ),
    "pages": (jobs.archived_pages, "pages", definitions.ARCHIVED_PAGES_SQL),
    "classes": (
        jobs.near_duplicate_classes,
        "documents",
        definitions.NEAR_DUPLICATE_CLUSTERS_SQL,
    ),
    "neighbours": (
        jobs.embedding_neighbours,
        "embeddings",
        definitions.EMBEDDING_NEIGHBOURS_SQL,
    ),
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, test_data, tmp_path_factory) -> Path:
    if request.param == "sample":
        return test_data / "sf0.01"
    texts = [text for _, text in edge_case_documents()] + [
        f"{random_text(1, 40)} more",
        f"{random_text(2, 20)} and {random_text(3, 20)}",
    ]
    vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [2.0, 1.0],
        [0.0, 3.0],
        [1.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, 1e999],
        [],
        None,
    ]
    tables = {
        "documents": (enumerate(texts), "doc_id bigint, text string"),
        "pages": (
            [(i, None, text) for i, text in enumerate(texts)],
            "page_id bigint, url string, html string",
        ),
        "embeddings": (
            [(50 * i, vector) for i, vector in enumerate(vectors)],
            "vec_id bigint, embedding array<float>",
        ),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(
            str(edge_case_dir / f"{name}.parquet")
        )
    return edge_case_dir


@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(spark, data_dir, case):
    job, table, sql = CASES[case]
    path = data_dir / f"{table}.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
        assert_same_rows(
            job(spark, str(data_dir)), connection.sql(sql).to_arrow_table()
        )
