from __future__ import annotations

import corpus_pipeline
from facetrank.llm.bpe import encode_documents
from facetrank.llm.frames import checkpoint_and_release_shuffles
from tests.llm.corpus import to_multiset, make_df, edge_case_documents, random_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_every_stage_takes_effect(spark):
    # The password is a fake test value.
    text_with_secret = f"{random_text(30, 60)} password=madeup123 {random_text(31, 60)}"
    rows = [
        *edge_case_documents(),
        (1, f"Home | Shop | Blog | Help\n{text_with_secret}"),
        (2, f"{text_with_secret} More."),
        (3, "Too short."),
    ]
    docs = input_df = make_df(
        spark, [(*row, None, None, 0) for row in rows], DOCUMENTS_SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_and_release_shuffles(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
    expected_rows = [
        (1, text_with_secret.replace("password=madeup123", "[REDACTED]")),
        (903, random_text(1, 40)),
        (904, random_text(2, 40)),
        (905, random_text(3, 40)),
        (906, random_text(4, 30_000)),
    ]
    assert to_multiset(docs.select("doc_id", "text", "n_chars")) == to_multiset(
        (*row, len(row[1])) for row in expected_rows
    )
    assert to_multiset(
        corpus_pipeline.encode(spark, docs, "").drop("n_tokens")
    ) == to_multiset(encode_documents(make_df(spark, expected_rows)))


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
