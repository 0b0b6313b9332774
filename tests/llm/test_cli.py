from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from facetrank.llm.cli import main
from tests.llm.corpus import to_multiset, make_df, random_text


def test_commands_chain_without_overwriting_existing_output(spark, tmp_path):
    # The password is a fake test value.
    text = f"{random_text(1, 60)} password=madeup123 {random_text(2, 60)}"
    rows = [
        (1, f"Home | Shop | Blog\n{text}", "web"),
        (2, f"{text} More.", "web"),
        (3, "Too short.", "web"),
    ]
    table_path = str(tmp_path / "raw")
    make_df(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        table_path
    )
    for command in ("clean", "dedup", "redact", "mix"):
        main([command, table_path, table_path := str(tmp_path / command)])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["clean", str(tmp_path / "raw"), table_path])
    redacted = text.replace("password=madeup123", "[REDACTED]")
    assert to_multiset(spark.read.parquet(table_path).select("doc_id", "text")) == {
        (1, redacted): 1
    }


def test_encode_count_and_decode_are_consistent(spark, tmp_path):
    make_df(spark, [(1, "Two words")]).write.parquet(str(tmp_path / "raw"))
    for command, table in (("encode", "raw"), ("count", "raw"), ("decode", "encode")):
        main([command, str(tmp_path / table), str(tmp_path / command)])
    count_row, decoded_row = (
        spark.read.parquet(str(tmp_path / table)).first()
        for table in ("count", "decode")
    )
    assert (count_row.n_tokens, decoded_row.text) == (2, "two</w> words</w>")


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("cut-repeats", "documents", "."),
        ("format-chats", "conversations", "."),
        ("archive", "pages", "index/shards"),
        ("neighbours", "embeddings", "."),
    ],
)
def test_command_writes_non_empty_output(
    spark, test_data, tmp_path, command, table, written
):
    input_path = str(test_data / "sf0.001" / f"{table}.parquet")
    main(
        [
            command,
            input_path,
            str(tmp_path / "out"),
            *(["--queries", input_path] if command == "neighbours" else []),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "out" / written)).isEmpty()
