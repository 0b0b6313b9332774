"""Tests for reading CSV exports. All input files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from facetrank import schemas
from facetrank.operators.audits import audit_folder
from facetrank.sources import csv_files, csv_splits
from facetrank.sources.literals import literal_table
from tests.support import assert_same_rows, file_bytes_read, settings


@pytest.fixture(autouse=True, params=[2**20, 61], ids=["whole", "split"])
def split_bytes(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def read(spark, folder, kind: str, **file_contents: str):
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())
    return csv_files.read_export(spark, str(folder), kind)


@pytest.mark.parametrize("kind", ["credits", "ratings"])
def test_random_fields_round_trip_across_csv_formats(spark, tmp_path, kind):
    rng = random.Random(2)
    tokens = [*'",\\ a🎬', '""', '","'] + (
        [] if kind == "ratings" else ["\n", "\r\n", "\n\n", "\r"]
    )
    headers = list(schemas.EXPORT_HEADERS[kind])
    file_contents, expected = {}, []
    for index, line_ending in enumerate(["\n", "\r\n"] * 2):
        columns = rng.sample([*headers, "extra"], len(headers) + 1)
        rows = [
            {
                column: "".join(rng.choices(tokens, k=rng.randrange(7)))
                for column in columns
            }
            for _ in range(80)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=csv.QUOTE_ALL if index < 2 else csv.QUOTE_MINIMAL,
        )
        writer.writerows(
            [
                [],
                [column.upper() for column in columns],
                [],
                *[row.values() for row in rows],
            ]
        )
        file_contents[f"file {index}+%.csv"] = (
            "\ufeff" * (index % 3 == 0) + buffer.getvalue()
        )
        expected += [
            (f"file {index}+%.csv", *[row[header] or None for header in headers])
            for row in rows
        ]
    assert_same_rows(read(spark, tmp_path, kind, **file_contents), expected)


def test_reads_field_spanning_multiple_splits(spark, tmp_path):
    long_field = "line\n" * 500
    df = read(
        spark,
        tmp_path,
        "credits",
        a=f'id,"no\nte",cast,crew\n1,,"{long_field}",x\n2,,y,z',
    )
    assert_same_rows(df, [("a", "1", long_field, "x"), ("a", "2", "y", "z")])


@pytest.mark.parametrize("lines_per_batch", [1, 2, 5])
def test_reads_record_spanning_multiple_arrow_batches(spark, tmp_path, lines_per_batch):
    rows = [
        (str(index % 3), "\n" * (index % 4) + "a\n" * index or None, None)
        for index in range(12)
    ] * 2
    text = (
        'id,"no\nte",cast,crew\n'
        + "".join(f'{key},,"{cast or ""}",\n\n' for key, cast, _ in rows)
        + ",,,"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch}
    ):
        assert_same_rows(
            read(spark, tmp_path, "credits", a=text, b="").drop("file_name"),
            [*rows, (None, None, None)],
        )


def test_third_pass_reads_only_splits_with_partial_records(spark, tmp_path):
    split_size = 2**20
    record = f'1,"{"a" * 1017}",b\n'
    # The first split boundary falls inside the long line.
    text = (
        "id,cast,crew\n" + record * 1000 + f'2,"{"a" * 50_000}\nb",c\n' + record * 9000
    )
    (tmp_path / "a").write_text(text)
    bytes_before = file_bytes_read(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        assert_same_rows(
            read(spark, tmp_path, "credits").groupBy("crew_list").count(),
            [("b", 10_000), ("c", 1)],
        )
    assert 2 < (file_bytes_read(spark) - bytes_before) / len(text) < 2.6


def test_handles_ragged_records_and_incomplete_headers(spark, tmp_path):
    df = read(
        spark,
        tmp_path,
        "credits",
        a='id,cast,crew\n1\n2,"", c ,d\n',
        b="id,cast\n3,x\n",
        c="id,cast,crew",
    )
    assert_same_rows(df, [("a", "1", None, None), ("a", "2", None, " c ")])
    audit_df = audit_folder(spark, str(tmp_path), "credits")
    assert_same_rows(
        audit_df, [("a", 2, 1, 1, []), ("b", 1, 0, 0, ["crew"]), ("c", 0, 0, 0, [])]
    )


def test_malformed_quotes_do_not_drop_subsequent_records(spark, tmp_path):
    df = read(
        spark,
        tmp_path,
        "credits",
        a='id,cast,crew\n1,a 5" reel,x\n2,"b\nc",y\n3,"open,z\n4,d,e\n',
    )
    assert_same_rows(df.select("id"), [("1",), ("2",), ("3",), ("4",)])


def test_only_first_line_of_ratings_file_is_treated_as_header(spark, tmp_path):
    header = "userId,movieId,rating,timestamp\n"
    df = read(
        spark,
        tmp_path,
        "ratings",
        a=header + "1,2,3,4\n" + header,
        b="1,2,3,4\n" + header + "5,6,7,8\n",
    )
    assert_same_rows(
        df,
        [("a", "1", "2", "3", "4"), ("a", "userId", "movieId", "rating", "timestamp")],
    )


def test_reads_backslash_escaped_exports(spark, tmp_path):
    (tmp_path / "a").write_text('crew,id,cast\n"say \\"go\\", then",1,x\n')
    df = csv_files.read_escaped_export(spark, str(tmp_path), "credits", "\\")
    assert_same_rows(df, [("a", "1", "x", 'say "go", then')])


def test_trailing_quote_in_unquoted_field_is_literal(spark, tmp_path):
    rows = [
        (str(index), 'Vinyl 12"' if index in (3, 40) else "a", "b")
        for index in range(50)
    ]
    actual_df = read(
        spark, tmp_path, "credits", a="\n".join(["id,cast,crew", *map(",".join, rows)])
    )
    assert_same_rows(actual_df.drop("file_name"), rows)


def test_split_read_matches_whole_file_parse_for_random_text(spark, tmp_path):
    rng = random.Random(8)
    file_contents = {
        str(name): "".join(
            rng.choices([*'",,a\n\n', '""', "\r\n"], k=rng.randrange(1, 150))
        )
        for name in range(40)
    }
    for name, text in (file_contents := file_contents | {"blank": "\n\r\n"}).items():
        (tmp_path / name).write_bytes(text.encode())
    actual_df = csv_files.read_folder_records(spark, str(tmp_path))
    expected_df = csv_files.parse_text_records(
        literal_table(spark, file_contents.items(), "file string, text string")
    )
    assert_same_rows(
        actual_df.withColumn(
            "file", csv_files.file_name(spark, str(tmp_path), "file")
        ).select(expected_df.columns),
        expected_df,
    )


def test_strict_read_rejects_ratings_missing_user_column(spark, tmp_path):
    (tmp_path / "a").write_text("who,movieId,rating,timestamp\n" + "1,2,3,4\n" * 30)
    with pytest.raises(Exception, match="lacks one of the columns"):
        csv_files.read_export(spark, str(tmp_path), "ratings", strict=True).collect()


def test_a_runaway_cell_fails_instead_of_being_gathered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splits, "LONGEST_RECORD", 200)
    with pytest.raises(Exception, match="Is a quote missing"):
        read(
            spark,
            tmp_path,
            "credits",
            a='id,cast,crew\n1,"a,b\n' + "2,c,d\n" * 50 + '3,e",f\n',
        ).collect()


def test_oversized_field_spanning_multiple_arrow_batches_raises(
    spark, tmp_path, monkeypatch
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        test_a_runaway_cell_fails_instead_of_being_gathered(
            spark, tmp_path, monkeypatch
        )
