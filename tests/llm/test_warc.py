"""Tests for writing and reading WARC collections. All pages and URLs in this file are synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from facetrank.llm import jobs
from facetrank.llm.capture_index import host_prefix, page_prefix, url_key, url_prefix
from facetrank.llm.warc import read_captures, write_collection
from tests.llm.corpus import to_multiset, make_df, random_text, sample

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROWS = [
    *[
        (
            page_id,
            f"https://www.site{page_id % 3}.example.org/p{page_id % 20}",
            random_text(page_id % 50, 30),
        )
        for page_id in range(10, 130)
    ],
    *[(1, "http://example.org/twice", "é" * 50)] * 2,
    (2, "http://example.org/é b\r\nWARC-Type: x {", "é" * 50),
    (None, None, "é" * 50),
    (3, "", "x" * 99),
    (4, "no url", "x" * 99),
    (5, None, None),
    (6, "http://example.org/", ""),
    (7, "http://example.org/", "\r\n\r\nWARC/1.0\r\n\r\n" + random_text(1, 60_000)),
]


def expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        first_id = min(
            other_id
            for other_id, content in payloads
            if content == payload and other_id is not None
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "a collection"
    write_collection(
        make_df(spark, ROWS, PAGES_SCHEMA),
        str(folder),
        archive_records=25,
        block_lines=4,
    )
    return folder


def test_all_pages_round_trip(spark, collection):
    prefixes_df = make_df(spark, ROWS, PAGES_SCHEMA).select(
        page_prefix("url", F.col("page_id")).alias("prefix")
    )
    captures_df = read_captures(prefixes_df, str(collection))
    assert to_multiset(
        captures_df.select(
            "page_id",
            F.length("payload"),
            F.sha2("payload", 256),
            "record_type",
            "refers_to",
        )
    ) == to_multiset(expected_records(ROWS))


def test_url_and_host_lookups_span_index_blocks(spark, collection):
    prefixes = [
        host_prefix(F.lit("site1.example.org")),
        url_prefix(F.lit("HTTP://site2.example.org:80/p1/#top")),
        F.lit("zz"),
        F.lit(None),
    ]
    captures_df = read_captures(
        spark.range(1).select(F.explode(F.array(*prefixes)).alias("prefix")),
        str(collection),
    )
    assert sorted(row.page_id for row in captures_df.collect()) == [
        page_id for page_id in range(10, 130) if page_id % 3 == 1 or page_id % 60 == 41
    ]


def test_archives_are_standard_gzip_with_deduplicated_payloads(collection):
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (collection / "archives").iterdir()
    )
    assert (
        content.count(b"WARC/1.1\r\n") == content.count(b"\r\nWARC-Type: ") == len(ROWS)
    )
    assert content.count(random_text(10, 30).encode()) == 1


def test_existing_collection_is_not_overwritten(spark, collection):
    with pytest.raises(FileExistsError):
        write_collection(make_df(spark, [], PAGES_SCHEMA), str(collection))


def test_corrupt_record_raises(spark, tmp_path):
    write_collection(make_df(spark, ROWS[:1], PAGES_SCHEMA), str(tmp_path))
    archive = next((tmp_path / "archives").iterdir())
    # Corrupt the archive by zeroing its last 20 bytes.
    archive.write_bytes(archive.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        read_captures(make_df(spark, [("",)], "prefix string"), str(tmp_path)).collect()


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://ann@www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "example.org:8080": "org,example:8080)/",
        None: ")/",
    }
    assert (
        dict(
            make_df(spark, zip(expected), "url string")
            .select("url", url_key("url"))
            .collect()
        )
        == expected
    )


def test_job_on_sample_and_empty_tables(spark, test_data, tmp_path):
    assert to_multiset(
        jobs.archived_pages(spark, str(test_data / "sf0.01"))
    ) == to_multiset(
        expected_records(sample(test_data, "pages", "page_id", "url", "html"))
    )
    make_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.archived_pages(spark, str(tmp_path)).isEmpty()
