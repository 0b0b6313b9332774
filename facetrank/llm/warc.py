"""Write web pages to WARC 1.1 archives with a capture index, and read them back by index lookup.

A collection is a folder containing `archives/*.warc.gz`, with one gzip member per record,
and `index/`. Payloads are deduplicated: each is stored once, and its other captures are revisit records.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm import capture_index
from facetrank.llm.batches import rows_to_batches, iter_rows, slice_batches
from facetrank.llm.frames import null_to_empty, checkpoint_and_release_shuffles
from facetrank.llm.shared_files import SharedFolder, resolve_folder_uri, gzip_member
from facetrank.runtime import files
from facetrank.runtime.concurrency import get_parallelism

# WARC profile URI for a revisit whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_BYTES_PER_READER = 2**20

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "is_revisit": pa.bool_(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_RECORD_LOCATION_TYPE = "struct<file:string,offset:bigint,length:bigint>"
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_collection(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**28,
    archive_records: int = 2**17,
    block_lines: int = 1024,
    gzip_level: int = 3,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new collection, and build its index.

    Among rows with identical payloads of at least `min_revisit_bytes`, those with the smallest `page_id`
    (nulls last) become responses, and the rest become revisits of one of them. Null `html` becomes an
    empty payload, and long payloads are not truncated. A null `url` becomes empty, and invalid URL
    characters are percent-encoded in the record. Duplicate rows each get their own record. Other columns
    are ignored, and empty input produces an empty collection.
    """
    spark = pages.sparkSession
    index_path = files.join(folder, "index")
    if files.exists(spark, index_path):
        raise FileExistsError(f"{folder} already holds a collection.")
    payload = null_to_empty("html").cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        null_to_empty("url").alias("url"),
        payload.alias("payload"),
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    )
    eligible_df = payloads_df.where(F.length("payload") >= min_revisit_bytes)
    digest_counts_df = eligible_df.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    originals_df = checkpoint_and_release_shuffles(
        digest_counts_df.where(F.col("copies") > 1).drop("copies")
    )

    uri = resolve_folder_uri(spark, files.join(folder, "archives"))
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archives, uri, date, archive_bytes, archive_records, gzip_level
    )
    records_df = payloads_df.join(originals_df, "digest", "left").select(
        "page_id", "url", "digest", "payload", "original"
    )
    captures_df = checkpoint_and_release_shuffles(
        records_df.mapInArrow(write_partition, from_arrow_schema(_CAPTURE_SCHEMA))
    )

    # Store the payload location in each revisit's index entry to avoid a second lookup on read.
    captures_df = captures_df.withColumn("record", F.struct("file", "offset", "length"))
    responses_df = captures_df.where(~F.col("is_revisit")).join(
        originals_df, "digest", "left_semi"
    )
    payload_locations_df = checkpoint_and_release_shuffles(
        responses_df.groupBy("digest").agg(
            F.min(F.struct("url", "record")).record.alias("response")
        )
    )
    revisits_df = captures_df.where("is_revisit").join(payload_locations_df, "digest")
    entries_df = revisits_df.unionByName(
        captures_df.where(~F.col("is_revisit")), allowMissingColumns=True
    )
    capture_index.write_index(
        entries_df.select("url", "page_id", "record", "response"),
        index_path,
        block_lines,
    )


def read_captures(prefixes: DataFrame, folder: str) -> DataFrame:
    """Read the captures whose index keys start with each distinct `prefix`. See `capture_index` for prefix helpers.

    Returns `page_id`, `url`, `record_type`, `refers_to` (a revisit's original page), and the full `payload`
    with its SHA-256 `payload_digest`. The read fails if a payload does not match its record's digest.
    Null and unmatched prefixes return no rows.
    """
    spark = prefixes.sparkSession
    entries_df = capture_index.look_up(
        prefixes,
        files.join(folder, "index"),
        f"record {_RECORD_LOCATION_TYPE}, response {_RECORD_LOCATION_TYPE}",
    )
    offset_bucket = F.floor(F.col("record.offset") / _BYTES_PER_READER)
    locations_df = entries_df.select("record", "response").repartition(
        get_parallelism(spark), "record.file", offset_bucket
    )
    read_partition = partial(
        _read_records, resolve_folder_uri(spark, files.join(folder, "archives"))
    )
    return locations_df.sortWithinPartitions("record").mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and the payload following the HTTP headers."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) != int(
        fields["Content-Length"]
    ) + len(_BLANK_LINE):
        raise ValueError("Not a whole WARC record.")
    return fields, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str,
    digest: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    def make_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"

    block = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": "" if page_id is None else page_id,
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original["page_id"], original["url"])
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], _URL_CHARACTERS)
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _write_archives(
    uri: str,
    date: str,
    most_bytes: int,
    most_records: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
):
    def iter_gzip_members(
        rows: Iterator[tuple], captures: list[tuple]
    ) -> Iterator[bytes]:
        offset = 0
        for page_id, url, digest, payload, original in rows:
            is_revisit = original is not None and original["page_id"] != page_id
            member = gzip_member(
                _serialize_record(
                    date,
                    page_id,
                    url,
                    digest,
                    payload,
                    original if is_revisit else None,
                ),
                level,
            )
            captures.append((page_id, url, digest, is_revisit, offset, len(member)))
            yield member
            if (offset := offset + len(member)) >= most_bytes or len(
                captures
            ) >= most_records:
                return

    rows = iter_rows(slice_batches(batches, "payload"))
    for first_row in rows:
        captures = []
        file_name = SharedFolder(uri).publish(
            iter_gzip_members(chain([first_row], rows), captures), ".warc.gz"
        )
        yield from rows_to_batches(
            ((*capture, file_name) for capture in captures), _CAPTURE_SCHEMA
        )


def _read_records(uri: str, batches: Iterator[pa.RecordBatch]):
    def parse_page_id(fields: dict[str, str]) -> int | None:
        return int(fields["Page-ID"]) if fields["Page-ID"] else None

    def read_page(record_location: dict, response_location: dict | None) -> tuple:
        fields, payload = parse_record(
            record_reader.read_member(*record_location.values())
        )
        refers_to = None
        if fields["WARC-Type"] == "revisit":
            original_fields, payload = parse_record(
                response_reader.read_member(*response_location.values())
            )
            refers_to = parse_page_id(original_fields)
        digest = hashlib.sha256(payload).hexdigest()
        if fields["WARC-Payload-Digest"] != f"sha256:{digest}":
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest."
            )
        return (
            parse_page_id(fields),
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            refers_to,
            digest,
            payload,
        )

    with SharedFolder(uri) as record_reader, SharedFolder(uri) as response_reader:
        yield from rows_to_batches(
            (read_page(*row) for row in iter_rows(batches)), _PAGE_SCHEMA
        )
