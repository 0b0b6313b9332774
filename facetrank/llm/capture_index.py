"""A two-level index mapping URLs to the storage locations of their captures.

Each entry is a line of the form `<URL key> <page id> <JSON>`. Lines are globally sorted across shards and
stored in gzip blocks. Each shard ends with a sparse index holding the first key, last key and byte range
of each block. A lookup binary-searches the shard list, then the shard's block index, then the matching blocks.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.llm.batches import rows_to_batches, iter_rows
from facetrank.llm.frames import null_to_empty, checkpoint_and_release_shuffles
from facetrank.llm.shared_files import SharedFolder, resolve_folder_uri, gzip_member
from facetrank.runtime import files
from facetrank.runtime.concurrency import get_parallelism

# Optional scheme, userinfo and "www"; then host (1), port (2), path (3) and query (4).
_URL_PATTERN = (
    r"(?is)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)(?!\d)|(:\d+))?([^?#]*)\??([^#]*)"
)
_SHARD_SCHEMA = pa.schema(
    {
        "first": pa.string(),
        "last": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_PROBE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "prefix": pa.string(),
    }
)
_LINE_SCHEMA = pa.schema({"line": pa.string()})


class Extent(NamedTuple):
    """A key range and the location of the gzip member holding its lines or, for a shard, its block index."""

    first: str
    last: str
    offset: int
    length: int
    file: str | None = None


def url_key(url: str | Column) -> Column:
    """A key under which a site's pages sort together: `https://www.Example.org/a/?y=2&x=1` is `org,example)/a?x=1&y=2`.

    Scheme, login, `www`, default port, trailing slashes, fragment, case and the order of parameters do not count.
    """
    normalised = F.lower(
        F.regexp_replace(F.trim(null_to_empty(url)), r"[\x00-\x20]", "%20")
    )
    host, port, path, query = (
        F.regexp_extract(normalised, _URL_PATTERN, group) for group in range(1, 5)
    )
    parameters = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    reversed_host = F.array_join(
        F.reverse(F.array_remove(F.split(host, r"\."), "")), ","
    )
    return F.concat_ws(
        "?",
        F.concat(reversed_host, port, F.lit(")/"), F.btrim(path, F.lit("/"))),
        F.nullif(parameters, F.lit("")),
    )


def url_prefix(url: str | Column) -> Column:
    """Return the lookup prefix for all captures of a URL."""
    return F.concat(url_key(url), F.lit(" "))


def host_prefix(url: str | Column) -> Column:
    """Return the lookup prefix for all captures from a URL's host."""
    return F.concat(F.substring_index(url_key(url), ")/", 1), F.lit(")/"))


def page_prefix(url: str | Column, page_id: Column) -> Column:
    """Return the lookup prefix for a single page."""
    return F.concat(
        url_prefix(url), F.coalesce(page_id.cast("string"), F.lit("-")), F.lit(" ")
    )


def write_index(captures: DataFrame, folder: str, block_lines: int = 1024) -> None:
    """Index rows by `url` and `page_id`, storing all other columns in each entry's JSON payload.

    Writes one shard per shuffle partition. The shard manifest is written last and commits the index.
    """
    spark = captures.sparkSession
    details = F.to_json(F.struct(*captures.drop("url", "page_id").columns))
    lines = checkpoint_and_release_shuffles(
        captures.select(
            F.concat(page_prefix("url", F.col("page_id")), details).alias("line")
        )
    )
    sorted_lines = lines.repartitionByRange(
        get_parallelism(spark), "line"
    ).sortWithinPartitions("line")
    shards = sorted_lines.mapInArrow(
        partial(_write_shard, resolve_folder_uri(spark, folder), block_lines),
        from_arrow_schema(_SHARD_SCHEMA),
    )
    shards.write.parquet(files.join(folder, "shards"))


def look_up(prefixes: DataFrame, folder: str, details_schema: str) -> DataFrame:
    """Return the `url_key` and `details_schema` columns of the entries matching each distinct `prefix`.

    Each block is read by a single task even if several prefixes match it. A broad prefix's blocks are read in parallel.
    """
    spark = prefixes.sparkSession
    uri = resolve_folder_uri(prefixes.sparkSession, folder)
    manifest = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
        files.join(folder, "shards")
    )
    shards = spark.sparkContext.broadcast(sorted(map(tuple, manifest.collect())))
    distinct_prefixes = checkpoint_and_release_shuffles(
        prefixes.select("prefix").dropna().distinct()
    )
    distinct_prefixes = distinct_prefixes.repartitionByRange(
        "prefix"
    ).sortWithinPartitions("prefix")
    probes = distinct_prefixes.mapInArrow(
        partial(_find_blocks, uri, shards), from_arrow_schema(_PROBE_SCHEMA)
    )
    probes = probes.repartition("file", "offset").sortWithinPartitions("file", "offset")
    lines = probes.mapInArrow(
        partial(_search_blocks, uri), from_arrow_schema(_LINE_SCHEMA)
    )
    fields = F.split("line", " ", 3)
    return lines.select(
        fields[0].alias("url_key"),
        F.inline(F.array(F.from_json(fields[2], details_schema))),
    )


def _write_shard(uri: str, block_lines: int, batches: Iterator[pa.RecordBatch]):
    lines = (line for line, in iter_rows(batches))
    extents = []

    def compress_and_index(first: str, last: str, content: str) -> bytes:
        member = gzip_member(content.encode(), level=6)
        extents.append(
            Extent(
                first,
                last,
                extents[-1].offset + extents[-1].length if extents else 0,
                len(member),
            )
        )
        return member

    def iter_gzip_members(lines: Iterator[str]) -> Iterator[bytes]:
        while block := list(islice(lines, block_lines)):
            yield compress_and_index(
                *[line[: line.index(" {") + 1] for line in (block[0], block[-1])],
                "\n".join(block) + "\n",
            )
        yield compress_and_index(
            extents[0].first, extents[-1].last, json.dumps(extents)
        )

    if (first_line := next(lines, None)) is not None:
        filename = SharedFolder(uri).publish(
            iter_gzip_members(chain([first_line], lines)), ".cdx.gz"
        )
        yield from rows_to_batches([extents[-1]._replace(file=filename)], _SHARD_SCHEMA)


def _find_overlapping_extents(
    extents: Sequence[Sequence], prefix: str
) -> Iterator[Extent]:
    """Return the extents that may contain a key starting with `prefix`."""
    start = bisect_left(extents, prefix, key=lambda extent: extent[1])
    stop = bisect_right(
        extents, prefix, lo=start, key=lambda extent: extent[0][: len(prefix)]
    )
    return map(Extent._make, extents[start:stop])


def _find_blocks(uri: str, shards: Broadcast, batches: Iterator[pa.RecordBatch]):
    with SharedFolder(uri) as folder:
        read_block_index = lru_cache(2)(
            lambda shard: json.loads(
                folder.read_member(shard.file, shard.offset, shard.length)
            )
        )
        probes = (
            (shard.file, block.offset, block.length, prefix)
            for prefix, in iter_rows(batches)
            for shard in _find_overlapping_extents(shards.value, prefix)
            for block in _find_overlapping_extents(read_block_index(shard), prefix)
        )
        yield from rows_to_batches(probes, _PROBE_SCHEMA)


def _search_blocks(uri: str, batches: Iterator[pa.RecordBatch]):
    def iter_matches(folder: SharedFolder) -> Iterator[tuple]:
        for block, probes in groupby(iter_rows(batches), key=lambda probe: probe[:3]):
            lines = folder.read_member(*block).decode().split("\n")[:-1]
            for *_, prefix in probes:
                index = bisect_left(lines, prefix)
                while index < len(lines) and lines[index].startswith(prefix):
                    yield (lines[index],)
                    index += 1

    with SharedFolder(uri) as folder:
        yield from rows_to_batches(iter_matches(folder), _LINE_SCHEMA)
