"""Versioned copy-on-write tables that are updated by key and stored in immutable files.

Each table is hash-partitioned into buckets. An update writes the affected buckets to a new directory, then commits
a manifest with the location of every bucket. Multi-table commits are therefore atomic, an interrupted run leaves
the tables unchanged, and readers get snapshot isolation. Each store directory supports a single writer process.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetrank.runtime import files
from facetrank.runtime.concurrency import run_concurrently
from facetrank.sources import parquet
from facetrank.sources.literals import literal_table

ROWS_PER_BUCKET = 250_000

_MIN_BUCKETS = 8
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class KeyedTable:
    """Definition of a table bucketed by `key`. Keys must be non-null but need not be unique."""

    name: str
    schema: str
    key: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    def bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(num_buckets)).alias("bucket")


class VersionedStore:
    """Manages the manifests and buckets under `folder`.

    A table's bucket count doubles when its buckets average `bucket_rows` rows. Buckets and manifests
    written by this instance are deleted once they have been unused for the `retention` period.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_rows: int = ROWS_PER_BUCKET,
        retention: timedelta = timedelta(hours=6),
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_rows = bucket_rows
        self._retention = retention
        self._last_used: dict[str, float] = {}

    def manifest(self) -> dict:
        """Return the latest manifest: table entries and any committed metadata, keyed by name."""
        latest_path = max(
            files.glob_paths(
                self._spark, files.join(self._folder, "manifests", "*.json")
            ),
            default=None,
        )
        return (
            json.loads(files.read_text(self._spark, latest_path)) if latest_path else {}
        )

    def commit(self, entries: Mapping[str, object]) -> None:
        """Atomically publish the next manifest version. Entries set to None are removed."""
        with _COMMIT_LOCK:
            previous = self.manifest()
            merged = {**previous, **entries, "version": previous.get("version", 0) + 1}
            manifest = {
                name: entry for name, entry in merged.items() if entry is not None
            }
            path = files.join("manifests", f"{manifest['version']:012}.json")
            files.write_text_atomically(
                self._spark, files.join(self._folder, path), json.dumps(manifest)
            )
            self._last_used[path] = time.monotonic()
            self._expire(in_use={path, *self._paths(previous), *self._paths(manifest)})

    def read(self, table: KeyedTable, manifest: Mapping | None = None) -> DataFrame:
        """Read a table as of a manifest, by default the latest. The table is empty until its first write."""
        entry = (self.manifest() if manifest is None else manifest).get(table.name, {})
        return self._scan(table, entry.get("parts", {}))

    def look_up(self, table: KeyedTable, keys: DataFrame) -> DataFrame:
        """Return the rows that match `keys`, scanning only the buckets those keys hash to."""
        matching_parts = self._touched(table, self.manifest().get(table.name), keys)
        return self._scan(table, matching_parts).join(
            keys, list(table.key), "left_semi"
        )

    def replace(
        self,
        keys: DataFrame,
        new_rows: Mapping[KeyedTable, DataFrame],
        **metadata: object,
    ) -> None:
        """In each table, replace all rows that match `keys` with its new rows. `keys` must cover every new row."""
        manifest = self.manifest()
        writes = [
            partial(self._write, table, manifest.get(table.name), keys, rows)
            for table, rows in new_rows.items()
        ]
        self.commit(
            {
                table.name: entry
                for table, entry in zip(
                    new_rows, run_concurrently(self._spark, *writes)
                )
            }
            | metadata
        )

    def unused_folders(self) -> list[str]:
        """List orphaned bucket directories left by earlier versions or interrupted runs.

        They are safe to delete only when no reader or writer is using them.
        """
        in_use = self._paths(self.manifest())
        bucket_paths = files.glob_paths(
            self._spark, files.join(self._folder, "*", "*", "bucket=*")
        )
        return [
            path
            for path in bucket_paths
            if "/".join(path.split("/")[-3:]) not in in_use
        ]

    def _write(
        self, table: KeyedTable, entry: Mapping | None, keys: DataFrame, rows: DataFrame
    ) -> dict:
        num_buckets, parts = (
            (entry["buckets"], entry["parts"]) if entry else (_MIN_BUCKETS, {})
        )
        max_rows = rows.count() + sum(part["rows"] for part in parts.values())
        required_buckets = 2 ** (max_rows // self._bucket_rows).bit_length()
        num_buckets, affected_parts = (
            (required_buckets, parts)
            if required_buckets > num_buckets
            else (num_buckets, self._touched(table, entry, keys))
        )

        existing = self._scan(table, affected_parts)
        merged = existing.join(keys, list(table.key), "left_anti").unionByName(
            rows.select(existing.columns)
        )
        bucketed = merged.select("*", table.bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        version_dir = files.join(table.name, uuid.uuid4().hex)
        path = files.join(self._folder, version_dir)
        parquet.write_table(
            bucketed.sortWithinPartitions("bucket", *table.sort_by),
            path,
            ["bucket"],
            "errorifexists",
        )
        row_counts = (
            parquet.read_table(self._spark, path, f"{table.schema}, bucket string")
            .groupBy("bucket")
            .count()
        )
        new_parts = {
            bucket: {"path": f"{version_dir}/bucket={bucket}", "rows": count}
            for bucket, count in row_counts.collect()
        }
        self._last_used |= {
            part["path"]: time.monotonic() for part in new_parts.values()
        }
        unchanged_parts = {
            bucket: part
            for bucket, part in parts.items()
            if bucket not in affected_parts
        }
        return {"buckets": num_buckets, "parts": unchanged_parts | new_parts}

    def _touched(
        self, table: KeyedTable, entry: Mapping | None, keys: DataFrame
    ) -> dict:
        if not entry:
            return {}
        bucket_ids = {
            str(bucket)
            for bucket, in keys.select(table.bucket(entry["buckets"]))
            .distinct()
            .collect()
        }
        return {
            bucket: part
            for bucket, part in entry["parts"].items()
            if bucket in bucket_ids
        }

    def _scan(self, table: KeyedTable, parts: Mapping) -> DataFrame:
        if not parts:
            return literal_table(self._spark, [], table.schema)
        paths = [files.join(self._folder, part["path"]) for part in parts.values()]
        return self._spark.read.schema(table.schema).parquet(*paths)

    def _paths(self, manifest: Mapping) -> set[str]:
        table_entries = [
            entry for entry in manifest.values() if isinstance(entry, dict)
        ]
        return {
            part["path"] for entry in table_entries for part in entry["parts"].values()
        }

    def _expire(self, in_use: set[str]) -> None:
        now = time.monotonic()
        for path, last_used in list(self._last_used.items()):
            if path in in_use:
                self._last_used[path] = now
            elif now - last_used > self._retention.total_seconds():
                file_system, location = files.locate(
                    self._spark, files.join(self._folder, path)
                )
                file_system.delete(location, True)
                del self._last_used[path]
