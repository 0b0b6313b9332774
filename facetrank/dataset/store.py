"""Dataset storage: a directory of plain Parquet tables with fixed names, which any tool can write.

Updates use merge-on-read and never modify the base files. Rows for movies changed since the build are
stored in versioned buckets under `_versions` and replace those movies' base rows at read time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from facetrank import schemas
from facetrank.operators import credits, indexes
from facetrank.operators.updates import replace_rows
from facetrank.runtime import files
from facetrank.runtime.concurrency import run_concurrently
from facetrank.sources import parquet
from facetrank.sources.versions import KeyedTable, VersionedStore

_WITHDRAWN = "withdrawn"

# Deduplicated logs of all updates since the last build.
MOVIE_LOG = KeyedTable(
    "MovieUpdates", f"movieId bigint, {schemas.MOVIE_UPDATES}", ("movieId",)
)
CREDIT_LOG = KeyedTable(
    "CreditUpdates", f"movieId bigint, {schemas.CREDIT_UPDATES}", ("movieId",)
)


@dataclass(frozen=True)
class Table:
    """A table definition, including its storage layout and update `log`.

    Files are sorted by the lookup key. Indexes are also range-partitioned on that key, so lookups
    can skip most files.
    """

    name: str
    schema: str
    log: KeyedTable | None = None
    sort_by: tuple[str, ...] = ()
    folder_by: tuple[str, ...] = ()
    is_index: bool = False

    @property
    def changes(self) -> KeyedTable:
        """The change table holding the current rows for movies in the update log."""
        return KeyedTable(
            f"Changed{self.name}",
            self.schema,
            ("movieId",),
            (*self.folder_by, *self.sort_by),
        )


MOVIES = Table("Movies", schemas.MOVIES, MOVIE_LOG, ("movieId",))
ROLES = Table("Roles", schemas.ROLES, CREDIT_LOG, ("movieId",))
GENRE_INDEX = Table(
    "GenreIndex",
    schemas.GENRE_INDEX,
    MOVIE_LOG,
    ("movieId",),
    folder_by=("genre",),
    is_index=True,
)
ACTOR_INDEX = Table(
    "ActorIndex",
    schemas.ACTOR_INDEX,
    CREDIT_LOG,
    ("name_norm", "movieId"),
    is_index=True,
)
CREW_INDEX = Table(
    "CrewIndex", schemas.CREW_INDEX, CREDIT_LOG, ("name_norm", "movieId"), is_index=True
)
IDENTITIES = Table("Identities", schemas.IDENTITIES)
PEOPLE = Table("People", schemas.PEOPLE)
RATINGS = Table("Ratings", schemas.RATINGS)
SCORE_WEIGHTS = Table("ScoreWeights", schemas.SCORE_WEIGHTS)

CORE_TABLES = (MOVIES, ROLES, GENRE_INDEX, ACTOR_INDEX, CREW_INDEX)
SEARCH_TABLES = (MOVIES, GENRE_INDEX, ACTOR_INDEX, CREW_INDEX)


def build_movie_indexes(movies: DataFrame) -> dict[Table, DataFrame]:
    return {GENRE_INDEX: indexes.genre_index(movies)}


def build_role_indexes(roles: DataFrame) -> dict[Table, DataFrame]:
    return {
        ACTOR_INDEX: indexes.actor_index(roles),
        CREW_INDEX: indexes.crew_index(roles),
    }


@dataclass(frozen=True)
class Dataset:
    """Reads and writes the tables under `folder`.

    `partitions` sets the number of evenly sized write partitions per table. If None, the partition
    count is determined by data size.
    """

    spark: SparkSession
    folder: str
    partitions: int | None = None

    def path(self, table: Table) -> str:
        return files.join(self.folder, table.name)

    @cached_property
    def versions(self) -> VersionedStore:
        return VersionedStore(self.spark, files.join(self.folder, "_versions"))

    def has(self, table: Table) -> bool:
        """Return whether the table is fully written and belongs to the latest build."""
        return self._has(table, self.versions.manifest())

    def read(self, table: Table) -> DataFrame:
        """Read a table with all updates applied. Raise `FileNotFoundError` if it is missing or partially written."""
        return self._read(table, self.versions.manifest())

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read multiple tables from a consistent snapshot."""
        manifest = self.versions.manifest()
        return [self._read(table, manifest) for table in tables]

    def as_built(self, table: Table) -> DataFrame:
        """Read the base table without applying updates."""
        return self._as_built(table, self.versions.manifest())

    def write(self, table: Table, df: DataFrame, shuffle: bool = True) -> DataFrame:
        """Overwrite a table, discard its incremental changes and return the reloaded table.

        Pass `shuffle=False` if `df` is already suitably partitioned (range-partitioned for an index).
        """
        sort_cols = [*table.folder_by, *table.sort_by]
        partition_args = [self.partitions] if self.partitions else []
        if shuffle and table.is_index:
            # Range partitioning spreads a skewed term across tasks while keeping the file count low.
            df = df.repartitionByRange(*partition_args, *sort_cols)
        elif shuffle and partition_args:
            df = df.repartition(*partition_args)
        self.withdraw(table)
        parquet.write_table(
            df.sortWithinPartitions(*sort_cols) if sort_cols else df,
            self.path(table),
            table.folder_by,
        )
        self.versions.commit({table.name: None})
        return self.read(table)

    def write_all(
        self, tables: Mapping[Table, DataFrame], shuffle: bool = True
    ) -> None:
        run_concurrently(
            self.spark,
            *[partial(self.write, table, df, shuffle) for table, df in tables.items()],
        )

    def withdraw(self, *tables: Table) -> None:
        """Invalidate tables in the manifest until they are rewritten."""
        cleared_changes = dict.fromkeys(table.changes.name for table in tables)
        self.versions.commit(
            {table.name: _WITHDRAWN for table in tables} | cleared_changes
        )

    def copy_to(self, target: Dataset) -> None:
        """Copy the core tables to `target` with all updates merged, for tools that read plain Parquet."""
        if any(files.exists(self.spark, target.path(table)) for table in CORE_TABLES):
            raise ValueError(f"{target.folder} already holds tables.")
        target.write_all(dict(zip(CORE_TABLES, self.read_all(*CORE_TABLES))))

    def _has(self, table: Table, manifest: Mapping) -> bool:
        path = self.path(table)
        is_being_written = files.exists(self.spark, files.join(path, "_temporary"))
        return (
            manifest.get(table.name) != _WITHDRAWN
            and files.exists(self.spark, path)
            and not is_being_written
        )

    def _as_built(self, table: Table, manifest: Mapping) -> DataFrame:
        if not self._has(table, manifest):
            raise FileNotFoundError(
                f"{self.folder} has no complete {table.name} table."
            )
        return parquet.read_table(self.spark, self.path(table), table.schema)

    def _read(self, table: Table, manifest: Mapping) -> DataFrame:
        base_df = self._as_built(table, manifest)
        if table == PEOPLE and ROLES.changes.name in manifest:
            return credits.people(self._read(ROLES, manifest))
        if table.changes.name not in manifest:
            return base_df
        return replace_rows(
            base_df,
            self.versions.read(table.log, manifest),
            self.versions.read(table.changes, manifest),
        )
