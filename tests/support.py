"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from facetrank.plans import definitions
from facetrank.sources.inputs import TABLE_SCHEMAS
from facetrank.sources.literals import literal_table


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the named input table's schema, padding missing trailing columns with nulls."""
    num_columns = TABLE_SCHEMAS[name].count(",") + 1
    return literal_table(
        spark,
        [(*row, *[None] * (num_columns - len(row))) for row in rows],
        TABLE_SCHEMAS[name],
    )


def append_input_file(
    spark: SparkSession, data_dir: Path, name: str, rows: Iterable[Sequence]
) -> None:
    """Append one Parquet part file to an input table in the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = strip_timezones(table(spark, name, rows).toArrow())
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def strip_timezones(arrow_table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in arrow_table.schema.types
    ]
    return arrow_table.cast(pa.schema(zip(arrow_table.column_names, types)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    arrow_table = strip_timezones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    return _sort_rows(zip(*[column.to_pylist() for column in arrow_table.columns]))


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: Path | str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(data_dir, definitions.build_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(df: DataFrame) -> int:
    """Run a query and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(plan.plan())
        node_bytes = (
            plan.metrics().apply("dataSize").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def file_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(df.rdd.glom().map(len).collect())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        floats = [round(value, 6) + 0.0 for value in row if isinstance(value, float)]
        return repr(
            [0.0 if isinstance(value, float) else value for value in row]
        ), repr(floats)

    return sorted(map(tuple, rows), key=sort_key)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
