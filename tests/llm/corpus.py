"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "digest",
    "count",
    "node",
    "origin",
    "words",
    "lines",
    "block",
    "slot",
    "lot",
    "gaps",
    "a.b",
)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table, spark_schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def sample(test_data: Path, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            test_data / "sf0.01" / f"{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("abnorstuéß", k=rng.randint(2, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, empty and long texts, duplicate rows, and different texts with the same ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, random_text(1, 40)),
        (None, None),
        (903, random_text(1, 40)),
        (904, random_text(2, 40)),
        (904, random_text(2, 40)),
        (905, random_text(2, 40)),
        (905, random_text(3, 40)),
        (-7, "😀 短い\x00文 " * 12),
        (906, random_text(4, 30_000)),
    ]


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
