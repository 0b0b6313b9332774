"""Connected components of the collaboration graph, computed without expanding casts into pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetrank.operators.skew import join_summary
from facetrank.runtime.scratch import materialize

# Number of Arrow batches of edges that a task holds in memory at once.
_BATCHES_PER_CHUNK = 200
_EDGES_PER_TASK = 100_000


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct `node` with its component's smallest node (`group_id`) and size (`group_size`)."""
    labelled_nodes = materialize(
        _relabel(
            nodes.select("node", F.col("node").alias("label")),
            "label",
            label_components(edges),
        )
    )
    components = labelled_nodes.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(labelled_nodes, components, "label").drop("label")


def label_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to every endpoint of the (`node`, `other`) edges, ignoring self-loops.

    Each iteration merges every node into the minimum-hash node among itself and its neighbours, which
    shrinks even a path graph by a constant factor. The iteration count is therefore logarithmic, and each
    iteration runs on a smaller graph with fewer tasks (Lacki, Mirrokni and Wlodarczyk, 2018). Edges are
    first contracted locally within each partition, which eliminates most iterations.
    """
    edges = materialize(
        edges.select("node", "other").filter(F.col("node") != F.col("other"))
    )
    mappings = []
    while num_partitions := ceil(edges.count() / _EDGES_PER_TASK):
        star_edges = materialize(
            _contract_to_stars(edges, len(mappings), num_partitions)
        )
        candidates = star_edges.select(
            F.stack(F.lit(2), "node", "other", "other", "other").alias("node", "other")
        )
        min_hash_node = F.min_by("other", F.xxhash64("other", F.lit(len(mappings))))
        mapping = materialize(
            candidates.groupBy("node")
            .agg(min_hash_node.alias("label"))
            .coalesce(num_partitions)
        )
        mappings.append((mapping, num_partitions))
        contracted_edges = _relabel(
            _relabel(star_edges, "node", mapping).coalesce(num_partitions),
            "other",
            mapping,
        )
        edges = materialize(
            contracted_edges.filter(F.col("node") != F.col("other")).coalesce(
                num_partitions
            )
        )

    # Compose the mappings in reverse, smallest first, so that the full node set is joined only once.
    labels = mappings.pop()[0] if mappings else edges.toDF("node", "label")
    for mapping, num_partitions in reversed(mappings):
        labels = materialize(
            _relabel(mapping, "label", labels).coalesce(num_partitions)
        )
    return labels


def find_collaboration_components(appearances: DataFrame) -> DataFrame:
    """Return each person with the smallest person id and the size of their component, linked by shared movies."""
    appearances = materialize(
        appearances.select(F.col("personId").alias("node"), "movieId")
    )
    representatives = appearances.groupBy("movieId").agg(F.min("node").alias("other"))
    components = find_connected_components(
        appearances.select("node").distinct(),
        join_summary(appearances, representatives, "movieId"),
    )
    return components.toDF("personId", "component_id", "component_size")


def _contract_to_stars(edges: DataFrame, seed: int, num_partitions: int) -> DataFrame:
    """Link each node directly to the minimum-hash node reachable within its local chunk, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            node, other, node_hash, other_hash = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            ids, first_indices, endpoints = np.unique(
                np.append(node, other), return_index=True, return_inverse=True
            )
            hash_order = np.argsort(
                np.append(node_hash, other_hash)[first_indices], kind="stable"
            )
            ids = ids[hash_order]
            endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
            parent = np.arange(len(ids))
            while endpoints.size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                endpoints = parent[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            is_leaf = ids != ids[parent]
            yield pa.record_batch(
                [ids[is_leaf], ids[parent][is_leaf]], names=["node", "other"]
            )

    canonical_edges = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    distinct_edges = canonical_edges.filter(F.col("node") != F.col("other")).distinct()
    hashed_edges = distinct_edges.select(
        "*", *[F.xxhash64(column, F.lit(seed)) for column in canonical_edges.columns]
    )
    return hashed_edges.coalesce(num_partitions).mapInArrow(
        contract_partition, "node bigint, other bigint"
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        df.columns
    )
