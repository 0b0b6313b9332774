"""Sparse linear solver for bipartite graphs, shared by centrality and rating offsets.

Each node has a value x that satisfies

    (degree + ridge) * x - coupling * (sum of the neighbours' x) = base + (sum of its edges' `load`).

The left values follow directly from the right values, so they are eliminated and the reduced system is solved
by conjugate gradients. This takes a few passes over the edges where fixed-point iteration takes dozens.

The nodes of each side are hash-partitioned into blocks, and each left block is built once with all edges of
its nodes. A left and a right block are partners if an edge connects them, and both list their shared right
nodes in the same order. Blocks therefore stay in their partitions, and each pass shuffles only messages of
values without ids: one value each way per shared node, or at most 16 bytes per edge for any number of blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetrank.runtime.concurrency import tasks_for
from facetrank.runtime.scratch import materialize

_MAX_ITERATIONS = 200
# Number of edges equal in size to a typical row. Larger blocks let more edges reuse each value they receive.
_EDGES_PER_ROW = 4
_MESSAGE_SCHEMA = "block int, sender int, values array<double>"
_ROUTING_SCHEMA = "partners array<int>, sizes array<bigint>, places array<int>"

# Pickle this module by value so that executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BipartiteSystem:
    """Linear system over `edges`: materialized, distinct `left` and `right` pairs with a `load` and no nulls."""

    edges: DataFrame
    coupling: float
    ridge: float = 0.0
    base: float = 0.0

    def solve_right(self, tolerance: float, relative: bool = False) -> DataFrame:
        """Return each `right` node's `degree` and `value`, guaranteed within an absolute or `relative` tolerance.

        The reduced matrix is diagonally dominant and its inverse is non-negative. Residuals within
        a fraction of the row sums therefore bound the absolute error by that fraction, and residuals
        within a fraction of a positive right-hand side bound the relative error.
        """
        with (
            self._kept_in_place(self._left_blocks, "degrees") as left_blocks,
            self._kept_in_place(self._right_blocks, "right") as right_blocks,
        ):
            return self._settle(
                self._first_state(tolerance, relative), left_blocks, right_blocks
            )

    def solve_left(self, right: DataFrame) -> DataFrame:
        """Return each `left` node's `degree` and `value` by back-substituting the solved right side."""
        coupling, ridge = self.coupling, self.ridge

        def solve_block(block, values):
            degrees = _flatten_list_column(block, "degrees")
            indices = _flatten_list_column(block, "places")
            rhs = _flatten_list_column(block, "pulls") + coupling * np.add.reduceat(
                values[indices], degrees.cumsum() - degrees
            )
            return pa.table(
                {
                    "left": _flatten_list_column(block, "left"),
                    "degree": degrees,
                    "value": rhs / (degrees + ridge),
                }
            )

        right_blocks = self._by_block(
            self._right_blocks.select("block", "partners", "sizes", "places", "right")
        )
        left_blocks = self._by_block(
            self._left_blocks.select("block", "left", "degrees", "pulls", "places")
        )
        schema = f"left {self._type_of('left')}, degree bigint, value double"
        return self._deliver(
            self._send(right_blocks, right, "value"), left_blocks, solve_block, schema
        )

    def _settle(
        self, state: DataFrame, left_blocks: DataFrame, right_blocks: DataFrame
    ) -> DataFrame:
        residual = F.col("residual")
        weight = self._weight()
        previous_squared_norm = None
        for _ in range(_MAX_ITERATIONS):
            squared_norm, unconverged_count = state.agg(
                F.sum(residual * residual / weight),
                F.count_if(F.abs(residual) > F.col("allowance")),
            ).first()
            if not unconverged_count:
                return state.select("right", "degree", "value")
            beta = (
                squared_norm / previous_squared_norm if previous_squared_norm else 0.0
            )
            state = state.withColumn(
                "direction", residual / weight + beta * F.col("direction")
            )
            state = self._with_image(state, left_blocks, right_blocks)
            alpha = (
                squared_norm
                / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
            )
            state = state.withColumns(
                {
                    "value": F.col("value") + alpha * F.col("direction"),
                    "residual": residual - alpha * F.col("image"),
                }
            ).drop("image")
            previous_squared_norm = squared_norm
        raise ArithmeticError(
            f"The system did not settle within {_MAX_ITERATIONS} steps."
        )

    def _weight(self) -> Column:
        return F.col("degree") + self.ridge

    def _type_of(self, side: str) -> str:
        return self.edges.schema[side].dataType.simpleString()

    def _sums_schema(self) -> str:
        sum_fields = "degree array<bigint>, residual array<double>, echo array<double>"
        return f"right array<{self._type_of('right')}>, {sum_fields}"

    @cached_property
    def _block_count(self) -> int:
        return tasks_for(
            self.edges.sparkSession, ceil(self.edges.count() / _EDGES_PER_ROW)
        )

    def _block_of(self, side: str) -> Column:
        return F.pmod(F.xxhash64(side), F.lit(self._block_count)).cast("int")

    def _by_block(self, rows: DataFrame) -> DataFrame:
        # Use twice as many partitions as blocks so that few blocks hash to the same partition.
        return rows.repartition(2 * self._block_count, "block")

    @cached_property
    def _left_blocks(self) -> DataFrame:
        """One row per left block, with edges sorted by `left` node and stored in `places` as indices into `right`.

        `right` holds a sorted segment of nodes for each block in `partners`, and `sizes` holds the segment lengths.
        """
        coupling = self.coupling
        ridge = self.ridge
        base = self.base

        def build_block(edges):
            edges = edges.sort_by("left")
            left, offsets, degrees = np.unique(
                edges["left"].to_numpy(), return_index=True, return_counts=True
            )
            right, first_indices, indices = np.unique(
                edges["right"].to_numpy(), return_index=True, return_inverse=True
            )
            right_block_ids = edges["partner"].to_numpy()[first_indices]
            partners, sizes = np.unique(right_block_ids, return_counts=True)
            partner_order = np.argsort(right_block_ids, kind="stable")
            right = right[partner_order]
            indices = np.argsort(partner_order)[indices]
            loads = edges["load"].to_numpy()
            rhs = base + np.add.reduceat(loads, offsets)
            weights = degrees + ridge
            return _build_block_row(
                edges["block"],
                partners=partners,
                sizes=sizes,
                places=indices.astype(np.int32),
                left=left,
                degrees=degrees,
                pulls=rhs,
                right=right,
                degree=np.bincount(indices),
                residual=np.bincount(
                    indices, loads + coupling * np.repeat(rhs / weights, degrees)
                ),
                echo=np.bincount(indices, np.repeat(degrees / weights, degrees)),
            )

        schema = (
            f"block int, {_ROUTING_SCHEMA}, left array<{self._type_of('left')}>, degrees array<bigint>,"
            f" pulls array<double>, {self._sums_schema()}"
        )
        edges = self.edges.select(
            self._block_of("left").alias("block"),
            "left",
            "right",
            F.col("load").cast("double"),
        )
        edges = self._by_block(edges).withColumn("partner", self._block_of("right"))
        return materialize(edges.groupBy("block").applyInArrow(build_block, schema))

    @cached_property
    def _right_blocks(self) -> DataFrame:
        """One row per right block, with its sorted `right` nodes and their sums over all edges.

        `places` holds a segment of node indices for each block in `partners`, and `sizes` holds the segment lengths.
        """
        sum_columns = ("degree", "residual", "echo")

        def emit_partial_sums(batches):
            for batch in batches:
                for row_index in range(len(batch)):
                    block = batch.slice(row_index, 1)
                    yield from _build_messages(
                        block,
                        **{
                            name: _flatten_list_column(block, name)
                            for name in ("right", *sum_columns)
                        },
                    ).to_batches()

        def build_block(messages):
            messages = messages.sort_by("sender")
            right, indices = np.unique(
                _flatten_list_column(messages, "right"), return_inverse=True
            )
            degree, residual, neighbour_sums = (
                np.bincount(indices, _flatten_list_column(messages, name))
                for name in sum_columns
            )
            return _build_block_row(
                messages["block"],
                partners=messages["sender"].to_numpy(),
                sizes=pc.list_value_length(messages["right"])
                .to_numpy()
                .astype(np.int64),
                places=indices.astype(np.int32),
                right=right,
                degree=degree.astype(np.int64),
                residual=residual,
                echo=neighbour_sums,
            )

        partial_sums = self._left_blocks.select(
            "block", "partners", "sizes", "right", *sum_columns
        )
        messages = self._by_block(
            partial_sums.mapInArrow(
                emit_partial_sums, f"block int, sender int, {self._sums_schema()}"
            )
        )
        return materialize(
            messages.groupBy("block").applyInArrow(
                build_block, f"block int, {_ROUTING_SCHEMA}, {self._sums_schema()}"
            )
        )

    @contextmanager
    def _kept_in_place(
        self, blocks: DataFrame, node_column: str
    ) -> Iterator[DataFrame]:
        """Temporarily cache the blocks' routing columns and `node_column`, co-partitioned with their messages."""
        cached_blocks = self._by_block(
            blocks.select("block", "partners", "sizes", "places", node_column)
        )
        cached_blocks = cached_blocks.sortWithinPartitions("block").persist()
        try:
            # The planner uses a cache's partitioning only after the cache is populated.
            cached_blocks.count()
            yield cached_blocks
        finally:
            cached_blocks.unpersist()

    def _send(self, right_blocks: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
        """Build the messages that send each left block the `value` column of its adjacent right `nodes`."""

        def emit_values(block, block_nodes):
            values = (
                block_nodes[value]
                .take(
                    pc.index_in(pc.list_flatten(block["right"]), block_nodes["right"])
                )
                .to_numpy()
            )
            return _build_messages(
                block, values=values[_flatten_list_column(block, "places")]
            )

        nodes = self._by_block(
            nodes.select(self._block_of("right").alias("block"), "right", value)
        )
        return (
            right_blocks.groupBy("block")
            .cogroup(nodes.groupBy("block"))
            .applyInArrow(emit_values, _MESSAGE_SCHEMA)
        )

    def _deliver(
        self, messages: DataFrame, blocks: DataFrame, block_func: Callable, schema: str
    ) -> DataFrame:
        """Apply `block_func` to each block and its incoming message values, ordered by sender."""

        def process_block(block, block_messages):
            return block_func(
                block, _flatten_list_column(block_messages.sort_by("sender"), "values")
            )

        return (
            blocks.groupBy("block")
            .cogroup(self._by_block(messages).groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _first_state(self, tolerance: float, relative: bool) -> DataFrame:
        nodes = self._right_blocks.select(
            F.inline(F.arrays_zip("right", "degree", "residual", "echo"))
        )
        nodes = nodes.withColumn("residual", self.base + F.col("residual"))
        tolerance_scale = (
            F.col("residual")
            if relative
            else self._weight() - self.coupling**2 * F.col("echo")
        )
        initial_columns = {
            "allowance": tolerance * tolerance_scale,
            "value": F.lit(0.0),
            "direction": F.lit(0.0),
        }
        return nodes.withColumns(initial_columns).drop("echo")

    def _with_image(
        self, state: DataFrame, left_blocks: DataFrame, right_blocks: DataFrame
    ) -> DataFrame:
        """Add `image`, the product of the reduced matrix and `direction`, using one round trip of messages."""
        ridge = self.ridge

        def compute_partial_products(block, values):
            degrees = _flatten_list_column(block, "degrees")
            indices = _flatten_list_column(block, "places")
            left_values = np.add.reduceat(
                values[indices], degrees.cumsum() - degrees
            ) / (degrees + ridge)
            return _build_messages(
                block, values=np.bincount(indices, np.repeat(left_values, degrees))
            )

        def sum_partial_products(block, values):
            return pa.table(
                {
                    "right": _flatten_list_column(block, "right"),
                    "echo": np.bincount(_flatten_list_column(block, "places"), values),
                }
            )

        messages = self._deliver(
            self._send(right_blocks, state, "direction"),
            left_blocks,
            compute_partial_products,
            _MESSAGE_SCHEMA,
        )
        neighbour_sums = self._deliver(
            messages,
            right_blocks,
            sum_partial_products,
            f"right {self._type_of('right')}, echo double",
        )
        # Hash join with as many partitions as the blocks use, since a sort over a fixed partition count would spill.
        state, neighbour_sums = (
            df.repartition(2 * self._block_count, "right")
            for df in (state, neighbour_sums)
        )
        product = self._weight() * F.col("direction") - self.coupling**2 * F.col("echo")
        return materialize(
            state.join(neighbour_sums.hint("shuffle_hash"), "right")
            .withColumn("image", product)
            .drop("echo")
        )


def _flatten_list_column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(rows[name]).to_numpy(zero_copy_only=False)


def _build_block_row(block: pa.ChunkedArray, **arrays: np.ndarray) -> pa.Table:
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], pa.array(items))
        for name, items in arrays.items()
    }
    return pa.table({"block": block[:1], **row})


def _build_messages(block: pa.Table | pa.RecordBatch, **arrays: np.ndarray) -> pa.Table:
    """Build one message row per partner block, containing that partner's segment of each array."""
    partners = _flatten_list_column(block, "partners")
    offsets = np.append(0, _flatten_list_column(block, "sizes").cumsum())
    segments = {
        name: pa.ListArray.from_arrays(offsets, pa.array(items))
        for name, items in arrays.items()
    }
    return pa.table(
        {
            "block": partners,
            "sender": pa.repeat(block["block"][0], len(partners)),
            **segments,
        }
    )
