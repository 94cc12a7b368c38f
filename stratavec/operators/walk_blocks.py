"""Partition a `WalkGraph` into blocks of whole regions that fit in a task's memory.

Walks never leave their region, so a task that holds a block can run its walks to completion locally. Each edge is
shuffled once, whereas the join-based approach shuffles every walker at every step. Regions too large for a block fall
back to joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from stratavec.functions.arrays import to_numpy
from stratavec.operators.joins import level_keys
from stratavec.operators.sizing import target_task_count
from stratavec.operators.walk_graph import WalkGraph
from stratavec.workspace import row_count

# Memory limit for the arrays of a single task.
BLOCK_BYTES = 384 << 20
# Small regions are packed into shared blocks of up to roughly this many edges.
PACKED_EDGES = 500_000
# A larger region is replicated to at most this many tasks, which split its walk starts between them.
TASKS_PER_BLOCK = 4
# Number of walks that a task generates per output batch.
WALKS_PER_BATCH = 20_000
# Sentinel for a missing return edge. It is greater than every edge number in a block.
NO_RETURN_EDGE = np.iinfo(np.int32).max

_UNIFORM_BYTES_SQL = "16"
_BIASED_BYTES_SQL = (
    "24 + 32 * greatest(nvl(cardinality(swaps), 0), IF(swaps IS NULL, 2 * common, 0))"
)


class EdgeBlock:
    """The columns of `WalkGraph.edges` as NumPy arrays, indexed by zero-based edge number within the block."""

    def __init__(self, size: int, biased: bool) -> None:
        self.dst = np.zeros(size, np.int64)
        self.first, self.degree = np.zeros((2, size), np.int32)
        self.back, self.common = np.zeros((2, size if biased else 0), np.int32)
        self._columns = [
            "dst",
            "first",
            "degree",
            *(["back", "common"] if biased else []),
        ]

    def load(
        self, batches: Iterator[pa.RecordBatch], start_columns: list[str]
    ) -> pa.Table:
        """Load the edge and swap rows from `batches` into the block, and return the walk start rows."""
        starts = []
        swap_keys = [np.array([np.iinfo(np.int64).max])]
        swap_values = [np.zeros(1, np.int32)]
        for batch in batches:
            starts.append(batch.select(start_columns).filter(batch["lot"].is_valid()))
            edges = batch.filter(batch["dst"].is_valid())
            for name in self._columns:
                getattr(self, name)[to_numpy(edges["edge_no"])] = to_numpy(edges[name])
            if "slot" in batch.column_names:
                swaps = batch.filter(batch["slot"].is_valid())
                swap_keys.append(
                    self._swap_key(to_numpy(swaps["edge_no"]), to_numpy(swaps["slot"]))
                )
                swap_values.append(to_numpy(swaps["swapped"]).astype(np.int32))
        swap_keys = np.concatenate(swap_keys)
        swap_values = np.concatenate(swap_values)
        order = swap_keys.argsort()
        self._swap_keys, self._swapped = swap_keys[order], swap_values[order]
        return pa.Table.from_batches(starts)

    def others(self, edges: np.ndarray) -> np.ndarray:
        """Return the number of successors of each of `edges`, excluding the return edge."""
        return self.degree[edges] - (self.back[edges] != NO_RETURN_EDGE)

    def resolve_slots(self, edges: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Map the successor `slots` of `edges` to edge numbers, as in `WalkGraph.resolve_slots`."""
        if not len(self.back):
            return self.first[edges] + slots
        keys = self._swap_key(edges, slots)
        return_edges = self.back[edges]
        swap_idx = np.searchsorted(self._swap_keys, keys)
        next_edges = self.first[edges] + np.where(
            self._swap_keys[swap_idx] == keys, self._swapped[swap_idx], slots
        )
        return np.where(
            slots < 0, return_edges, next_edges + (next_edges >= return_edges)
        )

    @staticmethod
    def _swap_key(edges: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return (edges.astype(np.int64) << 32) + slots


@dataclass(frozen=True)
class BlockPlan:
    """Assignment of edge number ranges to tasks.

    Attributes:
        tasks: (base, stop, lane, lanes) per task: its range of edge numbers, its replica index and the block's
            replica count. The replicas of a block split its walk starts between them.
        stretch: width of the edge number bins used as the join key in the range join of rows to blocks.
    """

    graph: WalkGraph
    tasks: list[tuple[int, int, int, int]]
    stretch: int

    @classmethod
    def of(
        cls, graph: WalkGraph, work_bytes: int = 0, max_replicas: int = TASKS_PER_BLOCK
    ) -> BlockPlan:
        """Build a plan for walks that need `work_bytes` of working memory per edge.

        Collects one row per block to the driver. A block never covers the whole graph.
        """
        num_edges = row_count(graph.edges)
        bin_size = min(
            num_edges // target_task_count(graph.edges.sparkSession) + 1, PACKED_EDGES
        )
        if graph.broadcast:
            return cls(graph, [], bin_size)
        bytes_sql = f"{work_bytes}L + {_BIASED_BYTES_SQL if graph.biased else _UNIFORM_BYTES_SQL} AS bytes"
        extent_aggs = (
            F.min("base").alias("base"),
            F.max("stop").alias("stop"),
            F.sum("bytes").alias("bytes"),
        )
        edges = graph.edges.selectExpr(
            "*", "edge_no AS base", "edge_no + 1 AS stop", bytes_sql
        )
        crosses_region = expr(
            "min(first) < min(edge_no) OR max(first) > max(edge_no) AS leaks"
        )
        regions = edges.groupBy(*level_keys(edges), "region_id").agg(
            *extent_aggs, crosses_region
        )
        blocks = regions.groupBy(
            expr(f"base DIV {bin_size}"), expr(f"stop - base > {bin_size}")
        )
        blocks = blocks.agg(*extent_aggs, F.max("leaks").alias("leaks"))
        candidate_blocks = blocks.filter(
            f"leaks OR bytes <= {BLOCK_BYTES} AND stop - base < {num_edges}"
        ).collect()
        # Edges stored under different labels may cross region boundaries. Only the join-based approach supports that.
        if any(block.leaks for block in candidate_blocks):
            return cls(graph, [], bin_size)
        tasks = []
        for _, base, stop in sorted(
            (block.base - block.stop, block.base, block.stop)
            for block in candidate_blocks
        ):
            num_replicas = min(max((stop - base) // bin_size, 1), max_replicas)
            tasks.extend(
                (base, stop, replica, num_replicas) for replica in range(num_replicas)
            )
        return cls(graph, tasks, bin_size)

    @property
    def complete(self) -> bool:
        """Whether every edge is assigned to a block."""
        return sum(
            stop - base for base, stop, replica, _ in self.tasks if not replica
        ) == row_count(self.graph.edges)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose `edge_no` is not in any block."""
        return self._join_tasks(df, "left_anti")

    def walk(
        self,
        starts: DataFrame,
        walk_fn: Callable[[EdgeBlock, pa.Table], Iterator[pa.RecordBatch]],
        schema: StructType,
    ) -> DataFrame:
        """Call `walk_fn` in each task with the task's block and its share of `starts`.

        `starts` must have an `edge_no` and a random `lot`, which selects the replica. The edge numbers passed to
        `walk_fn` are relative to the block.
        """
        graph, start_columns = self.graph, starts.columns
        block_sizes = [stop - base for base, stop, _, _ in self.tasks]
        biased = graph.biased

        def assign_tasks(
            df: DataFrame, *columns: str, condition: str = "true"
        ) -> DataFrame:
            return (
                self._join_tasks(df)
                .filter(condition)
                .selectExpr("task", "int(edge_no - base) AS edge_no", *columns)
            )

        def walk_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                block = EdgeBlock(block_sizes[first_batch["task"][0].as_py()], biased)
                yield from walk_fn(
                    block, block.load(chain([first_batch], batches), start_columns)
                )

        edge_exprs = [
            "dst",
            "int(nvl(first - base, 0)) AS first",
            "int(nvl(degree, 0)) AS degree",
        ]
        edge_exprs += (
            [
                f"int(nvl(back - base, {NO_RETURN_EDGE})) AS back",
                "int(common) AS common",
            ]
            if biased
            else []
        )
        task_starts = assign_tasks(
            starts, *starts.drop("edge_no").columns, condition="pmod(lot, lanes) = lane"
        )
        task_rows = assign_tasks(graph.edges, *edge_exprs).unionByName(
            task_starts, allowMissingColumns=True
        )
        if biased:
            swaps = graph.edges.selectExpr(
                "edge_no", "explode(swaps) AS (slot, swapped)"
            )
            swaps = (
                swaps if graph.overflow is None else swaps.unionByName(graph.overflow)
            )
            task_rows = task_rows.unionByName(
                assign_tasks(swaps, "slot", "swapped"), allowMissingColumns=True
            )
        if "path" in start_columns:
            # Spark's Arrow writer takes quadratic time on consecutive null arrays.
            task_rows = task_rows.withColumn("path", expr("nvl(path, array())"))
        return task_rows.repartitionById(len(block_sizes), "task").mapInArrow(
            walk_block, schema
        )

    def _join_tasks(self, df: DataFrame, how: str = "inner") -> DataFrame:
        task_bins = [
            {
                "stretch": bin_id,
                "task": task,
                "base": base,
                "stop": stop,
                "lane": replica,
                "lanes": num_replicas,
            }
            for task, (base, stop, replica, num_replicas) in enumerate(self.tasks)
            for bin_id in range(base // self.stretch, (stop - 1) // self.stretch + 1)
        ]
        tasks = df.sparkSession.createDataFrame(
            pa.Table.from_pylist(task_bins)
        ).withColumn("task", expr("int(task)"))
        join_condition = expr(
            f"edge_no DIV {self.stretch} = stretch AND edge_no >= base AND edge_no < stop"
        )
        return df.join(broadcast(tasks), join_condition, how)
