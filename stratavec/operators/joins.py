"""Skew-resistant joins for data in which one vertex, edge or region accounts for a large share of the rows.

Hot keys are salted: their rows are spread over several salt values (`_lane`), and the matching lookup row is
replicated for each. Hot keys are detected by sampling, which affects only partitioning, never the join result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, ceil, desc, explode
from pyspark.sql.types import AtomicType

from stratavec.operators.sizing import (
    fits_broadcast,
    is_small,
    materialize_if_expensive,
    repartition_across_tasks,
    estimate_hash_table_bytes,
    target_task_count,
)
from stratavec.workspace import materialize, row_count

LANE_ROWS = 20_000
SAMPLE_SHARE = 0.01
# Caps the broadcast hot key list. Any key left out has under 1/MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000
# Spark sizes a stage by its input, the vertices. Above this many edges, it is worth repartitioning the vertices.
EDGES_PER_TASK = 400_000


def level_keys(rows: DataFrame) -> list[str]:
    """Return ["depth"] for a multi-level table, otherwise an empty list."""
    return ["depth"] if "depth" in rows.columns else []


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys estimated to exceed `LANE_ROWS` rows with their salt count `_lanes`; None if there are none."""
    max_salts = 4 * target_task_count(rows.sparkSession)
    hot_keys = materialize(
        rows.select(*keys)
        .sample(SAMPLE_SHARE, seed=0)
        .groupBy(*keys)
        .agg(ceil(F.count("*") / (SAMPLE_SHARE * LANE_ROWS)).alias("_lanes"))
        .filter("_lanes > 1")
        .orderBy(desc("_lanes"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(*keys, f"least(_lanes, {max_salts}) AS _lanes")
    )
    return hot_keys if row_count(hot_keys) else None


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Perform an inner or left join, salting the rows of each key in `hot_keys`.

    The salt is a hash of the row's scalar columns, so exact duplicates should be aggregated into counts first.
    """
    keys = list(keys)
    if hot_keys is None:
        return rows.join(table, keys, how)
    scalar_cols = ", ".join(
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    null_key_sql = " OR ".join(f"{key} IS NULL" for key in keys)
    num_salts_sql = f"IF({null_key_sql}, {target_task_count(rows.sparkSession)}, coalesce(_lanes, 1))"
    salted = rows.join(broadcast(hot_keys), keys, "left").selectExpr(
        *rows.columns, f"pmod(xxhash64({scalar_cols}), {num_salts_sql}) AS _lane"
    )
    replicated = table.join(broadcast(hot_keys), keys, "left").selectExpr(
        *table.columns, "explode(sequence(0L, coalesce(_lanes, 1) - 1)) AS _lane"
    )
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with few rows per key."""
    if is_small(table) or is_small(rows):
        return rows.join(table, list(keys), how)
    rows = materialize_if_expensive(rows)
    return salted_join(rows, table, keys, how, find_hot_keys(rows, keys))


def join_endpoints(
    pairs: DataFrame,
    table: DataFrame,
    how: str = "left",
    ends: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Join a per-vertex `table` to both endpoints of each pair; its column x becomes src_x and dst_x."""
    level_cols = level_keys(table)
    value_cols = [name for name in table.columns if name not in (*level_cols, "vertex")]
    hot_vertices = None
    if not (is_small(table) or is_small(pairs)):
        pairs, table = materialize_if_expensive(pairs), materialize_if_expensive(table)
        endpoints = pairs.select(*level_cols, explode(array(*ends)).alias("vertex"))
        hot_vertices = find_hot_keys(endpoints, [*level_cols, "vertex"])
    for end in ends:
        lookup = table.selectExpr(
            *level_cols,
            f"vertex AS {end}",
            *(f"{name} AS {end}_{name}" for name in value_cols),
        )
        hot_keys = (
            None
            if hot_vertices is None
            else hot_vertices.withColumnRenamed("vertex", end)
        )
        pairs = salted_join(pairs, lookup, [*level_cols, end], how, hot_keys)
    return pairs


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row. Uses a join because a window would process each group in one task."""
    rows = materialize_if_expensive(rows)
    return lookup_join(
        rows,
        materialize_if_expensive(rows.groupBy(*keys).agg(*aggregates)),
        keys,
        "inner",
    )


class IterativeJoinEdges:
    """An edge table prepared for repeated joins with tables that have one row per `src`.

    The edges are broadcast if they fit the broadcast threshold; otherwise a shuffle join is used, with hot keys
    salted. They are materialized and counted first, unless they are a view of materialized tables and `count` is given.
    """

    def __init__(self, edges: DataFrame, count: int | None = None) -> None:
        edges = materialize(edges) if count is None else edges
        self.count = row_count(edges) if count is None else count
        # Spark would infer this filter for only some of the joins, which would prevent exchange reuse across them.
        self.edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
        self._broadcast = fits_broadcast(
            edges.sparkSession,
            estimate_hash_table_bytes(self.count, len(edges.columns)),
        )
        self._hubs = None if self._broadcast else find_hot_keys(self.edges, ["src"])

    def carry(self, vertex_values: DataFrame) -> DataFrame:
        """Join each `vertex` in `vertex_values` to its outgoing edges, keeping its other columns."""
        vertex_values = vertex_values.withColumnRenamed("vertex", "src")
        if not self._broadcast:
            return salted_join(self.edges, vertex_values, ["src"], "inner", self._hubs)
        if self.count > EDGES_PER_TASK:
            vertex_values = repartition_across_tasks(vertex_values, "src")
        return vertex_values.join(broadcast(self.edges), "src")
