"""Index of walkable edges that lets a walker sample its next step with a single equi-join on a bigint key.

Edges are numbered in order of region and `src`, so the successors of a vertex are the `degree` consecutive edge
numbers starting at `first`, and a uniform step is `first + hash % degree`. Adjacency lists are never built.

A biased step first samples a step type, then a *slot* among the successors excluding the return edge. Slots below
`common` map to the common successors and the rest to the outward ones. A slot equals its position in the successor
list, except for a few swaps that move the common successors to the front. Sampling is therefore exact for any
p and q, runs in constant time, and needs space per triangle rather than per pair of edges.

For example, suppose the non-return successors are [a, b, c, d, e], of which b and e are common. Then `common` is 2
and the swaps are {0: 4, 4: 0}: slots 0 and 1 map to e and b, and slots 2 to 4 map to c, d and a.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, sort_array

from stratavec.operators.buckets import (
    BUCKET_KEY,
    replicate_to_bucket_keys,
    assign_bucket_keys,
    write_bucketed,
)
from stratavec.operators.graph import to_undirected_links
from stratavec.operators.joins import level_keys, lookup_join
from stratavec.operators.ranking import add_row_numbers
from stratavec.operators.sizing import (
    fits_broadcast,
    fits_hash_join,
    estimate_hash_table_bytes,
    target_task_count,
)
from stratavec.operators.triangles import closed_region_steps
from stratavec.options import Options
from stratavec.workspace import materialize, row_count

# Edges with more common successors than this store their swaps in an overflow table instead of an inline map.
MAX_INLINE_SWAPS = 256

# SQL expressions evaluated on a walker row. `walker` is a random bigint that is hashed to derive all of its samples.
NON_RETURN_DEGREE_SQL = "(degree - IF(back IS NULL, 0, 1))"
RETURN_SLOT_SQL = "-1L"
# A negative sentinel join key per walker. A null key would skew all stopped walkers into one task, and even a
# nullable key makes the optimizer duplicate the whole sampling expression in a filter.
NO_EDGE_SQL = "coalesce(-1 - shiftrightunsigned(walker, 2), -1)"

# Estimated size per edge in the step join: four columns, or seven plus a map header. Each common successor adds
# at most two entries to that map.
_UNIFORM_EDGE_BYTES = estimate_hash_table_bytes(rows=1, columns=4)
_BIASED_EDGE_BYTES = estimate_hash_table_bytes(rows=1, columns=12)
_SWAP_BYTES = 32
_NON_STEP_COLUMNS = ("depth", "region_id", "src")


@dataclass(frozen=True)
class WalkGraph:
    """Edge index for random walks. If the edges have a `depth` column, one index covers all levels.

    Attributes:
        spans: (region_id, vertex, first, degree) for every vertex with a successor.
        edges: (edge_no, region_id, src, dst) with the `first` and `degree` of `dst`. Biased indexes also have
            `back` (the number of the reverse edge, if any), `common`, and the `swaps` map.
        size: upper bound, in bytes, on the `edges` data used in the step join.
        overflow: (edge_no, slot, swapped) for edges with too many swaps to store inline; None if there are none.
        buckets: the step join's lookup table, bucketed by edge number; see `laid_out`.
        lanes: the hot edges, which are replicated in `buckets` to mitigate skew.
    """

    spans: DataFrame
    edges: DataFrame
    size: int
    overflow: DataFrame | None = None
    buckets: DataFrame | None = None
    lanes: DataFrame | None = None

    @property
    def biased(self) -> bool:
        return "back" in self.edges.columns

    @cached_property
    def broadcast(self) -> bool:
        return fits_broadcast(self.edges.sparkSession, self.size)

    def require_support(self, options: Options) -> None:
        if options.biased and not self.biased:
            raise ValueError("walks with p or q other than 1 need a biased walk graph")

    def laid_out(self, hot_edges: DataFrame | None = None) -> WalkGraph:
        """Prepare the index for repeated joins. If too large to broadcast, bucket it so that no step shuffles it."""
        if self.broadcast:
            return self
        keyed_edges = replicate_to_bucket_keys(
            self.edges.drop(*_NON_STEP_COLUMNS), "edge_no", hot_edges
        ).drop("edge_no")
        return replace(self, buckets=write_bucketed(keyed_edges), lanes=hot_edges)

    def cross(self, walkers: DataFrame, how: str) -> DataFrame:
        """Join walkers on `edge_no` to add `dst` and the columns for sampling the next step. Requires `laid_out`."""
        if not self.broadcast:
            keyed_walkers = assign_bucket_keys(
                walkers, "edge_no", self.lanes, by="walker"
            )
            return keyed_walkers.join(self._steps, BUCKET_KEY, how).drop(BUCKET_KEY)
        # coalesce does not shuffle. It stops codegen from fusing the steps into a method too large to JIT-compile.
        return walkers.join(self._steps, "edge_no", how).coalesce(
            target_task_count(walkers.sparkSession)
        )

    def resolve_slots(self, walkers: DataFrame) -> DataFrame:
        """Add `chosen`, the edge number that a walker's `slot` maps to after it has traversed `edge_no`."""
        if not self.biased:
            return walkers.selectExpr("*", "first + slot AS chosen")
        position_sql = "coalesce(swaps[slot], slot)"
        if self.overflow is not None:
            overflow_key_sql = f"IF(common > {MAX_INLINE_SWAPS} AND slot >= 0, edge_no, {NO_EDGE_SQL}) AS wide"
            swaps = self.overflow.withColumnRenamed("edge_no", "wide")
            if fits_broadcast(
                swaps.sparkSession,
                estimate_hash_table_bytes(row_count(self.overflow), columns=5),
            ):
                swaps = F.broadcast(swaps)
            walkers = walkers.selectExpr("*", overflow_key_sql).join(
                swaps, ["wide", "slot"], "left"
            )
            position_sql = f"coalesce(swapped, {position_sql})"
        chosen_sql = (
            f"IF(slot = {RETURN_SLOT_SQL}, back, place + IF(place >= back, 1, 0))"
        )
        return walkers.selectExpr(
            "*", f"first + {position_sql} AS place", f"{chosen_sql} AS chosen"
        )

    @cached_property
    def _steps(self) -> DataFrame:
        if self.broadcast:
            return F.broadcast(self.edges.drop(*_NON_STEP_COLUMNS))
        return self.buckets.hint(
            "shuffle_hash"
            if fits_hash_join(self.edges.sparkSession, self.size)
            else "merge"
        )


def build_walk_index(
    walkable_edges: DataFrame, biased: bool = False, order_by: str = "dst"
) -> WalkGraph:
    """Index distinct walkable edges for uniform or biased (any p and q) walks, sorting successors by `order_by`."""
    level_cols = level_keys(walkable_edges)
    columns = [*level_cols, "region_id", "src", "dst"]
    numbered = add_row_numbers(
        walkable_edges.select(*dict.fromkeys([*columns, order_by])),
        [*columns[:-1], order_by],
        "edge_no",
    )
    numbered = numbered.select(*columns, "edge_no")
    spans = numbered.groupBy(*level_cols, "region_id", expr("src AS vertex")).agg(
        expr("min(edge_no) AS first"), expr("count(*) AS degree")
    )
    edges = materialize(
        lookup_join(
            numbered,
            spans.drop("region_id").withColumnRenamed("vertex", "dst"),
            [*level_cols, "dst"],
        )
    )
    graph = WalkGraph(spans, edges, row_count(edges) * _UNIFORM_EDGE_BYTES)
    return add_bias_index(graph) if biased else graph


def add_bias_index(graph: WalkGraph) -> WalkGraph:
    """Extend a uniform index with each edge's reverse edge and common successors."""
    reciprocal = to_undirected_links(graph.edges, tag="edge_no").filter(
        "up IS NOT NULL AND down IS NOT NULL"
    )
    edges = graph.edges.join(
        reciprocal.selectExpr("stack(2, up, down, down, up) AS (edge_no, back)"),
        "edge_no",
        "left",
    )
    triangle_steps = closed_region_steps(graph.edges, tag="edge_no")
    common_successors = materialize(
        triangle_steps.selectExpr("tag_in AS edge_no", "tag_out AS successor")
    )
    size_bytes = (
        row_count(graph.edges) * _BIASED_EDGE_BYTES
        + row_count(common_successors) * _SWAP_BYTES
    )

    overflow_counts = materialize(
        common_successors.groupBy("edge_no")
        .agg(expr("count(*) AS many"))
        .filter(f"many > {MAX_INLINE_SWAPS}")
    )
    if not row_count(overflow_counts):
        return WalkGraph(
            graph.spans,
            materialize(_with_swap_maps(edges, common_successors)),
            size_bytes,
        )

    edges = materialize(edges.join(overflow_counts, "edge_no", "left"))
    overflow_edges = materialize(
        edges.filter("many IS NOT NULL").select("edge_no", "first", "back", "many")
    )
    flagged = lookup_join(common_successors, overflow_edges, ["edge_no"])
    edges = _with_swap_maps(edges, flagged.filter("many IS NULL")).withColumn(
        "common", coalesce("many", "common")
    )
    overflow = _build_swap_rows(overflow_edges, flagged.filter("many IS NOT NULL"))
    return WalkGraph(graph.spans, materialize(edges.drop("many")), size_bytes, overflow)


def _successor_index_sql(successor_col: str) -> str:
    """Return SQL for an edge's position in the successor list, excluding the return edge."""
    return f"{successor_col} - first - IF({successor_col} > back, 1, 0)"


def _with_swap_maps(edges: DataFrame, common_successors: DataFrame) -> DataFrame:
    """Add the `common` count and the `swaps` map that moves common successors into the first `common` slots."""
    successor_lists = common_successors.groupBy("edge_no").agg(
        sort_array(collect_list("successor")).alias("successors")
    )
    with_positions = edges.join(successor_lists, "edge_no", "left").selectExpr(
        "*",
        f"transform(successors, successor -> {_successor_index_sql('successor')}) AS places",
        "sequence(0L, array_size(successors) - 1) AS front",
    )
    with_misplaced = with_positions.selectExpr(
        "*",
        "array_except(front, places) AS inside",
        "array_except(places, front) AS behind",
    )
    return with_misplaced.selectExpr(
        *edges.columns,
        "coalesce(array_size(successors), 0L) AS common",
        "map_from_arrays(inside || behind, behind || inside) AS swaps",
    )


def _build_swap_rows(
    overflow_edges: DataFrame, common_successors: DataFrame
) -> DataFrame:
    """Build the same swaps as `_with_swap_maps`, one row per entry, for edges that exceed `MAX_INLINE_SWAPS`."""
    chunk_size = 65_536
    chunks = overflow_edges.selectExpr(
        "edge_no", "many", f"explode(sequence(0L, many - 1, {chunk_size})) AS start"
    )
    prefix_positions = chunks.repartition(
        target_task_count(overflow_edges.sparkSession), "edge_no", "start"
    ).selectExpr(
        "edge_no",
        f"explode(sequence(start, least(start + {chunk_size}, many) - 1)) AS place",
        "true AS inside",
    )
    misplaced = materialize(
        prefix_positions.union(
            common_successors.selectExpr(
                "edge_no", _successor_index_sql("successor"), "false"
            )
        )
        .groupBy("edge_no", "place")
        .agg(expr("max(inside) AS inside"), expr("count(*) AS mentions"))
        .filter("mentions = 1")
    )
    # Each edge has equally many misplaced positions inside and outside the prefix, so the two sorted halves align.
    numbered = add_row_numbers(misplaced, ["inside", "edge_no", "place"], "number")
    swap_pairs = numbered.groupBy(
        "edge_no", expr(f"number % {max(row_count(misplaced) // 2, 1)}")
    ).agg(expr("min(place) AS one"), expr("max(place) AS other"))
    return materialize(
        swap_pairs.selectExpr(
            "edge_no", "stack(2, one, other, other, one) AS (slot, swapped)"
        )
    )
