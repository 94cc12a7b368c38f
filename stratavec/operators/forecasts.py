"""Exact random walk statistics, computed without sampling any walks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stratavec.operators.joins import IterativeJoinEdges
from stratavec.operators.regions import with_out_degree
from stratavec.options import require_positive_ints
from stratavec.workspace import drop_materialized, materialize

# Number of iterations in one Spark plan before the per-vertex state is materialized.
STRIDE = 7


def expected_visits(
    start_labels: DataFrame, walkable: DataFrame, walk_length: int
) -> DataFrame:
    """Return (vertex, region_id, visits), the expected visit counts if each vertex starts one uniform random walk.

    `start_labels` holds the labels of all non-isolated vertices. With transition matrix P, the visits are
    1 + P'(1 + P'(1 + ...)), which takes one sparse matrix-vector product per hop.
    """
    require_positive_ints(walk_length=walk_length)
    start_labels = materialize(start_labels)
    transitions = with_out_degree(walkable).selectExpr(
        "src", "dst", "1 / choices AS share"
    )
    # Add zero-probability self-loops so that vertices without in-edges are not dropped.
    graph = IterativeJoinEdges(
        transitions.union(start_labels.selectExpr("vertex", "vertex", "0D"))
    )
    visits = start_labels.selectExpr("vertex", "1D AS visits")
    checkpoint = None
    for hop in range(1, walk_length):
        visits = (
            graph.carry(visits)
            .groupBy(expr("dst AS vertex"))
            .agg(expr("1 + sum(visits * share) AS visits"))
        )
        if hop % STRIDE == 0:
            previous_checkpoint = checkpoint
            checkpoint = materialize(visits)
            visits = checkpoint
            drop_materialized(previous_checkpoint)
    return start_labels.join(visits, "vertex")


def longest_walk_lengths(
    labels: DataFrame, walkable: DataFrame, walk_length: int
) -> DataFrame:
    """Return (vertex, region_id, longest), the vertex count of each vertex's longest walk, capped at `walk_length`.

    Lengths propagate from the sinks in reverse topological order: a vertex is resolved once all its successors are.
    The loop only tracks sinks and predecessors of resolved vertices; all others can walk the full `walk_length`.
    """
    require_positive_ints(walk_length=walk_length)
    labels = materialize(labels)
    reversed_edges = with_out_degree(walkable).selectExpr(
        "dst AS src", "src AS dst", "choices"
    )
    graph = IterativeJoinEdges(
        reversed_edges.union(labels.selectExpr("vertex", "vertex", "NULL"))
    )
    out_degrees = graph.edges.groupBy(expr("dst AS vertex")).agg(
        expr("count(choices) AS open")
    )
    state = out_degrees.filter("open = 0").selectExpr("vertex", "open", "1 AS longest")
    checkpoint = None
    for length in range(2, walk_length):
        messages = graph.carry(state).filter(
            f"src = dst OR (open = 0 AND longest = {length - 1})"
        )
        state = messages.groupBy(expr("dst AS vertex")).agg(
            expr("min(coalesce(choices, open)) - count(choices) AS open"),
            expr("max(IF(src = dst, longest, longest + 1)) AS longest"),
        )
        if length % STRIDE == 0:
            previous_checkpoint = checkpoint
            checkpoint = materialize(state)
            state = checkpoint
            drop_materialized(previous_checkpoint)
            if state.filter(f"open = 0 AND longest = {length}").isEmpty():
                break
    walk_lengths = labels.join(state.filter("open = 0"), "vertex", "left")
    return walk_lengths.selectExpr(
        "vertex", "region_id", f"coalesce(longest, {walk_length}) AS longest"
    )
