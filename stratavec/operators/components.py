"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stratavec.operators.joins import (
    IterativeJoinEdges,
    lookup_join,
    join_endpoints,
    with_group_totals,
)
from stratavec.workspace import drop_materialized, materialize, row_count

# Maximum hops from a vertex to its leader. Even a path graph shrinks by about this factor per contraction.
LEADER_RADIUS = 4


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (vertex, component, component_size), ignoring edge direction. A component's id is its smallest vertex.

    Each vertex selects the nearby vertex with the lowest random rank as its leader, and vertices with the same
    leader are contracted into it. The graph shrinks geometrically, so the number of contractions is logarithmic
    in the diameter. `edges` may contain duplicates.
    """
    contractions: list[DataFrame] = []
    current_edges = _symmetrize_with_self_loops(edges)
    while row_count(current_edges):
        leaders = _elect_leaders(
            IterativeJoinEdges(current_edges), salt=len(contractions)
        )
        contractions.append(leaders)
        leader_edges = join_endpoints(
            current_edges.filter("src < dst"), leaders, "inner"
        )
        previous_edges = current_edges
        current_edges = _symmetrize_with_self_loops(
            leader_edges.selectExpr("src_leader AS src", "dst_leader AS dst")
        )
        drop_materialized(previous_edges)

    roots = None
    for leaders in reversed(
        [vertices.selectExpr("vertex", "vertex AS leader"), *contractions]
    ):
        if roots is not None:
            with_roots = lookup_join(
                leaders,
                roots.selectExpr("vertex AS leader", "leader AS root"),
                ["leader"],
            )
            leaders = with_roots.selectExpr(
                "vertex", "coalesce(root, leader) AS leader"
            )
        roots = leaders
    aggregates = F.min("vertex").alias("component"), count("*").alias("component_size")
    return with_group_totals(materialize(roots), ["leader"], *aggregates).drop("leader")


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return both directions of every edge between distinct vertices, plus a self-loop for each endpoint."""
    stack_sql = "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    return materialize(edges.filter("src != dst").selectExpr(stack_sql).distinct())


def _elect_leaders(graph: IterativeJoinEdges, salt: int) -> DataFrame:
    def select_leader(candidates: DataFrame) -> DataFrame:
        min_hash_leader = expr(f"min_by(leader, xxhash64({salt}, leader)) AS leader")
        return candidates.groupBy(expr("dst AS vertex")).agg(min_hash_leader)

    leaders = select_leader(graph.edges.selectExpr("dst", "src AS leader"))
    for _ in range(LEADER_RADIUS - 1):
        leaders = select_leader(graph.carry(leaders))
    return materialize(leaders)
