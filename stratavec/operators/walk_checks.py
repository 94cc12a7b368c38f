"""Validate stored walks against the current graph before they are used for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from stratavec.functions.paths import is_well_formed
from stratavec.operators.joins import lookup_join
from stratavec.operators.regions import UNASSIGNED
from stratavec.operators.sizing import materialize_if_expensive
from stratavec.operators.transitions import successor_counts
from stratavec.operators.triangles import closed_region_steps
from stratavec.workspace import materialize


def walk_audit(
    walk_log: DataFrame, labelled_edges: DataFrame, labels: DataFrame, walk_length: int
) -> DataFrame:
    """Validate every walk in a raw walk log and return (walk_id, verdict, bad_hops).

    The verdict is the first match among 'malformed', 'missing_edge', 'self_loop', 'wrong_region', 'short' and 'ok'.
    `bad_hops` counts the hops that are not walkable edges of the walk's region, and is null for malformed walks.
    """
    path = when(is_well_formed("path"), col("path")).alias("path")
    walks = materialize_if_expensive(
        walk_log.select("walk_id", "region_id", path).distinct()
    )
    malformed = walks.filter("path IS NULL").selectExpr(
        "walk_id", "'malformed' AS verdict", "int(NULL) AS bad_hops"
    )

    single_vertex = walks.filter("size(path) = 1").selectExpr(
        "walk_id", "region_id AS filed_under", "get(path, 0) AS vertex"
    )
    single_vertex = lookup_join(
        single_vertex, labels.select("vertex", "region_id"), ["vertex"]
    ).selectExpr(
        "walk_id",
        f"IF(filed_under != coalesce(region_id, {UNASSIGNED}), 'wrong_region', IF({walk_length} > 1, 'short', 'ok'))",
        "0",
    )

    hops = (
        walks.filter("size(path) > 1")
        .selectExpr("*", "posexplode(path) AS (place, dst)")
        .filter("place > 0")
    )
    hops = hops.selectExpr(
        "* EXCEPT (path)", "size(path) AS length", "get(path, place - 1) AS src"
    )
    in_region_sql = "(src_region <=> region_id AND dst_region <=> region_id)"
    multi_vertex = (
        lookup_join(hops, labelled_edges, ["src", "dst"])
        .groupBy("walk_id")
        .agg(
            expr(f"""CASE
                WHEN any(src_region IS NULL) THEN 'missing_edge'
                WHEN any(src = dst) THEN 'self_loop'
                WHEN NOT every({in_region_sql}) THEN 'wrong_region'
                WHEN max(length) < {walk_length} THEN 'short'
                ELSE 'ok'
            END"""),
            expr(f"int(count_if(src = dst OR NOT {in_region_sql}))"),
        )
    )
    return malformed.union(single_vertex).union(multi_vertex)


def walk_step_mix(walks: DataFrame, walkable: DataFrame) -> DataFrame:
    """Compare the observed number of steps of each kind with the number expected from uniform walks.

    Returns (region_id, kind, observed, expected). A step is three consecutive vertices whose two hops are both
    walkable. Repeated steps are pre-aggregated before the join with the graph.
    """
    walkable = materialize(walkable)
    triangle_steps = materialize(
        closed_region_steps(walkable).select("prev", "cur", "nxt")
    )
    visits = walks.selectExpr("path", "posexplode(path) AS (place, nxt)").filter(
        "place > 1"
    )
    steps = visits.groupBy(
        expr("get(path, place - 2) AS prev"), expr("get(path, place - 1) AS cur"), "nxt"
    ).count()
    steps = steps.join(
        triangle_steps.selectExpr("*", "true AS joined"), ["prev", "cur", "nxt"], "left"
    )
    steps = lookup_join(
        steps, walkable.selectExpr("src AS cur", "dst AS nxt"), ["cur", "nxt"], "inner"
    )
    observed_counts = steps.groupBy("prev", "cur").agg(
        expr("sum(count) AS steps"),
        expr("sum(IF(nxt = prev, count, 0)) AS went_back"),
        expr("sum(IF(joined, count, 0)) AS stayed_near"),
    )
    unpivot_sql = """stack(
        3, 'return', went_back, returns, 'common', stayed_near, common,
        'outward', steps - went_back - stayed_near, outward
    ) AS (kind, observed, offered)"""
    counts_by_kind = observed_counts.join(
        successor_counts(walkable, triangle_steps), ["prev", "cur"]
    ).selectExpr(
        "region_id", "steps", "returns + common + outward AS choices", unpivot_sql
    )
    return counts_by_kind.groupBy("region_id", "kind").agg(
        expr("sum(observed) AS observed"),
        expr("sum(steps * (offered / choices)) AS expected"),
    )
