"""Transition tables for second-order biased random walks.

After a step from `prev` to `cur`, a successor of `cur` is of kind 'return' if it is `prev` (weight 1/p),
'common' if it is adjacent to `prev` in either direction (weight 1), and 'outward' otherwise (weight 1/q).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr

from stratavec.functions.draws import double_literal
from stratavec.operators.graph import explode_link_endpoints, to_undirected_links
from stratavec.operators.joins import lookup_join, join_endpoints
from stratavec.operators.sizing import target_task_count
from stratavec.operators.triangles import closed_region_steps, triangle_counts
from stratavec.options import require_positive
from stratavec.workspace import materialize

# Target number of successors packed into one row when a vertex's out-edges are joined with its in-edges.
SUCCESSORS_PER_PAGE = 256


def neighbor_overlap(
    walkable: DataFrame, edges: DataFrame, p: float, q: float
) -> DataFrame:
    """Return (prev, cur, common, outward, denom) per walkable edge, using the neighbour sets defined by `edges`.

    Among the neighbours of `cur` other than `prev`, `common` counts those shared with `prev` and `outward` counts the
    rest. `denom` is their total weight plus the return weight. Regions and edge direction are ignored.
    """
    require_positive(p=p, q=q)
    links = materialize(
        to_undirected_links(edges).selectExpr(
            "low", "high", "true AS up", "true AS down"
        )
    )
    degrees = (
        explode_link_endpoints(links)
        .groupBy(expr("vertex AS cur"))
        .agg(expr("count(*) AS degree"), expr("count_if(vertex = neighbor) AS loops"))
    )
    steps = lookup_join(
        walkable.selectExpr("src AS prev", "dst AS cur"), degrees, ["cur"], "inner"
    )
    steps = steps.selectExpr(
        "*", "least(prev, cur) AS low", "greatest(prev, cur) AS high"
    )
    return steps.join(triangle_counts(links), ["low", "high"], "left").selectExpr(
        "prev",
        "cur",
        "coalesce(triangles, 0) + loops AS common",
        "degree - 1 - common AS outward",
        f"1 / {double_literal(p)} + common + outward / {double_literal(q)} AS denom",
    )


def successor_counts(walkable: DataFrame, triangle_steps: DataFrame) -> DataFrame:
    """Count the successors of each kind per walkable edge, as (region_id, prev, cur, returns, common, outward).

    `triangle_steps` is the output of `closed_steps` for the walkable edges.
    """
    indicators = (
        walkable.selectExpr(
            "stack(2, src, dst, region_id, 0, dst, src, NULL, 1) AS (prev, cur, region_id, back)"
        )
        .selectExpr("*", "0 AS shared")
        .union(triangle_steps.selectExpr("prev", "cur", "NULL", "0", "1"))
    )
    steps = indicators.groupBy("prev", "cur").agg(
        expr("max(region_id) AS region_id"),
        expr("sum(back) AS returns"),
        expr("sum(shared) AS common"),
    )
    degrees = walkable.groupBy(expr("src AS cur")).agg(count("*").alias("degree"))
    return lookup_join(
        steps.filter("region_id IS NOT NULL"), degrees, ["cur"]
    ).selectExpr(
        "region_id",
        "prev",
        "cur",
        "returns",
        "common",
        "coalesce(degree, 0) - returns - common AS outward",
    )


def transition_probs(walkable: DataFrame, p: float, q: float) -> DataFrame:
    """Return (prev, cur, nxt, kind, weight, prob) for every pair of consecutive walkable edges.

    The result is much larger than the graph, so rows are only exploded after the last shuffle. Until then,
    successors are packed into arrays (pages), which also spreads a high-degree vertex over many tasks. Walk
    sampling does not need this table.
    """
    require_positive(p=p, q=q)
    walkable = materialize(walkable)
    page_counts = walkable.groupBy(expr("src AS vertex")).agg(
        expr(f"ceil(count(*) / {SUCCESSORS_PER_PAGE}) AS pages")
    )
    paged = join_endpoints(walkable, page_counts, "inner", ends=["src"]).selectExpr(
        "*", "pmod(xxhash64(dst), src_pages) AS page"
    )
    paged = materialize(paged)
    triangle_steps = materialize(
        closed_region_steps(paged, tag="page").selectExpr(
            "prev", "cur", "nxt", "tag_out AS page"
        )
    )
    successors = paged.groupBy(expr("src AS cur"), "page").agg(
        collect_list("dst").alias("successors")
    )
    common_successors = triangle_steps.groupBy("prev", "cur", "page").agg(
        collect_list("nxt").alias("shared")
    )

    return_weight = double_literal(1 / p)
    outward_weight = double_literal(1 / q)
    steps = (
        successor_counts(walkable, triangle_steps)
        .filter("returns + common + outward > 0")
        .selectExpr(
            "prev",
            "cur",
            f"returns * {return_weight} + common + outward * {outward_weight} AS total",
            f"explode(sequence(0L, ceil((returns + common + outward) / {SUCCESSORS_PER_PAGE}) - 1)) AS page",
        )
    )
    steps = lookup_join(steps, successors, ["cur", "page"], "inner")
    steps = steps.repartition(
        target_task_count(steps.sparkSession), "prev", "cur", "page"
    )
    transitions = steps.join(
        common_successors, ["prev", "cur", "page"], "left"
    ).selectExpr("*", "explode(successors) AS nxt")
    return transitions.selectExpr(
        "prev",
        "cur",
        "nxt",
        "CASE WHEN nxt = prev THEN 'return' WHEN array_contains(shared, nxt) THEN 'common' ELSE 'outward' END AS kind",
        f"CASE kind WHEN 'return' THEN {return_weight} WHEN 'common' THEN 1D ELSE {outward_weight} END AS weight",
        "weight / total AS prob",
    )
