"""Apply region labels to vertices and edges, and compute region statistics.

Labels are rows of (vertex, region_id). An unlabelled vertex belongs to region -1, which is walked and
trained like any other region. Labelled edges are edges with `src_region` and `dst_region` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from stratavec.operators.graph import vertex_set
from stratavec.operators.joins import level_keys, join_endpoints, with_group_totals
from stratavec.workspace import materialize

UNASSIGNED = -1


def label_vertices(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `region_id` to each vertex."""
    joined = vertices.join(labels.select("vertex", "region_id"), "vertex", "left")
    return joined.withColumn("region_id", expr(f"coalesce(region_id, {UNASSIGNED})"))


def label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_region` and `dst_region` to each edge."""
    joined = join_endpoints(edges, labels.selectExpr("vertex", "region_id AS region"))
    region_exprs = (
        f"coalesce({end}_region, {UNASSIGNED}) AS {end}_region"
        for end in ("src", "dst")
    )
    return joined.selectExpr(*edges.columns, *region_exprs)


def cut_edges(labelled_edges: DataFrame) -> DataFrame:
    """Return the labelled edges between different regions, which form the next level's graph."""
    return labelled_edges.filter("src_region != dst_region")


def walkable_edges(labelled_edges: DataFrame) -> DataFrame:
    """Return (region_id, src, dst) for the edges a walk may traverse: intra-region edges, excluding self-loops."""
    internal_edges = labelled_edges.filter("src_region = dst_region AND src != dst")
    return internal_edges.selectExpr(
        *level_keys(labelled_edges), "src_region AS region_id", "src", "dst"
    )


def with_out_degree(walkable: DataFrame) -> DataFrame:
    """Add `choices`, the out-degree of each edge's `src` among the walkable edges."""
    with_counts = with_group_totals(
        walkable, [*level_keys(walkable), "src"], count("*").alias("choices")
    )
    return with_counts.select(*walkable.columns, "choices")


def _labelled_endpoints(labelled_edges: DataFrame) -> DataFrame:
    stack_sql = "stack(2, src, src_region, true, dst, dst_region, false) AS (vertex, region_id, leaving)"
    return labelled_edges.selectExpr(
        *level_keys(labelled_edges), stack_sql, "src_region != dst_region AS cut"
    )


def non_isolated_vertices(labelled_edges: DataFrame) -> DataFrame:
    """Return (vertex, region_id) for every distinct endpoint of the labelled edges."""
    return (
        _labelled_endpoints(labelled_edges)
        .select(*level_keys(labelled_edges), "vertex", "region_id")
        .distinct()
    )


def drop_isolated(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the labels of the vertices that have at least one edge of any kind."""
    return labels.join(vertex_set(edges), "vertex", "inner")


def border_vertices(labelled_edges: DataFrame) -> DataFrame:
    """Return (vertex, region_id, cut_out, cut_in) for the cut edge endpoints, which are the next level's vertices."""
    return (
        _labelled_endpoints(cut_edges(labelled_edges))
        .groupBy("vertex", "region_id")
        .agg(
            expr("count_if(leaving) AS cut_out"),
            expr("count_if(NOT leaving) AS cut_in"),
        )
    )


def border_vertex_counts(vertices: DataFrame, labelled_edges: DataFrame) -> DataFrame:
    """Return one row with the counts of all `vertices`, including edge endpoints, and of `border` vertices."""
    combined = (
        _labelled_endpoints(labelled_edges)
        .select("vertex", "cut")
        .union(vertices.selectExpr("vertex", "false"))
    )
    flags = combined.groupBy("vertex").agg(F.max("cut").alias("cut"))
    return flags.selectExpr("count(*) AS vertices", "count_if(cut) AS border")


def partition_members(labels: DataFrame) -> DataFrame:
    """Return (region_id, vertex, region_size) for every label."""
    with_sizes = with_group_totals(
        labels, ["region_id"], count("*").alias("region_size")
    )
    return with_sizes.select("region_id", "vertex", "region_size")


def partition_quality(labels: DataFrame, labelled_edges: DataFrame) -> DataFrame:
    """Return each region's size, its ratio to the mean size, internal and cut edge counts, and conductance."""
    endpoints = _labelled_endpoints(labelled_edges).select(
        "region_id", "leaving", "cut"
    )
    combined = endpoints.unionByName(
        labels.select("region_id"), allowMissingColumns=True
    )
    region_stats = materialize(
        combined.groupBy("region_id").agg(
            expr("count_if(cut IS NULL) AS vertices"),
            expr("count_if(leaving AND NOT cut) AS internal_edges"),
            expr("count_if(cut AND leaving) AS cut_out"),
            expr("count_if(cut AND NOT leaving) AS cut_in"),
        )
    )
    return region_stats.select(
        "region_id",
        "vertices",
        (col("vertices") / region_stats.agg(avg("vertices")).scalar()).alias(
            "size_ratio"
        ),
        "internal_edges",
        "cut_out",
        "cut_in",
        expr(
            "try_divide(cut_out + cut_in, 2 * internal_edges + cut_out + cut_in) AS conductance"
        ),
    )


def region_graph(labelled_edges: DataFrame) -> DataFrame:
    """Return one row per ordered pair of connected regions, with its `share` of the edges starting in `src_region`."""
    endpoints = labelled_edges.selectExpr(
        "src_region", "dst_region", "stack(2, src, true, dst, false) AS (vertex, sends)"
    )
    per_vertex = endpoints.groupBy(
        "src_region", "dst_region", "vertex", "sends"
    ).count()
    region_pairs = per_vertex.groupBy("src_region", "dst_region").agg(
        expr("sum(IF(sends, count, 0)) AS edges"),
        expr("count_if(sends) AS senders"),
        expr("count_if(NOT sends) AS receivers"),
    )
    with_totals = with_group_totals(
        region_pairs, ["src_region"], F.sum("edges").alias("sent")
    )
    return with_totals.selectExpr(*region_pairs.columns, "edges / sent AS share")
