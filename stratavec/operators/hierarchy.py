"""Hierarchical graph partitioning: split a graph into regions, then recursively partition the cut edges."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from stratavec.operators.buckets import BUCKET_KEY, BucketedEdges
from stratavec.operators.graph import edge_endpoints, vertex_set
from stratavec.operators.growth import grow_from, sample_seeds, single_partition
from stratavec.operators.joins import join_endpoints
from stratavec.operators.levels import (
    Level,
    filter_by_levels,
    level_value,
    levels_table,
    total_width,
)
from stratavec.operators.regions import UNASSIGNED, border_vertex_counts, label_edges
from stratavec.options import Options
from stratavec.workspace import drop_materialized, materialize, row_count, scratch_scope


@dataclass(frozen=True)
class Hierarchy:
    """A multi-level partitioning of a graph.

    Attributes:
        levels: each level's depth, block width and `zero_vector` flag, ordered by depth.
        vertices: (vertex), all vertices of the graph.
        labels: (depth, vertex, region_id), plus `hop` if the regions were grown in this run.
        edges: (depth, src, dst, src_region, dst_region), the labelled edges of every level.
    """

    levels: list[Level]
    vertices: DataFrame
    labels: DataFrame
    edges: DataFrame

    def materialized(self) -> Hierarchy:
        """Return a copy with the vertices and edges materialized, for callers that read them repeatedly."""
        return replace(
            self, vertices=materialize(self.vertices), edges=materialize(self.edges)
        )


def next_level_width(vertices: int, border: int, width: int) -> int:
    """Return the part of `width` allocated to the next level, based on the border's share of both levels' vertices."""
    return math.floor(border / (vertices + border) * width) if vertices else 0


def split_dimensions(
    vertices: DataFrame, labelled_edges: DataFrame, width: int
) -> DataFrame:
    """Apply `next_level_width` to a labelled graph, returning one row of (vertices, border, level_dim, next_dim)."""
    next_dim_sql = (
        f"int(coalesce(floor(try_divide(border, vertices + border) * {width}), 0))"
    )
    return border_vertex_counts(vertices, labelled_edges).selectExpr(
        "vertices",
        "border",
        f"{width} - {next_dim_sql} AS level_dim",
        f"{next_dim_sql} AS next_dim",
    )


def build_partition_hierarchy(
    vertices: DataFrame, edges: DataFrame, options: Options = Options()
) -> Hierarchy:
    """Build the levels of a graph with deduplicated `edges` and allocate `options.dim` across them.

    Each level grows `options.regions` regions from random seed vertices and passes its cut edges to the next.
    A level with too few vertices or too little width is not partitioned and ends the hierarchy; if width is the
    only reason, it is flagged as `zero_vector`. Edges are bucketed once, and each level reuses its parent's buckets.
    """
    all_vertices = vertices = materialize(vertices)
    buckets = BucketedEdges.store(edges)
    levels: list[Level] = []
    border = None
    # Start with empty DataFrames so that an empty graph still produces the correct schemas.
    all_labels = [_with_depth(single_partition(vertices), 0).limit(0)]
    all_edges = [
        _with_depth(label_edges(buckets.rows.drop(BUCKET_KEY), all_labels[0]), 0).limit(
            0
        )
    ]

    while row_count(vertices) and (width := options.dim - total_width(levels)):
        depth = len(levels) + 1
        num_vertices = row_count(vertices)
        too_small = num_vertices <= options.vertex_limit
        too_narrow = width < options.min_dim
        with scratch_scope() as keep:
            labels = keep(
                single_partition(vertices)
                if too_small or too_narrow
                else _split(vertices, buckets, depth, options)
            )
            buckets = buckets.labelled(labels)
            keep(buckets.rows)
        all_labels.append(_with_depth(labels, depth))
        all_edges.append(_with_depth(buckets.rows.drop(BUCKET_KEY), depth))
        if not (too_small or too_narrow):
            buckets = buckets.cut()
            if options.border == "endpoints":
                drop_materialized(border)
                vertices = border = materialize(vertex_set(buckets.rows))
            width -= next_level_width(num_vertices, row_count(vertices), width)
        num_regions = (
            1 if too_small or too_narrow else min(options.regions, num_vertices)
        )
        levels.append(
            Level(
                depth,
                width,
                total_width(levels),
                too_narrow and not too_small,
                num_regions,
            )
        )

    drop_materialized(border)
    labels, labelled_edges = (
        reduce(DataFrame.unionByName, dfs[1:] or dfs) for dfs in (all_labels, all_edges)
    )
    return Hierarchy(levels, all_vertices, labels, labelled_edges)


def _split(
    vertices: DataFrame, edges: BucketedEdges, depth: int, options: Options
) -> DataFrame:
    seed = options.seed ^ ((depth - 1) << 32)
    seed_labels = sample_seeds(vertices, options.regions, seed).selectExpr(
        "vertex", "vertex AS region_id"
    )
    return grow_from(vertices, edges, seed_labels, seed, options.max_hops)


def _with_depth(rows: DataFrame, depth: int) -> DataFrame:
    return rows.selectExpr(f"{depth}L AS depth", "*")


def restore_hierarchy(
    vertices: DataFrame, edges: DataFrame, labels: DataFrame, levels: Sequence[Level]
) -> Hierarchy:
    """Rebuild a hierarchy by applying a previous run's (depth, vertex, region_id) `labels` to the current graph."""
    labels = filter_by_levels(labels, levels).select("depth", "vertex", "region_id")
    return Hierarchy(list(levels), vertices, labels, level_edges(edges, labels, levels))


def level_edges(
    edges: DataFrame, labels: DataFrame, levels: Sequence[Level]
) -> DataFrame:
    """Return every level's labelled edges: all edges for the first level, then the previous level's cut edges.

    Labels are pivoted to one row per vertex, so the edges are joined twice in total rather than twice per level.
    """
    columns = ("depth", "src", "dst", "src_region", "dst_region")
    if not levels:
        return edges.selectExpr(*(f"0L AS {name}" for name in columns)).limit(0)
    pivot_exprs = (
        f"max(IF(depth = {level.depth}, region_id, NULL)) AS r{i}"
        for i, level in enumerate(levels)
    )
    regions = (
        filter_by_levels(labels, levels).groupBy("vertex").agg(*map(expr, pivot_exprs))
    )

    in_level_sql, stack_rows = "true", []
    for i, level in enumerate(levels):
        src_region, dst_region = (
            f"coalesce({end}_r{i}, {UNASSIGNED})" for end in ("src", "dst")
        )
        stack_rows.append(f"{level.depth}L, {src_region}, {dst_region}, {in_level_sql}")
        in_level_sql += f" AND {src_region} != {dst_region}"
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (depth, src_region, dst_region, present)"
    return (
        join_endpoints(edges, regions)
        .selectExpr("src", "dst", stack_sql)
        .filter("present")
        .select(*columns)
    )


def vertex_levels(hierarchy: Hierarchy) -> DataFrame:
    """Return (vertex, regions, hops, dims) for a newly built hierarchy, with an array entry per level of the vertex."""
    labels = hierarchy.labels.withColumn("dim", level_value(hierarchy.levels, "dim"))
    entries = expr(
        "sort_array(collect_list(struct(depth, region_id, hop, dim))) AS entries"
    )
    return (
        labels.groupBy("vertex")
        .agg(entries)
        .selectExpr(
            "vertex",
            "entries.region_id AS regions",
            "entries.hop AS hops",
            "entries.dim AS dims",
        )
    )


def level_summary(labels: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return each level's block layout, vertex, region (excluding -1) and unreached counts, and largest region size."""
    sizes = (
        filter_by_levels(labels, levels)
        .groupBy("depth", "region_id")
        .agg(count("*").alias("size"))
    )
    totals = sizes.groupBy("depth").agg(
        expr("sum(size) AS vertices"),
        expr(f"count_if(region_id != {UNASSIGNED}) AS region_count"),
        expr(f"sum(IF(region_id = {UNASSIGNED}, size, 0)) AS unreached"),
        expr("max(size) AS largest_region"),
    )
    return (
        levels_table(labels.sparkSession, levels)
        .join(totals, "depth", "left")
        .fillna(0)
    )


def hierarchy_audit(hierarchy: Hierarchy) -> DataFrame:
    """Return (depth, vertex, finding): 'missing' for an unlabelled vertex of a level, 'obsolete' for a stale label."""
    first_depth = hierarchy.levels[0].depth if hierarchy.levels else 0
    deeper_vertices = edge_endpoints(hierarchy.edges.filter(f"depth > {first_depth}"))
    members = filter_by_levels(
        _with_depth(hierarchy.vertices, first_depth).unionByName(deeper_vertices),
        hierarchy.levels,
    )
    combined = members.selectExpr("depth", "vertex", "true AS member").union(
        hierarchy.labels.selectExpr("depth", "vertex", "false")
    )
    flags = combined.groupBy("depth", "vertex").agg(
        expr("max(member) AS member"), expr("NOT min(member) AS labelled")
    )
    return flags.filter("member != labelled").selectExpr(
        "depth", "vertex", "IF(member, 'missing', 'obsolete') AS finding"
    )
