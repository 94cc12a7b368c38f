"""Edges, vertices, degrees and neighbours of a directed, unweighted graph.

An edge table has bigint columns `src` and `dst`; a vertex table has `vertex`. Ids are never null or negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    sort_array,
)
from pyspark.sql.types import IntegralType

from stratavec.operators.joins import level_keys
from stratavec.operators.ranking import rank_in_groups
from stratavec.options import require_positive_ints

VALID_ENDPOINTS_SQL = "src >= 0 AND dst >= 0"


def require_id_columns(df: DataFrame, *columns: str) -> None:
    """Raise ValueError unless each column exists and has an integer type."""
    types = {field.name: field.dataType for field in df.schema}
    for name in columns:
        if name not in types:
            raise ValueError(f"column {name} is missing")
        if not isinstance(types[name], IntegralType):
            raise ValueError(
                f"column {name} must hold integers, not {types[name].simpleString()}"
            )


def filter_valid_edges(raw_edges: DataFrame) -> DataFrame:
    """Return the rows whose endpoints are both valid ids, preserving duplicates and extra columns."""
    require_id_columns(raw_edges, "src", "dst")
    return raw_edges.filter(VALID_ENDPOINTS_SQL).withColumns(
        {end: expr(f"bigint({end})") for end in ("src", "dst")}
    )


def filter_invalid_edges(raw_edges: DataFrame) -> DataFrame:
    """Return the rows with an invalid endpoint, each with a `verdict` of 'null_id' or 'negative_id'."""
    require_id_columns(raw_edges, "src", "dst")
    rejection_reason = expr("IF(src IS NULL OR dst IS NULL, 'null_id', 'negative_id')")
    return raw_edges.filter(
        "src IS NULL OR dst IS NULL OR src < 0 OR dst < 0"
    ).withColumn("verdict", rejection_reason)


def clean_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop invalid edges and deduplicate the rest, keeping self-loops."""
    return filter_valid_edges(raw_edges).select("src", "dst").distinct()


def edge_validation_counts(raw_edges: DataFrame, cleaned_edges: DataFrame) -> DataFrame:
    """Return (verdict, row_count) for `raw_edges`, given its `clean_edges` output. Duplicates count as 'repeat'."""
    combined = raw_edges.selectExpr("src", "dst", "true AS raw").union(
        cleaned_edges.selectExpr("src", "dst", "false")
    )
    counts = combined.selectExpr(
        "count_if(src IS NULL OR dst IS NULL) AS null_id",
        "count_if(src IS NOT NULL AND dst IS NOT NULL AND least(src, dst) < 0) AS negative_id",
        f"count_if(raw AND {VALID_ENDPOINTS_SQL}) - count_if(NOT raw) AS repeat",
        "count_if(NOT raw AND src = dst) AS self_loop",
        "count_if(NOT raw AND src != dst) AS ok",
    )
    return counts.unpivot([], counts.columns, "verdict", "row_count")


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one `vertex` row per endpoint of each edge."""
    return edges.selectExpr(*level_keys(edges), "explode(array(src, dst)) AS vertex")


def valid_vertex_ids(listed_vertices: DataFrame) -> DataFrame:
    """Return the valid ids in a vertex table."""
    require_id_columns(listed_vertices, "vertex")
    return listed_vertices.filter("vertex >= 0").selectExpr("bigint(vertex) AS vertex")


def vertex_set(edges: DataFrame, listed_vertices: DataFrame | None = None) -> DataFrame:
    """Return the distinct edge endpoints and valid ids in `listed_vertices`, which may add isolated vertices."""
    endpoints = edge_endpoints(edges)
    return (
        endpoints
        if listed_vertices is None
        else endpoints.unionByName(valid_vertex_ids(listed_vertices))
    ).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` in every row."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def to_undirected_links(edges: DataFrame, tag: str = "1L") -> DataFrame:
    """Return one (low, high, up, down) row per adjacent vertex pair, ignoring direction, with low <= high.

    `up` is the SQL expression `tag` evaluated on the edge from low to high, and `down` on the reverse edge;
    each is null if that edge does not exist. `edges` may contain duplicates.
    """
    return edges.groupBy(
        *level_keys(edges),
        least("src", "dst").alias("low"),
        greatest("src", "dst").alias("high"),
    ).agg(
        expr(f"max(IF(src <= dst, {tag}, NULL)) AS up"),
        expr(f"max(IF(src >= dst, {tag}, NULL)) AS down"),
    )


def explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Expand each undirected link into a (vertex, neighbor, leaving, entering) row per endpoint; self-loops get one."""
    stack_sql = "stack(2, low, high, up, down, true, high, low, down, up, low != high)"
    return (
        links.selectExpr(
            *level_keys(links),
            f"{stack_sql} AS (vertex, neighbor, leaving, entering, counts)",
        )
        .filter("counts")
        .drop("counts")
    )


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return (vertex, neighbor) for vertices adjacent in either direction. A self-loop gives (vertex, vertex)."""
    return explode_link_endpoints(to_undirected_links(edges)).select(
        "vertex", "neighbor"
    )


def neighbor_sets(edges: DataFrame) -> DataFrame:
    """Return the adjacency lists as (vertex, neighbors, degree), with `neighbors` sorted in ascending order.

    Row size grows with degree, so use `neighbor_pages` if a high-degree vertex might not fit in one row.
    No other operator reads these arrays.
    """
    return (
        neighbor_pairs(edges)
        .groupBy("vertex")
        .agg(
            sort_array(collect_list("neighbor")).alias("neighbors"),
            count("*").alias("degree"),
        )
    )


def neighbor_pages(edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate the ascending adjacency lists as (vertex, page, neighbors), with pages numbered from 1."""
    require_positive_ints(page_size=page_size)
    ranked = rank_in_groups(neighbor_pairs(edges), ["vertex"], ["neighbor"], "place")
    return ranked.groupBy(
        "vertex", expr(f"(place - 1) div {page_size} + 1").alias("page")
    ).agg(sort_array(collect_list("neighbor")).alias("neighbors"))


def vertex_degrees(
    edges: DataFrame, listed_vertices: DataFrame | None = None
) -> DataFrame:
    """Return (vertex, listed, out_degree, in_degree, degree) for every vertex; `edges` may contain duplicates.

    `degree` counts the distinct neighbours in either direction. A self-loop adds one to all three degrees.
    """
    vertex_rows = explode_link_endpoints(to_undirected_links(edges)).withColumn(
        "listed", lit(False)
    )
    if listed_vertices is not None:
        listed_rows = valid_vertex_ids(listed_vertices).withColumn("listed", lit(True))
        vertex_rows = vertex_rows.unionByName(listed_rows, allowMissingColumns=True)
    return vertex_rows.groupBy("vertex").agg(
        F.max("listed").alias("listed"),
        count("leaving").alias("out_degree"),
        count("entering").alias("in_degree"),
        count("neighbor").alias("degree"),
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Return a per-direction histogram of `vertex_degrees`, counting `vertices` with each degree and `at_least` it."""
    stack_sql = "stack(3, 'out', out_degree, 'in', in_degree, 'both', degree) AS (direction, degree)"
    histogram = (
        degrees.selectExpr(stack_sql)
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertices"))
    )
    # A graph with m edges has at most 2 * sqrt(m) + 1 distinct degrees, which bounds each window partition.
    descending_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return histogram.withColumn("at_least", F.sum("vertices").over(descending_window))
