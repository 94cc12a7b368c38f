"""Sketch-based estimates of graph metrics whose exact computation would need sets as large as the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
)

from stratavec.functions.times import utc_day
from stratavec.operators.graph import (
    explode_link_endpoints,
    to_undirected_links,
    reverse_edges,
)
from stratavec.operators.joins import IterativeJoinEdges, find_hot_keys, join_endpoints
from stratavec.operators.ranking import top_per_group
from stratavec.operators.sizing import repartition_across_tasks
from stratavec.options import require_positive_ints
from stratavec.workspace import materialize

# HyperLogLog sketches have 2^precision registers and a standard error of about 1.04 / sqrt(2^precision).
REACH_HLL_PRECISION = 9
GROWTH_HLL_PRECISION = 14
# Sketches sorted and merged per task. Spark sizes tasks by compressed bytes, several times less than in-memory size.
SKETCHES_PER_TASK = 250_000


def approx_neighbor_overlap(edges: DataFrame, sketch_size: int = 256) -> DataFrame:
    """Estimate the Jaccard similarity of the neighbour sets of each pair of adjacent vertices.

    Returns (low_vertex, high_vertex, jaccard). Each vertex gets a bottom-k MinHash sketch: the `sketch_size` smallest
    hashes of its neighbours. The smallest hashes of two sketches are a uniform sample of the union, or the whole
    union if it is small. `edges` may contain duplicates.
    """
    require_positive_ints(sketch_size=sketch_size)
    links = materialize(
        repartition_across_tasks(to_undirected_links(edges), "low", "high")
    )
    hashes = explode_link_endpoints(links).selectExpr(
        "vertex", "xxhash64(neighbor) AS hashed"
    )
    min_hashes = top_per_group(hashes, ["vertex"], ["hashed"], sketch_size, "place")
    sketches = min_hashes.groupBy("vertex").agg(collect_list("hashed").alias("sketch"))
    joined = join_endpoints(
        links.filter("low != high").select("low", "high"),
        sketches,
        "inner",
        ends=("low", "high"),
    )
    merged = joined.selectExpr(
        "*",
        "array_union(low_sketch, high_sketch) AS either",
        "array_intersect(low_sketch, high_sketch) AS shared",
    )
    sample_sql = f"array_intersect(shared, slice(sort_array(either), 1, {sketch_size}))"
    jaccard_sql = f"IF(size(either) <= {sketch_size}, size(shared) / size(either), size({sample_sql}) / {sketch_size})"
    return merged.selectExpr(
        "low AS low_vertex", "high AS high_vertex", f"{jaccard_sql} AS jaccard"
    )


def approx_reach(vertices: DataFrame, edges: DataFrame, hops: int = 3) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within `hops` directed edges, including itself.

    Returns (vertex, reach). In each iteration, a vertex's sketch is the union of its own and its successors' sketches
    from the previous iteration (HyperANF; Boldi, Rosa and Vigna, 2011).
    """
    require_positive_ints(hops=hops)
    reversed_edges = reverse_edges(edges.filter("src != dst")).select("src", "dst")
    graph = IterativeJoinEdges(
        reversed_edges.union(vertices.selectExpr("vertex", "vertex"))
    )
    group_key = expr("dst AS vertex")
    sketches = graph.edges.groupBy(group_key).agg(
        hll_sketch_agg("src", REACH_HLL_PRECISION).alias("sketch")
    )
    is_large = graph.count > SKETCHES_PER_TASK
    hot_keys = find_hot_keys(graph.edges, ["dst"]) if is_large else None
    for _ in range(hops - 1):
        sketches = (
            _propagate_sketches(sketches, graph, hot_keys)
            if is_large
            else _union_sketches(graph.carry(sketches))
        )
    return sketches.selectExpr("vertex", "hll_sketch_estimate(sketch) AS reach")


def _union_sketches(messages: DataFrame) -> DataFrame:
    return messages.groupBy(expr("dst AS vertex")).agg(
        hll_union_agg("sketch").alias("sketch")
    )


def _propagate_sketches(
    sketches: DataFrame, graph: IterativeJoinEdges, hot_keys: DataFrame | None
) -> DataFrame:
    """Propagate sketches by one hop in a large graph, where a task rarely has two sketches for the same vertex.

    Map-side aggregation would sort and spill every sketch for no benefit, so it is only used for `hot_keys`. The other
    sketches are shuffled directly by destination, into partitions small enough to sort in memory.
    """
    num_tasks = max(
        sketches.sparkSession.sparkContext.defaultParallelism,
        graph.count // SKETCHES_PER_TASK + 1,
    )
    if hot_keys is None:
        return _union_sketches(graph.carry(sketches).repartition(num_tasks, "dst"))
    messages = graph.carry(materialize(sketches))
    regular, skewed = (
        messages.join(broadcast(hot_keys), "dst", how)
        for how in ("left_anti", "left_semi")
    )
    return _union_sketches(regular.repartition(num_tasks, "dst")).union(
        _union_sketches(skewed)
    )


def approx_graph_growth(sightings: DataFrame) -> DataFrame:
    """Return cumulative (seen_day, sightings, vertices, edges) per UTC day. The distinct counts are approximate."""
    timestamped = sightings.filter("seen_at IS NOT NULL")
    daily = timestamped.groupBy(utc_day("seen_at").alias("seen_day")).agg(
        count("*").alias("sightings"),
        hll_union(
            hll_sketch_agg("src", GROWTH_HLL_PRECISION),
            hll_sketch_agg("dst", GROWTH_HLL_PRECISION),
        ).alias("vertices"),
        hll_sketch_agg(xxhash64("src", "dst"), GROWTH_HLL_PRECISION).alias("edges"),
    )
    # An unpartitioned window is safe here: there is one row per calendar day, regardless of the size of the log.
    window = Window.orderBy("seen_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name).over(window))
        for name in ("vertices", "edges")
    }
    return daily.withColumns(
        {"sightings": F.sum("sightings").over(window), **estimates}
    )
