"""Triangle enumeration: two-hop paths whose endpoints are adjacent. These are the 'common' steps of a biased walk."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    explode,
    greatest,
    least,
)

from stratavec.functions.arrays import find_run_starts, to_numpy
from stratavec.operators.graph import to_undirected_links
from stratavec.operators.joins import level_keys, lookup_join, join_endpoints
from stratavec.operators.sizing import (
    materialize_if_expensive,
    repartition_across_tasks,
    target_task_count,
)
from stratavec.operators.tiles import rebatch_by_group
from stratavec.workspace import materialize, row_count

# Maximum number of edges in a region whose triangles are enumerated in a single task.
REGION_EDGES = 1_500_000


def closed_region_steps(walkable: DataFrame, tag: str = "1L") -> DataFrame:
    """Return the `closed_steps` of materialized, distinct walkable edges, tagging each edge with the expression `tag`.

    Triangles never span regions, so the edges of a small region are shuffled only once, to a single task. Larger
    regions, and a region that covers the whole graph, fall back to the joins in `closed_steps`.
    """
    level_cols = level_keys(walkable)
    keys = [*level_cols, "region_id"]

    def find_closed_steps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, keys):
            level_starts = (
                find_run_starts(to_numpy(table["depth"])) if level_cols else [0]
            )
            for start, end in pairwise([*level_starts, len(table)]):
                *depth, src, dst, tags = (
                    to_numpy(table[name][start:end])
                    for name in (*level_cols, "src", "dst", "tag")
                )
                for first, second in _closed_edge_pairs(src, dst):
                    steps = [
                        *(column[first] for column in depth),
                        src[first],
                        dst[first],
                        dst[second],
                        tags[first],
                        tags[second],
                    ]
                    yield pa.record_batch(steps, schema.names)

    max_edges = min(REGION_EDGES, row_count(walkable) - 1)
    large_regions = materialize(
        walkable.groupBy(*keys).count().filter(f"count > {max_edges}").select(*keys)
    )
    local_edges = walkable.join(broadcast(large_regions), keys, "anti").selectExpr(
        *keys, "src", "dst", f"{tag} AS tag"
    )
    schema = local_edges.selectExpr(
        *level_cols,
        "src AS prev",
        "dst AS cur",
        "dst AS nxt",
        "tag tag_in",
        "tag tag_out",
    ).schema
    local_steps = (
        repartition_across_tasks(local_edges, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(find_closed_steps, schema)
    )
    if not row_count(large_regions):
        return local_steps
    return local_steps.unionByName(
        closed_steps(
            to_undirected_links(
                walkable.join(broadcast(large_regions), keys, "semi"), tag
            )
        )
    )


def _closed_edge_pairs(
    src: np.ndarray, dst: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the first and second edge of each closed step, in batches.

    As in `closed_steps`, each link is assigned to its lower-degree endpoint. It is then paired with the subsequent
    links in that endpoint's adjacency list.
    """
    _, endpoint_idx, degrees = np.unique(
        np.concatenate([src, dst]), return_inverse=True, return_counts=True
    )
    num_vertices, (src, dst) = len(degrees), degrees.argsort().argsort()[
        endpoint_idx
    ].reshape(2, -1)
    edge_keys, edge_idx = np.unique(src * num_vertices + dst, return_index=True)
    link_keys = np.unique(
        (np.minimum(src, dst) * num_vertices + np.maximum(src, dst))[src != dst]
    )
    low, high = np.divmod(link_keys, num_vertices)

    def find_pairs(sorted_keys: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(sorted_keys, u * num_vertices + v).clip(
            max=len(sorted_keys) - 1
        )
        return np.where(sorted_keys[idx] == u * num_vertices + v, idx, -1)

    link_idx = np.arange(len(link_keys))
    num_following = np.searchsorted(low, low, "right") - link_idx - 1
    for offset in range(1, num_following.max(initial=0) + 1):
        link_idx = link_idx[num_following[link_idx] >= offset]
        closed_idx = link_idx[
            find_pairs(link_keys, high[link_idx], high[link_idx + offset]) >= 0
        ]
        for prev, cur, nxt in permutations(
            [low[closed_idx], high[closed_idx], high[closed_idx + offset]]
        ):
            first = find_pairs(edge_keys, prev, cur)
            second = find_pairs(edge_keys, cur, nxt)
            if (both_exist := (first >= 0) & (second >= 0)).any():
                yield edge_idx[first[both_exist]], edge_idx[second[both_exist]]


def closed_steps(links: DataFrame) -> DataFrame:
    """Return (prev, cur, nxt, tag_in, tag_out) for each path prev -> cur -> nxt that is part of a triangle.

    `links` is the output of `graph.to_undirected_links`; `tag_in` and `tag_out` are the tags of the two edges.

    Each link is assigned to its lower-degree endpoint. This bounds adjacency lists at sqrt(2m) entries for m links,
    regardless of degree skew, and each triangle is found once, by intersecting the lists of two adjacent vertices.
    Lists are replicated to neighbours as ids only, and tags are looked up only for links that are part of a triangle.
    """
    level_cols = level_keys(links)
    adjacency = _build_oriented_adjacency(links)
    oriented_edges = adjacency.filter("size(links) > 1").selectExpr(
        *level_cols, "a", "links.id AS a_ids"
    )
    oriented_edges = oriented_edges.selectExpr("*", "posexplode(a_ids) AS (b_place, b)")
    neighbor_adjacency = adjacency.selectExpr(
        *level_cols, "a AS b", "links.id AS b_ids", "links AS b_links"
    )
    joined = lookup_join(
        oriented_edges, neighbor_adjacency, [*level_cols, "b"], "inner"
    )
    triangles = joined.selectExpr(
        "*", "explode(array_intersect(a_ids, b_ids)) AS c"
    ).selectExpr(
        *level_cols,
        *("a", "b", "c", "b_place"),
        "int(array_position(a_ids, c)) - 1 AS c_place",
        "b_links[int(array_position(b_ids, c)) - 1] AS far_link",
    )
    triangles = triangles.join(adjacency, [*level_cols, "a"])
    tags = {}
    for endpoints, link_sql in dict(
        ab="links[b_place]", ac="links[c_place]", bc="far_link"
    ).items():
        tags[endpoints], tags[endpoints[::-1]] = f"{link_sql}.there", f"{link_sql}.back"
    stack_args = ", ".join(
        f"{x}, {y}, {z}, {tags[x + y]}, {tags[y + z]}"
        for x, y, z in permutations("abc")
    )
    steps = triangles.selectExpr(
        *level_cols, f"stack(6, {stack_args}) AS (prev, cur, nxt, tag_in, tag_out)"
    )
    return steps.filter("tag_in IS NOT NULL AND tag_out IS NOT NULL")


def triangle_counts(links: DataFrame) -> DataFrame:
    """Return (low, high, triangles) for each link that is part of at least one triangle.

    `links` is the output of `graph.to_undirected_links`. Only ids are shuffled.
    """
    adjacency = _build_oriented_adjacency(links).selectExpr("a", "links.id AS a_ids")
    joined = lookup_join(
        adjacency.withColumn("b", explode("a_ids")),
        adjacency.toDF("b", "b_ids"),
        ["b"],
        "inner",
    )
    triangles = joined.selectExpr(
        "a", "b", "explode(array_intersect(a_ids, b_ids)) AS c"
    )
    triangle_edges = triangles.selectExpr("stack(3, a, b, a, c, b, c) AS (one, other)")
    endpoints = least("one", "other").alias("low"), greatest("one", "other").alias(
        "high"
    )
    return triangle_edges.groupBy(*endpoints).agg(count("*").alias("triangles"))


def _build_oriented_adjacency(links: DataFrame) -> DataFrame:
    """Materialize (a, links) adjacency lists, with the other endpoint and both tags of each link assigned to `a`."""
    level_cols = level_keys(links)
    links = materialize_if_expensive(links.filter("low != high"))
    degrees = (
        links.selectExpr(*level_cols, "explode(array(low, high)) AS vertex")
        .groupBy(*level_cols, "vertex")
        .count()
    )
    oriented = join_endpoints(links, degrees, "inner", ends=("low", "high")).selectExpr(
        *level_cols,
        "IF(low_count <= high_count, low, high) AS a",
        "IF(low_count <= high_count, struct(high AS id, up AS there, down AS back),"
        " struct(low AS id, down AS there, up AS back)) AS link",
    )
    oriented = oriented.repartition(
        target_task_count(links.sparkSession), *level_cols, "a"
    )
    return materialize(
        oriented.groupBy(*level_cols, "a").agg(collect_list("link").alias("links"))
    )
