"""Exact link counts for dense clusters of similar vectors, without materializing their pairs.

Core members, those within half the threshold angle of the cluster centre, are all linked to each other, so they only
need to be counted. Other members are compared with the whole cluster in bounded tiles, which return one row per vector.
So are external candidates: the cluster's neighbours in the neighbour graph and the members of nearby clusters, if they
lie within the threshold angle plus the cluster radius of its centre. No vector beyond that can be linked to a member.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, arrow_udf, col, cos, greatest, least, lit

from stratavec.functions.arrays import to_numpy
from stratavec.llm.nn_descent import NNDescentConfig, leaf_memberships
from stratavec.llm.vectors import to_unit_matrix
from stratavec.operators.joins import lookup_join, join_endpoints, with_group_totals
from stratavec.operators.tiles import assign_tiles
from stratavec.workspace import materialize, row_count

_COSINE_TOLERANCE = 1e-9
# The arc cosine amplifies rounding error for cosines near 1.
_ANGLE_TOLERANCE = 1e-6


def exact_cosine(left: str, right: str, width: int) -> Column:
    @arrow_udf("double")
    def cosine(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", to_unit_matrix(first, width), to_unit_matrix(second, width)
            )
        )

    return cosine(left, right)


def count_dense_cluster_links(
    clusters: DataFrame,
    vectors: DataFrame,
    neighbor_lists: DataFrame,
    width: int,
    config: NNDescentConfig,
) -> DataFrame:
    """Return (vertex, links, reaches) for the links between `vectors` that have an endpoint in a dense cluster.

    `vectors` has columns (vertex, copies, vector). `clusters` has (vertex, component), where the component id is one of
    the members. `neighbor_lists` holds the adjacency lists of the neighbour graph.

    A vertex may have several rows in the result. Their `links` sum to the total copies at the other endpoints of its
    links, and the (vertex, reaches) pairs form the same connected components as the links.
    """
    members = materialize(
        clusters.select("vertex", "component").join(vectors, "vertex")
    )
    centres = members.filter("vertex = component").selectExpr(
        "component", "vector AS centre"
    )
    is_core = (
        col("cosine") >= math.cos(math.acos(config.threshold) / 2) + _COSINE_TOLERANCE
    )
    scored_members = lookup_join(members, centres, ["component"]).withColumn(
        "cosine", exact_cosine("vector", "centre", width)
    )
    scored_members = materialize(
        scored_members.select(
            "component", "vertex", "copies", "cosine", is_core.alias("core")
        )
    )
    external_candidates = materialize(
        _find_external_candidates(
            scored_members, vectors, neighbor_lists, width, config
        )
    )
    core = scored_members.filter("core").select("component", "vertex", "copies")
    core_counts = with_group_totals(core, ["component"], F.sum("copies").alias("total"))
    core_counts = core_counts.selectExpr(
        "vertex", "total - copies AS links", "component AS reaches"
    )
    if row_count(scored_members) == core.count() and not row_count(external_candidates):
        return core_counts

    def count_tile_links(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["keep"].is_valid())
        candidates = tile.filter(tile["keep"].is_null())
        query_ids = to_numpy(queries["vertex"])
        candidate_ids = to_numpy(candidates["vertex"])
        cosines = (
            to_unit_matrix(queries["vector"], width)
            @ to_unit_matrix(candidates["vector"], width).T
        )
        linked = (cosines >= config.threshold) & (query_ids[:, None] != candidate_ids)
        # Links are counted on the query side. Pairs with an external query or a core candidate are never compared
        # in reverse, so count those on the candidate side too.
        one_way = to_numpy(queries["visitor"])[:, None] | to_numpy(candidates["core"])
        reverse_counts = np.einsum(
            "ij,i->j", linked & one_way, to_numpy(queries["copies"])
        )
        link_counts = np.concatenate(
            [
                np.einsum("ij,j->i", linked, to_numpy(candidates["copies"])),
                reverse_counts,
            ]
        )
        roots = _bipartite_components(linked)
        has_link = roots >= 0
        return pa.table(
            {
                "vertex": np.append(query_ids, candidate_ids)[has_link],
                "links": link_counts[has_link],
                "reaches": query_ids[roots[has_link]],
            }
        )

    sides_expr = "explode(IF(core, array(NULL), array(NULL, 1))) AS keep"
    tile_inputs = scored_members.selectExpr(
        "component AS group_id", "vertex", "core", "false AS visitor", sides_expr
    )
    tile_inputs = tile_inputs.union(
        external_candidates.selectExpr("component", "vertex", "false", "true", "1")
    )
    tiles = (
        assign_tiles(tile_inputs)
        .join(vectors, "vertex")
        .groupBy("group_id", "seeker_block", "candidate_block")
    )
    return core_counts.union(
        tiles.applyInArrow(
            count_tile_links, "vertex bigint, links bigint, reaches bigint"
        )
    )


def _find_external_candidates(
    scored_members: DataFrame,
    vectors: DataFrame,
    neighbor_lists: DataFrame,
    width: int,
    config: NNDescentConfig,
) -> DataFrame:
    """Return (component, vertex) for the `vectors` outside each cluster that may be linked to one of its members.

    For each pair of clusters, only the one with the higher id supplies candidates, so that links are counted once.
    """
    radius = (
        acos(greatest(least(F.min("cosine"), lit(1.0)), lit(-1.0))) + _ANGLE_TOLERANCE
    )
    centres = (
        scored_members.groupBy(col("component").alias("vertex"))
        .agg(radius.alias("radius"))
        .join(vectors, "vertex")
    )
    centres = materialize(centres)
    memberships = scored_members.selectExpr("vertex", "component AS home")

    edges = join_endpoints(
        neighbor_lists.selectExpr("vertex AS src", "explode(entries.dst) AS dst"),
        memberships,
    )
    symmetrize_expr = "stack(2, src_home, nvl(dst_home, dst), dst_home, dst_home, nvl(src_home, src), src_home)"
    pairs = edges.selectExpr(f"{symmetrize_expr} AS (component, guest, home)")
    pairs = pairs.filter(
        "component IS NOT NULL AND (home IS NULL OR home > component)"
    ).drop("home")
    pairs = materialize(
        pairs.union(_find_nearby_clusters(centres, width, config)).distinct()
    )

    # The `guest` join key identifies either a whole cluster or a single unclustered vector.
    keyed_vectors = vectors.join(memberships, "vertex", "left").selectExpr(
        "vertex", "vector", "nvl(home, vertex) AS guest"
    )
    cluster_bounds = centres.selectExpr(
        "vertex AS component", "vector AS centre", "radius"
    )
    candidates = lookup_join(
        lookup_join(keyed_vectors, pairs, ["guest"], "inner"),
        cluster_bounds,
        ["component"],
        "inner",
    )
    min_cosine = (
        cos(least(col("radius") + math.acos(config.threshold), lit(math.pi)))
        - _COSINE_TOLERANCE
    )
    return candidates.filter(
        exact_cosine("vector", "centre", width) >= min_cosine
    ).select("component", "vertex")


def _find_nearby_clusters(
    centres: DataFrame, width: int, config: NNDescentConfig
) -> DataFrame:
    """Return (component, guest) pairs whose `centres` share a leaf and lie within the threshold angle plus both radii.

    The neighbour graph misses these pairs, because a dense cluster saturates its own members' neighbour lists.
    """

    def find_leaf_pairs(leaf: pa.Table) -> pa.Table:
        ids = to_numpy(leaf["vertex"])
        radii = to_numpy(leaf["radius"])
        unit_vectors = to_unit_matrix(leaf["vector"], width)
        gaps = (
            np.arccos((unit_vectors @ unit_vectors.T).clip(-1, 1))
            - radii
            - radii[:, None]
        )
        left_indices, right_indices = np.nonzero(
            (gaps <= math.acos(config.threshold)) & (ids[:, None] < ids)
        )
        return pa.table({"component": ids[left_indices], "guest": ids[right_indices]})

    leaves = leaf_memberships(centres, width, config).join(centres, "vertex")
    return leaves.groupBy("meeting").applyInArrow(
        find_leaf_pairs, "component bigint, guest bigint"
    )


def _bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the first row of its connected component, or -1 if it is isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return np.concatenate([row_roots, column_roots])
