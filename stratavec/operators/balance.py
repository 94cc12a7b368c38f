"""Balanced graph partitioning: regions of nearly equal size with a small edge cut."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from stratavec.functions.draws import seeded_hash, hash_to_uniform
from stratavec.operators.graph import neighbor_pairs
from stratavec.operators.joins import IterativeJoinEdges, lookup_join, with_group_totals
from stratavec.operators.ranking import add_row_numbers, rank_in_groups
from stratavec.options import DEFAULT_SEED, require_positive_ints
from stratavec.workspace import materialize, row_count

# Label propagation iterations in each of the two stages (fine, then coarse communities).
ITERATIONS_PER_STAGE = 3


def balanced_partitions(
    vertices: DataFrame,
    edges: DataFrame,
    regions: int = 5,
    slack: float = 0.1,
    refinements: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return (vertex, region_no) for regions 1 to `regions`, none more than `slack` above the mean size.

    Label propagation detects communities. The vertices are sorted by community and split into equal ranges.
    Each refinement pass then moves vertices to the region that holds most of their neighbours, subject to
    that region's capacity. `edges` may contain duplicates.
    """
    require_positive_ints(regions=regions)
    if slack < 0:
        raise ValueError(f"slack must not be negative, got {slack!r}")
    vertices = materialize(vertices)
    num_vertices = row_count(vertices)
    capacity = math.ceil((1 + Fraction(str(slack))) * num_vertices / regions)

    # Down-weight votes from hubs, or their communities would absorb the whole graph. The zero-weight
    # self-loops only keep every vertex in the result.
    pairs = neighbor_pairs(edges.filter("src != dst")).toDF("src", "dst")
    weighted_pairs = with_group_totals(
        pairs, ["src"], expr("bigint(ceil(1e6 / sqrt(count(*)))) AS weight")
    )
    weighted_edges = IterativeJoinEdges(
        weighted_pairs.union(vertices.selectExpr("vertex", "vertex", "0L"))
    )

    fine_labels = _propagate_labels(
        weighted_edges, vertices.selectExpr("vertex", "vertex AS label"), seed
    )
    coarse_labels = _propagate_labels(weighted_edges, fine_labels, seed)
    communities = coarse_labels.join(
        fine_labels.withColumnRenamed("label", "inner_label"), "vertex"
    )
    numbered = add_row_numbers(communities, ["label", "inner_label", "vertex"], "place")
    assignment = numbered.selectExpr(
        "vertex", f"int(place * {regions} div {max(num_vertices, 1)}) + 1 AS region_no"
    )
    for _ in range(refinements):
        assignment = materialize(
            _refine_partitions(weighted_edges, assignment, capacity)
        )
    return assignment


def _propagate_labels(
    weighted_edges: IterativeJoinEdges, labels: DataFrame, seed: int
) -> DataFrame:
    """Repeatedly assign each vertex the label with the highest total weight among its neighbours."""
    tie_break = hash_to_uniform(seeded_hash(seed, "community", "label"))
    for _ in range(ITERATIONS_PER_STAGE):
        votes = (
            weighted_edges.carry(labels)
            .groupBy("dst", "label")
            .agg(expr("sum(weight) AS votes"))
        )
        labels = votes.groupBy(expr("dst AS vertex")).agg(
            expr(f"max_by(label, votes + {tie_break}) AS label")
        )
    return materialize(labels)


def _refine_partitions(
    weighted_edges: IterativeJoinEdges, assignment: DataFrame, capacity: int
) -> DataFrame:
    """Apply the vertex moves that reduce the edge cut the most, until their target regions reach `capacity`."""
    neighbor_counts = (
        weighted_edges.carry(assignment)
        .groupBy("dst", "region_no")
        .agg(expr("count_if(src != dst) AS neighbors"), expr("max(src = dst) AS home"))
    )
    candidate_moves = neighbor_counts.groupBy(expr("dst AS vertex")).agg(
        expr("max_by(region_no, neighbors + 1 / (region_no + 1)) AS target"),
        expr("max(neighbors) - max(IF(home, neighbors, 0)) AS gain"),
    )
    ranked_moves = rank_in_groups(
        candidate_moves.filter("gain > 0"), ["target"], [desc("gain"), "vertex"], "turn"
    )
    spare_capacity = assignment.groupBy(expr("region_no AS target")).agg(
        expr(f"{capacity} - count(*) AS room")
    )
    accepted_moves = (
        lookup_join(ranked_moves, spare_capacity, ["target"], "inner")
        .filter("turn <= room")
        .select("vertex", "target")
    )
    with_moves = assignment.join(accepted_moves, "vertex", "left")
    return with_moves.selectExpr("vertex", "coalesce(target, region_no) AS region_no")
