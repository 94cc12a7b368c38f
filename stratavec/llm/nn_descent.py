"""Build a nearest-neighbor graph with NN-descent (Dong, Charikar and Li, 2011), iterating to a target recall.

Neighbor lists are initialized from the leaves of random projection trees. Each round then runs a local join among the
neighbors of each vector, since a neighbor's neighbor is likely to be a neighbor too. A list's capacity doubles when
links fill it. The number of vectors sets the minimum number of trees, and a recall audit against brute-force search
determines whether more are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    least,
    lit,
    nvl,
    posexplode,
)

from stratavec.functions.arrays import (
    from_matrix,
    pack_rows,
    find_run_starts,
    to_numpy,
    unpack_rows,
)
from stratavec.functions.draws import seeded_hash
from stratavec.llm.recall_audit import (
    RecallMetrics,
    measure_recall,
    generate_synthetic_neighbors,
    sample_exact_links,
)
from stratavec.llm.vectors import to_unit_matrix
from stratavec.operators.joins import lookup_join
from stratavec.operators.ranking import add_row_numbers, top_per_group
from stratavec.operators.sizing import repartition_across_tasks
from stratavec.operators.tiles import rebatch_by_group
from stratavec.options import DEFAULT_SEED, require_positive_ints
from stratavec.workspace import drop_materialized, materialize, row_count, scratch_scope

# Upper bound on the cosine error caused by searching on half-precision unit vectors.
SKETCH_ERROR = 1.1e-3
# Number of below-threshold neighbors that a local join proposes to each member of a group.
PROPOSAL_FACTOR = 3
# The graph has converged when a round adds at most this fraction of the links of unsaturated vertices.
CONVERGENCE_THRESHOLD = 0.01
# Default round limit: PATIENCE times the rounds needed to build the minimum number of trees, plus SPARE_ROUNDS.
PATIENCE, SPARE_ROUNDS = 4, 12

_SKETCH_DTYPE = "<f2"
_TREE_DEPTH = 62
_NO_MIN_COSINE = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    A link is a pair with cosine similarity of at least `threshold`. A neighbor list starts with capacity `neighbors`
    and doubles whenever links fill it. A vector with `max_links` links is saturated, and its links are counted exactly
    instead of being listed. Trees are built in batches of `trees`, with `leaf_size` vectors per leaf.

    The recall audit compares `audit_vectors` unsaturated vectors with all unsaturated vectors, and injects up to
    `planted_partners` synthetic neighbors. These two settings bound the data collected to the Spark driver. The search
    continues until the audit reaches `min_recall`, and raises RuntimeError if it does not finish within `max_rounds`,
    which by default is derived from the number of vectors.
    """

    threshold: float = 0.9
    neighbors: int = 8
    max_links: int = 24
    trees: int = 8
    leaf_size: int = 256
    audit_vectors: int = 2000
    planted_partners: int = 500
    min_recall: float = 0.98
    max_rounds: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive_ints(
            neighbors=self.neighbors,
            max_links=self.max_links,
            trees=self.trees,
            leaf_size=self.leaf_size,
        )
        require_positive_ints(
            audit_vectors=self.audit_vectors, planted_partners=self.planted_partners
        )
        if self.max_rounds is not None:
            require_positive_ints(max_rounds=self.max_rounds)
        if not (
            0 < self.threshold < 1
            and 0 <= self.min_recall <= 1
            and self.neighbors <= self.max_links
        ):
            raise ValueError(
                "threshold must be in (0, 1), min_recall in [0, 1], and neighbors at most max_links"
            )

    @property
    def bar(self) -> float:
        """Lower bound on the cosine similarity between the sketches of two linked vectors."""
        return self.threshold - SKETCH_ERROR


class NeighborGraph(NamedTuple):
    """Result of NN-descent. `lists` has (vertex, links, entries); each entry has a dst and an approximate cosine.

    `crowded` has the saturated vertices. Their links must be counted separately and are excluded from `recall`.
    """

    lists: DataFrame
    crowded: DataFrame
    recall: RecallMetrics
    rounds: int


def build_neighbor_graph(
    vectors: DataFrame, dim: int, config: NNDescentConfig
) -> NeighborGraph:
    """Build the graph of (vertex, vector) rows. Vectors must be finite, non-zero and have at most `dim` dimensions.

    The graph contains only what the search found. The audit adds no links, and no list contains a synthetic neighbor.
    """
    synthetic = generate_synthetic_neighbors(
        vectors, dim, config.planted_partners, config.threshold, config.seed
    )
    real_sketches = _compute_sketches(vectors, dim)
    synthetic_sketches = _compute_sketches(synthetic.coalesce(1), dim)
    points = materialize(
        real_sketches.selectExpr("*", "true AS real").union(
            synthetic_sketches.selectExpr("*", "false")
        )
    )
    min_trees = _min_tree_count(row_count(points), config)
    with scratch_scope() as keep:
        initial_state = points.withColumns(
            {"links": lit(0), "floor": lit(_NO_MIN_COSINE)}
        )
        neighbor_lists = keep(
            _select_top_neighbors(
                _local_join(
                    _assign_tree_leaves(points, dim, config, 0),
                    initial_state,
                    dim,
                    config,
                ),
                config,
            )
        )
    unsaturated = vectors.join(
        _saturated_vertices(neighbor_lists, config), "vertex", "left_anti"
    )
    exact_links = sample_exact_links(
        unsaturated, dim, config.audit_vectors, config.threshold, config.seed
    )

    def check_recall(num_batches: int) -> RecallMetrics | None:
        """Return the recall metrics if enough tree batches have been built and the target is met, otherwise None."""
        if num_batches * config.trees < min_trees:
            return None
        metrics = measure_recall(
            neighbor_lists,
            _saturated_vertices(neighbor_lists, config),
            exact_links,
            synthetic,
        )
        return metrics if metrics.reaches(config.min_recall) else None

    recall = check_recall(1)
    max_rounds = (
        config.max_rounds
        or PATIENCE * math.ceil(min_trees / config.trees) + SPARE_ROUNDS
    )
    for round_num in range(1, max_rounds + 1):
        with scratch_scope() as keep:
            vertex_state = points.join(
                neighbor_lists.drop("entries"), "vertex", "left"
            ).fillna({"links": 0, "floor": _NO_MIN_COSINE})
            proposals = _local_join(
                _build_neighborhoods(neighbor_lists, config), vertex_state, dim, config
            )
            if recall is None:
                proposals = proposals.union(
                    _local_join(
                        _assign_tree_leaves(points, dim, config, round_num),
                        vertex_state,
                        dim,
                        config,
                    )
                )
            existing_entries = neighbor_lists.selectExpr(
                "vertex", "inline(entries)"
            ).selectExpr("vertex", "dst", "cosine", "false")
            previous_lists, neighbor_lists = neighbor_lists, keep(
                _select_top_neighbors(proposals.union(existing_entries), config)
            )
        drop_materialized(previous_lists)
        recall = check_recall(round_num + 1)
        if recall is not None and _has_converged(neighbor_lists, config):
            drop_materialized(points, exact_links)
            neighbor_lists = neighbor_lists.join(
                broadcast(synthetic.select("vertex")), "vertex", "left_anti"
            )
            return NeighborGraph(
                neighbor_lists,
                _saturated_vertices(neighbor_lists, config),
                recall,
                round_num,
            )
    raise RuntimeError(
        f"the neighbour graph is unfinished after {max_rounds} rounds; allow more rounds or trees"
    )


def leaf_memberships(
    vectors: DataFrame, dim: int, config: NNDescentConfig
) -> DataFrame:
    """Return (meeting, vertex) leaf assignments from enough trees that linked vectors almost certainly share a leaf."""
    high_recall_config = replace(
        config, trees=_min_tree_count(row_count(vectors), replace(config, min_recall=1))
    )
    return _assign_tree_leaves(
        _compute_sketches(vectors, dim), dim, high_recall_config, 0
    ).drop("fresh")


def _compute_sketches(vectors: DataFrame, dim: int) -> DataFrame:
    @arrow_udf("binary")
    def compute_sketch(column: pa.Array) -> pa.Array:
        return pack_rows(to_unit_matrix(column, dim), _SKETCH_DTYPE)

    return vectors.select("vertex", compute_sketch("vector").alias("sketch"))


def _saturated_vertices(
    neighbor_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    return neighbor_lists.filter(col("links") >= config.max_links).select("vertex")


def _min_tree_count(num_vectors: int, config: NNDescentConfig) -> int:
    """Return the number of trees needed for a pair at the threshold to share a leaf with probability `min_recall`."""
    if num_vectors <= config.leaf_size:
        return 1
    # Leaves are split by size rather than at the hyperplanes, which is modeled as one extra hyperplane.
    collision_prob = (1 - math.acos(config.threshold) / math.pi) ** (
        math.log2(num_vectors / config.leaf_size) + 1
    )
    return math.ceil(
        math.log(max(1 - config.min_recall, 1 / num_vectors))
        / math.log1p(-collision_prob)
    )


def _assign_tree_leaves(
    points: DataFrame, dim: int, config: NNDescentConfig, batch_index: int
) -> DataFrame:
    """Return (meeting, vertex, fresh), assigning vectors to random projection tree leaves. `meeting` is the leaf id.

    Sorting by tree path and splitting into equal-sized chunks gives full leaves however the vectors are distributed.
    """

    @arrow_udf("array<bigint>")
    def compute_paths(sketches: pa.Array) -> pa.Array:
        matrix = unpack_rows(sketches, dim, _SKETCH_DTYPE)
        rng = np.random.default_rng([config.seed % 2**64, batch_index])
        sign_bits = (
            matrix @ rng.standard_normal((dim, _TREE_DEPTH)) > 0
            for _ in range(config.trees)
        )
        return from_matrix(
            np.column_stack(
                [bits @ (1 << np.arange(_TREE_DEPTH)) for bits in sign_bits]
            )
        )

    tree_paths = materialize(
        points.select(
            "vertex", posexplode(compute_paths("sketch")).alias("tree", "path")
        )
    )
    sort_keys = [
        "tree",
        "path",
        expr(seeded_hash(config.seed, f"leaves {batch_index}", "tree", "vertex")),
        "vertex",
    ]
    numbered = add_row_numbers(tree_paths, sort_keys, "number")
    return numbered.selectExpr(
        f"number DIV {config.leaf_size} AS meeting", "vertex", "true AS fresh"
    )


def _build_neighborhoods(
    neighbor_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return (meeting, vertex, fresh), grouping each vector with its neighbors and its nearest reverse neighbors.

    Neighborhoods with no `fresh` entry have already been compared and are skipped.
    """
    entries = neighbor_lists.selectExpr("vertex", "links", "inline(entries)")
    unsaturated_entries = entries.filter(col("links") < config.max_links)
    reverse_neighbors = top_per_group(
        unsaturated_entries,
        ["dst"],
        [desc("cosine"), "vertex"],
        config.neighbors,
        "rank",
    )
    members = reverse_neighbors.selectExpr("dst AS meeting", "vertex", "fresh").union(
        entries.select("vertex", "dst", "fresh")
    )
    members = members.union(
        neighbor_lists.selectExpr("vertex AS meeting", "vertex", "false")
    ).repartition("meeting")
    deduplicated = members.groupBy("meeting", "vertex").agg(
        F.max("fresh").alias("fresh")
    )
    return (
        deduplicated.withColumn(
            "due", F.max("fresh").over(Window.partitionBy("meeting"))
        )
        .filter("due")
        .drop("due")
    )


def _local_join(
    groups: DataFrame, vertex_state: DataFrame, dim: int, config: NNDescentConfig
) -> DataFrame:
    """Compare all pairs within each bounded-size group and return (vertex, dst, cosine, fresh) neighbor proposals."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["meeting"]):
            columns = [
                to_numpy(batch[name])
                for name in ("vertex", "real", "fresh", "links", "floor")
            ]
            columns.append(unpack_rows(batch["sketch"], dim, _SKETCH_DTYPE))
            group_starts = find_run_starts(to_numpy(batch["meeting"]))
            group_sizes = np.diff(group_starts, append=len(batch))
            for size in np.unique(group_sizes[group_sizes > 1]):
                row_indices = group_starts[group_sizes == size, None] + np.arange(size)
                yield _propose_neighbors(
                    *(column[row_indices] for column in columns), config
                )

    partitioned = repartition_across_tasks(
        lookup_join(groups, vertex_state, ["vertex"], "inner"), "meeting"
    ).sortWithinPartitions("meeting", "vertex")
    return partitioned.mapInArrow(
        compare_groups, "vertex bigint, dst bigint, cosine float"
    ).withColumn("fresh", lit(True))


def _propose_neighbors(
    ids: np.ndarray,
    is_real: np.ndarray,
    is_new: np.ndarray,
    link_counts: np.ndarray,
    min_cosines: np.ndarray,
    unit_vectors: np.ndarray,
    config: NNDescentConfig,
) -> pa.RecordBatch:
    """Return the pairs where `dst` could enter the list of `vertex`. Inputs have one row per equal-sized group."""
    cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1)
    eligible = (
        (is_new[:, :, None] | is_new[:, None, :])
        & (ids[:, :, None] != ids[:, None, :])
        & is_real[:, None, :]
    )
    cosines[~eligible] = _NO_MIN_COSINE
    is_link = cosines >= config.bar
    non_link_cosines = np.where(is_link, _NO_MIN_COSINE, cosines)
    kth = max(ids.shape[1] - PROPOSAL_FACTOR, 0)
    selected = (non_link_cosines > min_cosines[:, :, None]) & (
        non_link_cosines >= np.partition(non_link_cosines, kth, axis=2)[:, :, kth, None]
    )
    selected |= (
        is_link
        & (is_link.cumsum(axis=2, dtype=np.int32) <= config.max_links)
        & (link_counts < config.max_links)[:, :, None]
    )
    group_idx, src_idx, dst_idx = np.nonzero(selected)
    return pa.record_batch(
        {
            "vertex": ids[group_idx, src_idx],
            "dst": ids[group_idx, dst_idx],
            "cosine": cosines[selected],
        }
    )


def _select_top_neighbors(proposals: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return (vertex, links, floor, entries): links first, then the nearest non-links, with capacity above `links`.

    All links are equally good, so they are ranked by id. Ranking by cosine would make a dense cluster list only its own
    members. `floor` is the cosine that a below-threshold neighbor must exceed to enter the list.
    """
    pairs = proposals.groupBy("vertex", "dst").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    pairs = pairs.withColumn("near", col("cosine") < config.bar)
    sort_keys = [least("cosine", lit(config.bar)).desc(), "dst"]
    aggregated = (
        top_per_group(pairs, ["vertex", "near"], sort_keys, config.max_links, "rank")
        .groupBy("vertex")
        .agg(
            expr("int(count_if(NOT near)) AS links"),
            expr(
                "sort_array(collect_list(struct(near, rank, dst, cosine, fresh))) AS entries"
            ),
        )
    )
    doublings_sql = (
        f"IF(links < {config.neighbors}, 0, length(bin(links DIV {config.neighbors})))"
    )
    capacity_sql = f"shiftleft({config.neighbors}, {doublings_sql})"
    min_cosine = nvl(
        expr(f"get(entries, {capacity_sql} - 1).cosine"), lit(_NO_MIN_COSINE)
    ).alias("floor")
    return aggregated.select(
        "vertex",
        "links",
        min_cosine,
        expr(f"slice(entries, 1, {capacity_sql}) AS entries"),
    )


def _has_converged(neighbor_lists: DataFrame, config: NNDescentConfig) -> bool:
    """Return whether the fraction of new links among unsaturated vertices is at most `CONVERGENCE_THRESHOLD`."""
    unsaturated = neighbor_lists.filter(col("links") < config.max_links)
    new_links, total_links = unsaturated.selectExpr(
        "nvl(sum(array_size(filter(entries, entry -> entry.fresh AND NOT entry.near))), 0)",
        "nvl(sum(links), 0)",
    ).first()
    return new_links <= CONVERGENCE_THRESHOLD * total_links
