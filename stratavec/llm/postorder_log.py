"""Merkle trees stored as append-only logs in postorder: each node is written immediately after its last child.

Every `arity` consecutive nodes (possibly fewer at the end of a level) are hashed into a parent until one root remains.
A node's log position is computed from its level, its index in that level and the tree size. Tasks can therefore write
separate ranges of one log in parallel, and a proof can look up the siblings it needs without traversing the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stratavec.operators.joins import lookup_join
from stratavec.operators.sizing import repartition_across_tasks
from stratavec.workspace import materialize

# Levels built per tier, from aligned blocks of arity ** BUILDER_LEVELS nodes. The block roots feed the next tier.
BUILDER_LEVELS = 3
EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"

_DIGEST_LENGTH = 64
_NODE_SCHEMA = "tree bigint, position bigint, level bigint, index bigint, width bigint, digest string"


class Node(NamedTuple):
    """A log entry for the node at `index` among the `width` nodes of its `level`. A root has width 1."""

    tree: int
    position: int
    level: int
    index: int
    width: int
    digest: str


class TreeShape(NamedTuple):
    """The `arity` of a set of trees and the `height` of the largest, in levels above the leaves (at least one)."""

    arity: int
    height: int

    @classmethod
    def holding(cls, num_leaves: int, arity: int) -> TreeShape:
        return cls(
            arity,
            next(height for height in range(1, 64) if arity**height >= num_leaves),
        )

    def position(self, last_leaf: str, level: str) -> str:
        """Return SQL for a node's position: after all full subtrees left of its last leaf, then its own right spine."""
        full_subtree_counts = (
            f"({last_leaf}) DIV {self.arity**height}" for height in range(self.height)
        )
        return f"{' + '.join(full_subtree_counts)} + {level}"


def write_log(
    leaves: DataFrame, shape: TreeShape, resume_nodes: DataFrame | None = None
) -> DataFrame:
    """Build and materialize the `Node` rows of all trees from their (tree, size, index, digest) leaves.

    If the leaves start mid-block, `resume_nodes` must supply the preceding nodes of that block at every tier.
    """
    position_sql = f"{shape.position('index', '0')} AS position"
    nodes = leaves.selectExpr(
        "tree", position_sql, "0L AS level", "index", "size AS width", "digest"
    )
    tiers = []
    for level in range(0, shape.height, BUILDER_LEVELS):
        if resume_nodes is not None:
            nodes = nodes.union(resume_nodes.filter(f"level = {level}"))
        blocks = nodes.withColumn(
            "block", expr(f"index DIV {shape.arity**BUILDER_LEVELS}")
        )
        sorted_nodes = (
            repartition_across_tasks(blocks, "tree", "block")
            .sortWithinPartitions("tree", "index")
            .select(*Node._fields)
        )
        tier_nodes = sorted_nodes.mapInArrow(
            lambda batches: _build_nodes(batches, shape.arity), _NODE_SCHEMA
        )
        tiers.append(materialize(tier_nodes.filter(f"level > {level} OR level = 0")))
        nodes = tiers[-1].filter(f"level = {level + BUILDER_LEVELS}")
    return reduce(DataFrame.union, tiers)


def extend_log(
    log: DataFrame, leaves: DataFrame, trees: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return the `Node` rows of `log` with `leaves` appended after the `kept` leaves of the (tree, kept, size) `trees`.

    Nodes before the first new leaf belong to full subtrees and are reused. The incomplete right spine after them is
    rebuilt, and only the last block of each tier needs to reprocess existing nodes.
    """
    leaf_span_sql = f"array({', '.join(f'{shape.arity**level}L' for level in range(shape.height + 1))})[int(level)]"
    unchanged_predicate = f"position < {shape.position('kept', '0')}"
    block_size = shape.arity**BUILDER_LEVELS
    reused_nodes = lookup_join(log, trees, ["tree"], "inner").filter(
        f"size = kept OR {unchanged_predicate}"
    )
    reused_nodes = reused_nodes.withColumn(
        "width", expr(f"(size - 1) DIV {leaf_span_sql} + 1")
    )
    resume_nodes = reused_nodes.filter(
        f"size > kept AND index DIV {block_size} = kept DIV {leaf_span_sql} DIV {block_size}"
    ).select(*Node._fields)
    new_nodes = lookup_join(
        write_log(leaves, shape, resume_nodes), trees, ["tree"], "inner"
    ).filter(f"NOT {unchanged_predicate}")
    return reused_nodes.unionByName(new_nodes).select(*Node._fields)


def _build_nodes(
    batches: Iterator[pa.RecordBatch], arity: int
) -> Iterator[pa.RecordBatch]:
    """Emit each node followed by the parents it completes. Blocks are aligned, so no digests carry over to the next."""
    pending_by_level: list[list[str]] = [[] for _ in range(BUILDER_LEVELS)]
    for batch in batches:
        log = []
        for node in map(Node, *(column.to_pylist() for column in batch.columns)):
            log.append(node)
            for child_digests in pending_by_level:
                tree, position, level, index, width, digest = log[-1]
                if width == 1:
                    break
                child_digests.append(digest)
                if len(child_digests) < arity and index < width - 1:
                    break
                parent_digest = sha256("".join(child_digests).encode()).hexdigest()
                log.append(
                    Node(
                        tree,
                        position + 1,
                        level + 1,
                        index // arity,
                        -(-width // arity),
                        parent_digest,
                    )
                )
                child_digests.clear()
        yield pa.record_batch(list(map(pa.array, zip(*log))), Node._fields)


def attach_proofs(
    target_leaves: DataFrame, roots: DataFrame, log: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add an inclusion `proof` and the other columns of `roots` to materialized (tree, size, index) `target_leaves`.

    A proof lists, from the leaf up, the concatenated digests of the siblings `before` and `after` the path, followed by
    the tree's `proof` from `roots`. Proofs are propagated down one level at a time, so each node joins only with its
    own children. Only the last step creates a copy per leaf, and its output is not shuffled again.
    """
    ancestors = materialize(_ancestor_children(target_leaves, log, shape))
    passthrough_cols = [name for name in roots.columns if name not in ("tree", "proof")]
    offset_sql = f"int(index % {shape.arity}) * {_DIGEST_LENGTH}"
    proof_step_sql = f"named_struct('before', left(run, {offset_sql}), 'after', substr(run, {offset_sql} + {_DIGEST_LENGTH + 1}))"
    proofs = ancestors.filter(f"level = {shape.height}").join(roots, "tree")
    for level in reversed(range(shape.height)):
        parents = proofs.selectExpr(
            "tree", "index AS parent", "children AS run", "proof", *passthrough_cols
        )
        children = ancestors.filter(f"level = {level}") if level else target_leaves
        keyed_children = children.withColumn("parent", expr(f"index DIV {shape.arity}"))
        # Only leaves can be requested many times, so only the leaf-level join can be skewed.
        joined = (
            keyed_children.join(parents, ["tree", "parent"])
            if level
            else lookup_join(keyed_children, parents, ["tree", "parent"])
        )
        proofs = joined.selectExpr(
            *children.columns,
            *passthrough_cols,
            f"IF(run = '', proof, array({proof_step_sql}) || proof) AS proof",
        )
    return proofs


def _ancestor_children(
    target_leaves: DataFrame, log: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return (tree, level, index, children) for the ancestors of `target_leaves`. `children` is empty above a root."""
    level_spans_sql = ", ".join(
        f"({level + 1}L, {shape.arity**level}L)" for level in range(shape.height)
    )
    leaf_levels = target_leaves.filter("tree IS NOT NULL").selectExpr(
        "*", f"inline(array({level_spans_sql})) AS (level, child_span)"
    )
    ancestor_index_sql = f"index DIV child_span DIV {shape.arity} AS index"
    ancestors = leaf_levels.selectExpr(
        "tree", "size", "level", "child_span", ancestor_index_sql
    )
    last_child_sql = (
        f"least((index + 1) * {shape.arity} - 1, (size - 1) DIV child_span)"
    )
    children = ancestors.distinct().selectExpr(
        "*", f"explode(sequence(index * {shape.arity}, {last_child_sql})) AS child"
    )
    position_sql = shape.position(
        "least((child + 1) * child_span, size) - 1", "level - 1"
    )
    child_positions = children.withColumn(
        "position", expr(f"IF(size > child_span, {position_sql}, -1)")
    )
    child_digests = child_positions.join(
        log.select("tree", "position", "digest"), ["tree", "position"], "left"
    )
    concat_digests = expr(
        "array_join(sort_array(collect_list(struct(position, digest))).digest, '') AS children"
    )
    return child_digests.groupBy("tree", "level", "index").agg(concat_digests)
