"""Merkle manifest of a dataset: a root digest that commits to every row, with compact inclusion proofs.

Each source has a Merkle tree over its rows, and a top tree combines the per-source roots (subroots). A source can
therefore be audited or replaced independently, and a single row can be verified against the published root without
the rest of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sha2,
    struct,
)

from stratavec.llm.postorder_log import (
    EMPTY_PROOF_SQL,
    TreeShape,
    attach_proofs,
    extend_log,
    write_log,
)
from stratavec.operators.joins import lookup_join
from stratavec.operators.ranking import add_row_numbers
from stratavec.workspace import materialize, row_count, scratch_scope

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE_ID = -1
MAX_ARITY = 256

_TABLE_NAMES = ("leaves", "sources", "log")


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of `fields` cast to strings, each encoded as "<byte length>:<value>", or "-" if null."""
    values = (col(name).cast("string") for name in fields)
    encoded = (
        nvl(concat(octet_length(value), lit(":"), value), lit("-")) for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf digest and its proof. Needs no manifest, so anyone can check a published root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """Materialized Merkle trees of a dataset.

    Digests are lowercase hex, and each parent is the hash of its children's concatenated digests.

    Attributes:
        leaves: (doc_id, tree, size, index, digest), the position of each row's leaf in a tree of `size` leaves.
        sources: (source, tree, size), with trees numbered from 0 in source order.
        log: (tree, position, level, index, width, digest), the postorder logs of the source trees and the top tree.
    """

    leaves: DataFrame
    sources: DataFrame
    log: DataFrame
    fields: Sequence[str]
    arity: int

    @cached_property
    def root(self) -> str | None:
        """The root digest of the dataset, or None if it is empty."""
        return (
            self.log.filter(f"tree = {TOP_TREE_ID} AND width = 1")
            .agg(F.max("digest"))
            .first()[0]
        )

    def subroots(self) -> DataFrame:
        """Return (source, size, subroot). An unchanged source has the same subroot across manifests."""
        return self.sources.join(self.log.filter("width = 1"), "tree").selectExpr(
            "source", "size", "digest AS subroot"
        )

    def verify(self, records: DataFrame) -> DataFrame:
        """Verify `records`, which may be any subset of the dataset, against the manifest.

        Returns (doc_id, leaf, subroot, root, proof, folded_root, verified) for each record. `leaf` and `proof` are
        looked up by `doc_id`. `folded_root` is recomputed from the record's current contents and that proof, and
        `verified` is true if it equals the root. If several leaves share the id, the first with a matching digest is
        used, falling back to the first overall. An unknown id has no leaf or proof and fails verification.
        """
        record_digests = materialize(
            records.select(
                _doc_id_sort_key(), leaf_digest(self.fields).alias("claimed")
            )
        )
        first_leaf = F.min(struct("tree", "index", "size", col("digest").alias("leaf")))
        leaves_by_digest = self.leaves.groupBy(
            _doc_id_sort_key(), col("digest").alias("claimed")
        ).agg(first_leaf.alias("equal"))
        with scratch_scope() as keep:
            joined = lookup_join(record_digests, leaves_by_digest, ["key", "claimed"])
            joined = lookup_join(
                joined,
                self.leaves.groupBy(_doc_id_sort_key()).agg(first_leaf.alias("first")),
                ["key"],
            )
            target_leaves = keep(
                joined.withColumn("place", nvl("equal", "first")).select(
                    "key.*", "claimed", "place.*"
                )
            )

        shape, top_shape = _get_tree_shapes(self.sources, self.arity)
        subroots = _build_top_tree_leaves(
            self.log.join(target_leaves.select("tree").distinct(), "tree"), self.sources
        )
        top_root = self.log.filter(f"tree = {TOP_TREE_ID} AND width = 1").selectExpr(
            "tree", f"{EMPTY_PROOF_SQL} AS proof"
        )
        subroot_proofs = attach_proofs(
            materialize(subroots), top_root, self.log, top_shape
        )
        leaf_proofs = attach_proofs(
            target_leaves,
            subroot_proofs.selectExpr("index AS tree", "digest AS subroot", "proof"),
            self.log,
            shape,
        )
        root = lit(self.root).cast("string").alias("root")
        computed_root = compute_root_from_proof("claimed", "proof")
        result = leaf_proofs.select(
            "doc_id",
            "leaf",
            "subroot",
            root,
            "proof",
            computed_root.alias("folded_root"),
        )
        return result.withColumn("verified", expr("(folded_root = root) IS TRUE"))

    def append(self, records: DataFrame) -> Manifest:
        """Return a new manifest with `records` appended to their sources. The existing rows' text is not needed.

        Existing leaves keep their index, and full subtrees keep their digests and positions. If the new ids are
        greater than the existing ids of their source, the result equals `build_manifest` on all rows; otherwise it
        verifies the same rows under a different root. Edge cases are handled as in `build_manifest`, and empty input
        is a no-op. The result reads this manifest's tables, so `save` and reload it between appends to keep the query
        plan small.
        """
        existing_sources = self.sources.selectExpr(
            "struct(source) AS group", "tree AS earlier", "size AS kept"
        )
        with scratch_scope() as keep:
            indexed_leaves, source_sizes = _index_leaves(records, self.fields)
            merged_sources = existing_sources.join(
                source_sizes, "group", "full"
            ).fillna(0, ["kept", "size"])
            trees = keep(
                add_row_numbers(
                    merged_sources.withColumn("size", expr("kept + size")),
                    ["group.source"],
                    "tree",
                )
            )
            assigned_leaves = lookup_join(indexed_leaves, trees, ["group"], "inner")
            new_leaves = keep(
                assigned_leaves.selectExpr(
                    "doc_id", "tree", "size", "kept + number - first AS index", "digest"
                )
            )

        def remap_tree_ids(df: DataFrame) -> DataFrame:
            with_old_ids = df.drop("size").withColumnRenamed("tree", "earlier")
            return lookup_join(
                with_old_ids,
                trees.select("earlier", "tree", "size"),
                ["earlier"],
                "inner",
            ).select(*df.columns)

        sources = trees.select("group.source", "tree", "size")
        shape, top_shape = _get_tree_shapes(sources, self.arity)
        log = extend_log(
            remap_tree_ids(self.log),
            new_leaves,
            trees.select("tree", "kept", "size"),
            shape,
        )
        log = log.union(write_log(_build_top_tree_leaves(log, sources), top_shape))
        return Manifest(
            remap_tree_ids(self.leaves).union(new_leaves),
            sources,
            log,
            self.fields,
            self.arity,
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return (source, doc_id, change) for each id whose rows were "added", "removed" or "changed" in a source.

        Only sources whose subroots differ are compared leaf by leaf. A row that moved between sources is reported as
        removed from one and added to the other. A row whose duplicate count differs is reported as changed.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("manifests of different fields cannot be compared")
        current_leaves = self._leaves_unlike(previous).withColumn("current", lit(True))
        all_leaves = current_leaves.union(
            previous._leaves_unlike(self).withColumn("current", lit(False))
        )
        count_exprs = expr("count_if(current) AS now"), expr(
            "count_if(NOT current) AS before"
        )
        change_type = expr(
            "CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed' ELSE 'changed' END"
        )
        by_doc_id = (
            all_leaves.groupBy("source", "doc_id", "digest")
            .agg(*count_exprs)
            .groupBy("source", "doc_id")
        )
        return (
            by_doc_id.agg(
                change_type.alias("change"), expr("any(now != before) AS differs")
            )
            .filter("differs")
            .drop("differs")
        )

    def _leaves_unlike(self, other: Manifest) -> DataFrame:
        changed_sources = (
            self.subroots().subtract(other.subroots()).selectExpr("source AS unlike")
        )
        trees = materialize(
            self.sources.join(changed_sources, expr("source <=> unlike"), "semi").drop(
                "size"
            )
        )
        return lookup_join(self.leaves, trees, ["tree"], "inner").select(
            "source", "doc_id", "digest"
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new `folder`. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = lit(list(self.fields)).alias("fields"), lit(self.arity).alias(
            "arity"
        )
        self.log.sparkSession.range(1, numPartitions=1).select(*settings).write.parquet(
            f"{folder}/settings"
        )


def load_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by `Manifest.save`."""
    settings = spark.read.parquet(f"{folder}/settings").first()
    return Manifest(
        *(spark.read.parquet(f"{folder}/{name}") for name in _TABLE_NAMES), *settings
    )


def build_manifest(
    records: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, arity: int = 16
) -> Manifest:
    """Build a manifest from rows with a `doc_id`, a `source` and the `fields` to hash.

    Leaves are sorted by `doc_id` within each source and sources are sorted bytewise, both with nulls first. Rows that
    share an id are sorted by digest, and each duplicate row gets its own leaf. Texts of any length are hashed
    map-side, so only digests are shuffled, and a large source is split across many tasks. Null and empty fields hash
    differently. Extra columns are ignored. Empty input produces a manifest with no root.
    """
    if not 2 <= arity <= MAX_ARITY:
        raise ValueError(f"arity must be between 2 and {MAX_ARITY}, got {arity!r}")
    with scratch_scope() as keep:
        indexed_leaves, source_sizes = _index_leaves(records, fields)
        trees = add_row_numbers(source_sizes, ["group.source"], "tree")
        assigned_leaves = lookup_join(indexed_leaves, trees, ["group"], "inner")
        leaves = keep(
            assigned_leaves.selectExpr(
                "doc_id", "tree", "size", "number - first AS index", "digest"
            )
        )
        sources = keep(trees.select("group.source", "tree", "size"))

    shape, top_shape = _get_tree_shapes(sources, arity)
    log = write_log(leaves, shape)
    return Manifest(
        leaves,
        sources,
        log.union(write_log(_build_top_tree_leaves(log, sources), top_shape)),
        fields,
        arity,
    )


def _index_leaves(
    records: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return materialized (group, doc_id, digest, number) leaves in sort order, and (group, first, size) per source."""
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("group")
    hashed = records.select(source_key, "doc_id", leaf_digest(fields).alias("digest"))
    hashed = materialize(hashed.withColumn("copy", monotonically_increasing_id()))
    indexed_leaves = add_row_numbers(
        hashed, ["group.source", "doc_id", "digest", "copy"], "number"
    )
    source_sizes = indexed_leaves.groupBy("group").agg(
        F.min("number").alias("first"), count("*").alias("size")
    )
    return indexed_leaves, materialize(source_sizes)


def _doc_id_sort_key() -> Column:
    return struct(col("doc_id").cast("bigint").alias("doc_id")).alias("key")


def _get_tree_shapes(sources: DataFrame, arity: int) -> tuple[TreeShape, TreeShape]:
    """Return the shape shared by the source trees and the shape of the top tree."""
    max_size = sources.agg(F.max("size")).first()[0] or 0
    return TreeShape.holding(max_size, arity), TreeShape.holding(
        row_count(sources), arity
    )


def _build_top_tree_leaves(log: DataFrame, sources: DataFrame) -> DataFrame:
    subroots = log.filter("width = 1").selectExpr("tree AS index", "digest")
    return subroots.selectExpr(
        f"{TOP_TREE_ID}L AS tree", f"{row_count(sources)}L AS size", "*"
    )
