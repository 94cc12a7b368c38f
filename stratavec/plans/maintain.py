"""Incrementally update stored regions and vectors without recomputing the full embedding."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stratavec.operators.blocks import lookup_vectors
from stratavec.operators.embeddings import (
    diff_embeddings,
    latest_updates,
    filter_valid_vectors,
    valid_updates,
)
from stratavec.operators.graph import filter_valid_edges
from stratavec.operators.growth import grow_partitions, keep_labels
from stratavec.operators.joins import lookup_join
from stratavec.operators.regions import label_edges
from stratavec.options import DEFAULT_SEED, Options
from stratavec.plans.embed import embed_regions
from stratavec.sources.catalog import open_table, save_embeddings
from stratavec.sources.tables import SCHEMAS
from stratavec.sources.versioned import VersionedTable, latest_version_merge
from stratavec.workspace import materialize


def label_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned (vertex, depth, region_id) table whose upserts are keyed by (depth, vertex)."""
    return VersionedTable(
        spark,
        path,
        SCHEMAS["vertex_regions"],
        latest_version_merge(["depth", "vertex"]),
    )


def model_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned (vertex, region_id, vector) table whose upserts replace entire regions."""
    return VersionedTable(
        spark, path, SCHEMAS["region_vectors"], latest_version_merge(["region_id"])
    )


def vector_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned table of the latest update per vertex. Null-vector tombstones supersede late-arriving updates."""
    schema = (
        "vertex bigint, update_id bigint, written_at timestamp, vector array<double>"
    )
    return VersionedTable(spark, path, schema, latest_updates)


def extend_partitions(
    store: VersionedTable,
    vertices: DataFrame,
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grow the first-level regions of a `label_store` to cover unassigned vertices, and upsert the new labels.

    Returns (vertex, region_id, hop) for all vertices. Previously assigned vertices keep their region, at hop 0.
    """
    existing_labels = keep_labels(vertices, store.read().filter("depth = 1"))
    labels = materialize(grow_partitions(edges, existing_labels, seed))
    store.upsert(labels.filter("hop IS DISTINCT FROM 0").withColumn("depth", lit(1)))
    return labels


def refresh_regions(
    store: VersionedTable,
    labels: DataFrame,
    edge_log: DataFrame,
    since: datetime,
    options: Options,
) -> DataFrame:
    """Retrain the regions of a `model_store` that have a walkable edge first seen at or after `since`.

    Returns (vertex, region_id, retrained, vector) for all `labels`. Only the retrained regions are written.
    """
    labels = materialize(labels)
    edges = (
        filter_valid_edges(edge_log)
        .groupBy("src", "dst")
        .agg((F.min("seen_at") >= lit(since)).alias("new"))
    )
    internal_edges = materialize(
        label_edges(edges, labels).filter("src_region = dst_region AND src != dst")
    )
    changed_regions = materialize(
        internal_edges.filter("new").selectExpr("src_region AS region_id").distinct()
    )

    affected_labels = lookup_join(labels, changed_regions, ["region_id"], "inner")
    store.upsert(
        embed_regions(
            affected_labels,
            lookup_join(
                internal_edges,
                changed_regions.toDF("src_region"),
                ["src_region"],
                "inner",
            ),
            options,
        )
    )
    flagged = lookup_join(
        labels,
        changed_regions.selectExpr("region_id", "true AS retrained"),
        ["region_id"],
    )
    flagged = flagged.selectExpr(
        "vertex", "region_id", "retrained IS TRUE AS retrained"
    )
    return lookup_vectors(flagged, store.read(), options.dim).drop("found")


def seed_vector_store(store: VersionedTable, embedding: DataFrame, dim: int) -> None:
    """Initialize a `vector_store` with the valid vectors of an embedding. Any update supersedes these rows."""
    store.replace(
        filter_valid_vectors(embedding, dim).selectExpr(
            "*", "NULL AS update_id", "NULL AS written_at"
        )
    )


def upsert_embeddings(store: VersionedTable, updates: DataFrame, dim: int) -> DataFrame:
    """Upsert the valid `updates` into a `vector_store`, then read back its (vertex, vector, update_id) rows."""
    store.upsert(latest_updates(valid_updates(updates, dim)))
    return (
        store.read()
        .filter("vector IS NOT NULL")
        .select("vertex", "vector", "update_id")
    )


def republish_embedding(
    updates: DataFrame, dim: int, table: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the valid `updates` into an embedding saved by any previous run and return the `diff_embeddings` result."""
    previous = materialize(open_table(updates.sparkSession, table, output_dir))
    merged = latest_updates(
        valid_updates(updates, dim).unionByName(previous, allowMissingColumns=True)
    )
    return diff_embeddings(
        previous,
        save_embeddings(merged.filter("vector IS NOT NULL"), table, output_dir),
    )
