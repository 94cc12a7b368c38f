"""Graph embedding pipeline: partition, sample walks, train, and merge into one vector per vertex.

Each stage processes all levels and regions together, as rows of the same DataFrames, so the number of Spark
jobs for walk sampling and training does not grow with the number of levels or regions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from stratavec.operators import corpus
from stratavec.operators.blocks import (
    handle_missing_vectors,
    join_trained_vectors,
    merge_levels,
)
from stratavec.operators.branching import branching_walks
from stratavec.operators.embeddings import PREVIEW_ROWS, preview_embeddings
from stratavec.operators.graph import clean_edges, filter_invalid_edges, vertex_set
from stratavec.operators.hierarchy import (
    Hierarchy,
    build_partition_hierarchy,
    vertex_levels,
)
from stratavec.operators.levels import Level, filter_by_levels, level_value, total_width
from stratavec.operators.regions import (
    non_isolated_vertices,
    label_edges,
    walkable_edges,
)
from stratavec.operators.training import fit_partition_vectors
from stratavec.operators.walk_graph import WalkGraph, build_walk_index
from stratavec.operators.walks import random_walks
from stratavec.options import Options, require_positive_ints
from stratavec.sources.catalog import save_embeddings, save_table
from stratavec.sources.rmat import rmat_edges
from stratavec.workspace import drop_materialized, materialize, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphEmbedding:
    """Result of an embedding run: the (vertex, vector) table and its partition hierarchy."""

    vectors: DataFrame
    hierarchy: Hierarchy

    def with_regions(self) -> DataFrame:
        """Return (vertex, regions, vector), with the vertex's region at each level it belongs to."""
        return (
            vertex_levels(self.hierarchy)
            .select("vertex", "regions")
            .join(self.vectors, "vertex")
        )

    def preview(self, rows: int = PREVIEW_ROWS) -> list[str]:
        """Return the first `rows` vectors formatted as 'id : v1,v2,...' lines."""
        return [row.line for row in preview_embeddings(self.vectors, rows).collect()]


def embed_graph(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    options: Options = Options(),
    table: str | None = None,
    output_dir: str | None = None,
) -> GraphEmbedding:
    """Compute an embedding of dimension `options.dim` for every vertex of a directed graph.

    Args:
        edges: rows with integer `src` and `dst`. Edges are deduplicated, and rows with a null or negative id are
            excluded as invalid. For an undirected graph, pass both directions.
        vertices: rows with a `vertex` column, used to include isolated vertices.
        table: the catalog table to overwrite with the vectors. Invalid rows are written to
            `<table>_quarantine`. If omitted, nothing is written.
        output_dir: storage location for those tables; see `save_table`.
    """
    distinct_edges = materialize(clean_edges(edges))
    if table is not None:
        save_table(filter_invalid_edges(edges), f"{table}_quarantine", output_dir)
    return embed_clean_graph(
        vertex_set(distinct_edges, vertices), distinct_edges, options, table, output_dir
    )


def embed_random_graph(
    spark: SparkSession,
    num_vertices: int = 20,
    num_edges: int = 50,
    options: Options = Options(),
    table: str | None = None,
    output_dir: str | None = None,
) -> GraphEmbedding:
    """Generate an R-MAT graph, embed it and log a preview. Useful for testing at any scale without input data."""
    require_positive_ints(num_vertices=num_vertices, num_edges=num_edges)
    edges = materialize(
        rmat_edges(spark, num_vertices, num_edges, options.seed).select("src", "dst")
    )
    embedding = embed_clean_graph(vertex_set(edges), edges, options, table, output_dir)
    logger.info("First vectors of the embedding:\n%s", "\n".join(embedding.preview()))
    return embedding


def embed_clean_graph(
    vertices: DataFrame,
    edges: DataFrame,
    options: Options = Options(),
    table: str | None = None,
    output_dir: str | None = None,
) -> GraphEmbedding:
    """Like `embed_graph`, but assume `edges` are distinct and valid and `vertices` includes all their endpoints."""
    hierarchy = build_partition_hierarchy(vertices, edges, options)
    vectors = embed_hierarchy(hierarchy, options)
    return GraphEmbedding(
        vectors if table is None else save_embeddings(vectors, table, output_dir),
        hierarchy,
    )


def embed_hierarchy(
    hierarchy: Hierarchy, options: Options = Options(), graph: WalkGraph | None = None
) -> DataFrame:
    """Train every level and concatenate the blocks into (vertex, vector), zero-filling where a vertex was not visited.

    Regions of a level share its vector dimensions but not a model, so blocks are only comparable within a region.
    Pass `graph` to reuse a prebuilt index of the hierarchy's walkable edges.
    """
    return assemble_embedding(
        hierarchy,
        train_blocks(hierarchy.edges, hierarchy.levels, options, graph),
        options,
    )


def train_blocks(
    labelled_edges: DataFrame,
    levels: Sequence[Level],
    options: Options,
    graph: WalkGraph | None = None,
) -> DataFrame:
    """Train `levels` on their labelled edges and return the (depth, vertex, vector) blocks."""
    trainable_levels = [
        level for level in levels if not (options.zero_tail and level.zero_vector)
    ]
    trained_vectors = learn_vectors(
        filter_by_levels(labelled_edges, trainable_levels),
        level_value(levels, "dim"),
        options,
        graph,
    )
    return filter_by_levels(trained_vectors, trainable_levels).select(
        "depth", "vertex", "vector"
    )


def assemble_embedding(
    hierarchy: Hierarchy, blocks: DataFrame, options: Options
) -> DataFrame:
    """Merge blocks into a (vertex, vector) row for every vertex of the hierarchy."""
    merged = hierarchy.vertices.join(
        merge_levels(blocks, hierarchy.levels), "vertex", "left"
    )
    return handle_missing_vectors(
        merged, total_width(hierarchy.levels), options.missing
    )


def embed_level(
    labels: DataFrame, edges: DataFrame, options: Options = Options()
) -> DataFrame:
    """Train one model per region and return (vertex, region_id, vector) for each labelled vertex."""
    labels = materialize(labels.select("vertex", "region_id"))
    return embed_regions(labels, label_edges(edges, labels), options)


def embed_regions(
    labels: DataFrame, labelled_edges: DataFrame, options: Options = Options()
) -> DataFrame:
    """Like `embed_level`, but for edges that already have region labels."""
    trained_vectors = learn_vectors(labelled_edges, options.dim, options)
    return handle_missing_vectors(
        join_trained_vectors(labels, trained_vectors), options.dim, options.missing
    )


def embed_with_visits(
    labels: DataFrame, labelled_edges: DataFrame, options: Options = Options()
) -> DataFrame:
    """Like `embed_regions`, but add per-vertex counts over the complete walks: walks `started` and visits (`freq`)."""
    with scratch_scope() as retain:
        walks = retain(sample_corpus(labelled_edges, options))
    visit_counts = corpus.visit_counts(walks).selectExpr(
        "vertex", "starts AS started", "freq"
    )
    trained_vectors = fit_partition_vectors(walks, options.dim, options).select(
        "vertex", "vector"
    )
    with_counts = labels.join(visit_counts, "vertex", "left").fillna(
        0, ["started", "freq"]
    )
    return handle_missing_vectors(
        with_counts.join(trained_vectors, "vertex", "left"),
        options.dim,
        options.missing,
    )


def embed_single_partition(
    vertices: DataFrame, edges: DataFrame, options: Options = Options()
) -> DataFrame:
    """Return (vertex, vector) from a single model of the whole graph, so that all vectors are comparable."""
    return embed_regions(
        vertices,
        edges.selectExpr("src", "dst", "0L AS src_region", "0L AS dst_region"),
        options,
    )


def learn_vectors(
    labelled_edges: DataFrame,
    dim: int | Column,
    options: Options,
    graph: WalkGraph | None = None,
) -> DataFrame:
    """Sample walks within each region of a labelled graph and train on them; see `fit_partition_vectors`."""
    with scratch_scope() as retain:
        walks = retain(sample_corpus(labelled_edges, options, graph))
    trained_vectors = fit_partition_vectors(walks, dim, options)
    drop_materialized(walks)
    return trained_vectors


def sample_corpus(
    labelled_edges: DataFrame, options: Options, graph: WalkGraph | None = None
) -> DataFrame:
    """Sample the training corpus of complete walks for each region of a labelled graph."""
    graph = graph or build_walk_index(walkable_edges(labelled_edges), options.biased)
    if options.walk_length == 1:
        walks = random_walks(graph, non_isolated_vertices(labelled_edges), options)
    elif options.sampler == "forking":
        walks = branching_walks(graph, options)
    else:
        walks = random_walks(graph, None, options, keep_short=False)
    if options.distinct_walks:
        walks = corpus.distinct_walks(walks)
    if options.max_walks is not None:
        walks = corpus.cap_walks(materialize(walks), options.max_walks, options.seed)
    return walks
