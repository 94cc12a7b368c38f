"""Find near-duplicate embeddings as connected components of the NN-descent edges that meet a cosine threshold."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, when

from stratavec.functions.vectors import is_zero
from stratavec.llm.crowds import count_dense_cluster_links, exact_cosine
from stratavec.llm.nn_descent import (
    NNDescentConfig,
    NeighborGraph,
    build_neighbor_graph,
)
from stratavec.llm.recall_audit import RecallMetrics
from stratavec.llm.records import hash128
from stratavec.llm.vectors import clean_vectors, max_vector_width
from stratavec.operators.components import connected_components
from stratavec.operators.joins import lookup_join, join_endpoints
from stratavec.workspace import materialize, scratch_scope


class VectorDuplicates(NamedTuple):
    """`vectors` has columns (vec_id, n_links, component_id, kept). `recall` and `rounds` describe the neighbour graph.

    `links` has (src, dst, cosine) for the links in the neighbour lists. Identical vectors are represented by their
    smallest id, and only a subset of each dense cluster's links is included.
    """

    vectors: DataFrame
    links: DataFrame
    recall: RecallMetrics
    rounds: int


def find_vector_duplicates(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> VectorDuplicates:
    """Link the (vec_id, embedding) rows whose double-precision cosine similarity is at least `config.threshold`.

    `n_links` is the number of other vectors a vector is linked to. Each component is identified by its smallest id, and
    that vector is marked `kept`. There are no false positives. All links within a dense cluster are counted, as are
    those between the cluster and the nearby vectors the search finds. The audit estimates recall for the other links.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, have no links. Shorter vectors
    are zero-padded. Rows with a null id are dropped, duplicate ids are resolved as in `clean_vectors`, and other
    columns are ignored. Empty input returns empty results.
    """
    with scratch_scope() as persist_result:
        digest = when(~is_zero("vector"), hash128(col("vector")))
        vectors = materialize(clean_vectors(embeddings).withColumn("digest", digest))
        dedup_aggs = (
            F.min("vec_id").alias("vertex"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        unique_vectors = materialize(
            vectors.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
        )
        width = max_vector_width(unique_vectors)
        graph = build_neighbor_graph(unique_vectors, width, config)

        pairs = materialize(_score_candidate_pairs(graph, unique_vectors, width))
        links = pairs.filter(col("cosine") >= config.threshold)
        unpivot_expr = "stack(2, src, dst_copies, dst, dst, src_copies, src) AS (vertex, links, reaches)"
        link_counts = links.filter("crowded_ends = 0").selectExpr(unpivot_expr)
        if not graph.crowded.isEmpty():
            dense_clusters = connected_components(
                graph.crowded, pairs.filter("crowded_ends = 2")
            )
            dense_counts = count_dense_cluster_links(
                dense_clusters,
                unique_vectors.drop("digest"),
                graph.lists,
                width,
                config,
            )
            link_counts = materialize(link_counts.union(dense_counts))

        totals = materialize(
            link_counts.groupBy("vertex").agg(F.sum("links").alias("links"))
        )
        components = connected_components(
            totals.select("vertex"),
            link_counts.selectExpr("vertex AS src", "reaches AS dst"),
        )
        results_by_digest = unique_vectors.join(
            totals.join(components, "vertex"), "vertex", "left"
        ).selectExpr(
            "digest",
            "copies - 1 + nvl(links, 0) AS links",
            "nvl(component, vertex) AS component",
        )
        result = lookup_join(
            vectors.drop("vector"), results_by_digest, ["digest"]
        ).selectExpr(
            "vec_id",
            "nvl(links, 0) AS n_links",
            "nvl(component, vec_id) AS component_id",
        )
        result = persist_result(
            result.withColumn("kept", col("vec_id") == col("component_id"))
        )
        return VectorDuplicates(
            result,
            persist_result(links.select("src", "dst", "cosine")),
            graph.recall,
            graph.rounds,
        )


def _score_candidate_pairs(
    graph: NeighborGraph, unique_vectors: DataFrame, width: int
) -> DataFrame:
    """Return the distinct candidate pairs from the neighbour lists, with their exact `cosine`."""
    candidates = graph.lists.selectExpr("vertex", "inline(entries)").filter("NOT near")
    pairs = candidates.selectExpr(
        "least(vertex, dst) AS src", "greatest(vertex, dst) AS dst"
    ).distinct()
    endpoints = unique_vectors.drop("digest").join(
        graph.crowded.withColumn("crowded", lit(True)), "vertex", "left"
    )
    return join_endpoints(pairs, endpoints, "inner").select(
        "src",
        "dst",
        "src_copies",
        "dst_copies",
        expr("int(src_crowded IS TRUE) + int(dst_crowded IS TRUE) AS crowded_ends"),
        exact_cosine("src_vector", "dst_vector", width).alias("cosine"),
    )
