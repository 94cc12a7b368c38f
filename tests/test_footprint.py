"""Test the shuffle, disk and memory footprint of large jobs, using small graphs that run the same query plans."""

import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from stratavec.operators import alignment, ranking, triangles
from stratavec.operators.graph import to_undirected_links
from stratavec.operators.hierarchy import restore_hierarchy
from stratavec.operators.walk_graph import WalkGraph, build_walk_index
from stratavec.workspace import materialize
from tests.support import (
    NO_BROADCAST,
    make_edge_df,
    make_df,
    collect_by_key,
    override_spark_conf,
    collect_tuples,
    capture_plan_metrics,
    collect_plan_metrics,
)

WALKABLE_EDGE_SCHEMA = "region_id bigint, src bigint, dst bigint"


def make_dense_region_edges(sizes):
    """Generate walkable edges for dense regions, each with many triangles and a sink vertex."""
    rng = np.random.default_rng(0)
    return [
        (region, 100 * region + src, 100 * region + dst)
        for region, size in enumerate(sizes)
        for src in range(size - 1)
        for dst in range(size)
        if src != dst and rng.random() < 0.6
    ]


def make_random_unit_vectors(spark, ids, dim):
    matrix = np.random.default_rng(0).normal(size=(len(ids), dim))
    unit_vectors = dict(
        zip(ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )
    return unit_vectors, make_df(
        spark, unit_vectors.items(), "vertex bigint, unit array<double>"
    )


def test_large_walk_index_is_not_broadcast(spark):
    index = build_walk_index(make_df(spark, [(0, 1, 2)], WALKABLE_EDGE_SCHEMA))
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert WalkGraph(index.spans, index.edges, 100_000 * index.size).broadcast
        assert not WalkGraph(index.spans, index.edges, 4_800_000 * index.size).broadcast


def test_materialize_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    materialized_df = materialize(spark.range(1000).repartition(3, "id"))
    assert list_shuffle_files() <= files_before and spark.conf.getAll == conf_before
    assert materialized_df.count() == 1000


def test_small_regions_yield_same_triangles_with_single_shuffle(
    spark, as_if_large, monkeypatch
):
    rows = [
        (depth, *row)
        for depth in (1, 2)
        for row in make_dense_region_edges([8 + depth, 3, 25, 12])
    ]
    walkable_df = materialize(
        make_df(spark, rows, f"depth bigint, {WALKABLE_EDGE_SCHEMA}")
    )
    tag_expr = "1000 * src + dst"
    expected = sorted(
        collect_tuples(
            triangles.closed_steps(to_undirected_links(walkable_df, tag_expr))
        )
    )
    actual_df = triangles.closed_region_steps(walkable_df, tag_expr)
    assert sorted(collect_tuples(actual_df)) == expected and collect_plan_metrics(
        actual_df
    ).rows_shuffled == len(rows)
    monkeypatch.setattr(triangles, "REGION_EDGES", 200)
    assert (
        sorted(collect_tuples(triangles.closed_region_steps(walkable_df, tag_expr)))
        == expected
    )


def test_alignment_iteration_shuffles_rotations_not_region_pairs(spark, monkeypatch):
    num_regions, rng = 30, np.random.default_rng(0)
    rows = [(vertex, vertex, rng.normal(size=3)) for vertex in range(num_regions)]
    vectors_df = make_df(
        spark, rows, "region_id bigint, vertex bigint, vector array<double>"
    )
    edges_df = make_edge_df(
        spark, [(src, dst) for src in range(num_regions) for dst in range(src)]
    )
    iteration_metrics = capture_plan_metrics(monkeypatch, alignment, "_sum_products")
    with override_spark_conf(spark, NO_BROADCAST):
        aligned_df = alignment.align_region_vectors(
            vectors_df, vectors_df.drop("vector"), edges_df, 3
        )
    assert aligned_df.filter("aligned").count() == num_regions
    assert (
        max(metrics.rows_shuffled for metrics in iteration_metrics)
        < num_regions * num_regions / 4
    )


def test_consecutive_pairs_bounds_partition_size(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 500)
    pairs_df = ranking.consecutive_pairs(
        spark.range(10_000).selectExpr("id DIV 4 AS key", "id"), "key", ["id"]
    )
    partition_sizes = collect_by_key(
        pairs_df.groupBy(spark_partition_id()).count()
    ).values()
    assert sum(partition_sizes) == 7500 and max(partition_sizes) < 500
