"""Test shuffle volume in training, walks, alignment and sketches, and that optimized plans preserve results."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from stratavec.operators import alignment, sketches
from stratavec.operators.hierarchy import restore_hierarchy
from stratavec.operators.levels import Level
from stratavec.options import Options
from stratavec.plans import embed, resume
from stratavec.workspace import materialize
from tests.support import (
    make_edge_df,
    make_df,
    collect_by_key,
    collect_tuples,
    make_vertex_df,
    collect_plan_metrics,
)
from tests.test_footprint import make_random_unit_vectors


def make_float32_precision_vectors(spark, num_vectors, dim):
    """Return random vectors as a dict and a DataFrame, with float32 values stored as doubles to match model output."""
    matrix = (
        np.random.default_rng(0)
        .normal(size=(num_vectors, dim))
        .astype(np.float32)
        .tolist()
    )
    return dict(enumerate(matrix)), make_df(
        spark, list(enumerate(matrix)), "vertex bigint, vector array<double>"
    )


def test_merging_stored_levels_shuffles_vectors_as_float32(
    spark, tmp_path, monkeypatch
):
    vectors, vectors_df = make_float32_precision_vectors(spark, 100, 256)
    monkeypatch.setattr(resume, "train_blocks", lambda *_: vectors_df)
    labels_df = make_df(
        spark, [(1, 0, 0)], "depth bigint, vertex bigint, region_id bigint"
    )
    graph = make_vertex_df(spark, list(vectors)), make_edge_df(spark, [(0, 1)])
    run = resume.ResumableRun(
        restore_hierarchy(*graph, labels_df, [Level(1, 256, 0, False)]), str(tmp_path)
    )
    run.train()
    assert (
        collect_by_key(run.vectors()) == vectors
        and collect_plan_metrics(run.vectors()).bytes_shuffled < 100 * 256 * 4.5
    )


def test_label_join_shuffles_retrained_vectors_as_float32(
    spark, as_if_large, monkeypatch
):
    vectors, vectors_df = make_float32_precision_vectors(spark, 100, 256)
    monkeypatch.setattr(embed, "learn_vectors", lambda *_: vectors_df)
    joined_df = embed.embed_regions(
        make_vertex_df(spark, [*vectors, 100]), None, Options(dim=256)
    )
    assert (
        collect_by_key(joined_df) == vectors | {100: [0.0] * 256}
        and collect_plan_metrics(joined_df).bytes_shuffled < 100 * 256 * 4.5
    )


def test_encoded_cross_covariance_is_no_larger_than_its_input_vectors(spark):
    unit_vectors, vectors_df = make_random_unit_vectors(spark, range(40), 16)
    anchor_pairs = [
        (0, 1, 2.0, 0, 1),
        *((2, 0, 1.0, vertex, vertex + 1) for vertex in range(2, 30)),
    ]
    anchor_pairs_df = make_df(
        spark,
        anchor_pairs,
        "one bigint, other bigint, weight double, one_id bigint, other_id bigint",
    )
    covariances, encoded_sizes = {}, {}
    for region, other_region, encoded in collect_tuples(
        alignment._cross_covariances(
            anchor_pairs_df, vectors_df.withColumnRenamed("vertex", "id")
        )
    ):
        covariances[region, other_region] = covariances.get(
            (region, other_region), 0
        ) + alignment._decode_covariance(np.array(encoded), 16)
        encoded_sizes[region, other_region] = len(encoded)
    assert encoded_sizes[0, 1] == encoded_sizes[1, 0] == 2 * 16
    assert np.allclose(
        covariances[0, 1], 2 * np.outer(unit_vectors[1], unit_vectors[0])
    ) and np.allclose(covariances[1, 0], covariances[0, 1].T)
    assert np.allclose(
        covariances[2, 0],
        sum(
            np.outer(unit_vectors[vertex + 1], unit_vectors[vertex])
            for vertex in range(2, 30)
        ),
    )


@pytest.mark.parametrize("fans", [0, 20])
def test_sketch_union_uses_bounded_partition_sizes(
    spark, as_if_large, monkeypatch, fans
):
    edges = [(vertex, (vertex + 1) % 200) for vertex in range(200)] + [
        (200, vertex) for vertex in range(fans)
    ]
    monkeypatch.setattr(sketches, "SKETCHES_PER_TASK", 40)
    reach_df = sketches.approx_reach(
        make_vertex_df(spark, list(range(201))), materialize(make_edge_df(spark, edges))
    )
    actual = collect_by_key(reach_df.withColumn("task", spark_partition_id()))
    expected = dict.fromkeys(range(200), 4) | {200: fans + 3 if fans else 1}
    assert {vertex: count for vertex, (count, _) in actual.items()} == expected
    assert np.bincount([partition_id for _, partition_id in actual.values()]).max() < 40
