import numpy as np
import pytest
from stratavec.jobs.vectors import MERGED_VECTORS_SQL
from stratavec.operators.embeddings import normalize_vectors
from stratavec.operators.geometry import compare_embeddings, project_embedding
from tests.support import collect_by_key, make_vector_df


def make_unit_vector_df(spark, matrix):
    return normalize_vectors(
        make_vector_df(spark, dict(enumerate(np.array(matrix, float).tolist()))),
        len(matrix[0]),
    )


def compute_stabilities(spark, matrix_a, matrix_b):
    comparison_df = compare_embeddings(
        make_unit_vector_df(spark, matrix_a),
        make_unit_vector_df(spark, matrix_b),
        (len(matrix_a[0]), len(matrix_b[0])),
    )
    return [
        stability for _, (_, stability) in sorted(collect_by_key(comparison_df).items())
    ]


def test_projection_maps_single_vertex_to_origin_and_breaks_sign_ties_by_earlier_component(
    spark,
):
    assert collect_by_key(
        project_embedding(make_unit_vector_df(spark, [[3, 4]]), 2)
    ) == {0: (0, 0, 0)}
    coordinates = collect_by_key(
        project_embedding(
            make_unit_vector_df(spark, [[0, 7, -7], [0, -1e-200, 1e-200]]), 3
        )
    )
    assert coordinates == {0: pytest.approx((1, 0, 0)), 1: pytest.approx((-1, 0, 0))}


def test_stability_is_rotation_invariant_and_null_for_constant_similarities(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 3))
    rotation = np.linalg.qr(rng.normal(size=(5, 3))).Q.T
    assert compute_stabilities(
        spark, matrix, matrix @ rotation * rng.exponential(size=(30, 1))
    ) == pytest.approx([1] * 30)
    assert compute_stabilities(spark, np.eye(4), matrix[:4]) == [None] * 4
    assert compute_stabilities(spark, matrix[:3], matrix[:2]) == [None] * 3
