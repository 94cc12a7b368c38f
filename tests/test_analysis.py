import numpy as np
import pyarrow as pa
import pytest
from stratavec.operators import classifiers, tiles
from stratavec.operators.embeddings import normalize_vectors
from stratavec.sources.tables import SCHEMAS
from tests.plain import group_by_key
from tests.support import make_df, collect_by_key, collect_tuples, make_vector_df


def make_unit_vector_df(spark, matrix):
    return normalize_vectors(
        make_vector_df(spark, dict(enumerate(matrix))), len(matrix[0])
    )


def check_clusters(clusters_df, unit_vectors, expected_count):
    """Validate cluster assignments and return the ratio of within-cluster to total sum of squares."""
    rows = collect_by_key(clusters_df)
    clusters = group_by_key((cluster, vertex) for vertex, (cluster, _) in rows.items())
    assert rows.keys() == unit_vectors.keys() and len(clusters) == expected_count
    assert all(cluster == min(members) for cluster, members in clusters.items())
    means = {
        cluster: np.mean([unit_vectors[vertex] for vertex in members], axis=0)
        for cluster, members in clusters.items()
    }
    centroids = np.array(list(means.values()))
    num_assigned_to_nearest = 0
    for vertex, (cluster, distance) in rows.items():
        assert (
            abs(distance - np.sum((unit_vectors[vertex] - means[cluster]) ** 2)) < 1e-9
        )
        num_assigned_to_nearest += (
            distance
            <= ((unit_vectors[vertex] - centroids) ** 2).sum(axis=1).min() + 1e-9
        )
    assert num_assigned_to_nearest >= 0.95 * len(rows)
    total_sum_of_squares = np.var(list(unit_vectors.values()), axis=0).sum() * len(
        unit_vectors
    )
    return sum(distance for _, distance in rows.values()) / max(
        total_sum_of_squares, 1e-9
    )


def test_top_k_matches_returns_k_non_excluded_candidates():
    angles = np.arange(40) / 40
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    excluded_ids = pa.array([[*range(1, 30), 99], []])
    query_ids, match_ids, _ = tiles.top_k_matches(
        np.array([0, 39]),
        unit_vectors[::39],
        np.full(2, 3),
        np.arange(40),
        unit_vectors,
        excluded_ids,
    )
    assert (query_ids.tolist(), match_ids.tolist()) == (
        [0, 0, 0, 39, 39, 39],
        [30, 31, 32, 36, 37, 38],
    )


def test_link_model_is_not_trained_on_held_out_labels(spark):
    rows = [
        (1, 0, 1, True, False),
        (2, 0, 2, False, True),
        (3, 1, 2, None, False),
        (4, None, 2, False, False),
    ]
    scored_df = classifiers.predict_links(
        make_df(spark, rows, SCHEMAS["link_examples"]),
        make_unit_vector_df(spark, np.eye(3)),
    )
    assert sorted(collect_tuples(scored_df)) == [(2, 0, 2, None), (3, 1, 2, None)]


@pytest.mark.parametrize("model", ["softmax", "nearest_mean"])
def test_categories_are_case_and_whitespace_sensitive(spark, model):
    categories = ["a", "A", "a ", ""]
    rows = [
        (
            vertex,
            categories[vertex % 4] if vertex < 16 else "unseen",
            vertex >= 16,
            False,
        )
        for vertex in range(20)
    ]
    unit_vectors_df = make_unit_vector_df(spark, np.tile(np.eye(4), (5, 1)))
    predictions = collect_by_key(
        classifiers.classify_vertices(
            make_df(spark, rows, SCHEMAS["vertex_list"]), unit_vectors_df, 4, model
        )
    )
    assert predictions == {
        vertex: ("unseen", categories[vertex % 4]) for vertex in range(16, 20)
    }


def test_classifier_warns_when_not_converged(spark):
    vertex_list_df = make_df(
        spark,
        [(vertex, str(vertex % 3), False, False) for vertex in range(30)],
        SCHEMAS["vertex_list"],
    )
    unit_vectors_df = make_unit_vector_df(
        spark, np.random.default_rng(0).normal(size=(30, 4))
    )
    with pytest.warns(UserWarning, match="not converged"):
        classifiers.classify_vertices(
            vertex_list_df, unit_vectors_df, 4, max_iterations=1
        )


@pytest.mark.parametrize("category", ["only", None])
def test_classifier_handles_one_or_no_training_category(spark, category):
    vertex_list_df = make_df(
        spark,
        [(0, category, False, False), (1, "hidden", True, False)],
        SCHEMAS["vertex_list"],
    )
    assert collect_by_key(
        classifiers.classify_vertices(
            vertex_list_df, make_unit_vector_df(spark, np.eye(2)), 2
        )
    )[1] == ("hidden", category)
