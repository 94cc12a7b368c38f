"""Test jobs on a tiny graph against hand-computed expected values.

    region 1: 1 <-> 2, 1 -> 3, 2 -> 3        region 4: 4 -> 5        cut edges: 3 -> 4, 5 -> 6

Vertex 6 has no region and no vector. Vertex 9 has a region but is no longer in the graph.
"""

import math

import pytest

from stratavec.jobs import vectors
from stratavec.operators.graph import neighbor_pages
from tests.support import make_edge_df, collect_tuples, write_tables

EDGES = [(1, 2), (2, 1), (1, 3), (2, 3), (4, 5), (3, 4), (5, 6)]
SQRT_HALF = math.sqrt(0.5)


def make_padded_vector(x, y):
    return [float(x), float(y)] + [0.0] * 62


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    paths = [[1, 2] * 10, [1, 2, 3], [3, 1], [3, 4], []]
    updates = [
        (1, make_padded_vector(9, 0)),
        (1, make_padded_vector(4, 4)),
        (2, None),
        (3, [1.0]),
        (7, make_padded_vector(1, 0)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        edge_log=[(*edge, None, None) for edge in EDGES * 2],
        hierarchy_levels=[(1, 4, False), (2, 2, True)],
        vertex_regions=[
            (vertex, 1, 1 if vertex < 4 else 4) for vertex in (1, 2, 3, 4, 5, 9)
        ]
        + [(vertex, 2, 3) for vertex in (1, 3, 4, 5)],
        walk_log=[(walk_id, 1, path) for walk_id, path in enumerate(paths, 1)],
        vertex_vectors=[
            (1, make_padded_vector(1, 0)),
            (2, make_padded_vector(0, 2)),
            (3, make_padded_vector(1, 1)),
            (4, make_padded_vector(0, 0)),
            (5, make_padded_vector(-3, 0)),
        ],
        vector_updates=[
            (update_id, *update, 0) for update_id, update in enumerate(updates)
        ],
        lineitem=[
            (1, 1, 10),
            (1, 2, 20),
            (1, 3, 30),
            (2, 1, 20),
            (2, 2, 10),
            (2, 3, 10),
            (3, 1, 40),
        ],
    )


def test_neighbors_are_paginated_in_ascending_order(spark):
    pages_df = neighbor_pages(make_edge_df(spark, EDGES), page_size=2).filter(
        "vertex IN (3, 6)"
    )
    assert sorted(collect_tuples(pages_df)) == [
        (3, 1, [1, 2]),
        (3, 2, [4]),
        (6, 1, [5]),
    ]
