import numpy as np
import pytest

from stratavec.jobs import graphs as jobs
from stratavec.operators.sketches import approx_neighbor_overlap
from tests.plain import ReferenceGraph
from tests.support import make_edge_df, collect_by_key, read_rows, override_spark_conf


@pytest.fixture(
    params=[("data_dir", "sample"), ("odd_dir", "odd", "as_if_large")],
    ids=["sample", "odd"],
)
def tables(request):
    return [request.getfixturevalue(name) for name in request.param][:2]


def overlap_errors(graph, estimates):
    assert estimates.keys() == {
        (min(edge), max(edge)) for edge in graph.edges if edge[0] != edge[1]
    }
    errors = {}
    for (low, high), estimate in estimates.items():
        num_common = len(graph.neighbors[low] & graph.neighbors[high])
        errors[low, high] = abs(
            estimate
            - num_common
            / (len(graph.neighbors[low]) + len(graph.neighbors[high]) - num_common)
        )
    return errors


def test_neighbor_overlap_approximates_jaccard_similarity(spark, tables):
    folder, graph = tables
    errors = np.array(
        list(
            overlap_errors(
                graph, collect_by_key(jobs.approx_neighbor_overlap(spark, folder), 2)
            ).values()
        )
    )
    assert np.mean(errors <= 0.1) >= 0.95 and errors.mean() <= 0.03


def test_neighbor_overlap_is_accurate_when_degree_far_exceeds_sketch_size(spark):
    edges = (
        [(0, 1)]
        + [(0, leaf) for leaf in range(2, 3000)]
        + [(leaf, 1) for leaf in range(1000, 4000)]
    )
    estimates = collect_by_key(approx_neighbor_overlap(make_edge_df(spark, edges)), 2)
    assert max(overlap_errors(ReferenceGraph(edges), estimates).values()) <= 0.1
    assert (
        collect_by_key(
            approx_neighbor_overlap(
                make_edge_df(spark, [edge[::-1] for edge in edges * 2])
            ),
            2,
        )
        == estimates
    )


def test_approx_reach_estimates_vertices_within_three_hops(spark, tables):
    folder, graph = tables
    estimates = collect_by_key(jobs.approx_reach(spark, folder))
    assert estimates.keys() == graph.vertices
    assert all(
        (estimates[vertex] == 1) == (graph.successors[vertex] <= {vertex})
        for vertex in estimates
    )
    exact_counts = {
        vertex: len(graph.distances([vertex], 3))
        for vertex in sorted(estimates)[:: 1 + len(estimates) // 2000]
    }
    assert (
        np.mean(
            [
                abs(estimates[vertex] - count) <= max(1, 0.15 * count)
                for vertex, count in exact_counts.items()
            ]
        )
        >= 0.95
    )


def test_graph_growth_groups_by_utc_day_regardless_of_session_time_zone(spark, tables):
    folder, graph = tables
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        growth = collect_by_key(jobs.approx_graph_growth(spark, folder))
    edge_log = read_rows(folder, "edge_log")
    dated_edges = sorted(
        (row[3].date(), row[:2])
        for row in edge_log
        if row[3] and row[:2] in graph.edges
    )
    exact_counts, vertices, edges = {}, set(), set()
    for num_events, (day, edge) in enumerate(dated_edges, 1):
        vertices.update(edge)
        edges.add(edge)
        exact_counts[day] = num_events, len(vertices), len(edges)
    assert growth.keys() == exact_counts.keys()
    for day, (num_events, *distinct_counts) in exact_counts.items():
        assert growth[day][0] == num_events and growth[day][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
