import math
import random
from collections import Counter

import pytest

from stratavec.functions.draws import sample_bernoulli_indices
from stratavec.operators import forecasts, transitions
from tests.checks import check_walk
from tests.plain import ReferenceGraph
from tests.support import (
    make_edge_df,
    collect_by_key,
    make_label_df,
    collect_tuples,
    make_walkable_edge_df,
)


def make_random_digraph(num_vertices, density):
    """Build a random directed graph with many triangles and one extra sink vertex."""
    rng = random.Random(2)
    edges = [
        (src, dst)
        for src in range(num_vertices)
        for dst in range(num_vertices)
        if src != dst and rng.random() < density
    ]
    return ReferenceGraph(
        [*edges, (0, num_vertices)], regions=dict.fromkeys(range(num_vertices + 1), 0)
    )


def check_and_collect_paths(graph, walks_df):
    walks = collect_by_key(walks_df, 2)
    assert walks.keys() == {
        (vertex, rep) for vertex in graph.connected for rep in range(1, 11)
    }
    for (start, _), (region, path) in walks.items():
        check_walk(graph, start, region, path)
    return [path for _, path in walks.values()]


def test_bernoulli_sampling_does_not_cap_sample_size(spark):
    range_sets = [("0L", "1000L", "1D")], [
        ("0L", f"{10**12}L", "1e-10"),
        ("-1L", "-1L", "2D"),
    ]
    [(full_sample, sparse_sample)] = collect_tuples(
        spark.range(7, 8).selectExpr(
            *(sample_bernoulli_indices("id", ranges) for ranges in range_sets)
        )
    )
    assert (
        full_sample == list(range(1000))
        and 60 < len(set(sparse_sample)) == len(sparse_sample) < 140
    )


def test_bernoulli_sampling_matches_distribution_of_independent_trials(spark):
    probabilities = {-1: 0.2, 0: 0.5, 1: 0.5, 2: 0.5, 3: 0.3, 4: 0.3}
    num_samples = 50_000
    ranges = [("-1L", "0L", "0.2D"), ("0L", "3L", "0.5D"), ("3L", "5L", "0.3D")]
    counts = Counter(
        tuple(sample)
        for (sample,) in collect_tuples(
            spark.range(num_samples).selectExpr(sample_bernoulli_indices("id", ranges))
        )
    )
    assert len(counts) == 2 ** len(probabilities)
    for sample, count in counts.items():
        expected = num_samples * math.prod(
            prob if index in sample else 1 - prob
            for index, prob in probabilities.items()
        )
        assert abs(count - expected) < 4.5 * math.sqrt(expected)


def test_transition_weights_match_hand_computed_values(spark):
    intra_region_edges = [(0, 1), (1, 0), (0, 2), (1, 2), (2, 1), (1, 3)]
    walkable_df = make_walkable_edge_df(spark, intra_region_edges)
    edges_df = make_edge_df(spark, [*intra_region_edges, (3, 4), (7, 0), (0, 0)])
    assert collect_by_key(
        transitions.neighbor_overlap(walkable_df, edges_df, 2, 0.25), 2
    )[0, 1] == (1, 1, 5.5)
    actual = collect_by_key(transitions.transition_probs(walkable_df, 2, 0.25), 3)
    assert actual[0, 1, 0] == ("return", 0.5, 1 / 11)
    assert actual[0, 1, 2] == ("common", 1, 2 / 11)
    assert actual[0, 1, 3] == ("outward", 4, 8 / 11)


@pytest.mark.parametrize(
    "length, expected",
    [(1, [1, 1, 1, 1, 1]), (2, [2, 2, 1, 2, 2]), (4, [3, 2, 1, 4, 4])],
)
def test_longest_walk_lengths_with_small_length_limits(spark, length, expected):
    walkable_df = make_walkable_edge_df(
        spark, [(0, 1), (1, 2), (0, 2), (3, 4), (4, 3), (3, 2)]
    )
    max_lengths = collect_by_key(
        forecasts.longest_walk_lengths(
            make_label_df(spark, dict.fromkeys(range(5), 0)), walkable_df, length
        )
    )
    assert [max_lengths[vertex][1] for vertex in range(5)] == expected
