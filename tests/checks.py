"""Invariant and statistical checks for randomized results."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from tests.plain import ReferenceGraph, group_by_key


def check_region_growth(graph, labels, seeds, max_hops=None):
    """Check that `labels`, vertex -> (region, hop), is a valid BFS from `seeds`, hop-0 vertex -> region."""
    assert labels.keys() == graph.vertices
    distances = graph.distances(seeds, max_hops)
    predecessors = group_by_key((dst, src) for src, dst in graph.edges)
    for vertex, (region, hop) in labels.items():
        assert hop == distances.get(vertex)
        if hop is None:
            assert region == -1
        elif hop == 0:
            assert region == seeds[vertex]
        else:
            assert any(labels[src] == (region, hop - 1) for src in predecessors[vertex])


def check_hierarchy(graph, regions, options):
    """Validate the hierarchy in `regions`, vertex -> [region per level]; return (graph, hops, width) per level."""
    levels, remaining_dim = [], options.dim
    while graph.vertices and remaining_dim:
        labels = {
            vertex: region_ids[len(levels)]
            for vertex, region_ids in regions.items()
            if len(region_ids) > len(levels)
        }
        assert labels.keys() == graph.vertices
        graph = graph.relabelled(labels)
        if (
            len(graph.vertices) <= options.vertex_limit
            or remaining_dim < options.min_dim
        ):
            assert set(labels.values()) == {min(graph.vertices)}
            levels.append((graph, {}, remaining_dim))
            break
        seeds = {region: region for region in labels.values() if region != -1}
        assert len(seeds) == min(options.regions, len(graph.vertices))
        hops = graph.distances(seeds)
        check_region_growth(
            graph,
            {vertex: (region, hops.get(vertex)) for vertex, region in labels.items()},
            seeds,
        )
        next_graph = ReferenceGraph(
            graph.cut, graph.vertices if options.border == "all" else ()
        )
        next_dim = math.floor(
            len(next_graph.vertices)
            / (len(graph.vertices) + len(next_graph.vertices))
            * remaining_dim
        )
        levels.append((graph, hops, remaining_dim - next_dim))
        graph, remaining_dim = next_graph, next_dim
    assert max(map(len, regions.values())) == len(levels)
    assert sum(width for _, _, width in levels) == options.dim
    return levels


def check_embedding_blocks(levels, vectors, walk_length=20):
    """Check that vectors are finite, with one block per (graph, _, width) level, zeroed where no walk can reach."""
    assert vectors.keys() == levels[0][0].vertices
    matrix, offset = np.array(list(vectors.values())), 0
    assert (
        matrix.shape[1] == sum(width for _, _, width in levels)
        and np.isfinite(matrix).all()
    )
    for graph, _, width in levels:
        embedded = {
            vertex
            for vertex, is_nonzero in zip(
                vectors, matrix[:, offset : offset + width].any(axis=1)
            )
            if is_nonzero
        }
        assert embedded <= {vertex for edge in graph.walkable for vertex in edge}
        must_embed = set(graph.connected)
        for _ in range(walk_length - 1):
            must_embed = {
                vertex
                for vertex in must_embed
                if graph.choices[vertex] and graph.choices[vertex] <= must_embed
            }
        assert must_embed <= embedded
        offset += width


def nonzero_vector_fraction(vectors):
    return sum(map(any, vectors.values())) / len(vectors)


def check_walk(graph, start, region, path, walk_length=20):
    assert path[0] == start and region == graph.region(start)
    assert graph.walkable.issuperset(pairwise(path))
    assert len(path) == walk_length or (
        len(path) < walk_length and not graph.choices[path[-1]]
    )


def check_uniform_transitions(graph, paths):
    """Check that edges with a large expected count match uniform sampling; return the number of edges tested."""
    edge_counts = Counter(edge for path in paths for edge in pairwise(path))
    src_counts = Counter(vertex for path in paths for vertex in path[:-1])
    num_tested = 0
    for src, dst in graph.walkable:
        prob = 1 / len(graph.choices[src])
        if (expected := src_counts[src] * prob) >= 30:
            assert abs(edge_counts[src, dst] - expected) <= 6 * math.sqrt(
                expected * (1 - prob)
            )
            num_tested += 1
    return num_tested


def check_biased_transitions(graph, paths, p, q):
    """Check that frequent (prev, cur, nxt) transitions, and totals per step type, match the node2vec probabilities."""
    step_counts = Counter(
        step for path in paths for step in zip([None, *path], path, path[1:])
    )
    state_counts = Counter()
    for (prev, cur, _), count in step_counts.items():
        state_counts[prev, cur] += count
    residual = defaultdict(float)
    variance = defaultdict(float)
    for (prev, cur), count in state_counts.items():
        type_probs = defaultdict(float)
        for nxt, prob in graph.step_chances(prev, cur, p, q).items():
            if count * prob >= 30:
                assert (
                    abs(step_counts[prev, cur, nxt] - count * prob)
                    <= 6 * math.sqrt(count * prob * (1 - prob)) + 1
                )
            if prev is not None:
                type_probs[graph.kind(prev, nxt)] += prob
                residual[graph.kind(prev, nxt)] += (
                    step_counts[prev, cur, nxt] - count * prob
                )
        for step_type, type_prob in type_probs.items():
            variance[step_type] += count * type_prob * max(1 - type_prob, 0)
    assert len(residual) == 3
    for step_type in residual:
        assert abs(residual[step_type]) <= 5 * math.sqrt(variance[step_type])


def check_neighbors(rows, unit_vectors, k=10, sample_size=2000):
    """Check that (vertex, rank, neighbor, cosine) rows are complete and sorted; return recall@k on a sample."""
    neighbors = defaultdict(list)
    for vertex, rank, neighbor, cosine in sorted(rows):
        neighbors[vertex].append((-np.around(cosine, 9), neighbor))
        assert rank == len(neighbors[vertex]) and neighbor != vertex
        assert abs(cosine - unit_vectors[vertex] @ unit_vectors[neighbor]) < 1e-12
    assert neighbors.keys() == unit_vectors.keys()
    k = min(k, len(unit_vectors) - 1)
    assert all(
        matches == sorted(set(matches)) and len(matches) == k
        for matches in neighbors.values()
    )
    matrix = np.array(list(unit_vectors.values()))
    hits = []
    for vertex in list(unit_vectors)[:: 1 + len(unit_vectors) // sample_size]:
        threshold = np.partition(matrix @ unit_vectors[vertex], -k - 1)[-k - 1]
        hits += [-score >= threshold - 2e-9 for score, _ in neighbors[vertex]]
    return np.mean(hits)
