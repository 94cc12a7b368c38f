"""Brute-force reference implementations of the operators in plain Python and NumPy."""

from collections import defaultdict
from functools import cached_property

import numpy as np

from tests.support import read_rows


class ReferenceGraph:
    def __init__(self, edges, vertices=(), regions=None):
        self.edges = set(edges)
        self.connected = {vertex for edge in self.edges for vertex in edge}
        self.vertices = self.connected | set(vertices)
        self.regions = regions or {}

    @classmethod
    def from_tables(cls, folder):
        raw_edges = [row[:2] for row in read_rows(folder, "edge_log")]
        edges = [edge for edge in raw_edges if None not in edge and min(edge) >= 0]
        listed_vertices = [
            row[0] for row in read_rows(folder, "vertex_list") if row[0] >= 0
        ]
        return cls(edges, listed_vertices, read_regions(folder, 1))

    def region(self, vertex):
        return self.regions.get(vertex, -1)

    def relabelled(self, regions):
        return ReferenceGraph(self.edges, self.vertices, regions)

    @cached_property
    def cut(self):
        return {
            (src, dst)
            for src, dst in self.edges
            if self.region(src) != self.region(dst)
        }

    @cached_property
    def walkable(self):
        return {(src, dst) for src, dst in self.edges - self.cut if src != dst}

    @cached_property
    def successors(self):
        return group_by_key(self.edges)

    @cached_property
    def choices(self):
        return group_by_key(self.walkable)

    @cached_property
    def neighbors(self):
        return group_by_key(self.edges | {(dst, src) for src, dst in self.edges})

    def distances(self, sources, max_hops=None):
        hops_by_vertex, frontier, hop = dict.fromkeys(sources, 0), set(sources), 0
        while frontier and hop != max_hops:
            hop += 1
            frontier = (
                set().union(*(self.successors[vertex] for vertex in frontier))
                - hops_by_vertex.keys()
            )
            hops_by_vertex |= dict.fromkeys(frontier, hop)
        return hops_by_vertex

    def kind(self, prev, nxt):
        return (
            "return"
            if nxt == prev
            else "common" if nxt in self.neighbors[prev] else "outward"
        )

    def step_chances(self, prev, cur, p, q):
        weight_by_kind = {"return": 1 / p, "common": 1, "outward": 1 / q}
        weights = {
            nxt: 1 if prev is None else weight_by_kind[self.kind(prev, nxt)]
            for nxt in self.choices[cur]
        }
        total = sum(weights.values())
        return {nxt: weight / total for nxt, weight in weights.items()}


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def symmetrize_edges(edges):
    edges = set(edges)
    return sorted(edges | {(dst, src) for src, dst in edges})


def read_regions(folder, depth):
    return {
        vertex: region
        for vertex, row_depth, region in read_rows(folder, "vertex_regions")
        if row_depth == depth
    }


def read_walks(folder, min_length=1):
    """Return a mapping of walk_id to (region_id, path) for the valid walks."""
    rows = read_rows(folder, "walk_log")
    return {
        walk_id: (region, path)
        for walk_id, region, path in rows
        if path and len(path) >= min_length and None not in path and min(path) >= 0
    }


def is_valid_vector(vector, dim):
    return (
        vector is not None
        and len(vector) == dim
        and None not in vector
        and np.isfinite(vector).all()
    )


def l2_normalize(vector):
    return np.array(vector) / np.linalg.norm(vector)


def read_published_unit_vectors(folder):
    rows = read_rows(folder, "vertex_vectors")
    return {
        vertex: l2_normalize(vector)
        for vertex, vector in rows
        if is_valid_vector(vector, 64) and any(vector)
    }


def auc(positives, negatives):
    negatives = np.sort(negatives)
    count_lt, count_le = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (count_lt + count_le).sum() / (2 * len(positives) * len(negatives))


def pair_ranking_accuracy(pairs, vectors, group_fn=lambda vertex: 0):
    """Return the fraction of pairs whose anchor is more similar to its positive than to a random negative.

    Each pair is (anchor, positive). Negatives are sampled from the anchor's group.
    """
    unit_vectors = {
        vertex: l2_normalize(vector)
        for vertex, vector in sorted(vectors.items())
        if any(vector)
    }
    pools = {
        key: sorted(members)
        for key, members in group_by_key(
            (group_fn(vertex), vertex) for vertex in unit_vectors
        ).items()
    }
    pairs = sorted(
        pair
        for pair in pairs
        if pair[0] != pair[1] and pair[0] in unit_vectors and pair[1] in unit_vectors
    )
    num_correct = 0
    for (anchor, positive), draw in zip(
        pairs, np.random.default_rng(0).random(len(pairs))
    ):
        pool = pools[group_fn(anchor)]
        num_correct += (
            unit_vectors[anchor] @ unit_vectors[positive]
            > unit_vectors[anchor] @ unit_vectors[pool[int(draw * len(pool))]]
        )
    return num_correct / len(pairs)
