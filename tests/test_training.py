import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from stratavec.jobs import corpus as jobs
from tests.plain import pair_ranking_accuracy, read_walks
from tests.support import collect_by_key, collect_tuples

WALK_SCHEMA = "walk_id bigint, region_id bigint, path array<bigint>"


def make_community_walks(region, num_walks=1500):
    """Generate walks that each stay within one of 20 communities of 10 vertices."""
    rng = random.Random(region)
    return [
        (walk_id, region, [walk_id % 20 * 10 + rng.randrange(10) for _ in range(20)])
        for walk_id in range(num_walks)
    ]


def check_vocabulary(data_dir, model):
    visit_counts = Counter(
        (region, vertex)
        for region, path in read_walks(data_dir, 20).values()
        for vertex in path
    )
    assert {key: freq for key, (freq, _) in model.items()} == {
        key: freq for key, freq in visit_counts.items() if freq >= 5
    }
    matrix = np.array([vector for _, vector in model.values()])
    assert (
        matrix.shape[1] == 128
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )


def test_training_on_stored_walks_gives_consecutive_vertices_similar_embeddings(
    spark, data_dir
):
    model = collect_by_key(jobs.fit_partition_vectors(spark, data_dir), 2)
    check_vocabulary(data_dir, model)
    walks = read_walks(data_dir, 20).values()
    positive_pairs = [
        ((region, src), (region, dst))
        for region, path in walks
        for src, dst in pairwise(path)
    ]
    assert (
        pair_ranking_accuracy(
            positive_pairs,
            {key: vector for key, (_, vector) in model.items()},
            lambda key: key[0],
        )
        > 0.75
    )


def test_training_handles_edge_case_walks_and_skips_region_with_empty_vocabulary(
    spark, odd_dir, as_if_large
):
    model = collect_by_key(jobs.fit_partition_vectors(spark, odd_dir), 2)
    check_vocabulary(odd_dir, model)
    assert not any(region == 5 for region, _ in model)
