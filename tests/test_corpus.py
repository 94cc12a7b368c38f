from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stratavec.jobs import corpus as jobs
from tests.plain import group_by_key, read_walks
from tests.support import collect_tuples


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cap_walks_keeps_up_to_twenty_complete_walks_per_region(spark, folder):
    walks = read_walks(folder, min_length=20)
    ids_by_region = group_by_key(
        (region, walk_id) for walk_id, (region, _) in walks.items()
    )
    sampled_ids = defaultdict(set)
    for region, rank, num_available, walk_id, path in sorted(
        collect_tuples(jobs.cap_walks(spark, folder))
    ):
        sampled_ids[region].add(walk_id)
        assert (
            walks[walk_id] == (region, path)
            and num_available == len(ids_by_region[region])
            and rank == len(sampled_ids[region])
        )
    assert {region: len(ids) for region, ids in sampled_ids.items()} == {
        region: min(20, len(ids)) for region, ids in ids_by_region.items()
    }


def test_cap_walks_per_edge_keeps_longest_walks_per_last_edge(spark, folder):
    walks = read_walks(folder, min_length=2)
    input_lengths = defaultdict(list)
    output_lengths = defaultdict(list)
    for _, path in walks.values():
        input_lengths[path[-2], path[-1]].append(len(path))
    rows = sorted(collect_tuples(jobs.cap_walks_per_edge(spark, folder)))
    for prev, cur, rank, length, walk_id, path in rows:
        output_lengths[prev, cur].append(length)
        assert walks[walk_id][1] == path and path[-2:] == [prev, cur]
        assert length == len(path) and rank == len(output_lengths[prev, cur])
    assert len({row[4] for row in rows}) == len(rows)
    assert output_lengths == {
        edge: sorted(lengths, reverse=True)[:20]
        for edge, lengths in input_lengths.items()
    }


def test_exported_sentences_are_partitioned_by_region(spark, odd_dir, tmp_path):
    jobs.export_walk_sentences(spark, odd_dir, str(tmp_path))
    (partition_dir,) = tmp_path.rglob("region_id=20")
    expected = {
        walk_id: path
        for walk_id, (region, path) in read_walks(odd_dir, 20).items()
        if region == 20
    }
    assert {
        walk_id: list(map(int, tokens))
        for walk_id, tokens in collect_tuples(pq.read_table(partition_dir))
    } == expected
