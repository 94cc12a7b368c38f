import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.sql.functions import lit

from stratavec.jobs import partitions
from stratavec.operators import hierarchy
from stratavec.operators.balance import balanced_partitions
from stratavec.operators.buckets import BucketedEdges
from stratavec.operators.components import connected_components
from stratavec.operators.levels import Level
from stratavec.options import Options
from stratavec.plans.maintain import label_store
from tests.checks import check_region_growth, check_hierarchy
from tests.plain import ReferenceGraph, symmetrize_edges
from tests.support import (
    make_edge_df,
    collect_by_key,
    make_label_df,
    read_rows,
    collect_tuples,
    make_vertex_df,
)


def split(spark, graph, options):
    return hierarchy.build_partition_hierarchy(
        make_vertex_df(spark, graph.vertices), make_edge_df(spark, graph.edges), options
    )


def check_vertex_levels(graph, vertex_levels_df, options):
    rows = collect_by_key(vertex_levels_df)
    levels = check_hierarchy(
        graph, {vertex: row[0] for vertex, row in rows.items()}, options
    )
    for vertex, (regions, hops, dims) in rows.items():
        assert hops == [
            level_hops.get(vertex) for _, level_hops, _ in levels[: len(regions)]
        ]
        assert dims == [dim for _, _, dim in levels[: len(regions)]]
    return levels


def test_seeds_are_distinct_vertices(spark, data_dir, sample):
    seeds = collect_by_key(partitions.sample_seeds(spark, data_dir))
    assert sorted(seeds) == [1, 2, 3, 4, 5]
    assert len(set(seeds.values()) & sample.vertices) == 5


def test_regions_grow_breadth_first(spark, data_dir, sample):
    seeds = {
        vertex: vertex
        for (vertex,) in read_rows(data_dir, "start_vertices")
        if vertex in sample.vertices
    }
    check_region_growth(
        sample, collect_by_key(partitions.grow_partitions(spark, data_dir)), seeds
    )


def test_region_growth_matches_across_small_and_large_graph_plans(
    spark, odd_dir, odd, request
):
    labels = collect_by_key(partitions.grow_partitions(spark, odd_dir))
    check_region_growth(odd, labels, {0: 0, 21: 21, 70: 70})
    request.getfixturevalue("as_if_large")
    assert collect_by_key(partitions.grow_partitions(spark, odd_dir)) == labels


def test_hub_edges_are_distributed_across_buckets_at_every_level(spark, as_if_large):
    star_edges = [(0, leaf) for leaf in range(1, 2000)]
    first_level = BucketedEdges.store(make_edge_df(spark, star_edges))
    second_level = first_level.labelled(
        make_label_df(spark, {vertex: vertex % 2 for vertex in range(2000)})
    ).cut()
    for level in (first_level, second_level):
        assert max(
            pq.read_metadata(path).num_rows for path in level.rows.inputFiles()
        ) < 0.6 * len(star_edges)
    reached_df = second_level.follow(make_vertex_df(spark, [0]), lit(True)).dropna()
    assert sorted(collect_tuples(reached_df)) == star_edges[::2]
    assert not [
        table for table in spark.catalog.listTables() if "scratch" in table.name
    ]


def test_sample_graph_hierarchy_is_valid(spark, data_dir, sample):
    assert (
        len(
            check_vertex_levels(
                sample, partitions.partition_hierarchy(spark, data_dir), Options()
            )
        )
        > 2
    )


def test_hierarchy_returns_labeled_edges_and_flags_low_dimensional_last_level(
    spark, odd
):
    options = Options(border="all", dim=32, regions=3)
    result = split(spark, odd, options)
    levels = check_vertex_levels(odd, hierarchy.vertex_levels(result), options)
    assert result.levels == [
        Level(1, 16, 0, False, 3),
        Level(2, 8, 16, False, 3),
        Level(3, 8, 24, True, 1),
    ]
    assert sorted(collect_tuples(result.edges)) == sorted(
        (depth, src, dst, graph.region(src), graph.region(dst))
        for depth, (graph, _, _) in enumerate(levels, 1)
        for src, dst in graph.edges
    )


def test_small_graph_yields_single_unflagged_level(spark):
    result = split(spark, ReferenceGraph([(4, 5)], [3]), Options(dim=4))
    assert result.levels == [Level(1, 4, 0, False, 1)]
    assert sorted(collect_tuples(result.labels)) == [
        (1, vertex, 3, None) for vertex in (3, 4, 5)
    ]


@pytest.mark.parametrize(
    "sizes, expected",
    [((9, 4, 128), 39), ((9, 9, 128), 64), ((0, 0, 128), 0), ((958, 24, 21), 0)],
)
def test_next_level_width(sizes, expected):
    assert hierarchy.next_level_width(*sizes) == expected


def test_extend_partitions_preserves_existing_assignments_and_other_rows(
    spark, data_dir, sample, tmp_path
):
    labels = collect_by_key(
        partitions.extend_partitions(spark, data_dir, str(tmp_path))
    )
    check_region_growth(
        sample,
        labels,
        {
            vertex: sample.region(vertex)
            for vertex in labels
            if sample.region(vertex) >= 0
        },
    )

    expected = {
        (vertex, depth): region
        for vertex, depth, region in read_rows(data_dir, "vertex_regions")
    }
    expected |= {(vertex, 1): region for vertex, (region, _) in labels.items()}
    assert collect_by_key(label_store(spark, str(tmp_path)).read(), 2) == expected
    partitions.extend_partitions(spark, data_dir, str(tmp_path))
    assert collect_by_key(label_store(spark, str(tmp_path)).read(), 2) == expected


def test_balanced_partitions_have_even_sizes_and_small_edge_cut(
    spark, data_dir, sample
):
    regions = collect_by_key(partitions.balanced_partitions(spark, data_dir))
    sizes = Counter(regions.values())
    assert regions.keys() == sample.vertices and sizes.keys() == {1, 2, 3, 4, 5}
    assert max(sizes.values()) <= math.ceil(1.1 * len(regions) / 5)
    assert len(sample.relabelled(regions).cut) <= 0.4 * sum(
        src != dst for src, dst in sample.edges
    )


def test_balanced_partitions_respect_capacity_on_star_graph(spark, as_if_large):
    edges_df = make_edge_df(spark, [(0, leaf) for leaf in range(40)] * 2)
    regions = collect_by_key(
        balanced_partitions(make_vertex_df(spark, range(43)), edges_df, regions=4)
    )
    assert len(regions) == 43 and max(Counter(regions.values()).values()) <= 12


def test_connected_components_on_long_chains(spark):
    ids = random.Random(1).sample(range(10**6), 2000)
    edges_df = make_edge_df(
        spark, [*pairwise(ids[:1500]), *symmetrize_edges(pairwise(ids[1500:-1]))]
    )
    components = ids[:1500], ids[1500:-1], ids[-1:]
    expected = {
        vertex: (min(component), len(component))
        for component in components
        for vertex in component
    }
    assert (
        collect_by_key(connected_components(make_vertex_df(spark, ids), edges_df))
        == expected
    )
