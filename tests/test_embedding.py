import logging
from itertools import combinations, pairwise

import numpy as np
import pytest
from stratavec.jobs.graphs import COPURCHASE_EDGES_SQL
from stratavec.operators.regions import label_edges
from stratavec.options import Options
from stratavec.plans import embed
from stratavec.plans.resume import ResumableRun
from stratavec.sources.rmat import id_range
from stratavec.sources.tables import GraphTables
from tests.checks import check_embedding_blocks, check_hierarchy
from tests.plain import ReferenceGraph, symmetrize_edges, read_regions, l2_normalize
from tests.support import (
    make_edge_df,
    collect_by_key,
    make_label_df,
    read_rows,
    collect_tuples,
    make_vertex_df,
)

FAST_OPTIONS = Options(dim=8, walk_length=4, walks_per_vertex=3)


def check_embedding_result(spark, graph, result_df, table_name):
    """Check (vertex, regions, vector) rows against the graph and the saved table; return the vectors."""
    rows = collect_by_key(result_df)
    vectors = {vertex: vector for vertex, (_, vector) in rows.items()}
    check_embedding_blocks(
        check_hierarchy(
            graph, {vertex: regions for vertex, (regions, _) in rows.items()}, Options()
        ),
        vectors,
    )
    assert spark.table(table_name).dtypes == [
        ("vertex", "bigint"),
        ("vector", "array<double>"),
    ]
    assert collect_by_key(spark.table(table_name)) == vectors
    return vectors


def read_levels(folder, graph):
    levels = []
    for depth, dim, _ in sorted(
        row for row in read_rows(folder, "hierarchy_levels") if row[1] > 0
    ):
        levels.append((graph.relabelled(read_regions(folder, depth)), depth, dim))
        graph = ReferenceGraph(levels[-1][0].cut)
    return levels


def test_resume_retrains_partially_written_level_and_rejects_changed_settings(
    spark, odd_dir, data_dir, tmp_path
):
    hierarchy = GraphTables(spark, odd_dir).hierarchy.materialized()
    initial_run = ResumableRun(hierarchy, str(tmp_path), FAST_OPTIONS)
    initial_run.train(max_levels=1)
    with pytest.raises(ValueError, match="not trained yet"):
        initial_run.vectors()
    # Simulate a crash during the next write by leaving a dummy truncated Parquet file.
    partial_dir = tmp_path / "level_2" / "000000000000-full-0"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_bytes(b"PAR1 cut short")

    with pytest.raises(ValueError, match="different walk_length"):
        ResumableRun(
            hierarchy, str(tmp_path), Options(dim=8, walk_length=5, walks_per_vertex=3)
        )
    with pytest.raises(ValueError, match="different levels, graph"):
        ResumableRun(
            GraphTables(spark, data_dir).hierarchy, str(tmp_path), FAST_OPTIONS
        )
    resumed_run = ResumableRun(hierarchy, str(tmp_path), FAST_OPTIONS)
    assert [level.depth for level in resumed_run.pending_levels()] == [2, 5, 8]
    resumed_run.train(max_levels=1)
    assert collect_by_key(
        resumed_run.blocks().select("depth", "run_no").distinct()
    ) == {1: 1, 2: 2}


def test_embedding_separates_two_cliques(spark):
    edges = symmetrize_edges(
        [*combinations(range(20), 2), *combinations(range(20, 40), 2), (19, 20)]
    )
    result_df = embed.embed_single_partition(
        make_vertex_df(spark, range(40)), make_edge_df(spark, edges), Options(dim=16)
    )
    unit_vectors = {
        vertex: l2_normalize(vector)
        for vertex, vector in collect_by_key(result_df).items()
    }
    intra_clique_similarities = [
        unit_vectors[a] @ unit_vectors[b]
        for a, b in combinations(range(40), 2)
        if a // 20 == b // 20
    ]
    assert (
        np.mean(intra_clique_similarities)
        > np.mean(
            [
                unit_vectors[a] @ unit_vectors[b]
                for a in range(20)
                for b in range(20, 40)
            ]
        )
        + 1
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"max_walks": 1},
        {"sampler": "forking"},
        {"distinct_walks": True},
        {"walk_length": 1},
    ],
    ids=lambda changes: next(iter(changes), "default"),
)
def test_vector_is_zero_iff_vertex_is_absent_from_corpus(spark, changes):
    options = Options(**{"dim": 5, "walk_length": 4, "walks_per_vertex": 2, **changes})
    edges_df = make_edge_df(
        spark,
        [*pairwise(range(8)), (2, 8), (10, 11), (11, 10), (12, 13), (14, 14), (7, 10)],
    )
    labels_df = make_label_df(spark, {vertex: vertex // 10 - 1 for vertex in range(16)})
    walks = collect_tuples(
        embed.sample_corpus(label_edges(edges_df, labels_df), options).select("path")
    )
    vectors = collect_by_key(embed.embed_level(labels_df, edges_df, options))
    assert len(vectors) == 16 and all(
        len(path) == options.walk_length for (path,) in walks
    )
    assert {vertex for vertex, (_, vector) in vectors.items() if any(vector)} == {
        v for (path,) in walks for v in path
    }
    assert "max_walks" not in changes or len(walks) == 2
    assert "distinct_walks" not in changes or len(
        {tuple(path) for (path,) in walks}
    ) == len(walks)


def test_no_table_is_created_without_table_name(spark):
    tables_before = spark.catalog.listTables()
    run = embed.embed_random_graph(spark, options=Options(dim=16, walk_length=3))
    assert run.hierarchy.edges.filter("depth = 1").count() == 50
    assert len(run.preview()) == len(collect_by_key(run.vectors)) <= 16
    assert spark.catalog.listTables() == tables_before


def test_embeds_graphs_without_walkable_edges(spark):
    self_loop_run = embed.embed_graph(
        make_edge_df(spark, [(1, 1), (None, 2), (-1, 3)]),
        make_vertex_df(spark, [4, -4]),
        FAST_OPTIONS,
    )
    assert collect_by_key(self_loop_run.vectors) == {1: [0.0] * 8, 4: [0.0] * 8}
    empty_df = embed.embed_graph(
        make_edge_df(spark, []), options=FAST_OPTIONS
    ).with_regions()
    assert empty_df.dtypes == [
        ("vertex", "bigint"),
        ("regions", "array<bigint>"),
        ("vector", "array<double>"),
    ]
    assert empty_df.isEmpty()


@pytest.mark.parametrize(
    "setting",
    [
        {name: 0}
        for name in (
            "regions",
            "dim",
            "walk_length",
            "walks_per_vertex",
            "max_walks",
            "p",
            "q",
        )
    ]
    + [
        {"p": float("nan")},
        {"q": float("inf")},
        {"dim": 1.5},
        {"border": "some"},
        {"missing": "skip"},
    ],
    ids=str,
)
def test_invalid_options_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Options(**setting)


@pytest.mark.parametrize("size", ["num_vertices", "num_edges"])
def test_random_graph_rejects_zero_size(size):
    with pytest.raises(ValueError, match=size):
        embed.embed_random_graph(None, **{size: 0})
