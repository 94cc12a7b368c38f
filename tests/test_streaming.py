import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from stratavec.sources.tables import SCHEMAS
from stratavec.sources.versioned import VersionedTable
from stratavec.streaming.base import read_stream
from stratavec.streaming.walks import WalkRefreshJob
from tests.checks import check_uniform_transitions, check_walk
from tests.plain import ReferenceGraph
from tests.support import (
    make_arrow_table,
    make_edge_df,
    collect_by_key,
    make_label_df,
    capture_plan_metrics,
)


def append_input_file(data_dir, table_name, rows):
    """Write rows to a new Parquet file in the table's input directory."""
    input_dir = data_dir / f"{table_name}.parquet"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def append_edge_file(data_dir, edges):
    append_input_file(data_dir, "edge_log", [(*edge, None, None) for edge in edges])


def read_edge_stream(spark, data_dir, **kwargs):
    return read_stream(
        spark, f"{data_dir}/edge_log.parquet", SCHEMAS["edge_log"], **kwargs
    )


def crash_after_first_write(run_stream):
    """Run a stream and inject a failure after its first upsert, before the batch is committed to the checkpoint."""
    original_upsert = VersionedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "upsert", upsert_then_fail)
        run_stream()


def test_walk_refresh_samples_new_and_existing_edges_uniformly(spark, tmp_path):
    regions = {90: 90, 91: 90, 92: 90}
    initial_edges = [(leaf, 0) for leaf in range(100, 1600)] + [
        (0, 1),
        (1, 0),
        (90, 91),
        (90, 92),
        (91, 90),
        (92, 90),
        (5, 6),
    ]
    batches = [
        initial_edges + [(0, 1)] * 50,
        [(0, 2), (0, 1), (6, 7), (90, 0), (91, 91)],
        [(0, 3), (2, 0), (2, 1), (None, 8)],
    ]
    job = WalkRefreshJob(
        make_label_df(spark, regions), f"{tmp_path}/output", walk_length=6
    )
    graph, walks = ReferenceGraph([]), {}
    for batch_id, batch in enumerate(batches):
        append_edge_file(tmp_path, batch)
        if batch_id == 1:
            crash_after_first_write(
                lambda: job.catch_up(read_edge_stream(spark, tmp_path))
            )
        previous_walks, walks = walks, collect_by_key(
            job.catch_up(read_edge_stream(spark, tmp_path))
        )
        previous_graph, graph = graph, ReferenceGraph(
            graph.edges | {edge for edge in batch if None not in edge}, regions=regions
        )
        assert walks.keys() == graph.connected
        for start, (region, path) in walks.items():
            check_walk(graph, start, region, path, walk_length=6)
        changed_vertices = {src for src, _ in graph.walkable - previous_graph.walkable}
        assert all(
            walks[start] == walk
            for start, walk in previous_walks.items()
            if changed_vertices.isdisjoint(walk[1])
        )
    assert check_uniform_transitions(graph, [path for _, path in walks.values()]) == 6


def test_single_edge_batch_scans_small_fraction_of_stored_rows(
    spark, tmp_path, monkeypatch
):
    num_edges = 100_000
    job = WalkRefreshJob(make_label_df(spark, {}), str(tmp_path), walk_length=3)
    job.apply(spark.range(num_edges).selectExpr("id AS src", "id + 1 AS dst"), 0)
    with monkeypatch.context() as patch:
        read_metrics = [
            capture_plan_metrics(patch, VersionedTable, method_name)
            for method_name in ("read", "unmerged")
        ]
        job.apply(make_edge_df(spark, [(num_edges, 5)]), 1)
    num_stored_rows = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert (
        0
        < sum(
            metrics.rows_read
            for method_metrics in read_metrics
            for metrics in method_metrics
        )
        < num_stored_rows / 15
    )
    paths = collect_by_key(
        job.result().filter(f"start_vertex >= {num_edges - 1}").drop("region_id")
    )
    assert paths == {
        num_edges - 1: [num_edges - 1, num_edges, 5],
        num_edges: [num_edges, 5, 6],
    }
