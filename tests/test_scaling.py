"""Test the utilities that mitigate skew and distribute work, and the query plans that use them."""

import re
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from stratavec import workspace
from stratavec.jobs import graphs, partitions
from stratavec.operators import forecasts, joins
from stratavec.operators.ranking import (
    consecutive_pairs,
    add_row_numbers,
    top_per_group,
)
from stratavec.operators.sizing import repartition_across_tasks
from tests.support import (
    make_edge_df,
    make_df,
    collect_by_key,
    make_label_df,
    physical_plan,
    list_scratch_tables,
    override_spark_conf,
    collect_tuples,
    make_walkable_edge_df,
)


@pytest.fixture
def sixteen_tasks(spark, as_if_large):
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, overrides):
        yield


def max_partition_fraction(df):
    """Return the fraction of all rows that are in the largest partition."""
    partition_sizes = collect_by_key(df.groupBy(spark_partition_id()).count()).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join_without_hot_or_null_key_skew(
    spark, sixteen_tasks, how
):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    baseline_df = skewed_df.join(lookup_df, "key", how)
    assert collect_by_key(joined_df.select("id", "key", "value")) == collect_by_key(
        baseline_df.select("id", "key", "value")
    )
    assert max_partition_fraction(joined_df) < 0.2 < max_partition_fraction(baseline_df)


def test_iterative_join_avoids_skew_from_hub_edges(spark, sixteen_tasks):
    edges = joins.IterativeJoinEdges(
        spark.range(3000).selectExpr("IF(id % 2 = 0, 7, id) AS src", "id AS dst")
    )
    joined_df = edges.carry(
        spark.range(3000).selectExpr("id AS vertex", "-id AS value")
    )
    assert (
        joined_df.filter("value = -src").count() == 3000
        and max_partition_fraction(joined_df) < 0.2
    )


def test_repartition_takes_effect_after_shuffle_on_same_key(spark):
    assert (
        max_partition_fraction(
            repartition_across_tasks(
                spark.range(1000).selectExpr("id % 500 AS key").distinct(), "key"
            )
        )
        < 0.4
    )


def test_row_numbers_are_global_across_partitions(spark, sixteen_tasks):
    numbered_df = add_row_numbers(
        spark.range(500).selectExpr("id * 7 % 500 AS value"), [desc("value")], "place"
    )
    assert collect_by_key(numbered_df) == {value: 499 - value for value in range(500)}


def test_top_per_group_returns_same_rows_above_window_group_limit_threshold(spark):
    df = spark.range(300).selectExpr("id", "IF(id < 297, id % 2, 2) AS key")
    window_df = top_per_group(df, ["key"], [desc("id")], 5, "place")
    assert re.search(r"WindowGroupLimit .* Partial", physical_plan(window_df))
    with override_spark_conf(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "4"}
    ):
        sort_df = top_per_group(df, ["key"], [desc("id")], 5, "place")
    assert "Window" not in physical_plan(sort_df)
    assert (
        sort_df.dtypes == window_df.dtypes
        and collect_by_key(sort_df) == collect_by_key(window_df)
        and len(collect_by_key(sort_df)) == 13
    )


def test_consecutive_pairs_handles_group_spanning_partitions(spark, sixteen_tasks):
    df = make_df(
        spark,
        [(0, n) for n in range(200)] * 2 + [(1, 5), (1, 3), (1, 3), (2, 0)],
        "key bigint, n bigint",
    )
    pairs_df = consecutive_pairs(df, "key", ["n"]).select("key", "earlier.n", "later.n")
    assert sorted(collect_tuples(pairs_df)) == [
        (0, *pair) for pair in pairwise(range(200))
    ] + [(1, 3, 5)]


def test_edge_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = physical_plan(graphs.graph_vertices(spark, odd_dir))
    assert (
        "GreaterThanOrEqual(src,0)" in plan
        and "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    )


def test_scratch_tables_persist_in_shared_dir_until_dropped(spark):
    materialized_df = workspace.materialize(make_edge_df(spark, [(1, 2)]))
    (table_dir,) = {
        Path(uri.removeprefix("file://")).parent for uri in materialized_df.inputFiles()
    }
    assert table_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    workspace.drop_materialized(spark.read.parquet(str(table_dir)))
    assert table_dir.exists()
    workspace.drop_materialized(materialized_df)
    assert not table_dir.exists()


def test_scratch_scope_drops_all_but_retained_tables(spark):
    tables_before = list_scratch_tables(spark)
    with workspace.scratch_scope():
        with workspace.scratch_scope() as retain:
            retained_df = retain(
                workspace.materialize(make_edge_df(spark, [(1, 2)])).select("dst")
            )
        assert (
            collect_tuples(retained_df) == [(2,)]
            and len(list_scratch_tables(spark) - tables_before) == 1
        )
    assert list_scratch_tables(spark) == tables_before


@pytest.mark.parametrize(
    "forecast", [forecasts.expected_visits, forecasts.longest_walk_lengths]
)
def test_scratch_table_count_does_not_grow_with_iterations(spark, forecast):
    labels_df = make_label_df(spark, dict.fromkeys(range(30), 0))
    chain_df = make_walkable_edge_df(spark, pairwise(range(30)))
    new_table_counts = []
    for walk_length in (9, 23):
        tables_before = list_scratch_tables(spark)
        forecast(labels_df, chain_df, walk_length)
        new_table_counts.append(len(list_scratch_tables(spark) - tables_before))
    assert new_table_counts[0] == new_table_counts[1]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)
