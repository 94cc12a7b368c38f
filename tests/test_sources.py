import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from stratavec.jobs import graphs
from stratavec.operators.graph import clean_edges
from stratavec.sources import rmat, versioned
from stratavec.sources.edge_lists import parse_edge_lines
from stratavec.sources.versioned import (
    VersionedTable,
    latest_version_merge,
    merge_with_aggregates,
)
from tests.support import make_df, collect_by_key, read_rows, collect_tuples

COUNTS_SCHEMA = "name string, total bigint"


def test_rmat_edges_match_quadrant_probabilities(spark, data_dir):
    num_vertices = len(read_rows(data_dir, "vertex_list"))
    edges = collect_by_key(graphs.generate_rmat_edges(spark, data_dir))
    ids = rmat.id_range(num_vertices)
    assert sorted(edges) == list(range(1, int(2.5 * num_vertices) + 1))
    assert len(set(edges.values())) == len(edges) and all(
        src in ids and dst in ids for src, dst in edges.values()
    )
    bits = range(len(ids).bit_length() - 1)
    counts = Counter(
        (src >> bit & 1, dst >> bit & 1) for src, dst in edges.values() for bit in bits
    )
    for quadrant, probability in {
        (0, 0): 0.45,
        (1, 0): 0.15,
        (0, 1): 0.15,
        (1, 1): 0.25,
    }.items():
        assert counts[quadrant] / counts.total() == pytest.approx(
            probability, abs=0.01 + 1 / math.sqrt(len(edges))
        )


def test_rmat_edges_can_fill_adjacency_matrix_and_are_deterministic_per_seed(spark):
    all_edges = collect_by_key(rmat.rmat_edges(spark, 20, 256))
    assert set(all_edges.values()) == {
        (src, dst) for src in range(16, 32) for dst in range(16, 32)
    }
    assert collect_by_key(rmat.rmat_edges(spark, 20, 50)).items() <= all_edges.items()
    assert (
        not collect_by_key(rmat.rmat_edges(spark, 20, 50, seed=-1)).items()
        <= all_edges.items()
    )
    assert collect_tuples(rmat.rmat_edges(spark, 2, 1)) == [(1, 1, 1)]
    assert collect_tuples(rmat.rmat_edges(spark, 0, 0)) == []


@pytest.mark.parametrize("sizes", [(20, 257), (1, 1), (-1, 0)])
def test_rmat_edges_rejects_invalid_graph_sizes(sizes):
    with pytest.raises(ValueError):
        rmat.rmat_edges(None, *sizes)


def test_parse_edge_lines_classifies_each_line(spark):
    # Synthetic input lines, several of them deliberately malformed.
    lines_by_verdict = {
        "accepted": ["1 2", "\t01\r\n2 #x", f"{2**63 - 1} 0"],
        "skipped": [None, "", " \r\n", "#", "\n #1 2"],
        "rejected": [
            "1",
            "1 #2",
            "1 2#",
            "a b",
            f"1 {2**63}",
            " ",
            "\f1 2",
            "1 2\u0085",
            "１ ２",
        ],
    }
    lines_df = make_df(
        spark,
        [(line,) for lines in lines_by_verdict.values() for line in lines],
        "line string",
    )
    assert collect_by_key(parse_edge_lines(lines_df).select("line", "verdict")) == {
        line: verdict for verdict, lines in lines_by_verdict.items() for line in lines
    }


def test_import_edge_lists_loads_text_files_and_quarantines_malformed_lines(
    spark, empty_dir, tmp_path
):
    (tmp_path / "one.txt").write_bytes(b"# made up\r\n1\t2\r\n3\r4\nfrom to\n")
    (tmp_path / "two.txt").write_bytes(b"1 2 9\n1 2")
    edges_df = graphs.import_edge_lists(
        spark, empty_dir, table="from_text", text_dir=str(tmp_path)
    )
    assert sorted(collect_tuples(edges_df)) == [(1, 2, 3, 2), (3, 4, 1, 1)]
    assert sorted(collect_tuples(spark.table("from_text"))) == [(1, 2), (3, 4)]
    assert collect_tuples(spark.table("from_text_quarantine")) == [
        ("one.txt", "from to")
    ]


def test_validate_edges_writes_clean_edges_and_quarantines_invalid_rows(
    spark, odd_dir, odd
):
    graphs.validate_edges(spark, odd_dir)
    assert sorted(collect_tuples(spark.table("clean_edges"))) == sorted(odd.edges)
    assert Counter(
        row[-1] for row in collect_tuples(spark.table("clean_edges_quarantine"))
    ) == {"null_id": 3, "negative_id": 2}


@pytest.mark.parametrize(
    "schema, problem",
    [("src bigint, to bigint", "missing"), ("src double, dst int", "integers")],
)
def test_id_columns_must_be_integers(spark, tmp_path, schema, problem):
    make_df(spark, [(1, 2)], schema).write.parquet(f"{tmp_path}/edge_log.parquet")
    with pytest.raises(ValueError, match=problem):
        graphs.validate_edges(spark, str(tmp_path))


def test_int_ids_are_cast_to_bigint(spark):
    assert clean_edges(make_df(spark, [(1, 2)], "src int, dst int")).dtypes == [
        ("src", "bigint"),
        ("dst", "bigint"),
    ]


def test_appends_store_each_row_once_and_compaction_removes_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_VERSIONS", 3)
    log_table = VersionedTable(spark, f"{tmp_path}/log", COUNTS_SCHEMA)
    totals_table = VersionedTable(
        spark,
        f"{tmp_path}/totals",
        COUNTS_SCHEMA,
        merge_with_aggregates(["name"], total="sum"),
    )
    for version in range(20):
        log_table.upsert(make_df(spark, [("a", version)], COUNTS_SCHEMA), version)
        totals_table.upsert(
            make_df(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA), version
        )
        assert len(list((tmp_path / "totals").iterdir())) <= 5
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "log").rglob("*.parquet")
        )
        == 20
    )
    assert sorted(collect_tuples(log_table.read())) == [
        ("a", version) for version in range(20)
    ]
    assert collect_by_key(totals_table.read(before=19)) == {"a": 19, "b": 38}
    assert collect_by_key(
        totals_table.read(only=make_df(spark, [("b",)], "name string"))
    ) == {"b": 40}


def test_upserts_are_idempotent_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_VERSIONS", 2)
    table = VersionedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        merge_with_aggregates(["name"], total="sum"),
    )
    assert collect_tuples(table.read()) == []
    for version in (0, 1, 1, 2, 3, 3, 0, 5):
        table.upsert(
            make_df(spark, [("all", 1), (f"v{version}", version)], COUNTS_SCHEMA),
            version,
        )
        if version == 3:
            assert collect_by_key(table.read(before=3)) == {
                "all": 3,
                "v0": 0,
                "v1": 1,
                "v2": 2,
            }
    assert collect_by_key(table.read()) == {
        "all": 5,
        "v0": 0,
        "v1": 1,
        "v2": 2,
        "v3": 3,
        "v5": 5,
    }
    assert list(tmp_path.glob("*-full-*"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, latest_version_merge(["name"])
    )
    table.replace(make_df(spark, [("a", 1), ("b", 1), ("b", 2)], COUNTS_SCHEMA))
    failing_df = spark.range(8).select(
        lit("a").alias("name"), expr("IF(id = 7, raise_error('lost'), id) AS total")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert (
        len(
            {
                file.relative_to(tmp_path).parts[0]
                for file in tmp_path.glob("*/*.parquet")
            }
        )
        == 1
    )
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", 1), ("b", 2)]
    table.upsert(make_df(spark, [("b", 3)], COUNTS_SCHEMA))
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", 3)]
