"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stratavec.sources.tables import SCHEMAS
from stratavec.workspace import get_shared_dir

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_edge_df(spark, pairs):
    return make_df(spark, pairs, "src bigint, dst bigint")


def make_vertex_df(spark, ids):
    return make_df(spark, [(vertex,) for vertex in ids], "vertex bigint")


def make_label_df(spark, regions):
    return make_df(spark, regions.items(), "vertex bigint, region_id bigint")


def make_walkable_edge_df(spark, pairs):
    return make_df(
        spark,
        [(0, *pair) for pair in pairs],
        "region_id bigint, src bigint, dst bigint",
    )


def make_vector_df(spark, vectors):
    return make_df(spark, vectors.items(), "vertex bigint, vector array<double>")


def write_tables(folder, **rows):
    """Write every job input table as Parquet. Tables not passed in `rows` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder, table_name):
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return collect_tuples(
        pq.read_table(f"{folder}/{table_name}.parquet", columns=columns)
    )


def collect_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(table, num_key_cols=1):
    """Collect rows into a dict keyed by the first `num_key_cols` columns, which must form a unique key.

    Single-column keys and values are returned as scalars rather than tuples.
    """
    rows = collect_tuples(table)
    result = {_unwrap(row[:num_key_cols]): _unwrap(row[num_key_cols:]) for row in rows}
    assert len(result) == len(rows)
    return result


def _unwrap(values):
    return values[0] if len(values) == 1 else values


def run_sql(folder, query):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, folder, query):
    expected = run_sql(folder, query)
    assert df.columns == expected.column_names
    assert_same_rows(collect_tuples(df), collect_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(_strip_timezone, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(actual_row, expected_row)


def _strip_timezone(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_strip_timezone, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (0,) if value is None or isinstance(value, float) else (1, value)


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def list_scratch_tables(spark):
    return set(Path(get_shared_dir(spark)).glob("*scratch*"))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class PlanMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def collect_plan_metrics(df):
    """Execute a DataFrame and sum the scan and shuffle metrics of its physical plan."""

    def sum_metric(node, node_prefix, metric):
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i), node_prefix, metric)
            for i in range(node.children().size())
        )

    with override_spark_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    shuffle_metrics = (
        sum_metric(plan, "Exchange", metric)
        for metric in ("shuffleRecordsWritten", "shuffleBytesWritten")
    )
    return PlanMetrics(
        sum_metric(plan, "Scan parquet", "numOutputRows"), *shuffle_metrics
    )


def capture_plan_metrics(monkeypatch, target, func_name):
    """Patch a function to record the plan metrics of each DataFrame it returns.

    Returns a list that receives one `collect_plan_metrics` result per subsequent call.
    """
    captured_metrics = []
    original_func = getattr(target, func_name)

    def wrapper(*args, **kwargs):
        df = original_func(*args, **kwargs)
        captured_metrics.append(collect_plan_metrics(df))
        return df

    monkeypatch.setattr(target, func_name, wrapper)
    return captured_metrics


@contextmanager
def override_spark_conf(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
