"""Materialization of intermediate tables in the cluster's shared directory.

Iterative jobs truncate their lineage by writing Parquet under `spark.checkpoint.dir`. A materialized table survives
executor loss, supports column pruning, and has a known size, which downstream joins use to choose a join strategy.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stratavec.sources.files import HadoopPath

SHARED_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stratavec-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/stratavec-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet once and return a DataFrame backed by those files, which are deleted on application exit.

    The result is bound to the `reader` session, which defaults to the session of `df`.
    """
    if df in _written:
        return df
    spark = reader or df.sparkSession
    path = HadoopPath(spark, new_temp_path(spark, "scratch"))
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path.uri)
    path.delete_on_exit()
    return _register_table(spark.read.schema(df.schema).parquet(path.uri), path)


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, append_to: DataFrame | None = None
) -> DataFrame:
    """Materialize `df` bucketed and sorted by `key`, so that joins on that key do not shuffle the table again.

    Each task writes one file per bucket it has rows for, so `df` should already be partitioned by `key`. If given,
    `append_to` must be an earlier result with the same `num_buckets`; the rows are appended to its files and the
    returned DataFrame supersedes it.
    """
    spark = df.sparkSession
    table_name = f"stratavec_scratch_{uuid.uuid4().hex}"
    path = (
        HadoopPath(spark, new_temp_path(spark, "scratch"))
        if append_to is None
        else _written[append_to]
    )
    columns_ddl = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    # Spark only reads bucketing metadata from the catalog. The DataFrame retains it, so the entry can be dropped early.
    spark.sql(
        f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION {path.literal()}"
    )
    try:
        with _eager_shuffle_cleanup(spark):
            df.write.insertInto(table_name)
        materialized_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    path.delete_on_exit()
    if append_to is not None:
        del _written[append_to]
    return _register_table(materialized_df, path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files as soon as it finishes instead of waiting for driver GC.

    These files can never be reused. An explicit session setting takes precedence.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None):
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _register_table(materialized_df: DataFrame, path: HadoopPath) -> DataFrame:
    _written[materialized_df] = path
    if (scope := _scoped_tables.get()) is not None:
        scope.append(materialized_df)
    return materialized_df


def row_count(df: DataFrame) -> int:
    """Return the row count of a materialized table. The count is read from the Parquet footers once and cached."""
    if df not in _row_count_cache:
        _row_count_cache[df] = df.count()
    return _row_count_cache[df]


def drop_materialized(*tables: DataFrame | None) -> None:
    """Delete the files of tables that `materialize` wrote in this run. The tables must not be read afterwards."""
    for table in tables:
        if table in _written:
            _written.pop(table).delete()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Drop every table materialized inside the block on exit.

    Yields a function that materializes a DataFrame and exempts it from this scope's cleanup.
    """
    outer_scope, tables = _scoped_tables.get(), []

    def materialize_and_retain(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        if materialized_df in tables:
            tables.remove(materialized_df)
            if outer_scope is not None:
                outer_scope.append(materialized_df)
        return materialized_df

    token = _scoped_tables.set(tables)
    try:
        yield materialize_and_retain
    finally:
        _scoped_tables.reset(token)
        drop_materialized(*tables)
