"""A versioned Parquet table that supports upserts, for clusters without a transactional table format."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from stratavec.operators.joins import with_group_totals
from stratavec.sources.files import HadoopPath

# After this many delta versions, the next upsert to a table with a merge function compacts them into a full snapshot.
MAX_CHANGE_VERSIONS = 16

# Lookups of up to this many keys in a sorted table use Parquet's page index. Larger ones fall back to a full scan.
MAX_LOOKUP_KEYS = 256
PAGE_ROWS = 2048

_COMMIT_MARKER = "_COMMITTED"

MergeFn = Callable[[DataFrame], DataFrame]


class _Version(NamedTuple):
    number: int
    full: bool
    folder: str


class VersionedTable:
    """A merge-on-read table stored as numbered versions, each either a full snapshot or a delta of changed rows.

    Every write goes to a new subdirectory and becomes visible only once its commit marker exists, so a failed write
    leaves the table unchanged. The cost of an upsert scales with the delta, not the table; `merge` combines the
    versions at read time and receives their rows with a `_version` column. Without a merge function the table is
    append-only and no row is ever rewritten. Concurrent writers are not supported.

    An upsert deletes versions superseded by compaction once no replay can need them, but only those written by this
    instance. Versions from earlier runs that precede the latest full snapshot can be safely deleted at any time.

    If the table is `sorted_by` integer columns, a small lookup reads one page per key and version, avoiding a scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFn | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._merge = merge
        self._sorted_by = sorted_by
        self._schema = StructType.fromDDL(schema)
        self._written: list[_Version] = []

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if nothing has been committed."""
        return max((version.number for version in self._current()), default=None)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table, or its state before version `before` was written.

        `only` filters the rows to the given keys before merging. Its columns must be grouping keys of `merge`.
        """
        versions = self._current(before)
        needs_merge = self._merge is not None and len(versions) > 1
        rows = (
            reduce(DataFrame.unionByName, map(self._rows_of, versions))
            if needs_merge
            else self._scan(versions)
        )
        rows = self._narrow(rows, only)
        return self._fold([rows]) if needs_merge else self._conform(rows)

    def unmerged(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but skip the merge and include superseded rows. `only` may filter on any table column."""
        return self._narrow(self._scan(self._current(before)), only)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, self._next_version(), full=True)

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert `changes_df`, whose rows must already be merged by key. Does nothing if `version` already exists."""
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        active_versions = self._current()
        if self._merge is None or len(active_versions) <= MAX_CHANGE_VERSIONS:
            self._write(changes_df, version, full=False)
        else:
            delta_df = self._conform(changes_df).withColumn("_version", lit(version))
            self._write(
                self._fold([*map(self._rows_of, active_versions), delta_df]),
                version,
                full=True,
            )
        # Retain all of `active_versions`: a replay of this write needs them to read the table's previous state.
        while active_versions and self._written[0].number < active_versions[0].number:
            HadoopPath(self._spark, self._written.pop(0).folder).delete()

    def _narrow(self, rows: DataFrame, only: DataFrame | None) -> DataFrame:
        if only is None:
            return rows
        keys_df = only.dropna().distinct()
        if (
            self._sorted_by
            and len(keys := keys_df.take(MAX_LOOKUP_KEYS + 1)) <= MAX_LOOKUP_KEYS
        ):
            return rows.filter(_build_key_predicate(keys))
        return rows.join(keys_df, only.columns, "left_semi")

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _current(self, before: int | None = None) -> list[_Version]:
        """List the committed versions, starting from the latest full snapshot."""
        active_versions: list[_Version] = []
        for marker in sorted(
            HadoopPath(self._spark, f"{self._path}/*/{_COMMIT_MARKER}").matches()
        ):
            version_dir = marker.rsplit("/", 1)[0]
            number, version_type, _ = version_dir.rsplit("/", 1)[1].split("-")
            if before is None or int(number) < before:
                version = _Version(int(number), version_type == "full", version_dir)
                active_versions = (
                    [version] if version.full else [*active_versions, version]
                )
        return active_versions

    def _write(self, rows: DataFrame, version_number: int, full: bool) -> None:
        version_dir = f"{self._path}/{version_number:012d}-{'full' if full else 'changes'}-{uuid.uuid4().hex}"
        rows, write_options = self._conform(rows), {}
        if self._sorted_by:
            rows = rows.repartitionByRange(*self._sorted_by).sortWithinPartitions(
                *self._sorted_by
            )
            write_options = {"parquet.page.row.count.limit": PAGE_ROWS}
        try:
            rows.write.options(**write_options).parquet(version_dir)
        except BaseException:
            HadoopPath(self._spark, version_dir).delete()
            raise
        HadoopPath(self._spark, f"{version_dir}/{_COMMIT_MARKER}").touch()
        self._written.append(_Version(version_number, full, version_dir))

    def _rows_of(self, version: _Version) -> DataFrame:
        return self._scan([version]).withColumn("_version", lit(version.number))

    def _scan(self, versions: list[_Version]) -> DataFrame:
        if versions:
            return self._spark.read.schema(self._schema).parquet(
                *(version.folder for version in versions)
            )
        null_columns = (lit(None).alias(name) for name in self._schema.names)
        return self._conform(self._spark.range(0).select(*null_columns).limit(0))

    def _fold(self, dfs: list[DataFrame]) -> DataFrame:
        return self._conform(self._merge(reduce(DataFrame.unionByName, dfs)))

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            )
        )


def _build_key_predicate(keys: Sequence[Row]) -> str:
    """Build a balanced OR predicate over integer keys. Parquet's index would reduce an IN list to its min/max range."""
    if len(keys) > 1:
        return (
            f"({_build_key_predicate(keys[::2])} OR {_build_key_predicate(keys[1::2])})"
        )
    return (
        " AND ".join(
            f"{name} = {value:d}L"
            for key in keys
            for name, value in key.asDict().items()
        )
        or "false"
    )


def latest_version_merge(keys: Sequence[str]) -> MergeFn:
    """Return a merge function that keeps, for each key, all rows from the latest version containing that key."""

    def merge(rows: DataFrame) -> DataFrame:
        return with_group_totals(rows, keys, F.max("_version").alias("_newest")).filter(
            "_version = _newest"
        )

    return merge


def merge_with_aggregates(keys: Sequence[str], **aggregates: str) -> MergeFn:
    """Return a merge function that aggregates each column by key, e.g. `sightings="sum", last_seen="max"`."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(
                expr(f"{agg_fn}({name}) AS {name}")
                for name, agg_fn in aggregates.items()
            )
        )

    return merge
