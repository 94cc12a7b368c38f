"""Bucketed tables for iterative joins on one key. A table is written once, so only the other side is shuffled.

The join key is `_place`, which equals the original key unless that key is hot. A hot key has one salted key per salt
value, each in its own bucket: rows on the skewed side are spread across them, and rows on the other side are replicated.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from stratavec.operators.joins import find_hot_keys, lookup_join
from stratavec.operators.regions import UNASSIGNED, cut_edges
from stratavec.operators.sizing import bucket_count, is_small, materialize_if_expensive
from stratavec.workspace import materialize_bucketed, scratch_scope

BUCKET_KEY = "_place"
# Salted keys start at the minimum bigint to avoid colliding with real keys.
_FIRST_SALTED_KEY = -(2**63)


def add_salt_offsets(hot_keys: DataFrame) -> DataFrame:
    """Add `_first`, each key's first salted key, to a bounded table of hot keys and their salt counts (`_lanes`)."""
    offset = F.sum("_lanes").over(Window.orderBy(hot_keys.columns[0])) - col("_lanes")
    return hot_keys.withColumn("_first", offset + _FIRST_SALTED_KEY)


def assign_bucket_keys(
    df: DataFrame, key: str, salt_ranges: DataFrame | None, by: str
) -> DataFrame:
    """Add the bucket key `_place` to each row. Hot keys are salted with a hash of the `by` column."""
    return _with_bucket_key(
        df, key, salt_ranges, f"coalesce(_first + pmod(xxhash64({by}), _lanes), {key})"
    )


def replicate_to_bucket_keys(
    df: DataFrame, key: str, salt_ranges: DataFrame | None
) -> DataFrame:
    """Replicate each row once for every bucket key (`_place`) that its key maps to."""
    return _with_bucket_key(
        df,
        key,
        salt_ranges,
        f"explode(coalesce(sequence(_first, _first + _lanes - 1), array({key})))",
    )


def write_bucketed(df: DataFrame) -> DataFrame:
    """Repartition `df` by bucket key and write one sorted file per bucket."""
    return materialize_bucketed(
        _repartition_by_bucket_key(df), BUCKET_KEY, bucket_count(df)
    )


@dataclass(frozen=True)
class BucketedEdges:
    """Edges bucketed by `src`. `hubs` holds the salt ranges of vertices with too many out-edges for one bucket."""

    rows: DataFrame
    hubs: DataFrame | None

    @classmethod
    def store(cls, edges: DataFrame) -> BucketedEdges:
        with scratch_scope() as keep:
            edges = materialize_if_expensive(
                edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
            )
            hubs = None if is_small(edges) else find_hot_keys(edges, ["src"])
            hubs = None if hubs is None else keep(add_salt_offsets(hubs))
            return cls(
                keep(write_bucketed(assign_bucket_keys(edges, "src", hubs, by="dst"))),
                hubs,
            )

    def follow(self, values: DataFrame, is_active: Column) -> DataFrame:
        """Left join the `dst` of each out-edge of `vertex` for rows where `is_active` holds; unmatched rows get null.

        A sort-merge join opens buckets lazily, so buckets that no row of `values` maps to are never read.
        """
        replicated = replicate_to_bucket_keys(values, "vertex", self.hubs)
        targets = self.rows.select(col(BUCKET_KEY).alias("_source"), "dst").hint(
            "merge"
        )
        return replicated.join(
            targets, (col(BUCKET_KEY) == col("_source")) & is_active, "left"
        ).drop(BUCKET_KEY, "_source")

    def labelled(self, labels: DataFrame) -> BucketedEdges:
        """Return the edges with `src_region` and `dst_region` added, stored in the same buckets.

        `src` is joined last, so the shuffle for that join also restores the bucket partitioning.
        """
        dst_labels = labels.selectExpr("vertex AS dst", "region_id AS dst_region")
        src_labels = replicate_to_bucket_keys(
            labels.selectExpr("vertex", "region_id AS src_region"), "vertex", self.hubs
        )
        with_dst_region = _repartition_by_bucket_key(
            lookup_join(self.rows.select(BUCKET_KEY, "src", "dst"), dst_labels, ["dst"])
        )
        region_exprs = (
            f"coalesce({endpoint}_region, {UNASSIGNED}) AS {endpoint}_region"
            for endpoint in ("src", "dst")
        )
        with_regions = with_dst_region.join(
            src_labels.drop("vertex"), BUCKET_KEY, "left"
        ).selectExpr("src", "dst", *region_exprs, BUCKET_KEY)
        return replace(
            self,
            rows=materialize_bucketed(
                with_regions, BUCKET_KEY, bucket_count(with_dst_region)
            ),
        )

    def cut(self) -> BucketedEdges:
        """Return the labelled edges that cross regions. Bucketing is preserved, so the next level can reuse it."""
        return replace(self, rows=cut_edges(self.rows))


def _repartition_by_bucket_key(df: DataFrame) -> DataFrame:
    return df.repartition(bucket_count(df), BUCKET_KEY)


def _with_bucket_key(
    df: DataFrame, key: str, salt_ranges: DataFrame | None, bucket_key_sql: str
) -> DataFrame:
    if salt_ranges is None:
        return df.withColumn(BUCKET_KEY, col(key))
    with_salt_ranges = df.join(
        broadcast(salt_ranges.withColumnRenamed(salt_ranges.columns[0], key)),
        key,
        "left",
    )
    return with_salt_ranges.selectExpr(*df.columns, f"{bucket_key_sql} AS {BUCKET_KEY}")
