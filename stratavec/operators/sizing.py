"""Size checks that decide between broadcasting and shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from stratavec.workspace import materialize

# A loop joins the same table many times, which justifies a higher broadcast threshold than for a single join.
LOOP_BROADCAST_FACTOR = 24
MAX_BROADCAST_BYTES = 256 << 20
# The driver holds several copies of the build side of a broadcast join: as rows, as a hash table and serialized.
MAX_JOIN_BROADCAST_BYTES = 32 << 20
# Maximum bytes of a table that a single task should hold in memory.
MAX_TASK_TABLE_BYTES = 64 << 20

_SCAN_NODES = {
    "Project",
    "Filter",
    "Generate",
    "Union",
    "SubqueryAlias",
    "LogicalRelation",
    "LocalRelation",
}


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose workload is much larger than its input size suggests."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_across_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `rows` by `keys` across all tasks. AQE never coalesces the resulting partitions."""
    # With unhashed keys, Spark would drop this shuffle in favour of an earlier one on the same keys and coalesce that.
    return rows.repartition(target_task_count(rows.sparkSession), xxhash64(*keys))


def is_small(rows: DataFrame) -> bool:
    """Return whether every source of `rows` is within the session's broadcast threshold. Does not trigger a job."""
    threshold = _broadcast_threshold(rows.sparkSession)
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        int(str(leaves.apply(i).stats().sizeInBytes())) <= threshold
        for i in range(leaves.size())
    )


def bucket_count(rows: DataFrame) -> int:
    """Return the number of buckets: one per shuffle partition, so shuffled rows are co-partitioned with the buckets.

    Buckets are never coalesced, so the count for a small table is capped at the number of cores.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_small(rows)
        else partitions
    )


def estimate_hash_table_bytes(rows: int, columns: int) -> int:
    """Estimate the memory used by a join's hash table, assuming fixed-width columns."""
    return rows * (8 * columns + 16)


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a table of `size` bytes can be broadcast in a loop. Always false if broadcasts are disabled."""
    return size <= min(
        LOOP_BROADCAST_FACTOR * _broadcast_threshold(spark), MAX_JOIN_BROADCAST_BYTES
    )


def fits_hash_join(spark: SparkSession, size: int) -> bool:
    """Return whether each partition of an unskewed table of `size` bytes fits in memory, which avoids a sort."""
    return size <= MAX_TASK_TABLE_BYTES * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless it is small or a plain scan and therefore cheap to recompute."""
    if is_small(rows) or _is_scan(rows._jdf.queryExecution().analyzed()):
        return rows
    return materialize(rows)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _is_scan(plan) -> bool:
    children = plan.children()
    return plan.nodeName() in _SCAN_NODES and all(
        _is_scan(children.apply(i)) for i in range(children.size())
    )
