"""Size-balanced sharding over a fixed set of virtual slots, using only DataFrame functions.

Each record's key hashes to one of thousands of slots, and that assignment never changes. A small persisted map assigns
slots to shards. Rebalancing updates the map, moving only the slots that need to move, and saves it as a new version.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from stratavec.llm.records import nest_rows, text_or_empty, unnest_rows
from stratavec.options import require_positive_ints
from stratavec.sources.versioned import VersionedTable
from stratavec.workspace import materialize, scratch_scope

# Limits the size of the map, which is rebalanced in a single task and broadcast.
MAX_SLOTS = 1 << 20
# Moving a large slot may only improve the balance a round later, so allow this many consecutive rounds without progress.
MAX_STALLED_ROUNDS = 3

_ID_BYTES = 8

logger = logging.getLogger(__name__)


def record_size(text_col: str = "text") -> Column:
    """Return the size in bytes of a record's id and UTF-8 text. Null text counts as 0 bytes."""
    return octet_length(text_or_empty(text_col)).cast("bigint") + _ID_BYTES


class SlotMap:
    """A versioned slot-to-shard map stored at `path`. Concurrent writers are not supported.

    Records with the same `key`, including null, share a slot, so the key should be unique. Duplicate texts have
    different ids and therefore spread across all shards. The number of `slots` is fixed by the first version. It should
    be much larger than the number of shards, and at least the desired task parallelism.
    """

    def __init__(
        self, spark: SparkSession, path: str, slots: int = 8192, key: str = "doc_id"
    ) -> None:
        require_positive_ints(slots=slots)
        if slots > MAX_SLOTS:
            raise ValueError(f"slots must be at most {MAX_SLOTS}, got {slots}")
        self._spark = spark
        self._slots = slots
        self._key = key
        self._versions = VersionedTable(
            spark, path, "virtual_slot int, shard int, bytes bigint"
        )
        if self.latest_version() is not None and self.read().count() != slots:
            raise ValueError(f"the map in {path} does not have {slots} slots")

    def latest_version(self) -> int | None:
        return self._versions.latest_version()

    def read(self, version: int | None = None) -> DataFrame:
        """Return (virtual_slot, shard, bytes) for a version, by default the latest. `bytes` is as of that version."""
        latest = self.latest_version()
        if latest is None or not 0 <= (version or 0) <= latest:
            raise ValueError(f"the map has no such version; its newest is {latest}")
        return self._versions.read(None if version is None else version + 1)

    def rebalance(
        self,
        records: DataFrame,
        shards: int,
        size: Column | None = None,
        tolerance: float = 0.005,
    ) -> int:
        """Save a new version that balances `records` across shards 0 to `shards` - 1, and return its version number.

        Slots are moved until every shard is within `tolerance` of the mean size. If that fails, e.g. because one record
        exceeds the mean shard size, the best map found is saved and a warning is logged. Empty input still produces a
        complete map. `size` defaults to `record_size`; null and negative sizes count as 0.
        """
        require_positive_ints(shards=shards)
        size = greatest(
            (record_size() if size is None else size).cast("bigint"), lit(0)
        )
        slot_sizes = records.select(
            self._slot().alias("virtual_slot"), size.alias("bytes")
        )
        slot_sizes = slot_sizes.groupBy("virtual_slot").agg(
            F.sum("bytes").alias("bytes")
        )
        if self.latest_version() is None:
            base_map = self._spark.range(self._slots).selectExpr(
                "int(id) AS virtual_slot", f"id % {shards} AS shard"
            )
        else:
            base_map = self.read().drop("bytes")
        sized_map = base_map.join(broadcast(slot_sizes), "virtual_slot", "left").fillna(
            0, "bytes"
        )
        initial_shard = expr(
            f"IF(shard >= {shards} AND bytes = 0, virtual_slot % {shards}, shard)"
        )

        with scratch_scope():
            slots = materialize(
                sized_map.withColumn("shard", initial_shard).coalesce(1)
            )
            self._versions.replace(_rebalance_slots(slots, shards, tolerance))
        return self.latest_version()

    def assign(self, records: DataFrame, version: int | None = None) -> DataFrame:
        """Add `virtual_slot`, `shard` and `position` to every row, overwriting existing columns with those names.

        `position` is the 0-based row number within a shard, ordered by slot and key; ties are ordered arbitrarily.
        Row numbering is partitioned by slot, so no task has to process a whole shard. Null text is sized as empty
        text, long texts are never split, and empty input returns an empty DataFrame.
        """
        nested = nest_rows(records, virtual_slot=self._slot(), key=col(self._key))
        slot_counts = (
            nested.groupBy("virtual_slot")
            .count()
            .join(broadcast(self.read(version)), "virtual_slot")
        )
        slot_offset = F.sum("count").over(
            Window.partitionBy("shard").orderBy("virtual_slot")
        ) - col("count")
        assigned = nested.join(
            broadcast(slot_counts.withColumn("position", slot_offset)), "virtual_slot"
        )
        index_in_slot = (
            row_number().over(Window.partitionBy("virtual_slot").orderBy("key")) - 1
        )
        return unnest_rows(
            assigned.withColumn("position", col("position") + index_in_slot),
            "virtual_slot",
            "shard",
            "position",
        )

    def moves(self, from_version: int, to_version: int) -> DataFrame:
        """Return (virtual_slot, from_shard, to_shard, bytes) for the slots to copy when migrating between two versions."""
        before = self.read(from_version).selectExpr(
            "virtual_slot", "shard AS from_shard"
        )
        after = self.read(to_version).withColumnRenamed("shard", "to_shard")
        return before.join(after, "virtual_slot").filter("from_shard != to_shard")

    def _slot(self) -> Column:
        return pmod(xxhash64(self._key), lit(self._slots)).cast("int")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `SlotMap.assign` to a new Parquet directory, partitioned by shard."""
    assigned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _rebalance_slots(slots: DataFrame, shards: int, tolerance: float) -> DataFrame:
    target_bytes = slots.select(F.sum("bytes")).first()[0] / shards
    best_map = slots
    best_imbalance = _measure_imbalance(slots, shards, target_bytes)
    stalled = 0
    while (
        best_imbalance[:2] > (0, tolerance * target_bytes)
        and stalled < MAX_STALLED_ROUNDS
    ):
        slots = materialize(
            _reassign_excess_slots(slots, shards, target_bytes, tolerance)
        )
        imbalance = _measure_imbalance(slots, shards, target_bytes)
        best_map, best_imbalance, stalled = (
            (slots, imbalance, 0)
            if imbalance < best_imbalance
            else (best_map, best_imbalance, stalled + 1)
        )
    if best_imbalance[1] > tolerance * target_bytes:
        logger.warning(
            "a shard stays %.1f%% off the mean size, beyond the tolerance",
            100 * best_imbalance[1] / target_bytes,
        )
    return best_map


def _shard_bytes(slots: DataFrame, shards: int) -> DataFrame:
    """Return (shard, bytes) totals, including shards that have no slots."""
    empty_shards = slots.sparkSession.range(shards, numPartitions=1).selectExpr(
        "id", "0L"
    )
    return (
        slots.select("shard", "bytes")
        .union(empty_shards)
        .coalesce(1)
        .groupBy("shard")
        .agg(F.sum("bytes").alias("bytes"))
    )


def _measure_imbalance(
    slots: DataFrame, shards: int, target_bytes: float
) -> tuple[int, float, float]:
    """Return the number of shards still to be removed, and the others' maximum and total deviation from the target."""
    deviation = when(col("shard") < shards, F.abs(col("bytes") - target_bytes))
    metrics = (
        count_if(col("shard") >= shards),
        F.max(deviation),
        F.round(F.sum(deviation)),
    )
    return tuple(_shard_bytes(slots, shards).select(*metrics).first())


def _reassign_excess_slots(
    slots: DataFrame, shards: int, target_bytes: float, tolerance: float
) -> DataFrame:
    """Keep each shard's largest slots up to the target size, and distribute the rest in proportion to free capacity."""
    largest_first = Window.partitionBy("shard").orderBy(desc("bytes"), "virtual_slot")
    running_bytes = F.sum("bytes").over(largest_first)
    slot_bytes = col("bytes")
    fits = (
        (
            running_bytes - target_bytes
            <= least(slot_bytes / 2, lit(tolerance * target_bytes))
        )
        | (running_bytes == slot_bytes)
        | (slot_bytes == 0)
    )
    flagged = slots.coalesce(1).withColumn("stays", fits & (col("shard") < shards))
    retained = flagged.filter("stays").drop("stays")

    def cumulative_fraction(
        size_col: str, order_col: str, row_fraction: float
    ) -> Column:
        offset = F.sum(size_col).over(Window.orderBy(order_col)) - (
            1 - row_fraction
        ) * col(size_col)
        return (offset / F.sum(size_col).over(Window.partitionBy())).alias("place")

    free_capacity = (
        _shard_bytes(retained, shards)
        .withColumn("room", target_bytes - col("bytes"))
        .filter("room > 0")
    )
    excess = flagged.filter("NOT stays").select(
        "virtual_slot", "bytes", cumulative_fraction("bytes", "virtual_slot", 0.5)
    )
    combined = excess.unionByName(
        free_capacity.select("shard", cumulative_fraction("room", "shard", 0)),
        allowMissingColumns=True,
    )
    target_shard = F.max("shard").over(Window.orderBy("place"))
    reassigned = (
        combined.coalesce(1)
        .withColumn("shard", target_shard)
        .filter("virtual_slot IS NOT NULL")
    )
    return retained.unionByName(reassigned.drop("place")).coalesce(1)
