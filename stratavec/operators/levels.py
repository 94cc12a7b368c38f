"""Hierarchy level metadata, including the offset of each level's block in the final vector."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

# Each level at least halves the remaining width, so real hierarchies stay far below this limit.
MAX_LEVELS = 1024


class Level(NamedTuple):
    """One level of the hierarchy. Its block of the final vector has `dim` components and starts at `dim_offset`.

    `zero_vector` flags a level with too few dimensions to be worth training. `regions` is the number of regions
    seeded at this level; it is None for a level loaded from storage.
    """

    depth: int
    dim: int
    dim_offset: int = 0
    zero_vector: bool = False
    regions: int | None = None


def stack_levels(levels: Iterable[tuple[int, int, bool]]) -> list[Level]:
    """Build levels from (depth, dim, zero_vector) tuples, assigning contiguous offsets in depth order."""
    stacked: list[Level] = []
    for depth, dim, zero_vector in sorted(levels):
        stacked.append(Level(depth, dim, total_width(stacked), zero_vector))
    return stacked


def read_levels(table: DataFrame) -> list[Level]:
    """Read the levels from a (depth, dim, zero_vector) table, skipping rows without a positive `dim`."""
    rows = (
        table.filter("dim > 0")
        .select("depth", "dim", "zero_vector")
        .orderBy("depth")
        .take(MAX_LEVELS + 1)
    )
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"a hierarchy may have at most {MAX_LEVELS} levels")
    return stack_levels(rows)


def levels_table(spark: SparkSession, levels: Sequence[Level]) -> DataFrame:
    """Return the levels as a DataFrame of (depth, dim, dim_offset, zero_vector)."""
    types = {
        "depth": pa.int64(),
        "dim": pa.int32(),
        "dim_offset": pa.int64(),
        "zero_vector": pa.bool_(),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist([level._asdict() for level in levels], pa.schema(types))
    )


def total_width(levels: Sequence[Level]) -> int:
    return sum(level.dim for level in levels)


def level_value(levels: Sequence[Level], field: str) -> Column:
    """Return a column with the `dim` or `dim_offset` of the level at each row's `depth`, or null if none matches."""
    cases = " ".join(
        f"WHEN {level.depth} THEN {getattr(level, field)}" for level in levels
    )
    return expr(f"CASE depth {cases} END" if levels else "int(NULL)")


def filter_by_levels(df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return the rows whose `depth` matches one of `levels`."""
    return df.filter(col("depth").isin([level.depth for level in levels]))
