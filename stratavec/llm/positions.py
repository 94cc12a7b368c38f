"""Number the rows within groups of any size in a deterministic pseudorandom order, shuffling the rows only once.

Rows are ordered by the bigint hash in the `draw` column, whose leading bits split each group into buckets (`lane`).
Bucket sizes are precomputed so each bucket can be numbered in its own task. The number of buckets does not affect
the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from stratavec.operators.sizing import target_task_count
from stratavec.workspace import materialize


def count_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows in each bucket of each group and return a materialized (keys, lane, count) table."""
    return materialize(_with_lane(df).groupBy(*keys, "lane").count())


def add_group_positions(
    df: DataFrame, bucket_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a zero-based `position` within each group of non-null `keys`, plus any extra columns of `bucket_counts`."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("lane")
    ) - col("count")
    with_offsets = _with_lane(df).join(
        bucket_counts.withColumn("position", bucket_offset), [*keys, "lane"]
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*keys, "lane").orderBy("draw")) - 1
    )
    return with_offsets.withColumn("position", col("position") + index_in_bucket).drop(
        "lane", "count"
    )


def _with_lane(df: DataFrame) -> DataFrame:
    prefix_bits = target_task_count(df.sparkSession).bit_length()
    return df.withColumn("lane", shiftright("draw", 64 - prefix_bits))
