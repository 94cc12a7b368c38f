"""Helpers for passing input rows through an operator, regardless of their column names or text lengths."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Spark's default allows Arrow batches of up to 64 MB, and a task holds several copies of each batch off-heap.
TEXT_BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size in bytes, unless the user has already configured it."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with cloudpickle. A plain broadcast pickles its class by reference, which executors may lack."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def nest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add `columns`, avoiding name collisions with intermediate columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns packed by `nest_rows` and append `result_cols`, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def hash128(value: Column) -> Column:
    """Return a 128-bit hash of `value` for use as a grouping or join key. 64 bits would collide in a large corpus."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))
