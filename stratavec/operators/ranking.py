"""Distributed ranking and row numbering that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lead,
    monotonically_increasing_id,
    row_number,
    struct,
)

from stratavec.operators.joins import find_hot_keys, with_group_totals
from stratavec.operators.sizing import (
    is_small,
    materialize_if_expensive,
    target_task_count,
)
from stratavec.workspace import materialize, row_count

# Target rows per task for a window sort. Spark sizes tasks by compressed bytes, a poor measure for narrow rows.
WINDOW_ROWS = 500_000
# monotonically_increasing_id() stores the row position in its lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based bigint row number following `order_by`, which must uniquely order the rows.

    Each range partition is numbered independently. Only the partition row counts are collected, to compute offsets.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_rows.withColumn("_place", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_place, {_POSITION_BITS}))"
    sizes = dict(indexed.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset_sql = f"array({', '.join(f'{rows_before}L' for rows_before in offsets)})[{partition_id_sql}]"
    return indexed.selectExpr(
        *rows.columns,
        f"{offset_sql} + (_place & {(1 << _POSITION_BITS) - 1}) AS {output_col}",
    )


def rank_in_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a one-based bigint rank within each group, following `order_by`. Large groups span multiple tasks."""
    numbered = add_row_numbers(rows, [*keys, *order_by], "_number")
    with_group_start = with_group_totals(
        numbered, keys, F.min("_number").alias("_first")
    )
    return with_group_start.selectExpr(
        *rows.columns, f"_number - _first + 1 AS {output_col}"
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, with a one-based int rank in `output_col`.

    Up to Spark's window group limit threshold, each task keeps only its local top rows before the shuffle. Above it,
    Spark would shuffle whole groups, so the rows are ranked with a distributed sort instead.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = rank_in_groups(rows, keys, order_by, output_col)
    return ranked.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("int")
    )


def consecutive_pairs(
    rows: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Pair each distinct `order_by` value in a group with the next one, as the struct columns `earlier` and `later`.

    Regular groups use a window function. Groups with hot keys are numbered with a distributed sort and
    self-joined on the next row number.
    """
    items = materialize_if_expensive(
        rows.select(group_col, struct(*order_by).alias("earlier"))
    )
    hot_keys = None if is_small(items) else find_hot_keys(items, [group_col])
    regular_items = (
        items
        if hot_keys is None
        else items.join(broadcast(hot_keys), group_col, "left_anti")
    )
    if not is_small(items):
        regular_items = regular_items.repartition(
            max(
                target_task_count(rows.sparkSession),
                row_count(items) // WINDOW_ROWS + 1,
            ),
            group_col,
        )
    next_value = lead("earlier").over(Window.partitionBy(group_col).orderBy("earlier"))
    pairs = regular_items.withColumn("later", next_value).filter("earlier != later")
    if hot_keys is None:
        return pairs
    skewed_items = items.join(broadcast(hot_keys), group_col, "left_semi").distinct()
    numbered = add_row_numbers(skewed_items, [group_col, "earlier"], "_number")
    shifted = numbered.selectExpr(
        group_col, "earlier AS later", "_number - 1 AS _number"
    )
    return pairs.unionByName(
        numbered.join(shifted, [group_col, "_number"]).drop("_number")
    )
