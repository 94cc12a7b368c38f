"""Pack document pieces into as few fixed-length training sequences as possible, without splitting them further.

A bin packing plan for the whole corpus is computed from the histogram of piece lengths. Each piece then looks up the
slot that the plan assigns to the n-th piece of its length. The size of the plan depends only on the capacity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when, xxhash64

from stratavec.llm.bin_plans import BinPattern, plan_bins
from stratavec.llm.positions import count_cells, add_group_positions
from stratavec.llm.records import nest_rows, unnest_rows
from stratavec.options import DEFAULT_SEED, require_positive_ints
from stratavec.workspace import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `sequence_id` and `offset` to every (doc_id, piece, length) row, replacing existing columns of those names.

    Sets of up to three pieces that provably belong to an optimal packing are fixed first, and the remainder is
    packed with best-fit decreasing. Sequences are numbered from 0 and filled without gaps. Pieces of equal length are
    assigned to slots in a random order determined by `seed`, and each duplicate row gets its own slot. Both columns
    are null for rows whose length is null or not between 1 and `capacity`. Empty input returns an empty DataFrame.
    """
    require_positive_ints(capacity=capacity)
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    rows = materialize(
        nest_rows(pieces, length=length, draw=xxhash64(lit(seed), "doc_id", "piece"))
    )
    bucket_counts = count_cells(rows, ["length"])
    histogram = dict(
        bucket_counts.filter("length > 0").groupBy("length").sum("count").collect()
    )
    slot_ranges = pieces.sparkSession.createDataFrame(
        _pattern_slot_ranges(plan_bins(histogram, capacity))
    )

    join_condition = expr(
        "length = size AND position >= first_seat AND position < first_seat + bins * copies"
    )
    assigned = add_group_positions(rows, bucket_counts, ["length"]).join(
        broadcast(slot_ranges), join_condition, "left"
    )
    packed = assigned.selectExpr(
        "row",
        "first_sequence + (position - first_seat) DIV copies AS sequence_id",
        "first_offset + (position - first_seat) % copies * size AS offset",
    )
    return unnest_rows(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build (sequence_id, length, ids, pieces) training rows from packed pieces that have an `ids` column.

    `pieces` lists (offset, doc_id, piece) in order, for attention masks and for tracing tokens to their document.
    """
    grouped = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    sequences = grouped.agg(
        F.sum("length").alias("length"),
        expr(
            "sort_array(collect_list(struct(struct(offset, doc_id, piece) AS place, ids))) AS parts"
        ),
    )
    concat_ids_sql = (
        "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", "length", concat_ids_sql, "parts.place AS pieces"
    )


def _pattern_slot_ranges(patterns: Sequence[BinPattern]) -> pa.Table:
    """Return one slot range per size in each pattern. Slots of one size are numbered consecutively across patterns."""
    ranges = []
    slot_counts = Counter()
    sequence_id = 0
    for num_bins, items in patterns:
        offset = 0
        for size, copies in items:
            ranges.append(
                (size, slot_counts[size], num_bins, copies, sequence_id, offset)
            )
            slot_counts[size] += num_bins * copies
            offset += size * copies
        sequence_id += num_bins
    column_names = [
        "size",
        "first_seat",
        "bins",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(ranges, np.int64).reshape(-1, len(column_names)).T), column_names
    )
