"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, documents occupy consecutive intervals whose lengths are their expected copy counts. All intervals
are shifted by one random offset, and a document is sampled once for each integer that falls in its interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stratavec.llm.positions import count_cells, add_group_positions
from stratavec.llm.records import nest_rows, text_or_empty, unnest_rows
from stratavec.operators.ranking import add_row_numbers
from stratavec.options import DEFAULT_SEED, require_positive
from stratavec.workspace import materialize

# Fixed-point scale for expected copy counts, so that their sums are exact in any order.
_UNITS_PER_COPY = 10**12


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning the `cycle` weights round-robin to sources in code point order, nulls last."""
    sources = add_row_numbers(
        documents.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: float = 1.0,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add or overwrite `size`, `source_size`, `target` and `copies` on every (doc_id, source, text) row.

    A budget of `volume` times the total document size is allocated in proportion to `weights` (source, weight). Each
    target is capped at `max_repeats` times its source's size; the excess is redistributed to the other sources by
    weight, or dropped if all are capped. `size` defaults to `word_count`, and null or negative sizes count as 0.

    Each document gets target / source_size copies, rounded up or down. Documents are sorted by size, with ties
    shuffled by `seed`, so a source's sampled size differs from its target by less than its largest document.
    Null is treated as a regular source. A source with no positive weight or zero total size gets no copies. Each row
    is a separate document, even if its id is null or duplicated; the order of rows with the same id and size is
    nondeterministic. Long texts are never split. Empty input returns an empty DataFrame.
    """
    sampled = _sample_copy_counts(documents, weights, volume, max_repeats, size, seed)
    return unnest_rows(sampled, "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: float = 1.0,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mixed dataset, with each row repeated unchanged according to its `copies` from `plan_mix`."""
    sampled = _sample_copy_counts(documents, weights, volume, max_repeats, size, seed)
    return unnest_rows(
        sampled.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _sample_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    volume: float,
    max_repeats: float,
    size: Column | None,
    seed: int,
) -> DataFrame:
    require_positive(volume=volume, max_repeats=max_repeats)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source"))
    size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    rows = nest_rows(
        documents, pool=source_key, size=size, draw=xxhash64(lit(seed), "doc_id")
    )
    cell_counts = count_cells(rows, ["pool", "size"])

    source_sizes = cell_counts.groupBy("pool").agg(
        expr("sum(size * count) AS source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key.alias("pool"))
        .agg(expr("double(max(weight)) AS weight"))
    )
    targets = _with_target_sizes(
        materialize(
            source_sizes.join(source_weights, "pool", "left").fillna(0, "weight")
        ),
        volume,
        max_repeats,
    )
    rate_sql = f"nvl(try_divide(target, source_size), 0) * {_UNITS_PER_COPY}"
    strata = cell_counts.groupBy("pool", "size").agg(
        expr("CAST(sum(count) AS decimal(15)) AS documents")
    )
    strata = strata.join(
        targets.withColumn("expected", expr(f"CAST({rate_sql} AS decimal(20))")), "pool"
    )

    interval_length = col("documents") * col("expected")
    offset = pmod(xxhash64(lit(seed), lit("offset"), "pool"), lit(_UNITS_PER_COPY))
    interval_start = (
        offset
        + F.sum(interval_length).over(Window.partitionBy("pool").orderBy("size"))
        - interval_length
    )
    with_positions = add_group_positions(
        rows,
        cell_counts.join(strata.withColumn("start", interval_start), ["pool", "size"]),
        ["pool", "size"],
    )
    boundary_sql = f"(start + ({{}}) * expected) DIV {_UNITS_PER_COPY}"
    return with_positions.withColumn(
        "copies",
        expr(
            f"{boundary_sql.format('position + 1')} - {boundary_sql.format('position')}"
        ),
    )


def _with_target_sizes(
    sources: DataFrame, volume: float, max_repeats: float
) -> DataFrame:
    """Add `target` by water-filling: raise the size per unit weight until uncapped sources use the remaining budget."""
    size_cap = col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, size_cap).otherwise(0)
        )
        [next_size_per_weight] = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * size_per_weight, size_cap)
            )
        size_per_weight = next_size_per_weight
