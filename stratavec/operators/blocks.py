"""Build blocks from trained vectors, and merge the blocks of all levels into one vector per vertex.

A block is one level's slice of a vertex's vector: a row of (depth, vertex, vector).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, count, expr

from stratavec.functions.vectors import is_valid_vector, vector_sum, zeros
from stratavec.operators.corpus import model_keys
from stratavec.operators.levels import Level, filter_by_levels, level_value, total_width
from stratavec.options import require_choice


def filter_valid_blocks(blocks: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return the blocks that belong to a level, match its dimension and are finite. Duplicates are kept."""
    return filter_by_levels(blocks, levels).filter(
        is_valid_vector("vector", level_value(levels, "dim"))
    )


def handle_missing_vectors(df: DataFrame, dim: int | Column, missing: str) -> DataFrame:
    """Apply the `missing` policy to rows with a null `vector`: fill with "zero", "drop" them or raise an "error"."""
    require_choice("missing", missing, ("zero", "drop", "error"))
    if missing == "drop":
        return df.filter("vector IS NOT NULL")
    error_expr = expr(
        "raise_error(concat('no vector was learned for vertex ', vertex))"
    )
    return df.withColumn(
        "vector", coalesce("vector", zeros(dim) if missing == "zero" else error_expr)
    )


def join_trained_vectors(df: DataFrame, trained_vectors: DataFrame) -> DataFrame:
    """Left join each vertex's newly trained `vector`. It is shuffled as float32, the precision of its model."""
    float_vectors = trained_vectors.selectExpr(
        "vertex", "CAST(vector AS array<float>) AS vector"
    )
    return df.join(float_vectors, "vertex", "left").withColumn(
        "vector", expr("CAST(vector AS array<double>)")
    )


def lookup_vectors(
    labels: DataFrame,
    trained_vectors: DataFrame,
    dim: int | Column,
    missing: str = "zero",
) -> DataFrame:
    """Join each label to the vector from its own region's model, and add a `found` flag.

    `trained_vectors` has (region_id, vertex, vector) rows and may contain duplicates. Invalid vectors count as missing.
    """
    keys = [*model_keys(labels), "vertex"]
    valid_vectors = (
        trained_vectors.filter(is_valid_vector("vector", dim))
        .select(*keys, "vector")
        .dropDuplicates(keys)
    )
    joined = labels.join(valid_vectors, keys, "left").selectExpr(
        *labels.columns, "vector IS NOT NULL AS found", "vector"
    )
    return handle_missing_vectors(joined, dim, missing)


def zero_vectors(labels: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return an all-zero block for every member of a level flagged as having too few dimensions to train."""
    zero_levels = [level for level in levels if level.zero_vector]
    return filter_by_levels(labels, zero_levels).select(
        "depth", "vertex", zeros(level_value(zero_levels, "dim")).alias("vector")
    )


def pad_vectors(df: DataFrame, left: int | Column, right: int | Column) -> DataFrame:
    """Pad each `vector` with `left` leading zeros and `right` trailing zeros."""
    return df.withColumn("vector", concat(zeros(left), "vector", zeros(right)))


def pad_blocks(blocks: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Pad each block to the full vector width, with zeros in the positions of all other levels."""
    offset = level_value(levels, "dim_offset")
    return pad_vectors(
        blocks, offset, total_width(levels) - offset - level_value(levels, "dim")
    )


def sum_vectors(embeddings: Sequence[DataFrame], dim: int) -> DataFrame:
    """Sum each vertex's vectors into (vertex, vector_count, vector). A length other than `dim` raises an error."""
    all_vectors = reduce(
        DataFrame.union,
        (embedding.select("vertex", "vector") for embedding in embeddings),
    )
    error_sql = (
        f"raise_error(concat('a vector of vertex ', vertex, ' is not {dim} wide'))"
    )
    validated = all_vectors.filter(f"IF(array_size(vector) = {dim}, true, {error_sql})")
    return validated.groupBy("vertex").agg(
        count("*").alias("vector_count"), vector_sum("vector", dim).alias("vector")
    )


def merge_levels(blocks: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Concatenate each vertex's blocks into (vertex, vector), shallowest first, with zeros for missing blocks.

    This is equivalent to summing the padded blocks, but avoids shuffling the padding. Duplicate blocks count once.
    """
    slices = [
        coalesce(
            expr(f"first(IF(depth = {level.depth}, vector, NULL), true)"),
            zeros(level.dim),
        )
        for level in levels
    ]
    return blocks.groupBy("vertex").agg(concat(zeros(0), *slices).alias("vector"))
