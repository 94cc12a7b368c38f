"""Validate, preview and update a published embedding table of (vertex, vector)."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, count, expr, size, when
from pyspark.sql.types import StringType

from stratavec.functions.vectors import (
    divide,
    dot,
    is_finite,
    is_valid_vector,
    is_valid_nonzero,
    is_zero,
    norm,
    l2_normalize,
    vector_sum,
    zeros,
)
from stratavec.operators.graph import neighbor_pairs, vertex_set
from stratavec.operators.joins import lookup_join
from stratavec.operators.sizing import materialize_if_expensive
from stratavec.workspace import materialize

PREVIEW_ROWS = 30


def filter_valid_vectors(embedding: DataFrame, dim: int) -> DataFrame:
    """Return the rows whose vector has exactly `dim` components, all finite."""
    return embedding.filter(is_valid_vector("vector", dim))


def filter_nonzero_vectors(embedding: DataFrame, dim: int) -> DataFrame:
    """Return the rows whose vector is valid and nonzero."""
    return embedding.filter(is_valid_nonzero("vector", dim))


def normalize_vectors(embedding: DataFrame, dim: int) -> DataFrame:
    """Return the valid, nonzero rows with `vector` replaced by its L2-normalized form, `unit`."""
    return (
        filter_nonzero_vectors(embedding, dim)
        .withColumn("unit", l2_normalize("vector"))
        .drop("vector")
    )


def preview_embeddings(embedding: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return (vertex, line) for the `num_rows` lowest vertex ids, formatted as 'id : v1,v2,...'."""
    first_rows = embedding.orderBy("vertex").limit(num_rows)
    return first_rows.select(
        "vertex", concat_ws(" : ", "vertex", _join_components("vector")).alias("line")
    )


def format_component(value: float) -> str:
    """Format `value` as its shortest round-trip string in JVM notation, e.g. 0.25, 1.0E7, 9.765625E-4.

    A cast to string is not enough because Java versions before 19 sometimes print more digits than needed.
    """
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    decimal_value = Decimal(repr(value)).normalize()
    first, *rest = decimal_value.as_tuple().digits
    return f"{'-' if value < 0 else ''}{first}.{''.join(map(str, rest)) or 0}E{decimal_value.adjusted()}"


@arrow_udf(StringType())
def _join_components(vectors: pa.Array) -> pa.Array:
    return pa.array(
        [",".join(map(format_component, vector)) for vector in vectors.to_pylist()],
        pa.string(),
    )


def audit_embedding(embedding: DataFrame, vertices: DataFrame, dim: int) -> DataFrame:
    """Return (vertex, status, norm) for every id in the graph or the embedding.

    The status is the first match among 'orphan', 'missing', 'wrong_width', 'non_finite', 'zero' and 'ok'.
    Vectors are validated before the join, so only their status and norm are shuffled.
    """
    status = (
        when(col("vector").isNull(), "missing")
        .when(size("vector") != dim, "wrong_width")
        .when(~is_finite("vector"), "non_finite")
        .when(is_zero("vector"), "zero")
        .otherwise("ok")
    )
    statuses = embedding.select(
        "vertex", status.alias("status"), norm("vector").alias("norm")
    )
    return statuses.join(
        vertices.selectExpr("vertex", "true AS in_graph"), "vertex", "full"
    ).selectExpr(
        "vertex",
        "IF(in_graph, coalesce(status, 'missing'), 'orphan') AS status",
        "IF(in_graph AND status IN ('ok', 'zero'), norm, NULL) AS norm",
    )


def diff_embeddings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two valid embeddings and return (vertex, change, cosine, vector).

    `change` is 'added', 'removed', 'same' or 'changed', and `vector` comes from `current`. `cosine` is the
    cosine similarity of the two vectors, or null if either is missing or all zero.
    """
    joined = previous.selectExpr("vertex", "vector AS former").join(
        current, "vertex", "full"
    )
    change_sql = """CASE WHEN former IS NULL THEN 'added' WHEN vector IS NULL THEN 'removed'
        WHEN former = vector THEN 'same' ELSE 'changed' END AS change"""
    unit_cols = {
        f"{name}_unit": when(~is_zero(name), l2_normalize(name))
        for name in ("former", "vector")
    }
    cosine = dot("former_unit", "vector_unit").alias("cosine")
    return joined.withColumns(unit_cols).select(
        "vertex", expr(change_sql), cosine, "vector"
    )


def infer_new_vectors(edges: DataFrame, embedding: DataFrame, dim: int) -> DataFrame:
    """Return (vertex, donors, vector) for the edge endpoints that lack a valid, nonzero vector.

    `vector` is the mean of the neighbours' valid, nonzero vectors, or all zero if there are none.
    Edges are filtered to these vertices before any vectors are joined. `edges` may contain duplicates.
    """
    nonzero = filter_nonzero_vectors(embedding, dim)
    edges = materialize_if_expensive(edges)
    missing_vertices = materialize(
        vertex_set(edges).join(nonzero, "vertex", "left_anti")
    )
    neighbors = lookup_join(
        neighbor_pairs(edges), missing_vertices, ["vertex"], "inner"
    )
    vectors = lookup_join(
        neighbors, nonzero.selectExpr("vertex AS neighbor", "vector"), ["neighbor"]
    )
    sums = vectors.groupBy("vertex").agg(
        count("vector").alias("donors"), vector_sum("vector", dim).alias("total")
    )
    mean = when(col("donors") > 0, divide("total", "donors")).otherwise(zeros(dim))
    return sums.select("vertex", "donors", mean.alias("vector"))


def _is_valid_update(dim: int) -> Column:
    return expr("vertex >= 0 IS TRUE") & (
        col("vector").isNull() | is_valid_vector("vector", dim)
    )


def valid_updates(updates: DataFrame, dim: int) -> DataFrame:
    """Return the (update_id, vertex, written_at, vector) rows with a valid id and a valid or null (delete) vector."""
    return updates.filter(_is_valid_update(dim))


def invalid_updates(updates: DataFrame, dim: int) -> DataFrame:
    """Return the updates that fail validation, with a `verdict` of 'bad_id' or 'damaged_vector'."""
    rejection_reason = expr("IF(vertex >= 0, 'damaged_vector', 'bad_id')")
    return updates.filter(~_is_valid_update(dim)).withColumn(
        "verdict", rejection_reason
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per vertex by `written_at`, breaking ties by highest `update_id`. Nulls rank lowest."""
    latest = expr("max(struct(written_at, update_id, vector)) AS winner")
    return updates.groupBy("vertex").agg(latest).select("vertex", "winner.*")
