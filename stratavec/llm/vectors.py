"""Read embedding tables whose vectors may be null, invalid or of different dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when

from stratavec.functions.arrays import to_numpy
from stratavec.functions.vectors import is_finite


def clean_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate (vec_id, embedding) rows into one (vec_id, vector) row per non-null id.

    Vectors with a null or non-finite element become null. If an id has several vectors, the greatest is kept.
    """
    is_valid = (array_size("embedding") == 0) | is_finite(
        "CAST(embedding AS array<double>)"
    )
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), when(is_valid, col("embedding")).alias("vector")
    )
    return (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def max_vector_width(vectors: DataFrame) -> int:
    """Return the largest dimension in the `vector` column, with a minimum of 1."""
    return vectors.select(F.max(array_size("vector"))).first()[0] or 1


def to_padded_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert non-null vectors to a matrix, right-padding shorter vectors with zeros."""
    matrix = np.zeros((len(column), width), dtype)
    matrix[np.arange(width) < to_numpy(pc.list_value_length(column))[:, None]] = (
        to_numpy(pc.list_flatten(column))
    )
    return matrix


def to_unit_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalise non-zero vectors. Dividing by the largest absolute element first prevents overflow."""
    matrix = to_padded_matrix(column, width)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
