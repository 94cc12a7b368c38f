"""PCA projection and run-to-run comparison of embeddings, based on their second moments.

The second moments form a dim x dim matrix aggregated from per-partition sums. A vertex's similarity statistics
over all other vertices are then quadratic forms of its own vector, which avoids a pairwise self-join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from stratavec.functions.arrays import to_matrix, to_numpy
from stratavec.workspace import materialize

# Correlation is treated as undefined for a series of cosine similarities with a variance below this.
MIN_VARIANCE = 1e-12

_TIE_DECIMALS = 9


class Moments(NamedTuple):
    """Count, mean and scatter matrix (summed outer products of deviations from the mean) of a set of points."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


def compute_moments(points: DataFrame, dim: int) -> Moments:
    """Compute the moments of a single vector column. A second, mean-centred pass keeps small variances accurate."""
    raw_moments = _sum_outer_products(points, np.zeros(dim))
    count = round(raw_moments[0, 0])
    mean = raw_moments[0, 1:] / max(count, 1)
    return Moments(count, mean, _sum_outer_products(points, mean)[1:, 1:])


def project_embedding(unit_vectors: DataFrame, dim: int) -> DataFrame:
    """Project (vertex, unit) rows onto the first two principal components, returning (vertex, x, y, residual).

    Vectors are mean-centred, x is the axis of greatest variance, and `residual` is the squared reconstruction error.
    Each axis is oriented so that its largest-magnitude component is positive; ties go to the lower index.
    """
    if dim < 2:
        raise ValueError(f"a map needs vectors of at least two components, got {dim}")
    unit_vectors = materialize(unit_vectors)
    _, mean, scatter = compute_moments(unit_vectors.select("unit"), dim)
    axes = np.linalg.eigh(scatter).eigenvectors[:, [-1, -2]]
    axes *= np.sign(axes[np.abs(axes).round(_TIE_DECIMALS).argmax(axis=0), [0, 1]])

    @arrow_udf("x double, y double, residual double")
    def project(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors) - mean
        coordinates = points @ axes
        residuals = np.square(points - coordinates @ axes.T).sum(axis=1)
        return pa.StructArray.from_arrays(
            [*coordinates.T, residuals], ["x", "y", "residual"]
        )

    return unit_vectors.withColumn("place", project("unit")).select("vertex", "place.*")


def compare_embeddings(
    first: DataFrame, second: DataFrame, dims: tuple[int, int]
) -> DataFrame:
    """Return (vertex, found_in, stability) for two runs' (vertex, unit) rows, whose axes and `dims` may differ.

    `stability` is the correlation, between the runs, of a vertex's cosine similarities to all other shared vertices.
    It is null unless `found_in` is "both", at least two other vertices are shared, and both series vary.
    """
    joined = materialize(
        first.toDF("vertex", "first").join(
            second.toDF("vertex", "second"), "vertex", "full"
        )
    )
    shared = joined.dropna().selectExpr("vertex", "first || second AS unit")
    count, mean, scatter = compute_moments(shared.select("unit"), sum(dims))
    num_others = max(count - 1, 1)
    first_cols = slice(dims[0])
    second_cols = slice(dims[0], None)

    @arrow_udf("double")
    def compute_stability(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        # Summed over one run's columns, this is a vertex's self-similarity minus its mean similarity.
        # It is used to exclude the self-similarity from the covariance.
        self_terms = matrix * (matrix - mean)

        def covariance(left: slice, right: slice) -> np.ndarray:
            total = (matrix[:, left] @ scatter[left, right] * matrix[:, right]).sum(
                axis=1
            )
            return (
                total
                - self_terms[:, left].sum(axis=1)
                * self_terms[:, right].sum(axis=1)
                * count
                / num_others
            ) / num_others

        variances = np.array(
            [covariance(first_cols, first_cols), covariance(second_cols, second_cols)]
        )
        correlations = covariance(first_cols, second_cols) / np.sqrt(
            variances.clip(min=MIN_VARIANCE).prod(axis=0)
        )
        return pa.array(
            correlations.clip(-1, 1),
            mask=(variances.min(axis=0) < MIN_VARIANCE) | (num_others < 2),
        )

    unmatched = joined.filter("first IS NULL OR second IS NULL")
    compared = shared.select(
        "vertex",
        lit("both").alias("found_in"),
        compute_stability("unit").alias("stability"),
    )
    return compared.union(
        unmatched.selectExpr("vertex", "IF(first IS NULL, 'second', 'first')", "NULL")
    )


def _sum_outer_products(points: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Sum the outer products of (1, point - origin) over all points."""
    matrix_dim = len(origin) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((matrix_dim, matrix_dim))
        for batch in batches:
            rows = np.column_stack([np.ones(len(batch)), to_matrix(batch[0]) - origin])
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    sums = (
        points.mapInArrow(sum_partition, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    return np.bincount(
        to_numpy(sums[0]), to_numpy(sums[1]), matrix_dim * matrix_dim
    ).reshape(matrix_dim, matrix_dim)
