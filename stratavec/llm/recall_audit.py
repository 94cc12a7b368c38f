"""Estimate a neighbour graph's recall against a ground truth whose size does not grow with the table.

One source of ground truth is a brute-force search for a sample of vectors. In sparse graphs this yields too few links,
so the other is synthetic neighbours: vectors generated right at the similarity threshold of a real "host" vector,
which the search is expected to retrieve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stratavec.functions.arrays import from_matrix, to_numpy
from stratavec.functions.draws import seeded_hash
from stratavec.llm.vectors import to_unit_matrix
from stratavec.workspace import materialize

# If fewer sampled vectors than this have links, recall on the synthetic neighbours must also meet the target.
MIN_LINKED_SAMPLES = 200
# Cap on synthetic vectors as a fraction of the table, so they do not displace real vectors in the search.
MAX_SYNTHETIC_FRACTION = 0.1

_COSINES_PER_BATCH = 1 << 21
_LINK_SCHEMA = "vertex bigint, dst bigint"


class RecallMetrics(NamedTuple):
    """Mean recall of the `sampled` vectors, and the fraction of synthetic (`planted`) vectors that retrieve their host.

    Either is None if there is nothing to measure. `linked` is the number of sampled vectors that have links.
    """

    sampled: float | None
    planted: float | None
    linked: int

    def reaches(self, target: float) -> bool:
        recalls = (
            [self.sampled]
            if self.linked >= MIN_LINKED_SAMPLES
            else [self.sampled, self.planted]
        )
        return all(recall is None or recall >= target for recall in recalls)


def generate_synthetic_neighbors(
    vectors: DataFrame, width: int, count: int, cosine: float, seed: int
) -> DataFrame:
    """Return (vertex, vector, host): a vector with an unused id at `cosine` to each of up to `count` random hosts."""
    hosts = _sample_vectors(
        vectors,
        min(count, int(MAX_SYNTHETIC_FRACTION * vectors.count())),
        seed,
        "hosts",
    )
    rng = np.random.default_rng(seed % 2**64)
    unit_vectors = to_unit_matrix(hosts["vector"], width)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-9)
    ids = rng.integers(-(2**63), 2**63, len(hosts))
    neighbors = from_matrix(
        cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
    )
    colliding_ids = [
        row.vertex
        for row in vectors.select("vertex")
        .filter(col("vertex").isin(ids.tolist()))
        .collect()
    ]
    synthetic = pa.table({"vertex": ids, "vector": neighbors, "host": hosts["vertex"]})
    return vectors.sparkSession.createDataFrame(
        synthetic.filter(~np.isin(ids, colliding_ids))
    )


def sample_exact_links(
    vectors: DataFrame, width: int, count: int, threshold: float, seed: int
) -> DataFrame:
    """Materialize all (vertex, dst) links of `count` random vectors using a single brute-force scan of the table."""
    queries = _sample_vectors(vectors, count, seed, "audit")
    query_ids = to_numpy(queries["vertex"])
    query_matrix = to_unit_matrix(queries["vector"], width)
    chunk_size = max(_COSINES_PER_BATCH // count, 1)

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_ids = to_numpy(batch["vertex"])
            matrix = to_unit_matrix(batch["vector"], width)
            for start in range(0, len(batch), chunk_size):
                rows, columns = np.nonzero(
                    matrix[start : start + chunk_size] @ query_matrix.T >= threshold
                )
                yield pa.record_batch(
                    {"vertex": query_ids[columns], "dst": batch_ids[start + rows]}
                )

    return materialize(
        vectors.select("vertex", "vector")
        .mapInArrow(find_links, _LINK_SCHEMA)
        .filter("vertex != dst")
    )


def measure_recall(
    neighbor_lists: DataFrame,
    dense_vertices: DataFrame,
    exact_links: DataFrame,
    synthetic: DataFrame,
) -> RecallMetrics:
    """Compute the recall of `neighbor_lists` on `exact_links` and `synthetic` neighbours, excluding `dense_vertices`."""
    ground_truth = exact_links.selectExpr("vertex", "dst", "false AS planted").union(
        synthetic.selectExpr("vertex", "host", "true")
    )
    expected = ground_truth.join(dense_vertices, "vertex", "left_anti").join(
        dense_vertices.toDF("dst"), "dst", "left_anti"
    )
    joined = expected.join(
        neighbor_lists.selectExpr("vertex", "entries.dst AS listed"), "vertex", "left"
    )
    vertex_recall = joined.groupBy("vertex", "planted").agg(
        expr("avg(int(array_contains(listed, dst) IS TRUE)) AS share")
    )
    mean_exprs = (
        "avg(share) FILTER (WHERE NOT planted)",
        "avg(share) FILTER (WHERE planted)",
    )
    return RecallMetrics(
        *vertex_recall.selectExpr(*mean_exprs, "count_if(NOT planted)").first()
    )


def _sample_vectors(vectors: DataFrame, count: int, seed: int, salt: str) -> pa.Table:
    return (
        vectors.select("vertex", "vector")
        .orderBy(expr(seeded_hash(seed, salt, "vertex")))
        .limit(count)
        .toArrow()
    )
