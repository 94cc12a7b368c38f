"""Align independently trained region models into a shared embedding space.

Skip-gram determines a model only up to a rotation. Two kinds of anchor pair constrain the relative orientation
of models: a vertex that appears in two models, and a cut edge, whose endpoints should be close. Each region
gets the rotation that best satisfies both (generalised orthogonal Procrustes). Norms and angles within a
region are preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
)

from stratavec.functions.arrays import from_matrix, find_run_starts, to_matrix, to_numpy
from stratavec.functions.draws import double_literal
from stratavec.functions.vectors import divide, dot, norm, vector_sum
from stratavec.operators.buckets import (
    BUCKET_KEY,
    replicate_to_bucket_keys,
    assign_bucket_keys,
    add_salt_offsets,
)
from stratavec.operators.components import connected_components
from stratavec.operators.embeddings import filter_valid_vectors, normalize_vectors
from stratavec.operators.graph import edge_endpoints
from stratavec.operators.joins import (
    find_hot_keys,
    lookup_join,
    join_endpoints,
    with_group_totals,
)
from stratavec.operators.regions import cut_edges, label_edges
from stratavec.operators.shared_vectors import receive_vectors, share_vectors
from stratavec.workspace import (
    drop_materialized,
    materialize,
    materialize_bucketed,
    row_count,
    scratch_scope,
)

# Regularization weight that keeps a region near its current rotation where the anchors constrain it weakly.
INERTIA = 0.3
# Iteration stops when no new region is reached and agreement with the anchors improves by less than this fraction.
MIN_GAIN = 0.02
# Number of vectors multiplied by one replica of their region's rotation matrix.
ROTATION_BLOCK_ROWS = 50_000
# A task flushes its partial sums once they hold this many elements.
SUM_COMPONENTS = 2**24

_MATRICES_PER_BATCH = 256


def align_region_vectors(
    trained_vectors: DataFrame, labels: DataFrame, edges: DataFrame, dim: int
) -> DataFrame:
    """Return (vertex, region_id, aligned, vector) for each label with a valid vector in its own region's model.

    The region with the most anchor pairs is the reference and is not rotated. In regions that no chain of
    anchors connects to it, `aligned` is false and the vector is unchanged.
    """
    trained_vectors = _materialize_with_ids(
        filter_valid_vectors(trained_vectors, dim)
        .select("region_id", "vertex", "vector")
        .distinct()
    )
    members = trained_vectors.drop("id").join(labels, ["region_id", "vertex"])
    unit_vectors = normalize_vectors(trained_vectors, dim)
    anchors = materialize(_build_anchor_pairs(unit_vectors.drop("unit"), labels, edges))
    if not row_count(anchors):
        return members.selectExpr("vertex", "region_id", "false AS aligned", "vector")
    anchor_counts = (
        anchors.selectExpr("explode(array(one, other)) AS region_id")
        .groupBy("region_id")
        .count()
    )
    reference_region = anchor_counts.orderBy(desc("count"), "region_id").limit(1)
    return _apply_rotations(
        members, _fit_rotations(anchors, unit_vectors, reference_region, dim), dim
    )


def merge_region_models(models: DataFrame, dim: int) -> DataFrame:
    """Merge the models of overlapping regions into (vertex, space_id, models, agreement, vector), one row per vertex.

    Regions connected through shared vertices are rotated into the space of the largest one (ties go to the larger
    id), whose id becomes the `space_id`. Vectors are comparable only within a space. A region that shares fewer
    than `dim` vertices is aligned only in the subspace that they span.

    `vector` is the mean of the vertex's rotated unit vectors, so it is independent of model scale. Its norm is the
    `agreement`, which is 1 if all its `models` give the same direction. Invalid and all-zero vectors are ignored, and
    duplicate (region_id, vertex, vector) rows count once.
    """
    largest_region = expr("max_by(region_id, struct(size, region_id))")
    with scratch_scope() as keep:
        unit_vectors = _materialize_with_ids(
            normalize_vectors(
                models.select("region_id", "vertex", "vector"), dim
            ).distinct()
        )
        region_sizes = materialize(
            unit_vectors.groupBy("region_id").agg(count("*").alias("size"))
        )
        # Anchor each model to the largest one containing the vertex, so a hub yields one row per model, not per pair.
        vector_ids = unit_vectors.drop("unit")
        with_sizes = lookup_join(vector_ids, region_sizes, ["region_id"], "inner")
        primary_regions = with_sizes.groupBy("vertex").agg(
            largest_region.alias("region_id"), count("*").alias("models")
        )
        shared_vertices = vector_ids.join(
            primary_regions.filter("models > 1"), ["region_id", "vertex"], "semi"
        )
        anchors = materialize(_shared_vertex_anchors(shared_vertices, vector_ids))

        region_edges = anchors.selectExpr("one AS src", "other AS dst").distinct()
        components = connected_components(
            region_sizes.selectExpr("region_id AS vertex"), region_edges
        )
        components = region_sizes.join(
            components.withColumnRenamed("vertex", "region_id"), "region_id"
        )
        spaces = with_group_totals(
            components, ["component"], largest_region.alias("space_id")
        )
        spaces = materialize(spaces.select("region_id", "space_id"))

        rotations = _fit_rotations(
            anchors, unit_vectors, spaces.filter("region_id = space_id"), dim
        )
        rotated = _apply_rotations(
            unit_vectors.drop("id").withColumnRenamed("unit", "vector"), rotations, dim
        )
        by_vertex = lookup_join(rotated, spaces, ["region_id"], "inner").groupBy(
            "vertex", "space_id"
        )
        pooled = by_vertex.agg(
            count("*").alias("models"), vector_sum("vector", dim).alias("total")
        )
        agreement = least(norm("total") / col("models"), lit(1.0)).alias("agreement")
        return keep(
            pooled.select(
                "vertex",
                "space_id",
                "models",
                agreement,
                divide("total", "models").alias("vector"),
            )
        )


def _materialize_with_ids(vectors: DataFrame) -> DataFrame:
    """Add a surrogate `id` and materialize, so anchor pairs can reference vectors without including them."""
    return materialize(vectors.withColumn("id", monotonically_increasing_id()))


def _shared_vertex_anchors(primary_ids: DataFrame, vector_ids: DataFrame) -> DataFrame:
    """Build anchors that pair each vertex's vector in `primary_ids` with its vectors in other models."""
    joined = lookup_join(
        vector_ids,
        primary_ids.selectExpr("vertex", "region_id AS one", "id AS one_id"),
        ["vertex"],
        "inner",
    )
    return joined.filter("one != region_id").selectExpr(
        "one", "region_id AS other", "1D AS weight", "one_id", "id AS other_id"
    )


def _build_anchor_pairs(
    vector_ids: DataFrame, labels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return (one, other, weight, one_id, other_id) for pairs of vectors in two regions that should align."""
    primary_ids = materialize(vector_ids.join(labels, ["region_id", "vertex"]))
    # Down-weight each edge by its endpoints' cut-edge degrees so that hubs do not dominate the rotation.
    cross_region_edges = materialize(
        cut_edges(label_edges(edges, labels)).select("src", "dst")
    )
    endpoints = primary_ids.join(
        edge_endpoints(cross_region_edges).groupBy("vertex").count(), "vertex"
    )
    edge_anchors = join_endpoints(cross_region_edges, endpoints, "inner").selectExpr(
        "src_region_id",
        "dst_region_id",
        "1 / sqrt(double(src_count) * dst_count)",
        "src_id",
        "dst_id",
    )
    return _shared_vertex_anchors(primary_ids, vector_ids).union(edge_anchors)


def _cross_covariances(anchors: DataFrame, unit_vectors: DataFrame) -> DataFrame:
    """Return (region_id, other, x): weighted sums of the outer products of `other`'s unit vectors with the region's.

    Range partitioning keeps a small region pair in one task and spreads a large pair over many, each emitting a row.
    Most pairs have few anchors, so `x` holds the factors when they are smaller than the sum; see `_decode_covariance`.
    """

    def compute_covariances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, matrix, indices = receive_vectors(batches, ["low_id", "high_id"])
        if not rows.num_rows:
            return
        low, high, weights = (
            to_numpy(rows[name]) for name in ("low", "high", "weight")
        )
        order = np.lexsort([high, low])
        runs = np.split(order, find_run_starts(low[order], high[order])[1:])
        for start in range(0, len(runs), _MATRICES_PER_BATCH):
            chunk = runs[start : start + _MATRICES_PER_BATCH]
            factors = (
                (
                    matrix[indices["high_id"][run]].T * weights[run],
                    matrix[indices["low_id"][run]],
                )
                for run in chunk
            )
            forward, reverse = zip(*starmap(_encode_covariance_pair, factors))
            first_rows = [run[0] for run in chunk]
            for region_ids, other_ids, covariances in (low, high, forward), (
                high,
                low,
                reverse,
            ):
                yield pa.record_batch(
                    [
                        region_ids[first_rows],
                        other_ids[first_rows],
                        pa.array(covariances),
                    ],
                    ["region_id", "other", "x"],
                )

    canonical_anchors = anchors.selectExpr(
        "bigint(least(one, other)) AS low",
        "bigint(greatest(one, other)) AS high",
        "IF(one < other, one_id, other_id) AS low_id",
        "IF(one < other, other_id, one_id) AS high_id",
        "weight",
    )
    vectors_by_id = unit_vectors.selectExpr("id AS vertex", "unit")
    with_vectors = share_vectors(
        canonical_anchors,
        vectors_by_id,
        ["low_id", "high_id"],
        ["low", "high", "low_id", "high_id"],
    )
    return with_vectors.mapInArrow(
        compute_covariances, "region_id bigint, other bigint, x array<double>"
    )


def _encode_covariance_pair(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `left @ right` and its transpose, flattened, or the two factors of each if that is more compact."""
    if 2 * len(right) < len(left):
        return np.vstack([left.T, right]).ravel(), np.vstack([right, left.T]).ravel()
    covariance = left @ right
    return covariance.ravel(), covariance.T.ravel()


def _decode_covariance(encoded: np.ndarray, dim: int) -> np.ndarray:
    """Reconstruct the square matrix from one output of `_encode_covariance_pair`."""
    rows = encoded.reshape(-1, dim)
    return (
        rows if len(rows) == dim else rows[: len(rows) // 2].T @ rows[len(rows) // 2 :]
    )


def _store_covariances(
    anchors: DataFrame, unit_vectors: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cross-covariances bucketed by `other`, and the salt ranges of highly connected regions.

    Bucketing means that each iteration shuffles only the rotations.
    """
    region_pairs = anchors.selectExpr(
        "stack(2, one, other, other, one) AS (region_id, other)"
    ).distinct()
    hot_keys = find_hot_keys(region_pairs, ["other"])
    salt_ranges = None if hot_keys is None else materialize(add_salt_offsets(hot_keys))
    # Each bucket emits a partial sum for every region it contributes to, so use no more buckets than cores.
    num_buckets = anchors.sparkSession.sparkContext.defaultParallelism
    keyed = assign_bucket_keys(
        _cross_covariances(anchors, unit_vectors), "other", salt_ranges, by="region_id"
    ).drop("other")
    return (
        materialize_bucketed(
            keyed.repartition(num_buckets, BUCKET_KEY), BUCKET_KEY, num_buckets
        ),
        salt_ranges,
    )


def _fit_rotations(
    anchors: DataFrame, unit_vectors: DataFrame, reference_regions: DataFrame, dim: int
) -> DataFrame:
    """Fit rotations iteratively and return (region_id, rotation).

    Each iteration fits every region except `reference_regions` to its neighbours that already have a rotation.
    """
    covariances, salt_ranges = _store_covariances(anchors, unit_vectors)
    identity = (
        f"transform(sequence(0, {dim * dim - 1}), i -> double(i % {dim + 1} = 0))"
    )
    rotations = fixed_rotations = materialize(
        reference_regions.selectExpr(
            "region_id", f"{identity} AS rotation", "0D AS agreement"
        )
    )

    @arrow_udf("array<double>")
    def nearest_rotation(totals: pa.Array) -> pa.Array:
        u, _, vt = np.linalg.svd(to_matrix(totals).reshape(-1, dim, dim))
        return from_matrix((u @ vt).reshape(len(totals), -1))

    regularized = expr(
        f"zip_with(total, coalesce(rotation, {identity}), (pull, now) -> pull + {double_literal(INERTIA)} * now)"
    )
    num_aligned, agreement = 1, 0.0
    while True:
        neighbor_rotations = replicate_to_bucket_keys(
            rotations.selectExpr("bigint(region_id) AS other", "rotation AS y"),
            "other",
            salt_ranges,
        )
        joined = covariances.join(neighbor_rotations.hint("shuffle_hash"), BUCKET_KEY)
        totals = _sum_products(joined, ["region_id"], dim).join(
            fixed_rotations, "region_id", "left_anti"
        )
        updated = totals.join(rotations, "region_id", "left").withColumn(
            "rotation", nearest_rotation(regularized)
        )
        updated = materialize(
            fixed_rotations.union(
                updated.select("region_id", "rotation", dot("total", "rotation"))
            )
        )
        drop_materialized(None if rotations is fixed_rotations else rotations)
        rotations = updated
        stop_threshold = num_aligned, agreement + MIN_GAIN * abs(agreement)
        num_aligned, agreement = rotations.agg(count("*"), F.sum("agreement")).first()
        if (num_aligned, agreement) <= stop_threshold:
            return rotations.drop("agreement")


def _sum_products(rows: DataFrame, keys: list[str], dim: int) -> DataFrame:
    """Sum x' y per key into `total`, where `x` is an encoded covariance and `y` a flattened matrix with `dim` columns.

    Rows are pre-aggregated map-side, so each key is shuffled about once per task.
    """
    schema = ", ".join([*(f"{key} bigint" for key in keys), "total array<double>"])

    def to_record_batch(key: tuple[int, ...], total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [*([value] for value in key), from_matrix(total.reshape(1, -1))],
            [*keys, "total"],
        )

    def iter_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
        for batch in batches:
            key_columns, x, y = (
                [to_numpy(batch[key]) for key in keys],
                to_numpy(batch["x"]),
                to_matrix(batch["y"]),
            )
            for start, end in pairwise([*find_run_starts(*key_columns), len(x)]):
                key = tuple(int(column[start]) for column in key_columns)
                yield key, np.vstack(
                    [_decode_covariance(encoded, dim) for encoded in x[start:end]]
                ).T @ y[start:end].reshape(-1, dim)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, ...], np.ndarray] = {}
        for key, product in iter_products(batches):
            sums[key] = sums.get(key, 0) + product
            if len(sums) * dim * dim >= SUM_COMPONENTS:
                yield from starmap(to_record_batch, sums.items())
                sums = {}
        yield from starmap(to_record_batch, sums.items())

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(to_matrix(batch["total"]).sum(axis=0) for batch in batches)
        yield to_record_batch(tuple(part.as_py() for part in key), total)

    partial_sums = rows.select(*keys, "x", "y").mapInArrow(compute_partial_sums, schema)
    return partial_sums.groupBy(*keys).applyInArrow(merge_partial_sums, schema)


def _apply_rotations(members: DataFrame, rotations: DataFrame, dim: int) -> DataFrame:
    """Rotate vectors in blocks, so that each rotation matrix is shuffled once per block rather than per vertex."""

    def rotate_block(vectors: pa.Table, rotation: pa.Table) -> pa.Table:
        matrix = to_numpy(vectors["vector"].combine_chunks().flatten()).reshape(-1, dim)
        if rotation.num_rows:
            matrix = matrix @ to_matrix(rotation["rotation"]).reshape(dim, dim)
        aligned = np.full(len(matrix), rotation.num_rows > 0)
        id_columns = {name: vectors[name] for name in ("vertex", "region_id")}
        return pa.table(
            {**id_columns, "aligned": aligned, "vector": from_matrix(matrix)}
        )

    block_counts = materialize(
        members.groupBy("region_id").agg(
            expr(f"ceil(count(*) / {ROTATION_BLOCK_ROWS}) AS blocks")
        )
    )
    vectors = lookup_join(members, block_counts, ["region_id"], "inner").selectExpr(
        "*", "pmod(xxhash64(vertex), blocks) AS block"
    )
    replicated_rotations = rotations.join(block_counts, "region_id").selectExpr(
        "region_id AS region", "rotation", "explode(sequence(0L, blocks - 1)) AS copy"
    )
    cogrouped = vectors.groupBy("region_id", "block").cogroup(
        replicated_rotations.groupBy("region", "copy")
    )
    return cogrouped.applyInArrow(
        rotate_block,
        "vertex bigint, region_id bigint, aligned boolean, vector array<double>",
    )
