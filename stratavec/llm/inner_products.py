"""Exact top-k inner product search with norm and partial-sum pruning (based on LEMP, 2015, and FEXIPRO, 2017).

Candidates are scanned in descending norm order, so a query terminates early once the product of the two norms falls
below its k-th best score. Until then, most pairs are pruned by an upper bound: the partial inner product over the
leading components in the candidates' SVD basis, plus the Cauchy-Schwarz bound on the remaining components. Only the
pairs that pass this filter are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import IntegralType

from stratavec.functions.arrays import to_numpy
from stratavec.llm.vectors import to_padded_matrix, clean_vectors, max_vector_width
from stratavec.operators.ranking import add_row_numbers, top_per_group
from stratavec.options import require_positive_ints
from stratavec.workspace import materialize, row_count, scratch_scope

# Fraction of the candidates' total squared norm that the leading components must capture.
LEADING_ENERGY_RATIO = 0.85
# Each round multiplies the end offset into the sorted candidates by this factor.
ROUND_GROWTH_FACTOR = 8

# Bounds are relaxed by this fraction of the product of the two norms, so that rounding error never prunes a tie.
_BOUND_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 4096


class _SearchConfig(NamedTuple):
    """Search settings. The columns of `rotation` are singular vectors; partial sums use the first `leading` of them."""

    rotation: np.ndarray
    leading: int
    count: int
    skip_own: bool
    score_type: type


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    skip_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `count` inner products, or all if there are fewer.

    Both inputs need (vec_id, embedding) columns. Ranks start at 1 and ties are broken by the smaller id. `skip_own`
    excludes the candidate with the same id as the query. If both inputs have integer embeddings, scores are exact
    bigints that saturate on overflow; otherwise they are doubles. Each task compares at most about `block_rows` rows
    from each input.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Ids are deduplicated as in `clean_vectors`, and other columns are ignored. The result is empty if either input is.
    """
    require_positive_ints(count=count, block_rows=block_rows)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    schema = (
        f"query_id bigint, vec_id bigint, score {'bigint' if is_integral else 'double'}"
    )

    with scratch_scope() as keep:
        valid_queries = materialize(
            _valid_vectors_with_norm(queries).withColumnRenamed("vec_id", "query_id")
        )
        # Among identical vectors, only the `count` + 1 smallest ids can appear in any result.
        pruned_candidates = materialize(
            top_per_group(
                _valid_vectors_with_norm(candidates),
                ["vector"],
                ["vec_id"],
                count + 1,
                "copy",
            )
        )
        sorted_candidates = add_row_numbers(
            pruned_candidates.drop("copy"), [desc("length"), "vec_id"], "position"
        )
        width = max(
            max_vector_width(valid_queries), max_vector_width(pruned_candidates)
        )
        config = _SearchConfig(
            *_compute_svd_basis(pruned_candidates, width),
            count,
            skip_own,
            np.int64 if is_integral else np.float64,
        )

        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return _search_tile(left, right.sort_by("position"), config)

        top_k = queries.sparkSession.createDataFrame([], f"{schema}, rank int").limit(0)
        start, stop = 0, block_rows
        while start < row_count(pruned_candidates):
            round_candidates = sorted_candidates.filter(
                col("position").between(start, stop - 1)
            )
            upper_bound = (
                col("length")
                * round_candidates.select(F.max("length")).first()[0]
                * (1 + _BOUND_TOLERANCE)
            )
            thresholds = top_k.filter(col("rank") == count).selectExpr(
                "query_id", "double(score) AS floor"
            )
            active_queries = valid_queries.join(thresholds, "query_id", "left").fillna(
                {"floor": -math.inf}
            )
            active_queries = materialize(
                active_queries.filter(upper_bound >= col("floor"))
            )
            if not row_count(active_queries):
                break
            block_range = (
                start // block_rows,
                (min(stop, row_count(pruned_candidates)) - 1) // block_rows,
            )
            left, right = _replicate_to_tiles(
                active_queries, round_candidates, block_range, block_rows
            )
            matches = left.groupBy("band", "block").cogroup(
                right.groupBy("band", "block")
            )
            matches = matches.applyInArrow(search_tile, schema).union(
                top_k.drop("rank")
            )
            top_k = materialize(
                top_per_group(
                    matches, ["query_id"], [desc("score"), "vec_id"], count, "rank"
                )
            )
            start, stop = stop, stop * ROUND_GROWTH_FACTOR
        return keep(top_k).select("query_id", "rank", "vec_id", "score")


def _valid_vectors_with_norm(embeddings: DataFrame) -> DataFrame:
    norm = expr(
        "sqrt(aggregate(CAST(vector AS array<double>), 0D, (total, x) -> total + x * x))"
    )
    return (
        clean_vectors(embeddings)
        .filter("vector IS NOT NULL")
        .withColumn("length", norm)
    )


def _compute_svd_basis(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, computed from the Gram matrix, and the number of leading components."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = to_padded_matrix(batch["vector"], width)
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cell_sums = partial_grams.groupBy("cell").sum("value").toArrow()
    gram = np.zeros(width * width)
    gram[to_numpy(cell_sums[0])] = np.nan_to_num(to_numpy(cell_sums[1]))
    eigenvalues, basis = np.linalg.eigh(gram.reshape(width, width) / (gram.max() or 1))
    return (
        basis[:, ::-1],
        int(
            np.searchsorted(
                eigenvalues[::-1].cumsum(), LEADING_ENERGY_RATIO * eigenvalues.sum()
            )
        )
        + 1,
    )


def _replicate_to_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    block_range: tuple[int, int],
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides across tiles, each pairing a `band` of queries with a `block` of consecutive candidates."""
    num_bands = math.ceil(row_count(queries) / block_rows)
    explode_blocks = f"explode(sequence({block_range[0]}L, {block_range[1]}L)) AS block"
    return (
        queries.selectExpr(
            "*", f"pmod(xxhash64(query_id), {num_bands}L) AS band", explode_blocks
        ),
        candidates.selectExpr(
            "*",
            f"explode(sequence(0L, {num_bands - 1}L)) AS band",
            f"position DIV {block_rows} AS block",
        ),
    )


class _VectorBatch(NamedTuple):
    """Vectors with their norms (`lengths`) and sketches (`outlines`), whose inner products upper-bound the exact ones."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    outlines: np.ndarray

    def rows(self, row_slice: slice) -> _VectorBatch:
        return _VectorBatch(*(field[row_slice] for field in self))


def _build_vector_batch(
    table: pa.Table, id_column: str, config: _SearchConfig
) -> _VectorBatch:
    vectors = to_padded_matrix(table["vector"], len(config.rotation), config.score_type)
    norms = to_numpy(table["length"])
    rotated = vectors @ config.rotation
    residual_norms = np.linalg.norm(rotated[:, config.leading :], axis=1)
    sketches = np.column_stack(
        [
            rotated[:, : config.leading],
            residual_norms,
            math.sqrt(_BOUND_TOLERANCE) * norms,
        ]
    )
    return _VectorBatch(to_numpy(table[id_column]), vectors, norms, sketches)


def _search_tile(left: pa.Table, right: pa.Table, config: _SearchConfig) -> pa.Table:
    queries = _build_vector_batch(left, "query_id", config)
    thresholds = to_numpy(left["floor"])
    candidates = _build_vector_batch(right, "vec_id", config)
    batches = (
        slice(offset, offset + _QUERY_BATCH_SIZE)
        for offset in range(0, len(left) + 1, _QUERY_BATCH_SIZE)
    )
    results = [
        _scan(queries.rows(batch), thresholds[batch].copy(), candidates, config)
        for batch in batches
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _scan(
    queries: _VectorBatch,
    thresholds: np.ndarray,
    candidates: _VectorBatch,
    config: _SearchConfig,
) -> tuple[np.ndarray, ...]:
    """Return the top-k (query id, candidate id, score) meeting `thresholds`, which are raised in place after each batch."""
    query_idx = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0, config.score_type)
    start = 0
    while start < len(candidates.ids):
        active = np.flatnonzero(
            queries.lengths * candidates.lengths[start] * (1 + _BOUND_TOLERANCE)
            >= thresholds
        )
        if not len(active):
            break
        # Start with small batches, because nothing can be pruned until the thresholds are established.
        stop = start + min(max(start, config.count + 1), _CANDIDATE_BATCH_SIZE)
        rows, columns = np.nonzero(
            queries.outlines[active] @ candidates.outlines[start:stop].T
            >= thresholds[active, None]
        )
        rows = active[rows]
        columns = columns + start
        start = stop
        batch_scores = _exact_scores(queries, rows, candidates, columns)
        keep_mask = (batch_scores >= thresholds[rows]) & ~(
            config.skip_own & (queries.ids[rows] == candidates.ids[columns])
        )

        query_idx = np.append(query_idx, rows[keep_mask])
        ids = np.append(ids, candidates.ids[columns[keep_mask]])
        scores = np.append(scores, batch_scores[keep_mask])
        order = np.lexsort((ids, -scores, query_idx))
        ranks = (
            np.arange(len(order))
            - np.searchsorted(query_idx[order], np.arange(len(thresholds)))[
                query_idx[order]
            ]
        )
        kth_best = order[ranks == config.count - 1]
        top_k = order[ranks < config.count]
        thresholds[query_idx[kth_best]] = scores[kth_best]
        query_idx = query_idx[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return queries.ids[query_idx], ids, scores


def _exact_scores(
    queries: _VectorBatch,
    rows: np.ndarray,
    candidates: _VectorBatch,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(rows), queries.vectors.dtype)
    int64_max = np.iinfo(np.int64).max
    for offset in range(0, len(rows), _PAIR_BATCH_SIZE):
        pairs = slice(offset, offset + _PAIR_BATCH_SIZE)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.vectors[rows[pairs]], candidates.vectors[columns[pairs]]
        )
    if scores.dtype == np.int64:
        for pair in np.flatnonzero(
            queries.lengths[rows] * candidates.lengths[columns] > int64_max / 2
        ):
            unclamped = queries.vectors[rows[pair]].astype(object) @ candidates.vectors[
                columns[pair]
            ].astype(object)
            scores[pair] = max(-int64_max, min(unclamped, int64_max))
    return scores
