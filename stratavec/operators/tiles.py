"""Top-k cosine similarity search within groups of any size.

A group's queries and candidates are each split into blocks, and every pair of blocks (a tile) is scored with one
matrix multiplication in one task. A tile emits only each query's top candidates, so the cross product of a large
group is never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from stratavec.functions.arrays import find_run_starts, to_matrix, to_numpy
from stratavec.functions.vectors import COSINE_DECIMALS
from stratavec.operators.joins import with_group_totals
from stratavec.operators.shared_vectors import TASK, receive_vectors
from stratavec.operators.sizing import repartition_across_tasks

BLOCK_ROWS = 2000
MATCH_SCHEMA = "vertex bigint, neighbor bigint, cosine double"
TILE_KEYS = ("group_id", "seeker_block", "candidate_block")

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each (group_id, vertex, keep) row to its tiles. `keep` is k for queries and null for candidates."""
    with_block_counts = with_group_totals(
        members,
        ["group_id"],
        expr(f"ceil(count(keep) / {BLOCK_ROWS}) AS seeker_blocks"),
        expr(f"ceil(count_if(keep IS NULL) / {BLOCK_ROWS}) AS candidate_blocks"),
    )
    replicated = with_block_counts.filter(
        "seeker_blocks > 0 AND candidate_blocks > 0"
    ).selectExpr(
        *members.columns,
        "pmod(xxhash64(vertex), IF(keep IS NULL, candidate_blocks, seeker_blocks)) AS own",
        "explode(sequence(0L, IF(keep IS NULL, seeker_blocks, candidate_blocks) - 1)) AS other",
    )
    return replicated.selectExpr(
        *members.columns,
        "IF(keep IS NULL, other, own) AS seeker_block",
        "IF(keep IS NULL, own, other) AS candidate_block",
    )


def match_tiles(tiled: DataFrame) -> DataFrame:
    """Return the `top_k_matches` of each tile as (vertex, neighbor, cosine).

    `tiled` is the output of `assign_tiles` with a `unit` vector column. The optional `barred` column lists the
    candidates in the tile to exclude for that query.

    The input may also come from `share_vectors`. In that case, a query's matches from all tiles of a task are merged
    into its top `keep`, and a `tiles` column counts the tiles that produced each match.
    """
    if "barred" not in tiled.columns:
        tiled = tiled.withColumn("barred", array().cast("array<bigint>"))
    if TASK in tiled.columns:
        return tiled.mapInArrow(_match_shared_tiles, f"{MATCH_SCHEMA}, tiles bigint")

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, TILE_KEYS):
            if matches := _match_sorted_tiles(
                table, to_matrix(table["unit"]), np.arange(len(table))
            ):
                yield matches_to_batch(matches)

    partitioned = repartition_across_tasks(
        tiled.select(*TILE_KEYS, "vertex", "keep", "unit", "barred"), *TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*TILE_KEYS, "keep").mapInArrow(
        match_partition, MATCH_SCHEMA
    )


def _match_sorted_tiles(
    table: pa.Table, vectors: np.ndarray, vector_idx: np.ndarray
) -> list[Matches]:
    """Return the matches of complete tiles, each sorted candidates first. `vector_idx` maps rows to `vectors`."""
    ids = to_numpy(table["vertex"])
    top_k = to_numpy(table["keep"].fill_null(0))
    matches = []
    excluded = table["barred"].combine_chunks()
    for start, end in pairwise(
        [*find_run_starts(*(to_numpy(table[key]) for key in TILE_KEYS)), len(ids)]
    ):
        split = end - np.count_nonzero(top_k[start:end])
        if start < split < end:
            queries = ids[split:end], vectors[vector_idx[split:end]], top_k[split:end]
            matches.append(
                top_k_matches(
                    *queries,
                    ids[start:split],
                    vectors[vector_idx[start:split]],
                    excluded[split:end],
                )
            )
    return matches


def _match_shared_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, vectors, vector_idx = receive_vectors(batches, ["vertex"])
    if not (has_vector := vector_idx["vertex"] >= 0).any():
        return
    table = table.append_column("place", pa.array(vector_idx["vertex"])).append_column(
        "seeks", table["keep"].is_valid()
    )
    table = table.filter(has_vector).sort_by(
        [(key, "ascending") for key in (*TILE_KEYS, "seeks")]
    )
    if not (matches := _match_sorted_tiles(table, vectors, to_numpy(table["place"]))):
        return
    grouped = pa.table(matches_to_batch(matches)).group_by(
        ["vertex", "neighbor"], use_threads=False
    )
    merged = grouped.aggregate([("cosine", "max"), ([], "count_all")])
    columns = [
        to_numpy(merged[name])
        for name in ("vertex", "neighbor", "cosine_max", "count_all")
    ]
    query_ids, neighbor_ids, cosines, _ = columns
    order = np.lexsort(
        [neighbor_ids, np.rint(cosines * -(10.0**COSINE_DECIMALS)), query_ids]
    )
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_idx = order[ranks < pc.max(table["keep"]).as_py()]
    yield pa.record_batch(
        [column[top_idx] for column in columns],
        ["vertex", "neighbor", "cosine", "tiles"],
    )


def top_k_matches(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    top_k: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_vectors: np.ndarray,
    excluded: pa.ListArray | None = None,
) -> Matches:
    """Return each query's `top_k` candidates by rounded cosine similarity, breaking ties by the smaller id.

    Vectors must be L2-normalized. A query never matches itself or its `excluded` candidates.
    """
    allowed = query_ids[:, None] != candidate_ids
    if excluded is not None and len(excluded.flatten()):
        col_idx = to_numpy(
            pc.index_in(excluded.flatten(), pa.array(candidate_ids)).fill_null(-1)
        )
        row_idx = np.repeat(
            np.arange(len(query_ids)), to_numpy(excluded.value_lengths())
        )
        allowed[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = False
    cosines = np.where(allowed, query_vectors @ candidate_vectors.T, -2)
    if top_k.min() >= len(candidate_ids):
        row_idx, col_idx = np.nonzero(allowed)
    else:
        max_k = min(top_k.max(), len(candidate_ids))
        sort_keys = (
            np.rint(cosines * -(10.0**COSINE_DECIMALS)) * len(candidate_ids)
            + candidate_ids.argsort().argsort()
        )
        top_keys = np.sort(
            np.partition(sort_keys, max_k - 1, axis=1)[:, :max_k], axis=1
        )
        thresholds = top_keys[np.arange(len(query_ids)), np.minimum(top_k, max_k) - 1]
        row_idx, col_idx = np.nonzero((sort_keys <= thresholds[:, None]) & allowed)
    return query_ids[row_idx], candidate_ids[col_idx], cosines[row_idx, col_idx]


def matches_to_batch(matches: Sequence[Matches]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*matches)],
        ["vertex", "neighbor", "cosine"],
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `keys` so that no group spans two output tables. Each group must fit in memory."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = find_run_starts(*(to_numpy(table[key]) for key in keys))[-1]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
