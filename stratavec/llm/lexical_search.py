"""Exact BM25 ranking in integer arithmetic, using the Best Position Algorithm over a segmented index.

Spark selects the posting lists for the query terms and aggregates corpus statistics from them. Each task then runs a
block of queries against its assigned segments one at a time, using the top k so far as the next pruning threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from stratavec.functions.arrays import find_run_starts, to_numpy
from stratavec.llm.best_positions import ImpactLists, TopKRanking
from stratavec.llm.records import text_or_empty
from stratavec.llm.term_index import (
    COUNT_TYPE,
    ID_TYPE,
    DOC_LIST_TERM,
    ROW_TYPE,
    split_terms,
    unpack_arrays,
)
from stratavec.operators.joins import lookup_join
from stratavec.operators.ranking import top_per_group
from stratavec.operators.sizing import (
    fits_broadcast,
    estimate_hash_table_bytes,
    target_task_count,
)
from stratavec.operators.tiles import rebatch_by_group
from stratavec.options import require_positive_ints
from stratavec.workspace import materialize, row_count, scratch_scope

# Approximate number of terms in each block of queries that a task holds in memory.
BLOCK_TERMS = 100_000

# Sentinel segment ID that sorts a block's queries before its posting lists.
_QUERY_SEGMENT = -1


class CorpusStats(NamedTuple):
    """The number of documents with at least one term, and their total number of term occurrences."""

    documents: int
    terms: int


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation k1 in tenths, and length normalisation b in percent.

    For N documents with L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). Its impact on a document of length n with term frequency tf is
    10^9 tf div (1000 tf + k1 m), where m is 100 - b + b n N div L. A document's score is the sum of weight times
    impact over the query's terms, including repeated terms.
    """

    k1: int = 12
    b: int = 25

    def __post_init__(self) -> None:
        if not (self.k1 >= 0 and 0 <= self.b <= 100):
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100"
            )

    def impacts(
        self,
        doc_lengths: np.ndarray,
        rows: np.ndarray,
        counts: np.ndarray,
        corpus_stats: CorpusStats,
    ) -> np.ndarray:
        # Use Python integers because b * n * N can overflow 64 bits in a large corpus.
        norms = [
            100
            - self.b
            + self.b * length * corpus_stats.documents // corpus_stats.terms
            for length in doc_lengths.tolist()
        ]
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + self.k1 * np.array(norms)[rows])


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, scorer: Bm25 = Bm25()
) -> DataFrame:
    """Return the top `k` documents for each (item_id, text) query as (item_id, rank, doc_id, score) rows.

    `index` is the output of `build_index`. Only positive scores are returned, and ties are broken by ascending
    `doc_id`. A query returns no rows if its ID is null, or if its text is null, empty or has no indexed terms. Long
    queries are not truncated. Query rows are deduplicated, and different texts with the same ID are combined into
    one query. Other columns are ignored. If either input is empty, so is the result. The index is read only once,
    so it does not need to be persisted.
    """
    require_positive_ints(k=k)
    with scratch_scope() as keep_result:
        query_terms = _extract_query_terms(queries)
        posting_lists = materialize(_select_posting_lists(query_terms, index))
        term_stats = materialize(
            posting_lists.groupBy("term").agg(
                F.sum("size").alias("df"), F.sum("occurrences").alias("terms")
            )
        )
        corpus_stats = CorpusStats(
            *term_stats.filter(col("term") == DOC_LIST_TERM).drop("term").first()
            or (0, 0)
        )
        weight = expr(
            f"repeats * floor(1000 * ln({2 * corpus_stats.documents + 2}D / (2 * df + 1)))"
        )
        weighted_terms = (
            lookup_join(query_terms, term_stats, ["term"], "inner")
            .withColumn("weight", weight)
            .filter("weight > 0")
        )

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, segments in groupby(
                _iter_segments(batches), lambda rows: rows["block"][0]
            ):
                yield from _rank_block(segments, corpus_stats, k, scorer)

        candidates = _partition_by_block(weighted_terms, posting_lists).mapInArrow(
            rank_partition, "item_id bigint, doc_id bigint, score bigint"
        )
        top_k = top_per_group(
            candidates, ["item_id"], [desc("score"), "doc_id"], k, "rank"
        )
        return keep_result(top_k.select("item_id", "rank", "doc_id", "score"))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize queries into (item_id, term, repeats, block) rows, backed by a materialized table."""
    texts = (
        queries.select(col("item_id").cast("bigint"), text_or_empty().alias("text"))
        .dropna()
        .distinct()
    )
    terms = texts.select(
        "item_id",
        explode(arrow_udf(split_terms, "array<binary>")("text")).alias("term"),
    )
    term_counts = materialize(
        terms.groupBy("item_id", "term").agg(count("*").alias("repeats"))
    )
    num_blocks = max(math.ceil(row_count(term_counts) / BLOCK_TERMS), 1)
    return term_counts.withColumn("block", pmod(xxhash64("item_id"), lit(num_blocks)))


def _select_posting_lists(query_terms: DataFrame, index: DataFrame) -> DataFrame:
    """Select the document lists and the posting lists for `query_terms`, each with the `blocks` that need it."""
    block_terms = query_terms.select(
        "block", explode(array("term", lit(DOC_LIST_TERM))).alias("term")
    )
    blocks_by_term = materialize(
        block_terms.groupBy("term").agg(collect_set("block").alias("blocks"))
    )
    estimated_bytes = blocks_by_term.selectExpr(
        f"sum(length(term) + 8 * size(blocks) + {estimate_hash_table_bytes(1, 6)})"
    ).first()[0]
    if fits_broadcast(index.sparkSession, estimated_bytes or 0):
        return index.join(broadcast(blocks_by_term), "term")
    return lookup_join(index, blocks_by_term, ["term"], "inner")


def _partition_by_block(
    weighted_terms: DataFrame, posting_lists: DataFrame
) -> DataFrame:
    """Repartition and sort so that each task reads, per block, all queries and then its segments' posting lists."""
    num_tasks = target_task_count(posting_lists.sparkSession)
    replication_exprs = (
        f"{_QUERY_SEGMENT}L AS segment",
        f"explode(sequence(0, {num_tasks - 1})) AS task",
    )
    queries = weighted_terms.selectExpr(
        "block", "item_id", "term", "weight", *replication_exprs
    )
    block_postings = posting_lists.selectExpr(
        "segment", "term", "size", "rows", "counts", "explode(blocks) AS block"
    )
    task_inputs = block_postings.withColumn(
        "task", expr(f"int((segment + block) % {num_tasks})")
    ).unionByName(queries, True)
    return task_inputs.repartitionById(num_tasks, "task").sortWithinPartitions(
        "block", "segment", "item_id", "term"
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for rows in rebatch_by_group(batches, ["block", "segment"]):
        starts = find_run_starts(to_numpy(rows["block"]), to_numpy(rows["segment"]))
        yield from (rows[start:end] for start, end in pairwise([*starts, len(rows)]))


def _rank_block(
    segments: Iterator[pa.Table], corpus_stats: CorpusStats, k: int, scorer: Bm25
) -> Iterable[pa.RecordBatch]:
    """Return the top `k` documents per query across `segments`, whose first table holds the queries."""
    queries = next(segments)
    if queries["segment"][0].as_py() != _QUERY_SEGMENT:
        return []
    item_ids = to_numpy(queries["item_id"])
    weights = to_numpy(queries["weight"])
    query_starts = find_run_starts(item_ids)
    rankings = [TopKRanking()] * len(query_starts)
    for segment in segments:
        doc_list, postings = segment[:1], segment[1:]
        rows = unpack_arrays(postings["rows"], ROW_TYPE)
        counts = unpack_arrays(postings["counts"], COUNT_TYPE)
        impacts = scorer.impacts(
            unpack_arrays(doc_list["counts"], COUNT_TYPE), rows, counts, corpus_stats
        )
        impact_lists = ImpactLists(
            unpack_arrays(doc_list["rows"], ID_TYPE),
            to_numpy(postings["size"]),
            rows,
            impacts,
        )
        list_indices = to_numpy(
            pc.index_in(queries["term"], postings["term"].combine_chunks()).fill_null(
                -1
            )
        )
        for query_index, (start, end) in enumerate(
            pairwise([*query_starts, len(item_ids)])
        ):
            matched_terms = start + np.flatnonzero(list_indices[start:end] >= 0)
            rankings[query_index] = impact_lists.improve(
                rankings[query_index],
                list_indices[matched_terms],
                weights[matched_terms],
                k,
            )
    doc_ids, scores = map(np.concatenate, zip(*rankings))
    result_item_ids = np.repeat(
        item_ids[query_starts], [len(ranking.scores) for ranking in rankings]
    )
    return [
        pa.record_batch(
            {"item_id": result_item_ids, "doc_id": doc_ids, "score": scores}
        )
    ]
