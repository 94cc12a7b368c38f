"""Cluster near-duplicate texts using LSH banding of DartMinHash signatures, with exact verification of candidates.

Exact duplicates are collapsed first. The texts in each LSH bucket are then compared only with its most central text,
which resolves most buckets regardless of size. Hot buckets that still span many clusters are replaced by buckets from
longer bands. In the remaining buckets, exact similarity bounds determine which other pairs need to be verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    first,
    least,
    struct,
)

from stratavec.functions.arrays import from_matrix
from stratavec.llm.darts import dart_minhash_signatures, weighted_jaccard
from stratavec.llm.long_bands import (
    find_linkable_members,
    count_candidate_pairs,
    refine_hot_buckets,
)
from stratavec.llm.records import (
    hash128,
    nest_rows,
    text_or_empty,
    unnest_rows,
    limit_arrow_batch_size,
)
from stratavec.llm.text_similarity import SIMILARITY_TOLERANCE, TextSimilarityConfig
from stratavec.llm.words import iter_batch_slices
from stratavec.operators.components import connected_components
from stratavec.operators.graph import vertex_set
from stratavec.operators.joins import lookup_join, join_endpoints, with_group_totals
from stratavec.operators.ranking import top_per_group
from stratavec.operators.sizing import fits_broadcast, estimate_hash_table_bytes
from stratavec.workspace import materialize, row_count, scratch_scope

# Factor by which the number of pivots sampled per bucket grows each round.
PIVOT_GROWTH_FACTOR = 64
# Size, in 64-bit words, of the bitmap that gives a lower bound on the number of shingles two texts do not share.
BITMAP_WORDS = 16

_PORTION_BYTES = 64 << 10
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(BITMAP_WORDS)]


def near_duplicate_classes(
    documents: DataFrame, config: TextSimilarityConfig = TextSimilarityConfig()
) -> DataFrame:
    """Return (doc_id, class_id, kept) for every (doc_id, text) row. Other columns are ignored.

    A cluster is a connected component of near duplicates. Its `class_id` is its smallest doc_id, and that document is
    marked `kept`. A text with fewer words than the shingle size is a single shingle, so null, empty and blank texts
    form one cluster. Rows with a duplicate id are each clustered by their own text; texts with the same smallest id
    count as one document. A row with a null id joins the cluster of an identical text that has an id. If there is
    none, its `class_id` is null and it is kept. Each text is shingled in a single task, however long it is. Empty
    input returns an empty DataFrame.
    """
    return _cluster_documents(documents, config).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, config: TextSimilarityConfig = TextSimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` keeps, with all columns, deduplicated by id and text."""
    kept_keys = (
        _cluster_documents(documents, config)
        .filter("kept")
        .select(struct("doc_id", "digest").alias("identity"))
    )
    # Matching the join key types avoids an implicit cast, so the window can reuse the join's shuffle of the texts.
    join_key = struct(*_doc_key_columns()).cast(kept_keys.schema["identity"].dataType)
    kept_rows = nest_rows(documents, identity=join_key).join(
        kept_keys, "identity", "semi"
    )
    return unnest_rows(
        top_per_group(kept_rows, ["identity"], ["identity.doc_id"], 1, "copy")
    )


def _doc_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        hash128(text_or_empty()).alias("digest"),
    ]


def _cluster_documents(documents: DataFrame, config: TextSimilarityConfig) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(*_doc_key_columns(), text_or_empty().alias("text"))
    with scratch_scope() as keep:
        signatures = materialize(_compute_signatures(texts, config))
        dedup_aggs = (
            F.min("doc_id").alias("vertex"),
            first("mass").alias("mass"),
            first("bands").alias("bands"),
        )
        unique_docs = materialize(
            signatures.filter("doc_id IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
        )
        buckets = unique_docs.select("vertex", explode("bands").alias("bucket"))
        bucket_members = materialize(
            lookup_join(
                buckets,
                buckets.groupBy("bucket").count().filter("count > 1"),
                ["bucket"],
                "inner",
            )
        )

        components = _cluster_candidates(
            bucket_members.drop("count"),
            _fetch_candidate_texts(texts, unique_docs, bucket_members),
            config,
        )
        class_ids = unique_docs.join(components, "vertex", "left").selectExpr(
            "digest", "nvl(component, vertex) AS class_id"
        )
        labeled_docs = lookup_join(
            signatures.select("doc_id", "digest"), class_ids, ["digest"]
        )
        return keep(
            labeled_docs.selectExpr(
                "doc_id", "digest", "class_id", "class_id <=> doc_id AS kept"
            )
        )


def _compute_signatures(texts: DataFrame, config: TextSimilarityConfig) -> DataFrame:
    """Replace `text` with `mass` (its total shingle weight) and `bands` (one LSH bucket per signature band)."""

    @arrow_udf("mass double, bands array<bigint>")
    def compute_signature(column: pa.Array) -> pa.Array:
        total_weights, bands = [], []
        for batch_slice in iter_batch_slices(_PORTION_BYTES, column):
            shingle_sets = config.shingles(column[batch_slice])
            signatures = dart_minhash_signatures(
                shingle_sets, config.bands * config.band_rows, config.seed
            )
            total_weights.append(shingle_sets.masses())
            bands.append(
                signatures.reshape(-1, config.bands, config.band_rows)
                .sum(axis=2)
                .view(np.int64)
            )
        fields = [np.concatenate(total_weights), from_matrix(np.concatenate(bands))]
        return pa.StructArray.from_arrays(fields, ["mass", "bands"])

    return texts.withColumn("signature", compute_signature("text")).select(
        "doc_id", "digest", "signature.*"
    )


def _fetch_candidate_texts(
    texts: DataFrame, unique_docs: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Return (vertex, mass, pull, text) for documents that share a bucket. `pull` is a centrality score.

    The candidate ids are broadcast when they fit, which avoids shuffling the non-candidate texts.
    """
    centrality = bucket_members.groupBy("vertex").agg(F.sum("count").alias("pull"))
    candidate_keys = materialize(unique_docs.drop("bands").join(centrality, "vertex"))
    if fits_broadcast(
        texts.sparkSession, estimate_hash_table_bytes(row_count(candidate_keys), 8)
    ):
        candidate_keys = broadcast(candidate_keys)
    candidates = texts.withColumnRenamed("doc_id", "vertex").join(
        candidate_keys, ["vertex", "digest"]
    )
    return materialize(candidates.dropDuplicates(["vertex", "digest"]).drop("digest"))


def _cluster_candidates(
    bucket_members: DataFrame, candidates: DataFrame, config: TextSimilarityConfig
) -> DataFrame:
    """Return (vertex, component), the connected components of the near duplicates in `bucket_members`.

    Each round compares a bucket's pivots with its members from other components, then removes the pivots. The first
    pivot is the most central member. Later pivots are sampled by hash from the bucket's pool, to avoid sorting it.
    """
    vertices = candidates.select("vertex").distinct()
    singletons = candidates.drop("text").selectExpr(
        "*", "mass AS shared", "vertex AS component", "false AS drawn"
    )
    members = materialize(bucket_members.join(singletons, "vertex"))
    initial_pivots = materialize(
        top_per_group(members, ["bucket"], [desc("pull"), "vertex"], 1, "turn")
    )
    edges = materialize(
        _verify_pairs(
            _candidate_pairs(members, initial_pivots, config), candidates, config
        )
    )
    components = materialize(connected_components(vertices, edges))
    pending = bucket_members.join(initial_pivots, ["bucket", "vertex"], "anti")
    for round_num in count(1):
        spans_components = expr("min(component) < max(component) AS mixed")
        pending = materialize(
            with_group_totals(
                pending.join(components, "vertex"), ["bucket"], spans_components
            ).filter("mixed")
        )
        if not row_count(pending):
            break
        pending_texts = candidates.join(
            pending.select("vertex", "component").distinct(), "vertex"
        )
        summaries = materialize(_summarize_shingles(pending_texts, config))
        eligibility = summaries.select("vertex", "component", "eligible")
        members = find_linkable_members(
            pending.select("bucket", "vertex").join(eligibility, "vertex")
        )
        if round_num == 1:
            members = refine_hot_buckets(
                members, candidates.join(eligibility, "vertex"), config
            )

        is_last_round = count_candidate_pairs(
            members
        ) <= PIVOT_GROWTH_FACTOR**round_num * row_count(members)
        sample_predicate = (
            "true"
            if is_last_round
            else f"pmod(xxhash64(vertex, {round_num}), pool) < {PIVOT_GROWTH_FACTOR**round_num}"
        )
        members = members.selectExpr(
            "bucket", "vertex", f"pooled AND {sample_predicate} AS drawn"
        )
        member_summaries = members.join(summaries.drop("eligible"), "vertex")
        new_edges = materialize(
            _verify_pairs(
                _candidate_pairs(
                    member_summaries, member_summaries.filter("drawn"), config
                ),
                candidates,
                config,
            )
        )
        if row_count(new_edges):
            components = materialize(_merge_components(components, new_edges))
        if is_last_round:
            break
        pending = members.filter("NOT drawn").drop("drawn")
    return components


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (vertex, component) after adding `edges`. Only the components that they connect are recomputed."""
    endpoints = join_endpoints(edges, components.select("vertex", "component"), "inner")
    component_edges = materialize(
        endpoints.selectExpr("src_component AS src", "dst_component AS dst").distinct()
    )
    component_mapping = connected_components(
        vertex_set(component_edges), component_edges
    ).selectExpr("vertex AS component", "component AS merged")
    relabeled = lookup_join(components, materialize(component_mapping), ["component"])
    return relabeled.selectExpr("vertex", "nvl(merged, component) AS component")


def _join_bucket_pivots(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pair each member with every `pivot` of another component in its bucket. Two `drawn` members pair only once."""
    pivot_structs = pivots.select(
        "bucket", struct(*members.drop("bucket").columns).alias("pivot")
    )
    pairs = lookup_join(members, pivot_structs, ["bucket"], "inner")
    return pairs.filter(
        "component != pivot.component AND (NOT drawn OR vertex > pivot.vertex)"
    )


def _candidate_pairs(
    members: DataFrame, pivots: DataFrame, config: TextSimilarityConfig
) -> DataFrame:
    """Return the distinct (src, dst) pivot-member pairs whose upper bound on overlap meets the threshold."""
    total_weight = col("mass") + col("pivot.mass")
    hamming_distance = sum(
        expr(f"bit_count({word} ^ pivot.{word})")
        for word in _BITMAP_COLUMNS
        if word in members.columns
    )
    max_overlap = least("shared", "pivot.shared", (total_weight - hamming_distance) / 2)
    endpoint_exprs = (
        "least(vertex, pivot.vertex) AS src",
        "greatest(vertex, pivot.vertex) AS dst",
    )
    return (
        _join_bucket_pivots(members, pivots)
        .filter(max_overlap >= config.overlap_share * total_weight)
        .selectExpr(*endpoint_exprs)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, config: TextSimilarityConfig
) -> DataFrame:
    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        chunks = (
            (left[batch_slice], right[batch_slice])
            for batch_slice in iter_batch_slices(2 * _PORTION_BYTES, left, right)
        )
        return pa.array(
            np.concatenate(
                [weighted_jaccard(*map(config.shingles, chunk)) for chunk in chunks]
            )
        )

    text_pairs = join_endpoints(pairs, candidates.select("vertex", "text"), "inner")
    return text_pairs.filter(
        compute_similarity("src_text", "dst_text")
        >= config.threshold - SIMILARITY_TOLERANCE
    ).select("src", "dst")


def _summarize_shingles(texts: DataFrame, config: TextSimilarityConfig) -> DataFrame:
    """Compute each vertex's shingle bitmap and the `shared` weight of its shingles that occur in other components.

    Texts that share too little weight, such as a single common passage, are filtered out. A text is `eligible` if it
    shares enough to be the lower-weight side of a pair.
    Each shingle flips one bit, so every bit that differs between two bitmaps implies a shingle unique to one text.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(_PORTION_BYTES, batch["text"]):
                shingle_sets = config.shingles(batch["text"][batch_slice])
                id_columns = {
                    name: batch[name][batch_slice].take(shingle_sets.owners())
                    for name in ("vertex", "component")
                }
                yield pa.record_batch(
                    {
                        **id_columns,
                        "shingle": shingle_sets.elements().view(np.int64),
                        "weight": shingle_sets.weights,
                    }
                )

    schema = "vertex bigint, component bigint, shingle bigint, weight double"
    shingles = texts.select("vertex", "component", "text").mapInArrow(
        explode_shingles, schema
    )
    flagged_shingles = with_group_totals(
        shingles, ["shingle"], expr("min(component) < max(component) AS mixed")
    )
    bit_mask_template = f"IF(shingle DIV 64 % {BITMAP_WORDS} = {{}}, shiftleft(1L, int(shingle % 64)), 0L)"
    bitmap_aggs = (
        expr(f"bit_xor({bit_mask_template.format(word)}) AS {name}")
        for word, name in enumerate(_BITMAP_COLUMNS)
    )
    summaries = flagged_shingles.groupBy("vertex").agg(
        expr("sum(IF(mixed, weight, 0)) AS shared"), *bitmap_aggs
    )
    summaries = summaries.join(texts.select("vertex", "component", "mass"), "vertex")
    shared_ratio = expr("shared / mass")
    return summaries.filter(
        shared_ratio >= config.threshold - SIMILARITY_TOLERANCE
    ).withColumn("eligible", shared_ratio >= 2 * config.overlap_share)
