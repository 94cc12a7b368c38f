"""Split hot LSH buckets of similar but non-duplicate texts, such as form letters or product pages, with longer bands.

Longer bands reduce collisions faster for pairs below the threshold than for pairs at it, and more bands restore recall.
A group of n texts with pairwise similarity s therefore costs about n ** (1 + log(threshold) / log(s)) rows, not n * n.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial.polynomial import polypow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from stratavec.functions.arrays import splitmix64
from stratavec.llm.darts import dart_minhash_signatures
from stratavec.llm.text_similarity import TextSimilarityConfig
from stratavec.llm.words import HASH_BASE, iter_batch_slices
from stratavec.operators.joins import lookup_join
from stratavec.operators.sizing import repartition_across_tasks
from stratavec.workspace import materialize, row_count, scratch_scope

# A bucket is hot if more than this many of its members must be compared with all the others.
HOT_POOL_THRESHOLD = 32
# Longer bands are used only if they eliminate at least this fraction of the hot buckets' candidate pairs.
MIN_GAIN = 0.2
# All bands sample their rows from one signature of this size, so the MinHash cost does not grow with the band count.
SIGNATURE_SIZE = 2048

_PORTION_BYTES = 4 << 10
_BAND_BATCH_SIZE = 4096


class BandingConfig(NamedTuple):
    """LSH banding parameters: `bands` bands of `rows` rows, each row a randomly sampled signature position."""

    rows: int
    bands: int

    @classmethod
    def at_step(cls, step: int, config: TextSimilarityConfig) -> BandingConfig:
        """Return the banding parameters for a 1-based refinement step.

        Each step adds `band_rows` rows and halves the allowed false negative rate, so all steps combined at most
        double the overall rate.
        """
        rows = (step + 1) * config.band_rows
        max_miss_rate = config.miss_chance / 2**step
        match_count_pmf = polypow(
            [1 - config.threshold, config.threshold], SIGNATURE_SIZE
        )
        band_miss_probs = (
            1 - np.linspace(0, 1, SIGNATURE_SIZE + 1)[: len(match_count_pmf)] ** rows
        )
        return cls(
            rows,
            bisect_left(
                range(2**62),
                True,
                lo=1,
                key=lambda bands: match_count_pmf @ band_miss_probs**bands
                <= max_miss_rate,
            ),
        )

    def buckets(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a matrix of bucket ids for each batch of bands, with one row per signature."""
        for start in range(0, self.bands, _BAND_BATCH_SIZE):
            band_indices = np.arange(
                start, min(start + _BAND_BATCH_SIZE, self.bands), dtype=np.uint64
            )
            band_seeds = splitmix64(band_indices + self.rows * HASH_BASE % 2**64)
            sampled_hashes = (
                signatures[:, splitmix64(band_seeds + row) % SIGNATURE_SIZE]
                for row in range(self.rows)
            )
            yield sum(sampled_hashes, band_seeds).view(np.int64)


def find_linkable_members(members: DataFrame) -> DataFrame:
    """Find the (bucket, vertex, component, eligible) rows that can gain a new edge.

    Returns materialized (bucket, vertex, pool, pooled) rows. A new edge needs an `eligible` endpoint and an endpoint
    outside the bucket's largest component. The smaller of these two sets is the bucket's pool: `pool` is its size and
    `pooled` flags its members. Comparing the pool with all other members finds every new edge.
    """
    with scratch_scope() as keep:
        members = materialize(members)
        by_component = members.groupBy("bucket", "component")
        component_sizes = by_component.agg(
            F.count("*").alias("size"), count_if("eligible").alias("eligibles")
        )
        bucket_stats = component_sizes.groupBy("bucket").agg(
            expr("least(sum(eligibles), sum(size) - max(size)) AS pool"),
            expr("sum(eligibles) AS eligibles"),
            expr("max(struct(size, component)).component AS largest"),
        )
        linkable = lookup_join(
            members, materialize(bucket_stats.filter("pool > 0")), ["bucket"], "inner"
        )
        pooled_sql = "IF(pool = eligibles, eligible, component != largest) AS pooled"
        return keep(linkable.selectExpr("bucket", "vertex", "pool", pooled_sql))


def count_candidate_pairs(members: DataFrame) -> int:
    """Count the rows that joining the output of `find_linkable_members` to its pools would produce."""
    return int(members.selectExpr("nvl(sum(double(pool)), 0)").first()[0])


def refine_hot_buckets(
    members: DataFrame, texts: DataFrame, config: TextSimilarityConfig
) -> DataFrame:
    """Replace hot buckets from `find_linkable_members` by rehashing their texts with progressively longer bands.

    `texts` has (vertex, component, eligible, text). A bucket is dropped only if all of its members are rehashed, so
    each of its pairs is either retained or gets another chance to collide. Iteration stops when the new bands would
    produce more rows than there are candidate pairs, or would eliminate too few pairs. Groups just below the
    similarity threshold, which no banding can separate, keep their buckets.
    """
    finalized_dfs = []
    for step in count(1):
        hot_vertices = materialize(
            members.filter(f"pool > {HOT_POOL_THRESHOLD}")
            .selectExpr("vertex", "true AS moves")
            .distinct()
        )
        if not row_count(hot_vertices):
            break
        agg_exprs = expr("any(moves IS NULL) AS stays"), expr(
            "sum(double(pool)) AS pool"
        )
        bucket_stats = materialize(
            members.join(hot_vertices, "vertex", "left")
            .groupBy("bucket")
            .agg(*agg_exprs)
        )
        num_pairs = count_candidate_pairs(bucket_stats.filter("NOT stays"))
        banding = BandingConfig.at_step(step, config)
        if row_count(hot_vertices) * banding.bands >= num_pairs:
            break
        refined = find_linkable_members(
            _assign_lsh_buckets(
                texts.join(hot_vertices, "vertex", "semi"), banding, config
            )
        )
        if count_candidate_pairs(refined) > (1 - MIN_GAIN) * num_pairs:
            break
        finalized_dfs.append(
            lookup_join(
                members,
                bucket_stats.filter("stays").select("bucket"),
                ["bucket"],
                "inner",
            )
        )
        members = refined
    return materialize(reduce(DataFrame.union, finalized_dfs, members))


def _assign_lsh_buckets(
    texts: DataFrame, banding: BandingConfig, config: TextSimilarityConfig
) -> DataFrame:
    """Return one (bucket, vertex, component, eligible) row per text and band."""
    passthrough_cols = ("vertex", "component", "eligible")

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(_PORTION_BYTES, batch["text"]):
                shingle_sets = config.shingles(batch["text"][row_slice])
                for buckets in banding.buckets(
                    dart_minhash_signatures(
                        shingle_sets, SIGNATURE_SIZE, config.seed + banding.rows
                    )
                ):
                    row_indices = np.repeat(
                        np.arange(row_slice.start, row_slice.stop), buckets.shape[1]
                    )
                    yield batch.select(passthrough_cols).take(row_indices).add_column(
                        0, "bucket", pa.array(buckets.ravel())
                    )

    schema = "bucket bigint, vertex bigint, component bigint, eligible boolean"
    return repartition_across_tasks(
        texts.select(*passthrough_cols, "text"), "vertex"
    ).mapInArrow(assign_buckets, schema)
