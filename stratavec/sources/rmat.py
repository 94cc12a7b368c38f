"""Generate random directed graphs with a skewed degree distribution (R-MAT; Chakrabarti, Zhan and Faloutsos, 2004)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stratavec.functions.draws import double_literal, seeded_hash, hash_to_uniform
from stratavec.operators.ranking import add_row_numbers
from stratavec.operators.sizing import target_task_count
from stratavec.options import DEFAULT_SEED
from stratavec.workspace import drop_materialized, materialize, row_count

# Quadrant probabilities: a bit is set in neither endpoint of an edge, in src only, in dst only, or in both.
NEITHER = 0.45
SRC_ONLY = 0.15
DST_ONLY = 0.15
BOTH = 0.25


def id_range(num_vertices: int) -> range:
    """Return the vertex id range [size // 2, size), where size is the smallest power of two >= `num_vertices`."""
    size = 1 << max(num_vertices - 1, 0).bit_length()
    return range(size // 2, size)


def rmat_edges(
    spark: SparkSession, num_vertices: int, num_edges: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate exactly `num_edges` distinct edges as (edge_no, src, dst), numbered from 1. Self-loops are allowed.

    The result is the first distinct edges of an unbounded sequence of samples. Each sample is a hash of its index,
    so a range of samples can be generated in parallel. The range doubles until it yields enough distinct edges.
    """
    if num_vertices < 0 or num_edges < 0:
        raise ValueError(
            f"sizes must not be negative, got {num_vertices} vertices and {num_edges} edges"
        )
    vertex_ids = id_range(num_vertices)
    if 4 * num_edges > vertex_ids.stop**2:
        raise ValueError(
            f"{num_vertices} vertices allow at most {vertex_ids.stop**2 // 4} edges, got {num_edges}"
        )

    num_samples = num_edges + num_edges // 4 + 1000
    edges = _deduplicate_draws(
        _sample_edges(spark, range(num_samples), vertex_ids, seed)
    )
    while row_count(edges) < num_edges:
        previous_edges = edges
        edges = _deduplicate_draws(
            edges.unionByName(
                _sample_edges(
                    spark, range(num_samples, 2 * num_samples), vertex_ids, seed
                )
            )
        )
        drop_materialized(previous_edges)
        num_samples *= 2
    numbered = add_row_numbers(edges, ["draw_no"], "earlier").filter(
        col("earlier") < num_edges
    )
    return numbered.selectExpr("earlier + 1 AS edge_no", "src", "dst")


def _sample_edges(
    spark: SparkSession, sample_range: range, vertex_ids: range, seed: int
) -> DataFrame:
    bits = range(len(vertex_ids).bit_length() - 1)
    uniform_samples = spark.range(
        sample_range.start, sample_range.stop, numPartitions=target_task_count(spark)
    ).selectExpr(
        "id AS draw_no",
        *(
            f"{hash_to_uniform(seeded_hash(seed, 'rmat', 'id', str(bit)))} AS u{bit}"
            for bit in bits
        ),
    )

    def build_endpoint_sql(low: float, width: float) -> str:
        """Return SQL for a vertex id with each bit set if its uniform sample is in [low, low + width)."""
        bit_terms = (
            f"IF(u{bit} >= {double_literal(low)} AND u{bit} < {double_literal(low + width)}, {1 << bit}L, 0)"
            for bit in bits
        )
        return " + ".join([f"{vertex_ids.start}L", *bit_terms])

    # The src and dst intervals overlap by BOTH.
    src_sql = build_endpoint_sql(NEITHER, SRC_ONLY + BOTH)
    dst_sql = build_endpoint_sql(NEITHER + SRC_ONLY, BOTH + DST_ONLY)
    return uniform_samples.selectExpr(
        f"{src_sql} AS src", f"{dst_sql} AS dst", "draw_no"
    )


def _deduplicate_draws(sampled_edges: DataFrame) -> DataFrame:
    return materialize(
        sampled_edges.groupBy("src", "dst").agg(F.min("draw_no").alias("draw_no"))
    )
