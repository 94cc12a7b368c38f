"""Jobs that partition a graph into regions and levels, and evaluate a stored partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratavec.jobs.views import BASE_CTES
from stratavec.operators import balance, growth, hierarchy, regions
from stratavec.options import Options
from stratavec.plans import maintain
from stratavec.sources.tables import GraphTables
from stratavec.workspace import new_temp_path


def sample_seeds(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Sample the regions' seed vertices uniformly at random."""
    return growth.sample_seeds(
        GraphTables(spark, data_dir).vertices, options.regions, options.seed
    )


def init_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label seed vertices with their own ids and all other vertices with -1."""
    tables = GraphTables(spark, data_dir)
    return growth.init_labels(tables.vertices, tables.read("start_vertices"))


INITIAL_LABELS_SQL = f"""{BASE_CTES}
SELECT v.vertex, coalesce(s.vertex, -1) AS region_id, CASE WHEN s.vertex IS NOT NULL THEN 0 END AS hop
FROM vertices v LEFT JOIN (SELECT DISTINCT vertex FROM start_vertices) s ON s.vertex = v.vertex"""


def grow_partitions(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Grow a region from each seed vertex until no more vertices are reachable."""
    edges = GraphTables(spark, data_dir).edges
    return growth.grow_partitions(
        edges, init_labels(spark, data_dir), options.seed, options.max_hops
    )


def single_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all vertices to one region labeled with the minimum vertex id, as in the last level of a hierarchy."""
    return growth.single_partition(GraphTables(spark, data_dir).vertices).drop("hop")


SINGLE_PARTITION_SQL = (
    f"{BASE_CTES} SELECT vertex, min(vertex) OVER () AS region_id FROM vertices"
)


def partition_hierarchy(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Partition the graph hierarchically and return each vertex's region, hop and block dimension per level."""
    tables = GraphTables(spark, data_dir)
    return hierarchy.vertex_levels(
        hierarchy.build_partition_hierarchy(tables.vertices, tables.edges, options)
    )


def balanced_partitions(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Partition the graph into regions of nearly equal size to keep model sizes balanced."""
    tables = GraphTables(spark, data_dir)
    return balance.balanced_partitions(
        tables.vertices, tables.sightings, options.regions, seed=options.seed
    )


def extend_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the stored regions to new and unassigned vertices without changing existing assignments.

    The new labels are upserted into a copy of `vertex_regions` in `output_dir`, which is created if it does not exist.
    """
    tables = GraphTables(spark, data_dir)
    store = maintain.label_store(spark, output_dir or new_temp_path(spark, "output"))
    if store.latest_version() is None:
        store.replace(tables.read("vertex_regions"))
    return maintain.extend_partitions(store, tables.vertices, tables.edges)


def cut_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between first-level regions, which form the second-level graph."""
    return regions.cut_edges(GraphTables(spark, data_dir).labelled_edges)


CUT_EDGES_SQL = f"{BASE_CTES} SELECT * FROM labelled WHERE src_region <> dst_region"


def border_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints of cut edges with their outgoing and incoming cut edge counts."""
    return regions.border_vertices(GraphTables(spark, data_dir).labelled_edges)


_BORDER_CTE = f"""{BASE_CTES},
border AS (
    SELECT vertex, region_id, sum(leaves)::BIGINT AS cut_out, sum(1 - leaves)::BIGINT AS cut_in
    FROM (SELECT unnest([src, dst]) AS vertex, unnest([src_region, dst_region]) AS region_id,
                 unnest([1, 0]) AS leaves
          FROM labelled WHERE src_region <> dst_region)
    GROUP BY ALL
)"""
BORDER_VERTICES_SQL = f"{_BORDER_CTE} SELECT * FROM border"


def split_dimensions(
    spark: SparkSession, data_dir: str, options: Options = Options()
) -> DataFrame:
    """Allocate embedding dimensions between the first level and deeper levels in proportion to vertex counts."""
    tables = GraphTables(spark, data_dir)
    return hierarchy.split_dimensions(tables.listed, tables.labelled_edges, options.dim)


DIMENSION_SPLIT_SQL = f"""{_BORDER_CTE},
sizes AS (SELECT (SELECT count(*) FROM vertices) AS n, (SELECT count(*) FROM border) AS b)
SELECT n AS vertices, b AS border, 128 - next_dim AS level_dim, next_dim
FROM (SELECT *, CASE WHEN n = 0 THEN 0 ELSE floor(b::DOUBLE / (n + b) * 128) END::INT AS next_dim FROM sizes)"""


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored level with its embedding block offset and dimension, and region size statistics."""
    tables = GraphTables(spark, data_dir)
    return hierarchy.level_summary(tables.read("vertex_regions"), tables.levels)


LEVEL_SUMMARY_SQL = f"""{BASE_CTES}
SELECT depth, dim, dim_offset, zero_vector, coalesce(sum(size), 0)::BIGINT AS vertices,
       count(*) FILTER (region_id <> -1) AS region_count,
       coalesce(max(size) FILTER (region_id = -1), 0) AS unreached, coalesce(max(size), 0) AS largest_region
FROM levels
LEFT JOIN (SELECT depth, region_id, count(*) AS size FROM vertex_regions GROUP BY ALL) USING (depth)
GROUP BY ALL"""


def level_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the graph of every stored level from the current edges."""
    return GraphTables(spark, data_dir).hierarchy.edges


_LEVEL_EDGES_CTE = f"""{BASE_CTES},
level_edges AS (
    SELECT l.depth, src, dst, coalesce(s.region_id, -1) AS src_region, coalesce(d.region_id, -1) AS dst_region
    FROM (SELECT *, unnest((SELECT list(depth) FROM levels)) AS depth FROM edges) l
    LEFT JOIN vertex_regions s ON s.vertex = src AND s.depth = l.depth
    LEFT JOIN vertex_regions d ON d.vertex = dst AND d.depth = l.depth
    QUALIFY l.depth <= coalesce(
        min(l.depth) FILTER (src_region = dst_region) OVER (PARTITION BY src, dst), l.depth
    )
)"""
LEVEL_EDGES_SQL = f"{_LEVEL_EDGES_CTE} SELECT * FROM level_edges"


def audit_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and obsolete labels in the stored hierarchy relative to the current graph."""
    return hierarchy.hierarchy_audit(GraphTables(spark, data_dir).hierarchy)


HIERARCHY_AUDIT_SQL = f"""{_LEVEL_EDGES_CTE},
needed AS (
    SELECT unnest((SELECT list(depth) FROM levels WHERE level_no = 1)) AS depth, vertex FROM vertices
    UNION SELECT depth, unnest([src, dst]) FROM level_edges
),
stored AS (SELECT depth, vertex FROM vertex_regions JOIN levels USING (depth))
SELECT *, 'missing' AS finding FROM (FROM needed EXCEPT FROM stored)
UNION ALL SELECT *, 'obsolete' FROM (FROM stored EXCEPT FROM needed)"""


def partition_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each first-level region's members and size, including isolated and unassigned vertices."""
    return regions.partition_members(GraphTables(spark, data_dir).labels)


PARTITION_MEMBERS_SQL = f"""{BASE_CTES}
SELECT region_id, vertex, count(*) OVER (PARTITION BY region_id) AS region_size FROM members"""


def partition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, cut edge counts and conductance of each first-level region."""
    tables = GraphTables(spark, data_dir)
    return regions.partition_quality(tables.labels, tables.labelled_edges)


PARTITION_QUALITY_SQL = f"""{BASE_CTES},
counts AS (
    SELECT *, vertices / avg(vertices) OVER () AS size_ratio,
           (SELECT count(*) FROM labelled WHERE src_region = region_id AND dst_region = region_id)
               AS internal_edges,
           (SELECT count(*) FROM labelled WHERE src_region = region_id AND dst_region <> region_id) AS cut_out,
           (SELECT count(*) FROM labelled WHERE src_region <> region_id AND dst_region = region_id) AS cut_in
    FROM (SELECT region_id, count(*) AS vertices FROM members GROUP BY ALL)
)
SELECT *, (cut_out + cut_in) / nullif(2 * internal_edges + cut_out + cut_in, 0) AS conductance FROM counts"""


def build_region_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edges by source and destination first-level region to measure connectivity between regions."""
    return regions.region_graph(GraphTables(spark, data_dir).labelled_edges)


REGION_GRAPH_SQL = f"""{BASE_CTES}
SELECT src_region, dst_region, count(*) AS edges, count(DISTINCT src) AS senders,
       count(DISTINCT dst) AS receivers, count(*) / sum(count(*)) OVER (PARTITION BY src_region) AS share
FROM labelled GROUP BY src_region, dst_region"""
