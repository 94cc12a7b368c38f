"""Graph ingestion and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stratavec.jobs.views import BASE_CTES
from stratavec.operators import components, graph, regions, sketches
from stratavec.sources import edge_lists, orders, rmat
from stratavec.sources.catalog import save_table
from stratavec.sources.tables import GraphTables
from stratavec.workspace import materialize


def random_graph_size(tables: GraphTables) -> tuple[int, int]:
    """Return the (vertex, edge) counts to generate: one vertex and 2.5 edges per row of `vertex_list`."""
    num_vertices = tables.read("vertex_list").count()
    return num_vertices, 5 * num_vertices // 2


def generate_rmat_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an R-MAT graph with skewed degrees, sized to match `vertex_list`, for testing settings."""
    return rmat.rmat_edges(spark, *random_graph_size(GraphTables(spark, data_dir)))


def import_edge_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "imported_edges",
    text_dir: str | None = None,
) -> DataFrame:
    """Parse edge-list text into `table` and write malformed lines to `<table>_quarantine`.

    Reads the files in `text_dir` if provided, otherwise the `edge_lines` table. Returns each edge with the
    number of lines and files it appears in.
    """
    lines = (
        edge_lists.read_edge_lines(spark, text_dir)
        if text_dir
        else GraphTables(spark, data_dir).read("edge_lines")
    )
    parsed = edge_lists.parse_edge_lines(lines)
    parsed = materialize(
        parsed.withColumn("line", expr("IF(verdict = 'rejected', line, NULL)"))
    )
    save_table(edge_lists.rejected_lines(parsed), f"{table}_quarantine", output_dir)
    edges = materialize(edge_lists.accepted_edges(parsed))
    save_table(edges.select("src", "dst"), table, output_dir)
    return edges


IMPORTED_EDGES_SQL = r"""
WITH split AS (SELECT file_name, regexp_extract_all(line, '[^ \t\r\n]+') AS fields FROM edge_lines),
ids AS (
    SELECT file_name, TRY_CAST(fields[1] AS BIGINT) AS src, TRY_CAST(fields[2] AS BIGINT) AS dst FROM split
    WHERE regexp_full_match(fields[1], '[0-9]+') AND regexp_full_match(fields[2], '[0-9]+')
)
SELECT src, dst, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM ids WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL"""


def validate_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "clean_edges",
) -> DataFrame:
    """Write deduplicated valid edges to `table` and rows with invalid ids to `<table>_quarantine`.

    Returns row counts per validation status: 'null_id', 'negative_id', 'repeat', 'self_loop' or 'ok'. The edge
    log's schema is inferred from its files so that a missing or mistyped id column fails the job.
    """
    edge_log = spark.read.parquet(GraphTables(spark, data_dir).path("edge_log"))
    clean_edges = save_table(graph.clean_edges(edge_log), table, output_dir)
    save_table(graph.filter_invalid_edges(edge_log), f"{table}_quarantine", output_dir)
    return graph.edge_validation_counts(edge_log, clean_edges)


EDGE_VALIDATION_SQL = """
WITH judged AS (
    SELECT CASE WHEN src IS NULL OR dst IS NULL THEN 'null_id' WHEN src < 0 OR dst < 0 THEN 'negative_id'
                WHEN row_number() OVER (PARTITION BY src, dst) > 1 THEN 'repeat'
                WHEN src = dst THEN 'self_loop' ELSE 'ok' END AS given
    FROM edge_log
)
SELECT verdict, count(given) AS row_count
FROM (VALUES ('null_id'), ('negative_id'), ('repeat'), ('self_loop'), ('ok')) verdicts(verdict)
LEFT JOIN judged ON given = verdict GROUP BY ALL"""


def _load_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = GraphTables(spark, data_dir)
    return graph.vertex_degrees(tables.sightings, tables.read("vertex_list"))


_DEGREES_CTE = f"""{BASE_CTES},
degrees AS (
    SELECT vertex, vertex IN (SELECT vertex FROM vertex_list) AS listed,
           (SELECT count(*) FROM edges WHERE src = v.vertex) AS out_degree,
           (SELECT count(*) FROM edges WHERE dst = v.vertex) AS in_degree,
           (SELECT count(*) FROM neighbors n WHERE n.vertex = v.vertex) AS degree
    FROM vertices v
)"""


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all vertices, including isolated ones, with their degrees and whether they appear in `vertex_list`."""
    return _load_degrees(spark, data_dir).drop("degree")


VERTEX_DEGREES_SQL = (
    f"{_DEGREES_CTE} SELECT vertex, listed, out_degree, in_degree FROM degrees"
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by degree to identify hubs, sinks and isolated vertices before choosing settings."""
    return graph.degree_distribution(_load_degrees(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""{_DEGREES_CTE}
SELECT direction, degree, count(*) AS vertices,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
FROM (SELECT unnest(['out', 'in', 'both']) AS direction, unnest([out_degree, in_degree, degree]) AS degree
      FROM degrees)
GROUP BY direction, degree"""


def neighbor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's sorted, distinct neighbors, ignoring edge direction."""
    return graph.neighbor_sets(GraphTables(spark, data_dir).sightings)


NEIGHBOR_SETS_SQL = f"""{BASE_CTES}
SELECT vertex, list(neighbor ORDER BY neighbor) AS neighbors, count(*) AS degree FROM neighbors GROUP BY ALL"""


def neighbor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighbor sets in pages of 1,000, for graphs whose hubs have too many neighbors for one row."""
    return graph.neighbor_pages(GraphTables(spark, data_dir).sightings)


NEIGHBOR_PAGES_SQL = f"""{BASE_CTES}
SELECT vertex, page, list(neighbor ORDER BY neighbor) AS neighbors
FROM (SELECT *, (row_number() OVER (PARTITION BY vertex ORDER BY neighbor) + 999) // 1000 AS page
      FROM neighbors)
GROUP BY ALL"""


def drop_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop isolated vertices from the stored first-level labels, since walks start only at vertices with an edge."""
    tables = GraphTables(spark, data_dir)
    return regions.drop_isolated(tables.stored_labels, tables.sightings)


CONNECTED_LABELS_SQL = f"{BASE_CTES} SELECT * FROM stored_labels WHERE vertex IN (SELECT vertex FROM neighbors)"


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph. Regions and walks cannot span components."""
    tables = GraphTables(spark, data_dir)
    return components.connected_components(tables.vertices, tables.sightings)


CONNECTED_COMPONENTS_SQL = f"""{BASE_CTES},
smallest(vertex, component) USING KEY (vertex) AS (
    SELECT vertex, vertex FROM vertices
    UNION ALL
    SELECT n.neighbor, min(s.component)
    FROM smallest s JOIN neighbors n USING (vertex) JOIN recurring.smallest known ON known.vertex = n.neighbor
    WHERE s.component < known.component GROUP BY n.neighbor
)
SELECT vertex, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest"""


def build_copurchase_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an undirected co-purchase graph by linking products on consecutive lines of an order."""
    return orders.copurchase_edges(GraphTables(spark, data_dir).order_lines)


COPURCHASE_EDGES_SQL = """
WITH steps AS (
    SELECT l_orderkey, l_partkey AS src,
           lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey) AS dst
    FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_partkey FROM lineitem
          WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey >= 0)
    QUALIFY dst IS NOT NULL
)
SELECT src, dst, count(*) AS order_count
FROM (SELECT * FROM steps UNION SELECT l_orderkey, dst, src FROM steps) GROUP BY ALL"""


def approx_neighbor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate neighborhood overlap between adjacent vertices, indicating whether the walk parameter q matters."""
    return sketches.approx_neighbor_overlap(GraphTables(spark, data_dir).sightings)


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vertices a region seeded at each vertex could reach within three hops."""
    tables = GraphTables(spark, data_dir)
    return sketches.approx_reach(tables.vertices, tables.edges)


def approx_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct vertex and edge counts by day, for planning region counts and model sizes."""
    return sketches.approx_graph_growth(
        graph.filter_valid_edges(GraphTables(spark, data_dir).read("edge_log"))
    )
