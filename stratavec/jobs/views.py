"""Common table expressions shared by the jobs' SQL statements, in the DuckDB dialect."""


def is_valid_vector_sql(vector: str, width: int | str) -> str:
    """Return a SQL predicate that checks that `vector` has exactly `width` components, all finite."""
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = {width} AND {finite_count} = {width}, false)"


def zeros_sql(width: int | str) -> str:
    return f"list_resize([]::DOUBLE[], {width}, 0::DOUBLE)"


def cosine_sql(left: str, right: str) -> str:
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"(list_dot_product({left}, {right}) / ({norm_product}))"


BASE_CTES = f"""
WITH RECURSIVE
sightings AS (SELECT * FROM edge_log WHERE src >= 0 AND dst >= 0),
edges AS (SELECT DISTINCT src, dst FROM sightings),
neighbors AS (SELECT src AS vertex, dst AS neighbor FROM edges UNION SELECT dst, src FROM edges),
vertices AS (SELECT vertex FROM neighbors UNION SELECT vertex FROM vertex_list WHERE vertex >= 0),
stored_labels AS (SELECT vertex, region_id FROM vertex_regions WHERE depth = 1),
members AS (
    SELECT vertex, coalesce(region_id, -1) AS region_id FROM vertices LEFT JOIN stored_labels USING (vertex)
),
labelled AS (
    SELECT src, dst, coalesce(s.region_id, -1) AS src_region, coalesce(d.region_id, -1) AS dst_region
    FROM edges LEFT JOIN stored_labels s ON s.vertex = src LEFT JOIN stored_labels d ON d.vertex = dst
),
walkable AS (
    SELECT src_region AS region_id, src, dst FROM labelled WHERE src_region = dst_region AND src <> dst
),
levels AS (
    SELECT *, row_number() OVER (ORDER BY depth) AS level_no,
           (sum(dim) OVER (ORDER BY depth) - dim)::BIGINT AS dim_offset, (sum(dim) OVER ())::BIGINT AS width
    FROM hierarchy_levels WHERE dim > 0
),
walks AS (
    SELECT DISTINCT walk_id, region_id, path FROM walk_log
    WHERE len(path) > 0 AND len(list_filter(path, lambda id: id >= 0)) = len(path)
),
complete AS (SELECT * FROM walks WHERE len(path) >= 20),
usable AS MATERIALIZED (
    SELECT * FROM vertex_vectors WHERE {is_valid_vector_sql("vector", 64)} AND len(list_filter(vector, lambda x: x <> 0)) > 0
)"""
