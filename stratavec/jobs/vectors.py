"""Jobs that assemble, publish, validate and update stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratavec.jobs.views import BASE_CTES, cosine_sql, is_valid_vector_sql, zeros_sql
from stratavec.operators import alignment, blocks, embeddings
from stratavec.plans import maintain
from stratavec.sources import catalog
from stratavec.sources.tables import PUBLISHED_DIM, REGION_DIM, GraphTables
from stratavec.workspace import new_temp_path


def lookup_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each region member's vector in that region's stored model, defaulting to zeros."""
    tables = GraphTables(spark, data_dir)
    return blocks.lookup_vectors(
        tables.stored_labels, tables.read("region_vectors"), REGION_DIM
    )


MEMBER_VECTORS_SQL = f"""{BASE_CTES}
SELECT vertex, region_id, m.vector IS NOT NULL AS found, coalesce(m.vector, {zeros_sql(36)}) AS vector
FROM stored_labels
LEFT JOIN (SELECT DISTINCT * FROM region_vectors WHERE {is_valid_vector_sql("vector", 36)}) m USING (vertex, region_id)"""


def zero_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an all-zero block for each member of a level with too few dimensions to train."""
    tables = GraphTables(spark, data_dir)
    return blocks.zero_vectors(tables.read("vertex_regions"), tables.levels)


ZERO_BLOCKS_SQL = f"""{BASE_CTES}
SELECT depth, vertex, {zeros_sql("dim")} AS vector
FROM vertex_regions JOIN levels USING (depth) WHERE zero_vector"""

_BLOCKS_CTE = f"""{BASE_CTES},
blocks AS (SELECT DISTINCT * FROM level_blocks JOIN levels USING (depth) WHERE {is_valid_vector_sql("vector", "dim")})"""


def pad_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each valid stored block to the full vector width, so that blocks can be summed across levels."""
    tables = GraphTables(spark, data_dir)
    valid_blocks = blocks.filter_valid_blocks(
        tables.read("level_blocks"), tables.levels
    )
    return blocks.pad_blocks(
        valid_blocks.dropDuplicates(["vertex", "depth"]), tables.levels
    )


PADDED_BLOCKS_SQL = f"""{_BLOCKS_CTE}
SELECT vertex, depth, {zeros_sql("dim_offset")} || vector || {zeros_sql("width - dim_offset - dim")} AS vector
FROM blocks"""


def merge_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the valid stored blocks of all levels into one vector per vertex."""
    tables = GraphTables(spark, data_dir)
    return blocks.merge_levels(
        blocks.filter_valid_blocks(tables.read("level_blocks"), tables.levels),
        tables.levels,
    )


MERGED_VECTORS_SQL = f"""{_BLOCKS_CTE}
SELECT vertex, flatten(list(coalesce(vector, {zeros_sql("levels.dim")}) ORDER BY depth)) AS vector
FROM (SELECT DISTINCT vertex, unnest((SELECT list(depth) FROM levels)) AS depth FROM blocks)
JOIN levels USING (depth) LEFT JOIN blocks USING (vertex, depth) GROUP BY vertex"""


def sum_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each vertex's valid vectors across the published embedding and its deduplicated updates."""
    tables = GraphTables(spark, data_dir)
    published, updates = (
        embeddings.filter_valid_vectors(
            tables.read(name).filter("vertex >= 0"), PUBLISHED_DIM
        )
        for name in ("vertex_vectors", "vector_updates")
    )
    return blocks.sum_vectors(
        [published, updates.dropDuplicates(["update_id"])], PUBLISHED_DIM
    )


VECTOR_SUMS_SQL = f"""
WITH pooled AS (
    SELECT vertex, vector FROM vertex_vectors
    UNION ALL SELECT vertex, vector FROM (SELECT DISTINCT * FROM vector_updates)
),
totals AS (
    SELECT vertex, place, count(*) AS vector_count, sum(x) AS total
    FROM (SELECT vertex, unnest(vector) AS x, unnest(range(64)) AS place
          FROM pooled WHERE vertex >= 0 AND {is_valid_vector_sql("vector", 64)})
    GROUP BY ALL
)
SELECT vertex, vector_count, list(total ORDER BY place) AS vector FROM totals GROUP BY ALL"""


def align_region_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate the stored region models into a common space, so that vectors are comparable across regions."""
    tables = GraphTables(spark, data_dir)
    return alignment.align_region_vectors(
        tables.read("region_vectors"), tables.stored_labels, tables.edges, REGION_DIM
    )


def merge_region_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the models of overlapping regions on their shared vertices and merge them into one vector per vertex."""
    return alignment.merge_region_models(
        GraphTables(spark, data_dir).read("region_models"), REGION_DIM
    )


def save_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "published_embedding",
) -> DataFrame:
    """Overwrite the catalog table `table` with the embedding's valid vectors, and read it back."""
    vectors = embeddings.filter_valid_vectors(
        GraphTables(spark, data_dir).read("vertex_vectors"), PUBLISHED_DIM
    )
    return catalog.save_embeddings(vectors, table, output_dir)


VALID_VECTORS_SQL = f"SELECT vertex, vector FROM vertex_vectors WHERE {is_valid_vector_sql('vector', 64)}"


def preview_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first 30 valid vectors as lines of text."""
    vectors = embeddings.filter_valid_vectors(
        GraphTables(spark, data_dir).read("vertex_vectors"), PUBLISHED_DIM
    )
    return embeddings.preview_embeddings(vectors)


def audit_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the published embedding against the graph, flagging missing, orphaned, malformed and zero vectors."""
    tables = GraphTables(spark, data_dir)
    return embeddings.audit_embedding(
        tables.read("vertex_vectors"), tables.vertices, PUBLISHED_DIM
    )


VECTOR_STATUS_SQL = f"""{BASE_CTES}
SELECT vertex,
       CASE WHEN v.vertex IS NULL THEN 'orphan' WHEN vector IS NULL THEN 'missing'
            WHEN len(vector) <> 64 THEN 'wrong_width' WHEN NOT {is_valid_vector_sql("vector", 64)} THEN 'non_finite'
            WHEN vector = {zeros_sql(64)} THEN 'zero' ELSE 'ok' END AS status,
       CASE WHEN v.vertex IS NOT NULL AND {is_valid_vector_sql("vector", 64)}
            THEN sqrt(list_sum(list_transform(vector, lambda x: x * x))) END AS norm
FROM vertices v FULL JOIN vertex_vectors USING (vertex)"""


def upsert_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "vector_updates_quarantine",
) -> DataFrame:
    """Upsert or delete each vector using its latest update; quarantine invalid updates in the catalog table `table`.

    The target is stored in `output_dir` and is seeded with the valid vectors of the published embedding.
    """
    tables = GraphTables(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "output")
    store = maintain.vector_store(spark, f"{output_dir}/vectors")
    updates = tables.read("vector_updates")
    if store.latest_version() is None:
        maintain.seed_vector_store(store, tables.read("vertex_vectors"), PUBLISHED_DIM)
    catalog.save_table(
        embeddings.invalid_updates(updates, PUBLISHED_DIM), table, output_dir
    )
    return maintain.upsert_embeddings(store, updates, PUBLISHED_DIM)


LATEST_UPDATES_SQL = f"""
SELECT vertex, update_id, timezone('UTC', written_at) AS written_at, vector IS NULL AS removed, vector
FROM vector_updates WHERE vertex >= 0 AND (vector IS NULL OR {is_valid_vector_sql("vector", 64)})
QUALIFY row_number() OVER (PARTITION BY vertex ORDER BY written_at DESC, update_id DESC) = 1"""

UPSERTED_VECTORS_SQL = f"""
WITH winners AS ({LATEST_UPDATES_SQL})
SELECT vertex, vector, update_id FROM winners WHERE NOT removed
UNION ALL SELECT *, NULL FROM ({VALID_VECTORS_SQL}) ANTI JOIN winners USING (vertex)"""


def infer_new_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the mean of its neighbours' vectors for each vertex that has edges but no valid, non-zero vector."""
    tables = GraphTables(spark, data_dir)
    return embeddings.infer_new_vectors(
        tables.sightings, tables.read("vertex_vectors"), PUBLISHED_DIM
    )


NEIGHBOR_MEANS_SQL = f"""{BASE_CTES},
lacking AS (SELECT DISTINCT vertex FROM neighbors ANTI JOIN usable USING (vertex)),
components AS (
    SELECT vertex, place, count(*) AS donors, avg(x) AS mean
    FROM (SELECT n.vertex, unnest(vector) AS x, unnest(range(64)) AS place
          FROM lacking JOIN neighbors n USING (vertex) JOIN usable ON usable.vertex = neighbor)
    GROUP BY ALL
),
means AS (SELECT vertex, donors, list(mean ORDER BY place) AS vector FROM components GROUP BY ALL)
SELECT vertex, coalesce(donors, 0) AS donors, coalesce(vector, {zeros_sql(64)}) AS vector
FROM lacking LEFT JOIN means USING (vertex)"""


def republish_embedding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "republished_embedding",
) -> DataFrame:
    """Publish the embedding, reload it using only its table name and directory, apply updates and return the diff."""
    save_embeddings(spark, data_dir, output_dir, table)
    updates = GraphTables(spark, data_dir).read("vector_updates")
    return maintain.republish_embedding(updates, PUBLISHED_DIM, table, output_dir)


VECTOR_CHANGES_SQL = f"""
WITH a AS MATERIALIZED ({VALID_VECTORS_SQL}), b AS MATERIALIZED ({UPSERTED_VECTORS_SQL})
SELECT vertex,
       CASE WHEN a.vector IS NULL THEN 'added' WHEN b.vector IS NULL THEN 'removed'
            WHEN a.vector = b.vector THEN 'same' ELSE 'changed' END AS change,
       CASE WHEN a.vector <> {zeros_sql(64)} AND b.vector <> {zeros_sql(64)}
            THEN {cosine_sql("a.vector", "b.vector")} END AS cosine,
       b.vector
FROM a FULL JOIN b USING (vertex)"""
