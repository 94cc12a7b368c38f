"""Jobs that clean, sample, summarize, validate and train on the stored walk log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratavec.jobs.views import BASE_CTES
from stratavec.jobs.walks import TWO_STEPS
from stratavec.operators import corpus, training, walk_checks
from stratavec.options import Options
from stratavec.sources.catalog import save_table
from stratavec.sources.tables import GraphTables

MAX_WALKS_PER_GROUP = 20
MIN_VISITS = 5
# A stored corpus has far fewer walks per vertex than a newly generated one, so train for multiple epochs.
STORED_CORPUS_OPTIONS = Options(min_count=MIN_VISITS, epochs=3)

_VISITS_CTE = f"{BASE_CTES}, visits AS (SELECT walk_id, region_id, unnest(path) AS vertex FROM complete)"


def distinct_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate walks by region and path, and count the occurrences of each."""
    return corpus.distinct_walks(GraphTables(spark, data_dir).walks).select(
        "walk_id", "region_id", "path", "copies"
    )


DISTINCT_WALKS_SQL = f"""{BASE_CTES}
SELECT min(walk_id) AS walk_id, region_id, path, count(*) AS copies FROM walks GROUP BY region_id, path"""


def complete_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed walks that reached the full walk length."""
    return GraphTables(spark, data_dir).complete_walks


COMPLETE_WALKS_SQL = f"{BASE_CTES} SELECT * FROM complete"


def cap_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 complete walks per region, and report the number available before sampling."""
    sampled_walks = corpus.cap_walks(
        GraphTables(spark, data_dir).complete_walks, MAX_WALKS_PER_GROUP
    )
    return sampled_walks.select("region_id", "slot", "available", "walk_id", "path")


def cap_walks_per_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group walks by their final edge and keep the 20 longest in each group."""
    longest_walks = corpus.cap_walks_per_edge(
        GraphTables(spark, data_dir).walks, MAX_WALKS_PER_GROUP
    )
    return longest_walks.select("prev", "cur", "slot", "path_length", "walk_id", "path")


def list_trainable_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions that have complete walks, with their walk, token and distinct vertex counts."""
    return corpus.region_corpus_stats(GraphTables(spark, data_dir).complete_walks)


CORPUS_SIZES_SQL = f"""{_VISITS_CTE}
SELECT region_id, count(DISTINCT walk_id) AS walks, count(*) AS tokens, count(DISTINCT vertex) AS vertices
FROM visits GROUP BY ALL"""


def export_walk_sentences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "walk_sentences",
) -> DataFrame:
    """Write complete walks to `table` as string tokens, partitioned by region so each can be read independently."""
    sentences = corpus.walk_sentences(GraphTables(spark, data_dir).complete_walks)
    return save_table(sentences, table, output_dir, partition_by=["region_id"]).select(
        *sentences.columns
    )


WALK_SENTENCES_SQL = (
    f"{BASE_CTES} SELECT walk_id, region_id, path::VARCHAR[] AS sentence FROM complete"
)


def build_walk_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertex visits per region and keep the vertices that meet the minimum frequency for an embedding."""
    return corpus.walk_vocabulary(
        GraphTables(spark, data_dir).complete_walks, MIN_VISITS
    )


WALK_VOCABULARY_SQL = f"""{_VISITS_CTE}
SELECT region_id, vertex, count(*) AS freq FROM visits GROUP BY ALL HAVING freq >= 5"""


def walk_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertex co-occurrences within the context window, which each region's model learns from."""
    return corpus.walk_cooccurrence(
        GraphTables(spark, data_dir).complete_walks, Options.window
    )


COOCCURRENCE_SQL = f"""{BASE_CTES},
places AS (SELECT walk_id, region_id, unnest(path) AS vertex, unnest(range(len(path))) AS place FROM complete)
SELECT a.region_id, a.vertex, b.vertex AS context, count(*) AS pair_count
FROM places a JOIN places b ON a.walk_id = b.walk_id AND abs(a.place - b.place) BETWEEN 1 AND 5 GROUP BY ALL"""


def walk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus coverage per region, showing how many vertices would have no embedding."""
    tables = GraphTables(spark, data_dir)
    return corpus.walk_coverage(tables.complete_walks, tables.stored_labels, MIN_VISITS)


WALK_COVERAGE_SQL = f"""{_VISITS_CTE}
SELECT region_id, count(*) AS members, count(freq) AS visited, count(*) FILTER (freq >= 5) AS frequent,
       frequent / count(*) AS coverage
FROM stored_labels
LEFT JOIN (SELECT region_id, vertex, count(*) AS freq FROM visits GROUP BY ALL) USING (region_id, vertex)
GROUP BY region_id"""


def audit_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored walk against the current edges and regions."""
    tables = GraphTables(spark, data_dir)
    walk_log = tables.read("walk_log")
    return walk_checks.walk_audit(
        walk_log, tables.labelled_edges, tables.stored_labels, Options.walk_length
    )


WALK_AUDIT_SQL = f"""{BASE_CTES},
places AS (SELECT walk_id, region_id, unnest(path) AS vertex, unnest(path[2:]) AS next FROM walks),
judged AS (
    SELECT walk_id,
           CASE WHEN count(next) > count(e.src) THEN 'missing_edge'
                WHEN bool_or(p.vertex = next) THEN 'self_loop'
                WHEN bool_or(coalesce(l.region_id, -1) <> p.region_id) THEN 'wrong_region'
                WHEN count(*) < 20 THEN 'short' ELSE 'ok' END AS verdict,
           (count(next) - count(w.src))::INT AS bad_hops
    FROM places p LEFT JOIN stored_labels l ON l.vertex = p.vertex
    LEFT JOIN edges e ON e.src = p.vertex AND e.dst = next
    LEFT JOIN walkable w ON w.src = p.vertex AND w.dst = next AND w.region_id = p.region_id
    GROUP BY walk_id
)
SELECT walk_id, coalesce(verdict, 'malformed') AS verdict, bad_hops
FROM (SELECT DISTINCT walk_id FROM walk_log) LEFT JOIN judged USING (walk_id)"""


def walk_step_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure walk bias by comparing observed counts of each step type with those expected for uniform walks."""
    tables = GraphTables(spark, data_dir)
    return walk_checks.walk_step_mix(tables.walks, tables.walkable)


STEP_DISTRIBUTION_SQL = f"""{TWO_STEPS},
steps AS (
    SELECT region_id, prev, cur, kind AS taken
    FROM (SELECT unnest(path) AS prev, unnest(path[2:]) AS cur, unnest(path[3:]) AS nxt FROM walks)
    JOIN two_steps USING (prev, cur, nxt)
),
offers AS (
    SELECT prev, cur, offered, avg((kind = offered)::INT) AS share
    FROM (SELECT *, unnest(['return', 'common', 'outward']) AS offered FROM two_steps) GROUP BY ALL
)
SELECT region_id, offered AS kind, count(*) FILTER (taken = offered) AS observed, sum(share) AS expected
FROM steps JOIN offers USING (prev, cur) GROUP BY ALL"""


def fit_partition_vectors(
    spark: SparkSession, data_dir: str, options: Options = STORED_CORPUS_OPTIONS
) -> DataFrame:
    """Train a skip-gram model for every region on its stored complete walks."""
    walks = corpus.complete_walks(
        GraphTables(spark, data_dir).walks, options.walk_length
    )
    return training.fit_partition_vectors(walks, options.dim, options)
