"""Clean, sample and summarize a corpus of walks. Walks are rows with a `region_id` and a `path`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, xxhash64

from stratavec.functions.draws import seeded_hash
from stratavec.functions.paths import is_complete, is_well_formed
from stratavec.operators.joins import level_keys, lookup_join
from stratavec.operators.ranking import top_per_group
from stratavec.operators.sizing import (
    materialize_if_expensive,
    repartition_across_tasks,
)
from stratavec.options import DEFAULT_SEED, require_positive_ints


def model_keys(df: DataFrame) -> list[str]:
    """Return the key columns that identify a region's corpus, and therefore its model."""
    return [*level_keys(df), "region_id"]


def clean_walks(walk_log: DataFrame) -> DataFrame:
    """Return the deduplicated, well-formed rows of a walk log as (walk_id, region_id, path)."""
    return (
        walk_log.filter(is_well_formed("path"))
        .select("walk_id", "region_id", "path")
        .distinct()
    )


def complete_walks(walks: DataFrame, walk_length: int) -> DataFrame:
    """Return the walks with at least `walk_length` vertices."""
    return walks.filter(is_complete("path", walk_length))


def distinct_walks(walks: DataFrame) -> DataFrame:
    """Deduplicate walks by region and path, with a `copies` count and, if the walks have ids, the smallest `walk_id`."""
    min_walk_id = (
        [F.min("walk_id").alias("walk_id")] if "walk_id" in walks.columns else []
    )
    return walks.groupBy(*model_keys(walks), "path").agg(
        *min_walk_id, count("*").alias("copies")
    )


def cap_walks(walks: DataFrame, limit: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniformly sample up to `limit` walks per region, adding a 1-based `slot` and the region's `available` count."""
    require_positive_ints(limit=limit)
    keys = model_keys(walks)
    walks = materialize_if_expensive(walks)
    hashed = walks.selectExpr("*", f"{seeded_hash(seed, 'cap', *walks.columns)} AS lot")
    sampled = top_per_group(hashed, keys, ["lot", "path"], limit, "slot").drop("lot")
    return lookup_join(
        sampled, walks.groupBy(*keys).agg(count("*").alias("available")), keys, "inner"
    )


def cap_walks_per_edge(
    walks: DataFrame, limit: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep the `limit` longest walks per last edge (prev, cur), adding `path_length` and a 1-based `slot`."""
    require_positive_ints(limit=limit)
    with_last_edge = walks.filter("size(path) > 1").selectExpr(
        "try_element_at(path, -2) AS prev",
        "try_element_at(path, -1) AS cur",
        "size(path) AS path_length",
        "*",
        f"{seeded_hash(seed, 'cap', *walks.columns)} AS lot",
    )
    return top_per_group(
        with_last_edge, ["prev", "cur"], [desc("path_length"), "lot"], limit, "slot"
    ).drop("lot")


def walk_sentences(walks: DataFrame) -> DataFrame:
    """Replace `path` with `sentence`, an array of the vertex ids as decimal strings."""
    return walks.selectExpr(
        "* EXCEPT (path)", "CAST(path AS array<string>) AS sentence"
    )


def walk_vocabulary(walks: DataFrame, min_count: int = 1) -> DataFrame:
    """Return (region_id, vertex, freq) for vertices that occur at least `min_count` times in a region's walks."""
    keys = model_keys(walks)
    visits = walks.selectExpr(*keys, "explode(path) AS vertex").groupBy(*keys, "vertex")
    return visits.agg(count("*").alias("freq")).filter(col("freq") >= min_count)


def drop_rare_vertices(walks: DataFrame, min_count: int) -> DataFrame:
    """Remove vertices that occur fewer than `min_count` times in their region from each path. Paths may become empty."""
    keys = model_keys(walks)
    keyed_walks = walks.withColumn("route", xxhash64("path"))
    visits = keyed_walks.selectExpr(*keys, "route", "explode(path) AS vertex")
    rare_vertices = (
        visits.groupBy(*keys, "vertex")
        .count()
        .filter(col("count") < min_count)
        .drop("count")
    )
    rare_by_path = lookup_join(
        visits, rare_vertices, [*keys, "vertex"], "inner"
    ).groupBy(*keys, "route")
    keyed_walks = lookup_join(
        keyed_walks,
        rare_by_path.agg(collect_set("vertex").alias("rare")),
        [*keys, "route"],
    )
    filtered_path = expr(
        "IF(rare IS NULL, path, filter(path, vertex -> NOT array_contains(rare, vertex)))"
    )
    return keyed_walks.withColumn("path", filtered_path).select(*walks.columns)


def visit_counts(walks: DataFrame) -> DataFrame:
    """Return (region_id, vertex, freq, walks, starts): counts of occurrences, walks containing and walks starting at a vertex."""
    keys = model_keys(walks)
    # Append each path's distinct vertices so that the same explode also counts the walks containing a vertex.
    extended_paths = walks.selectExpr(
        *keys, "size(path) AS length", "path || array_distinct(path) AS ids"
    )
    return (
        extended_paths.selectExpr("*", "posexplode_outer(ids) AS (place, vertex)")
        .groupBy(*keys, "vertex")
        .agg(
            expr("count_if(place < length) AS freq"),
            expr("count_if(place >= length) AS walks"),
            expr("count_if(place = 0) AS starts"),
        )
    )


def region_corpus_stats(walks: DataFrame) -> DataFrame:
    """Return (region_id, walks, tokens, vertices): the corpus and vocabulary size of each region."""
    return (
        visit_counts(walks)
        .groupBy(*model_keys(walks))
        .agg(
            expr("sum(starts) AS walks"),
            expr("sum(freq) AS tokens"),
            expr("count(*) AS vertices"),
        )
    )


def walk_cooccurrence(walks: DataFrame, window: int) -> DataFrame:
    """Return symmetric co-occurrence counts (region_id, vertex, context, pair_count) for positions 1 to `window` apart.

    Each pair is counted and shuffled in canonical order only, then mirrored.
    """
    require_positive_ints(window=window)
    keys = model_keys(walks)
    visits = repartition_across_tasks(walks, *walks.columns).selectExpr(
        *keys, "path", "posexplode(path) AS (place, one)"
    )
    pairs = visits.selectExpr(
        *keys, "one", f"explode(slice(path, place + 2, {window})) AS other"
    )
    counts = pairs.groupBy(
        *keys, expr("least(one, other) AS low"), expr("greatest(one, other) AS high")
    ).count()
    mirror_sql = "stack(2, low, high, IF(low = high, 2 * count, count), high, low, IF(low = high, NULL, count))"
    mirrored = counts.selectExpr(
        *keys, f"{mirror_sql} AS (vertex, context, pair_count)"
    )
    return mirrored.filter("pair_count IS NOT NULL")


def walk_coverage(walks: DataFrame, labels: DataFrame, min_count: int) -> DataFrame:
    """Count each region's members, those visited by its own walks, and those visited at least `min_count` times."""
    members = labels.join(walk_vocabulary(walks), ["region_id", "vertex"], "left")
    counts = members.groupBy("region_id").agg(
        expr("count(*) AS members"),
        expr("count(freq) AS visited"),
        expr(f"count_if(freq >= {min_count}) AS frequent"),
    )
    return counts.selectExpr("*", "frequent / members AS coverage")
