"""Detect the license of every file in a directory tree using only DataFrame functions.

License files and in-file notices are matched to templates by cosine similarity of sparse TF-IDF vectors.
A file without its own notice inherits the license of the nearest ancestor folder that has a license file.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    lit,
    log,
    min_by,
    nvl,
    posexplode,
    regexp_extract,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
)

from stratavec.llm.license_passages import HEADER, VERSION_PATTERN, find_passages
from stratavec.llm.license_terms import CITATION_PATTERN, KeywordPrefilter, count_terms
from stratavec.llm.license_texts import RIGHTS_RESERVED, LICENSE_TEMPLATES
from stratavec.llm.records import hash128, text_or_empty
from stratavec.operators.joins import lookup_join
from stratavec.workspace import materialize

# Reported for a license file or SPDX tag that matches no template.
UNRECOGNIZED = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"
# Phrases indicating that a passage grants a license rather than just mentioning it.
GRANT_PATTERN = r"(?i)\b(?:under|licen[cs]ed|licen[cs]e(?=\s*[:=])|subject to|governed by|all rights reserved)\b"
# A passage also counts as a grant if it shares this many terms (four consecutive words) with the template.
MIN_FULL_TEXT_TERMS = 7

# Out-of-vocabulary terms get the IDF of a term that appears in half of the licenses.
_UNSEEN_IDF = math.log(2)
_SIMILARITY_DECIMALS = 6
_QUOTE_OR_LIST_PATTERN = r"""\A[^\p{L}\d]*?(?<!["'-])(?:["']|[-|] )[\p{L}\d]"""


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Detect the license of each (doc_id, path, text) row by matching it against (license, text) `templates`.

    Returns (doc_id, path, license, origin, similarity, evidence_path, folder_license, other_licenses). `origin` is
    "license_file" or "notice" if the license comes from the file's own text, "inherited" if it comes from the license
    file at `evidence_path`, and null if none is found. To expose conflicts, `folder_license` always holds the license
    the file would inherit, and `other_licenses` lists every other license its text matches.

    The full text is scanned, and a passage is skipped only if its terms cannot reach `min_similarity`. Passages are
    sentences, the header (the leading comments, or else the first paragraph), a license file's full text and its
    title (up to a version that starts within 200 characters), and runs of rights-related lines. A run can span a gap
    of four lines of up to 120 characters, and a new run starts after 51 such lines.

    A match in a license file's title or another file's header takes precedence. Otherwise the body is used, but only
    passages that grant a license count: a bare, quoted or listed name does not. Ties prefer an SPDX tag, then a grant,
    "All rights reserved", a bare name, higher similarity and finally the first identifier. For an SPDX OR expression
    the first operand is used; for an AND, all operands are reported in sorted order. A passage that states a version
    never matches a different one, and "not licensed under" is not a grant. A match with no shared bigram, such as the
    German word "mit", requires a license file, a legal keyword or "under".

    An unmatched license file or tag, including an empty or null file, yields "NOASSERTION" and still overrides
    ancestor folders. A row without a path belongs to no folder. Duplicate rows get identical results, empty input
    returns an empty DataFrame, and extra columns are ignored.
    """
    path_parts = F.filter(
        split(col("path").cast("string"), "/"), lambda part: ~part.isin("", ".")
    )
    parsed_files = files.select(
        "doc_id", "path", path_parts.alias("parts"), text_or_empty().alias("text")
    ).select(
        "doc_id",
        "path",
        "text",
        expr(
            "array_join(slice(parts, 1, greatest(array_size(parts) - 1, 0)), '/') AS folder"
        ),
        coalesce(
            try_element_at("parts", lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
        ).alias("declares"),
    )
    detected = materialize(
        _detect_declared_licenses(
            parsed_files,
            _build_template_vectors(files.sparkSession, templates),
            min_similarity,
        )
    )

    license_files = detected.filter("declares").fillna({"license": UNRECOGNIZED})
    license_match = struct("license", "similarity", "path")
    folder_licenses = license_files.groupBy("folder").agg(
        min_by(license_match, _match_sort_key("path")).alias("above")
    )
    has_own_license = col("declares") | col("license").isNotNull()
    with_inherited = lookup_join(
        detected,
        _find_nearest_licensed_ancestor(
            detected.select("folder").distinct(), folder_licenses
        ),
        ["folder"],
    )
    return with_inherited.select(
        "doc_id",
        "path",
        when(has_own_license, nvl("license", lit(UNRECOGNIZED)))
        .otherwise(col("above.license"))
        .alias("license"),
        when(col("declares"), "license_file")
        .when(has_own_license, "notice")
        .when(col("above").isNotNull(), "inherited")
        .alias("origin"),
        when(has_own_license, col("similarity"))
        .otherwise(col("above.similarity"))
        .alias("similarity"),
        when(has_own_license, col("path"))
        .otherwise(col("above.path"))
        .alias("evidence_path"),
        col("above.license").alias("folder_license"),
        expr(
            "nvl(array_except(matched, split(nvl(license, ''), ' AND ')), array()) AS other_licenses"
        ),
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return L2-normalized TF-IDF vectors as (template, license, term, idf, component, telling) rows.

    Document frequency is counted per license. `telling` flags bigrams and single words that form an entire template.
    """
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    texts = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "pair")
    )
    terms = count_terms(
        texts.selectExpr("template", "pair[0] AS license", "pair[1] AS text"),
        "template",
        "license",
    )
    doc_frequency = array_size(collect_set("license").over(Window.partitionBy("term")))
    weighted = terms.withColumn("idf", log((len(dict(templates)) + 1) / doc_frequency))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    normalized = weighted.withColumn("component", weight / norm)
    return materialize(
        normalized.selectExpr(
            "* EXCEPT (tf)", "contains(term, ' ') OR component = 1 AS telling"
        )
    )


def _detect_declared_licenses(
    files: DataFrame, template_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Replace `text` with the declared `license`, its `similarity`, and the list of all `matched` licenses.

    Files with identical passages are resolved once. Notices usually differ only in a copyright line, so passages are
    also deduplicated across files before scoring.
    """
    prefilter = KeywordPrefilter.for_templates(
        template_vectors, min_similarity - 10**-_SIMILARITY_DECIMALS
    )
    passages_col = find_passages(col("text"), col("declares"), prefilter)
    scanned = materialize(files.withColumn("passages", passages_col).drop("text"))
    keyed = scanned.withColumn(
        "wording", when(col("passages").isNotNull(), hash128(col("passages")))
    )

    cites_license = (
        col("declares") | col("tagged") | col("text").rlike(CITATION_PATTERN)
    )
    passages = keyed.selectExpr("wording", "declares", "inline(passages)").withColumn(
        "cites", cites_license
    )
    passages = passages.withColumn(
        "passage", hash128(concat(col("cites").cast("string"), "text"))
    )
    scored = materialize(
        _match_passages(
            passages.select("passage", "text", "cites"),
            template_vectors,
            min_similarity,
        )
    )
    resolved = materialize(
        _resolve_license(
            lookup_join(passages.drop("text").distinct(), scored, ["passage"])
        )
    )
    return lookup_join(keyed.drop("passages"), resolved, ["wording"]).drop("wording")


def _match_passages(
    passages: DataFrame, template_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return (passage, license, similarity, grants) for the best match of each distinct (passage, text, cites)."""
    flag_cols = {
        "worded": col("text").rlike(GRANT_PATTERN),
        "quoted": col("text").rlike(_QUOTE_OR_LIST_PATTERN),
    }
    deduplicated = passages.distinct().repartition("passage").withColumns(flag_cols)
    term_idfs = template_vectors.groupBy("term").agg(F.max("idf").alias("idf"))
    terms = count_terms(deduplicated, "passage", "cites", *flag_cols).join(
        broadcast(term_idfs), "term", "left"
    )
    weight = col("tf") * nvl("idf", lit(_UNSEEN_IDF))
    passage_window = Window.partitionBy("passage")
    normalized_weight = weight / sqrt(F.sum(weight * weight).over(passage_window))
    terms = terms.withColumns(
        {
            "share": normalized_weight,
            "versioned": F.max(col("term").rlike(f"^{VERSION_PATTERN}$")).over(
                passage_window
            ),
        }
    )
    version = regexp_extract("license", r"-(\d(?:\.[1-9]\d*)?)(?:\.0)?$", 1)
    shared_terms = terms.join(
        broadcast(template_vectors.drop("idf").withColumn("version", version)), "term"
    )
    similarities = shared_terms.groupBy("passage", "template", "license").agg(
        expr(f"round(sum(share * component), {_SIMILARITY_DECIMALS}) AS similarity"),
        expr("max(NOT versioned OR version IN ('', term)) AS version_fits"),
        expr("max(telling OR cites) AS meant"),
        expr(
            f"max(worded) OR count(*) >= {MIN_FULL_TEXT_TERMS} AND NOT max(quoted) AS grants"
        ),
    )
    best_match = min_by(
        struct("license", "similarity", "grants"), _match_sort_key("template")
    ).alias("best")
    matches = similarities.filter(
        col("version_fits") & col("meant") & (col("similarity") >= min_similarity)
    )
    return matches.groupBy("passage").agg(best_match).select("passage", "best.*")


def _resolve_license(passages: DataFrame) -> DataFrame:
    """Aggregate scored passages into one (wording, license, similarity, matched) row per `wording` hash."""
    matches = passages.filter("license IS NOT NULL OR tagged").fillna(
        {"license": UNRECOGNIZED}
    )
    priority_sql = f"""CASE
        WHEN tagged THEN 0
        WHEN declares OR grants THEN IF(license = '{RIGHTS_RESERVED}', 2, 1)
        WHEN cites AND zone = {HEADER} THEN 3
    END"""
    conjunction_sql = "array_join(array_sort(collect_set(license)), ' AND ')"
    combined_match = expr(
        f"named_struct('license', {conjunction_sql}, 'similarity', min(similarity))"
    )
    best_match = when(F.max("tagged"), combined_match).otherwise(
        min_by(struct("license", "similarity"), _match_sort_key())
    )
    candidates = matches.groupBy(
        "wording", "zone", expr(priority_sql).alias("standing")
    ).agg(best_match.alias("best"), collect_set("license").alias("matched"))
    resolved = candidates.groupBy("wording").agg(
        expr(
            "min_by(best, IF(standing IS NULL, NULL, struct(zone, standing))) AS best"
        ),
        expr("array_sort(array_distinct(flatten(collect_list(matched)))) AS matched"),
    )
    return resolved.select("wording", "best.*", "matched")


def _match_sort_key(*tie_breakers: str) -> Column:
    no_grant = col("license").isin(RIGHTS_RESERVED, UNRECOGNIZED)
    return struct(no_grant, -nvl("similarity", lit(0.0)), "license", *tie_breakers)


def _find_nearest_licensed_ancestor(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Return (folder, above), where `above` is the license of the folder itself or of its nearest licensed ancestor.

    The root is an ancestor of every folder, so its license is attached as a scalar subquery instead of being joined.
    """
    prefixes_sql = "transform(split(folder, '/'), (name, depth) -> substring_index(folder, '/', depth + 1))"
    ancestors = folders.selectExpr(
        "folder", f"posexplode({prefixes_sql}) AS (depth, ancestor)"
    )
    ancestor_licenses = lookup_join(
        ancestors, folder_licenses.withColumnRenamed("folder", "ancestor"), ["ancestor"]
    )
    nearest = ancestor_licenses.groupBy("folder").agg(
        expr("max_by(above, IF(above IS NULL, NULL, depth)) AS above")
    )
    return nearest.withColumn(
        "above",
        coalesce(
            "above", folder_licenses.filter("folder = ''").select("above").scalar()
        ),
    )
