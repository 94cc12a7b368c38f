"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the last return rows of
`docs` unchanged, preserving any extra columns. Every stage processes very long texts without truncation and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32

from stratavec.llm import jobs
from stratavec.llm.languages import UNDETERMINED, fit_language_model, identify_languages
from stratavec.llm.mixing import assign_cyclic_weights, mix_sources
from stratavec.llm.near_duplicates import drop_near_duplicates
from stratavec.llm.packing import pack_pieces
from stratavec.llm.quality import fit_quality_model, score_quality
from stratavec.llm.records import nest_rows, unnest_rows
from stratavec.llm.tokens import tokenize_and_split
from stratavec.workspace import drop_materialized, scratch_scope

# Low enough to retain bilingual and very short texts.
MIN_LANGUAGE_SCORE = 0.4


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the languages found in the `lang` column.

    Null texts and texts without letters are dropped. If no row has a `lang`, there are no training labels, so every
    text containing a letter is kept.
    """
    model = fit_language_model(docs)
    identified = identify_languages(nest_rows(docs, text=col("text")), model)
    if model.languages == (UNDETERMINED,):
        return unnest_rows(identified.filter(array_size("spans") > 0))
    return unnest_rows(identified.filter(col("score") >= MIN_LANGUAGE_SCORE))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a model trained on the `labels` table.

    All documents are kept if there are no labels. Null text is scored as an empty string.
    """
    model = fit_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return unnest_rows(
        score_quality(nest_rows(docs, text=col("text")), model).filter("predicted = 1")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents so that each source, including null, reaches its target share of the word count.

    Each row is sampled at most twice, and copies keep the same id.
    """
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS),
        jobs.MIX_VOLUME,
        jobs.MAX_REPEATS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the tokens into sequences.

    Returns (doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset). Null or empty text yields only the EOS
    token, very long text is split into full-length pieces, and ties in piece length are broken in a seeded order.
    Use `assemble_sequences` to convert the result to one row per sequence.
    """
    pieces = tokenize_and_split(
        docs, jobs.tokenizer_path(), jobs.SEQUENCE_TOKENS, jobs.EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", resample_by_source_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize_result:
            previous_docs, docs = docs, materialize_result(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
