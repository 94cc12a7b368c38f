"""Prebuilt jobs that read the documents, labels, pages, embeddings and benchmark Parquet tables from a directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from stratavec.llm.byte_pairs import Vocabulary, decode_ids, encode_texts
from stratavec.llm.extraction import extract_main_text
from stratavec.llm.inner_products import top_inner_products
from stratavec.llm.languages import fit_language_model, identify_languages
from stratavec.llm.lexical_search import search
from stratavec.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from stratavec.llm.near_duplicates import near_duplicate_classes
from stratavec.llm.packing import pack_pieces
from stratavec.llm.quality import fit_quality_model, score_quality
from stratavec.llm.records import text_or_empty
from stratavec.llm.sharding import SlotMap, record_size
from stratavec.llm.term_index import build_index
from stratavec.llm.tokens import tokenize_and_split
from stratavec.llm.vector_duplicates import find_vector_duplicates
from stratavec.workspace import materialize, new_temp_path

TOKENIZER_FILE = "word_bpe_49k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_REPEATS = 2

QUANTIZED_NEIGHBORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

BENCHMARK_MATCHES_SQL = f"""
WITH words AS (SELECT doc_id, {_TERMS_SQL} AS term FROM documents),
asked AS (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n, count(*) AS l FROM words),
norms AS (SELECT doc_id, 75 + 25 * count(*) * n // l AS m FROM words, corpus GROUP BY doc_id, n, l),
weights AS (
    SELECT term, floor(1000 * ln((2 * n + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM postings, corpus GROUP BY term, n
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token training sequences and return each chunk's position and token checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_split(
        documents, tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.9, connected component and keep flag, plus recall metrics."""
    result = find_vector_duplicates(read_table(spark, data_dir, "embeddings"))
    recall_metrics = {
        "audited_recall": result.recall.sampled,
        "planted_recall": result.recall.planted,
    }
    return result.vectors.withColumns(
        {name: lit(recall).cast("double") for name, recall in recall_metrics.items()}
    )


def find_document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag, at a similarity of 0.8 over five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 24, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size. `slot` is the document's position within its shard.

    An existing slot map in `map_dir` is updated incrementally to limit data movement. `grown_shard` is null because
    there is no fixed rule for where a document would be assigned after adding a shard.
    """
    metric_cols = record_size().alias("size"), crc32(
        text_or_empty().cast("binary")
    ).alias("text_crc32")
    records = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", *metric_cols)
    )
    slot_map = SlotMap(spark, map_dir or new_temp_path(spark, "slot-map"))
    assignments = slot_map.assign(
        records, slot_map.rebalance(records, shards, col("size"))
    )
    return assignments.selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A third of the labels are `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans. A fifth of them are `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus, using each document at most twice. `taken` is its sampled word count."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    mix_plan = plan_mix(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_REPEATS,
        col("size"),
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def quantized_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbors of every 20th vector, with components quantized to steps of 1/64."""
    quantize_expr = "transform(embedding, x -> IF(abs(x) < double('Infinity'), floor(64 * double(x)), NULL)) AS embedding"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def find_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item, to find likely benchmark contamination."""
    return search(
        build_index(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "benchmark"),
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(tokenizer_path(tokenizer_dir, RANKS_FILE))
    round_trip = decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return round_trip.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
