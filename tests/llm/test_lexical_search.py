import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratavec.llm import jobs, lexical_search, term_index
from stratavec.llm.best_positions import ImpactLists, TopKRanking
from stratavec.llm.lexical_search import Bm25, search
from stratavec.llm.term_index import build_index, split_terms
from tests.llm.support import generate_text, table
from tests.support import assert_matches_sql, collect_tuples

QUERY_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_bm25(documents, queries, k=20, k1=12, b=25):
    doc_tfs = [
        (doc_id, tf)
        for doc_id, text in documents
        if (tf := Counter(reference_tokenize(text)))
    ]
    num_docs = len(doc_tfs)
    total_length = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(term for _, tf in doc_tfs for term in tf)

    def score(terms, tf):
        norm = 100 - b + b * tf.total() * num_docs // total_length
        idfs = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms & tf
        }
        return sum(
            terms[t] * idf * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
            for t, idf in idfs.items()
        )

    results = []
    for item_id, text in queries:
        terms = Counter(reference_tokenize(text))
        top_k = sorted((-score(terms, tf), doc_id) for doc_id, tf in doc_tfs)[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(results)


def top_k_from_matrix(matrix, weights, k, doc_ids=None):
    """Return the top-k (doc_id, score) pairs of an impact matrix with one row per list and one column per document."""
    list_indices, doc_indices = np.nonzero(matrix)
    doc_ids = np.arange(matrix.shape[1]) if doc_ids is None else doc_ids
    lists = ImpactLists(
        doc_ids,
        np.count_nonzero(matrix, axis=1),
        doc_indices,
        matrix[list_indices, doc_indices],
    )
    return list(
        zip(*lists.improve(TopKRanking(), np.arange(len(matrix)), np.array(weights), k))
    )


@pytest.fixture
def scored(monkeypatch):
    """Record the documents that are scored by lookup in the impact lists."""
    rows, score = [], ImpactLists._score
    monkeypatch.setattr(
        ImpactLists,
        "_score",
        lambda self, batch, *args: rows.extend(batch) or score(self, batch, *args),
    )
    return rows


@given(
    st.lists(
        st.text(st.sampled_from("aZ09_ -\0\x7f@`É\xa0中😀"), max_size=12), min_size=1
    )
)
def test_split_terms_matches_reference_tokenizer(texts):
    assert split_terms(pa.array(texts)).to_pylist() == list(
        map(reference_tokenize, texts)
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 5), st.integers(1, 12))
def test_best_position_algorithm_returns_exact_top_k_with_ties(seed, num_lists, k):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (num_lists, 40))
    weights = rng.integers(1, 3, num_lists)
    ids = rng.permutation(40)
    expected = sorted(zip(ids, weights @ matrix), key=lambda pair: (-pair[1], pair[0]))
    assert top_k_from_matrix(matrix, weights, k, ids) == [
        pair for pair in expected[:k] if pair[1]
    ]


def test_best_position_algorithm_stops_earlier_than_threshold_algorithm(scored):
    # Scoring the list heads also covers each list's second entry. A threshold from the last positions read would still be 180.
    matrix = np.array(
        [[100, 90, 5, 4, 3, 2], [89, 80, 1, 2, 3, 4], [10, 11, 1, 1, 1, 1]]
    )
    assert top_k_from_matrix(matrix, [1, 1, 1], 2) == [
        (0, 199),
        (1, 181),
    ] and scored == [0, 1]


def test_top_k_scores_few_documents_without_rescoring(scored):
    matrix = np.random.default_rng(0).pareto(1.5, (4, 20_000)).astype(np.int64)
    assert [score for _, score in top_k_from_matrix(matrix, [1] * 4, 10)] == sorted(
        matrix.sum(axis=0)
    )[:-11:-1]
    assert len(set(scored)) == len(scored) < 400


@pytest.mark.parametrize("large", [False, True])
def test_many_segments_and_query_blocks_match_brute_force(
    spark, request, monkeypatch, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(term_index, "SEGMENT_TERMS", 500)
    monkeypatch.setattr(term_index, "_PORTION_BYTES", 4000)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    ids = random.Random(0).sample(range(-900, 900), 600)
    documents = [
        (
            doc_id,
            f"all {generate_text(doc_id % 3 and doc_id, 5 + doc_id % 3 * doc_id % 70)}",
        )
        for doc_id in ids
    ]
    queries = [(index, generate_text(index, 1 + index)) for index in range(25)] + [
        (50, "all"),
        (51, "ka KA ka lo"),
    ]
    build_index(table(spark, documents)).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    assert index.select("segment").distinct().count() > 15
    bm25_params = {"k1": 20, "b": 100} if large else {}
    result = search(index, table(spark, queries, QUERY_SCHEMA), 7, Bm25(**bm25_params))
    assert sorted(collect_tuples(result)) == brute_force_bm25(
        documents, queries, 7, **bm25_params
    )


def test_handles_more_documents_than_segment_id_limit(spark):
    documents = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "'same ' || id AS text"
    )
    result = search(
        build_index(documents), table(spark, [(1, "69999 3 65536")], QUERY_SCHEMA)
    )
    assert sorted(collect_tuples(result.select("rank", "doc_id"))) == [
        (1, 3),
        (2, 65536),
        (3, 69999),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    documents = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Été, ÉTÉ"),
        (5, "twice"),
        (5, "twice"),
        (6, long_text),
    ]
    documents += [(7, "x" * 10**6)]
    queries = [
        (1, None),
        (2, ""),
        (3, "unknown"),
        (4, "Été twice"),
        (5, "été"),
        (6, long_text),
        (7, "X" * 10**6),
    ]
    extended_rows = [(*row, 0, "x") for row in (*documents, (None, "twice"))]
    index = build_index(
        table(
            spark, extended_rows, "doc_id bigint, text string, segment int, term string"
        )
    )
    queries_df = table(
        spark,
        [(*row, 0) for row in (*queries, queries[3], (None, "twice"))],
        f"{QUERY_SCHEMA}, score int",
    )
    assert sorted(collect_tuples(search(index, queries_df))) == brute_force_bm25(
        documents, queries
    )
    assert (
        collect_tuples(search(index, queries_df.limit(0)))
        == collect_tuples(search(build_index(table(spark, [])), queries_df))
        == []
    )
    assert collect_tuples(search(index, queries_df.filter("item_id = 3"))) == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    result = jobs.find_benchmark_matches(spark, data_dir)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(result, data_dir, jobs.BENCHMARK_MATCHES_SQL)
