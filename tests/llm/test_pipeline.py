from collections import Counter

import pytest

import corpus_pipeline
from stratavec.llm.jobs import read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_text,
    collect_records,
    read_records,
    table,
)
from tests.support import collect_tuples

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars bigint, score string, size string, row int"
# These IDs have no match in the sample labels table.
EDGE_CASE_ROWS = [
    (-1, None, None, None, None),
    (-2, "", "aa", "s", 0),
    (-3, "12 34", "aa", "s", 5),
    (-4, generate_text(1, 50), "aa", "s", None),
    (-4, generate_text(1, 50), "aa", "s", None),
    (None, generate_text(2, 50), None, "t", None),
    (-5, generate_text(3, 30_000, "bb"), "bb", None, None),
]


@pytest.fixture
def odd_documents(spark):
    return table(
        spark, [(*row, "x", "y", 7) for row in EDGE_CASE_ROWS], EDGE_CASE_SCHEMA
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 4, 5, 6]),
        ("quality_classifier", range(7)),
        ("minhash_near_dedup", [1, 2, 3, 5, 6]),
    ],
)
def test_filters_preserve_schema_and_values_of_edge_case_rows(
    spark, data_dir, odd_documents, name, kept
):
    result = STAGES[name](spark, odd_documents, data_dir)
    assert result.dtypes == odd_documents.dtypes
    assert Counter(collect_tuples(result)) == Counter(
        (*EDGE_CASE_ROWS[index], "x", "y", 7) for index in kept
    )


def test_mixing_and_packing_handle_edge_case_rows(spark, data_dir, odd_documents):
    original = Counter(collect_tuples(odd_documents))
    mixed = Counter(
        collect_tuples(STAGES["source_mixing"](spark, odd_documents, data_dir))
    )
    assert original <= mixed <= original + original
    pieces = collect_records(STAGES["best_fit_packing"](spark, odd_documents, data_dir))
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


def test_language_id_without_labels_keeps_all_texts_containing_letters(
    spark, data_dir, odd_documents
):
    unlabelled = odd_documents.selectExpr("doc_id", "text", "NULL AS lang")
    assert [
        row["doc_id"]
        for row in collect_records(STAGES["language_id"](spark, unlabelled, data_dir))
    ] == [-4, -4, None, -5]


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_yields_empty_output(spark, data_dir, name):
    assert (
        collect_records(
            STAGES[name](spark, table(spark, [], EDGE_CASE_SCHEMA), data_dir)
        )
        == []
    )


def test_each_stage_consumes_previous_stage_output(spark, data_dir, monkeypatch):
    inputs = []
    expected_dtypes = read_table(spark, data_dir, "documents").dtypes

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == expected_dtypes
            inputs.append(collect_records(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in STAGES.items()],
    )
    pieces = collect_records(corpus_pipeline.run(spark, data_dir))
    raw, lang_filtered, quality_filtered, deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in inputs
    )
    assert (
        raw >= lang_filtered > quality_filtered > deduped and mixed <= deduped + deduped
    )
    assert len(lang_filtered) > 0.99 * len(raw)

    confusion = Counter(
        (row["quality"], row["doc_id"] in quality_filtered)
        for row in read_records(data_dir, "labels")
    )
    assert (
        confusion[1, False] < 0.02 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )
    assert len({row["text"] for row in inputs[3]}) == len(deduped)
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in inputs[3:]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == mixed
