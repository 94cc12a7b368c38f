import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratavec.llm import jobs, tokens
from stratavec.llm.bin_plans import best_fit_decreasing, fix_dominant_sets, plan_bins
from stratavec.llm.packing import assemble_sequences, pack_pieces
from stratavec.llm.tokens import ID_TYPE, TextEncoder, tokenize_and_split
from tests.llm.support import generate_text, collect_records, read_records, table
from tests.support import override_spark_conf, collect_tuples

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def expand_bin_patterns(patterns):
    contents = (items for num_bins, items in patterns for _ in range(num_bins))
    return [
        sorted(size for size, copies in items for _ in range(copies))
        for items in contents
    ]


def optimal_bin_count(sizes, capacity):
    @cache
    def search(remaining, residuals):
        if not remaining:
            return len(residuals)
        size, rest = remaining[0], remaining[1:]
        options = [(*residuals, capacity - size)]
        options += [
            (*residuals[:i], free - size, *residuals[i + 1 :])
            for i, free in enumerate(residuals)
            if free >= size
        ]
        return min(search(rest, tuple(sorted(option))) for option in options)

    return search(tuple(sorted(sizes, reverse=True)), ())


def sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    return end_offsets


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(3, 30), max_size=9))
def test_fixing_dominant_sets_preserves_optimal_bin_count(sizes):
    fixed, remaining = fix_dominant_sets(Counter(sizes), 30)
    assert len(expand_bin_patterns(fixed)) + optimal_bin_count(
        Counter(remaining).elements(), 30
    ) == optimal_bin_count(sizes, 30)


def test_fixes_dominant_singles_pairs_and_triples():
    fixed, remaining = fix_dominant_sets(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]), 100
    )
    assert expand_bin_patterns(fixed) == [[99], [6, 94]] and len(remaining) == 11
    assert expand_bin_patterns(fix_dominant_sets({50: 5, 26: 5, 22: 5}, 100)[0])[
        -1:
    ] == [[22, 26, 50]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=None)
        if best_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_load)] += size
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(sizes), 20)))
    ) == sorted(loads)
    planned = expand_bin_patterns(plan_bins(Counter(sizes), 20))
    assert sorted(size for items in planned for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 20 for items in planned)


def test_plan_size_does_not_grow_with_corpus_size():
    counts = {size: 10**12 // (size + 50) for size in range(1, 513)}
    patterns = plan_bins(counts, 512)
    assert len(patterns) < 4 * 512
    assert (
        sum(pattern.bins for pattern in patterns)
        < 1.001 * sum(size * n for size, n in counts.items()) / 512
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    tokenizer_json = Path(jobs.tokenizer_path()).with_name(name).read_text("utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = [
        " ",
        "\n",
        "\x01",
        "\x0b",
        "\x1c",
        "\xa0",
        "́",
        "'s",
        "ΟΣ",
        "İ",
        "<|endoftext|>",
    ]
    fragments = st.sampled_from(edge_cases) | st.text()

    @settings(deadline=None)
    @given(st.lists(st.lists(fragments, max_size=8).map("".join), max_size=3))
    def assert_encodings_match(texts):
        encoded = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in encoder.encode(pa.array(texts, pa.string()))
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, generate_text(5, 20_000)),
    ]
    rows += [(None, "no id"), (6, "twice"), (6, "twice")]
    documents = table(
        spark,
        [(*row, "x") for row in rows],
        "doc_id bigint, text string, length string",
    )
    packed = pack_pieces(
        tokenize_and_split(documents, jobs.tokenizer_path(), 16, 1), 16
    )
    pieces = collect_records(packed)
    sequences = {
        row["sequence_id"]: row for row in collect_records(assemble_sequences(packed))
    }
    assert {key: row["length"] for key, row in sequences.items()} == sequence_lengths(
        pieces
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(sequence_lengths(pieces).values()) == 16
    )

    def get_token_ids(row):
        ids = np.frombuffer(sequences[row["sequence_id"]]["ids"], ID_TYPE)
        return tuple(ids[row["offset"] : row["offset"] + row["length"]].tolist())

    expected = Counter(
        (doc_id, start // 16, start, tuple(ids[start : start + 16]))
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 16)
    )
    assert (
        Counter(
            (row["doc_id"], row["piece"], row["start"], get_token_ids(row))
            for row in pieces
        )
        == expected
    )


def test_invalid_lengths_are_unassigned_and_conflicting_columns_are_replaced(spark):
    rows = [
        (1, 0, None, "a", "b"),
        (2, 0, 0, "a", "b"),
        (3, 0, 11, "a", "b"),
        (4, 0, 10, "a", "b"),
    ]
    packed = pack_pieces(
        table(spark, rows, f"{PIECE_SCHEMA}, OFFSET string, `draw.x` string"), 10
    )
    assert packed.columns == [
        "doc_id",
        "piece",
        "length",
        "draw.x",
        "sequence_id",
        "offset",
    ]
    assert [row[3:] for row in sorted(collect_tuples(packed))] == [
        *[("b", None, None)] * 3,
        ("b", 0, 0),
    ]


def test_packing_is_independent_of_partition_count(spark):
    pieces = table(
        spark,
        [(index, 0, 7 if index % 3 else 1 + index % 20) for index in range(600)],
        PIECE_SCHEMA,
    )
    baseline = sorted(collect_tuples(pack_pieces(pieces, 20)))
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            sorted(collect_tuples(pack_pieces(pieces.repartition(5), 20))) == baseline
        )


def test_empty_input_yields_no_pieces(spark):
    assert (
        collect_records(
            pack_pieces(
                tokenize_and_split(table(spark, []), jobs.tokenizer_path(), 16, 1), 16
            )
        )
        == []
    )


def test_sample_corpus_packs_with_minimal_padding(spark, data_dir, encode):
    ids = {
        row["doc_id"]: encode(row["text"])
        for row in read_records(data_dir, "documents")
    }
    pieces = collect_records(jobs.pack_documents(spark, data_dir))
    assert sorted(
        (row["doc_id"], row["start"], row["ids_crc32"]) for row in pieces
    ) == [
        (
            doc_id,
            start,
            zlib.crc32(np.array(ids[doc_id][start : start + 4096], ID_TYPE)),
        )
        for doc_id in sorted(ids)
        for start in range(0, len(ids[doc_id]), 4096)
    ]
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) <= 4096
    assert len(lengths) <= 1.005 * math.ceil(sum(map(len, ids.values())) / 4096)
