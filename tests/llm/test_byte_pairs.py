import hashlib
import os
import random
from itertools import product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stratavec.llm import byte_pairs, jobs, pair_merges
from stratavec.llm.byte_pairs import Vocabulary, decode_ids, encode_texts
from stratavec.llm.late_characters import NEWER_UNICODE_RANGES, mask_newer_unicode
from stratavec.llm.pair_merges import TreeEncoder
from tests.llm.support import generate_text, collect_records, read_records, table
from tests.support import collect_by_key, physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
WORDS = [
    bytes(letters)
    for length in (2, 3, 4, 5)
    for letters in product(b"ab", repeat=length)
]


def load_vocabulary_and_reference_encoder(name):
    vocabulary = Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoding = tiktoken.Encoding(
        name,
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return vocabulary, encoding.encode_ordinary


def reference_bpe_encode(data, ranks):
    tokens = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tuple(ranks[token] for token in tokens)


@settings(max_examples=400, deadline=None)
@given(
    st.permutations(WORDS),
    st.integers(0, 60),
    st.lists(st.text("ab", max_size=25), min_size=3, max_size=3),
)
def test_join_is_associative_and_matches_reference_bpe_for_any_ranks(
    merge_order, num_merges, texts
):
    ranks = BYTE_RANKS | {
        word: 256 + rank for rank, word in enumerate(merge_order[:num_merges])
    }
    encoder = TreeEncoder(ranks)
    first, second, third = (encoder.encode(text.encode()) for text in texts)
    expected = reference_bpe_encode("".join(texts).encode(), ranks)
    assert (
        encoder.join(encoder.join(first, second), third)
        == encoder.join(first, encoder.join(second, third))
        == expected
    )


def test_merge_window_expands_only_while_tokens_change(monkeypatch):
    windows = []
    original_merge = pair_merges.merge_pairs
    encoder = TreeEncoder(BYTE_RANKS | {b"aa": 256})
    ids = encoder.encode(b"a" * 64 + b"b" * 1000)
    monkeypatch.setattr(
        pair_merges,
        "merge_pairs",
        lambda data, ranks: windows.append(data) or original_merge(data, ranks),
    )
    assert encoder.join((99,), ids) == (99, *ids) and windows == [b"caa"]
    assert encoder.join((97,), ids) == (256,) * 32 + (97,) + (98,) * 1000
    assert 64 < len(windows[-1]) < 130


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_mixed_scripts_and_long_runs_match_tiktoken_and_round_trip(
    spark, monkeypatch, name
):
    monkeypatch.setattr(byte_pairs, "PIECES_AT_ONCE", 50)
    monkeypatch.setattr(pair_merges, "MEMO_WEIGHT", 200_000)
    rng, (vocabulary, tiktoken_encode) = random.Random(
        0
    ), load_vocabulary_and_reference_encoder(name)
    fragments = [
        *"aeT1 \n\t\r'.-é\0\x1c\x85\xa0 　́²٣中ж😀",
        "'s",
        "'LL",
        "  ",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)]
    texts += [
        " " + "a" * 20_001,
        "—" * 5000,
        "\n" * 3001 + "x",
        generate_text(1, 5000).replace(" ", ""),
        generate_text(2, 100_000),
    ]
    result_df = decode_ids(
        encode_texts(table(spark, enumerate(texts)), vocabulary), vocabulary
    )
    assert collect_by_key(result_df.drop("text")) == {
        index: (tiktoken_encode(text), text.encode())
        for index, text in enumerate(texts)
    }


def test_encodes_and_decodes_edge_case_rows(spark):
    vocabulary = Vocabulary(BYTE_RANKS | {b"hi": 300, b"whole": 301})
    # The last text is deliberately invalid UTF-8.
    rows = [
        (1, None),
        (2, b""),
        (3, b"hi!"),
        (3, b"hi!"),
        (None, b"whole"),
        (5, b"\xffhi\xc3"),
    ]
    input_df = table(
        spark,
        [(*row, "x", 0) for row in rows],
        "doc_id bigint, text binary, IDS string, row int",
    )
    result_df = decode_ids(encode_texts(input_df, vocabulary), vocabulary)
    assert result_df.columns == ["doc_id", "text", "row", "ids", "decoded"]
    assert [row["ids"] for row in collect_records(result_df)] == [
        [],
        [],
        [300, 33],
        [300, 33],
        [301],
        [255, 300, 195],
    ]
    assert [row["decoded"] for row in collect_records(result_df)] == [
        text or b"" for _, text in rows
    ]
    assert (
        collect_records(
            decode_ids(encode_texts(input_df.limit(0), vocabulary), vocabulary)
        )
        == []
    )


def test_null_or_unknown_token_ids_decode_to_null(spark):
    rows = enumerate([None, [None], [97, 256], [-5], [2**40], [], [300, 195]])
    decoded_df = decode_ids(
        table(spark, rows, "doc_id bigint, ids array<bigint>"),
        Vocabulary(BYTE_RANKS | {b"hi": 300}),
    )
    assert [row["decoded"] for row in collect_records(decoded_df)] == [None] * 5 + [
        b"",
        b"hi\xc3",
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ({b"a": 0},),
        (BYTE_RANKS | {b"ab": 7},),
        (BYTE_RANKS | {b"ab": -1},),
        (BYTE_RANKS, "(a)|b"),
    ],
)
def test_rejects_invalid_vocabularies(arguments):
    with pytest.raises(ValueError):
        Vocabulary(*arguments)


def test_sample_corpus_matches_tiktoken(spark, data_dir):
    _, tiktoken_encode = load_vocabulary_and_reference_encoder(jobs.RANKS_FILE)

    def compute_expected_summary(text):
        ids = tiktoken_encode(text)
        return len(ids), *(
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        )

    result_df = jobs.tokenize_documents(spark, data_dir)
    assert collect_by_key(result_df) == {
        row["doc_id"]: compute_expected_summary(row["text"] or "")
        for row in read_records(data_dir, "documents")
    }
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("encode(") == 1
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    encoding = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    assert set(regex.findall(kind, mask_newer_unicode(all_chars))) == set(
        bytes(encoding.encode_ordinary(all_chars)).decode()
    )


def test_pretokenization_of_newer_unicode_characters_matches_tiktoken(spark):
    vocabulary, tiktoken_encode = load_vocabulary_and_reference_encoder(
        "byte_bpe_50k.tiktoken"
    )
    newer_chars = [
        chr(int(code_point, 16))
        for hex_range in NEWER_UNICODE_RANGES
        for code_point in hex_range.split("-")
    ]
    texts = dict(enumerate(f"the{char}'s 1{char}2 {char}'ll" for char in newer_chars))
    records = collect_records(encode_texts(table(spark, texts.items()), vocabulary))
    assert {row["doc_id"]: row["ids"] for row in records} == {
        doc_id: tiktoken_encode(text) for doc_id, text in texts.items()
    }
