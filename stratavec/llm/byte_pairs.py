"""Encode texts to byte-level BPE token ids and decode them. Both are tree reductions and require no shuffle."""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stratavec.functions.arrays import to_numpy
from stratavec.llm.late_characters import mask_newer_unicode
from stratavec.llm.pair_merges import BoundedCache, TreeEncoder
from stratavec.llm.records import (
    broadcast_with_code,
    nest_rows,
    text_or_empty,
    unnest_rows,
    limit_arrow_batch_size,
)
from stratavec.llm.words import expand_counts, to_bytes

# Pre-tokenization pattern used by GPT-2 and related models to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limits the size of the vocabulary, which is broadcast.
MAX_RANK = 1 << 22
# Long texts are pre-tokenized in batches of this many pieces to bound memory use.
PIECES_AT_ONCE = 1 << 17
DECODING_FAN_IN = 64


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token ids, and the `pattern` whose matches are encoded independently.

    The pattern's letter and number classes follow Unicode 16, as in tiktoken.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or not 0 <= min(ids) <= max(ids) <= MAX_RANK:
            raise ValueError(f"ranks must differ and lie between 0 and {MAX_RANK}")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must have no capturing groups")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a .tiktoken file, in which each line holds a base64-encoded token and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, replacing any existing column of that name.

    Merges never span two matches of the split pattern, and a match that is already a token is not split. Ties between
    pairs go to the leftmost. Special token strings are treated as ordinary text, and invalid UTF-8 bytes are preserved.
    Null or empty text yields no ids. For very long texts, a task holds the text and its ids in memory, but only one
    batch of pieces at a time. Duplicate rows get identical results, and empty input yields an empty DataFrame.
    """
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_encoder = broadcast_with_code(
        documents.sparkSession, _TextEncoder(vocabulary)
    )

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        packed = list(map(broadcast_encoder.value.encode, to_bytes(texts)))
        offsets = np.cumsum([0, *map(len, packed)]) // np.int32().itemsize
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each downstream Python UDF using the ids.
    return unnest_rows(
        nest_rows(documents, ids=encode.asNondeterministic()(text_or_empty())), "ids"
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the bytes that `ids` represent, replacing any existing column of that name.

    The column is binary because the ids may end mid-character. Empty `ids` yield empty bytes, and the result is null if
    `ids` is null or contains a null or unknown id. Duplicate rows get identical results, and empty input yields an
    empty DataFrame.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    # Out-of-range ids are clipped to the null sentinel at either end.
    tokens = pa.array(
        map(id_to_token.get, range(-1, max(id_to_token) + 2)), pa.binary()
    )

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        indices = (
            to_numpy(ids.flatten().cast(pa.int64()).fill_null(-1)).clip(
                -1, len(tokens) - 2
            )
            + 1
        )
        decoded = _tree_concatenate(
            tokens.take(indices), to_numpy(ids.value_lengths().fill_null(0))
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    return unnest_rows(nest_rows(encoded, decoded=decode("ids")), "decoded")


class _TextEncoder:
    """Encodes texts as packed 32-bit token ids. Each worker reuses its caches across tasks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pattern = regex.compile(vocabulary.pattern)
        self._tree, self._pieces = TreeEncoder(vocabulary.ranks), BoundedCache(
            self._encode_piece
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._vocabulary,)

    def encode(self, text: bytes) -> bytes:
        batches = self._split(text.decode(errors="surrogateescape"))
        return b"".join(
            [b"".join(map(self._pieces.__getitem__, pieces)) for pieces in batches]
        )

    def _split(self, text: str) -> Iterator[Iterable[str]]:
        masked_text = mask_newer_unicode(text)
        if len(text) <= PIECES_AT_ONCE and masked_text == text:
            yield self._pattern.findall(text)
            return
        matches = self._pattern.finditer(masked_text)
        while pieces := [
            text[slice(*match.span())] for match in islice(matches, PIECES_AT_ONCE)
        ]:
            yield pieces

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode(errors="surrogateescape")
        ranks = self._vocabulary.ranks
        return array(
            "i", [ranks[data]] if data in ranks else self._tree.encode(data)
        ).tobytes()


def _tree_concatenate(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each text's `counts` consecutive parts by tree reduction, processing all texts level by level."""
    while (counts != 1).any():
        parent_counts = np.maximum(-(-counts // DECODING_FAN_IN), 1)
        text_indices, group_indices = expand_counts(parent_counts)
        starts = (counts.cumsum() - counts)[
            text_indices
        ] + group_indices * DECODING_FAN_IN
        groups = pa.ListArray.from_arrays(
            np.append(starts, len(parts)).astype(np.int32), parts
        )
        parts = pc.binary_join(groups, b"")
        counts = parent_counts
    return parts
