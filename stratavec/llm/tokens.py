"""Tokenize documents and split long ones into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stratavec.llm.records import (
    broadcast_with_code,
    text_or_empty,
    limit_arrow_batch_size,
)
from stratavec.llm.words import expand_counts, iter_batch_slices, to_bytes
from stratavec.options import require_positive_ints

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Number of words a Python worker caches before resetting its cache.
CACHED_WORDS = 2_000_000

_PORTION_BYTES = 4 << 20
_TOKENIZER_BYTES = 64 << 10
# A delimiter that is unlikely to occur in real text.
_SEPARATOR = b" \x01 "
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each (doc_id, text) row, append `eos_id`, and return (doc_id, piece, start, length, ids).

    Only documents longer than `capacity` tokens are split, into full pieces and a final one that may be shorter.
    `start` is the piece's token offset in the document, and `ids` holds its tokens packed as `ID_TYPE`. Null or empty
    text yields just the EOS token. Each row is a separate document, even if its id is null or duplicated. Other columns
    are ignored. `tokenizer_file` is a local file in the `tokenizers` library's format and is only needed on the driver.
    """
    require_positive_ints(capacity=capacity)
    limit_arrow_batch_size(documents.sparkSession)
    encoder = broadcast_with_code(
        documents.sparkSession, TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    eos = np.array([eos_id], ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading, since each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Arrow's default allocator retains freed memory, which the worker would hold through all later stages.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            for rows in iter_batch_slices(_PORTION_BYTES, batch["text"]):
                encoded = [
                    ids + eos for ids in encoder.value.encode(batch["text"][rows])
                ]
                lengths = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
                doc_indices, piece_indices = expand_counts(-(-lengths // capacity))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.minimum(
                            lengths[doc_indices] - piece_indices * capacity, capacity
                        ),
                        "ids": [
                            ids[start : start + piece_bytes]
                            for ids in encoded
                            for start in range(0, len(ids), piece_bytes)
                        ],
                    }
                )
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        documents["doc_id"].cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class TextEncoder:
    """Encodes texts as packed token ids, without special tokens.

    A tokenizer that discards whitespace gives a word the same ids in any context, so its results are cached per word,
    which is several times faster than tokenizing each text. Other tokenizers are run on whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        probe = " It's 12  3 o'clock ,\tin New\r\nYork\x0b. .\x0cÉté ".encode()
        self._by_word = self._tokenize(probe) == b"".join(
            map(self._tokenize, probe.split())
        )
        separator_ids = np.frombuffer(self._tokenize(_SEPARATOR), ID_TYPE).tolist()
        self._divider_id = separator_ids[0] if len(separator_ids) == 1 else -1

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return list(map(self._tokenize, to_bytes(texts)))
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = pc.dictionary_encode(word_lists.flatten())
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        chunks = [
            self._tokenize_words(to_bytes(misses[rows]))
            for rows in iter_batch_slices(_TOKENIZER_BYTES, misses)
        ]
        new_entries = pa.table(
            [misses, pa.chunked_array(chunks, pa.binary()).combine_chunks()],
            schema=hits.schema,
        )
        lookup = pa.concat_tables([hits, new_entries])
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if len(self._known) < CACHED_WORDS
            else lookup
        )
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _tokenize_words(self, words: list[bytes]) -> pa.Array:
        """Tokenize all words in one call, falling back to much slower per-word calls if the separators are ambiguous."""
        ids = np.frombuffer(self._tokenize(_SEPARATOR.join([*words, b""])), ID_TYPE)
        ends = np.flatnonzero(ids == self._divider_id)
        if len(ends) != len(words):
            return pa.array(map(self._tokenize, words), pa.binary())
        offsets = (
            np.append(0, ends - np.arange(len(ends))).astype(np.int32)
            * ID_TYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, ends))]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _tokenize(self, text: bytes) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()
