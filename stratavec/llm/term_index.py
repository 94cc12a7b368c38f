"""An inverted index split into bounded-size segments, each built from consecutive documents without a shuffle.

Each term has one posting list per segment, so even a term that occurs in every document never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stratavec.functions.arrays import find_run_starts, to_numpy
from stratavec.llm.records import text_or_empty, limit_arrow_batch_size
from stratavec.llm.words import iter_batch_slices, to_bytes

SEGMENT_TERMS = 2_500_000
SEGMENT_DOCUMENTS = 1 << 16
# Sentinel term whose row stores a segment's document ids and lengths. Real terms are never empty.
DOC_LIST_TERM = b""
ROW_TYPE = "<u2"
COUNT_TYPE = "<u4"
ID_TYPE = "<i8"

_INDEX_SCHEMA = "segment bigint, term binary, size bigint, occurrences bigint, rows binary, counts binary"
_PORTION_BYTES = 1 << 20
# A prime larger than any partition count, so that segment ids are unique and evenly distributed.
_SEGMENT_STEP = 2**31 - 1
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def split_terms(texts: pa.Array) -> pa.Array:
    """Split each non-null text into terms: runs of letters, digits and non-ASCII characters, with A-Z lowercased."""
    encoded = to_bytes(texts)
    normalized = np.frombuffer(
        b" ".join([b"", *encoded, b""]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    starts, ends = find_run_starts(normalized != 0)[1:].reshape(-1, 2).T
    offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        _pack_arrays(normalized[normalized != 0], ends - starts),
    )


def build_index(documents: DataFrame) -> DataFrame:
    """Index (doc_id, text) rows as (segment, term, size, occurrences, rows, counts). Persist it for repeated searches.

    A posting list has `size` documents. `rows` packs their positions in the segment's document list and `counts` their
    term frequencies. Texts are never truncated; a very long one simply fills its segment. Rows with a null id or no
    terms are dropped. The remaining rows are not deduplicated. Other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, segment in enumerate(_iter_segments(batches)):
            yield from _build_postings(
                segment, index * _SEGMENT_STEP + TaskContext.get().partitionId()
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.filter("doc_id IS NOT NULL").mapInArrow(index_partition, _INDEX_SCHEMA)


def unpack_arrays(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decode a column of packed arrays into one concatenated NumPy array."""
    return np.frombuffer(b"".join(to_numpy(column)), dtype)


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one (doc_id, terms) table per segment, skipping documents that have no terms."""
    chunks, num_docs, num_terms = [], 0, 0
    for batch in batches:
        for rows in iter_batch_slices(_PORTION_BYTES, batch["text"]):
            term_lists = split_terms(batch["text"][rows])
            chunk = pa.table({"doc_id": batch["doc_id"][rows], "terms": term_lists})
            chunk = chunk.filter(to_numpy(term_lists.value_lengths()) > 0)
            if num_terms >= SEGMENT_TERMS or num_docs + len(chunk) > SEGMENT_DOCUMENTS:
                yield pa.concat_tables(chunks)
                chunks, num_docs, num_terms = [], 0, 0
            chunks.append(chunk)
            num_docs = num_docs + len(chunk)
            num_terms = num_terms + len(term_lists.values)
    if num_docs:
        yield pa.concat_tables(chunks)


def _build_postings(documents: pa.Table, segment: int) -> Iterator[pa.RecordBatch]:
    def build_batch(
        terms: pa.Array, sizes: np.ndarray, rows: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        occurrences = np.add.reduceat(counts, sizes.cumsum() - sizes, dtype=np.int64)
        summary = {
            "segment": pa.repeat(segment, len(terms)),
            "term": terms,
            "size": sizes,
            "occurrences": occurrences,
        }
        packed = {
            "rows": _pack_arrays(rows, sizes),
            "counts": _pack_arrays(counts.astype(COUNT_TYPE), sizes),
        }
        return pa.record_batch(summary | packed)

    term_lists = documents["terms"].combine_chunks()
    lengths = to_numpy(term_lists.value_lengths())
    encoded = term_lists.flatten().dictionary_encode()
    yield build_batch(
        pa.array([DOC_LIST_TERM]),
        np.array([len(lengths)]),
        to_numpy(documents["doc_id"]).astype(ID_TYPE),
        lengths,
    )

    keys = to_numpy(encoded.indices) * np.int64(SEGMENT_DOCUMENTS)
    keys += np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    keys.sort()
    run_starts = find_run_starts(keys)
    term_ids, rows = np.divmod(keys[run_starts], SEGMENT_DOCUMENTS)
    yield build_batch(
        encoded.dictionary,
        np.bincount(term_ids),
        rows.astype(ROW_TYPE),
        np.diff(run_starts, append=len(keys)),
    )
