"""Vectorized tokenization and word hashing for batches of texts, used on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratavec.functions.arrays import find_run_starts, splitmix64, to_numpy

NUM_CODE_POINTS = 0x110000
# An odd multiplier for polynomial hashes.
HASH_BASE = 0x9E3779B97F4A7C15
# Fixed per-text overhead in bytes, so that a batch of very short texts is also bounded.
_TEXT_OVERHEAD = 256


class WordSpans(NamedTuple):
    """Word i spans `starts[i]` to `ends[i]` in the concatenated code points and belongs to text `owners[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray


def iter_batch_slices(max_bytes: int, *columns: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` each over non-null text `columns`. A text is never split."""
    sizes = sum(
        to_numpy(pc.binary_length(column)).astype(np.int64) + _TEXT_OVERHEAD
        for column in columns
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(
            [*find_run_starts(sizes.cumsum() // max_bytes), len(sizes)]
        )
    )


def to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def lowercase_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of all texts, with a newline around each, and each text's start offset.

    The dotted capital I is replaced first: it is the only letter that expands when lowercased, which would shift offsets.
    """
    lowercased = [
        text.decode(errors="replace").replace("İ", "i").lower() for text in texts
    ]
    lengths = np.array([len(text) + 1 for text in lowercased])
    code_points = np.frombuffer(
        "\n".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
    )
    return code_points, lengths.cumsum() - lengths + 1


def find_words(
    code_points: np.ndarray, char_classes: np.ndarray, text_starts: np.ndarray
) -> WordSpans:
    """Find and hash runs of the same non-zero character class in the output of `lowercase_code_points`.

    Newlines must have class zero.
    """
    boundaries = find_run_starts(char_classes)
    word_runs = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    prefix_sums = np.cumsum(code_points * _powers(HASH_BASE, len(code_points)))
    hashes = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * _powers(
        pow(HASH_BASE, -1, 2**64), len(code_points)
    )[starts]
    word_counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    return WordSpans(
        starts,
        ends,
        np.repeat(np.arange(len(word_counts)), word_counts),
        splitmix64(hashes),
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand counts into group indices and offsets within each group: [2, 0, 1] gives [0, 0, 2] and [0, 1, 0]."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (counts.cumsum() - counts)[group_indices],
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
