"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020), computed per batch of texts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stratavec.functions.arrays import find_run_starts, splitmix64
from stratavec.llm.words import (
    HASH_BASE,
    expand_counts,
    find_words,
    lowercase_code_points,
)

_ELEMENT_BITS = 48
# There is no whitespace above U+3000, so the last entry covers all higher code points.
_IS_WORD_CODE_POINT = np.array(
    [not chr(code_point).isspace() for code_point in range(0x3002)]
)
# Number of darts per cell, indexed by the top 16 bits of its hash: the inverse CDF of a Poisson(1) distribution.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.int8)


class WeightedSets(NamedTuple):
    """Non-empty weighted sets with ids from 0. Each key packs a set id and an element hash; keys are sorted."""

    keys: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        return (self.keys >> _ELEMENT_BITS).view(np.int64)

    def elements(self) -> np.ndarray:
        return self.keys & (2**_ELEMENT_BITS - 1)

    def masses(self) -> np.ndarray:
        return np.bincount(self.owners(), self.weights)


def build_shingle_sets(
    texts: Sequence[bytes], shingle_size: int, tf_exponent: float
) -> WeightedSets:
    """Build each text's set of lowercase word shingles. A shingle that occurs n times has weight n ** tf_exponent.

    A text with fewer than `shingle_size` words, including an empty text, yields a single shingle of all its words.
    """
    code_points, text_starts = lowercase_code_points(texts)
    words = find_words(
        code_points, _IS_WORD_CODE_POINT.take(code_points, mode="clip"), text_starts
    )
    word_counts = np.bincount(words.owners, minlength=len(texts))
    padded = np.zeros(len(words.hashes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.hashes)) + shingle_size * words.owners] = words.hashes
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * HASH_BASE + padded[offset : offset + len(rolling_hashes)]
        )

    set_ids, positions = expand_counts(np.maximum(word_counts - shingle_size + 1, 1))
    shingles = splitmix64(
        rolling_hashes[
            (word_counts.cumsum() - word_counts)[set_ids]
            + shingle_size * set_ids
            + positions
        ]
    )
    keys = np.sort(
        set_ids.view(np.uint64) << _ELEMENT_BITS | shingles >> (64 - _ELEMENT_BITS)
    )
    run_starts = find_run_starts(keys)
    return WeightedSets(
        keys[run_starts], np.diff(run_starts, append=len(keys)) ** float(tf_exponent)
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the weighted Jaccard similarity, sum(min weights) / sum(max weights), of sets with matching ids."""
    indices = np.minimum(np.searchsorted(right.keys, left.keys), len(right.keys) - 1)
    min_weights = np.where(
        right.keys[indices] == left.keys,
        np.minimum(left.weights, right.weights[indices]),
        0,
    )
    intersection = np.bincount(left.owners(), min_weights)
    return intersection / (left.masses() + right.masses() - intersection)


def dart_minhash_signatures(
    sets: WeightedSets, num_hashes: int, seed: int
) -> np.ndarray:
    """Return a signature of `num_hashes` uint64 values per set.

    Two sets collide in a coordinate with probability equal to their weighted Jaccard similarity.

    Each dart maps to one coordinate, which keeps the lowest-ranked dart that hits the set. Darts are generated only up
    to a rank limit likely to fill all coordinates; sets with an empty coordinate are retried with the limit doubled.
    A set of n elements thus costs about n + num_hashes * log(num_hashes) darts rather than n * num_hashes hashes.
    """
    set_ids = sets.owners()
    weights = sets.weights
    total_weights = sets.masses()
    elements = splitmix64(sets.elements() + seed * HASH_BASE % 2**64)
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / total_weights
    while len(set_ids):
        element_indices, ranks, labels = _generate_darts(
            elements, weights, rank_limits[set_ids]
        )
        np.minimum.at(
            min_ranks.ravel(),
            set_ids[element_indices] * num_hashes + (labels * num_hashes >> 16),
            ranks,
        )
        retry = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[retry]
        elements = elements[retry]
        weights = weights[retry]
        rank_limits = 2 * rank_limits
    return splitmix64(min_ranks.view(np.uint64))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and 16-bit label of each dart within its element's weight and rank limit.

    Each element's weight-rank plane is partitioned into regions with weights [0, 1), [1, 2), [2, 4) and so on, and
    each region is split along the rank axis into unit-area cells. A cell's darts depend only on its hash, so they are
    identical for all sets that contain the element.
    """
    element_indices, levels = expand_counts(
        np.maximum(np.frexp(np.nextafter(weights, 0))[1], 0) + 1
    )
    widths = np.ldexp(1.0, np.maximum(levels - 1, 0))
    coverage = weights[element_indices] / widths - (levels > 0)
    scaled_limits = rank_limits[element_indices] * widths
    region_keys = elements[element_indices] + levels.view(np.uint64) * HASH_BASE

    cell_regions, cell_offsets = expand_counts(np.ceil(scaled_limits).astype(np.int64))
    cell_keys = splitmix64(region_keys[cell_regions] + cell_offsets.view(np.uint64))
    cells, dart_offsets = expand_counts(
        _POISSON_DART_COUNTS[(cell_keys >> 48).view(np.int64)]
    )
    darts = splitmix64(cell_keys[cells] + dart_offsets.view(np.uint64)).view(np.int64)

    regions = cell_regions[cells]
    scaled_ranks = cell_offsets[cells] + (darts & 0xFFFFFFFF) / 2**32
    hits = np.flatnonzero(
        (scaled_ranks <= scaled_limits[regions])
        & ((darts >> 32 & 0xFFFF) < (coverage * 2**16)[regions])
    )
    regions = regions[hits]
    return (
        element_indices[regions],
        scaled_ranks[hits] / widths[regions],
        darts[hits] >> 48 & 0xFFFF,
    )
