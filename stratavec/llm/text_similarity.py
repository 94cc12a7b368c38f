"""Similarity settings for near-duplicate text detection."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa

from stratavec.llm.darts import WeightedSets, build_shingle_sets
from stratavec.llm.words import to_bytes
from stratavec.options import DEFAULT_SEED, require_positive_ints

# Absorbs floating-point error in sums of square roots, so that a pair exactly at the threshold still matches.
SIMILARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TextSimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their weighted Jaccard similarity over shingles of `shingle_words` lowercase words is at least
    `threshold`. A shingle that occurs n times has weight n ** `repeat_power`: 0 compares sets, 1 compares counts, and
    the default keeps a frequently repeated line from dominating. A pair with similarity s collides in none of the
    `bands` with probability (1 - s ** band_rows) ** bands, which by default is 6 in 100,000 at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    repeat_power: float = 0.5
    bands: int = 32
    band_rows: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive_ints(
            shingle_words=self.shingle_words, bands=self.bands, band_rows=self.band_rows
        )
        if not (0 < self.threshold <= 1 and 0 <= self.repeat_power <= 1):
            raise ValueError("threshold must be in (0, 1] and repeat_power in [0, 1]")

    @property
    def overlap_share(self) -> float:
        """The minimum overlap of two near duplicates, as a fraction of their combined weight."""
        return self.threshold / (1 + self.threshold) - SIMILARITY_TOLERANCE

    @property
    def miss_chance(self) -> float:
        """The false negative rate at the threshold: the probability that such a pair shares no LSH bucket."""
        return (1 - self.threshold**self.band_rows) ** self.bands

    def shingles(self, texts: pa.Array) -> WeightedSets:
        return build_shingle_sets(
            to_bytes(texts), self.shingle_words, self.repeat_power
        )
