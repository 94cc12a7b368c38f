"""The Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007) on the impact lists of one segment.

Scoring a document reveals its position in every list. A list's best position is the end of its contiguous prefix of
seen positions, which is often well past the last one read. Each list is accessed just after its best position, so no
document is scored twice, and the impacts there give an upper bound on the score of every unseen document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stratavec.llm.words import expand_counts


class TopKRanking(NamedTuple):
    """The current top-k documents, sorted by descending score, then by ascending id."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)

    def joined(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> TopKRanking:
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((doc_ids, -scores))[:k]
        return TopKRanking(doc_ids[top_indices], scores[top_indices])

    def bar(self, k: int) -> int:
        """Return the minimum score needed to enter the top k. A tie with the kth score can win on a smaller id."""
        return self.scores[-1] if len(self.scores) == k else 1


class ImpactLists:
    """Concatenated posting lists of the given `sizes`, each sorted by descending impact and ending in a 0 sentinel.

    `rows` are indices into `doc_ids`.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        rows: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        list_ids = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort((list_ids << 32) - impacts)
        positions = np.arange(len(rows)) + list_ids
        self._doc_ids = doc_ids
        self._list_at = np.repeat(np.arange(len(sizes)), sizes + 1)
        self._ends = np.cumsum(sizes + 1) - 1
        self._starts = self._ends - sizes
        self._row_at, self._impact_at = np.zeros((2, len(self._list_at)), np.int64)
        self._row_at[positions], self._impact_at[positions] = (
            rows[order],
            impacts[order],
        )

        # Forward index for random access: maps each document to all of its positions.
        self._entries = positions[np.argsort(rows[order], kind="stable")]
        self._entry_lists = self._list_at[self._entries]
        self._entry_counts = np.bincount(rows, minlength=len(doc_ids))
        self._first_entries = self._entry_counts.cumsum() - self._entry_counts

    def improve(
        self, ranking: TopKRanking, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> TopKRanking:
        """Return the top `k` documents across `ranking` and this segment.

        A document's score is the weighted sum of its impacts in `list_ids`. All `weights` must be positive.
        """
        list_weights = np.zeros(len(self._ends), np.int64)
        list_weights[list_ids] = weights
        seen = np.zeros(len(self._list_at), bool)
        cursors, ends, batch_size = self._starts[list_ids], self._ends[list_ids], 1
        while weights @ self._impact_at[cursors] >= ranking.bar(k):
            cursor_indices, offsets = expand_counts(
                np.minimum(ends - cursors, batch_size)
            )
            accessed = cursors[cursor_indices] + offsets
            rows = np.unique(self._row_at[accessed[~seen[accessed]]])
            scores = self._score(rows, list_weights, seen)
            meets_threshold = scores >= ranking.bar(k)
            ranking = ranking.joined(
                self._doc_ids[rows[meets_threshold]], scores[meets_threshold], k
            )
            cursors = np.array(
                [position + seen[position:].argmin() for position in cursors.tolist()]
            )
            # Grow the batch size geometrically to keep the number of iterations logarithmic.
            batch_size += (batch_size + 1) // 2
        return ranking

    def _score(
        self, rows: np.ndarray, list_weights: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score the documents by random access to the queried lists, and mark their positions in `seen`."""
        doc_indices, offsets = expand_counts(self._entry_counts[rows])
        entries = self._first_entries[rows][doc_indices] + offsets
        weights = list_weights[self._entry_lists[entries]]
        queried = np.flatnonzero(weights)
        positions = self._entries[entries[queried]]
        scores = np.zeros(len(rows), np.int64)
        seen[positions] = True
        np.add.at(
            scores, doc_indices[queried], weights[queried] * self._impact_at[positions]
        )
        return scores
