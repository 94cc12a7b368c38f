"""Byte-pair encoding as a monoid: the encoding of a concatenation is derived from the encodings of its two parts.

A token sequence is the encoding of its bytes if and only if every adjacent token pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). Joining two encodings therefore only requires re-encoding a window around the
boundary. If the window's outermost tokens are unchanged, all adjacent pairs are valid and nothing outside can change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sized
from heapq import heapify, heappop, heappush

# Cache size limit, measured as total key length plus a fixed overhead per entry. Corresponds to about 60 MB.
MEMO_WEIGHT = 12_000_000
_ENTRY_WEIGHT = 24

Tokens = tuple[int, ...]


class BoundedCache(dict):
    """Memoizes `compute` by argument. The whole cache is cleared when it exceeds `MEMO_WEIGHT`."""

    def __init__(self, compute: Callable) -> None:
        self._compute, self._weight = compute, 0

    def __missing__(self, key: Sized) -> object:
        value = self._compute(key)
        if self._weight > MEMO_WEIGHT:
            self.clear()
            self._weight = 0
        self._weight += len(key) + _ENTRY_WEIGHT
        self[key] = value
        return value


class TreeEncoder:
    """Divide-and-conquer BPE encoder. `ranks` must contain every single byte. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        bytes_by_rank = {rank: token for token, rank in ranks.items()}
        self._halves = BoundedCache(self.encode)
        self._windows = BoundedCache(
            lambda window: merge_pairs(b"".join(map(bytes_by_rank.get, window)), ranks)
        )

    def encode(self, data: bytes) -> Tokens:
        """Encode `data` by recursively encoding each half, down to single bytes, and joining the results."""
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Encode the concatenation of two encodings. The window doubles on each side whose outermost token changed."""
        left_size = right_size = 1
        while left and right:
            window = left[-left_size:] + right[:right_size]
            merged = self._windows[window]
            left_changed = left_size < len(left) and merged[0] != window[0]
            right_changed = right_size < len(right) and merged[-1] != window[-1]
            if not (left_changed or right_changed):
                return left[:-left_size] + merged + right[right_size:]
            left_size = left_size << left_changed
            right_size = right_size << right_changed
        return left + right


def merge_pairs(data: bytes, ranks: Mapping[bytes, int]) -> Tokens:
    """Merge adjacent parts until no pair forms a token, taking the lowest rank first and the leftmost on ties."""
    size = len(data)
    # Linked list of parts, indexed by start offset: the part's end (0 once merged away) and the previous part's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(size - 1)
        if (pair := data[start : start + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for pair_start, pair_end in (prev_starts[start], end), (start, ends[end]):
                if (
                    0 <= pair_start < pair_end
                    and (pair := data[pair_start:pair_end]) in ranks
                ):
                    heappush(heap, (ranks[pair], pair_start, pair_end))
    return tuple([ranks[data[start:end]] for start, end in enumerate(ends) if end])
