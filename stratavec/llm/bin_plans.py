"""Bin packing on a histogram: Martello and Toth's dominance reduction (1990), then best fit decreasing.

Identical items and identically filled bins are processed in batches, so run time and plan size scale with the capacity
rather than the number of items. The result is the same as placing the items one at a time.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of `bins` identical bins, each holding the (size, copies) pairs in `items`."""

    bins: int
    items: tuple[tuple[int, int], ...]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack `counts[size]` items of each size from 1 to `capacity`."""
    fixed, remaining = fix_dominant_sets(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins that belong to an optimal packing, and the counts of the remaining items.

    Set A dominates set B if B can be partitioned into groups that each fit in place of a distinct item of A.
    A set that dominates all other sets containing a given item can be swapped into any packing. It stays dominant
    as items are removed, so it is fixed repeatedly until its items run out.
    """
    remaining = {size: count for size, count in counts.items() if count}
    sizes = sorted(remaining)
    fixed = []
    prev_fixed_count = None
    while prev_fixed_count != len(fixed):
        prev_fixed_count = len(fixed)
        for size in sizes[::-1]:
            while (
                size in remaining
                and (
                    dominant := _find_dominant_items(
                        size, remaining, sizes, capacity - size
                    )
                )
                is not None
            ):
                items = Counter([size, *dominant])
                num_bins = min(
                    remaining[item] // copies for item, copies in items.items()
                )
                fixed.append(BinPattern(num_bins, tuple(items.items())))
                for item, copies in items.items():
                    remaining[item] -= num_bins * copies
                    if not remaining[item]:
                        del remaining[item], sizes[bisect_left(sizes, item)]
    return fixed, remaining


def _find_dominant_items(
    size: int, remaining: Mapping[int, int], sizes: list[int], free_space: int
) -> list[int] | None:
    """Return up to two items that dominate all other ways to fill `free_space`, or None if dominance is unproven."""

    def count_available(other: int) -> int:
        return remaining.get(other, 0) - (other == size)

    if count_available(free_space):
        return [free_space]
    fitting = (
        other
        for other in islice(sizes, bisect_right(sizes, free_space))
        for _ in range(min(count_available(other), 3))
    )
    smallest = list(islice(fitting, 3))
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    # At most two items fit. Pair each item with the largest preceding item that still fits.
    items = np.array([*smallest, *fitting], np.int64)
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_indices >= 0]
    smaller = items[pair_indices[pair_indices >= 0]]
    exceeds_largest = larger + smaller > items[-1:]
    if not exceeds_largest.any():
        return items[-1:].tolist()
    if pair_indices[-1] >= 0 and smaller[exceeds_largest].max() <= smaller[-1]:
        return [int(larger[-1]), int(smaller[-1])]
    return None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Place items in descending size order, each in the fullest bin that has enough free space."""
    open_bins: list[tuple[int, BinPattern]] = []
    for size, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(open_bins, (size,))
            free_space, (num_bins, items) = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, (count, ()))
            )
            # A bin that receives an item remains the best fit, so add as many copies as it can hold.
            copies = min(free_space // size, count)
            num_used = min(num_bins, count // copies)
            count -= num_used * copies
            insort(
                open_bins,
                (
                    free_space - copies * size,
                    BinPattern(num_used, (*items, (size, copies))),
                ),
            )
            if items and num_used < num_bins:
                insort(open_bins, (free_space, BinPattern(num_bins - num_used, items)))
    return [pattern for _, pattern in open_bins]
