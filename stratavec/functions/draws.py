"""Seeded random draws as SQL expressions, and the same draws on numpy arrays.

A draw is a hash of a row's own keys, never of its position, so results do not depend on input order or
partitioning and a retried task repeats them exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_XXHASH_SEED = 42
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def seeded_hash(seed: int, purpose: str, *keys: str) -> str:
    """A random bigint per value of `keys`. Draws for different purposes are independent."""
    return f"xxhash64({seed}L, '{purpose}', {', '.join(keys)})"


def hash_to_uniform(hashed: str) -> str:
    """Turn a random bigint into a double that is uniform on [0, 1)."""
    return f"(shiftrightunsigned({hashed}, 11) * {double_literal(2.0**-53)})"


def sample_bernoulli_indices(hashed: str, runs: Sequence[tuple[str, str, str]]) -> str:
    """The numbers that pass independent trials, for disjoint (first, stop, chance) `runs` and a random bigint.

    The geometric gaps between successes are drawn until one passes the stop, so the cost follows the successes and not
    the trials. Each doubling draws as many gaps again, and there are enough of them for every trial to succeed.
    """
    last = "element_at(found, -1)"
    luck = hash_to_uniform(f"xxhash64({hashed}, {last}, run.stop)")
    # The logarithm is null for a chance of 1, which leaves no gap.
    gap = (
        f"least(nvl(floor(log1p(-{luck}) / log1p(-run.chance)), 0), run.stop - {last})"
    )
    draw_one = f"(found, _) -> IF({last} >= run.stop, found, found || array({last} + 1 + {gap}))"
    doubling = f"(known, _) -> IF(element_at(known, -1) >= run.stop, known, aggregate(known, known, {draw_one}))"
    doublings = "sequence(0, length(bin(run.stop - run.first)))"
    inside = "known -> slice(known, 2, size(known) - 2)"
    passed = f"IF(run.first < run.stop, aggregate({doublings}, array(run.first - 1), {doubling}, {inside}), array())"
    listed = ", ".join(
        f"struct({first} AS first, {stop} AS stop, {chance} AS chance)"
        for first, stop, chance in runs
    )
    return f"flatten(transform(array({listed}), run -> {passed}))"


def double_literal(value: float) -> str:
    """A double literal; a bare 0.25 would be a decimal."""
    return f"{float(value)!r}D"


def xxhash64_numpy(
    *keys: np.ndarray | int, after: np.ndarray | None = None
) -> np.ndarray:
    """What SQL's `xxhash64` gives for int64 and int32 arrays. A plain number counts as an int, as a literal does.

    `after` is the hash of any keys that come before these.
    """
    one, two, three, four, five = _XXHASH_PRIMES
    state = (
        np.array([_XXHASH_SEED], np.uint64) if after is None else after.view(np.uint64)
    )
    for key in keys:
        key = np.array([key], np.int32) if isinstance(key, int) else key
        state = state + (five + key.itemsize)
        if key.itemsize == 8:
            state = (
                _rotate_left(
                    state ^ _rotate_left(key.view(np.uint64) * two, 31) * one, 27
                )
                * one
                + four
            )
        else:
            state = (
                _rotate_left(state ^ key.view(np.uint32).astype(np.uint64) * one, 23)
                * two
                + three
            )
        state = (state ^ state >> 33) * two
        state = (state ^ state >> 29) * three
        state ^= state >> 32
    return state.view(np.int64)


def hash_to_uniform_numpy(hashed: np.ndarray) -> np.ndarray:
    """`fraction` of an int64 array."""
    return (hashed.view(np.uint64) >> 11) * 2.0**-53


def sample_bernoulli_indices_numpy(
    hashed: np.ndarray,
    first: np.ndarray | int,
    stop: np.ndarray | int,
    chance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """`successes` for one run per element of `hashed`: the element that each belongs to, and its number."""
    first, stop = (
        np.broadcast_to(bound, hashed.shape).astype(np.int64) for bound in (first, stop)
    )
    rows = np.flatnonzero(first < stop)
    last = first[rows] - 1
    found = [(rows[:0], last[:0])]
    while len(rows):
        luck = hash_to_uniform_numpy(xxhash64_numpy(hashed[rows], last, stop[rows]))
        certain = chance[rows] >= 1
        gaps = np.floor(
            np.log1p(-luck)
            / np.log1p(-chance[rows], where=~certain, out=np.full(len(rows), -np.inf))
        )
        last = last + 1 + np.minimum(gaps, stop[rows] - last).astype(np.int64)
        passed = last < stop[rows]
        rows, last = rows[passed], last[passed]
        found.append((rows, last))
    return tuple(map(np.concatenate, zip(*found)))


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> 64 - bits
