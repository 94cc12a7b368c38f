"""Expressions on walk paths, which are array<bigint> columns of vertex ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, size


def is_well_formed(path: str) -> Column:
    """Check that the path is non-empty and has no null or negative ids. Never evaluates to null."""
    # array_contains returns null rather than false when there is no match and the array has a null element.
    return expr(f"(array_min({path}) >= 0 AND NOT array_contains({path}, -1L)) IS TRUE")


def is_complete(path: str, walk_length: int) -> Column:
    """Check that the walk has at least `walk_length` vertices, meaning it did not terminate early."""
    return size(path) >= walk_length
