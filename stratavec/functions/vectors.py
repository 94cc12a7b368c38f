"""Expressions on array<double> columns. All of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, array_size, expr, lit

# Similarities are compared at this precision so that floating-point error does not affect rankings.
COSINE_DECIMALS = 9


def is_finite(vector: str) -> Column:
    """Check that the vector is non-empty and has no null, NaN or infinite components. Never evaluates to null."""
    # array_contains returns null rather than false when there is no match and the array has a null element.
    return expr(
        f"({_max_abs(vector)} < double('Infinity') AND NOT array_contains({vector}, double('NaN'))) IS TRUE"
    )


def _max_abs(vector: str) -> str:
    return f"greatest(array_max({vector}), -array_min({vector}))"


def is_valid_vector(vector: str, dim: int | Column) -> Column:
    """Check that the vector has exactly `dim` components, all finite."""
    return array_size(vector).eqNullSafe(dim) & is_finite(vector)


def is_zero(vector: str) -> Column:
    return expr(f"{_max_abs(vector)} = 0")


def is_valid_nonzero(vector: str, dim: int | Column) -> Column:
    """Check that the vector is valid and nonzero, so it can be normalized."""
    return is_valid_vector(vector, dim) & ~is_zero(vector)


def zeros(dim: int | Column) -> Column:
    return array_repeat(lit(0.0), lit(dim).cast("int"))


def dot(left: str, right: str) -> Column:
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )


def squared_distance(left: str, right: str) -> Column:
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x - y), 0D, (total, x) -> total + x * x)"
    )


def norm(vector: str) -> Column:
    """Return the L2 norm, using `hypot` to avoid overflow and underflow from squaring components."""
    return expr(f"aggregate({vector}, 0D, (length, x) -> hypot(length, x))")


def l2_normalize(vector: str) -> Column:
    """Scale a valid nonzero vector to unit length, dividing by its max absolute value first to avoid overflow."""
    scale_fn = f"length -> transform({vector}, x -> x / peak / length)"
    normalize_fn = f"peak -> aggregate({vector}, 0D, (length, x) -> hypot(length, x / peak), {scale_fn})"
    return expr(f"transform(array({_max_abs(vector)}), {normalize_fn})[0]")


def divide(vector: str, divisor: str) -> Column:
    return expr(f"transform({vector}, x -> x / {divisor})")


def vector_sum(vector: str, dim: int) -> Column:
    """Return an element-wise sum aggregate. Rows are partially aggregated before the shuffle."""
    return expr(f"array({', '.join(f'sum(get({vector}, {i}))' for i in range(dim))})")
