"""Column expressions for timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"({micros} - pmod({micros}, {MICROS_PER_DAY}))"
    return expr(f"date_from_unix_date(int({midnight_micros} div {MICROS_PER_DAY}))")
