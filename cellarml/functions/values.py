"""Small column helpers used across jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column) -> Column:
    """True for null or NaN."""
    return c.isNull() | F.isnan(c)


def all_present(cols: list[str]) -> Column:
    """True when no column is null or NaN."""
    return reduce(lambda a, b: a & b, [~is_missing(F.col(c)) for c in cols], F.lit(True))


def round_half_away(c: Column, scale: int = 0) -> Column:
    """Round halves away from zero (Spark's ``round`` is HALF_UP on the magnitude)."""
    return F.round(c, scale)


def fixed_decimals(c: Column, scale: int = 3) -> Column:
    """Text with exactly ``scale`` decimals, no grouping, rounded before formatting
    so the text does not depend on the formatter's own tie rule."""
    return F.round(c, scale).cast(f"decimal(38,{scale})").cast("string")
