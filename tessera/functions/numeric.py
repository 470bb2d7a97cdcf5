"""Exact decimal arithmetic helpers.

Money is decimal(10,2); sums are narrowed to decimal(18,2) before any division so the
quotient keeps enough scale, and every rounding is half away from zero on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SUM = DecimalType(18, 2)


def money_sum(col: str | Column) -> Column:
    """Sum of a money column as decimal(18,2); NULL when no term is non-NULL."""
    return F.sum(col).cast(MONEY_SUM)


def dec(value: str | Column, precision: int = 18, scale: int = 2) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(DecimalType(precision, scale))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a decimal with 14 places; NULL for a zero or NULL divisor.

    The operand types are chosen so Spark's decimal division keeps 14 places
    (decimal(30,10) / decimal(20,4) gives decimal(38,14)) before any final rounding."""
    return F.try_divide(numerator.cast(DecimalType(30, 10)), denominator.cast(DecimalType(20, 4)))


def round_half_up(value: Column, places: int, precision: int = 18) -> Column:
    """Round a decimal half away from zero and narrow it to decimal(precision, places)."""
    return F.round(value, places).cast(DecimalType(precision, places))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """part / whole x 100 rounded half away from zero; NULL for a zero or NULL whole."""
    return round_half_up(exact_ratio(part * F.lit(100), whole), places)


def mean_exact(col: str | Column, places: int) -> Column:
    """Mean of the non-NULL values, rounded half away from zero from the exact quotient."""
    c = F.col(col) if isinstance(col, str) else col
    return round_half_up(exact_ratio(F.sum(c), F.count(c)), places)
