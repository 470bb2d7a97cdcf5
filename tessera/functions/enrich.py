"""Table enrichments: reusable column additions and row flags.

Each takes a DataFrame and column names and returns the DataFrame with one or more
columns added. All are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.functions.numeric import MONEY_SUM, pct

# Whole-string shape of a valid email: local part, '@', domain, '.', 2+ ASCII letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# Whole-string short phone form: three digits, a hyphen, four digits.
PHONE_PATTERN = r"^[0-9]{3}-[0-9]{4}\z"


def with_profit_margin(df: DataFrame, revenue: str, cost: str, name: str = "margin_pct") -> DataFrame:
    """(revenue - cost) / revenue x 100 at 2 places; 0 unless revenue is positive."""
    r, c = F.col(revenue), F.col(cost)
    return df.withColumn(name, F.when(r > 0, pct(r - c, r)).otherwise(F.lit(0).cast(MONEY_SUM)))


def with_days_since(df: DataFrame, column: str, as_of: dt.date | None = None,
                    name: str = "days_since") -> DataFrame:
    """Whole calendar days from the date of ``column`` to ``as_of`` (default: today)."""
    ref = F.lit(as_of) if as_of else F.current_date()
    return df.withColumn(name, F.datediff(ref, F.to_date(F.col(column))).cast("int"))


def with_dollars(df: DataFrame, cents: str, name: str = "dollars") -> DataFrame:
    """An integer cents column as dollars with exactly 2 places."""
    return df.withColumn(name, (F.col(cents).cast(DecimalType(20, 0)) * F.lit(0.01).cast(DecimalType(3, 2))).cast(DecimalType(18, 2)))


def amounts_in_dollars(df: DataFrame, key: str, cents: str = "cents") -> DataFrame:
    """Key, cents and dollars of each row; repeated rows count once."""
    return with_dollars(df.select(key, cents).distinct(), cents)


def with_surrogate_key(df: DataFrame, columns: list[str], name: str = "surrogate_key") -> DataFrame:
    """Lower-case hex MD5 of the columns as text joined by '|'; NULL when any part is NULL
    (``concat`` propagates NULL, unlike ``concat_ws``)."""
    parts = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.col(c).cast("string"))
    return df.withColumn(name, F.md5(F.concat(*parts)))


def with_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Year, month, day, quarter, and English weekday and month names padded to 9."""
    c = F.col(column)
    return df.withColumns({
        "year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c), "quarter": F.quarter(c),
        "day_of_week": F.rpad(F.date_format(c, "EEEE"), 9, " "),
        "month_name": F.rpad(F.date_format(c, "MMMM"), 9, " "),
    })


def with_fiscal_year(df: DataFrame, column: str, start_month: int = 1, name: str = "fiscal_year") -> DataFrame:
    """The calendar year in which the fiscal year containing ``column`` starts."""
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be in 1..12")
    c = F.col(column)
    return df.withColumn(name, F.when(F.month(c) >= start_month, F.year(c)).otherwise(F.year(c) - 1))


def flag_valid_email(df: DataFrame, column: str, name: str = "is_valid_email") -> DataFrame:
    return df.withColumn(name, F.col(column).rlike(EMAIL_PATTERN))


def flag_non_negative(df: DataFrame, column: str, name: str = "is_non_negative") -> DataFrame:
    return df.withColumn(name, F.col(column) >= 0)


def flag_valid_phone(df: DataFrame, column: str, name: str = "is_valid_phone") -> DataFrame:
    return df.withColumn(name, F.col(column).rlike(PHONE_PATTERN))
