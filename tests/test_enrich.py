"""Enrichments and flags on small made-up rows, including the awkward ones."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tessera.functions import enrich as en


def test_fiscal_year_by_start_month(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31),), (dt.datetime(2024, 4, 1),), (dt.datetime(2024, 12, 31),)],
                               "d timestamp_ntz")
    years = [r.fy for r in en.with_fiscal_year(df, "d", 4, "fy").orderBy("d").collect()]
    assert years == [2023, 2024, 2024]
    assert [r.fy for r in en.with_fiscal_year(df, "d", 1, "fy").orderBy("d").collect()] == [2024, 2024, 2024]
    with pytest.raises(ValueError):
        en.with_fiscal_year(df, "d", 13)


def test_date_parts_are_padded_english_names(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 59),), (dt.datetime(2024, 9, 4),)], "d timestamp_ntz")
    rows = en.with_date_parts(df, "d").orderBy("d").collect()
    assert (rows[0].day_of_week, rows[0].month_name, rows[0].quarter) == ("Wednesday", "May      ", 2)
    assert (rows[1].day_of_week, rows[1].month_name, rows[1].day) == ("Wednesday", "September", 4)


def test_surrogate_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(1, 2, D("12.50")), (1, None, D("0.00")), (1, 2, D("-3.00"))],
                               "a long, b long, c decimal(10,2)")
    keys = [r.k for r in en.with_surrogate_key(df, ["a", "b", "c"], "k").collect()]
    import hashlib
    assert keys[0] == hashlib.md5(b"1|2|12.50").hexdigest()
    assert keys[1] is None
    assert keys[2] == hashlib.md5(b"1|2|-3.00").hexdigest()


@pytest.mark.parametrize("email,expected", [
    ("ann.lee@mail.example.com", True), ("ANN@EXAMPLE.COM", True), ("ann@example.com ", False),
    ("ann@example.com\n", False), ("ann.example.com", False), ("ann@localhost", False), ("", False),
    ("ännä@example.com", False), ("a+b%c@x-y.io", True), (None, None),
])
def test_email_shape(spark, email, expected):
    # Made-up addresses, not real ones.
    df = spark.createDataFrame([(email,)], "e string")
    assert en.flag_valid_email(df, "e", "ok").first().ok is expected


@pytest.mark.parametrize("phone,expected", [
    ("555-0123", True), ("(555) 555-0123", False), ("+1-555-555-0123", False), ("5550123", False),
    ("555-0123 x12", False), ("555-0123\n", False), (None, None),
])
def test_phone_shape(spark, phone, expected):
    # Made-up numbers.
    df = spark.createDataFrame([(phone,)], "p string")
    assert en.flag_valid_phone(df, "p", "ok").first().ok is expected


def test_margin_dollars_and_sign(spark):
    df = spark.createDataFrame([(D("100.00"), D("60.00"), 1999, -1), (D("0.00"), D("5.00"), 5, 0),
                                (D("-1.00"), D("1.00"), -250, 3), (D("3.00"), None, None, None)],
                               "r decimal(18,2), c decimal(18,2), cents long, q int")
    out = en.with_profit_margin(df, "r", "c", "m")
    out = en.with_dollars(out, "cents", "usd")
    out = en.flag_non_negative(out, "q", "ok").collect()
    assert [r.m for r in out] == [D("40.00"), D("0.00"), D("0.00"), None]
    assert [r.usd for r in out] == [D("19.99"), D("0.05"), D("-2.50"), None]
    assert [r.ok for r in out] == [False, True, True, None]


def test_days_since(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 0),), (None,)], "d timestamp_ntz")
    out = en.with_days_since(df, "d", dt.date(2025, 1, 1), "n").collect()
    assert [r.n for r in out] == [1, None]
    assert en.with_days_since(df, "d").where(F.col("d").isNotNull()).first().days_since >= 1
