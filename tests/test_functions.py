"""Scalar readers and rules on hand-made values, including malformed ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import (
    all_ascii_digits,
    archive_location,
    date_from_text,
    decimal_from_text,
    latin1_bytes_as_utf8,
    margin_pct,
    only_digits,
    period_label,
    period_problem,
)

AMOUNTS = [
    ("1234,56", "1234.56"),
    (",5", "0.50"),
    ("1e3", "1000.00"),
    (" 7,5 ", "7.50"),
    ("10,005", "10.01"),
    ("-0,005", "-0.01"),
    ("1.234", "1.23"),
    ("9999999999999999,99", "9999999999999999.99"),
    ("1.234,56", None),
    ("abc", None),
    ("NaN", None),
    ("(5,00)", None),
    ("5,00-", None),
    ("", None),
    ("10000000000000000", None),
    ("Infinity", None),
    ("١٢", None),  # Arabic-Indic digits are not read
    ("0E40", "0.00"),
    ("-0,0e99", "0.00"),
    ("1e16", None),
    ("1e-40", "0.00"),
]


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("text,expected", AMOUNTS)
def test_amounts(spark, text, expected):
    assert one(spark, text, decimal_from_text) == (None if expected is None else Decimal(expected))


def test_thousands_separator_is_opt_in(spark):
    assert one(spark, "1.234,56", lambda c: decimal_from_text(c, thousands_separator=".")) == Decimal("1234.56")


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2024-03-31", True),
        ("31/03/2024", False),
        ("2024-3-31", False),
        ("2024-02-30", False),
        ("2024-03-31 00:00:00", False),
        (" 2024-03-31", False),
        ("2024-03-31\n", False),
        ("12024-03-31", False),
    ],
)
def test_dates(spark, text, ok):
    got = one(spark, text, date_from_text)
    assert (got is not None) == ok


@pytest.mark.parametrize(
    "code,ok", [("000701", True), (" 000701", False), ("00O701", False), ("000701-0", False), ("", False), (None, False), ("١٢", False), ("12\n", False)]
)
def test_digits_rule(spark, code, ok):
    assert one(spark, code, all_ascii_digits) is ok


def test_only_digits(spark):
    assert one(spark, " 00O7-01", only_digits) == "00701"


def test_margin_staged_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("1234499.99"), Decimal("10000000.00")), (Decimal("-150.00"), Decimal("-100.00")), (Decimal("5.00"), Decimal("0.00"))],
        "n decimal(29,2), r decimal(28,2)",
    )
    got = [r.m for r in df.select(margin_pct("n", "r").alias("m")).collect()]
    assert got == [Decimal("12.35"), Decimal("150.00"), None]


def test_periods(spark):
    rows = spark.createDataFrame(
        [(2024, 5), (2005, 1), (2024, 1), (2010, 1), (2024, 0), (None, 1), (2009, 7)], "year int, quarter int"
    ).select(
        period_problem("year", "quarter").alias("p"),
        period_label("year", "quarter").alias("l"),
        archive_location("https://example.org/pub", "year", "quarter").alias("u"),
    ).collect()
    assert [r.p for r in rows] == ["bad_quarter", "too_early", None, None, "bad_quarter", "missing", "bad_quarter"]
    assert rows[2].l == "1T2024"
    assert rows[2].u == "https://example.org/pub/2024/1T2024.zip"


def test_misdecoded_repair(spark):
    garbled = "Internações".encode("utf-8").decode("iso-8859-1")
    assert one(spark, garbled, latin1_bytes_as_utf8) == "Internações"
    assert one(spark, "Internações", latin1_bytes_as_utf8) is None
    assert one(spark, "plain", latin1_bytes_as_utf8) == "plain"
