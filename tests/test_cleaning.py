"""Typing functions, one value at a time, including edges the tables do not reach."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from stagewright.functions.cleaning import (
    fit_text,
    integer_text_to_int,
    is_present,
    missing_to_null,
    parse_date,
    parse_timestamp_ntz,
    price_to_decimal,
    truncate_to_int,
)


def _eval(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", fn(F.col("v"))).collect())]


def test_missing_values(spark):
    values = ["", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "<NA>", "#N/A",
              "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", None,
              "None", " NA", "na", "Null", "x"]
    got = _eval(spark, missing_to_null, values)
    assert got[:19] == [None] * 19
    assert got[19:] == ["None", " NA", "na", "Null", "x"]
    assert _eval(spark, is_present, ["NA", "None", None]) == [False, True, False]


@pytest.mark.parametrize(
    "text,expected",
    [("16385D", None), ("12f", None), ("0x1p3", None), ("1_0", None), (".5", 0), ("7.", 7), ("1\u0085", None),
     ("16385.0", 16385), ("16385", 16385), ("16385.9", 16385), ("-3.7", -3), ("1e3", 1000),
     ("2147483647", 2147483647), ("2147483648", None), ("abc", None), ("", None)],
)
def test_truncate_to_int(spark, text, expected):
    assert _eval(spark, truncate_to_int, [text]) == [expected]


def test_integer_text(spark):
    got = _eval(spark, integer_text_to_int, ["12", "-2", " 12 ", "+7", "12.0", "12 pcs", "2147483648", ""])
    assert got == [12, -2, 12, 7, None, None, None, None]


def test_price_rounds_half_away_from_zero(spark):
    got = _eval(spark, price_to_decimal, ["2.5555", "-2.5555", "0.0005", "2.55", "99999.9994", "99999.9995", "100000", "x"])
    assert got == [decimal.Decimal(v) if v else None for v in
                   ["2.556", "-2.556", "0.001", "2.550", "99999.999", None, None, None]]


def test_invoice_timestamps(spark):
    got = _eval(spark, parse_timestamp_ntz, ["12/1/2010 8:26", "2021-05-01 14:52:00", "31/31/2022 25:61", "2/30/2021 1:00", "2021-05-01T14:52:00"])
    assert got == [dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2021, 5, 1, 14, 52), None, None, None]


def test_log_dates(spark):
    got = _eval(spark, parse_date, ["04-25-2021", "02-30-2021", "13-01-2021", "2021-04-25", "4-5-2021", "04/25/2021", "", None])
    assert got == [dt.date(2021, 4, 25)] + [None] * 7


def test_fit_text_cuts_only_spaces(spark):
    def fn(c):
        return fit_text(c, 5)

    got = _eval(spark, fn, ["abc", "abcde", "abcde   ", "abcdef", "ab   \\t", "abc  x", None])
    assert got == ["abc", "abcde", "abcde", None, None, None, None]
