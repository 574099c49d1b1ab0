"""The load-violation report against a plain-Python statement of the load rules."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb
import pytest

from stagewright.plans import purchase_reports as pr
from stagewright.schemas import MISSING_VALUE_TOKENS, PURCHASE_COLUMN_NAMES, TEXT_LIMITS
from tests.conftest import data_root


def _fits(name, value):
    if value is None:
        return True
    if name in TEXT_LIMITS:
        n = TEXT_LIMITS[name]
        return len(value) <= n or value[n:].rstrip(" ") == ""
    if name == "quantity":
        return bool(re.fullmatch(r"\s*[+-]?[0-9]+\s*", value)) and -(2**31) <= int(value) < 2**31
    if name == "invoice_date":
        for fmt in ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
            try:
                dt.datetime.strptime(value, fmt)
                return True
            except ValueError:
                pass
        return False
    if name == "unit_price":
        try:
            d = decimal.Decimal(value.strip()).quantize(decimal.Decimal("0.001"), decimal.ROUND_HALF_UP)
        except decimal.InvalidOperation:
            return False
        return abs(d) < 100000
    if name == "customer_id":
        try:
            x = float(value)
        except ValueError:
            return False
        return math.isfinite(x) and -(2**31) <= math.trunc(x) < 2**31
    raise KeyError(name)


def _expected(rows):
    out = []
    for row in rows:
        if row[6] is None or row[6] in MISSING_VALUE_TOKENS:
            continue
        values = [None if v is None or v in MISSING_VALUE_TOKENS else v for v in row]
        failed = next((n for n, v in zip(PURCHASE_COLUMN_NAMES, values) if not _fits(n, v)), None)
        if failed:
            out.append((*row, failed))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_violations_match_python_rules(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = duckdb.connect().execute(f"SELECT * FROM read_parquet('{d}/purchase_file_late.parquet')").fetchall()
    got = sorted((tuple(r) for r in pr.purchase_load_violations(spark, d).collect()), key=repr)
    assert got == _expected(rows)
    assert len(got) >= 5
