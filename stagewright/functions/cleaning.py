"""Typing of raw text: missing values, numbers, dates and the purchase table's limits.

Every conversion is written with ``try_*`` functions plus an explicit check, so results do not
depend on the session's ANSI setting: a value either converts or is reported as not fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagewright.schemas import INVOICE_DATE_FORMATS, LOG_DATE_FORMAT, MISSING_VALUE_TOKENS

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """Null for null or a missing-value token (exact, case-sensitive); the text otherwise."""
    x = _col(c)
    return F.when(~x.isin(list(tokens)), x)


def is_present(c: Column | str, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """True when the value is neither null nor a missing-value token."""
    x = _col(c)
    return x.isNotNull() & ~x.isin(list(tokens))


def text_to_double(c: Column | str) -> Column:
    """Decimal number text to double; null for anything else.

    A plain cast would also read Java literals such as ``16385D`` and ``0x1p3``.
    """
    x = _col(c)
    return F.when(x.rlike(_DECIMAL_TEXT), x.try_cast("double"))


def truncate_to_int(c: Column | str) -> Column:
    """Number text truncated toward zero to int; null when not a number or out of int range."""
    return text_to_double(c).try_cast("int")


def integer_text_to_int(c: Column | str) -> Column:
    """Whole-number text to int; null for decimals, junk or values beyond int."""
    x = _col(c)
    return F.when(x.rlike(_INTEGER_TEXT), x.try_cast("int"))


def price_to_decimal(c: Column | str, precision: int = 8, scale: int = 3) -> Column:
    """Decimal text rounded half away from zero to ``scale`` places; null when it does not fit."""
    x = _col(c)
    return F.when(x.rlike(_DECIMAL_TEXT), x.try_cast(f"decimal({precision},{scale})"))


def parse_timestamp_ntz(c: Column | str, formats: Sequence[str] = INVOICE_DATE_FORMATS) -> Column:
    """Timestamp without time zone from the first format that reads the text; else null."""
    x = _col(c)
    result = None
    for fmt in formats:
        ok = F.try_to_timestamp(x, F.lit(fmt)).isNotNull()
        parsed = F.to_timestamp_ntz(x, F.lit(fmt))
        result = F.when(ok, parsed) if result is None else result.when(ok, parsed)
    return result


def parse_date(c: Column | str, fmt: str = LOG_DATE_FORMAT) -> Column:
    """Date read strictly in ``fmt``; null for any other or impossible text."""
    return F.try_to_date(_col(c), fmt)


def fit_text(c: Column | str, limit: int) -> Column:
    """Text cut to ``limit`` characters when only spaces lie beyond it; null when it is longer."""
    x = _col(c)
    excess_is_spaces = F.rtrim(F.substring(x, limit + 1, 2**31 - 1)) == F.lit("")
    return (
        F.when(F.length(x) <= limit, x)
        .when(excess_is_spaces, F.substring(x, 1, limit))
    )
