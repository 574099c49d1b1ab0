"""Raw purchase lines -> typed purchase table rows.

The raw file is mapped to the table **by position**: its i-th column feeds the table's i-th
column, whatever the header says. A load keeps only rows that name a customer (the filter runs
before any typing), turns missing-value tokens into nulls in every column, truncates the customer
number toward zero, rounds the price half away from zero to three places and reads the invoice
date in one of the accepted layouts. A value that does not fit its column fails the whole load.

All steps are narrow projections and filters: no shuffle, no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewright.functions.cleaning import (
    fit_text,
    integer_text_to_int,
    is_present,
    missing_to_null,
    parse_timestamp_ntz,
    price_to_decimal,
    text_to_double,
    truncate_to_int,
)
from stagewright.schemas import (
    CUSTOMER_KEY,
    INVOICE_DATE_FORMATS,
    PURCHASE_COLUMN_NAMES,
    RAW_PURCHASE_COLUMNS,
    TEXT_LIMITS,
)


def positional(raw: DataFrame, names=RAW_PURCHASE_COLUMNS) -> DataFrame:
    """Name the raw columns by position; the file's own header names are ignored."""
    if len(raw.columns) != len(names):
        raise ValueError(
            f"expected {len(names)} purchase columns, found {len(raw.columns)}: {raw.columns}"
        )
    return raw.toDF(*names)


def drop_null_key(raw: DataFrame, key: str = CUSTOMER_KEY) -> DataFrame:
    """Keep rows whose ``key`` is neither null nor a missing-value token; text stays unchanged."""
    return raw.filter(is_present(F.col(key)))


@dataclass(frozen=True)
class ColumnFit:
    """The typed value of one table column and whether the raw value fits it."""

    name: str
    typed: Column
    fits: Column


def _fit(name: str, raw_value: Column, formats) -> ColumnFit:
    value = missing_to_null(raw_value)
    if name in TEXT_LIMITS:
        typed = fit_text(value, TEXT_LIMITS[name])
    elif name == "quantity":
        typed = integer_text_to_int(value)
    elif name == "invoice_date":
        typed = parse_timestamp_ntz(value, formats)
    elif name == "unit_price":
        typed = price_to_decimal(value)
    elif name == "customer_id":
        typed = truncate_to_int(value)
    else:  # pragma: no cover - the table has exactly the columns above
        raise KeyError(name)
    return ColumnFit(name, typed, value.isNull() | typed.isNotNull())


def column_fits(raw: DataFrame, formats=INVOICE_DATE_FORMATS) -> list[ColumnFit]:
    """Typed value and fit test of every table column, from the raw columns by position."""
    raw = positional(raw)
    return [
        _fit(name, F.col(raw_name), formats)
        for name, raw_name in zip(PURCHASE_COLUMN_NAMES, RAW_PURCHASE_COLUMNS)
    ]


def first_failure(fits: list[ColumnFit]) -> Column:
    """Name of the first column (in table order) whose value does not fit; null when all fit."""
    return F.coalesce(*[F.when(~f.fits, F.lit(f.name)) for f in fits])


def typed_rows(kept: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """Raw purchase rows typed to the table's columns, with ``misfit``: the first column whose value does not fit.

    Columns of ``kept`` beside the raw ones come first, unchanged. Typed values are computed once, in their own
    projection, next to a flag for "present but not typed"; the check then reads those columns.
    """
    others = [c for c in kept.columns if c not in RAW_PURCHASE_COLUMNS]
    fits = [_fit(name, F.col(raw_name), formats) for name, raw_name in zip(PURCHASE_COLUMN_NAMES, RAW_PURCHASE_COLUMNS)]
    typed = kept.select(
        *others, *[f.typed.alias(f.name) for f in fits], *[(~f.fits).alias(f"_bad_{f.name}") for f in fits]
    )
    misfit = F.coalesce(*[F.when(F.col(f"_bad_{f.name}"), F.lit(f.name)) for f in fits])
    return typed.select(*others, *PURCHASE_COLUMN_NAMES, misfit.alias("misfit"))


def refuse_misfits(typed: DataFrame) -> DataFrame:
    """The table's columns of ``typed_rows``; one value that does not fit fails the job.

    The check is part of every output column, so no projection downstream can drop it.
    """
    guard = F.raise_error(F.concat(F.lit("purchase value does not fit table column "), F.col("misfit")))
    return typed.select(*[F.when(F.col("misfit").isNull(), F.col(name)).otherwise(guard).alias(name) for name in PURCHASE_COLUMN_NAMES])


def coerce_to_schema(kept: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """Type raw purchase rows to the table's columns; one value that does not fit fails the job."""
    return refuse_misfits(typed_rows(positional(kept), formats))


def load_ready_rows(raw: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """The rows a load stores: rows with a customer, typed to the table (fails on a misfit)."""
    return coerce_to_schema(drop_null_key(positional(raw)), formats)


def without_redelivered(late: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of ``late`` that equal no row of ``earlier`` in all eight raw columns.

    Text must match exactly; null and the missing-value tokens count as one value. Repeated rows of ``earlier`` are
    reduced to one before the join, and every copy of a redelivered row goes.
    """
    known = positional(earlier).select(*[missing_to_null(c).alias(f"_earlier_{c}") for c in RAW_PURCHASE_COLUMNS]).distinct()
    same = [missing_to_null(c).eqNullSafe(F.col(f"_earlier_{c}")) for c in RAW_PURCHASE_COLUMNS]
    return positional(late).join(known, same, "left_anti")


def fitting_or_set_aside(raw: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """The table's columns of each row with a customer, and ``set_aside``: the raw row where a value does not fit."""
    kept = drop_null_key(positional(raw)).withColumn("raw", F.struct(*RAW_PURCHASE_COLUMNS))
    typed = typed_rows(kept, formats)
    return typed.select(*PURCHASE_COLUMN_NAMES, F.when(F.col("misfit").isNotNull(), F.col("raw")).alias("set_aside"))


def load_violations(raw: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """Raw rows a load would keep but cannot store, with the first failing table column."""
    kept = drop_null_key(positional(raw))
    failure = first_failure(column_fits(kept, formats))
    return kept.withColumn("failed_column", failure).filter(F.col("failed_column").isNotNull())


def typed_scan(raw: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """Type every raw row, dropping none: missing-value tokens are null in every column.

    Text columns stay as delivered, the customer number becomes a double and the other
    columns take the table's types. A present value that does not convert raises. As in
    ``coerce_to_schema``, values are typed once in one projection and checked in the next.
    """
    raw = positional(raw)
    typed_cols, bad_flags = [], []
    for name, raw_name in zip(PURCHASE_COLUMN_NAMES, RAW_PURCHASE_COLUMNS):
        value = missing_to_null(F.col(raw_name))
        if name in TEXT_LIMITS:
            typed_cols.append(value.alias(name))
            continue
        typed = text_to_double(value) if name == "customer_id" else _fit(name, F.col(raw_name), formats).typed
        typed_cols.append(typed.alias(name))
        bad_flags.append((name, (value.isNotNull() & typed.isNull()).alias(f"_bad_{name}")))
    staged = raw.select(*typed_cols, *[flag for _, flag in bad_flags])
    failure = F.coalesce(*[F.when(F.col(f"_bad_{n}"), F.lit(n)) for n, _ in bad_flags])
    guard = F.raise_error(F.concat(F.lit("raw purchase value does not convert for column "), failure))
    return staged.select(
        *[F.when(failure.isNull(), F.col(n)).otherwise(guard).alias(n) for n in PURCHASE_COLUMN_NAMES]
    )


def customer_numbers(raw: DataFrame, key: str = CUSTOMER_KEY) -> DataFrame:
    """Each present raw customer number with its integer value, truncated toward zero.

    Text that is not a number, or is out of int range, raises.
    """
    kept = drop_null_key(raw, key)
    number = truncate_to_int(F.col(key))
    bad = F.raise_error(F.lit("customer number is not an int-range number"))
    return kept.select(
        F.col(key), F.when(number.isNotNull(), number).otherwise(bad).alias("customer_id")
    )


def load_file_rows(raw: DataFrame) -> DataFrame:
    """Rows ready for a positional bulk load file: kept rows, missing values as null, the
    customer number as integer text; all eight columns stay text."""
    kept = drop_null_key(positional(raw))
    number = truncate_to_int(F.col(CUSTOMER_KEY))
    bad = F.raise_error(F.lit("customer number is not an int-range number"))
    cols = []
    for name in RAW_PURCHASE_COLUMNS:
        if name == CUSTOMER_KEY:
            cols.append(
                F.when(number.isNotNull(), number.cast("string")).otherwise(bad).alias(name)
            )
        else:
            cols.append(missing_to_null(F.col(name)).alias(name))
    return kept.select(*cols)


def late_lines(raw: DataFrame, purchases: DataFrame, formats=INVOICE_DATE_FORMATS) -> DataFrame:
    """Raw lines with a customer whose invoice date is not after the newest date already in the
    purchase table: late arrivals for a period that was already loaded.

    The cutoff is a scalar subquery over the table (one value), not a join, so the raw side is
    only filtered. The eight raw columns are kept, with the parsed ``invoice_date`` added.
    """
    newest = purchases.select(F.max("invoice_date")).scalar()
    kept = drop_null_key(positional(raw))
    date = parse_timestamp_ntz(missing_to_null(F.col("InvoiceDate")), formats)
    dated = kept.withColumn("invoice_date", date)
    return dated.filter(F.col("invoice_date") <= newest)
