"""CSV readers and writers for the raw and staging layers.

Quoting follows RFC 4180: fields holding commas, quotes or line breaks are quoted and quotes are
doubled. Readers parse quoted line breaks (``multiLine``), so a record spanning several lines is
one row. That reader takes each file whole, by one task; few large files are better read with
``csv_parts.read_csv_parts``. Writers keep leading and trailing spaces (Spark trims them by default).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stagewright.schemas import EXPORT_TIMESTAMP_FORMAT, RAW_PURCHASE_SCHEMA
from stagewright.sources.csv_parts import read_csv_parts
from stagewright.sources.staging import ERROR_IF_EXISTS, publish

READ_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}
WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "none",
    "timestampNTZFormat": EXPORT_TIMESTAMP_FORMAT,
    "timestampFormat": EXPORT_TIMESTAMP_FORMAT,
}


def read_csv_strings(
    spark: SparkSession, path: str, multi_line: bool = True, mode: str = "PERMISSIVE", in_parts: bool = False
) -> DataFrame:
    """CSV with a header; columns named by the header, every column text.

    With ``in_parts`` each file is read by many tasks; headers after the first are then not compared.

    Empty fields, quoted or not, read as null. All files need the same columns in the same order;
    the read fails at a file whose header differs. Headers with unnamed columns cannot be compared.
    """
    reader = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("header", "true")
        .option("inferSchema", "false")
        .option("mode", mode)
    )
    found = reader.csv(path)
    if in_parts:
        return read_csv_parts(spark, path, found.schema)
    if any(re.fullmatch(r"_c\d+", name) for name in found.columns):
        return found
    return reader.option("enforceSchema", "false").schema(found.schema).csv(path)


def read_csv_positional(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    multi_line: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """CSV whose columns are taken by position into ``schema``; header names are ignored."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("header", str(header).lower())
        .option("enforceSchema", "true")
        .option("mode", mode)
        .schema(schema)
        .csv(path)
    )


def read_raw_purchases(
    spark: SparkSession, path: str, multi_line: bool = True, in_parts: bool = False
) -> DataFrame:
    """Raw purchase CSV (header), eight text columns by position.

    With ``in_parts`` each file is read by many tasks, which suits deliveries of few large files.
    """
    if in_parts:
        return read_csv_parts(spark, path, RAW_PURCHASE_SCHEMA)
    return read_csv_positional(spark, path, RAW_PURCHASE_SCHEMA, True, multi_line)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = ERROR_IF_EXISTS,
) -> bool:
    """Write ``df`` as uncompressed CSV; the path receives all files or none."""

    def write(target: str, spark_mode: str) -> None:
        (
            df.write.options(**WRITE_OPTIONS)
            .option("header", str(header).lower())
            .mode(spark_mode)
            .csv(target)
        )

    return publish(df.sparkSession, path, write, mode)


def write_csv_headerless(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> bool:
    """Load-ready CSV: no header line and no row-number column."""
    return write_csv(df, path, header=False, mode=mode)


def export_csv(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> bool:
    """Staging export: uncompressed CSV with a header, timestamps as yyyy-MM-dd HH:mm:ss."""
    return write_csv(df, path, header=True, mode=mode)
