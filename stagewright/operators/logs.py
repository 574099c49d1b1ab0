"""Activity-log steps: XML document -> flat staged row.

The document is parsed in its own projection and the six fields are read from the parsed struct,
so the parser runs once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewright.functions.cleaning import parse_date
from stagewright.functions.xml import (
    FAILFAST,
    PERMISSIVE,
    first_text,
    in_other_case,
    is_malformed,
    log_info,
    log_paths,
    parse_log,
    parse_paths,
)
from stagewright.schemas import LOG_DATE_FORMAT, LOG_FIELD_NAMES

_DOC = "_doc"
_CASE = "_other_case"


def with_log_info(logs: DataFrame, mode: str = FAILFAST, xml: str = "log") -> DataFrame:
    """id_review plus ``info``: struct of the six text fields of each document."""
    parsed = logs.select("id_review", xml, parse_log(xml, mode).alias(_DOC), in_other_case(xml, log_paths()).alias(_CASE))
    return parsed.select("id_review", log_info(F.col(_DOC), F.col(xml), F.col(_CASE)).alias("info"))


def flatten_struct(df: DataFrame, struct: str = "info", keep: tuple[str, ...] = ("id_review",)) -> DataFrame:
    """Lift the fields of a struct column to top-level columns next to ``keep``."""
    return df.select(*keep, f"{struct}.*")


def extract_log_fields(logs: DataFrame, mode: str = FAILFAST) -> DataFrame:
    """id_review and the six log fields as text (the date unparsed)."""
    return flatten_struct(with_log_info(logs, mode))


def stage_log_fields(fields: DataFrame, date_format: str = LOG_DATE_FORMAT) -> DataFrame:
    """Parse log_date strictly; the other fields stay text."""
    return fields.select(
        "id_review",
        parse_date("log_date", date_format).alias("log_date"),
        *LOG_FIELD_NAMES[1:],
    )


def stage_logs(logs: DataFrame, mode: str = FAILFAST, date_format: str = LOG_DATE_FORMAT) -> DataFrame:
    """Raw logs -> id_review, log_date (date), device, location, os, ip, phone_number.

    With FAILFAST a malformed document fails the job.
    """
    return stage_log_fields(extract_log_fields(logs, mode), date_format)


def parse_logs_permissive(logs: DataFrame) -> DataFrame:
    """Raw logs with ``malformed`` (bool) and the parsed ``info`` struct; never fails."""
    parsed = logs.select("id_review", "log", parse_log("log", PERMISSIVE).alias(_DOC), in_other_case("log", log_paths()).alias(_CASE))
    malformed = F.coalesce(is_malformed(F.col(_DOC)), F.lit(False))
    return parsed.select(
        "id_review",
        "log",
        malformed.alias("malformed"),
        log_info(F.col(_DOC), F.when(~malformed, F.col("log")), F.col(_CASE)).alias("info"),
    )


def well_formed_logs(parsed: DataFrame, date_format: str = LOG_DATE_FORMAT) -> DataFrame:
    """Staged rows of the documents that parsed (null documents included)."""
    return stage_log_fields(flatten_struct(parsed.filter(~F.col("malformed"))), date_format)


def malformed_logs(parsed: DataFrame) -> DataFrame:
    """id_review and the raw document of every row that is not well-formed XML."""
    return parsed.filter(F.col("malformed")).select("id_review", "log")


def first_text_of(logs: DataFrame, path: str, out: str, xml: str = "log") -> DataFrame:
    """id_review and the text of the first element at ``path`` of each document.

    The document is parsed in its own projection; written as one expression, the parse would
    be repeated for every use of the parsed value.
    """
    parsed = logs.select("id_review", xml, parse_paths(xml, [path]).alias(_DOC))
    return parsed.select("id_review", first_text(F.col(_DOC), path, F.col(xml)).alias(out))


def first_os(logs: DataFrame, path: str = "log/os", out: str = "os") -> DataFrame:
    """id_review and the text of the first operating-system element of each document."""
    return first_text_of(logs, path, out)


def log_dates(logs: DataFrame, date_format: str = LOG_DATE_FORMAT) -> DataFrame:
    """id_review, the first log/logDate text and that text parsed as a date."""
    return first_text_of(logs, "log/logDate", "log_date_text").withColumn(
        "log_date", parse_date("log_date_text", date_format)
    )
