"""Review jobs: raw CSV delivery -> staged Avro.

* ``movie_review_sentiment``: flags each review whose cleaned tokens contain the keyword and
  stages cid, id_review, positive_review.
* ``review_log_extract``: turns each XML activity document into id_review, log_date (date),
  device, location, os, ip, phone_number. A malformed document fails the job and nothing is
  staged.
* ``review_log_extract_permissive``: the same extraction that sets malformed documents aside in
  a quarantine output instead of failing.

Each job is one lazy plan (scan -> projection -> write) with no shuffle. Outputs are published
whole or not at all; by default an existing output path is refused and kept as it was.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from stagewright.functions.xml import FAILFAST
from stagewright.operators.logs import (
    malformed_logs,
    parse_logs_permissive,
    stage_logs,
    well_formed_logs,
)
from stagewright.operators.reviews import review_sentiment
from stagewright.schemas import ENGLISH_STOP_WORDS, LOG_DATE_FORMAT, POSITIVE_KEYWORD
from stagewright.sources.avro import write_avro
from stagewright.sources.csv import read_csv_strings
from stagewright.sources.staging import ERROR_IF_EXISTS, OutputExistsError, path_exists


def movie_review_sentiment(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mode: str = ERROR_IF_EXISTS,
    keyword: str = POSITIVE_KEYWORD,
    stop_words: Iterable[str] = ENGLISH_STOP_WORDS,
    multi_line: bool = True,
    in_parts: bool = False,
) -> None:
    """Raw review CSV (header; cid, review_str, id_review) -> Avro (cid, id_review, positive_review)."""
    raw = read_csv_strings(spark, input_path, multi_line, in_parts=in_parts)
    write_avro(review_sentiment(raw, keyword, stop_words), output_path, mode)


def review_log_extract(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mode: str = ERROR_IF_EXISTS,
    date_format: str = LOG_DATE_FORMAT,
    multi_line: bool = True,
    in_parts: bool = False,
) -> None:
    """Raw log CSV (header; id_review, log) -> Avro of the seven staged columns."""
    raw = read_csv_strings(spark, input_path, multi_line, in_parts=in_parts)
    write_avro(stage_logs(raw, FAILFAST, date_format), output_path, mode)


def review_log_extract_permissive(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    mode: str = ERROR_IF_EXISTS,
    date_format: str = LOG_DATE_FORMAT,
    multi_line: bool = True,
) -> None:
    """Like ``review_log_extract``, but malformed documents go, unchanged (id_review, log), to
    ``quarantine_path`` instead of failing the job.

    Both paths are checked before any work starts, so an existing quarantine path cannot leave
    the main output written alone. The parse result is persisted (memory, spilling to disk) so
    both outputs come from one parse; a lost executor's blocks are recomputed from the input.
    """
    if mode.lower() in (ERROR_IF_EXISTS, "error"):
        for path in (output_path, quarantine_path):
            if path_exists(spark, path):
                raise OutputExistsError(f"output path already exists: {path}")
    raw = read_csv_strings(spark, input_path, multi_line)
    parsed = parse_logs_permissive(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_avro(well_formed_logs(parsed, date_format), output_path, mode)
        write_avro(malformed_logs(parsed), quarantine_path, mode)
    finally:
        parsed.unpersist()


def _main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Stage raw review or log CSV files as Avro.")
    parser.add_argument("job", choices=["sentiment", "logs", "logs-permissive"])
    parser.add_argument("--input_file", required=True)
    parser.add_argument("--output_path", required=True)
    parser.add_argument("--quarantine_path")
    parser.add_argument("--mode", default=ERROR_IF_EXISTS, choices=["errorifexists", "overwrite", "ignore"])
    parser.add_argument("--large_files", action="store_true", help="read each file by many tasks")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stagewright-{args.job}").getOrCreate()
    if args.job == "sentiment":
        movie_review_sentiment(spark, args.input_file, args.output_path, args.mode, in_parts=args.large_files)
    elif args.job == "logs":
        review_log_extract(spark, args.input_file, args.output_path, args.mode, in_parts=args.large_files)
    else:
        if not args.quarantine_path:
            parser.error("--quarantine_path is required for logs-permissive")
        review_log_extract_permissive(
            spark, args.input_file, args.output_path, args.quarantine_path, args.mode
        )


if __name__ == "__main__":
    _main()
