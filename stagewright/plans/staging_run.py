"""The whole staging schedule on one set of raw files, and a report of what every staged column holds."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewright.plans import purchase_jobs, review_jobs
from stagewright.schemas import EXPORT_COLUMNS, PURCHASE_SCHEMA
from stagewright.sources.avro import read_avro
from stagewright.sources.csv import read_csv_positional
from stagewright.sources.staging import OVERWRITE

REPORT_SCHEMA = "dataset string, field string, rows bigint, nulls bigint, distinct_values bigint"

log = logging.getLogger(__name__)


def column_report(staged: DataFrame, dataset: str) -> DataFrame:
    """One row for each column of ``staged``: its rows, nulls and exact number of different values."""
    names = staged.columns
    counts = staged.agg(
        F.count("*").alias("rows"),
        *[F.count(name).alias(f"filled_{i}") for i, name in enumerate(names)],
        *[F.count_distinct(name).alias(f"distinct_{i}") for i, name in enumerate(names)],
    )
    lines = [
        F.struct(
            F.lit(dataset).alias("dataset"), F.lit(name).alias("field"), F.col("rows"),
            (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"), F.col(f"distinct_{i}").alias("distinct_values"),
        )
        for i, name in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*lines)))


def staging_run(
    spark: SparkSession, review_csv: str, log_csv: str, purchase_csv: str, table: str, output_dir: str,
    load_id: str | None = None, location: str | None = None,
) -> DataFrame:
    """Stage reviews, logs and purchases below ``output_dir`` and report on the columns of each output.

    A failing job is logged and does not stop the others; it has no rows in the report, and its earlier output and the
    purchase table stay as they were. Outputs of earlier runs are replaced.
    """
    exported = T.StructType([PURCHASE_SCHEMA[name] for name in EXPORT_COLUMNS])
    jobs: dict[str, tuple[Callable[[str], object], Callable[[str], DataFrame]]] = {
        "movie_review": (
            lambda out: review_jobs.movie_review_sentiment(spark, review_csv, out, OVERWRITE),
            lambda out: read_avro(spark, out),
        ),
        "log_review": (
            lambda out: review_jobs.review_log_extract(spark, log_csv, out, OVERWRITE),
            lambda out: read_avro(spark, out),
        ),
        "user_purchase": (
            lambda out: purchase_jobs.purchase_load_and_export(spark, purchase_csv, table, out, load_id, location, OVERWRITE),
            lambda out: read_csv_positional(spark, out, exported),
        ),
    }
    report = spark.createDataFrame([], REPORT_SCHEMA)
    for dataset, (stage, read) in jobs.items():
        try:
            stage(f"{output_dir}/{dataset}")
        except Exception:
            log.exception("staging of %s failed", dataset)
        else:
            report = report.unionAll(column_report(read(f"{output_dir}/{dataset}"), dataset))
    return report
