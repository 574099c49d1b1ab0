"""Access to a raw-layer folder: one Parquet dataset per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIE_REVIEW = "movie_review"
LOG_REVIEW = "log_review"
LOG_REVIEW_LATE = "log_review_late"
PURCHASE_FILE = "purchase_file"
PURCHASE_FILE_LATE = "purchase_file_late"
PURCHASE_HISTORY = "purchase_history"
PURCHASE_DELIVERY = "purchase_delivery"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the raw-layer folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
