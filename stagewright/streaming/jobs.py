"""Structured Streaming versions of the staging jobs.

Raw CSV files landing in a folder are picked up as they arrive (``files_per_batch`` bounds how
many one micro-batch takes). Progress lives in the query's checkpoint folder, so a stopped and
restarted query neither skips nor repeats a file:

* ``review_sentiment_stream`` / ``review_log_stream`` append to a file sink, whose commit log
  makes each micro-batch's output visible exactly once;
* ``purchase_stream_load`` stores each file in the typed table as one load, all or nothing, named after
  the batch and the file, so a batch replayed after a crash stores no file twice; the files of a
  micro-batch are loaded side by side;
* ``review_activity_by_day_stream`` keeps running counts per (log_date, device) in streaming
  state. There is no watermark, so late rows are never dropped; the state holds one row per
  (date, device) pair, which grows with the calendar, not with the data. Each micro-batch
  writes the changed counts under its batch id; ``read_activity_counts`` returns the latest
  count per pair.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagewright.operators.logs import stage_logs
from stagewright.operators.reviews import review_sentiment
from stagewright.plans.purchase_jobs import user_purchase_load
from stagewright.schemas import RAW_LOG_SCHEMA, RAW_REVIEW_SCHEMA
from stagewright.sources.avro import AVRO_FORMAT
from stagewright.sources.csv import READ_OPTIONS
from stagewright.sources.tables import create_purchase_table

#: Purchase files that are loaded at the same time.
FILES_AT_ONCE = 32


def read_csv_stream(
    spark: SparkSession, input_dir: str, schema, max_files_per_trigger: int | None = None, by_position: bool = False
) -> DataFrame:
    """Raw CSV files (with header) arriving in ``input_dir``.

    A file whose header differs from ``schema`` fails the query, unless columns map ``by_position``.
    """
    reader = (
        spark.readStream.options(**READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", str(by_position).lower())
        .schema(schema)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(input_dir)


def _start(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path) if path else writer.start()


def review_sentiment_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Flag reviews from arriving CSV files; append cid, id_review, positive_review as Avro."""
    staged = review_sentiment(read_csv_stream(spark, input_dir, RAW_REVIEW_SCHEMA, files_per_batch))
    writer = (
        staged.writeStream.format(AVRO_FORMAT)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start(writer, trigger, output_dir)


def review_log_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Extract log fields from arriving CSV files; append the staged rows as Avro."""
    staged = stage_logs(read_csv_stream(spark, input_dir, RAW_LOG_SCHEMA, files_per_batch))
    writer = (
        staged.writeStream.format(AVRO_FORMAT)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start(writer, trigger, output_dir)


def purchase_stream_load(
    spark: SparkSession,
    input_dir: str,
    table: str,
    checkpoint_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each arriving raw purchase file to the typed table, exactly once.

    A file with a value that does not fit stores nothing and fails the query, but only after the other files of
    its micro-batch are stored; these are skipped when the batch is run again.
    """
    create_purchase_table(spark, table, location)
    # only the names of arriving files are read here, not their content
    arriving = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if files_per_batch:
        arriving = arriving.option("maxFilesPerTrigger", str(files_per_batch))
    stream_id = checkpoint_dir.rstrip("/")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        def load(path: str) -> None:
            exact = re.sub(r"([\\\[\]{}*?])", r"\\\1", path)  # a name is no pattern
            user_purchase_load(spark, exact, table, f"{stream_id}#{batch_id}#{path}", location)

        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            loads = [pool.submit(inheritable_thread_target(spark)(load), r.path) for r in batch.collect()]
        for finished in loads:
            finished.result()

    writer = arriving.load(input_dir).select("path").writeStream.foreachBatch(load_batch)
    return _start(writer.option("checkpointLocation", checkpoint_dir), trigger)


def review_activity_by_day_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running log counts per (log_date, device) over arriving raw log files."""
    staged = stage_logs(read_csv_stream(spark, input_dir, RAW_LOG_SCHEMA, files_per_batch))
    counts = staged.groupBy("log_date", "device").agg(F.count(F.lit(1)).alias("logs"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_dir)
        )

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger)


def read_activity_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current count per (log_date, device): the value of the latest batch that changed it."""
    changes = spark.read.parquet(output_dir)
    return changes.groupBy("log_date", "device").agg(
        F.max_by("logs", "batch_id").cast("bigint").alias("logs")
    )
