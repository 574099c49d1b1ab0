"""A star schema over reviews, activity logs and purchases: how active each customer is on which device, where and on what system.

``write_star_schema`` writes one dimension table each for devices, locations and operating systems and the fact table that refers
to them by key. Null is a value of its own in every dimension. Beside them stands ``activity``, the distinct log
rows counted so far; ``add_log_delivery`` counts only those of a later delivery that are not among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.functions.text import positive_review
from stagewright.operators.logs import parse_logs_permissive
from stagewright.operators.reports import AMOUNT_TYPE, line_amount
from stagewright.sources.avro import write_avro
from stagewright.sources.staging import ERROR_IF_EXISTS, OVERWRITE, delete_own, publish

DIMENSIONS = ("device", "location", "os")
COUNTS = ("reviews", "positive_reviews")


def review_counts(reviews: DataFrame, activity: DataFrame) -> DataFrame:
    """Per cid, device, location and os: distinct reviews and positive ones.

    ``activity`` has distinct rows and reviews are made distinct before they meet, so repeated rows neither count nor multiply.
    """
    written = reviews.where("id_review is not null").select("cid", "id_review", positive_review("review_str").alias("positive"))
    written = written.groupBy("cid", "id_review").agg(F.max("positive").alias("positive"))
    return written.join(activity.where("id_review is not null"), "id_review").groupBy("cid", *DIMENSIONS).agg(
        F.count("*").alias("reviews"), F.sum("positive").cast("bigint").alias("positive_reviews")
    )


def with_spending(counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """The counts with the whole spending of each row's customer."""
    spent = purchases.groupBy("customer_id").agg(F.sum(line_amount()).cast(AMOUNT_TYPE).alias("amount"))
    number = F.when(F.col("cid").rlike(r"^[0-9]+\z"), F.col("cid").try_cast("int"))
    return counts.withColumn("customer_id", number).join(spent, "customer_id", "left").select(
        "cid", *DIMENSIONS, *COUNTS, F.coalesce("amount", F.lit(0)).cast(AMOUNT_TYPE).alias("amount_spent")
    )


def _with_keys(spark: SparkSession, fact: DataFrame, folder: str) -> DataFrame:
    """The fact rows with the keys of the dimension tables in ``folder`` in place of values."""
    for name in DIMENSIONS:
        values = spark.read.parquet(f"{folder}/{name}").withColumnRenamed(name, "value")
        fact = fact.join(values, F.col(name).eqNullSafe(F.col("value"))).drop("value", name)
    return fact


def write_star_schema(
    spark: SparkSession, reviews: DataFrame, staged_logs: DataFrame, purchases: DataFrame, output_path: str, mode: str = ERROR_IF_EXISTS
) -> None:
    """Write ``device``, ``location``, ``os``, ``customer_activity`` and ``activity`` below ``output_path``, all or none.

    The logs are parsed once, for ``activity``; the other tables read that.
    """

    def write(folder: str, write_mode: str) -> None:
        staged_logs.select("id_review", *DIMENSIONS).distinct().write.mode(write_mode).parquet(f"{folder}/activity")
        activity = spark.read.parquet(f"{folder}/activity")
        for name in DIMENSIONS:
            values = activity.select(name).distinct()
            values.select(F.monotonically_increasing_id().alias(f"{name}_key"), name).write.mode(write_mode).parquet(f"{folder}/{name}")
        fact = with_spending(review_counts(reviews, activity), purchases)
        _with_keys(spark, fact, folder).write.mode(write_mode).parquet(f"{folder}/customer_activity")

    publish(spark, output_path, write, mode)


def add_log_delivery(
    spark: SparkSession, raw_logs: DataFrame, reviews: DataFrame, purchases: DataFrame, path: str, quarantine_path: str
) -> None:
    """Bring a later delivery of raw logs (id_review, log) into the star schema at ``path``.

    All tables are replaced together once the new ones are complete, or stay as they were; the replaced ones are kept
    as ``publish`` describes. Dimension values keep their keys. Malformed documents go, unchanged, to ``quarantine_path``, where
    a retry replaces them. Log rows counted before are skipped, so a delivery that comes again changes nothing.
    ``changes`` then holds the fact rows that this delivery added or changed, with their counts before and now.
    Spending is taken from ``purchases`` anew. A review counts if it is in ``reviews`` when its log arrives.
    """

    def write(folder: str, write_mode: str) -> None:
        parsed = parse_logs_permissive(raw_logs)
        raw = F.when(F.col("malformed"), F.col("log")).alias("log")
        parsed.select("id_review", "malformed", raw, *[F.col("info")[name].alias(name) for name in DIMENSIONS]).write.parquet(f"{folder}/_delivery")
        delivery = spark.read.parquet(f"{folder}/_delivery")
        write_avro(delivery.where("malformed").select("id_review", "log"), quarantine_path, OVERWRITE)

        known = spark.read.parquet(f"{path}/activity")
        arrived = delivery.where("not malformed").select(*known.columns).distinct()
        same = [arrived[name].eqNullSafe(known[name]) for name in known.columns]
        arrived.join(known, same, "left_anti").write.parquet(f"{folder}/_new")
        new = spark.read.parquet(f"{folder}/_new")
        known.unionByName(new).write.mode(write_mode).parquet(f"{folder}/activity")
        for name in DIMENSIONS:
            old = spark.read.parquet(f"{path}/{name}")
            values = new.select(name).distinct()
            values = values.join(old, values[name].eqNullSafe(old[name]), "left_anti")
            next_key = F.coalesce(old.agg(F.max(f"{name}_key")).scalar() + 1, F.lit(0))
            added = values.select((F.monotonically_increasing_id() + next_key).alias(f"{name}_key"), name)
            old.unionByName(added).write.mode(write_mode).parquet(f"{folder}/{name}")

        before = read_customer_activity(spark, path).select("cid", *DIMENSIONS, *COUNTS, *[F.col(c).alias(f"{c}_before") for c in COUNTS])
        both = before.unionByName(review_counts(reviews, new), allowMissingColumns=True)
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for count in COUNTS for c in (f"{count}_before", count)]
        both.groupBy("cid", *DIMENSIONS).agg(*sums).write.parquet(f"{folder}/_counts")
        counts = spark.read.parquet(f"{folder}/_counts")
        counts.where("reviews > reviews_before").write.mode(write_mode).parquet(f"{folder}/changes")
        _with_keys(spark, with_spending(counts, purchases), folder).write.mode(write_mode).parquet(f"{folder}/customer_activity")
        for made in ("_delivery", "_new", "_counts"):
            delete_own(spark, f"{folder}/{made}")

    publish(spark, path, write, OVERWRITE)


def read_customer_activity(spark: SparkSession, path: str) -> DataFrame:
    """The fact table with the dimensions' values in place of their keys."""
    fact = spark.read.parquet(f"{path}/customer_activity")
    for name in DIMENSIONS:
        fact = fact.join(spark.read.parquet(f"{path}/{name}"), f"{name}_key")
    return fact.select("cid", *DIMENSIONS, *COUNTS, "amount_spent")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Fact rows that the last added delivery made or changed: counts before it and since."""
    return spark.read.parquet(f"{path}/changes")
