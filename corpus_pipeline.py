"""Turn raw documents into a training corpus: identify, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before kept and is written before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.llm.decontamination import without_quotations
from stagewright.llm.language_id import identify, train
from stagewright.llm.mixing import mix_sources
from stagewright.llm.near_duplicates import without_near_duplicates
from stagewright.llm.rows import shared_folder
from stagewright.llm.sharding import assign_shards


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with ``lang`` as predicted; null text and text without letters go.

    Without any labelled document to learn from, every other document stays, with an undetermined language.
    """
    readable = docs.where(F.col("text").rlike(r"\p{L}"))
    return readable.withColumn("lang", identify(F.col("text"), train(docs))["lang"])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return without_quotations(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in evened-out source weights: each at least once, none more than twice."""
    return mix_sources(docs).select(docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard (eight of nearly equal bytes) and slot."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return assign_shards(docs, 8, size, F.col("text"), F.col("doc_id"))


STAGES = [
    ("language identification", language),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; the written result of the last."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
