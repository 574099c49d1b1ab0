"""Large CSV files read in splits give the rows of the whole-file reader; all lines are made up."""

from __future__ import annotations

import random

import pytest

from stagewright.plans.review_jobs import movie_review_sentiment
from stagewright.schemas import RAW_PURCHASE_SCHEMA
from stagewright.sources.avro import read_avro
from stagewright.sources.csv import read_csv_positional, read_raw_purchases
from stagewright.sources.csv_parts import read_csv_parts
from tests.helpers import bag


def made_up_file(path: str, ending: str, seed: int) -> None:
    rng = random.Random(seed)
    words = ["plain", "", '"a, b"', '"two\nlines"', '"""quoted"""', '"\n\n"', '"end\n"', '"é\r\nx"', " padded ", '"' + "long\n" * 400 + '"']
    weights = [20, 8, 5, 5, 5, 2, 2, 2, 5, 0.3]
    with open(path, "w", newline="") as out:
        out.write(",".join(f"h{i}" for i in range(8)) + ending)
        for n in range(1500):
            out.write(",".join([str(n), *rng.choices(words, weights, k=7)]) + ending)
            if n % 200 == 0:
                out.write(ending)


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
    spark.conf.set("spark.sql.files.openCostInBytes", old[1])


def test_splits_give_the_rows_of_whole_files(spark, scratch, small_splits):
    made_up_file(f"{scratch}/a.csv", "\n", 1)
    made_up_file(f"{scratch}/b.csv", "\r\n", 2)
    expected = read_csv_positional(spark, scratch, RAW_PURCHASE_SCHEMA).collect()
    parts = read_raw_purchases(spark, scratch, in_parts=True)
    assert len(expected) == 3000 and parts.columns == RAW_PURCHASE_SCHEMA.names
    assert bag(parts.collect()) == bag(expected)
    assert parts.rdd.getNumPartitions() > 50


def test_an_open_quote_fails(spark, scratch, small_splits):
    with open(f"{scratch}/a.csv", "w") as out:
        out.write("h\n" + "1,2,3,4,5,6,7,8\n" * 500 + '"open,2,3,4,5,6,7,8\n' + "1,2,3,4,5,6,7,8\n" * 5)
    with pytest.raises(Exception, match="never closed"):
        read_csv_parts(spark, scratch, RAW_PURCHASE_SCHEMA).collect()


def test_a_review_job_reads_one_large_file_in_parts(spark, scratch, small_splits):
    with open(f"{scratch}/reviews.csv", "w") as out:
        out.write("cid,review_str,id_review\n" + "".join(f'{i},"so\ngood, {i % 3}",{i}\n' for i in range(600)))
    movie_review_sentiment(spark, f"{scratch}/reviews.csv", f"{scratch}/staged", in_parts=True)
    assert read_avro(spark, f"{scratch}/staged").groupBy("positive_review").count().collect() == [(0, 600)]
