"""Streams pick up files as they land and survive a stop and restart without loss or repeats.

All input rows are built here; the second delivery repeats a row of the first on purpose."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from stagewright.schemas import RAW_PURCHASE_COLUMNS
from stagewright.sources.avro import read_avro
from stagewright.sources.csv import write_csv
from stagewright.sources.tables import scan_table
from stagewright.streaming import jobs


def _deliver(spark, rows, schema, landing, inbox, name):
    """Write rows as one CSV file and move it into the watched folder."""
    tmp = f"{landing}/{name}"
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), tmp)
    os.makedirs(inbox, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".csv"):
            os.rename(f"{tmp}/{f}", f"{inbox}/{name}-{f}")


def _run(query):
    query.awaitTermination()
    query.stop()


def test_sentiment_stream_restarts_exactly_once(spark, scratch):
    schema = "cid string, review_str string, id_review string"
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _deliver(spark, [("1", "Good film", "10"), ("2", "bad", "11")], schema, scratch, inbox, "a")
    _run(jobs.review_sentiment_stream(spark, inbox, out, ckpt))
    _deliver(spark, [("1", "Good film", "10"), ("3", None, "12")], schema, scratch, inbox, "b")
    _run(jobs.review_sentiment_stream(spark, inbox, out, ckpt))
    _run(jobs.review_sentiment_stream(spark, inbox, out, ckpt))
    got = sorted(tuple(r) for r in read_avro(spark, out).collect())
    assert got == [("1", "10", 1), ("1", "10", 1), ("2", "11", 0), ("3", "12", 0)]


def test_columns_in_another_order_are_not_misplaced(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    _deliver(spark, [("10", "1", "good")], "id_review string, cid string, review_str string", scratch, inbox, "a")
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        _run(jobs.review_sentiment_stream(spark, inbox, out, f"{scratch}/ckpt"))


def test_activity_counts_include_late_rows(spark, scratch):
    schema = "id_review string, log string"
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"

    def doc(date, device):
        return f"<r><log><logDate>{date}</logDate><device>{device}</device></log></r>"

    _deliver(spark, [("1", doc("06-01-2022", "Mobile")), ("2", doc("06-01-2022", "Mobile"))], schema, scratch, inbox, "a")
    _run(jobs.review_activity_by_day_stream(spark, inbox, out, ckpt))
    late = [("3", doc("01-05-2021", "Tablet")), ("4", doc("06-01-2022", "Mobile")), ("5", None)]
    _deliver(spark, late, schema, scratch, inbox, "b")
    _run(jobs.review_activity_by_day_stream(spark, inbox, out, ckpt))
    got = {(str(r.log_date), r.device): r.logs for r in jobs.read_activity_counts(spark, out).collect()}
    assert got == {("2022-06-01", "Mobile"): 3, ("2021-01-05", "Tablet"): 1, ("None", None): 1}


def test_purchase_stream_appends_each_file_once(spark, scratch):
    schema = ", ".join(f"{c} string" for c in RAW_PURCHASE_COLUMNS)
    inbox, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    db = "s" + os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/wh'")
    table, location = f"{db}.user_purchase", f"{scratch}/wh/user_purchase"
    line = ("1", "A", "x", "2", "1/2/2021 3:04", "1.5", "7.0", "UK")
    _deliver(spark, [line, line], schema, scratch, inbox, "a")
    _run(jobs.purchase_stream_load(spark, inbox, table, ckpt, location))
    _deliver(spark, [line, ("2", "B", None, "1", "1/2/2021 3:04", "2", "NA", "UK")], schema, scratch, inbox, "b")
    _run(jobs.purchase_stream_load(spark, inbox, table, ckpt, location))
    _run(jobs.purchase_stream_load(spark, inbox, table, ckpt, location))
    assert scan_table(spark, table).count() == 3


def test_a_purchase_file_that_does_not_fit_holds_up_no_other(spark, scratch):
    """Three files arrive together; the second has a made-up quantity that is no number."""
    schema = ", ".join(f"{c} string" for c in RAW_PURCHASE_COLUMNS)
    inbox, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    db = "s" + os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/wh'")
    table, location = f"{db}.user_purchase", f"{scratch}/wh/user_purchase"
    for name, quantity in (("a", "1"), ("b", "many"), ("c [d]%20", "3")):
        line = (name, "A", "x", quantity, "1/2/2021 3:04", "1.5", "7.0", "UK")
        _deliver(spark, [line, line], schema, scratch, inbox, name)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="does not fit"):
            _run(jobs.purchase_stream_load(spark, inbox, table, ckpt, location))
        assert sorted(r.quantity for r in scan_table(spark, table).collect()) == [1, 1, 3, 3]
