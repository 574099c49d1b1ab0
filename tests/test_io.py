"""Readers, writers and the purchase table: round trips, refusal of existing output, and
all-or-nothing loads. Every input row is built here, with awkward values on purpose."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from stagewright.operators.purchases import load_violations, typed_scan
from stagewright.plans import purchase_jobs, review_jobs
from stagewright.schemas import RAW_PURCHASE_COLUMNS
from stagewright.sources.avro import read_avro, write_avro
from stagewright.sources.csv import (
    export_csv,
    read_csv_strings,
    read_raw_purchases,
    write_csv,
)
from stagewright.sources.staging import OutputExistsError, publish, staging_path
from stagewright.sources.tables import create_purchase_table, describe_columns, scan_table

AWKWARD_TEXT = [
    "a,b",
    'say ""hi"", ok',
    "line1\nline2",
    "cr\r\nlf",
    "  pad  ",
    " ",
    "\tt\t",
    "x y \U0001f600",
    '"',
    "a\rb",
    "\\",
    "<b>html</b>",
    None,
]

# (InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country);
# made-up invoice lines for this test, including the missing-value spellings.
RAW_PURCHASES = [
    ("536365", "85123A", "WHITE HANGING HEART", "6", "12/1/2010 8:26", "2.55", "17850.0", "United Kingdom"),
    ("536366", "22633", "HAND WARMER, UNION JACK", "-2", "2010-12-01 08:28:00", "2.5555", "17850", "France "),
    ("C536379", "D", "NA", "-1", "12/1/2010 9:41", "27.5", "14527.9", None),
    ("536367", "84879", "ASSORTED\nBIRDS", None, "12/1/2010 8:34", "0", "NA", "United Kingdom"),
    ("536368", "22960", "JAM SET", "6", "12/1/2010 8:34", "4.25", "", "United Kingdom"),
    ("536369", "21756", "BATH", "3", "12/1/2010 8:35", "-5.95", "NaN", "United Kingdom"),
    ("536370", "22728", "ALARM", "24", "12/1/2010 8:45", "3.75", None, "France"),
    ("536371", "22086", "PAPER CHAIN", "80", "12/1/2010 9:00", "2.55", "12346", "United Kingdom"),
]


def _raw(spark, rows=RAW_PURCHASES):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_PURCHASE_COLUMNS))


def test_csv_round_trip_keeps_every_character(spark, scratch):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(AWKWARD_TEXT)], "id string, v string")
    path = f"{scratch}/csv"
    write_csv(df.repartition(3), path)
    back = {r.id: r.v for r in read_csv_strings(spark, path).collect()}
    assert back == {str(i): t for i, t in enumerate(AWKWARD_TEXT)}


def test_empty_string_reads_as_null(spark, scratch):
    df = spark.createDataFrame([("1", ""), ("2", None)], "id string, v string")
    write_csv(df, f"{scratch}/e")
    assert {r.v for r in read_csv_strings(spark, f"{scratch}/e").collect()} == {None}


def test_files_with_other_column_order_are_not_misread(spark, scratch):
    for name, header, row in [("a", "cid,review_str", "1,x"), ("b", "cid,review_str", "2,y")]:
        spark.createDataFrame([(header,), (row,)], "value string").coalesce(1).write.text(f"{scratch}/same/{name}")
    assert {tuple(r) for r in read_csv_strings(spark, f"{scratch}/same/*").collect()} == {("1", "x"), ("2", "y")}
    spark.createDataFrame([("review_str,cid",), ("z,3",)], "value string").coalesce(1).write.text(f"{scratch}/same/c")
    with pytest.raises(Exception, match="(?i)header|FAILED_READ_FILE"):
        read_csv_strings(spark, f"{scratch}/same/*").collect()
    spark.createDataFrame([(",cid",), ("0,5",)], "value string").coalesce(1).write.text(f"{scratch}/unnamed")
    assert [r.cid for r in read_csv_strings(spark, f"{scratch}/unnamed").collect()] == ["5"]


def test_avro_refuses_existing_path_and_keeps_it(spark, scratch):
    df = spark.createDataFrame([(t,) for t in AWKWARD_TEXT], "v string")
    path = f"{scratch}/avro"
    write_avro(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(OutputExistsError):
        write_avro(df.limit(1), path)
    assert sorted(os.listdir(path)) == before
    assert sorted(read_avro(spark, path).collect(), key=repr) == sorted(df.collect(), key=repr)
    write_avro(df.limit(2), path, mode="overwrite")
    assert read_avro(spark, path).count() == 2


def test_failed_write_leaves_nothing(spark, scratch):
    df = spark.range(0, 50, 1, 5).select(
        F.when(F.col("id") == 33, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("v")
    )
    path = f"{scratch}/never"
    with pytest.raises(Exception):
        write_avro(df, path)
    assert not os.path.exists(path)
    assert [n for n in os.listdir(scratch) if "never" in n] == []


def test_typed_scan_turns_tokens_into_nulls(spark):
    rows = {r.invoice_number: r for r in typed_scan(_raw(spark)).collect()}
    assert len(rows) == len(RAW_PURCHASES)
    assert rows["536365"].customer_id == 17850.0
    assert rows["536366"].unit_price == decimal.Decimal("2.556")
    assert rows["536366"].invoice_date == dt.datetime(2010, 12, 1, 8, 28)
    assert rows["C536379"].detail is None
    assert rows["536367"].customer_id is None and rows["536367"].quantity is None
    assert rows["536371"].customer_id == 12346.0


def test_drop_null_key_matches_tokens_exactly(spark):
    from stagewright.operators.purchases import drop_null_key

    keys = ["17850.0", "", "NA", " NA", "None", "nan", "NULL", "null", "n/a", "#N/A", None]
    df = spark.createDataFrame([(k,) for k in keys], "CustomerID string")
    assert sorted(r[0] for r in drop_null_key(df).collect()) == [" NA", "17850.0", "None"]


def test_violations_name_first_failing_column(spark):
    bad = [
        ("1", "A", "x", "1", "1/1/2021 1:00", "1", "unknown", "UK"),
        ("2", "A", "x", "1", "1/1/2021 1:00", "100000", "5", "UK"),
        ("3", "A", "x", "12 pcs", "31/31/2022 25:61", "1", "5", "UK"),
        ("44444444444", "A", "x", "1", "1/1/2021 1:00", "1", "5", "UK"),
        ("5", "A", "x", "1", "1/1/2021 1:00", "1", "5", "Federated Island States"),
        ("6", "A", "x" * 1000 + "   ", "1", "1/1/2021 1:00", "1", "5", "UK          " + " " * 20),
        ("7", "A", "x", "1", "1/1/2021 1:00", "1", "NA", "Federated Island States"),
    ]
    got = {r.InvoiceNo: r.failed_column for r in load_violations(_raw(spark, bad)).collect()}
    assert got == {
        "1": "customer_id",
        "2": "unit_price",
        "3": "quantity",
        "44444444444": "invoice_number",
        "5": "country",
    }


def _fresh_table(spark, scratch):
    db = "t" + os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/wh'")
    return f"{db}.user_purchase", f"{scratch}/wh/user_purchase"


def test_table_create_is_idempotent(spark, scratch):
    table, location = _fresh_table(spark, scratch)
    create_purchase_table(spark, table, location)
    spark.sql(f"INSERT INTO {table} VALUES ('1', 'A', NULL, 1, TIMESTAMP_NTZ '2021-01-01 00:00:00', 1.5, 7, 'UK')")
    create_purchase_table(spark, table, location)
    assert scan_table(spark, table).count() == 1
    types = [(r.col_name, r.data_type) for r in describe_columns(spark, table).collect()]
    assert types == [
        ("invoice_number", "varchar(10)"),
        ("stock_code", "varchar(20)"),
        ("detail", "varchar(1000)"),
        ("quantity", "int"),
        ("invoice_date", "timestamp_ntz"),
        ("unit_price", "decimal(8,3)"),
        ("customer_id", "int"),
        ("country", "varchar(20)"),
    ]


def test_load_is_all_or_nothing_and_reload_appends(spark, scratch):
    table, location = _fresh_table(spark, scratch)
    good = f"{scratch}/good.csv"
    write_csv(_raw(spark), good)
    r1 = purchase_jobs.user_purchase_load(spark, good, table, load_id="a", location=location)
    assert r1.rows == 4
    again = purchase_jobs.user_purchase_load(spark, good, table, load_id="a", location=location)
    assert again.skipped and scan_table(spark, table).count() == 4
    purchase_jobs.user_purchase_load(spark, good, table, load_id="b", location=location)
    assert scan_table(spark, table).count() == 8
    bad = f"{scratch}/bad.csv"
    rows = RAW_PURCHASES[:2] + [("9", "A", "x", "1", "1/1/2021 1:00", "1", "unknown", "UK")]
    write_csv(_raw(spark, rows), bad)
    with pytest.raises(Exception):
        purchase_jobs.user_purchase_load(spark, bad, table, location=location)
    assert scan_table(spark, table).count() == 8
    out = f"{scratch}/export"
    purchase_jobs.user_purchase_export(spark, table, out)
    lines = open(next(f"{out}/{n}" for n in sorted(os.listdir(out)) if n.endswith(".csv"))).read()
    assert lines.startswith("customer_id,quantity,unit_price\n")
    assert "17850,6,2.550" in lines


def test_review_job_stages_avro(spark, scratch):
    reviews = spark.createDataFrame(
        [("1", "Good movie", "10"), ("2", 'not "good"', "11"), (None, None, "12"), ("3", "a\ngood,\n", "13")],
        "cid string, review_str string, id_review string",
    )
    raw = f"{scratch}/reviews"
    write_csv(reviews, raw)
    out = f"{scratch}/staged"
    review_jobs.movie_review_sentiment(spark, raw, out)
    got = {r.id_review: (r.cid, r.positive_review) for r in read_avro(spark, out).collect()}
    assert got == {"10": ("1", 1), "11": ("2", 0), "12": (None, 0), "13": ("3", 0)}
    with pytest.raises(OutputExistsError):
        review_jobs.movie_review_sentiment(spark, raw, out)


def test_export_layout(spark, scratch):
    df = spark.createDataFrame(
        [(1, None, decimal.Decimal("2.550"), dt.datetime(2021, 1, 2, 3, 4, 5), "a, b ")],
        "customer_id int, quantity int, unit_price decimal(8,3), d timestamp_ntz, t string",
    )
    out = f"{scratch}/x"
    export_csv(df, out)
    files = [open(f"{out}/{n}").read() for n in sorted(os.listdir(out)) if n.endswith(".csv")]
    header = "customer_id,quantity,unit_price,d,t\n"
    assert files and all(f.startswith(header) for f in files)
    assert "".join(f[len(header):] for f in files) == '1,,2.550,2021-01-02 03:04:05,"a, b "\n'


def test_raw_purchases_are_positional(spark, scratch):
    df = _raw(spark).toDF(*[f"h{i}" for i in range(8)])
    path = f"{scratch}/p"
    write_csv(df, path)
    assert read_raw_purchases(spark, path).columns == list(RAW_PURCHASE_COLUMNS)


def test_permissive_job_checks_both_outputs_first(spark, scratch):
    logs = spark.createDataFrame([("1", "<r><log><os>a</os></log></r>")], "id_review string, log string")
    raw = f"{scratch}/logs"
    write_csv(logs, raw)
    quarantine = f"{scratch}/quarantine"
    os.makedirs(quarantine)
    with pytest.raises(OutputExistsError):
        review_jobs.review_log_extract_permissive(spark, raw, f"{scratch}/staged", quarantine)
    assert not os.path.exists(f"{scratch}/staged")


def test_ignore_mode_keeps_existing_output(spark, scratch):
    from stagewright.sources.staging import publish

    df = spark.createDataFrame([("a",)], "v string")
    path = f"{scratch}/out"
    write_avro(df, path)
    before = sorted(os.listdir(path))
    calls = []
    assert publish(spark, path, lambda target, mode: calls.append(target), mode="ignore") is False
    assert calls == [] and sorted(os.listdir(path)) == before
    with pytest.raises(ValueError):
        publish(spark, path, lambda target, mode: None, mode="append")


def test_failing_overwrite_keeps_the_earlier_output(spark, scratch):
    path = f"{scratch}/kept"
    spark.range(3).write.parquet(path)

    def fail(target, mode):
        spark.range(1).write.parquet(target)
        raise RuntimeError("stopped midway")

    with pytest.raises(RuntimeError, match="stopped midway"):
        publish(spark, path, fail, "overwrite")
    assert spark.read.parquet(path).count() == 3
    publish(spark, path, lambda target, mode: spark.range(5).write.parquet(target), "overwrite")
    assert spark.read.parquet(path).count() == 5


def test_staging_folder_of_a_relative_path_is_relative():
    assert staging_path("out").startswith("_out.")


def test_refused_chain_loads_nothing(spark, scratch):
    spark.range(1).write.parquet(f"{scratch}/taken")
    with pytest.raises(OutputExistsError):
        purchase_jobs.purchase_load_and_export(spark, f"{scratch}/missing.csv", "never_created", f"{scratch}/taken")
    assert not spark.catalog.tableExists("never_created")
