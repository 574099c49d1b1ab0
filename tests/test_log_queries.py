"""Queries over XML activity logs and the approximate reports, checked against brute-force
Python over whole tables (ElementTree for XML, exact counts for the sketches)."""

from __future__ import annotations

import collections
import datetime as dt
import re
import xml.etree.ElementTree as ET

import duckdb
import pytest

from stagewright.plans import purchase_reports as pr
from stagewright.plans import review_reports as rr
from stagewright.schemas import LOG_FIELDS
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
_POSITIVE = re.compile(r"(^|[ \t\n\x0b\f\r])good([ \t\n\x0b\f\r]|$)")


def _fields(doc):
    if doc is None:
        return {name: None for name, _ in LOG_FIELDS}
    root = ET.fromstring(doc)
    out = {}
    for name, element in LOG_FIELDS:
        found = [e.text for e in root.findall(f"log/{element}")]
        out[name] = found[0] if found and found[0] != "" else None
    return out


def _date(text):
    if text is None or not re.fullmatch(r"\d{2}-\d{2}-\d{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%m-%d-%Y").date()
    except ValueError:
        return None


def _rows(folder, table):
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{data_root()}/{folder}/{table}.parquet')").fetchall()


def _staged(folder):
    out = []
    for id_review, doc in _rows(folder, "log_review"):
        f = _fields(doc)
        f["log_date"] = _date(f["log_date"])
        f["id_review"] = id_review
        out.append(f)
    return out


def _positive(text):
    return 1 if text is not None and _POSITIVE.search(text.lower()) else 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_staged_logs(spark, folder):
    got = sorted((tuple(r) for r in rr.staged_logs(spark, f"{data_root()}/{folder}").collect()), key=repr)
    cols = ["id_review", "log_date", "device", "location", "os", "ip", "phone_number"]
    expected = sorted((tuple(r[c] for c in cols) for r in _staged(folder)), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_date_and_first_os(spark, folder):
    d = f"{data_root()}/{folder}"
    raw = _rows(folder, "log_review")
    exp_dates = sorted(((i, _fields(x)["log_date"], _date(_fields(x)["log_date"])) for i, x in raw), key=repr)
    assert sorted((tuple(r) for r in rr.parse_date(spark, d).collect()), key=repr) == exp_dates
    exp_os = sorted(((i, _fields(x)["os"]) for i, x in raw), key=repr)
    assert sorted((tuple(r) for r in rr.xml_first_text(spark, d).collect()), key=repr) == exp_os


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_to_struct_and_flatten(spark, folder):
    d = f"{data_root()}/{folder}"
    names = [name for name, _ in LOG_FIELDS]
    expected = sorted(((i, tuple(_fields(x)[n] for n in names)) for i, x in _rows(folder, "log_review")), key=repr)
    got = sorted(((r.id_review, tuple(r.info)) for r in rr.xml_to_struct(spark, d).collect()), key=repr)
    assert got == expected
    flat = sorted(((r[0], tuple(r[1:])) for r in rr.flatten_struct(spark, d).collect()), key=repr)
    assert flat == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_report(spark, folder):
    staged = _staged(folder)
    got = {r.field: (r.null_rows, r.rows) for r in rr.log_field_null_report(spark, f"{data_root()}/{folder}").collect()}
    for field in ["id_review", "log_date", "device", "location", "os", "ip", "phone_number"]:
        assert got[field] == (sum(1 for s in staged if s[field] is None), len(staged))


@pytest.mark.parametrize("folder", FOLDERS)
def test_activity_by_day(spark, folder):
    staged = _staged(folder)
    logs = collections.Counter(s["log_date"] for s in staged)
    ids = collections.defaultdict(set)
    for s in staged:
        if s["id_review"] is not None:
            ids[s["log_date"]].add(s["id_review"])
    got = {r.log_date: (r.logs, r.reviews) for r in rr.review_activity_by_day(spark, f"{data_root()}/{folder}").collect()}
    assert got == {d: (n, len(ids[d])) for d, n in logs.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_log_pairs_and_sentiment(spark, folder):
    d = f"{data_root()}/{folder}"
    reviews = collections.defaultdict(list)
    for cid, text, id_review in _rows(folder, "movie_review"):
        if id_review is not None:
            reviews[id_review].append((cid, _positive(text)))
    pairs = []
    for s in _staged(folder):
        for cid, flag in reviews.get(s["id_review"], []):
            pairs.append((s["id_review"], cid, flag, s["log_date"], s["device"], s["location"], s["os"]))
    got = sorted((tuple(r) for r in rr.review_log_join(spark, d).collect()), key=repr)
    assert got == sorted(pairs, key=repr)
    fields = [("device", 4, rr.sentiment_by_device), ("location", 5, rr.sentiment_by_location), ("os", 6, rr.sentiment_by_os)]
    for field, index, query in fields:
        counts = collections.defaultdict(lambda: [0, 0])
        for p in pairs:
            counts[p[index]][0] += 1
            counts[p[index]][1] += p[2]
        got = {r[field]: (r.pairs, r.positive_pairs, r.positive_share) for r in query(spark, d).collect()}
        assert got == {k: (n, pos, pos / n) for k, (n, pos) in counts.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, folder):
    exact = dict(
        duckdb.connect()
        .execute(
            f"SELECT country, count(DISTINCT customer_id) FROM read_parquet('{data_root()}/{folder}/purchase_history.parquet') GROUP BY country"
        )
        .fetchall()
    )
    got = {r.country: r.customers_estimate for r in pr.approx_distinct_customers_by_country(spark, f"{data_root()}/{folder}").collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert 0.95 * n <= got[country] <= 1.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_rank_bound(spark, folder):
    prices = sorted(
        r[0]
        for r in duckdb.connect()
        .execute(f"SELECT unit_price FROM read_parquet('{data_root()}/{folder}/purchase_history.parquet') WHERE unit_price IS NOT NULL")
        .fetchall()
    )
    n = len(prices)
    rows = pr.unit_price_quantiles(spark, f"{data_root()}/{folder}").collect()
    assert sorted(r.p for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(prices) if v == r.unit_price]
        assert ranks, "answer must be a value present in the data"
        assert min(abs(k - r.p * n) for k in ranks) <= 0.01 * n


def test_pairs_join_salts_hot_keys(spark):
    from stagewright.operators.joins import pairs_join

    # Made-up rows: key "hot" holds most right rows (with repeats), "cold" a few, None never joins.
    left = spark.createDataFrame(
        [("hot", "L1"), ("hot", "L2"), ("cold", "L3"), (None, "L4"), ("none", "L5")], "k string, l string"
    )
    right_rows = [("hot", f"R{i % 37}") for i in range(500)] + [("cold", "C1"), ("cold", "C1"), (None, "N")]
    right = spark.createDataFrame(right_rows, "k string, r string")
    got = sorted(tuple(r) for r in pairs_join(left, right, "k", parts=7).collect())
    expected = sorted(
        (k, lv, rv) for k, lv in [("hot", "L1"), ("hot", "L2"), ("cold", "L3")] for k2, rv in right_rows if k2 == k
    )
    assert got == expected


def test_pairs_join_spreads_the_heavier_side(spark):
    from stagewright.operators.joins import pairs_join

    # Made-up rows: "lhot" is hot on the left, "rhot" on the right, "both" on both sides.
    left_rows = [("lhot", f"L{i % 11}") for i in range(300)] + [("rhot", "A"), ("both", "B1")] + [
        ("both", f"B{i}") for i in range(80)
    ]
    right_rows = [("lhot", "x"), ("lhot", "y")] + [("rhot", f"R{i}") for i in range(200)] + [
        ("both", f"S{i % 3}") for i in range(60)
    ]
    left = spark.createDataFrame(left_rows, "k string, l string")
    right = spark.createDataFrame(right_rows, "k string, r string")
    got = sorted(tuple(r) for r in pairs_join(left, right, "k", parts=5).collect())
    expected = sorted((k, lv, rv) for k, lv in left_rows for k2, rv in right_rows if k2 == k)
    assert got == expected


def test_moderately_frequent_key_on_both_sides_is_split(spark):
    from stagewright.operators.joins import key_buckets

    left = spark.createDataFrame([("a",)] * 40 + [(str(i),) for i in range(60)], "k string")
    right = spark.createDataFrame([("a",)] * 30 + [(str(i),) for i in range(60)], "k string")
    split = {r.k: r["_buckets"] for r in key_buckets(left, right, "k", 100).collect()}
    assert split == {"a": 96}  # 1200 of 1260 pairs
