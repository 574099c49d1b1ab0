"""XML field extraction: edge cases, malformed documents, and a brute-force comparison with
Python's ElementTree over whole log tables."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from stagewright.functions.xml import PERMISSIVE, is_malformed, parse_log, xml_first_text
from stagewright.operators.logs import (
    extract_log_fields,
    malformed_logs,
    parse_logs_permissive,
    stage_logs,
    well_formed_logs,
)
from stagewright.schemas import LOG_FIELDS
from tests.helpers import plan_text

OS_CASES = [
    ("<r><log><os>a &lt;<!--c--> b</os></log></r>", "a < b"),
    ("<r><log><os>a<!--c-->b</os><OS>z</OS></log></r>", "ab"),
    ("<r><log><os>a<?p q?>b<![CDATA[<]]>c<!-- d -->e<i>f</i>g</os></log></r>", "ab<ce"),
    ("<r><log><os>a</os ></log\n></r >", "a"),
    ("<log><log><os>inner</os></log></log>", "inner"),
    ('<r a="1" ><log b="2"><os c="3">a</os></log></r>', "a"),
    ("<r><log><os>a</os><os>b</os></log></r>", "a"),
    ("<r><log><d>x</d></log><log><os>b</os></log></r>", "b"),
    ("<r><log><os/><os>b</os></log></r>", None),
    ("<r><log/></r>", None),
    ("<r><log><os> a </os></log></r>", " a "),
    ("<r><log><os>a&amp;b</os></log></r>", "a&b"),
    ('<r><log><os v="1">a</os></log></r>', "a"),
    ("<log><os>a</os></log>", None),
    ("<r><log><os><![CDATA[x<y]]></os></log></r>", "x<y"),
    ('<?xml version="1.0"?>\n<r>\n  <log><logDate>1</logDate></log>\n  <log><os>z</os></log>\n</r>\n', "z"),
    ("<r><log><os>  </os></log></r>", "  "),
    ("<r><log><os>pre<b>in</b>post</os></log></r>", "pre"),
    ("<r><log><os><b>in</b>post</os></log></r>", None),
    ("<r><log><os>a&lt;b</os></log></r>", "a<b"),
    ("<r><log><os>x&amp;y<i/>z</os><os>no</os></log></r>", "x&y"),
    ("<r><log><os>a</os></log></r>\n<!-- trailing comment -->\n", "a"),
    ("<!DOCTYPE r>\n<r><log><os>d</os></log></r>", "d"),
    ('<?xml version="1.0"?><r><log><os>p</os></log></r><?done?>', "p"),
    ("<r/>", None),
    ("<r><log><OS>x</OS></log></r>", None),
    ("<r><log><OS>x</OS><os>y</os></log></r>", "y"),
    ("<r><Log><os>x</os></Log></r>", None),
    ("<\u00e9t\u00e9><log><os>x</os></log></\u00e9t\u00e9>", "x"),
    ("<!DOCTYPE r [<!ELEMENT r ANY>]>\n<r><log><os>x</os></log></r>", "x"),
    ("\ufeff<r><log><os>x</os></log></r>", "x"),
    ("<r><r/><log><os>x</os></log><r></r></r>", "x"),
    ("<r><log><os>x</os></log></r >", "x"),
    (None, None),
]

# Made-up documents, deliberately broken for this test (one of each kind of malformation).
MALFORMED = [
    "<r><log><os>a</log>",
    "<reviewlog><log><logDate>06-15-2022</logDate><location>A & B</location></log></reviewlog>",
    "reviewlog log logDate 06-15-2022",
    "<reviewlog><log><logDate>06-15-2022</logDate><os>Linux</os></log>",
    "<reviewlog><log><logDate>06-15-2022</logDate></log></reviewlog><extra/>",
    "<r><log><os>a</os></log></r><r><log><os>b</os></log></r>",
    "<r><log><os>a</os></log></r>junk</r>",
    "<r><log><os>a</os></log></r>junk",
    "<r/><log></log></r>",
    "<r/></r>",
    "<r></r >junk<r></r>",
    "<r></r\n><r></r>",
    "junk<r><log><OS>a</OS></log></r>",
    "<r><log><OS>a</log></r>",
]


def _elementtree_fields(doc):
    """The six fields as ElementTree reads them: first match's text, '' as None."""
    if doc is None:
        return [None] * 6
    root = ET.fromstring(doc)
    out = []
    for _, element in LOG_FIELDS:
        found = [e.text for e in root.findall(f"log/{element}")]
        value = found[0] if found else None
        out.append(value if value != "" else None)
    return out


@pytest.mark.parametrize("doc", [d for d, _ in OS_CASES if d and not d.startswith("\ufeff")])
def test_cases_agree_with_elementtree(doc):
    found = ET.fromstring(doc).findall("log/os")
    assert (found[0].text or None if found else None) == dict(OS_CASES)[doc]


def test_first_text_cases(spark):
    df = spark.createDataFrame(list(enumerate(d for d, _ in OS_CASES)), "i int, log string")
    got = dict(df.select("i", xml_first_text("log", "log/os")).collect())
    for i, (_, expected) in enumerate(OS_CASES):
        assert got[i] == expected, OS_CASES[i][0]


@pytest.mark.parametrize("doc", MALFORMED)
def test_malformed_document_fails(spark, doc):
    df = spark.createDataFrame([("1", doc)], "id_review string, log string")
    with pytest.raises(Exception):
        stage_logs(df).collect()


def test_permissive_sets_malformed_aside(spark):
    good = "<r><log><os>a</os></log></r>"
    rows = [(str(i), d) for i, d in enumerate(MALFORMED)] + [("ok", good), ("null", None)]
    df = spark.createDataFrame(rows, "id_review string, log string")
    parsed = parse_logs_permissive(df)
    kept = {r.id_review: r.os for r in well_formed_logs(parsed).collect()}
    bad = {r.id_review: r.log for r in malformed_logs(parsed).collect()}
    assert kept == {"ok": "a", "null": None}
    assert bad == {str(i): d for i, d in enumerate(MALFORMED)}


def test_permissive_flag_column(spark):
    df = spark.createDataFrame([("<a/>",), ("<a>",), (None,)], "log string")
    flags = [r[0] for r in df.select(is_malformed(parse_log("log", PERMISSIVE))).collect()]
    assert flags == [False, True, False]


@pytest.mark.parametrize("table", ["log_review", "log_review_late"])
def test_whole_table_matches_elementtree(spark, odd, table):
    logs = spark.read.parquet(f"{odd}/{table}.parquet")
    rows = logs.collect()
    expected = []
    wellformed_ids = set()
    for r in rows:
        try:
            expected.append((r.id_review, *_elementtree_fields(r.log)))
            wellformed_ids.add(r.id_review)
        except ET.ParseError:
            continue
    parsed = parse_logs_permissive(logs)
    got = [tuple(r) for r in parsed.filter(~F.col("malformed")).select("id_review", "info.*").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    n_bad = len(rows) - len(expected)
    assert malformed_logs(parsed).count() == n_bad
    if table == "log_review":
        assert sorted(map(tuple, extract_log_fields(logs).collect()), key=repr) == sorted(expected, key=repr)


def test_dates_are_strict(spark):
    docs = ["04-25-2021", "02-30-2021", "13-01-2021", "2021-04-25", "4-5-2021", "04/25/2021", ""]
    df = spark.createDataFrame(
        [(d, f"<r><log><logDate>{d}</logDate></log></r>") for d in docs], "id_review string, log string"
    )
    got = {r.id_review: r.log_date for r in stage_logs(df).collect()}
    assert str(got["04-25-2021"]) == "2021-04-25"
    assert all(got[d] is None for d in docs[1:])


def test_one_parse_per_row(spark, odd):
    logs = spark.read.parquet(f"{odd}/log_review.parquet")
    plan = plan_text(stage_logs(logs))
    assert plan.count("from_xml") - plan.count("</w>") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
