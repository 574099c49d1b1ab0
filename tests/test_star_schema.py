"""The star schema gives the counts that plain Python gives over the same pairs."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagewright.operators.logs import malformed_logs, parse_logs_permissive, well_formed_logs
from stagewright.plans import star_schema
from stagewright.plans.raw import LOG_REVIEW, LOG_REVIEW_LATE, MOVIE_REVIEW, PURCHASE_HISTORY, read_table
from stagewright.sources.avro import read_avro
from tests.conftest import data_root
from tests.helpers import bag


def test_activity_by_keys(spark, tmp_path):
    # reviews, logs and purchases made up for the test: repeats, nulls, a customer number that is no number
    reviews = [("1", "good", "a"), ("1", "good", "a"), ("1", "bad", "a"), ("1", "bad", "b"), (None, "good", "b"), ("01", None, "c"), ("x", "good", "a"), ("1", "good", None)]
    logs = [("a", "phone", None, "ios"), ("a", "phone", None, "ios"), ("a", "tablet", "Rome", "ios"), ("b", "phone", None, "ios"), ("c", None, None, None), (None, "phone", "Oslo", "ios"), ("z", "tv", "Oslo", "web")]
    bought = [(1, 2, Decimal("1.500")), (1, 2, Decimal("1.500")), (1, None, Decimal("9.000")), (7, 1, Decimal("1.000"))]
    out = str(tmp_path / "star")
    star_schema.write_star_schema(
        spark,
        spark.createDataFrame(reviews, "cid string, review_str string, id_review string"),
        spark.createDataFrame(logs, "id_review string, device string, location string, os string"),
        spark.createDataFrame(bought, "customer_id int, quantity int, unit_price decimal(8,3)"),
        out,
    )
    ids, positive = defaultdict(set), defaultdict(set)
    for cid, text, review in reviews:
        for log_review, *place in logs:
            if review is not None and review == log_review:
                ids[cid, *place].add(review)
                if text == "good":
                    positive[cid, *place].add(review)
    expected = {(*k, len(v), len(positive[k]), Decimal(6 if k[0] in ("1", "01") else 0)) for k, v in ids.items()}
    got = star_schema.read_customer_activity(spark, out).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
    for name in star_schema.DIMENSIONS:
        rows = spark.read.parquet(f"{out}/{name}").collect()
        assert len({r[0] for r in rows}) == len({r[1] for r in rows}) == len(rows)


def _star(spark, data_dir, logs, path):
    reviews, purchases = (read_table(spark, data_dir, t) for t in (MOVIE_REVIEW, PURCHASE_HISTORY))
    star_schema.write_star_schema(spark, reviews, logs, purchases, path)
    return reviews, purchases


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_delivery_equals_a_new_build(spark, tmp_path, folder):
    data_dir = f"{data_root()}/{folder}"
    star, rebuilt, quarantine = (str(tmp_path / name) for name in ("star", "rebuilt", "quarantine"))
    first, late = (parse_logs_permissive(read_table(spark, data_dir, t)) for t in (LOG_REVIEW, LOG_REVIEW_LATE))
    reviews, purchases = _star(spark, data_dir, well_formed_logs(first), star)
    _star(spark, data_dir, well_formed_logs(first.unionAll(late)), rebuilt)
    before = _rows(star_schema.read_customer_activity(spark, star))
    keys = {name: _rows(spark.read.parquet(f"{star}/{name}")) for name in star_schema.DIMENSIONS}

    delivery = read_table(spark, data_dir, LOG_REVIEW_LATE)
    star_schema.add_log_delivery(spark, delivery, reviews, purchases, star, quarantine)
    after = _rows(star_schema.read_customer_activity(spark, star))
    assert after == _rows(star_schema.read_customer_activity(spark, rebuilt))
    old, new = ({r[:4]: r[4:6] for r in rows} for rows in (before, after))
    expected = {(*k, *(x for pair in zip(old.get(k, (0, 0)), v, strict=True) for x in pair)) for k, v in new.items() if old.get(k) != v}
    assert expected and _rows(star_schema.read_changes(spark, star)) == expected
    for name, known in keys.items():
        rows = spark.read.parquet(f"{star}/{name}").collect()
        assert known <= {tuple(r) for r in rows}
        assert len({r[0] for r in rows}) == len({r[1] for r in rows}) == len(rows)
    assert bag(read_avro(spark, quarantine).collect()) == bag(malformed_logs(late).collect())

    star_schema.add_log_delivery(spark, delivery, reviews, purchases, star, quarantine)
    assert _rows(star_schema.read_customer_activity(spark, star)) == after
    assert star_schema.read_changes(spark, star).isEmpty()


def test_failed_delivery_changes_nothing(spark, tmp_path, odd):
    star = str(tmp_path / "star")
    logs = well_formed_logs(parse_logs_permissive(read_table(spark, odd, LOG_REVIEW)))
    reviews, purchases = _star(spark, odd, logs, star)
    before = sorted(p.name for p in (tmp_path / "star").rglob("*"))
    failing = purchases.withColumn("unit_price", F.raise_error(F.lit("made to fail")).cast("decimal(8,3)"))
    with pytest.raises(Exception, match="made to fail"):
        star_schema.add_log_delivery(spark, read_table(spark, odd, LOG_REVIEW_LATE), reviews, failing, star, str(tmp_path / "quarantine"))
    assert sorted(p.name for p in (tmp_path / "star").rglob("*")) == before
