"""The whole schedule with a failing job, and spending around reviews against plain Python; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from stagewright.operators.shopping import spending_around_reviews
from stagewright.plans.staging_run import staging_run
from stagewright.schemas import PURCHASE_SCHEMA, RAW_PURCHASE_SCHEMA
from stagewright.sources.csv import write_csv


def test_a_failing_job_does_not_stop_the_others(spark, scratch):
    db = "r" + os.path.basename(scratch).replace("-", "_").lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/wh'")
    reviews = spark.createDataFrame([("1", "good", "a"), ("1", None, None), ("2", "so", "a")], "cid string, review_str string, id_review string")
    write_csv(reviews, f"{scratch}/reviews")
    write_csv(spark.createDataFrame([("a", "<r><log>")], "id_review string, log string"), f"{scratch}/logs")
    line = ("1", "A", "x", None, "1/2/2021 3:04", "1.5", "7.0", "UK")
    write_csv(spark.createDataFrame([line, line, (*line[:6], "NA", None)], RAW_PURCHASE_SCHEMA), f"{scratch}/purchases")
    report = staging_run(spark, f"{scratch}/reviews", f"{scratch}/logs", f"{scratch}/purchases", f"{db}.user_purchase", f"{scratch}/out", "one")
    assert {tuple(r) for r in report.collect()} == {
        ("movie_review", "cid", 3, 0, 2), ("movie_review", "id_review", 3, 1, 1), ("movie_review", "positive_review", 3, 0, 2),
        ("user_purchase", "customer_id", 2, 0, 1), ("user_purchase", "quantity", 2, 2, 0), ("user_purchase", "unit_price", 2, 0, 1),
    }
    assert not os.path.exists(f"{scratch}/out/log_review")


def test_spending_around_reviews_matches_plain_sums(spark):
    rng, start = random.Random(4), dt.date(2021, 1, 1)
    day = lambda: start + dt.timedelta(days=rng.randint(0, 120))
    bought = [
        (None, None, None, rng.choice([None, -1, 2]), rng.choice([None, dt.datetime.combine(day(), dt.time(23, 59))]), Decimal("1.125"), rng.randint(1, 4), None)
        for _ in range(400)
    ]
    cids = ["1", "2", "03", "4", "5", "x", None, "99999999999"]
    reviews = [(rng.choice(cids), rng.choice([None, *map(str, range(40))]), rng.randint(0, 1)) for _ in range(150)]
    logs = [(rng.choice([None, *map(str, range(50))]), rng.choice([None, day()])) for _ in range(90)]
    got = spending_around_reviews(
        spark.createDataFrame(reviews, "cid string, id_review string, positive_review int"),
        spark.createDataFrame(logs, "id_review string, log_date date"), spark.createDataFrame(bought, PURCHASE_SCHEMA),
    ).collect()
    expected = set()
    for cid, review, _ in reviews:
        dates = [d for i, d in logs if i == review and d and review]
        if cid and cid.isdigit() and dates:
            at, sums = min(dates), [Decimal(0), Decimal(0)]
            for *_, quantity, date, price, customer, _ in bought:
                offset = (date.date() - at).days if date and quantity else 99
                if customer == int(cid) and -30 <= offset < 30:
                    sums[offset >= 0] += quantity * price
            expected.add((cid, review, at, max(p for c, i, p in reviews if (c, i) == (cid, review)), *sums))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
