"""Recommendations equal a plain count over all customers, also when tables are cut into many tiles."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from stagewright.operators import recommendations
from tests.helpers import plan_text


def _expected(rows, top):
    owned = defaultdict(set)
    for invoice, code, customer in rows:
        if code is not None and not (invoice or "").startswith("C"):
            owned[customer].add(code)
    out = []
    for customer, own in owned.items():
        scores = Counter()
        for other in owned.values():
            for code in other - own:
                scores[code] += len(own & other)
        best = sorted(((-n, code) for code, n in scores.items() if n), key=lambda x: (x[0], x[1].encode()))[:top]
        out += [(customer, rank, code, -n) for rank, (n, code) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2, 10])
def test_many_tiles_give_every_recommendation(spark, monkeypatch, top):
    """Made-up purchases, dealt over several parts of customers and ranges of products."""
    monkeypatch.setattr(recommendations, "PART_PURCHASES", 60)
    monkeypatch.setattr(recommendations, "RANGE_PAIRS", 200)
    monkeypatch.setattr(recommendations, "ROW_PAIRS", 20)
    rng = random.Random(5)
    codes = ["A", "AB", "B", "a", "é", "\U0001f600", "￮", None, *[f"1{i:02d}" for i in range(40)]]
    rows = [(rng.choice(["1", "C1", None]), codes[int(len(codes) * rng.random() ** 2)], rng.randrange(40)) for _ in range(400)]
    purchases = spark.createDataFrame(rows, "invoice_number string, stock_code string, customer_id int")
    assert sorted(map(tuple, recommendations.product_recommendations(purchases, top).collect())) == _expected(rows, top)


def test_no_purchases_give_no_recommendation(spark):
    purchases = spark.createDataFrame([("C1", "A", 1)], "invoice_number string, stock_code string, customer_id int")
    assert recommendations.product_recommendations(purchases).collect() == []


def test_pairs_of_purchases_are_not_joined(spark):
    """Joining purchases by customer or product makes rows that grow with the square of a customer's purchases."""
    purchases = spark.createDataFrame([("1", "A", 1), ("2", "B", 1)], "invoice_number string, stock_code string, customer_id int")
    plan = plan_text(recommendations.product_recommendations(purchases), "simple")
    assert "Join [customer_id" not in plan and "Join [owned" not in plan
