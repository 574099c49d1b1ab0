"""Physical-plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import re

from stagewright.operators.logs import stage_logs
from stagewright.operators.purchases import load_ready_rows
from stagewright.operators.reviews import review_sentiment
from stagewright.plans import purchase_reports as pr
from stagewright.plans import review_reports as rr
from stagewright.plans.raw import read_table
from tests.conftest import data_root
from tests.helpers import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _data():
    return f"{data_root()}/sf0.01"


def _no_python(plan: str) -> bool:
    return not any(node in plan for node in PYTHON_NODES)


def test_jobs_are_narrow(spark):
    d = _data()
    plans = [
        plan_text(review_sentiment(read_table(spark, d, "movie_review")), "simple"),
        plan_text(stage_logs(read_table(spark, d, "log_review")), "simple"),
        plan_text(load_ready_rows(read_table(spark, d, "purchase_file")), "simple"),
    ]
    for plan in plans:
        assert "Exchange" not in plan
        assert _no_python(plan)
        assert re.search(r"\*\(\d+\) Project", plan)


def test_sentiment_reads_only_needed_columns(spark):
    plan = plan_text(review_sentiment(read_table(spark, _data(), "movie_review")))
    read = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert read == "struct<cid:string,review_str:string,id_review:string>"
    plan = plan_text(rr.project_columns(spark, _data()))
    assert "ReadSchema: struct<cid:string,id_review:string>" in plan


def test_key_filter_reaches_the_scan(spark):
    plan = plan_text(pr.drop_null_key(spark, _data()))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    assert "IsNotNull(CustomerID)" in pushed


def _parses(df) -> int:
    # the second parse inside <w> runs only for documents that do not plainly end with their root
    plan = plan_text(df, "extended").split("== Physical Plan ==")[1]
    return plan.count("from_xml") - plan.count("</w>")


def test_xml_parsed_once_per_document(spark):
    d = _data()
    assert _parses(stage_logs(read_table(spark, d, "log_review"))) == 1
    queries = (
        rr.xml_to_struct, rr.flatten_struct, rr.xml_first_text, rr.parse_date, rr.log_field_null_report,
        rr.review_log_join, rr.sentiment_by_device, rr.review_activity_by_day,
    )
    for query in queries:
        assert _parses(query(spark, d)) == 1, query.__name__


def test_review_log_reports_do_not_build_pairs(spark):
    plan = plan_text(rr.sentiment_by_device(spark, _data()), "simple")
    assert len(re.findall(r"HashAggregate\(keys=\[id_review#\d+, device#\d+\]", plan)) >= 1
    assert len(re.findall(r"HashAggregate\(keys=\[id_review#\d+\]", plan)) >= 1
    assert _no_python(plan)


def test_word_counts_shuffle_once(spark):
    plan = plan_text(rr.word_counts(spark, _data()), "simple")
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_k_is_limited_before_the_shuffle(spark):
    for plan in (plan_text(rr.top_words_by_sentiment(spark, _data())), plan_text(pr.top_products_by_quantity(spark, _data()))):
        assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


def test_late_lines_filter_by_a_scalar_cutoff(spark):
    plan = plan_text(pr.late_purchase_lines(spark, _data()), "simple")
    assert "Subquery" in plan
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_earlier_purchase_lines_pass_by_the_later_ones(spark):
    """The lines delivered before are many; they are neither sorted nor grouped before most of them are gone."""
    plan = plan_text(pr.redelivered_purchase_lines(spark, _data()), "simple")
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    above, below = plan.split("ShuffledHashJoin", 1)
    assert "HashAggregate" in above and below.count("HashAggregate") == 2
