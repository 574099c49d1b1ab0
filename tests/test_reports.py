"""Every query that has a DuckDB statement beside it returns the same rows, on a regular scale
folder and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from stagewright.plans import purchase_reports as pr
from stagewright.plans import review_reports as rr
from tests.conftest import data_root
from tests.helpers import bag, duckdb_rows

CASES = [
    ("drop_null_key", pr.drop_null_key, pr.DROP_NULL_KEY_SQL),
    ("truncate_to_int", pr.truncate_to_int, pr.TRUNCATE_TO_INT_SQL),
    ("coerce_to_schema", pr.coerce_to_schema, pr.COERCE_TO_SCHEMA_SQL),
    ("customer_spend", pr.customer_spend, pr.CUSTOMER_SPEND_SQL),
    ("country_revenue", pr.country_revenue, pr.COUNTRY_REVENUE_SQL),
    ("monthly_revenue", pr.monthly_revenue, pr.MONTHLY_REVENUE_SQL),
    ("invoice_totals", pr.invoice_totals, pr.INVOICE_TOTALS_SQL),
    ("top_products_by_quantity", pr.top_products_by_quantity, pr.TOP_PRODUCTS_BY_QUANTITY_SQL),
    ("cancellation_share_by_customer", pr.cancellation_share_by_customer, pr.CANCELLATION_SHARE_BY_CUSTOMER_SQL),
    ("duplicate_purchase_lines", pr.duplicate_purchase_lines, pr.DUPLICATE_PURCHASE_LINES_SQL),
    ("redelivered_purchase_lines", pr.redelivered_purchase_lines, pr.REDELIVERED_PURCHASE_LINES_SQL),
    ("late_purchase_lines", pr.late_purchase_lines, pr.LATE_PURCHASE_LINES_SQL),
    ("customer_behavior_metric", pr.customer_behavior_metric, pr.CUSTOMER_BEHAVIOR_METRIC_SQL),
    ("customer_rfm_scores", pr.customer_rfm_scores, pr.CUSTOMER_RFM_SCORES_SQL),
    ("products_bought_together", pr.products_bought_together, pr.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("product_recommendations", pr.product_recommendations, pr.PRODUCT_RECOMMENDATIONS_SQL),
    ("customer_retention_by_cohort", pr.customer_retention_by_cohort, pr.CUSTOMER_RETENTION_BY_COHORT_SQL),
    ("cancellation_origin", pr.cancellation_origin, pr.CANCELLATION_ORIGIN_SQL),
    ("word_counts_by_customer", rr.word_counts_by_customer, rr.WORD_COUNTS_BY_CUSTOMER_SQL),
    ("project_columns", rr.project_columns, rr.PROJECT_COLUMNS_SQL),
    ("tokenize", rr.tokenize, rr.TOKENIZE_SQL),
    ("remove_stop_words", rr.remove_stop_words, rr.REMOVE_STOP_WORDS_SQL),
    ("keyword_flag", rr.keyword_flag, rr.KEYWORD_FLAG_SQL),
    ("flag_to_int", rr.flag_to_int, rr.FLAG_TO_INT_SQL),
    ("review_sentiment", rr.review_sentiment, rr.REVIEW_SENTIMENT_SQL),
    ("customer_review_summary", rr.customer_review_summary, rr.CUSTOMER_REVIEW_SUMMARY_SQL),
    ("word_counts", rr.word_counts, rr.WORD_COUNTS_SQL),
    ("top_words_by_sentiment", rr.top_words_by_sentiment, rr.TOP_WORDS_BY_SENTIMENT_SQL),
    ("orphan_review_logs", rr.orphan_review_logs, rr.ORPHAN_REVIEW_LOGS_SQL),
    ("reviews_without_logs", rr.reviews_without_logs, rr.REVIEWS_WITHOUT_LOGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, query, sql):
    data_dir = f"{data_root()}/{folder}"
    got = query(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, sql)
    assert len(got) == len(expected)
    assert bag(got) == bag(expected)
