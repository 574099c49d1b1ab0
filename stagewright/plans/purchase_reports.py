"""Reports over purchases, each a function of (spark, raw-layer folder).

Each report has a DuckDB statement beside it that states the same result over the same tables
(registered as views under their table names); the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewright.operators import purchases as ops
from stagewright.operators import recommendations, reports, shopping
from stagewright.plans.raw import (
    MOVIE_REVIEW,
    PURCHASE_FILE,
    PURCHASE_FILE_LATE,
    PURCHASE_HISTORY,
    read_table,
)
from stagewright.schemas import MISSING_VALUE_TOKENS


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


MISSING_SQL = _sql_list(MISSING_VALUE_TOKENS)
POSITIVE_SQL = (
    "CASE WHEN regexp_matches(lower(review_str), '(^|[ \\t\\n\\v\\f\\r])good([ \\t\\n\\v\\f\\r]|$)') "
    "THEN 1 ELSE 0 END"
)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lines (repeats counted), distinct invoices and amount spent (exact decimal)."""
    return reports.customer_spend(read_table(spark, data_dir, PURCHASE_HISTORY))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, count(*) AS lines, count(DISTINCT invoice_number) AS invoices,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,3)) AS amount
FROM purchase_history GROUP BY customer_id
"""


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country text (null is a group): distinct customers and invoices, units and revenue."""
    return reports.country_revenue(read_table(spark, data_dir, PURCHASE_HISTORY))


COUNTRY_REVENUE_SQL = """
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_number) AS invoices,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,3)) AS amount
FROM purchase_history GROUP BY country
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of invoice date: distinct invoices, lines and revenue."""
    return reports.monthly_revenue(read_table(spark, data_dir, PURCHASE_HISTORY))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       count(DISTINCT invoice_number) AS invoices, count(*) AS lines,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,3)) AS amount
FROM purchase_history WHERE invoice_date IS NOT NULL GROUP BY 1
"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice number: first timestamp, lines, units and amount."""
    return reports.invoice_totals(read_table(spark, data_dir, PURCHASE_HISTORY))


INVOICE_TOTALS_SQL = """
SELECT invoice_number, min(invoice_date) AS first_date, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,3)) AS amount
FROM purchase_history GROUP BY invoice_number
"""


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stock codes with the most units sold net of cancellations, ranked."""
    return reports.top_products_by_quantity(read_table(spark, data_dir, PURCHASE_HISTORY))


TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, stock_code ASC NULLS LAST) AS INTEGER) AS rank,
       stock_code, units, lines
FROM (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
      FROM purchase_history GROUP BY stock_code)
QUALIFY rank <= 10
"""


def cancellation_share_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lines, lines of cancelled invoices (prefix C) and their share."""
    return reports.cancellation_share_by_customer(read_table(spark, data_dir, PURCHASE_HISTORY))


CANCELLATION_SHARE_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS lines,
       count(*) FILTER (WHERE starts_with(invoice_number, 'C')) AS cancelled_lines,
       CAST(count(*) FILTER (WHERE starts_with(invoice_number, 'C')) AS DOUBLE) / count(*) AS cancelled_share
FROM purchase_history GROUP BY customer_id
"""


def duplicate_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once in the purchase table, with their number of copies."""
    return reports.duplicate_rows(read_table(spark, data_dir, PURCHASE_HISTORY))


DUPLICATE_PURCHASE_LINES_SQL = """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       count(*) AS copies
FROM purchase_history GROUP BY ALL HAVING count(*) >= 2
"""


def redelivered_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the later purchase delivery that repeat lines already delivered."""
    return reports.repeated_lines(
        read_table(spark, data_dir, PURCHASE_FILE_LATE), read_table(spark, data_dir, PURCHASE_FILE)
    )


REDELIVERED_PURCHASE_LINES_SQL = """
WITH late AS (SELECT *, count(*) AS late_copies FROM purchase_file_late GROUP BY ALL),
     early AS (SELECT *, count(*) AS earlier_copies FROM purchase_file GROUP BY ALL)
SELECT late.*, early.earlier_copies
FROM late JOIN early
  ON  late.InvoiceNo IS NOT DISTINCT FROM early.InvoiceNo
  AND late.StockCode IS NOT DISTINCT FROM early.StockCode
  AND late.Description IS NOT DISTINCT FROM early.Description
  AND late.Quantity IS NOT DISTINCT FROM early.Quantity
  AND late.InvoiceDate IS NOT DISTINCT FROM early.InvoiceDate
  AND late.UnitPrice IS NOT DISTINCT FROM early.UnitPrice
  AND late.CustomerID IS NOT DISTINCT FROM early.CustomerID
  AND late.Country IS NOT DISTINCT FROM early.Country
"""


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: estimated distinct customers (HyperLogLog++, about 1% error)."""
    return reports.approx_distinct_customers_by_country(read_table(spark, data_dir, PURCHASE_HISTORY))


def unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unit price."""
    return reports.unit_price_quantiles(read_table(spark, data_dir, PURCHASE_HISTORY))


def customer_behavior_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchasing customer: amount spent, positive reviews and reviews written."""
    return reports.customer_behavior(
        read_table(spark, data_dir, PURCHASE_HISTORY), read_table(spark, data_dir, MOVIE_REVIEW)
    )


CUSTOMER_BEHAVIOR_METRIC_SQL = f"""
WITH s AS (SELECT customer_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,3)) AS amount_spent
           FROM purchase_history GROUP BY customer_id),
     r AS (SELECT TRY_CAST(cid AS INTEGER) AS customer_id,
                  CAST(sum({POSITIVE_SQL}) AS BIGINT) AS review_score, count(*) AS review_count
           FROM movie_review WHERE TRY_CAST(cid AS INTEGER) IS NOT NULL GROUP BY 1)
SELECT s.customer_id, s.amount_spent,
       CAST(coalesce(r.review_score, 0) AS BIGINT) AS review_score,
       CAST(coalesce(r.review_count, 0) AS BIGINT) AS review_count
FROM s LEFT JOIN r ON s.customer_id = r.customer_id
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they bought."""
    return shopping.customer_rfm_scores(read_table(spark, data_dir, PURCHASE_HISTORY))


_SALE_SQL = "NOT coalesce(starts_with(invoice_number, 'C'), false)"
CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT customer_id, max(invoice_date) FILTER (WHERE {_SALE_SQL}) AS last_purchase,
                  count(DISTINCT invoice_number) FILTER (WHERE {_SALE_SQL}) AS invoices,
                  CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,3)) AS amount
           FROM purchase_history GROUP BY customer_id HAVING bool_or({_SALE_SQL}))
SELECT *, CAST(1 + (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) * 5 // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (rank() OVER (ORDER BY invoices) - 1) * 5 // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (rank() OVER (ORDER BY amount) - 1) * 5 // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products sold on the same invoice, how often, and how much more often than chance."""
    return shopping.products_bought_together(read_table(spark, data_dir, PURCHASE_HISTORY))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT invoice_number, stock_code FROM purchase_history
           WHERE invoice_number IS NOT NULL AND stock_code IS NOT NULL AND {_SALE_SQL}),
     s AS (SELECT stock_code, count(*) AS n FROM h GROUP BY stock_code),
     p AS (SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS invoices_together
           FROM h a JOIN h b ON a.invoice_number = b.invoice_number AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT p.*, sa.n AS invoices_a, sb.n AS invoices_b,
       CAST(invoices_together * (SELECT count(DISTINCT invoice_number) FROM h) AS DOUBLE) / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.stock_code = product_a JOIN s sb ON sb.stock_code = product_b
"""


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products for each customer that similar customers bought and they did not."""
    return recommendations.product_recommendations(read_table(spark, data_dir, PURCHASE_HISTORY))


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH h AS (SELECT DISTINCT customer_id, stock_code FROM purchase_history WHERE stock_code IS NOT NULL AND {_SALE_SQL}),
     alike AS (SELECT a.customer_id, b.customer_id AS other, count(*) AS shared
               FROM h a JOIN h b ON a.stock_code = b.stock_code AND a.customer_id <> b.customer_id GROUP BY ALL),
     s AS (SELECT alike.customer_id, h.stock_code, CAST(sum(shared) AS BIGINT) AS score
           FROM alike JOIN h ON h.customer_id = other GROUP BY ALL),
     r AS (SELECT s.*, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank
           FROM s ANTI JOIN h USING (customer_id, stock_code))
SELECT customer_id, rank, stock_code, score FROM r WHERE rank <= 10
"""


def customer_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase: how many of those customers bought again in each later month."""
    return shopping.customer_retention_by_cohort(read_table(spark, data_dir, PURCHASE_HISTORY))


CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
           FROM purchase_history WHERE invoice_date IS NOT NULL AND {_SALE_SQL}),
     c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM a),
     n AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_customers FROM c GROUP BY cohort)
SELECT cohort, month, count(*) AS customers, cohort_customers, count(*) / cohort_customers AS share
FROM c JOIN n USING (cohort) GROUP BY cohort, month, cohort_customers
"""


def cancellation_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled purchase line with the customer's latest earlier purchase of the same product."""
    return shopping.cancellation_origin(read_table(spark, data_dir, PURCHASE_HISTORY))


CANCELLATION_ORIGIN_SQL = f"""
WITH h AS (SELECT *, row_number() OVER () AS line FROM purchase_history),
     j AS (SELECT c.line, c.invoice_number, c.stock_code, c.customer_id, c.quantity, c.invoice_date,
                  p.invoice_number AS origin_invoice, p.invoice_date AS origin_date
           FROM (SELECT * FROM h WHERE NOT ({_SALE_SQL})) c LEFT JOIN (SELECT * FROM h WHERE {_SALE_SQL}) p
             ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code AND p.invoice_date <= c.invoice_date)
SELECT * EXCLUDE (line) FROM j
QUALIFY row_number() OVER (PARTITION BY line ORDER BY origin_date DESC NULLS LAST, origin_invoice DESC NULLS LAST) = 1
"""


# --- raw purchase file ------------------------------------------------------------------------


def drop_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase rows whose customer number is present, all columns unchanged."""
    return ops.drop_null_key(ops.positional(read_table(spark, data_dir, PURCHASE_FILE)))


DROP_NULL_KEY_SQL = f"""
SELECT * FROM purchase_file WHERE CustomerID IS NOT NULL AND CustomerID NOT IN ({MISSING_SQL})
"""


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each present raw customer number with its integer value, truncated toward zero."""
    return ops.customer_numbers(ops.positional(read_table(spark, data_dir, PURCHASE_FILE)))


TRUNCATE_TO_INT_SQL = f"""
SELECT CustomerID, CAST(trunc(CAST(CustomerID AS DOUBLE)) AS INTEGER) AS customer_id
FROM purchase_file WHERE CustomerID IS NOT NULL AND CustomerID NOT IN ({MISSING_SQL})
"""


def coerce_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase rows with a customer, typed to the table (fails on a value that does not fit)."""
    return ops.load_ready_rows(read_table(spark, data_dir, PURCHASE_FILE))


def _sql_text(col: str, limit: int) -> str:
    v = f"(CASE WHEN {col} IN ({MISSING_SQL}) THEN NULL ELSE {col} END)"
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN length({v}) <= {limit} THEN {v} "
        f"WHEN rtrim(substr({v}, {limit + 1})) = '' THEN substr({v}, 1, {limit}) "
        f"ELSE error('text too long') END"
    )


def _sql_value(col: str) -> str:
    return f"(CASE WHEN {col} IN ({MISSING_SQL}) THEN NULL ELSE {col} END)"


PURCHASE_ROWS_SQL = f"""
SELECT {_sql_text('InvoiceNo', 10)} AS invoice_number,
       {_sql_text('StockCode', 20)} AS stock_code,
       {_sql_text('Description', 1000)} AS detail,
       CAST(trim({_sql_value('Quantity')}) AS INTEGER) AS quantity,
       CAST(coalesce(try_strptime({_sql_value('InvoiceDate')}, '%m/%d/%Y %H:%M'),
                     try_strptime({_sql_value('InvoiceDate')}, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP) AS invoice_date,
       CAST({_sql_value('UnitPrice')} AS DECIMAL(8,3)) AS unit_price,
       CAST(trunc(CAST(CustomerID AS DOUBLE)) AS INTEGER) AS customer_id,
       {_sql_text('Country', 20)} AS country
FROM {{source}} WHERE CustomerID IS NOT NULL AND CustomerID NOT IN ({MISSING_SQL})
"""

COERCE_TO_SCHEMA_SQL = PURCHASE_ROWS_SQL.replace("{source}", "purchase_file")


def late_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase lines dated within the period the purchase table already holds."""
    return ops.late_lines(
        read_table(spark, data_dir, PURCHASE_FILE), read_table(spark, data_dir, PURCHASE_HISTORY)
    )


_LATE_DATE = (
    f"CAST(coalesce(try_strptime({_sql_value('InvoiceDate')}, '%m/%d/%Y %H:%M'), "
    f"try_strptime({_sql_value('InvoiceDate')}, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMP)"
)
LATE_PURCHASE_LINES_SQL = f"""
SELECT *, {_LATE_DATE} AS invoice_date FROM purchase_file
WHERE CustomerID IS NOT NULL AND CustomerID NOT IN ({MISSING_SQL})
  AND {_LATE_DATE} <= (SELECT max(invoice_date) FROM purchase_history)
"""


def purchase_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the later purchase delivery that a load would keep but cannot store.

    Each comes with the first table column whose value does not fit.
    """
    return ops.load_violations(read_table(spark, data_dir, PURCHASE_FILE_LATE))
