"""Schemas, column maps and fixed value lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw review delivery: every column is text, as in the CSV files.
REVIEW_COLUMNS = ("cid", "review_str", "id_review")
RAW_REVIEW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REVIEW_COLUMNS])

# Raw activity-log delivery.
LOG_COLUMNS = ("id_review", "log")
RAW_LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS])

# Output field -> element name below each <log> child of the document root.
LOG_FIELDS = (
    ("log_date", "logDate"),
    ("device", "device"),
    ("location", "location"),
    ("os", "os"),
    ("ip", "ipAddress"),
    ("phone_number", "phoneNumber"),
)
LOG_FIELD_NAMES = tuple(name for name, _ in LOG_FIELDS)

# Staged log rows: the date is parsed, the other fields stay text.
STAGED_LOG_SCHEMA = T.StructType(
    [T.StructField("id_review", T.StringType(), True), T.StructField("log_date", T.DateType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in LOG_FIELD_NAMES[1:]]
)
LOG_DATE_FORMAT = "MM-dd-yyyy"

# Raw purchase delivery, in file order. A load maps these by position, never by name.
RAW_PURCHASE_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
RAW_PURCHASE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_PURCHASE_COLUMNS]
)
CUSTOMER_KEY = "CustomerID"

# The typed purchase table: (column, SQL type) in table order. All columns are nullable,
# there is no key and no index.
PURCHASE_TABLE_COLUMNS = (
    ("invoice_number", "VARCHAR(10)"),
    ("stock_code", "VARCHAR(20)"),
    ("detail", "VARCHAR(1000)"),
    ("quantity", "INT"),
    ("invoice_date", "TIMESTAMP_NTZ"),
    ("unit_price", "DECIMAL(8,3)"),
    ("customer_id", "INT"),
    ("country", "VARCHAR(20)"),
)
PURCHASE_COLUMN_NAMES = tuple(c for c, _ in PURCHASE_TABLE_COLUMNS)
TEXT_LIMITS = {"invoice_number": 10, "stock_code": 20, "detail": 1000, "country": 20}

# In-flight schema of the table (VARCHAR columns travel as strings).
PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_number", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("detail", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("invoice_date", T.TimestampNTZType(), True),
        T.StructField("unit_price", T.DecimalType(8, 3), True),
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

# Columns of the staged purchase export.
EXPORT_COLUMNS = ("customer_id", "quantity", "unit_price")

# Timestamp layouts accepted for invoice dates, tried in order.
INVOICE_DATE_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text that the raw purchase files use for a missing value: the default missing-value markers
# of the pandas 1.3 CSV reader. Matching is exact and case-sensitive.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# The keyword that marks a review as positive.
POSITIVE_KEYWORD = "good"

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words, in its own order.
ENGLISH_STOP_WORDS = tuple(
    """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own same
so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd
you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've
isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's
when's where's who's why's would
""".split()
)


def purchase_table_ddl_columns() -> str:
    """Column list of the purchase table for a CREATE TABLE statement."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in PURCHASE_TABLE_COLUMNS)
