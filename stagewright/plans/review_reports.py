"""Review and activity-log queries, each a function of (spark, raw-layer folder).

Queries that only touch review text have a DuckDB statement beside them stating the same
result; queries over XML fields are checked against Python's ElementTree in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewright.functions import text
from stagewright.operators import logs as log_ops
from stagewright.operators import reports, shopping
from stagewright.operators.purchases import load_ready_rows
from stagewright.operators.reviews import project_columns as project
from stagewright.operators.reviews import review_sentiment as sentiment
from stagewright.plans.purchase_reports import POSITIVE_SQL, _sql_list
from stagewright.plans.raw import LOG_REVIEW, MOVIE_REVIEW, PURCHASE_FILE, PURCHASE_HISTORY, read_table
from stagewright.schemas import ENGLISH_STOP_WORDS

_WS = "[ \\t\\n\\v\\f\\r]"
_LOWER = "lower(review_str)"
_STRIPPED = f"regexp_replace({_LOWER}, '{_WS}+$', '')"
TOKENS_SQL = (
    f"CASE WHEN review_str IS NULL THEN NULL WHEN {_LOWER} = '' THEN [''] "
    f"WHEN {_STRIPPED} = '' THEN CAST([] AS VARCHAR[]) "
    f"ELSE string_split_regex({_STRIPPED}, '{_WS}') END"
)
STOP_WORDS_SQL = _sql_list(sorted(set(ENGLISH_STOP_WORDS)))
CLEAN_TOKENS_SQL = f"list_filter({TOKENS_SQL}, lambda t: lower(t) NOT IN ({STOP_WORDS_SQL}))"
COUNTED_WORDS_SQL = f"list_filter({CLEAN_TOKENS_SQL}, lambda t: t <> '')"


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MOVIE_REVIEW)


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_REVIEW)


# --- review text -----------------------------------------------------------------------------


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """cid and id_review of every raw review, in that order."""
    return project(_reviews(spark, data_dir), "cid", "id_review")


PROJECT_COLUMNS_SQL = "SELECT cid, id_review FROM movie_review"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review and the review's lower-case tokens."""
    return _reviews(spark, data_dir).select("id_review", text.tokenize("review_str").alias("review_words"))


TOKENIZE_SQL = f"SELECT id_review, {TOKENS_SQL} AS review_words FROM movie_review"


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review and the review's tokens without English stop words."""
    return _reviews(spark, data_dir).select(
        "id_review", text.remove_stop_words(text.tokenize("review_str")).alias("words_clean")
    )


REMOVE_STOP_WORDS_SQL = f"SELECT id_review, {CLEAN_TOKENS_SQL} AS words_clean FROM movie_review"


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review and whether a cleaned token equals the keyword (null for null text)."""
    words = text.remove_stop_words(text.tokenize("review_str"))
    return _reviews(spark, data_dir).select("id_review", text.keyword_flag(words).alias("positive"))


KEYWORD_FLAG_SQL = (
    "SELECT id_review, CASE WHEN review_str IS NULL THEN NULL ELSE "
    "regexp_matches(lower(review_str), '(^|[ \\t\\n\\v\\f\\r])good([ \\t\\n\\v\\f\\r]|$)') END AS positive "
    "FROM movie_review"
)


def flag_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review and the keyword flag as 1 or 0."""
    words = text.remove_stop_words(text.tokenize("review_str"))
    return _reviews(spark, data_dir).select(
        "id_review", text.flag_to_int(text.keyword_flag(words)).alias("positive_review")
    )


FLAG_TO_INT_SQL = f"SELECT id_review, {POSITIVE_SQL} AS positive_review FROM movie_review"


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """cid, id_review, positive_review of every raw review (the staged review rows)."""
    return sentiment(_reviews(spark, data_dir))


REVIEW_SENTIMENT_SQL = f"SELECT cid, id_review, {POSITIVE_SQL} AS positive_review FROM movie_review"


def customer_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer cid (null is a group): reviews and positive reviews."""
    return reports.customer_review_summary(_reviews(spark, data_dir))


CUSTOMER_REVIEW_SUMMARY_SQL = f"""
SELECT cid, count(*) AS review_count, CAST(sum({POSITIVE_SQL}) AS BIGINT) AS positive_count
FROM movie_review GROUP BY cid
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word after stop-word removal: occurrences and number of reviews using it."""
    return reports.word_counts(_reviews(spark, data_dir))


WORD_COUNTS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, {COUNTED_WORDS_SQL} AS words FROM movie_review),
     u AS (SELECT rid, unnest(words) AS word FROM t)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM u GROUP BY word
"""


def word_counts_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each reviewing customer uses each word, after stop-word removal."""
    return reports.word_counts_by_customer(_reviews(spark, data_dir))


WORD_COUNTS_BY_CUSTOMER_SQL = f"""
WITH u AS (SELECT cid, unnest({COUNTED_WORDS_SQL}) AS word FROM movie_review)
SELECT cid, word, count(*) AS occurrences FROM u GROUP BY ALL
"""


def top_words_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words of positive and of other reviews, ranked."""
    return reports.top_words_by_sentiment(_reviews(spark, data_dir))


TOP_WORDS_BY_SENTIMENT_SQL = f"""
WITH t AS (SELECT {POSITIVE_SQL} AS positive_review, {COUNTED_WORDS_SQL} AS words FROM movie_review),
     u AS (SELECT positive_review, unnest(words) AS word FROM t),
     c AS (SELECT positive_review, word, count(*) AS occurrences FROM u GROUP BY ALL)
SELECT positive_review,
       CAST(row_number() OVER (PARTITION BY positive_review ORDER BY occurrences DESC, word) AS INTEGER) AS rank,
       word, occurrences
FROM c QUALIFY rank <= 20
"""


# --- activity logs ---------------------------------------------------------------------------


def staged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review, log_date (date) and the five text fields of every raw log."""
    return log_ops.stage_logs(_logs(spark, data_dir))


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review and the six log fields as text (the date unparsed)."""
    return log_ops.extract_log_fields(_logs(spark, data_dir))


def xml_to_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review and the six log fields as one struct (parsed once per document)."""
    return log_ops.with_log_info(_logs(spark, data_dir))


def xml_first_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review and the first operating-system text of each log document."""
    return log_ops.first_os(_logs(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """id_review, the first log date text and that text read strictly as MM-dd-yyyy."""
    return log_ops.log_dates(_logs(spark, data_dir))


def log_field_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each staged log column: rows where it is null, and the total row count."""
    staged = staged_logs(spark, data_dir)
    return reports.null_report(staged, staged.columns)


def review_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log date (null is a group): log rows and distinct review ids."""
    return reports.activity_by_day(staged_logs(spark, data_dir).select("log_date", "id_review"))


def orphan_review_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log review id that matches no review (null included): number of log rows."""
    return reports.orphan_logs(_logs(spark, data_dir).select("id_review"), _reviews(spark, data_dir))


ORPHAN_REVIEW_LOGS_SQL = """
SELECT id_review, count(*) AS log_rows FROM log_review l
WHERE NOT EXISTS (SELECT 1 FROM movie_review m WHERE m.id_review = l.id_review)
GROUP BY id_review
"""


def reviews_without_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review id that no log refers to (null included): number of review rows."""
    return reports.reviews_without_logs(_reviews(spark, data_dir).select("id_review"), _logs(spark, data_dir))


REVIEWS_WITHOUT_LOGS_SQL = """
SELECT id_review, count(*) AS review_rows FROM movie_review m
WHERE NOT EXISTS (SELECT 1 FROM log_review l WHERE l.id_review = m.id_review)
GROUP BY id_review
"""


def review_log_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row paired with every log row of the same review id."""
    logs = _logs(spark, data_dir)
    return reports.review_log_pairs(
        _reviews(spark, data_dir), log_ops.stage_logs(logs), log_ids=logs.select("id_review")
    )


def spending_around_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review with a log date: what its author spent in the 30 days before and after, the loaded purchases included."""
    loaded = load_ready_rows(read_table(spark, data_dir, PURCHASE_FILE))
    purchases = read_table(spark, data_dir, PURCHASE_HISTORY).unionByName(loaded)
    dates = staged_logs(spark, data_dir).select("id_review", "log_date")
    return shopping.spending_around_reviews(review_sentiment(spark, data_dir), dates, purchases)


def _sentiment_by(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    logs = staged_logs(spark, data_dir).select("id_review", field)
    return reports.sentiment_by_log_field(_reviews(spark, data_dir), logs, field)


def sentiment_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review/log pairs and positive pairs per log device."""
    return _sentiment_by(spark, data_dir, "device")


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review/log pairs and positive pairs per log location."""
    return _sentiment_by(spark, data_dir, "location")


def sentiment_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review/log pairs and positive pairs per log operating system."""
    return _sentiment_by(spark, data_dir, "os")
