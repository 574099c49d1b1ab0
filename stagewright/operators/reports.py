"""Reports over the purchase table, the reviews and the activity logs.

Each report is a plain aggregation plan. The plans are written to stay cheap and skew-proof on
a large cluster:

* aggregations rely on map-side partial aggregation, so a hot key (one customer, country or
  month may hold a third of all rows) reaches the shuffle as one partial row per task;
* distinct counts are computed from a pre-aggregated (key, distinct value) set whose shuffle
  is spread by the distinct value, not by the hot key;
* review/log reports never materialise the many-to-many pairs: each side is first reduced to
  one row per review id (and group), and pair counts are products of the two sides' counts;
  the one report that must list the pairs salts its hot review ids over many tasks;
* top-k lists are row_number filters, which Spark turns into a partial top-k below the shuffle,
  so no task ever receives a whole group;
* approximate answers use mergeable sketches (HyperLogLog++, Greenwald-Khanna).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewright.functions.text import positive_review, words_for_counting
from stagewright.operators.joins import pairs_join

AMOUNT_TYPE = "decimal(38,3)"


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit_price, exact (decimal); null when quantity is null."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)


def _amount_sum(c: Column) -> Column:
    return F.sum(c).cast(AMOUNT_TYPE)


# --- purchase table -------------------------------------------------------------------------


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Per customer_id: lines (repeats counted), distinct invoices, amount spent."""
    per_invoice = purchases.groupBy("customer_id", "invoice_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount")
    )
    return per_invoice.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        F.count("invoice_number").alias("invoices"),
        _amount_sum(F.col("amount")).alias("amount"),
    )


def country_revenue(purchases: DataFrame) -> DataFrame:
    """Per country text (null is a group): customers, invoices, units and revenue."""
    reduced = purchases.groupBy("country", "customer_id", "invoice_number").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount()).alias("amount")
    )
    return reduced.groupBy("country").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("invoice_number").alias("invoices"),
        F.sum("units").cast("bigint").alias("units"),
        _amount_sum(F.col("amount")).alias("amount"),
    )


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Per calendar month of invoice_date: distinct invoices, lines and revenue."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    per_invoice = purchases.groupBy(month.alias("month"), "invoice_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("amount")
    )
    return (
        per_invoice.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count("invoice_number").alias("invoices"),
            F.sum("lines").alias("lines"),
            _amount_sum(F.col("amount")).alias("amount"),
        )
    )


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """Per invoice_number: first timestamp, lines, units and amount."""
    return purchases.groupBy("invoice_number").agg(
        F.min("invoice_date").alias("first_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _amount_sum(line_amount()).alias("amount"),
    )


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    group: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per group in ``order``, numbered 1..k in ``rank_col``.

    A row_number filter lets Spark plan a partial ``WindowGroupLimit`` before the shuffle:
    every task forwards at most ``k`` rows per group, so no task ever receives a whole group.
    """
    w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_products_by_quantity(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stock codes with the most units (net of cancellations), ranked 1..k."""
    per_code = purchases.groupBy("stock_code").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    ranked = top_k(
        per_code,
        [F.col("units").desc_nulls_last(), F.col("stock_code").asc_nulls_last()],
        k,
    )
    return ranked.select(F.col("rank").cast("int"), "stock_code", "units", "lines")


def cancellation_share_by_customer(purchases: DataFrame) -> DataFrame:
    """Per customer_id: lines, lines of cancelled invoices (prefix C) and their share."""
    cancelled = F.col("invoice_number").startswith("C")
    agg = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(cancelled, F.lit(1))).alias("cancelled_lines"),
    )
    return agg.withColumn("cancelled_share", F.col("cancelled_lines") / F.col("lines"))


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times (nulls compare equal), with their count."""
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(copies))
        .filter(F.col(copies) >= 2)
    )


def repeated_lines(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Distinct rows of ``later`` also present in ``earlier`` (exact text, nulls equal), with
    their number of copies on each side.

    Only the rows of ``later`` are held in memory; those of ``earlier`` are passed by them, and few are left to count.
    """
    cols = later.columns
    late = later.groupBy(*cols).agg(F.count("*").alias("late_copies"))
    early = earlier.toDF(*[f"_earlier_{c}" for c in cols])
    same = [late[c].eqNullSafe(early[f"_earlier_{c}"]) for c in cols]
    found = early.join(late.hint("shuffle_hash"), same).select(*cols, "late_copies")
    return found.groupBy(*cols, "late_copies").agg(F.count("*").alias("earlier_copies"))


def approx_distinct_customers_by_country(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: HyperLogLog++ estimate of distinct customer_id (relative std. error ``rsd``)."""
    return purchases.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate")
    )


def unit_price_quantiles(
    purchases: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of unit_price; each answer is a value present in the data whose
    rank is within n/accuracy of the exact rank."""
    probs = [float(p) for p in probabilities]
    est = purchases.filter(F.col("unit_price").isNotNull()).agg(
        F.percentile_approx("unit_price", probs, accuracy).alias("q")
    )
    return est.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q")))
    ).select(F.col("col.p").alias("p"), F.col("col.q").cast("decimal(8,3)").alias("unit_price"))


# --- reviews and logs -----------------------------------------------------------------------


def customer_review_summary(reviews: DataFrame) -> DataFrame:
    """Per cid text (null is a group): reviews and positive reviews."""
    flagged = reviews.select("cid", positive_review("review_str").alias("positive_review"))
    return flagged.groupBy("cid").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("positive_review").cast("bigint").alias("positive_count"),
    )


def word_counts(reviews: DataFrame) -> DataFrame:
    """Per word (after stop-word removal, empty tokens ignored): occurrences and reviews.

    Each review's words are sorted, so repeats of a word sit next to each other; after one
    explode every word carries a 1 when it is its first copy in the review. A single
    aggregation (with map-side combine) then yields both counts, with no per-row shuffle.
    """
    per_review = reviews.select(F.array_sort(words_for_counting("review_str")).alias("w"))
    exploded = per_review.select(F.posexplode_outer("w").alias("pos", "word"), "w").filter(
        F.col("word").isNotNull()
    )
    first = (F.col("pos") == 0) | (F.element_at("w", F.col("pos")) != F.col("word"))
    return exploded.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(first, F.lit(1))).alias("reviews"),
    )


def word_counts_by_customer(reviews: DataFrame) -> DataFrame:
    """Per cid text (null is a group) and word: occurrences, after stop-word removal."""
    words = reviews.select("cid", F.explode(words_for_counting("review_str")).alias("word"))
    return words.groupBy("cid", "word").agg(F.count("*").alias("occurrences"))


def top_words_by_sentiment(reviews: DataFrame, k: int = 20) -> DataFrame:
    """For positive (1) and other (0) reviews, the ``k`` most frequent words, ranked."""
    # Flag and word list are computed per review below the explode; written in the same select
    # as the generator, the flag would be recomputed for every word of the review.
    per_review = reviews.select(
        positive_review("review_str").alias("positive_review"),
        words_for_counting("review_str").alias("words"),
    )
    counts = (
        per_review.select("positive_review", F.explode_outer("words").alias("word"))
        .filter(F.col("word").isNotNull())
        .groupBy("positive_review", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k(
        counts,
        [F.col("occurrences").desc(), F.col("word").asc()],
        k,
        group=("positive_review",),
    )
    return ranked.select("positive_review", F.col("rank").cast("int"), "word", "occurrences")


def review_flags_by_id(reviews: DataFrame) -> DataFrame:
    """Per review id (non-null): number of review rows and of positive ones."""
    return (
        reviews.filter(F.col("id_review").isNotNull())
        .select("id_review", positive_review("review_str").alias("p"))
        .groupBy("id_review")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("p").alias("n_positive"))
    )


def sentiment_by_log_field(reviews: DataFrame, staged_logs: DataFrame, field: str) -> DataFrame:
    """Reviews paired with their logs (every review row x every log row of the same id),
    counted per log ``field``: pairs, positive pairs and their share.

    The pairs are never built: logs are reduced to (id, field, rows), reviews to (id, rows,
    positive rows), and each join row contributes the product of the two sides' counts.
    """
    log_side = (
        staged_logs.filter(F.col("id_review").isNotNull())
        .groupBy("id_review", field)
        .agg(F.count(F.lit(1)).alias("n_logs"))
    )
    joined = log_side.join(review_flags_by_id(reviews), "id_review", "inner")
    return (
        joined.groupBy(field)
        .agg(
            F.sum(F.col("n_logs") * F.col("n_reviews")).cast("bigint").alias("pairs"),
            F.sum(F.col("n_logs") * F.col("n_positive")).cast("bigint").alias("positive_pairs"),
        )
        .withColumn("positive_share", F.col("positive_pairs") / F.col("pairs"))
    )


def review_log_pairs(
    reviews: DataFrame,
    staged_logs: DataFrame,
    log_ids: DataFrame | None = None,
) -> DataFrame:
    """Every review row with every log row of the same review id (inner equi-join).

    Review ids with a large share of all pairs are spread over several tasks (see
    ``pairs_join``); ``log_ids`` is a cheap source of the logs' review ids for finding them.
    """
    flagged = reviews.filter(F.col("id_review").isNotNull()).select(
        "id_review", "cid", positive_review("review_str").alias("positive_review")
    )
    logs = staged_logs.filter(F.col("id_review").isNotNull()).select(
        "id_review", "log_date", "device", "location", "os"
    )
    pairs = pairs_join(flagged, logs, "id_review", right_keys=log_ids, left_keys=reviews)
    return pairs.select("id_review", "cid", "positive_review", "log_date", "device", "location", "os")


def orphan_logs(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per log review id matching no review id (null ids included): number of log rows."""
    per_id = logs.groupBy("id_review").agg(F.count(F.lit(1)).alias("log_rows"))
    review_ids = reviews.select("id_review").filter(F.col("id_review").isNotNull()).distinct()
    return per_id.join(review_ids, "id_review", "left_anti")


def reviews_without_logs(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Per review id matching no log review id (null ids included): number of review rows."""
    per_id = reviews.groupBy("id_review").agg(F.count(F.lit(1)).alias("review_rows"))
    log_ids = logs.select("id_review").filter(F.col("id_review").isNotNull()).distinct()
    return per_id.join(log_ids, "id_review", "left_anti")


def activity_by_day(staged_logs: DataFrame) -> DataFrame:
    """Per log_date (null is a group): log rows and distinct non-null review ids."""
    per_id = staged_logs.groupBy("log_date", "id_review").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("log_date").agg(
        F.sum("n").cast("bigint").alias("logs"), F.count("id_review").alias("reviews")
    )


def null_report(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per field: rows where it is null, and the total row count."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(f).isNull(), F.lit(1))).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f"_n{i}").alias("null_rows")) for i, f in enumerate(fields)]
    )
    return agg.select(F.explode(pairs).alias("x"), "_rows").select(
        "x.field", "x.null_rows", F.col("_rows").alias("rows")
    )


def customer_behavior(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per purchasing customer: amount spent, positive reviews and reviews written."""
    spend = purchases.groupBy("customer_id").agg(_amount_sum(line_amount()).alias("amount_spent"))
    written = (
        reviews.select(
            F.col("cid").try_cast("int").alias("customer_id"),
            positive_review("review_str").alias("p"),
        )
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("p").cast("bigint").alias("review_score"), F.count(F.lit(1)).alias("review_count"))
    )
    joined = spend.join(written, "customer_id", "left")
    return joined.select(
        "customer_id",
        "amount_spent",
        F.coalesce("review_score", F.lit(0)).cast("bigint").alias("review_score"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
    )
