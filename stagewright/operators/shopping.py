"""How customers shop: scores, return rates, products sold together and the origin of cancelled lines.

Rows of an invoice whose number starts with ``C`` are cancellations; a row without an invoice number is a sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewright.operators.joins import pairs_join
from stagewright.operators.reports import AMOUNT_TYPE, line_amount

#: Ranges over which the ranking of all customers is spread.
RANGES = 256


def is_sale() -> Column:
    return ~F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False))


def _seconds(date: Column) -> Column:
    """A zoneless timestamp as a number that sorts alike in every session time zone."""
    whole = F.unix_date(date.cast("date")).cast("long") * 86400 + F.hour(date) * 3600 + F.minute(date) * 60
    return whole + F.extract(F.lit("SECOND"), date)


def fifth_cuts(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row with ``cuts``: for each measure, the least values that a fifth, two, three and four fifths of the rows are below.

    Distinct values are counted, dealt into ranges at approximate quantiles and ranked within each range, so no
    task ranks all rows; only one total for each range is added up in one place. Nulls rank lowest.
    """
    entries = [F.struct(F.lit(name).alias("measure"), value.cast("decimal(38,6)").alias("value")) for name, value in measures.items()]
    counts = rows.select(F.explode(F.array(*entries)).alias("m")).groupBy("m.measure", "m.value").agg(F.count("*").alias("n"))
    bounds = counts.groupBy("measure").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)]).alias("bounds"))
    below = F.size(F.filter("bounds", lambda b: b < F.col("value")))
    ranged = counts.join(F.broadcast(bounds), "measure").select("measure", "value", "n", F.coalesce(below, F.lit(0)).alias("range"))
    by_measure = Window.partitionBy("measure")
    preceding = (Window.unboundedPreceding, -1)
    totals = ranged.groupBy("measure", "range").agg(F.sum("n").alias("total")).select(
        "measure", "range", F.sum("total").over(by_measure).alias("all_rows"),
        F.sum("total").over(by_measure.orderBy("range").rowsBetween(*preceding)).alias("before"),
    )
    within = F.sum("n").over(Window.partitionBy("measure", "range").orderBy(F.col("value").asc_nulls_first()).rowsBetween(*preceding))
    placed = ranged.withColumn("within", within).join(F.broadcast(totals), ["measure", "range"])
    lower = F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))
    cuts = placed.groupBy("measure").agg(
        F.array(*[F.min(F.when(lower * 5 >= F.col("all_rows") * k, F.col("value"))) for k in range(1, 5)]).alias("cuts")
    )
    return cuts.agg(F.map_from_entries(F.collect_list(F.struct("measure", "cuts"))).alias("cuts"))


def customer_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Per customer with a sale: last purchase, invoices, net amount, and a score of 1 to 5 for each (equal values score alike)."""
    per_invoice = purchases.groupBy("customer_id", "invoice_number").agg(
        F.max("invoice_date").alias("last"), F.sum(line_amount()).alias("amount")
    )
    customers = per_invoice.groupBy("customer_id").agg(
        F.max(F.when(is_sale(), F.col("last"))).alias("last_purchase"),
        F.count(F.when(is_sale(), F.col("invoice_number"))).alias("invoices"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("amount"),
        F.max(is_sale()).alias("bought"),
    ).where("bought").drop("bought")
    measures = {"recency": _seconds(F.col("last_purchase")), "frequency": F.col("invoices"), "monetary": F.col("amount")}
    scored = customers.withColumn("cuts", fifth_cuts(customers, measures).scalar())

    def score(name: str) -> Column:
        reached = F.filter(F.col("cuts")[name], lambda cut: cut <= measures[name])
        return (F.size(reached) + 1).cast("int").alias(f"{name}_score")

    return scored.select("customer_id", "last_purchase", "invoices", "amount", *[score(name) for name in measures])


def products_bought_together(purchases: DataFrame) -> DataFrame:
    """Per pair of products on a common invoice: invoices with both and with each, and how far above chance that is."""
    known = F.col("invoice_number").isNotNull() & F.col("stock_code").isNotNull() & is_sale()
    held = purchases.where(known).select("invoice_number", "stock_code").distinct()
    total = held.agg(F.countDistinct("invoice_number")).scalar()
    a, b = (held.withColumnRenamed("stock_code", name) for name in ("product_a", "product_b"))
    together = pairs_join(a, b, "invoice_number").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("invoices_together")
    )
    sold = held.groupBy("stock_code").agg(F.count("*").alias("n"))
    counted = together.join(sold.toDF("product_a", "invoices_a"), "product_a").join(sold.toDF("product_b", "invoices_b"), "product_b")
    lift = (F.col("invoices_together") * total).cast("double") / (F.col("invoices_a") * F.col("invoices_b"))
    return counted.select("product_a", "product_b", "invoices_together", "invoices_a", "invoices_b", lift.alias("lift"))


def customer_retention_by_cohort(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many of those customers bought in it, and their share."""
    month = F.trunc(F.col("invoice_date").cast("date"), "month").alias("month")
    active = purchases.where(is_sale() & F.col("invoice_date").isNotNull()).select("customer_id", month).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = cohorts.groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    first = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_customers", first).withColumn("share", F.col("customers") / F.col("cohort_customers"))


def cancellation_origin(purchases: DataFrame) -> DataFrame:
    """Each cancelled line with the customer's latest purchase of that product up to then (invoice and date, or nulls).

    Lines are first reduced to one row for each customer, product and moment, so a busy customer's history stays small.
    """
    key = ["customer_id", "stock_code", "invoice_date"]
    bought = F.struct(F.col("invoice_date").alias("date"), F.max(F.when(is_sale(), F.col("invoice_number"))).alias("invoice"))
    moments = purchases.dropna(subset=key).groupBy(*key).agg(F.when(F.max(is_sale()), bought).alias("bought"))
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    latest = moments.select(*key, F.last("bought", ignorenulls=True).over(so_far).alias("origin"))
    cancelled = purchases.where(~is_sale()).select("invoice_number", "stock_code", "customer_id", "quantity", "invoice_date")
    return cancelled.join(latest, key, "left").select(
        *cancelled.columns, F.col("origin.invoice").alias("origin_invoice"), F.col("origin.date").alias("origin_date")
    )


def spending_around_reviews(reviews: DataFrame, log_dates: DataFrame, purchases: DataFrame, days: int = 30) -> DataFrame:
    """What each reviewer spent in the ``days`` days before a review and in as many from its day on.

    ``reviews`` has cid, id_review and positive_review, ``log_dates`` id_review and log_date; a review's date is its earliest
    one. Each customer's spending is added up by day; a running total, looked up at three days, then gives both
    sums. So a customer costs one row for each day and review date, however many purchases and reviews they have.
    """
    dated = log_dates.where("id_review is not null and log_date is not null").groupBy("id_review").agg(F.min("log_date").alias("review_date"))
    written = (
        reviews.where(F.col("id_review").isNotNull() & F.col("cid").rlike(r"^[0-9]+\z"))
        .groupBy("cid", "id_review").agg(F.max("positive_review").alias("positive_review"))
        .join(dated, "id_review").withColumn("customer_id", F.col("cid").try_cast("int"))
    )
    known = purchases.where("invoice_date is not null and quantity is not null and unit_price is not null")
    spent = known.groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(F.sum(line_amount()).cast(AMOUNT_TYPE).alias("amount"))
    asked = written.where("customer_id is not null").select("customer_id", "review_date").distinct()
    looked_up = asked.select("customer_id", "review_date", F.explode(F.array(*map(F.lit, (-days - 1, -1, days - 1)))).alias("offset"))
    total = F.sum("amount").over(Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    totals = (
        looked_up.withColumn("day", F.date_add("review_date", F.col("offset")))
        .unionByName(spent, allowMissingColumns=True)
        .withColumn("total", F.coalesce(total, F.lit(0)))
        .where("offset is not null")
        .groupBy("customer_id", "review_date")
        .agg(*[F.sum(F.when(F.col("offset") == at, F.col("total"))).alias(name) for name, at in (("start", -days - 1), ("eve", -1), ("end", days - 1))])
    )
    amount = lambda value: F.coalesce(value, F.lit(0)).cast(AMOUNT_TYPE)
    return written.join(totals, ["customer_id", "review_date"], "left").select(
        "cid", "id_review", "review_date", "positive_review",
        amount(F.col("eve") - F.col("start")).alias("spent_before"), amount(F.col("end") - F.col("eve")).alias("spent_after"),
    )
