"""Recommend products to customers by shared purchases.

A product's score for a customer adds up, over its buyers, how many products each shares with the customer. That equals
the number of buyers it has in common with each of the customer's products. With customers and products as rows and columns
of a matrix, both steps are matrix products. They are computed in tiles, a part of the customers by a range of the products,
so that pairs of purchases are only counted inside tasks and never exchanged. A task holds the purchases of one part and the
counts of one range, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagewright.operators.shopping import is_sale

#: Pairs of products that one task counts, and distinct purchases in one part of the customers, about.
RANGE_PAIRS = 16 << 20
PART_PURCHASES = 8 << 20
#: Ranges of products at least, so that small tables use several tasks too.
LEAST_RANGES = 16
#: Pairs of products in one exchanged row.
ROW_PAIRS = 1 << 18


def numbered_products(held: DataFrame) -> DataFrame:
    """(stock_code, product): distinct codes, numbered from 0 in their order; codes that start alike are numbered by one task."""
    codes = held.select("stock_code", F.substring("stock_code", 1, 3).alias("start")).distinct()
    before = F.sum("n").over(Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    starts = codes.groupBy("start").agg(F.count("*").alias("n")).select("start", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("start").orderBy("stock_code")) - 1
    return codes.withColumn("place", place).join(starts, "start").select("stock_code", (F.col("before") + F.col("place")).cast("int").alias("product"))


def _products(baskets: pa.Table) -> Iterator[np.ndarray]:
    for chunk in baskets.column("products").chunks:
        values, ends = chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())
        yield from np.split(values, ends[:-1])


def product_recommendations(purchases: DataFrame, top: int = 10) -> DataFrame:
    """Per customer the ``top`` products they lack that customers with similar purchases bought.

    Only scores above 0 count. Ties go to the smaller stock code.
    """
    known = F.col("stock_code").isNotNull() & F.col("customer_id").isNotNull() & is_sale()
    held = purchases.where(known).select("customer_id", "stock_code").distinct()
    n_purchases, n_products = held.agg(F.count("*"), F.countDistinct("stock_code")).first()
    width = max(n_products // max(LEAST_RANGES, -(-(n_products**2) // RANGE_PAIRS)), 1)
    n_ranges, n_parts, rows = -(-n_products // width), n_purchases // PART_PURCHASES + 1, max(ROW_PAIRS // width, 1)

    def common_buyers(key: tuple, baskets: pa.Table) -> pa.Table:
        """How many customers of the part hold each product together with each one of the range."""
        start = key[1].as_py() * width
        counts = np.zeros((n_products, width), np.int32)
        for own in _products(baskets):
            counts[np.ix_(own, own[(own >= start) & (own < start + width)] - start)] += 1
        first = np.arange(0, n_products, rows, dtype=np.int32)
        packed = [pa.compress(counts[i : i + rows].tobytes(), "zstd", asbytes=True) for i in first]
        return pa.table({"range": np.full(len(first), key[1].as_py(), np.int32), "first": first, "counts": pa.array(packed, pa.binary())})

    def unpacked(first: int, counts: bytes) -> np.ndarray:
        n = min(rows, n_products - first)
        return np.frombuffer(pa.decompress(counts, n * width * 4, "zstd"), np.int32).reshape(n, width)

    def of_all_parts(key: tuple, parts: pa.Table) -> pa.Table:
        total = sum(unpacked(key[1].as_py(), counts.as_py()) for counts in parts.column("counts"))
        return pa.table({"range": [key[0].as_py()], "first": [key[1].as_py()], "counts": [pa.compress(total.tobytes(), "zstd", asbytes=True)]}, schema=parts.schema)

    def best_of_range(key: tuple, baskets: pa.Table, common: pa.Table) -> pa.Table:
        start, counts = key[1].as_py() * width, np.zeros((n_products, width), np.int64)
        for first, packed in zip(common.column("first").to_pylist(), common.column("counts"), strict=True):
            counts[first : first + rows] = unpacked(first, packed.as_py())
        # one number orders by score and then by product, the smaller one first
        counts *= width
        tie = np.arange(width)[::-1]
        chosen, scores = [], []
        for own in _products(baskets):
            ranked = counts[own].sum(axis=0) + tie
            ranked[own[(own >= start) & (own < start + width)] - start] = 0
            best = np.argpartition(ranked, -top)[-top:] if top < width else np.arange(width)
            best = best[ranked[best] >= width]
            chosen.append(best + start)
            scores.append(ranked[best] // width)
        customers = baskets.column("customer_id").take(pa.array(np.repeat(np.arange(len(chosen)), [len(x) for x in chosen])))
        none = [np.zeros(0, np.int64)]
        return pa.table({"customer_id": customers, "product": np.concatenate(none + chosen).astype(np.int32), "score": np.concatenate(none + scores)})

    products = numbered_products(held)
    baskets = held.join(products, "stock_code").groupBy("customer_id").agg(F.collect_list("product").alias("products"))
    part = F.pmod(F.xxhash64("customer_id"), F.lit(n_parts)).cast("int").alias("part")
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias(name)
    tiles = baskets.select("customer_id", "products", part, each(n_ranges, "range")).groupBy("part", "range")
    counted = tiles.applyInArrow(common_buyers, "range int, first int, counts binary")
    common = counted.groupBy("range", "first").applyInArrow(of_all_parts, counted.schema).select("*", each(n_parts, "part"))
    customer = dict(held.dtypes)["customer_id"]
    found = tiles.cogroup(common.groupBy("part", "range")).applyInArrow(best_of_range, f"customer_id {customer}, product int, score long")
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(products, "product").select("customer_id", "rank", "stock_code", "score")
