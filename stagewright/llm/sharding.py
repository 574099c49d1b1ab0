"""Deal rows into shards of nearly equal size by sampled splitters.

Keys are drawn with a probability in proportion to row size, quantiles of that sample cut the key
space into ranges of similar bytes, and a range that still turns out too full is sampled again
more densely and subdivided. Exact totals per range then place every row in the global order, so
shard sizes differ by about one row's size. Rows with equal group keys are neighbours in that
order: they share a shard except where a boundary runs through them, so a group that holds a third
of all rows spreads over as many shards as its size takes.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewright.llm.rows import packed, unit_hash, unpacked

_KEY = "array<struct<a:bigint,b:bigint>>"
_KEYS_PER_RANGE = 24


def _range_of(key: Column, splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    table = F.from_json(F.lit(json.dumps([dict(zip("ab", s, strict=True)) for s in splitters])), _KEY)
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]

    def step(at: Column, width: Column) -> Column:
        fits = (at + width <= len(splitters)) & (F.get(table, at + width - 1) <= key)
        return F.when(fits, at + width).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def _quantiles(sample: list, per_range: float, draw: float) -> list[tuple[int, int]]:
    """Keys at which the sampled bytes pass a multiple of ``per_range``."""
    cuts, seen = [], 0.0
    for row in sorted(sample, key=lambda r: tuple(r.key)):
        before, seen = seen, seen + max(row.size, draw)
        if int(before / per_range) != int(seen / per_range):
            cuts.append(tuple(row.key))
    return cuts


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    order: Column,
    rows_per_range: int = 500_000,
) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard) to every row.

    ``size`` is the row's weight (null or negative counts as 0), ``group`` the value whose equal
    rows should stay together, ``order`` what tells rows of a group apart. Nulls are values like
    any other. Rows repeated in both ``group`` and ``order`` all keep a place of their own, next to each other. An empty
    table gives an empty table; input columns named ``shard`` or ``slot`` are replaced. The driver holds ranges and samples only: ``_KEYS_PER_RANGE`` keys for
    each ``rows_per_range`` rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = rows.select(
        packed(rows),
        F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"),
        F.struct(F.xxhash64(group).alias("a"), F.xxhash64(order).alias("b")).alias("key"),
    )
    n, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_ranges = max(16 * n_shards, n // rows_per_range)
    per_range = max(total / n_ranges, 1.0)

    splitters: list[tuple[int, int]] = []
    full: list[int] | None = None
    keys = _KEYS_PER_RANGE
    while n > 1:
        draw = per_range / keys
        drawn = unit_hash(F.col("key.a"), F.col("key.b")) < F.col("size") / F.lit(draw)
        pool = keyed.select("key", "size", _range_of(F.col("key"), splitters).alias("range")).where(drawn)
        if full is not None:
            pool = pool.where(F.col("range").isin(full))
        parts: dict[int, list] = {}
        for row in pool.collect():
            parts.setdefault(row.range, []).append(row)
        more = {cut for part in parts.values() for cut in _quantiles(part, per_range, draw)}
        splitters = sorted(more.union(splitters))
        counted = (
            keyed.groupBy(_range_of(F.col("key"), splitters).alias("range"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.max("size").alias("largest"), (F.min("key") < F.max("key")).alias("divisible"))
            .collect()
        )
        full = [r.range for r in counted if r.divisible and r["size"] - r.largest > 2 * per_range]
        if not full or draw < 1:
            break
        keys *= 4
    if n <= 1:
        counted = keyed.groupBy(F.lit(0).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()

    by_range = {r.range: r for r in counted}
    sizes, counts = (
        [0, *accumulate(by_range[i][what] if i in by_range else 0 for i in range(len(splitters) + 1))]
        for what in ("size", "rows")
    )
    base = lambda values: F.get(F.from_json(F.lit(json.dumps(values)), "array<bigint>"), F.col("range"))
    inside = Window.partitionBy("range").orderBy("key")

    def placed(*carried: str) -> DataFrame:
        before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
        at = base(sizes) + before + F.col("size") / 2
        return (
            keyed.select(*carried, "size", "key", _range_of(F.col("key"), splitters).alias("range"))
            .withColumns({"at": at, "rank": base(counts) + F.row_number().over(inside) - 1})
            .select(*carried, "rank", F.least(F.floor(F.col("at") / max(total, 1) * n_shards), F.lit(n_shards - 1)).cast("int").alias("shard"))
        )

    firsts = dict(placed().groupBy("shard").agg(F.min("rank")).collect())
    first = F.get(F.from_json(F.lit(json.dumps([firsts.get(i, 0) for i in range(n_shards)])), "array<bigint>"), F.col("shard"))
    return unpacked(placed("row"), rows.columns, shard=F.col("shard"), slot=F.col("rank") - first)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes over all documents, copies of a text side by side.

    Columns: doc_id, size (UTF-8 bytes plus one), text_crc32, law (``bytes``), shard, slot and
    grown_shard (null: this law moves rows when a shard is added).
    """
    text = F.col("text")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = assign_shards(docs, 8, F.col("size"), F.col("text_crc32"), F.col("doc_id"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
