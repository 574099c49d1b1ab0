"""Find documents that quote benchmark items, also with words replaced (spaced-seed hashing).

A seed is a window of words of which a fixed mask leaves some out, so a hit survives a replaced
word at an ignored place. Seeds of every benchmark position are joined with those of every document position;
around each hit the two texts are laid side by side and the best run of agreeing words is scored.
Words are runs of letters and digits, compared without case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.llm.rows import checkpointed, small_side

#: Word places that count in each mask. Both are laid on every place of items and documents; then any run that scores
#: eight or more shares a seed, wherever its replaced words stand. Many other pairs of masks miss some of these runs.
MASKS = ((0, 1, 2, 5, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 8
#: A replaced word costs as much as three agreeing ones gain.
MISMATCH = 3
#: Agreeing words, less replaced ones at their cost, that make a quotation.
MIN_SCORE = 12

def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty word can stand at either end."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _seed(tokens: Column, place: Column, mask: int) -> Column:
    return F.xxhash64(F.lit(mask), *[F.get(tokens, place + i) for i in MASKS[mask]])


def _seeds(texts: DataFrame, tokens: str, place: str) -> DataFrame:
    """The other columns of ``texts``, with ``place`` and seed for every place and mask of its ``tokens``."""
    others = [c for c in texts.columns if c != tokens]
    places = F.when(F.size(tokens) >= SPAN, F.sequence(F.lit(0), F.size(tokens) - SPAN))
    placed = texts.select("*", F.explode(places).alias(place))
    seeds = F.array(*[_seed(F.col(tokens), F.col(place), m) for m in range(len(MASKS))])
    return placed.select(*others, place, F.explode(seeds).alias("seed"))


def _run_score(tokens: Column, item: Column, shift: Column) -> Column:
    """Best sum over a run of item words laid on the document at ``shift``."""
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size(item), F.size(tokens) - shift) - 1

    def step(state: Column, place: Column) -> Column:
        same = F.get(item, place) == F.get(tokens, place + shift)
        now = F.greatest(F.lit(0), state["now"] + F.when(same, 1).otherwise(-MISMATCH))
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))
    return F.when(last >= first, F.aggregate(F.sequence(first, last), start, step, lambda s: s["best"])).otherwise(0)


def find_quotations(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score) for every benchmark item that a document quotes.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    An item of fewer than ``min_score`` words must be quoted word for word.
    Items and documents under eight words, empty or null are never matched. Rows that share a doc_id,
    null included, count as one document. An item found at several places is given once, with its best score.
    """
    items = benchmark.select("item_id", F.array_remove(words(F.col("text")), "").alias("item")).where(F.size("item") >= SPAN)
    hits = checkpointed(
        _seeds(docs.select("doc_id", words(F.col("text")).alias("tokens")), "tokens", "place")
        .join(small_side(_seeds(items, "item", "item_place").distinct()), "seed")
        .select(F.col("doc_id").alias("hit_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    laid = (
        docs.select("doc_id", "text")
        .join(small_side(hits), F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .join(small_side(items), "item_id")
        .select("doc_id", "item_id", "item", "shift", words(F.col("text")).alias("tokens"))
    )
    score = _run_score(F.col("tokens"), F.col("item"), F.col("shift"))
    enough = F.least(F.lit(min_score), F.size("item"))
    best = laid.groupBy("doc_id", "item_id", enough.alias("enough")).agg(F.max(score).alias("score")).where(F.col("score") >= F.col("enough"))
    return best.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def without_quotations(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, unchanged, whose document quotes no benchmark item."""
    found = find_quotations(docs, benchmark, min_score)
    quoting = checkpointed(found.select(F.col("doc_id").alias("quoting")).distinct())
    return docs.join(small_side(quoting), F.col("doc_id").eqNullSafe(F.col("quoting")), "left_anti")


def quoted_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document quotes the item, with its score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_quotations(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
