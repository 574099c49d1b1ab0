"""Equi-joins that must emit every pair, with the work of a key in proportion to its pairs.

A key with many rows on both sides makes the product of the two counts. ``pairs_join`` counts these products
first and gives each key buckets by its share of all pairs. A key with several buckets has the rows of its larger
side dealt over them by a hash of the whole row (the same for a retried task) and the rows of the
other side copied to each, so every pair is made exactly once. Shares add up to one, so fewer than
``parts`` keys can have more than one bucket: the broadcast list of them is bounded without a cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
_BUCKETS = "_buckets"
_LEFT_LARGER = "_left_larger"


def key_buckets(left_keys: DataFrame, right_keys: DataFrame, key: str, parts: int) -> DataFrame:
    """Keys that hold more than one of ``parts`` equal shares of all pairs, with their number of buckets."""
    count = lambda df, name: df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name))
    both = count(left_keys, "_nl").join(count(right_keys, "_nr"), key)
    both = both.withColumn("_pairs", F.col("_nl").cast("double") * F.col("_nr"))
    total = both.agg(F.sum("_pairs")).scalar()
    buckets = F.ceil(F.col("_pairs") * parts / total).cast("int")
    return both.select(key, buckets.alias(_BUCKETS), (F.col("_nl") > F.col("_nr")).alias(_LEFT_LARGER)).where(
        F.col(_BUCKETS) > 1
    )


def _salted(df: DataFrame, split: DataFrame, key: str, larger: Column) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salts = (
        F.when(F.col(_BUCKETS).isNull(), F.array(F.lit(0)))
        .when(larger, F.array(F.pmod(row_hash, F.col(_BUCKETS)).cast("int")))
        .otherwise(F.sequence(F.lit(0), F.col(_BUCKETS) - 1))
    )
    return df.join(split, key, "left").withColumn(_SALT, F.explode(salts)).drop(_BUCKETS, _LEFT_LARGER)


def pairs_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_keys: DataFrame | None = None,
    left_keys: DataFrame | None = None,
    parts: int = 1024,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``key``, keys with many pairs split over tasks.

    ``left_keys`` / ``right_keys`` (default: the sides themselves) are where key frequencies
    are counted; pass a cheap source of the same keys, such as the raw table's key column, to
    avoid recomputing an expensive side. The result has the columns of ``left`` and ``right``
    (``key`` once).
    """
    counted_left, counted_right = (left if left_keys is None else left_keys).select(key), (right if right_keys is None else right_keys).select(key)
    split = F.broadcast(key_buckets(counted_left, counted_right, key, parts))
    salted_left = _salted(left, split, key, F.col(_LEFT_LARGER))
    salted_right = _salted(right, split, key, ~F.col(_LEFT_LARGER))
    return salted_left.join(salted_right, [key, _SALT], "inner").drop(_SALT)
