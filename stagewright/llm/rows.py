"""Small helpers shared by the corpus operators: whole-row packing, checkpoints, stable pseudo-random numbers."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables up to this many narrow rows are copied to every task; larger ones are joined by shuffle.
BROADCAST_ROWS = 300_000

WORD = r"[^\x20\x09-\x0D]+"


def packed(df: DataFrame) -> Column:
    """Every column of ``df`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row")


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The packed columns again, followed by ``added``; an input column of the same name gives way."""
    taken = {name.lower() for name in added}
    kept = [F.col("row")[c].alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])


def unit_hash(*columns: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def word_count(text: Column) -> Column:
    """Number of words between spaces and ASCII control whitespace; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which driver and executors share.

    Only a local session without one gets a temporary folder; a cluster must name its own.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that lost executors cost no rework."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if a count of its rows allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
