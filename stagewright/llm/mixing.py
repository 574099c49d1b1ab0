"""Mix document sources to flattened weights (temperature mixing).

Each source's share of tokens is raised to an exponent between 0 (all sources equal) and 1 (as
they are) and normalised. The exponent is bisected to the most even mix that keeps to a limit on
entropy or on repetition. Each source then fills its token budget with whole epochs, every one a
fresh permutation of the source dealt in blocks, and a last epoch that stops where the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewright.llm.rows import checkpointed, packed, small_side, unit_hash, unpacked, word_count

_HALVINGS = 4


def _measures(shares: DataFrame, exponents: list[float], budget: float | None) -> list[tuple[float, float]]:
    """(entropy in nats, most repeats of a source) for each exponent, in one aggregation."""
    x, columns = F.col("share"), []
    for k, a in enumerate(exponents):
        w = F.pow(x, F.lit(a))
        columns += [F.sum(w).alias(f"z{k}"), F.sum(w * F.log(x) * a).alias(f"l{k}"), F.max(w / x).alias(f"r{k}")]
    row = shares.agg(F.max("tokens").alias("largest"), *columns).first()
    out = []
    for k in range(len(exponents)):
        z = row[f"z{k}"]
        scale = 1.0 if budget is None else budget / (z * row.largest)
        out.append((math.log(z) - row[f"l{k}"] / z, row[f"r{k}"] * scale))
    return out


def mixing_exponent(
    shares: DataFrame, max_repeats: float | None, max_entropy: float | None, budget: float | None
) -> float:
    """The smallest exponent in [0, 1] whose mix keeps to the limits; 1 where none does.

    Both measures fall as the exponent grows. Each pass over the sources answers the midpoints of
    several successive halvings at once.
    """

    def keeps(measure: tuple[float, float]) -> bool:
        return (max_entropy is None or measure[0] <= max_entropy) and (
            max_repeats is None or measure[1] <= max_repeats
        )

    if keeps(_measures(shares, [0.0], budget)[0]):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(6):
        parts = 1 << _HALVINGS
        points = [low + (high - low) * i / parts for i in range(1, parts)]
        fits = [keeps(m) for m in _measures(shares, points, budget)]
        at = fits.index(True) if True in fits else len(points)
        edges = [low, *points, high]
        low, high = edges[at], edges[at + 1]
    return high


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    tokens: Column | None = None,
    identity: Column | None = None,
    max_repeats: float | None = 2.0,
    max_entropy: float | None = None,
    budget: float | None = None,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Rows of ``docs``, repeated or left out so that sources have the mixed weights.

    Added columns: ``epoch`` (int, which pass over the source), ``block`` (long, in that pass) and
    ``mix_position`` (double from 0 to about 1): read in this order, any stretch of the mix has the target
    weights. Without a ``budget`` in tokens the mix is just large enough to hold every document at
    least once, and the largest source appears once. A null source is a source of its own. Rows
    without tokens weigh nothing and follow their source; a source without any token is kept once.
    Repeated rows are mixed like others. An empty table gives an empty table; input columns named
    like the added ones are replaced.
    """
    tokens = word_count(F.col("text")) if tokens is None else tokens
    identity = F.xxhash64("doc_id", "text") if identity is None else identity
    rows = docs.select(
        packed(docs), F.col(source).alias("source"), tokens.alias("tokens"), identity.alias("identity")
    )
    sources = checkpointed(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    largest = sources.agg(F.max("tokens")).first()[0]
    shares = sources.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(max(largest or 0, 1)))
    exponent, scale = 1.0, 1.0
    if largest:
        exponent = mixing_exponent(shares, max_repeats, max_entropy, budget)
        if budget is not None:
            scale = budget / (shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] * largest)
    repeats = F.pow("share", F.lit(exponent - 1.0)) * F.lit(scale)
    plan = sources.join(shares.select(F.col("source").alias("s"), "share"), F.col("source").eqNullSafe(F.col("s")), "left")
    plan = plan.select(
        F.col("source").alias("s"),
        F.coalesce(F.round(repeats, 9), F.lit(1.0)).alias("repeats"),
        F.ceil((F.col("tokens") + 1) / block_tokens).alias("n_blocks"),
    )
    plan = small_side(plan)
    last = F.floor("repeats").cast("int")
    block = F.pmod(F.xxhash64("identity", "epoch"), F.col("n_blocks"))

    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    sums = (
        planned.where(F.col("repeats") > last)
        .select("source", "tokens", "n_blocks", "repeats", last.alias("epoch"), "identity")
        .groupBy("source", "repeats", "n_blocks", block.alias("block"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    by_source = Window.partitionBy("source")
    room = (F.col("repeats") - F.floor("repeats")) * F.sum("tokens").over(by_source)
    upto = F.sum("tokens").over(by_source.orderBy("block"))
    cuts = (
        sums.select("source", "block", "tokens", room.alias("room"), upto.alias("upto"))
        .groupBy(F.col("source").alias("s"))
        .agg(F.sum(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("room") - F.col("upto") + F.col("tokens")) / F.greatest("tokens", F.lit(1))))).alias("cut"))
    )
    mixed = (
        planned.join(small_side(cuts), F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
        .withColumn("block", block)
        .withColumn("at", F.col("block") + unit_hash(F.col("identity"), F.col("epoch"), F.lit("place")))
        .where((F.col("epoch") < last) | (F.col("at") < F.coalesce("cut", F.lit(0.0))))
    )
    return unpacked(
        mixed, docs.columns, epoch=F.col("epoch"), block=F.col("block"),
        mix_position=(F.col("epoch") + F.col("at") / F.col("n_blocks")) / F.col("repeats"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed as evenly over sources as at most two passes over any source allow."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("n_tokens")
    )
    return mix_sources(docs, tokens=F.col("n_tokens"), identity=F.xxhash64("doc_id"))
