"""Exact nearest vectors by inner product, with candidates ruled out by pivot distances.

Distances of all vectors to a few pivots are computed once. By the triangle inequality the distance of
a query and a candidate is at least the largest gap between their pivot distances, which limits their
inner product from above. A query takes candidates in the order of that limit and stops when no
remaining one can reach its k-th best score, so the answer is exact. Queries and candidates meet in
blocks; neither side is held whole by any task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewright.llm.rows import checkpointed

PIVOTS = 32
#: Vectors in a block of candidates and of queries, about.
BLOCK = 8192
QUERY_BLOCK = 1024
#: Candidates that a query takes at a time.
STEP = 256


def quantized(vector: Column) -> Column:
    """Each component x as floor(256 * x); null for a null or empty vector and for null or non-finite components."""
    scaled = F.transform(vector, lambda x: x.cast("double") * 256)
    bad = F.exists(scaled, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.transform(scaled, lambda x: F.floor(x)))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows.vector.to_numpy()).astype(np.int64)
    return pd.DataFrame({
        "dim": [vectors.shape[1]], "block": [rows.block.iloc[0]],
        "ids": [rows.vec_id.to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
    })


def _blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """One row for each block of vectors of equal length."""
    dealt = vectors.select("vec_id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int").alias("block"))
    return dealt.groupBy("dim", "block").applyInPandas(_pack, "dim int, block int, ids binary, vectors binary")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, vector id, score) of each query's k best vectors, ties to the smaller id; ``ids`` ascend."""
    pivots = vectors[:: max(1, len(vectors) // PIVOTS)][:PIVOTS].astype(np.float64)

    def distances(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float64)
        squares = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1)[None] - 2 * x @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    to_pivot, found = distances(vectors), []
    for q, own, row in zip(query_ids, queries, distances(queries), strict=True):
        length = float((own.astype(np.float64) ** 2).sum())
        apart = np.abs(to_pivot - row).max(axis=1)
        limit = (squares + length - apart**2) / 2 + 1e-6 * (squares + length) + 1
        order = np.argsort(-limit)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(best) == k and limit[order[at]] < best[-1]:
                break
            some = order[at : at + STEP]
            some = some[ids[some] != q]
            best_ids, best = np.append(best_ids, ids[some]), np.append(best, vectors[some] @ own)
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found.append((np.full(len(best), q), best_ids, best))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` candidates with the highest inner product.

    Both inputs have vec_id and vector (array of long). A candidate with the query's own id is passed
    over, ties go to the smaller id, and vectors of different lengths are never compared. Null vectors
    and ids take no part. A query has fewer rows if there are fewer candidates. Repeated candidate rows are
    repeated candidates; repeated query rows share one answer. Other columns are ignored.
    """
    queries, candidates = (x.where("vec_id is not null and vector is not null").select("vec_id", "vector") for x in (queries, candidates))
    queries = queries.dropDuplicates(["vec_id"])
    n_blocks = queries.count() // QUERY_BLOCK + 1
    asked = _blocks(queries, n_blocks).select(
        F.col("dim"), F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    offered = checkpointed(_blocks(candidates, candidates.count() // BLOCK + 1))
    pairs = offered.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(asked, ["dim", "asked"])

    def search(blocks):
        for frame in blocks:
            for r in frame.itertuples():
                table = lambda raw, dim=r.dim: np.frombuffer(raw, np.int64).reshape(-1, dim)
                ids = lambda raw: np.frombuffer(raw, np.int64)
                found = best_of_block(table(r.queries), ids(r.query_ids), table(r.vectors), ids(r.ids), k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = pairs.repartition("dim", "asked", "block").mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every one whose number is divisible by 50, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, 5)
