"""Language identification with error-correcting output codes over byte n-grams.

Each language has a codeword of bits, far from the others. For every bit one binary classifier tells
the languages with a 1 from those with a 0 by a text's byte trigrams; the language whose codeword
loses least against all classifiers' margins wins, and a close second flags the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.llm.rows import unit_hash
from stagewright.llm.textbytes import pieces

UNDETERMINED = "und"
N_FEATURES = 1 << 15
N_BITS = 15
#: Labelled documents of each language that the classifiers learn from, at most about so many.
DOCS_PER_LANGUAGE = 2_000
#: Losses of the two best languages closer than this share of the best one's are ambiguous.
AMBIGUOUS = 0.1
#: Margins are scaled so that an ordinary text's bits have margins of about this size.
SHARPNESS = 2.0


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # one row of +1 and -1 for each language
    weights: np.ndarray  # log odds by trigram and bit


def trigrams(data: np.ndarray) -> np.ndarray:
    """A feature number for each byte with the two before it."""
    x = data.astype(np.uint32)
    gram = x.copy()
    gram[1:] += x[:-1] << 8
    gram[2:] += x[:-2] << 16
    return ((gram * np.uint32(2654435761)) >> np.uint32(32 - 15)).astype(np.int32)


def codewords(n: int, n_bits: int = N_BITS) -> np.ndarray:
    """``n`` rows of +1 and -1, each far from the others; every column splits the languages."""
    rng = np.random.default_rng(7)
    n_bits = max(n_bits, 2 * int(np.ceil(np.log2(max(n, 2)))))
    best, best_distance = None, -1
    for _ in range(200):
        rows = np.array([rng.permutation(np.arange(n) % 2) for _ in range(n_bits)]).T * 2 - 1
        apart = (n_bits - rows @ rows.T) // 2 + np.eye(n, dtype=int) * n_bits
        if apart.min() > best_distance:
            best, best_distance = rows, apart.min()
    return best


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for piece in pieces(batch.column("text")):
            grams = trigrams(piece.data)
            for i, (a, b) in enumerate(zip(piece.offsets[:-1], piece.offsets[1:], strict=True)):
                lang = langs[piece.first + i]
                counts = np.bincount(grams[a:b], minlength=N_FEATURES)
                totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "feature": seen, "n": counts[seen]})


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from columns text and lang; rows where either is null are left out.

    A language with more than ``docs_per_language`` rows is sampled to about that many, picked by
    their text. The driver receives trigram counts by language, at most ``N_FEATURES`` for each.
    """
    known = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], np.zeros((0, N_BITS)), np.zeros((N_FEATURES, N_BITS), np.float32))
    share = F.lit(1.0)
    for lang, n in sizes.items():
        if n > docs_per_language:
            share = F.when(F.col("lang") == lang, docs_per_language / n).otherwise(share)
    sample = known.where(unit_hash(F.col("text")) < share).select(F.lower("text").alias("text"), "lang")
    counts = sample.mapInArrow(_trigram_counts, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    languages = sorted(sizes)
    table = np.zeros((len(languages), N_FEATURES))
    for row in counts.toLocalIterator():
        table[languages.index(row.lang), row.feature] = row.n
    rates = (table + 0.1) / (table.sum(axis=1, keepdims=True) + 0.1 * N_FEATURES)
    codes = codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(languages, codes, np.zeros((N_FEATURES, codes.shape[1]), np.float32))
    ones = np.stack([rates[codes[:, j] > 0].mean(axis=0) for j in range(codes.shape[1])], axis=1)
    zeros = np.stack([rates[codes[:, j] < 0].mean(axis=0) for j in range(codes.shape[1])], axis=1)
    weights = np.log(ones / zeros)
    expected = (rates @ weights) * codes
    return LanguageModel(languages, codes, (weights * SHARPNESS / np.maximum(expected.mean(axis=0), 1e-9)).astype(np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its share of the likelihood and whether it is ambiguous, for each row of margins."""
    losses = np.stack([np.exp(-np.clip(margins * code, -4, 4)).sum(axis=1) for code in model.codewords], axis=1)
    best = losses.argmin(axis=1)
    shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
    score = 1 / shares.sum(axis=1)
    if losses.shape[1] == 1:
        return best, score, np.zeros(len(best), bool)
    first, second = np.partition(losses, 1, axis=1)[:, :2].T
    return best, score, second - first < AMBIGUOUS * first


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of lang, score (0 to 1) and ambiguous for a text column.

    Whole texts are read, without case. Null text, text without any letter and everything when the
    model knows no language is ``und`` with score 0, and not ambiguous.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        n = len(texts)
        best, score, unsure = np.full(n, len(model.languages)), np.zeros(n), np.zeros(n, bool)
        for piece in pieces(texts):
            full = np.flatnonzero(np.diff(piece.offsets))
            if not len(full) or not model.languages:
                continue
            grams = trigrams(piece.data)
            starts, lengths = piece.offsets[:-1][full], np.diff(piece.offsets)[full]
            sums = np.stack([np.add.reduceat(w[grams], starts, dtype=np.float64) for w in by_bit], axis=1)
            rows = piece.first + full
            best[rows], score[rows], unsure[rows] = decode(model, sums / lengths[:, None])
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(unsure)], fields=list(kind))

    by_bit = np.ascontiguousarray(model.weights.T)
    readable = F.when(text.rlike(r"\p{L}"), F.lower(text))
    return predict(readable)


def documents_with_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
