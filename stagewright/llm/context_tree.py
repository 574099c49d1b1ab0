"""Score texts with a context-tree weighted byte model, next to a word-frequency baseline.

A byte is eight binary choices. Each choice has a tree of contexts, the bytes before it up to
``DEPTH``; every node estimates the bit by Krichevsky-Trofimov counts, and context-tree weighting mixes
the estimates of all depths by how well each has coded the training texts; a context that they never
hold adds nothing, and the mix ends with the longest one known. Counts are gathered from the
whole corpus. Texts are scored in chunks that receive only the words and contexts they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewright.llm.rows import checkpointed
from stagewright.llm.textbytes import Piece, lower, pieces, word_hashes

#: With the byte itself, seven bytes fit into a positive 64-bit key.
DEPTH = 6
#: Stands before and after each text; UTF-8 never holds this byte.
EDGE = 0xFF
CHUNK_BYTES = 32 << 20
_END = np.int64(-1)
_LOG_HALF = np.log(0.5)


def contexts(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end a number made of it and the ``DEPTH`` bytes before; where texts begin."""
    n_texts, gap = len(piece.offsets) - 1, DEPTH + 1
    lengths = np.diff(piece.offsets)
    starts = piece.offsets[:-1] + gap * np.arange(n_texts)
    wide = np.full(len(piece.data) + gap * n_texts, EDGE, np.uint8)
    text_of = np.repeat(np.arange(n_texts), lengths)
    wide[np.arange(len(piece.data)) + gap * text_of + DEPTH] = lower(piece.data)
    keys = np.zeros(len(wide), np.int64)
    for back in range(DEPTH + 1):
        keys[back:] += wide[: len(wide) - back].astype(np.int64) << (8 * back)
    real = np.ones(len(wide), bool)
    for k in range(DEPTH):
        real[starts + k] = False
    return keys[real], piece.offsets[:-1] + np.arange(n_texts)


def words(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of all texts (negative numbers, so that they differ from contexts) and where each text's begin."""
    hashes, first = word_hashes(lower(piece.data), piece.offsets)
    return np.minimum((hashes | np.uint64(1 << 63)).view(np.int64), _END - 1), first


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts, sorted, and their summed counts; sorted parts are merged."""
    keys, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.append(np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how many of each are from texts to learn from."""
    return _summed([(keys, learned)])


def _packed(numbers: np.ndarray) -> bytes:
    """How many 64-bit numbers, then their lowest bytes, the next ones and so on, compressed; those of small numbers are mostly zero."""
    raw = numbers.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(raw: bytes) -> np.ndarray:
    n = int.from_bytes(raw[:8], "little")
    return np.frombuffer(pa.decompress(raw[8:], 8 * n, "zstd"), np.uint8).reshape(8, n).T.copy().view("<i8").ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return _packed(np.diff(keys, prepend=0))


def _unpacked_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(raw))


def _chunk_contexts(chunk: pa.Table) -> pa.Table:
    """Every byte and context of a chunk, and how many of each are from texts to learn from, by last context byte."""
    learn, parts = chunk.column("learn").to_numpy(), []
    for piece in pieces(chunk.column("text")):
        keys, first = contexts(piece)
        own = learn[piece.first : piece.first + len(first)]
        marked = np.sort(keys << 1 | np.repeat(own, np.diff(np.append(first, len(keys)))))
        start = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
        parts.append((marked[start] >> 1, np.add.reduceat(marked & 1, start)))
        if len(parts) > 15:
            parts = [_summed(parts)]
    keys, n = _summed(parts)
    last = keys >> 8 & 0xFF
    order = np.argsort(last, kind="stable")
    lasts, start = np.unique(last[order], return_index=True)
    own = np.split(order, start[1:])
    return pa.table({
        "chunk": np.full(len(lasts), chunk.column("chunk")[0].as_py()), "last": lasts,
        "keys": pa.array([_packed_keys(keys[x]) for x in own], pa.binary()), "n": pa.array([_packed(n[x]) for x in own], pa.binary()),
    })


def _all_contexts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all chunks, sorted, and their counts."""
    parts = []
    for keys, n in zip(group.column("keys"), group.column("n"), strict=True):
        parts.append((_unpacked_keys(keys.as_py()), _unpacked(n.as_py())))
        if len(parts) > 3:
            parts = [_summed(parts)]
    return _summed(parts)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y, small = x + 8.0, np.zeros(len(x))
    for k in range(8):
        small += np.log(x + k)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - small


#: Of 1/2, 1, 3/2 and so on; most nodes have small counts.
_LOG_GAMMA = _log_gamma(np.arange(1, 2049) / 2)


def _log_gamma_of_half(n: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function at ``n`` / 2, for whole ``n`` from 1."""
    out, large = _LOG_GAMMA[np.minimum(n, len(_LOG_GAMMA)) - 1], n > len(_LOG_GAMMA)
    out[large] = _log_gamma(n[large] / 2)
    return out


def _log_kt(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to ``a`` zeros and ``b`` ones."""
    return _log_gamma_of_half(2 * a + 1) + _log_gamma_of_half(2 * b + 1) - np.log(np.pi) - _log_gamma_of_half(2 * (a + b) + 2)


def _bit_trees(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """For each of the eight bits, the nodes of each depth from ``DEPTH`` to 1: each key's row, bit prefixes, counts and log weights.

    ``keys`` are distinct and sorted. Keys cut to a depth are sorted once; a node of any bit is then a run of them.
    """
    cut, up, depths = keys, np.arange(len(keys), dtype=np.int32), []
    row_of = up
    for depth in range(DEPTH, 0, -1):
        if depth < DEPTH:
            cut, up = np.unique(cut & ((1 << (8 * depth + 8)) - 1), return_inverse=True)
            n, up = np.bincount(up, n, len(cut)).astype(np.int64), up.astype(np.int32)
            row_of = up[row_of]
        depths.append((cut, n, up, row_of))
    for j in range(8):
        levels, below = [], None
        for cut, n, up, row_of in depths:
            node = cut >> (8 - j)
            new = np.concatenate([[True], node[1:] != node[:-1]])
            first, node = np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - 1
            ones = np.add.reduceat(n * ((cut >> (7 - j)) & 1), first)
            zeros = np.add.reduceat(n, first) - ones
            own = _log_kt(zeros, ones)
            weighted = own
            if below is not None:
                child_first, child = below
                weighted = np.logaddexp(_LOG_HALF + own, _LOG_HALF + np.bincount(node[up[child_first]], child, len(first)))
            levels.append((node[row_of], (1 << j) | ((cut[first] & 0xFF) >> (8 - j)), zeros, ones, own, weighted))
            below = first, weighted
        yield (keys >> (7 - j)) & 1, levels


def _roots(group: pa.Table) -> pa.Table:
    """What the trees of one last byte add to the empty context, by bit prefix."""
    tops = [levels[-1][1:] for _, levels in _bit_trees(*_all_contexts(group))]
    prefix, zeros, ones, _, weighted = (np.concatenate(x) for x in zip(*tops, strict=True))
    return pa.table({"prefix": prefix, "zeros": zeros, "ones": ones, "weighted": weighted})


def _code_lengths(keys: np.ndarray, n: np.ndarray, root: np.ndarray) -> np.ndarray:
    """log10 probability of each byte after its context; ``root``: weight, zeros and ones of the empty context by prefix."""
    total = np.zeros(len(keys))
    for bit, levels in _bit_trees(keys, n):
        p = np.full(len(keys), np.nan)  # of a one
        for rows, _, zeros, ones, own, weighted in levels:
            seen = zeros + ones
            here = np.where(seen > 0, (ones + 0.5) / (seen + 1.0), np.nan)[rows]
            share = np.exp(_LOG_HALF + own - weighted)[rows]
            p = np.where(np.isnan(p), here, share * here + (1 - share) * p)
        rows, prefix, *_ = levels[-1]
        share, zeros, ones = root[:, prefix[rows]]
        here = (ones + 0.5) / (zeros + ones + 1.0)
        p = np.where(np.isnan(p), here, share * here + (1 - share) * p)
        total += np.log10(np.where(bit, p, 1 - p))
    return total


def byte_model(chunked: DataFrame) -> DataFrame:
    """(chunk, keys, values): log10 probability of each byte after its context, for every one that a chunk holds.

    ``chunked`` has chunk, text and learn; only rows with ``learn`` count.
    """
    # one query, so that texts and contexts are exchanged once for all that read them
    held = chunked.groupBy("chunk").applyInArrow(_chunk_contexts, "chunk long, last long, keys binary, n binary").repartition("last")
    tops = held.groupBy("last").applyInArrow(_roots, "prefix long, zeros long, ones long, weighted double")
    sums = tops.groupBy("prefix").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")])
    roots = sums.agg(F.collect_list(F.struct("prefix", "zeros", "ones", "weighted"))).scalar()

    def answers(group: pa.Table) -> pa.Table:
        root = np.zeros((3, 256))
        for prefix, zeros, ones, weighted in (r.values() for r in group.column("roots")[0].as_py()):
            own = _log_kt(np.array([zeros]), np.array([ones]))[0]
            root[:, prefix] = np.exp(own - np.logaddexp(own, weighted)), zeros, ones
        keys, n = _all_contexts(group)
        values = _code_lengths(keys, n, root)
        own = [_packed(values[np.searchsorted(keys, _unpacked_keys(k.as_py()))].view("<i8")) for k in group.column("keys")]
        return pa.table({"chunk": group.column("chunk"), "keys": group.column("keys"), "values": pa.array(own, pa.binary())})

    return held.withColumn("roots", roots).groupBy("last").applyInArrow(answers, "chunk long, keys binary, values binary")


def _chunk_words(chunk: pa.Table) -> pa.Table:
    """Every word of a chunk, with its count in texts to learn from."""
    learn, parts = chunk.column("learn").to_numpy(), []
    for piece in pieces(chunk.column("text")):
        keys, first = words(piece)
        own = learn[piece.first : piece.first + len(first) - 1]
        parts.append(_counted(keys, np.repeat(own, np.diff(first))))
        if len(parts) > 15:
            parts = [_summed(parts)]
    parts.append((np.array([_END]), np.array([learn.sum()])))
    keys, n = _summed(parts)
    return pa.table({"chunk": np.full(len(keys), chunk.column("chunk")[0].as_py()), "key": keys, "n": n})


def _scores(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a chunk's texts; the chunk's first text also carries how many distinct learned words the chunk answers for."""
    of_words, of_bytes = answers.filter(pc.is_valid(answers.column("key"))), answers.filter(pc.is_valid(answers.column("keys")))
    order = np.argsort(of_words.column("key").to_numpy())
    keys, counts = (of_words.column(c).to_numpy()[order] for c in ("key", "n"))
    none = [np.zeros(0, np.int64)]
    known = np.concatenate(none + [_unpacked_keys(k.as_py()) for k in of_bytes.column("keys")])
    order = np.argsort(known)
    known, values = known[order], np.concatenate(none + [_unpacked(v.as_py()).view("<f8") for v in of_bytes.column("values")])[order]
    size = len(chunk)
    out = {"n_tokens": np.ones(size, np.int64), "n_known": np.zeros(size, np.int64), "raw": np.zeros(size), "score": np.zeros(size)}
    n_end = counts[np.searchsorted(keys, _END)] if size else 0
    for piece in pieces(chunk.column("text")):
        rows = slice(piece.first, piece.first + len(piece.offsets) - 1)
        own, first = words(piece)
        c = counts[np.searchsorted(keys, own)]
        for name, each in (("n_tokens", np.ones(len(c), np.int64)), ("n_known", (c > 0).astype(np.int64)), ("raw", np.log10(c + 0.5))):
            sums = np.concatenate([[0], np.cumsum(each)])
            out[name][rows] += (sums[first[1:]] - sums[first[:-1]]).astype(out[name].dtype)
        own, first = contexts(piece)
        order = np.argsort(own)
        start = np.flatnonzero(np.diff(own[order], prepend=-1))
        each = np.empty(len(own))
        each[order] = np.repeat(values[np.searchsorted(known, own[order[start]])], np.diff(start, append=len(own)))
        out["score"][rows] = np.add.reduceat(each, first)
    out["n_known"] += int(n_end > 0)
    out["raw"] += np.log10(n_end + 0.5)
    types = np.zeros(size, np.int64)
    types[:1] = int(of_words.column("types").to_numpy().sum())
    return pa.table({"doc_id": chunk.column("doc_id"), "learn": chunk.column("learn"), **out, "types": types})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Word counts, baseline and context-tree scores of every row of ``docs`` (doc_id, text).

    The models learn from rows where ``learn`` is true. A-Z count as lower case. Columns: doc_id, learn, n_tokens
    (words plus one end), n_known (tokens that were learned), train_tokens, base_score (sum of the tokens' smoothed log10
    frequencies) and score (log10 probability of the text and its end under the byte model). Null text is
    empty. With nothing to learn from, every bit has probability one half. Repeated rows and ids are scored like any others.
    """
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).cast("int").alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1)))
    same = Window.partitionBy("key")
    answers = (
        chunked.groupBy("chunk").applyInArrow(_chunk_words, "chunk long, key long, n long")
        .select("chunk", "key", F.sum("n").over(same).alias("n"), (F.col("chunk") == F.min("chunk").over(same)).alias("first"))
        .select("chunk", "key", "n", (F.col("first") & (F.col("key") < 0) & (F.col("n") > 0)).cast("long").alias("types"))
        .unionByName(byte_model(chunked), allowMissingColumns=True)
    )
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scores, "doc_id long, learn int, n_tokens long, n_known long, raw double, score double, types long"
    )
    scored = checkpointed(scored)
    tokens, types = scored.agg(
        F.coalesce(F.sum(F.col("n_tokens") * F.col("learn")), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))
    ).first()
    base = F.col("raw") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (types + 1)))
    return scored.select(
        "doc_id", (F.col("learn") == 1).alias("learn"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
