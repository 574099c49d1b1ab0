"""Remove byte spans that an earlier document already holds, by a distributed merge of sorted suffixes.

Every string of ``SPAN`` bytes is looked up by its anchor, the ``ANCHOR`` bytes in it with the smallest hash. Equal
strings have equal anchors, so only suffixes that begin at anchors matter, and of these only those whose
anchor occurs more than once. Blocks of documents first exchange the hashes of their anchors to learn which do.
Then they send those suffixes as sorted runs, each as the length it shares with the one before and
the bytes after that. A merge puts the runs in one order, where suffixes that begin alike are neighbours. The bytes
before the anchors are sorted in the same way. Both orders together tell which strings are equal, and
each string is resolved to its smallest document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.llm.textbytes import Piece, gram_hashes, pieces

SPAN = 50
ANCHOR = 16
#: Most bytes of a string that stand before its anchor.
BEFORE = SPAN - ANCHOR
#: Text in one block, which gives one sorted run for each merge, and text whose suffixes meet in one merge, about.
RUN_BYTES = 8 << 20
MERGE_BYTES = 16 << 20
#: Text whose anchors are sought at once; the arrays for it fit a processor's cache.
PIECE_BYTES = 1 << 17
#: Places whose strings are compared with earlier documents at once.
PLACES = 1 << 16

_RUN = pa.schema([("merge", pa.int64()), ("suffixes", pa.int64()), ("places", pa.int64()), ("size", pa.int64()), ("run", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def anchors(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, anchor, first, last, hash) for each run of ``SPAN``-byte strings, by start, that share an anchor."""
    data, width = piece.data, SPAN - ANCHOR + 1
    none = np.zeros(0, np.int64)
    if len(data) < SPAN:
        return none, none, none, none, none.astype(np.uint64)
    grams = gram_hashes(data, ANCHOR)
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(piece.offsets) - 1), np.diff(piece.offsets))
    starts = np.flatnonzero(text[: len(at)] == text[SPAN - 1 :])
    if not len(starts):
        return none, none, none, none, none.astype(np.uint64)
    at, text = at[starts], text[starts]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(at)) - 1
    return text[new], at[new], starts[new], starts[last], grams[at[new]]


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """(run, place, shared, suffix) of front-coded sorted runs in order; ``shared`` with the suffix before.

    A run has, for each suffix, the length it shares with the one before it and its other bytes.
    """
    suffixes: list[bytes] = []
    places: list[tuple[int, int]] = []
    for run, (lengths, rests) in enumerate(runs):
        suffix = b""
        for shared, rest in zip(lengths, rests, strict=True):
            suffix = suffix[:shared] + rest
            suffixes.append(suffix)
        places += [(run, place) for place in range(len(rests))]
    last = b""
    for i in sorted(range(len(suffixes)), key=suffixes.__getitem__):  # finds the runs and merges them
        yield *places[i], shared_length(last, suffixes[i], 0), suffixes[i]
        last = suffixes[i]


def _contexts(piece: Piece, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A row of bytes for each anchor: the suffix, the bytes before it from the nearest on, and the length of both.

    Together they hold the strings that start at ``first`` to ``last``; each is filled up with zeros.
    """
    before, after = (at - first)[:, None], (last + SPAN - at)[:, None]
    around = np.lib.stride_tricks.sliding_window_view(np.pad(piece.data, (BEFORE, SPAN)), BEFORE + SPAN)[at]
    column = np.arange(BEFORE + SPAN)
    around = np.where((column >= BEFORE - before) & (column < BEFORE + after), around, np.uint8(0))
    return np.hstack([around[:, BEFORE:], around[:, :BEFORE][:, ::-1], after.astype(np.uint8), before.astype(np.uint8)])


def _agreement(rows: np.ndarray) -> np.ndarray:
    """How many first bytes each row of a matrix shares with the row before; none for the first row."""
    differ = np.ones((len(rows), rows.shape[1] + 1), bool)
    differ[1:, :-1] = rows[1:] != rows[:-1]
    shared = differ.argmax(axis=1)
    shared[:1] = 0
    return shared


def _run_rows(merge: np.ndarray, contexts: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(merge, suffixes, places, size, run): for each merge its contexts as a sorted, front-coded and compressed run.

    Equal contexts stand once, with all their ``places``, which are (id, print, first).
    """
    keys = np.hstack([merge.astype(">u4")[:, None].view(np.uint8), contexts])
    order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
    keys, places = keys[order], places[order]
    new = np.flatnonzero(_agreement(keys) < keys.shape[1])
    counts = np.diff(np.append(new, len(keys))).astype(np.int32)
    keys, merge = keys[new], merge[order][new]
    suffixes, befores, after, before = keys[:, 4 : 4 + SPAN], keys[:, 4 + SPAN : -2], keys[:, -2], keys[:, -1]
    merges, starts = np.unique(merge, return_index=True)
    shared = np.minimum(_agreement(suffixes), np.minimum(after, np.roll(after, 1))).astype(np.uint8)
    shared[starts] = 0
    column = np.arange(SPAN)
    rest = (column >= shared[:, None]) & (column < after[:, None])
    for m, start, stop in zip(merges.tolist(), starts, np.append(starts[1:], len(keys)), strict=True):
        own = slice(start, stop)
        held = places[new[start] : new[start] + counts[own].sum()]
        parts = [held.T, counts[own], shared[own], after[own], before[own], suffixes[own][rest[own]], befores[own][column[:BEFORE] < before[own, None]]]
        raw = b"".join(part.tobytes() for part in parts)
        yield m, int(stop - start), len(held), len(raw), pa.compress(raw, "zstd", asbytes=True)


def _read_run(n: int, n_places: int, size: int, run: bytes) -> tuple[np.ndarray, ...]:
    """(places, counts, shared, after, before, rests, befores) of a compressed run, as `_run_rows` wrote them."""
    raw, at, parts = pa.decompress(run, size, "zstd"), 0, []
    for kind, length in ((np.int64, 3 * n_places), (np.int32, n), (np.uint8, n), (np.uint8, n), (np.uint8, n)):
        parts.append(np.frombuffer(raw, kind, length, at))
        at += parts[-1].nbytes
    _, _, shared, after, before = parts
    n_rest = int(after.sum(dtype=np.int64) - shared.sum(dtype=np.int64))
    rests, befores = np.frombuffer(raw, np.uint8, n_rest, at), np.frombuffer(raw, np.uint8, int(before.sum(dtype=np.int64)), at + n_rest)
    return parts[0].reshape(3, -1), *parts[1:], rests, befores


def _smallest_ids(own: np.ndarray, shared: np.ndarray, after: np.ndarray, before: np.ndarray, befores: np.ndarray) -> np.ndarray:
    """For each suffix, in order, the smallest id that holds each of its strings, by how the string lies around the anchor.

    Column c is for strings with ``BEFORE - c`` bytes before the anchor; where there is none it has the largest number.
    ``own`` has the smallest id of each suffix, ``befores`` the bytes before it from the nearest on.
    """
    order = np.argsort(befores.view(f"S{BEFORE}").ravel(), kind="stable")
    alike = _agreement(befores[order])
    least = np.full((len(own), BEFORE + 1), np.iinfo(np.int64).max)
    kind = np.empty(len(own), np.int64)
    for column in range(BEFORE + 1):
        kind[order] = np.cumsum(alike < BEFORE - column)
        rows = np.flatnonzero((before >= BEFORE - column) & (after >= ANCHOR + column))
        if not len(rows):
            continue
        string = (np.cumsum(shared < ANCHOR + column) * (len(own) + 1) + kind)[rows]
        by_string = np.argsort(string, kind="stable")  # nearly sorted already
        string, rows = string[by_string], rows[by_string]
        new = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
        least[rows, column] = np.repeat(np.minimum.reduceat(own[rows], new), np.diff(np.append(new, len(rows))))
    return least


def _resolve(runs: pa.Table) -> pa.Table:
    read = [_read_run(*run) for run in zip(*(runs.column(c).to_pylist() for c in ("suffixes", "places", "size", "run")), strict=True)]
    places, counts, shared, after, before, rests, befores = (np.concatenate(part, axis=-1) for part in zip(*read, strict=True))
    bounds = np.append(0, np.cumsum(after.astype(np.int64) - shared))
    raw = rests.tobytes()
    cut = [raw[a:z] for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    begin = np.append(0, np.cumsum([len(run[1]) for run in read]))
    lists = [(shared[a:z].tolist(), cut[a:z]) for a, z in zip(begin[:-1], begin[1:], strict=True)]
    merged = np.fromiter(((run, place, same) for run, place, same, _ in merge_runs(lists)), np.dtype((np.int64, 3)), len(cut))
    order = begin[merged[:, 0]] + merged[:, 1]

    padded = np.zeros((len(cut), BEFORE), np.uint8)
    padded[np.arange(BEFORE) < before[:, None]] = befores
    own = np.minimum.reduceat(places[0], np.cumsum(counts) - counts)
    least = np.empty((len(cut), BEFORE + 1), np.int64)
    least[order] = _smallest_ids(own[order], merged[:, 2], after[order], before[order], padded[order])

    suffix, found = np.repeat(np.arange(len(cut)), counts), []
    for at in range(0, len(suffix), PLACES):
        (ids, prints, firsts), row = places[:, at : at + PLACES], suffix[at : at + PLACES]
        known = np.zeros((len(row), BEFORE + 3), np.int8)
        known[:, 1:-1] = least[row] < ids[:, None]
        change = np.diff(known, axis=1)
        (place, start), (_, stop) = np.nonzero(change > 0), np.nonzero(change < 0)
        zero = firsts[place] + before[row[place]] - BEFORE
        found.append((ids[place], prints[place], zero + start, zero + stop - 1 + SPAN))
    return pa.table(dict(zip(("doc_id", "print", "start", "stop"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` stand in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def repeated_anchors(blocks: DataFrame, n_merges: int) -> DataFrame:
    """(block, hashes): for each block of ``blocks`` its anchors that also occur elsewhere, as packed 64-bit hashes."""

    def listed(block: tuple, docs: pa.Table) -> pa.Table:
        docs = docs.filter(pc.is_valid(docs.column("doc_id")))
        grams = np.concatenate([np.zeros(0, np.uint64)] + [anchors(piece)[4] for piece in pieces(docs.column("text"), PIECE_BYTES)])
        grams, counts = np.unique(grams, return_counts=True)
        order = np.argsort(grams % np.uint64(n_merges), kind="stable")
        grams, single = grams[order], counts[order] == 1
        merge, starts = np.unique(grams % np.uint64(n_merges), return_index=True)
        own = [slice(a, z) for a, z in zip(starts, np.append(starts[1:], len(grams)), strict=True)] if len(grams) else []
        rows = [(m, grams[x][single[x]].tobytes(), grams[x][~single[x]].tobytes()) for m, x in zip(merge.tolist(), own, strict=True)]
        merges, once, often = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"block": pa.array([block[0].as_py()] * len(rows), pa.int64()), "merge": pa.array(merges, pa.int64()), "once": pa.array(once, pa.binary()), "often": pa.array(often, pa.binary())})

    def shared(lists: pa.Table) -> pa.Table:
        grams, counts = np.unique(np.concatenate([_numbers(lists.column("once")), np.repeat(_numbers(lists.column("often")), 2)]), return_counts=True)
        repeated = grams[counts > 1]
        once = [np.frombuffer(x, np.uint64) for x in lists.column("once").to_pylist()]
        own = [x[_among(x, repeated)].tobytes() + y for x, y in zip(once, lists.column("often").to_pylist(), strict=True)]
        return pa.table({"block": lists.column("block"), "hashes": pa.array(own, pa.binary())})

    lists = blocks.groupBy("block").applyInArrow(listed, "block long, merge long, once binary, often binary")
    return lists.groupBy("merge").applyInArrow(shared, "block long, hashes binary")


def repeated_spans(blocks: DataFrame, n_merges: int) -> DataFrame:
    """(doc_id, print, start, stop): byte ranges of ``blocks`` (block, doc_id, text, print) that a smaller doc_id holds too."""

    def runs(docs: pa.Table, lists: pa.Table) -> pa.Table:
        docs = docs.filter(pc.is_valid(docs.column("doc_id")))
        wanted = np.sort(_numbers(lists.column("hashes")))
        ids, prints = docs.column("doc_id").to_numpy(), docs.column("print").to_numpy()
        found = []
        for piece in pieces(docs.column("text"), PIECE_BYTES) if len(wanted) else ():
            text, at, first, last, gram = anchors(piece)
            keep = _among(gram, wanted)
            text, at, first, last, gram = (x[keep] for x in (text, at, first, last, gram))
            own = text + piece.first
            places = np.stack([ids[own], prints[own], first - piece.offsets[text]], axis=1)
            found.append((gram % np.uint64(n_merges), _contexts(piece, at, first, last), places))
        rows = list(_run_rows(*map(np.concatenate, zip(*found, strict=True)))) if found else []
        return pa.table([pa.array(c, f.type) for c, f in zip(list(zip(*rows, strict=True)) or [()] * len(_RUN), _RUN, strict=True)], schema=_RUN)

    sent = blocks.groupBy("block").cogroup(repeated_anchors(blocks, n_merges).groupBy("block")).applyInArrow(runs, "merge long, suffixes long, places long, size long, run binary")
    return sent.groupBy("merge").applyInArrow(_resolve, "doc_id long, print long, start long, stop long")


def _cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """The documents of a block without their spans: sizes and a digest of what is left."""
    own: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for doc, mark, start, stop in zip(*(spans.column(c).to_pylist() for c in ("doc_id", "print", "start", "stop")), strict=True):
        own.setdefault((doc, mark), []).append((start, stop))
    rows = []
    for doc, mark, text in zip(*(docs.column(c).to_pylist() for c in ("doc_id", "print", "text")), strict=True):
        raw, kept, at, n_spans, removed = (text or "").encode(), hashlib.sha256(), 0, 0, 0
        for start, stop in sorted(own.get((doc, mark), ())):
            if start > at or not n_spans:
                kept.update(raw[at:start])
                at, n_spans = start, n_spans + 1
            removed += max(stop - at, 0)
            at = max(at, stop)
        kept.update(raw[at:])
        rows.append((doc, len(raw), removed, n_spans, kept.hexdigest()))
    columns = list(zip(*rows, strict=True)) or [()] * len(_KEPT)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _KEPT, strict=True)], schema=_KEPT)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs`` (doc_id long, text).

    A byte goes when a string of 50 bytes around it also starts in a document with a smaller doc_id, judged on the
    whole input. Spans never cross documents. Null text is empty. Rows without a doc_id keep their text
    and take none from others; rows that share one do not take from each other. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "print"), F.lit(size // RUN_BYTES + 1)).alias("block")
    blocks = docs.select("doc_id", "text", F.xxhash64("text").alias("print")).select("doc_id", "text", "print", block)
    spans = repeated_spans(blocks, size // MERGE_BYTES + 1).select("*", block)
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without spans that an earlier one holds."""
    return remove_repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
