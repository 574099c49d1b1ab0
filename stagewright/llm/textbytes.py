"""Texts of an Arrow column as byte arrays, and vectorised hashes of their words.

Words are runs of bytes other than space and ASCII control whitespace, with A-Z in lower case. A
column is cut into pieces of a few megabytes, so working memory does not follow batch size; a
longer text is a piece of its own and never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Piece(NamedTuple):
    first: int  # row number of the first text
    data: np.ndarray  # the texts' bytes, end to end
    offsets: np.ndarray  # where each text starts, and the end of the last


def pieces(texts: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Consecutive rows of a string column, about ``size`` bytes each; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Piece(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def lower(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; tables of ordinary pieces are kept."""
    if base in _POWERS and len(_POWERS[base]) >= n:
        return _POWERS[base]
    table = np.full(max(n, 2 * PIECE_BYTES), base, dtype=np.uint64)
    table[0] = 1
    table = np.multiply.accumulate(table)
    if n <= 2 * PIECE_BYTES:
        _POWERS[base] = table
    return table


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of lower-case ``data``, and the first word's index for each text.

    The second array has one entry more than there are texts. Words never run across texts.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    starts = offsets[(offsets > 0) & (offsets < n)]
    begins[starts] = solid[starts]
    ends[starts - 1] = solid[starts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:n], out=sums[1:])
    hashes = (sums[end] - sums[begin]) * _powers(_INVERSE, n)[begin]
    return mix(hashes + (end - begin).astype(np.uint64)), np.searchsorted(begin, offsets)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` bytes in ``data``, by where it starts."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:n], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(_INVERSE, n)[: n - size + 1])
