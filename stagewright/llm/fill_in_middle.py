"""Turn documents into fill-in-the-middle samples, cut between words.

A unit is a run of ASCII letters or any other single character. To find the n-th unit of a text without
walking through it, its UTF-8 bytes are read eight at a time as 64-bit words. Arithmetic on a word marks every byte
that ends a unit, a bit count for each word and their running total lead to the word that holds the n-th mark,
and a multiplication finds the mark within the word.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewright.llm.rows import packed, unpacked
from stagewright.llm.textbytes import pieces


class Marks(NamedTuple):
    """What stands before each part of a sample."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


PLAIN, PSM, SPM = "plain", "psm", "spm"

_EACH = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_BYTE, _TOP = np.uint64(8), np.uint64(56)


def _following(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    moved = marks >> _BYTE
    moved[:-1] |= marks[1:] << _TOP
    return moved


class Places:
    """Marked bytes of a byte string: how many stand before a place, and where the n-th one is."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)))

    def count(self, place: np.ndarray) -> np.ndarray:
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        lower = (np.uint64(1) << (byte * _BYTE)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & lower)

    def end(self, nth: np.ndarray) -> np.ndarray:
        """The place behind the n-th mark, counted from 1; behind the 0-th is 0."""
        word = np.maximum(np.searchsorted(self.before, nth, "left") - 1, 0)
        wanted = np.maximum(nth - self.before[word], 0).astype(np.uint64)
        running = (self.marks[word] >> np.uint64(7)) * _EACH
        reached = ((running | _HIGH) - wanted * _EACH) & _HIGH
        return np.where(nth > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def unit_places(data: np.ndarray, offsets: np.ndarray) -> tuple[Places, Places]:
    """The bytes that end a unit and those that begin a character; units never run across texts."""
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[: len(data)] = data
    x = padded.view("<u8")
    folded = (x | (_EACH * np.uint64(0x20))) & ~_HIGH
    letter = (folded + _EACH * np.uint64(0x80 - ord("a"))) & ~(folded + _EACH * np.uint64(0x80 - ord("z") - 1)) & ~x & _HIGH
    inner = x & ~(x << np.uint64(1)) & _HIGH
    ends = ~_following(inner) & ~(letter & _following(letter)) & _HIGH
    starts = ~inner & _HIGH
    ends.view(np.uint8)[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80
    ends.view(np.uint8)[len(data) :] = 0
    starts.view(np.uint8)[len(data) :] = 0
    return Places(ends), Places(starts)


def _sampler(marks: Marks):
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    @F.arrow_udf("struct<n_units:long,prefix_chars:long,middle_chars:long,sample:string>")
    def sample(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        forms, one, other = forms.to_pylist(), one.to_numpy(), other.to_numpy()
        units, prefixes, middles = (np.zeros(len(texts), np.int64) for _ in range(3))
        out: list[bytes] = []
        for piece in pieces(texts):
            ends, starts = unit_places(piece.data, piece.offsets)
            rows = slice(piece.first, piece.first + len(piece.offsets) - 1)
            begin, end = piece.offsets[:-1], piece.offsets[1:]
            earlier = ends.count(begin)
            n = ends.count(end) - earlier
            cuts = np.sort([one[rows] % (n + 1), other[rows] % (n + 1)], axis=0)
            first, second = (np.maximum(ends.end(earlier + cut), begin) for cut in cuts)
            units[rows] = n
            prefixes[rows] = starts.count(first) - starts.count(begin)
            middles[rows] = starts.count(second) - starts.count(first)
            data = piece.data.tobytes()
            for form, a, b, c, d in zip(forms[rows], begin.tolist(), first.tolist(), second.tolist(), end.tolist(), strict=True):
                if form == PLAIN:
                    out.append(data[a:d])
                elif form == PSM:
                    out.append(b"".join((before_prefix, data[a:b], before_suffix, data[c:d], before_middle, data[b:c])))
                else:
                    out.append(b"".join((before_suffix, data[c:d], before_prefix, data[a:b], before_middle, data[b:c])))
        plain = np.array([form == PLAIN for form in forms], bool)
        fields = {
            "n_units": pa.array(units), "prefix_chars": pa.array(prefixes, mask=plain),
            "middle_chars": pa.array(middles, mask=plain), "sample": pa.array(out, pa.binary()).cast(pa.string()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    return sample


def _draws(seed: int, key: Column) -> list[Column]:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _any_mark(marks: Marks) -> str:
    if len(set(marks)) < 3 or any(mark == "" or mark[0] in other[1:] for mark in marks for other in marks):
        raise ValueError("marks must differ, and the first character of a mark must not occur within any mark")
    return "|".join(re.escape(mark) for mark in marks)


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1,
    plain_percent: int = 10, spm_percent: int = 20, marks: Marks = Marks(),
) -> DataFrame:
    """``docs`` with a sample of each row's whole text, cut into prefix, middle and suffix at unit ends.

    Columns added (an input column of the same name gives way): ``form``, ``n_units``, ``prefix_chars``,
    ``middle_chars`` and ``sample``. The forms are psm (prefix, suffix, middle), spm (suffix, prefix, middle; that
    percentage of the cut ones) and plain (the text itself, without part lengths). Forms and cuts depend only on
    ``seed`` and the row's ``key``, so rows that share a key are cut alike; a null key counts as empty text.

    Null and empty texts give an empty plain sample. A text that holds a mark stays plain, so that
    ``restored`` is always exact. Very long texts are processed whole, one at a time. An empty table gives an empty one.
    """
    held = _any_mark(marks)
    first, second, plain, order = _draws(seed, F.col("row")[key])
    content = F.coalesce(F.col("row")[text], F.lit(""))
    form = (
        F.when((content == "") | content.rlike(held) | (plain % 100 >= 100 - plain_percent), PLAIN)
        .when(order % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    rows = docs.select(packed(docs)).select("row", form.alias("form"), content.alias("content"), first.alias("one"), second.alias("other"))
    made = rows.select("row", "form", _sampler(marks)("content", "form", "one", "other").alias("made"))
    columns = {name: F.col("made")[name] for name in ("n_units", "prefix_chars", "middle_chars", "sample")}
    return unpacked(made, docs.columns, form=F.col("form"), **columns)


def restored(sample: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that a sample was made from."""
    parts = F.split(sample, _any_mark(marks), -1)
    return (
        F.when(form == PLAIN, sample)
        .when(form == PSM, F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def document_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle samples of all documents, with hashes of each sample and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("sample", 256).alias("output_sha256"),
        F.sha2(restored(F.col("sample"), F.col("form")), 256).alias("restored_sha256"),
    )
