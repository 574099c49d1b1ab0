"""Read large CSV files with quoted line breaks by many tasks each.

Spark's multi-line CSV reader takes every file whole, because a line break may lie within quotes. Here files are read as
lines, in splits. A first pass counts the quotes of each split; their running total tells which splits begin within
quotes. The second pass joins the lines of each record, and records that reach over a split's end are put together from
their pieces, two for each split at most. Spark's own CSV parser then reads the records.

Fields that hold a quote must be quoted, with the quote doubled, as RFC 4180 demands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PIECES = "file string, start long, first boolean, ends boolean, begins boolean, text string"


def _splits_within_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits, as (file, start), that begin within quotes; usually few."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    sums = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    odd = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1
    return {(r.file, r.start) for r in sums.select("file", "start", odd.alias("odd")).where("odd").collect()}


class _Split:
    """Lines of one split on their way to records."""

    def __init__(self, file: str, start: int, within_quotes: bool):
        self.file, self.start = file, start
        self.quotes = int(within_quotes)
        self.begun = not within_quotes  # whether the record at hand begins in this split
        self.first = start == 0
        self.waiting: list[str] = []

    def _batch(self, texts: pa.Array, ends: bool = True, begins: bool = True) -> pa.RecordBatch:
        n, first = len(texts), np.zeros(len(texts), bool)
        first[:1] = self.first
        self.first = False
        columns = [pa.array([self.file] * n), pa.array([self.start] * n), pa.array(first), pa.array([ends] * n), pa.array([begins] * n), texts]
        return pa.RecordBatch.from_arrays(columns, ["file", "start", "first", "ends", "begins", "text"])

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        totals = self.quotes + np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))
        self.quotes = int(totals[-1]) % 2
        ends = np.flatnonzero(totals % 2 == 0)
        at = 0
        if len(ends) and (self.waiting or not self.begun):  # finish the record at hand
            at = int(ends[0]) + 1
            text = "\n".join([*self.waiting, *lines[:at].to_pylist()])
            yield self._batch(pa.array([text]), begins=self.begun)
            self.waiting, self.begun, ends = [], True, ends[1:]
        if len(ends):
            begins = np.concatenate(([at], ends[:-1] + 1))
            whole = int(ends[-1]) + 1
            if whole - at == len(ends):
                yield self._batch(lines[at:whole])
            else:
                texts = lines.to_pylist()
                yield self._batch(pa.array(["\n".join(texts[a : b + 1]) for a, b in zip(begins, ends, strict=True)]))
            at = whole
        self.waiting += lines[at:].to_pylist()

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.waiting:
            yield self._batch(pa.array(["\n".join(self.waiting)]), ends=False, begins=self.begun)


def read_csv_parts(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """The rows that ``read_csv_positional`` gives, read by as many tasks as the files have splits.

    Columns are taken by position; a record that does not fit the schema fails the job, and so does a quote that is never
    closed.
    """
    read = spark.read.option("lineSep", "\n").text(path)
    lines = read.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    within = _splits_within_quotes(lines)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = None
        for batch in batches:
            values, files, starts = batch.columns
            keys = np.array(starts)
            names = pc.dictionary_encode(files).indices.to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (names[1:] != names[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                key = files[a].as_py(), int(keys[a])
                if split is None or (split.file, split.start) != key:
                    if split:
                        yield from split.close()
                    split = _Split(*key, key in within)
                yield from split.add(values[a:b].cast(pa.string()))
        if split:
            yield from split.close()

    found = lines.select("value", "file", "start").mapInArrow(pieces, _PIECES)
    whole = found.where("begins AND ends").select("first", "text")
    broken = found.where("NOT (begins AND ends)")
    in_order = Window.partitionBy("file").orderBy("start", "begins")
    joined = (
        broken.withColumn("record", F.sum(F.col("begins").cast("int")).over(in_order))
        .groupBy("file", "record")
        .agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "begins", "text"))), lambda p: p["text"]), "\n").alias("text"),
            F.max("first").alias("first"), F.max("ends").alias("closed"),
        )
        .select("first", F.when(F.col("closed"), F.col("text")).otherwise(
            F.raise_error(F.concat(F.lit("a quote is never closed in "), "file"))
        ).alias("text"))
    )
    records = whole.unionByName(joined)
    if header:
        records = records.where("NOT first")
    # in a file whose lines end in CR LF, the whole-file reader gives such breaks within quotes as LF
    bare = F.replace(F.expr("left(text, length(text) - 1)"), F.lit("\r\n"), F.lit("\n"))
    text = F.when(F.endswith("text", F.lit("\r")), bare).otherwise(F.col("text"))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}
    rows = records.select(text.alias("text")).where("text != ''")
    return rows.select(F.from_csv("text", schema.simpleString()[7:-1].replace(":", " "), options).alias("row")).select("row.*")
