"""Count the tokens of each document in flat token files that have no index.

Such a file is one run of fixed-width token numbers in which a separator ends each document. Files are
cut into blocks that tasks read on their own. A block reports where its separators stand; a running
maximum and sum over the blocks of a file then tell where the document that reaches into a block
began and which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path within it."""
    if path.startswith("file:"):
        path = path.removeprefix("file:").replace("//", "", 1) if path.startswith("file://") else path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def document_tokens(
    spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(file, document, n_tokens) for every document of the token files at ``path``.

    ``document`` counts from 0 in each file; separators are not counted as tokens. An empty document, two
    separators in a row, has 0 tokens. Tokens after the last separator are a document too. An empty
    file has none. A file that ends within a token is refused.
    """
    width = np.dtype(dtype).itemsize
    step = max(block_bytes // width, 1)
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    files = files.withColumn("length", F.when(F.col("length") % width == 0, F.col("length") / width).otherwise(
        F.raise_error(F.concat(F.lit("file ends within a token: "), "file"))
    ).cast("long"))
    blocks = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                store, inner = open_store(r.file)
                with store.open_input_file(inner) as source:
                    tokens = np.frombuffer(source.read_at(min(step, r.length - r.start) * width, r.start * width), dtype)
                yield pd.DataFrame({"file": [r.file], "length": r.length, "start": r.start, "ends": [np.flatnonzero(tokens == separator) + r.start]})

    found = blocks.repartition("file", "start").mapInPandas(scan, "file string, length long, start long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.when(F.col("start") + step >= F.col("length"), F.when(
        F.coalesce(F.array_max("ends"), F.col("last")) < F.col("length") - 1, F.concat("ends", F.array("length"))
    ).otherwise(F.col("ends"))).otherwise(F.col("ends"))
    stitched = found.select(
        "file", "length", "start", "ends",
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
    ).select("file", "last", "before", ends.alias("ends"))
    each = stitched.select("file", "last", "before", "ends", F.posexplode("ends").alias("nth", "end"))
    began = F.coalesce(F.when(F.col("nth") > 0, F.get("ends", F.col("nth") - 1)), F.col("last"))
    return each.select("file", (F.col("before") + F.col("nth")).alias("document"), (F.col("end") - began - 1).alias("n_tokens"))
