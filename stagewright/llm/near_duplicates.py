"""Groups of near-duplicate documents by min-max hashing, every link confirmed on whole texts.

A text's set holds its distinct shingles of five words. Each permutation keeps both the smallest and
the largest hash of the set, so half as many permutations fill a signature. Bands of signature values
bring similar sets together. Documents with equal sets form one class and are compared once.

Links are found in two passes over the full sets. First every class is compared with one other: of the
smallest-numbered members of its bands, the one that it shares most bands with. That joins large groups by
one comparison for each member. Then each band that still holds several groups is gathered with its
members' sets, and shared shingles are counted there. Only links that join two groups leave a task, so output never follows the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from stagewright.llm.components import connected_components
from stagewright.llm.rows import checkpointed, small_side
from stagewright.llm.textbytes import lower, mix, pieces, word_hashes

SHINGLE_WORDS = 5
PERCENT = 75
PERMUTATIONS = 80
#: Signature values in a band. Two sets of similarity 0.75 miss all 40 bands once in four million.
BAND = 4
#: Shingles on each side of a comparison in one task, about.
CELL_SHINGLES = 1 << 19

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1 << 31, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32)
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text, repeats included, and where each text's begin (one entry more than texts).

    A text of fewer than five words has its whole sequence as one shingle; without words it has none.
    """
    words, first = word_hashes(lower(data), offsets)
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        sums += padded[k : k + len(words)] * _PLACES[k]
    keep = np.ones(len(words), bool)
    for k in range(1, SHINGLE_WORDS):
        ends = first[1:][counts >= k] - k
        keep[ends[ends > first[:-1][counts >= k]]] = False
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[first[i] : first[i + 1]]
        sums[first[i]] = (own * _PLACES[: len(own)]).sum() + np.uint64(len(own))
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(n)])


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of each text."""
    for piece in pieces(texts):
        hashes, at = shingles(piece.data, piece.offsets)
        for i in range(len(at) - 1):
            yield piece.first + i, np.unique(hashes[at[i] : at[i + 1]])


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature (a row)."""
    values = signatures.astype(np.uint64).reshape(len(signatures), -1, BAND)
    keys = np.arange(values.shape[1], dtype=np.uint64)[None, :] + np.zeros((len(signatures), 1), np.uint64)
    for k in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return keys


@F.arrow_udf(StructType().add("n", "long").add("a", "long").add("b", "long").add("bands", ArrayType(LongType())))
def sketch(texts: pa.Array) -> pa.Array:
    """Set size, a 128-bit fingerprint of the set and a key for each band of its signature (none for an empty set)."""
    size, prints = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.int64)
    keys = [np.zeros(0, np.int64)]
    for piece in pieces(texts):
        hashes, at = shingles(piece.data, piece.offsets)
        full = np.flatnonzero(np.diff(at))
        for i in full:
            own = np.unique(hashes[at[i] : at[i + 1]])
            size[piece.first + i] = len(own)
            prints[:, piece.first + i] = own.sum().view(np.int64), mix(own ^ np.uint64(0x5BD1E995)).sum().view(np.int64)
        if not len(full):
            continue
        short, starts = (hashes >> np.uint64(32)).astype(np.uint32), at[:-1][full]
        table = np.empty((len(full), 2 * PERMUTATIONS), np.uint32)
        for k in range(PERMUTATIONS):
            permuted = short * _FACTORS[k] + _SHIFTS[k]
            table[:, k] = np.minimum.reduceat(permuted, starts)
            table[:, PERMUTATIONS + k] = np.maximum.reduceat(permuted, starts)
        keys.append(band_keys(table).view(np.int64).ravel())
    ends = np.concatenate([[0], np.cumsum(size > 0) * (2 * PERMUTATIONS // BAND)]).astype(np.int32)
    bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
    return pa.StructArray.from_arrays([pa.array(size), pa.array(prints[0]), pa.array(prints[1]), bands], ["n", "a", "b", "bands"])


def is_link(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of ``a`` and ``b`` shingles with ``shared`` common ones are similar enough."""
    return (100 * shared >= PERCENT * (a + b - shared)) & (shared > 0)


@F.arrow_udf(BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts are linked, counted on the whole sets."""
    both = zip(_sets(left), _sets(right), strict=True)
    return pa.array([bool(is_link(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))) for (_, a), (_, b) in both], pa.bool_())


@F.arrow_udf(BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The sorted distinct shingles of each text, eight bytes each."""
    return pa.array([own.tobytes() for _, own in _sets(texts)], pa.binary())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar on their whole texts."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(small_side(paired), "id", "left_semi")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    return checkpointed(pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b"))


def joining_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join the groups of a cell (id, component, shingles), fewer than it has members."""
    ids, groups = cell.id.to_numpy(), cell.component.to_numpy().copy()
    sizes = cell.shingles.str.len().to_numpy() // 8
    flat = np.frombuffer(b"".join(cell.shingles), np.uint64)
    order = np.argsort(flat, kind="stable")
    holders = np.repeat(np.arange(len(ids)), sizes)[order]
    new = np.concatenate([[True], np.diff(flat[order]) > 0])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(flat))
    number = np.empty(len(flat), np.int64)
    number[order] = np.cumsum(new) - 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    labels, counts = np.unique(groups, return_counts=True)
    links = []
    for i in np.flatnonzero(groups != labels[counts.argmax()]):
        if (groups == groups[i]).all():
            break
        own = number[first[i] : first[i + 1]]
        own = own[ends[own] - begins[own] > 1]
        if 100 * len(own) < PERCENT * sizes[i]:
            continue
        lists = [holders[x:y] for x, y in zip(begins[own].tolist(), ends[own].tolist(), strict=True)]
        shared = np.bincount(np.concatenate(lists), minlength=len(ids))
        near = np.flatnonzero(is_link(shared, sizes, sizes[i]) & (groups != groups[i]))
        joined, at = np.unique(groups[near], return_index=True)
        links += [(ids[i], ids[j]) for j in near[at]]
        groups[np.isin(groups, joined)] = groups[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links_between_groups(met: DataFrame, classes: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join different groups of one band, each counted on the full sets.

    Bands with the same members are compared once. The members of a band's largest group and the others are
    dealt into parts of bounded size; each part of the others meets every part, the largest group's never
    meet each other.
    """
    grouped = (
        met.join(groups.withColumnRenamed("node", "id"), "id", "left").join(classes.groupBy("id").agg(F.max("n").alias("n")), "id")
        .select("band", "id", "n", F.coalesce("component", "id").alias("component"))
    )
    by_group = grouped.groupBy("band", "component").agg(
        F.sum("n").alias("n"), F.count("*").alias("members"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
    )
    open_bands = (
        by_group.groupBy("band")
        .agg(
            F.count("*").alias("groups"), F.max_by("component", F.struct("n", "component")).alias("major"), F.max("n").alias("most"),
            F.sum("n").alias("n"), F.sum("members").alias("members"), F.sum("x").alias("x"), F.bit_xor("y").alias("y"),
        )
        .where("groups > 1").groupBy("members", "x", "y")
        .agg(F.min_by(F.struct("band", "major", "most", "n"), "band").alias("one")).select("one.*")
        .select(
            "band", "major", F.ceil(F.col("most") / CELL_SHINGLES).cast("int").alias("parts"),
            F.ceil((F.col("n") - F.col("most")) / CELL_SHINGLES).cast("int").alias("others"),
        )
    )
    is_major = F.col("component") == F.col("major")
    own = F.pmod(F.xxhash64("id"), F.when(is_major, F.col("parts")).otherwise(F.col("others"))).cast("int")
    with_major = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct((-1 - i).alias("i"), own.alias("j")))
    with_others = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    from_major = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda j: F.struct((-1 - own).alias("i"), j.alias("j")))
    cells = checkpointed(
        grouped.drop("n").join(open_bands, "band")
        .select("band", "id", "component", F.explode(F.when(is_major, from_major).otherwise(F.concat(with_major, with_others))).alias("cell"))
    )
    sets = texts.join(small_side(cells.select("id").distinct()), "id", "left_semi").select("id", shingle_set("text").alias("shingles"))
    return checkpointed(cells.join(sets, "id").groupBy("band", "cell").applyInPandas(joining_links, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id long, text).

    ``component_id`` is the smallest doc_id that links of similarity 0.75 or more lead to, the row's own
    included, and ``kept`` marks the row that has it. Null or wordless text has no shingles and links
    with nothing. Rows that share a doc_id count as one document; a row without one has no component
    and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    sketches = checkpointed(texts.select("id", sketch("text").alias("s")).select("id", "s.*"))
    classes = checkpointed(
        sketches.where("n > 0 and id is not null").groupBy("a", "b")
        .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    met = checkpointed(banded.join(shared, "band"))

    pairs = met.where("id > first").groupBy("id", "first").count()
    closest = pairs.groupBy(F.col("id").alias("b")).agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("a"))
    links = _confirmed(closest, texts)
    groups = connected_components(links)

    groups = connected_components(links.unionAll(_links_between_groups(met, classes, groups, texts)))

    members = sketches.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "a", "b")
    leaders = classes.select("a", "b", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "a", "b", F.coalesce("component", "id").alias("component")
    )
    found = members.join(leaders, ["a", "b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, of which no similar document has a smaller doc_id."""
    copies = checkpointed(near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy")).distinct())
    return docs.join(small_side(copies), F.col("doc_id") == F.col("copy"), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
