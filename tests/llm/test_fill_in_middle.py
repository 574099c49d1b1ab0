"""Fill-in-the-middle samples against a plain regular expression, and back to the text."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagewright.llm.fill_in_middle import Marks, fill_in_middle, restored, unit_places

SCHEMA = "doc_id long, text string, form string, content string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    alphabet = "abcXYZ@[`{ .\n1é€😀ß\x00"
    texts = [None, "", "a", "é", "abc", "a b", "holds <P> a mark", "<", "P>", "😀" * 9, "z" * 100_000, "ab cd. " * 40_000]
    return texts + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(300)]


def expected(doc_id: int | None, text: str | None):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_match_a_plain_cut_and_restore_the_text(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(made_up_texts())]
    rows += [(5, "same key", None, None), (5, "same key", None, None), (None, "no key at all", None, None)]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("back", restored(F.col("sample"), F.col("form")))
    assert made.columns == ["doc_id", "text", "content", "form", "n_units", "prefix_chars", "middle_chars", "sample", "back"]
    got = made.collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.sample) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_empty_table_and_other_marks(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
    marks = Marks("<|pre|>", "<|suf|>", "<|mid|>")
    docs = spark.createDataFrame([(i, f"one {i} <P> two", None, None) for i in range(30)], SCHEMA)
    made = fill_in_middle(docs, plain_percent=0, marks=marks)
    assert made.where("form = 'plain'").count() == 0
    assert made.where(restored(F.col("sample"), F.col("form"), marks) != F.col("text")).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=Marks("<P>", "<S>", "<<M"))


def test_marked_places_are_counted_and_found():
    texts = [t.encode() for t in made_up_texts() if t]
    offsets = np.cumsum([0, *map(len, texts)])
    ends, starts = unit_places(np.frombuffer(b"".join(texts), np.uint8), offsets)
    plain = [int(offsets[i]) + len(t.decode()[: m.end()].encode()) for i, t in enumerate(texts[:7]) for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", t.decode())]
    assert ends.end(np.arange(1, len(plain) + 1)).tolist() == plain
    assert starts.count(offsets[1:]).tolist() == np.cumsum([len(t.decode()) for t in texts]).tolist()
