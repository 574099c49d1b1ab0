"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stagewright.llm import near_duplicates
from stagewright.llm.chat import render_perspectives
from stagewright.llm.components import connected_components
from stagewright.llm.context_tree import score_texts
from stagewright.llm.decontamination import find_quotations, without_quotations
from stagewright.llm.language_id import codewords, identify, train
from stagewright.llm.mixing import mix_sources
from stagewright.llm.near_duplicates import near_duplicate_groups
from stagewright.llm import repeated_spans
from stagewright.llm.repeated_spans import merge_runs, remove_repeated_spans, shared_length
from stagewright.llm.sharding import assign_shards
from stagewright.llm.token_counts import document_tokens
from stagewright.llm.vector_search import nearest, quantized

SCHEMA = "doc_id long, text string, lang string, source string, shard string, band long, cell string"


def sentence(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def made_up_texts() -> list[str | None]:
    """Near and exact copies, shared passages, empty, null, short, unusual and very long texts."""
    base = sentence(1, 120)
    texts: list[str | None] = [None, "", " \t\n", "one two", "ONE  two", "one", "été   x", "!!! 123", "a" * 300, "ab " * 200]
    texts += [" ".join(base)] * 3
    for i in range(12):
        copy = list(base)
        for k in range(i):
            copy[(17 * k + i) % 120] = f"w{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(sentence(10 + i, 40) + base[20:45] + sentence(50 + i, 40)) for i in range(6)]
    texts.append(" ".join(sentence(99, 60_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "hot" if i % 2 else None, "x", 1, None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> bytes:
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", lower(text))


def test_shards_are_even_and_gapless(docs, no_docs):
    size = F.octet_length("text") + 1
    repeated = docs.unionAll(docs.where("doc_id < 5"))
    rows = assign_shards(repeated.where("doc_id != 31"), 4, size, F.col("text"), F.col("doc_id")).collect()
    assert len(rows) == len(made_up_texts()) - 1 + 5
    total = Counter()
    for r in rows:
        total[r.shard] += len((r.text or "").encode()) + (r.text is not None)
    assert max(total.values()) - min(total.values()) < 2 * 1000
    for shard in total:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert assign_shards(no_docs, 4, size, F.col("text"), F.col("doc_id")).count() == 0


def test_mix_evens_out_sources_and_keeps_every_row(spark, no_docs):
    rows = [(i, "a b c d", "big") for i in range(80)] + [(100 + i, "a b c d", "small") for i in range(20)] + [(200, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_repeats=2.0).collect()
    times = Counter(r.doc_id for r in mixed)
    assert set(times) == {r[0] for r in rows}
    assert all(times[i] == 1 for i in range(80)) and all(times[100 + i] == 2 for i in range(20))
    half = mix_sources(docs, max_repeats=None, max_entropy=0.6, budget=200.0).groupBy("source").count().collect()
    assert dict(half).get("big", 0) < 80
    assert mix_sources(no_docs).count() == 0


def test_every_speaker_gets_a_rendering(spark):
    # made-up chat turns
    rows = [(1, 0, "system", "be kind"), (1, 2, "bo b", None), (1, 1, "ann", "hi"), (1, 1, "ann", "hi"), (1, None, "ann", "late"),
            (2, 0, "system", "alone"), (None, 0, "cy", "x"), (3, 0, None, "who"), (3, 1, "dee", "me")]
    out = {(r.conv_id, r.perspective, r.part): r for r in render_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(out) == {(1, "ann", 0), (1, "ann", None), (1, "bo b", 0), (1, "bo b", None), (None, "cy", 0), (3, "dee", 0)}
    ann = out[1, "ann", 0]
    assert ann.text == (
        "<|im_start|>system\nbe kind<|im_end|>\n" + "<|im_start|>assistant\nhi<|im_end|>\n" * 2 + "<|im_start|>user name=bo_b\n<|im_end|>\n"
    )
    at, trained = 0, []
    for length, on in ann.mask:
        trained += [ann.text[at : at + length]] if on else []
        at += length
    assert at == len(ann.text) and trained == ["hi<|im_end|>"] * 2


def test_quotations_are_found_with_replaced_words(spark, docs, no_docs):
    item = sentence(500, 30)
    near = list(item)
    near[13] = "replaced"
    rows = [(1, "intro " + " ".join(item).upper() + " end"), (2, " ".join(sentence(7, 9) + near)), (3, " ".join(item[:9])), (None, ", ".join(item)), (4, None)]
    quoting = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_quotations(quoting, benchmark).collect()}
    assert set(found) == {(1, 5), (2, 5), (None, 5)} and found[1, 5] == 30 and found[2, 5] == 26
    assert sorted(r.doc_id for r in without_quotations(quoting, benchmark).collect()) == [3, 4]
    assert find_quotations(docs, benchmark).count() == 0 == find_quotations(no_docs, benchmark).count()


def test_quotations_are_found_wherever_words_are_replaced(spark):
    item = sentence(501, 63)
    changed = {at: [f"new{i}" if i % 9 == at else w for i, w in enumerate(item)] for at in range(9)}
    changed[9] = [f"new{i}" if i % 9 > 6 else w for i, w in enumerate(item)]
    short = item[:18]
    rows = [(100 * at + lead, " ".join(sentence(7, lead) + own)) for at, own in changed.items() for lead in range(6)]
    rows += [(1000 + lead, " ".join(sentence(8, lead) + short[:8] + ["new"] + short[9:])) for lead in range(6)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_quotations(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert {doc for doc, item_id in found if item_id == 1} >= {doc for doc, _ in rows if doc < 1000}
    assert all(found[1000 + lead, 2] == 14 for lead in range(6))


def test_short_items_are_found_word_for_word(spark):
    item = sentence(502, 11)
    rows = [(n, " ".join(["before", *item[:n], "after"])) for n in (7, 8, 10, 11)] + [(20, " ".join([*item[:9], "new", item[10]]))]
    benchmark = spark.createDataFrame([(n, " ".join(item[:n])) for n in (8, 10, 11)], "item_id long, text string")
    found = find_quotations(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {tuple(r) for r in found} == {(8, 8, 8), (10, 8, 8), (11, 8, 8), (20, 8, 8), (10, 10, 10), (11, 10, 10), (11, 11, 11)}


def brute_force_groups(texts):
    sets = []
    for t in texts:
        w = split(t)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    top = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    top[i] = top[j] = min(top[i], top[j])
    return {i: (len(s), top[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_brute_force(docs, no_docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force_groups(made_up_texts())
    assert near_duplicate_groups(no_docs).count() == 0


def test_near_duplicates_in_many_small_parts(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 150)
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, texts: pairs.select("a", "b").limit(0))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_force_groups(made_up_texts())


def test_components_of_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (60, 50), (70, 70), (None, 1)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}


@pytest.mark.parametrize("block_bytes", [None, 2000])
def test_repeated_spans_match_brute_force(docs, no_docs, monkeypatch, block_bytes):
    if block_bytes:  # many small blocks and merges
        monkeypatch.setattr(repeated_spans, "RUN_BYTES", block_bytes)
        monkeypatch.setattr(repeated_spans, "MERGE_BYTES", block_bytes)
    texts = [(t or "").encode() for t in made_up_texts()]
    seen: dict[bytes, int] = {}
    for i, t in enumerate(texts):
        for p in range(len(t) - 49):
            seen.setdefault(t[p : p + 50], i)
    for r in remove_repeated_spans(docs).collect():
        t = texts[r.doc_id]
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if seen[t[p : p + 50]] < r.doc_id:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), sum(gone), len(re.findall(b"\1+", gone)))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert remove_repeated_spans(no_docs).count() == 0


@pytest.mark.parametrize("n_runs", [0, 1, 2, 5])
def test_merge_of_front_coded_runs(n_runs):
    rng = random.Random(n_runs)
    runs, everything = [], []
    for _ in range(n_runs):
        run = sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 8))) for _ in range(rng.randint(0, 30)))
        shared = [shared_length(a, b, 0) for a, b in zip([b"", *run], run)]
        runs.append((shared, [s[n:] for s, n in zip(run, shared, strict=True)]))
        everything += run
    merged = list(merge_runs(runs)) if runs else []
    assert [m[3] for m in merged] == sorted(everything)
    assert all(b[2] == shared_length(a[3], b[3], 0) for a, b in zip(merged, merged[1:]))


def test_merge_compares_each_suffix_once(monkeypatch):
    compared = []
    monkeypatch.setattr(repeated_spans, "shared_length", lambda *x: compared.append(x) or shared_length(*x))
    runs = [([0, 3], [b"abc", b"d"])] * 64
    assert len(list(merge_runs(runs))) == len(compared) == 128


def test_repeated_spans_beside_zero_bytes(spark):
    passage = "".join(sentence(5, 30))[:60]
    texts = [passage, f"\0{passage}\0\0", f"\0{passage}\0", f"{passage[:49]}\0", f"\0{passage[:49]}"]
    rows = remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {0: 0, 1: 60, 2: 62, 3: 0, 4: 50}


def test_languages_are_told_apart(spark, no_docs):
    # made-up words in two alphabets' worth of letters
    word = lambda letters, r: "".join(r.choice(letters) for _ in range(5))
    rng = random.Random(3)
    rows = [(i, " ".join(word("abcde" if i % 2 else "vwxyz", rng) for _ in range(30)), "one" if i % 2 else "two") for i in range(80)]
    labelled = spark.createDataFrame([*rows, (90, None, "one"), (91, "abc", None)], "doc_id long, text string, lang string")
    model = train(labelled.where("doc_id < 60 or doc_id >= 90"))
    odd = spark.createDataFrame([(100, None, "und"), (101, "", "und"), (102, "12 !?", "und"), (103, "ABCDE EDCBA", "one")], labelled.schema)
    out = labelled.where("doc_id between 60 and 79").unionAll(odd).select("lang", identify(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in out)
    assert {r[0] for r in odd.select(identify(F.col("text"), train(no_docs))["lang"]).collect()} == {"und"}
    codes = codewords(6)
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 5


def test_text_scores_match_plain_counts(docs, no_docs):
    texts = made_up_texts()
    tokens = [[*split(t), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 4 for w in own)
    total = sum(counts.values())
    for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert score_texts(no_docs, F.lit(True)).count() == 0


def test_byte_probabilities_add_up_to_one(spark):
    train_rows = [(0, "abab abba abab"), (1, "baab")]
    one_byte = [(10 + i, "ab" + chr(i)) for i in range(128) if not 65 <= i <= 90]
    rows = spark.createDataFrame(train_rows + one_byte, "doc_id long, text string")
    got = score_texts(rows, F.col("doc_id") < 10).where("doc_id >= 10").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0 < got < 1


def test_sixth_byte_before_tells_the_next(spark):
    rows = [(i, "k.....a" if i % 2 else "m.....b") for i in range(40)] + [(100, "k.....a"), (101, "k.....b")]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).where("doc_id >= 100").collect()
    score = {r.doc_id: r.score for r in found}
    assert score[100] > score[101] + 0.5


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, [1.0, 2.0]), (304, []), (305, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    good = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:4]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    got = nearest(table.where("vec_id % 50 = 0"), table, 4).collect()
    assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("block_bytes", [2, 14, 1 << 20])
def test_token_counts_across_blocks(spark, scratch, block_bytes):
    rng, expected = np.random.default_rng(1), []
    for k, n in enumerate((0, 1, 300, 900)):
        tokens = rng.integers(0, 4, n).astype("<u2")
        tokens.tofile(f"{scratch}/{k}.bin")
        parts = " ".join(map(str, tokens)).split("3")
        parts = parts if parts[-1].strip() else parts[:-1]
        expected += [(f"{k}.bin", i, len(p.split())) for i, p in enumerate(parts)]
    got = document_tokens(spark, scratch, 3, block_bytes=block_bytes).collect()
    assert sorted((r.file.split("/")[-1], r.document, r.n_tokens) for r in got) == sorted(expected)


def test_pipeline_stages_keep_columns(spark, docs, scratch):
    spark.createDataFrame([(1, " ".join(sentence(12, 30)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert set(docs.columns) - {"shard"} < set(out.columns) and {"shard", "slot"} < set(out.columns)
    ids = {r.doc_id for r in out.collect()}
    assert 10 in ids and not ids & {0, 1, 2, 7, 11, 12}
    assert len(ids) < docs.count()
