"""Tokens, stop words and the positive flag: edge cases and a differential check against
Spark ML's Tokenizer and StopWordsRemover."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from stagewright.functions.text import (
    flag_to_int,
    keyword_flag,
    positive_review,
    remove_stop_words,
    tokenize,
)
from stagewright.schemas import ENGLISH_STOP_WORDS

# (text, tokens, tokens without stop words, flag)
EDGE_CASES = [
    ("Good movie", ["good", "movie"], ["good", "movie"], 1),
    ("good.", ["good."], ["good."], 0),
    ("goodness", ["goodness"], ["goodness"], 0),
    ("not good", ["not", "good"], ["good"], 1),
    ("a  good\tone ", ["a", "", "good", "one"], ["", "good", "one"], 1),
    ("GOOD\nfilm", ["good", "film"], ["good", "film"], 1),
    ("so good", ["so good"], ["so good"], 0),
    ("The the film film", ["the", "the", "film", "film"], ["film", "film"], 0),
    ("", [""], [""], 0),
    (" ", [], [], 0),
    ("\r\n", [], [], 0),
    (" good", ["", "good"], ["", "good"], 1),
    ("Ｇｏｏｄ", ["ｇｏｏｄ"], ["ｇｏｏｄ"], 0),
    ('"good", ok', ['"good",', "ok"], ['"good",', "ok"], 0),
    ("x\x0bgood\x0cy", ["x", "good", "y"], ["x", "good", "y"], 1),
    ("so good\u0085", ["so", "good\u0085"], ["good\u0085"], 0),
    ("so good\u2028", ["so", "good\u2028"], ["good\u2028"], 0),
    ("good\u2029", ["good\u2029"], ["good\u2029"], 0),
    (None, None, None, 0),
]


def test_stop_word_list_matches_spark_ml(spark):
    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(ENGLISH_STOP_WORDS) == 181
    assert "good" not in ENGLISH_STOP_WORDS


def test_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(EDGE_CASES)], "i int, t string")
    out = df.select(
        "i",
        tokenize("t").alias("tok"),
        remove_stop_words(tokenize("t")).alias("clean"),
        positive_review("t").alias("fast"),
        flag_to_int(keyword_flag(remove_stop_words(tokenize("t")))).alias("slow"),
    ).collect()
    got = {r.i: r for r in out}
    for i, (text, tokens, clean, flag) in enumerate(EDGE_CASES):
        row = got[i]
        assert row.tok == tokens, text
        assert row.clean == clean, text
        assert row.fast == flag, text
        assert row.slow == flag, text


def test_keyword_flag_is_null_for_null_text(spark):
    df = spark.createDataFrame([(None,), ("good",)], "t string")
    flags = [r[0] for r in df.select(keyword_flag(remove_stop_words(tokenize("t")))).collect()]
    assert flags == [None, True]


def test_keyword_that_is_a_stop_word_uses_token_path(spark):
    df = spark.createDataFrame([("the film",), ("film",)], "t string")
    flags = [r[0] for r in df.select(positive_review("t", keyword="the")).collect()]
    assert flags == [0, 0]


_ALPHABET = st.sampled_from(
    list("abgGoOdD .,\t\n\r\x0b\x0c\u00a0\"'")
    + ["good", "GOOD", "the", "not", "\uff27\uff4f\uff4f\uff44", "\u0130", "\u00df", "\U0001f600", "\u00dc"]
    + ["\u0085", "\u2028", "\u2029"]
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(_ALPHABET, max_size=12).map("".join), min_size=1, max_size=40))
def test_matches_spark_ml(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, review_str string")
    ml = Tokenizer(inputCol="review_str", outputCol="ml_tokens").transform(df)
    ml = StopWordsRemover(inputCol="ml_tokens", outputCol="ml_clean").transform(ml)
    ours = ml.select(
        "ml_tokens",
        "ml_clean",
        tokenize("review_str").alias("tok"),
        remove_stop_words(tokenize("review_str")).alias("clean"),
        F.array_contains("ml_clean", "good").cast("int").alias("ml_flag"),
        positive_review("review_str").alias("flag"),
    ).collect()
    for r in ours:
        assert r.tok == r.ml_tokens
        assert r.clean == r.ml_clean
        assert r.flag == r.ml_flag


@pytest.mark.parametrize("table", ["movie_review"])
def test_whole_table_matches_spark_ml(spark, odd, table):
    # Spark ML's Tokenizer throws on null; every null is read as '' on both sides.
    reviews = spark.read.parquet(f"{odd}/{table}.parquet").select(
        F.coalesce("review_str", F.lit("")).alias("review_str")
    )
    ml = StopWordsRemover(inputCol="t", outputCol="c").transform(
        Tokenizer(inputCol="review_str", outputCol="t").transform(reviews)
    )
    diff = ml.filter(
        ~F.col("t").eqNullSafe(tokenize("review_str"))
        | ~F.col("c").eqNullSafe(remove_stop_words(tokenize("review_str")))
        | (F.array_contains("c", "good").cast("int") != positive_review("review_str"))
    )
    assert diff.count() == 0
