"""Review text: tokens, stop words and the positive-keyword flag, as native column expressions.

Tokens follow Spark ML's ``Tokenizer``: the text is lower-cased and split at each single ASCII
whitespace character (space, tab, LF, VT, FF, CR). Leading and inner empty tokens stay, trailing
ones go, so ``''`` gives ``['']`` and whitespace-only text gives ``[]``. A non-breaking space does
not split and punctuation stays attached. Everything here runs inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagewright.schemas import ENGLISH_STOP_WORDS, POSITIVE_KEYWORD

# Java regex \s without the Unicode flag: exactly the six ASCII whitespace characters.
_WS = r"\s"
_WS_CHARS = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case ``text`` and split it into tokens (array<string>); null stays null."""
    low = F.lower(_col(text))
    stripped = F.rtrim(low, F.lit(_WS_CHARS))
    return (
        F.when(low == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _WS, -1))
    )


def remove_stop_words(
    tokens: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order and repeats of the rest stay.

    The list becomes a hash-set membership test (InSet), so the cost per token is constant.
    """
    words = sorted({w.lower() for w in stop_words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def keyword_flag(tokens: Column | str, keyword: str = POSITIVE_KEYWORD) -> Column:
    """True when a token equals ``keyword`` exactly; null for a null token array."""
    return F.array_contains(_col(tokens), keyword)


def flag_to_int(flag: Column | str) -> Column:
    """true -> 1; false or null -> 0 (a plain cast would keep the null)."""
    return F.when(_col(flag), F.lit(1)).otherwise(F.lit(0))


def _keyword_regex(keyword: str) -> str | None:
    """Regex equivalent of 'some token equals keyword', when one exists."""
    if not keyword or keyword != keyword.lower() or "\\E" in keyword:
        return None
    if any(ch in keyword for ch in " \t\n\x0b\f\r"):
        return None
    return r"(^|\s)\Q" + keyword + r"\E(\s|\z)"


def positive_review(
    text: Column | str,
    keyword: str = POSITIVE_KEYWORD,
    stop_words: Iterable[str] = ENGLISH_STOP_WORDS,
) -> Column:
    """1 when the review's tokens, after stop-word removal, contain ``keyword``; else 0.

    Null or empty text gives 0. When the keyword is a single lower-case token that is not a stop
    word, stop-word removal cannot change the answer and the flag is one regex scan of the
    lower-cased text, with no token arrays built. Otherwise the full token path is used. Both
    give the same result.
    """
    stop = {w.lower() for w in stop_words}
    pattern = _keyword_regex(keyword)
    if pattern is not None and keyword not in stop:
        return flag_to_int(F.lower(_col(text)).rlike(pattern))
    return flag_to_int(keyword_flag(remove_stop_words(tokenize(text), stop), keyword))


def words_for_counting(text: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Tokens after stop-word removal, without empty tokens: the unit of word statistics.

    Tokens are already lower-case, so one filter pass tests both conditions.
    """
    words = sorted({w.lower() for w in stop_words})
    return F.filter(tokenize(text), lambda t: (t != F.lit("")) & ~t.isin(words))
