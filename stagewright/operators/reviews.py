"""Review-level steps: projection and the sentiment flag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewright.functions.text import positive_review
from stagewright.schemas import ENGLISH_STOP_WORDS, POSITIVE_KEYWORD

TEXT_COLUMN = "review_str"


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the named columns, in the given order, values unchanged."""
    return df.select(*[F.col(c) for c in columns])


def review_sentiment(
    reviews: DataFrame,
    keyword: str = POSITIVE_KEYWORD,
    stop_words: Iterable[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """cid, id_review and positive_review (1 when a cleaned token equals the keyword, else 0)."""
    return reviews.select(
        "cid", "id_review", positive_review(TEXT_COLUMN, keyword, stop_words).alias("positive_review")
    )
