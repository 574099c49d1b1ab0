"""The byte model is one lazy query, so that texts and contexts are exchanged once for all its steps."""

from __future__ import annotations

import numpy as np

from stagewright.llm import context_tree
from tests.helpers import plan_text


def test_byte_model_stores_nothing_between_its_steps(spark):
    chunked = spark.range(3).selectExpr("id as chunk", "'ab' as text", "1 as learn")
    assert "_chunk_contexts" in plan_text(context_tree.byte_model(chunked), "simple")


def test_packed_numbers_are_small_and_come_back_unchanged():
    numbers = np.arange(100_000) % 7 - 1
    packed = context_tree._packed(numbers)
    assert len(packed) < 100_000
    assert (context_tree._unpacked(packed) == numbers).all()
    assert len(context_tree._unpacked(context_tree._packed(numbers[:0]))) == 0
