"""Personal data by form against plain regular expressions, and identifiers learned from their surroundings.

All addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from stagewright.llm.personal_data import KINDS, find_personal_data

SCHEMA = "doc_id long, text string, spans string, content long, pattern string"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(value: str) -> bool:
    digits = [int(c) for c in re.sub("[ -]", "", value)]
    doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def expected(text: str | None) -> list[tuple[str, int, int]]:
    if text and len(set(text)) == 1:
        return []  # plain expressions take far too long for these
    checks = [
        ("email", EMAIL, lambda v: True),
        ("ip", IP, lambda v: all(int(part) <= 255 for part in v.split("."))),
        ("card", CARD, luhn),
        ("phone", PHONE, lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, form, ok in checks for m in form.finditer(text or "") if ok(m.group())]


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["a", "b.c", "@", "x@y.zz", "1.2.3.4", ".", "+1 (555) 010-9999", " ", " ", "é😀", "-", "4111 1111 1111 1111", "300.1.2.3", "001.02.3.255",
             "+", "0", "5500-0000-0000-0004", "\n", "@b.c", "..", "+49", "12345678", "%", "_", "A9"]
    texts = [None, "", "no data", "1.2.3.4.5.6.7.8", "a@b.c@d.e_x@f.gg", "x" * 200_000, "7" * 200_000, "x@y.zz 1.2.3.4 " * 5_000]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(1_500)]


def found(docs) -> dict[int, list[tuple]]:
    return {r.doc_id: [(KINDS[s.nth_kind], s.start, s.end, s.learned) for s in r.spans] for r in find_personal_data(docs).collect()}


def test_spans_by_form_match_plain_expressions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1, None) for i, t in enumerate(texts)], SCHEMA).repartition(6)
    got = found(docs)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s[:3] for s in got[i] if not s[3]] == expected(text), text[:200]


def test_surroundings_reveal_unseen_identifiers(spark):
    texts = [f"Please write to u{i}@mail.example now. Room {i}00{i} is free." for i in range(20)]
    texts += ["Please write to jo7(at)mail.example now.", "Please write to ann-77.mail.example now.", "Ask in room 1234567 today."]
    texts += ["Or write to ann-77.mail.example maybe."]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    rows += [rows[21], (None, texts[21], None, None, None)]
    made = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(made) == len(rows)
    learned = {r.doc_id: [texts[21 if r.doc_id is None else r.doc_id][s.start : s.end] for s in r.spans if s.learned] for r in made}
    assert learned[21] == learned[None] == ["ann-77.mail.example"]
    assert learned[22] == [] and all(learned[i] == [] for i in range(20))
    assert all(KINDS[s.nth_kind] == "email" for r in made for s in r.spans)


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).where(F.size("spans") >= 0).count() == 0
