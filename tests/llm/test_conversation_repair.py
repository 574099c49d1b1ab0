"""Conversation repair against a search through all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import numpy as np

from stagewright.llm.conversation_repair import audit_conversations, audits_with_hashes, cheapest_edits, repair_tables, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit string"


def repair(rows):
    """(cost, audit, messages) of the least repair, from (role, text, must go, truncated) rows."""

    @cache
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        made = {"u": "user", "a": "assistant"}[fits[-1]]
        if inserted < 3:
            cost, letters, rest = best(i, made[0], inserted + 1)
            options.append((cost + 2, "I" + letters, ((made, ""), *rest)))
        if i < len(rows):
            role, text, must_go, truncated = rows[i]
            cost, letters, rest = best(i + 1, last, 0)
            options.append((cost + 3, "D" + letters, rest))
            if not must_go:
                cost, letters, rest = best(i + 1, made[0], 0)
                options.append((cost + 2 + truncated, "R" + letters, ((made, text), *rest)))
                if role and role[0] in fits:
                    cost, letters, rest = best(i + 1, role[0], 0)
                    options.append((cost + truncated, "K" + letters, ((role, text), *rest)))
        return min(options, key=lambda o: o[:2], default=(10**9, "", ()))

    return best(0, "", 0)


def expected(said):
    """All counts and the repair of one conversation's (turn, role, text) rows."""
    said = sorted(said, key=lambda m: (m[0] is not None, m[0] or 0, m[1] is not None, m[1] or "", m[2] or ""))
    seen, rows, faults = set(), [], []
    for _, role, text in said:
        last = re.sub(r"[ \t-\r]+", "", text or "")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        rows.append((role, text or "", fault in ("blank", "duplicate"), int(fault == "truncated")))
    cost, audit, kept = repair(tuple(rows))
    turns = {m[0] for m in said} - {None}
    initials = [(m[1] or " ")[0] for m in said]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest(),
    ), list(kept)


def made_up_conversations():
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", "unnamed"]
    texts = ["Yes.", "No!", "cut off", " \t", "", None, "Why? ", "é.\n", "so.", "ok."]
    talks = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 11))] for i in range(400)}
    talks[None] = [(None, "user", "No number."), (None, "user", "No number.")]
    talks[1000] = [(t, rng.choice(roles), f"{rng.random()}{rng.choice(['.', ''])}") for t in range(200)]
    return talks


def test_audits_and_repairs_match_a_full_search(spark):
    talks = made_up_conversations()
    rows = [(conv, *m, "clash", None) for conv, said in talks.items() for m in said]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r[0]: tuple(r[1:]) for r in audits_with_hashes(messages).collect()}
    kept: dict = {}
    for r in sorted(repaired_messages(messages).collect(), key=lambda r: r.place):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.place == len(kept[r.conv_id])
    assert set(got) == set(talks)
    for conv, said in talks.items():
        counts, repaired = expected(said)
        assert got[conv] == counts and kept.get(conv, []) == repaired


def test_blocks_of_any_length_agree():
    rng = np.random.default_rng(2)
    tables = {k: repair_tables(k) for k in (1, 2, 4)}
    assert len(tables[1].vectors) < 100
    for n in (0, 1, 3, 4, 5, 1001):
        symbols = rng.integers(0, 9, n)
        assert len({cheapest_edits(symbols, tables[k], k) for k in tables}) == 1


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none).count() == repaired_messages(none).count() == audits_with_hashes(none).count() == 0
