"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message and then user and assistant in turn, ending with the
assistant. Each message is kept, given another role or deleted, and messages may be inserted. The least cost of the
rest of a conversation, by what came before it, is a vector of four numbers. Less their minimum, only a few
such vectors exist, so a table can hold how every block of four messages changes each of them. A conversation is
then walked backward a block at a time, and forward again, opening one block after the other, to read off the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 2, 3, 2
#: Messages looked up at once.
BLOCK = 4

SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: What may follow: state by (state, role), where a state is the role of the last message, or START.
START = 3
_AFTER = {(START, SYSTEM): SYSTEM, (START, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
#: Where an inserted or renamed message leads; only one of user and assistant fits anywhere.
_MADE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_AT_END = (2 * INSERT_COST, INSERT_COST, 0, 0)
#: Sound and truncated messages by role, and any message that must go.
_MUST_GO = 8
_SYMBOLS = 9

_SPACE = " \t\n\x0b\x0c\r"


class RepairTables(NamedTuple):
    vectors: list[tuple[int, ...]]  # least cost of the rest by state, less their minimum; the first is for the end
    single: np.ndarray  # vector before a message, by vector after it and symbol
    edits: dict[tuple[int, int, int], tuple[str, int]]  # edits up to this message and the state then, by vector, symbol, state
    blocks: np.ndarray  # vector before a block, by vector after it and block number
    added: np.ndarray  # what the block adds to the minimum


def _before(after: tuple[int, ...], symbol: int) -> tuple[list[int], dict[int, tuple[str, int]]]:
    """Least costs by state before a message, and the edits that reach them; of equal ones, the first letter wins."""
    role, extra = symbol % 4, int(symbol >= 4)
    choices: dict[int, dict[str, tuple[int, int]]] = {}
    for state in range(4):
        choices[state] = {DELETE: (DELETE_COST + after[state], state)}
        if symbol != _MUST_GO:
            made = _MADE[state]
            choices[state][REROLE] = (REROLE_COST + extra + after[made], made)
            if (state, role) in _AFTER:
                kept = _AFTER[state, role]
                choices[state][KEEP] = (extra + after[kept], kept)
    costs = [min(choices[state].values())[0] for state in range(4)]
    for _ in range(4):
        costs = [min(cost, INSERT_COST + costs[_MADE[state]]) for state, cost in enumerate(costs)]
    edits = {}
    for state in range(4):
        at, letters = state, ""
        while not letters or letters[-1] == INSERT:
            fitting = {letter for letter, (cost, _) in choices[at].items() if cost == costs[at]}
            if INSERT_COST + costs[_MADE[at]] == costs[at]:
                fitting.add(INSERT)
            letters += min(fitting)
            at = _MADE[at] if letters[-1] == INSERT else choices[at][letters[-1]][1]
        edits[state] = letters, at
    return costs, edits


def repair_tables(block: int = BLOCK) -> RepairTables:
    vectors, edits, single, added = [_AT_END], {}, [], []
    for number, vector in enumerate(vectors):  # grows while new vectors turn up
        single.append([])
        added.append([])
        for symbol in range(_SYMBOLS):
            costs, found = _before(vector, symbol)
            least = min(costs)
            costs = tuple(cost - least for cost in costs)
            if costs not in vectors:
                vectors.append(costs)
            single[number].append(vectors.index(costs))
            added[number].append(least)
            edits |= {(number, symbol, state): edit for state, edit in found.items()}
    one, more = np.array(single), np.array(added)
    blocks, sums = one, more
    for _ in range(block - 1):  # put one more message before each block
        sums = np.concatenate([sums + more[blocks, symbol] for symbol in range(_SYMBOLS)], axis=1)
        blocks = np.concatenate([one[blocks, symbol] for symbol in range(_SYMBOLS)], axis=1)
    return RepairTables(vectors, one, edits, blocks.astype(np.int16), sums.astype(np.int16))


def cheapest_edits(symbols: np.ndarray, tables: RepairTables, block: int = BLOCK) -> tuple[int, str]:
    """Cost of the best repair and its edits' letters; of equally cheap ones, the least in ASCII order."""
    whole = len(symbols) // block
    numbers = symbols[: whole * block].reshape(whole, block) @ _SYMBOLS ** np.arange(block - 1, -1, -1)
    vector, cost = 0, 0
    for symbol in symbols[whole * block :][::-1].tolist():
        costs, _ = _before(tables.vectors[vector], symbol)
        vector, cost = int(tables.single[vector, symbol]), cost + min(costs)
    after = np.zeros(whole + 1, np.int16)
    for i in range(whole - 1, -1, -1):
        after[i] = vector
        cost += int(tables.added[vector, numbers[i]])
        vector = int(tables.blocks[vector, numbers[i]])
    cost += tables.vectors[vector][START]
    state, letters = START, []
    for i in range(whole + 1):
        opened = symbols[i * block : (i + 1) * block].tolist()
        vector, vectors = int(after[i]), []
        for symbol in reversed(opened):
            vectors.append(vector)
            vector = int(tables.single[vector, symbol])
        for symbol, vector in zip(opened, reversed(vectors), strict=True):
            edit, state = tables.edits[vector, symbol, state]
            letters.append(edit)
    letters.append(INSERT * (_AT_END[state] // INSERT_COST))
    return cost, "".join(letters)


def _coded(messages: DataFrame) -> DataFrame:
    """Messages in order within each conversation's partition, with role and fault as one number."""
    text = F.coalesce("text", F.lit(""))
    said = messages.select("conv_id", "turn", "role", text.alias("text")).repartition("conv_id")
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.col("nth") > 1, DUPLICATE).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "nth"))
    return said.withColumn("nth", same).select("conv_id", place.alias("place"), "turn", "role", "text", (fault * 4 + role).alias("code"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)


def _batches(rows: Iterator[tuple], names: list[str], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows whose last column is text, in batches of about ``size`` characters."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 64 + len(row[-1])
        if length > size:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held, strict=True)], names)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held, strict=True)], names)


def _conv_type(messages: DataFrame) -> str:
    return messages.schema["conv_id"].dataType.simpleString()


def audit_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    ``messages`` has conv_id, turn, role and text; other columns are ignored. Columns returned: conv_id; ``gaps``, turn
    numbers missing between the first and the last; ``blank``, ``duplicate`` (role and text said earlier) and
    ``truncated`` (no closing ``.``, ``!`` or ``?``), where only the first fault of a message counts; ``illegal``,
    neighbours whose roles cannot follow each other; ``cost``; and ``audit``, one letter for each edit in order (K kept,
    R other role, D deleted, I inserted). Blank and duplicate messages are always deleted, and a truncated one that stays
    costs 1.

    Messages sort by turn (null first), role and text; repeated rows are duplicates. Null text is blank. A role counts by
    its first letter; null and unknown roles must change or go. Rows without a conversation number form one
    conversation. An empty table gives an empty one. A task keeps one byte for each message of a conversation, never its
    texts, however long it is.
    """
    tables = repair_tables()

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def audited() -> Iterator[tuple]:
            for conv_id, said in groupby(_rows(batches), itemgetter(0)):
                codes, first, last, turns = bytearray(), None, None, 0
                for _, turn, code in said:
                    codes.append(code)
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
                codes = np.frombuffer(codes, np.uint8).astype(np.int64)
                faults, roles = codes // 4, codes % 4
                follows = np.isin(roles[:-1] * 4 + roles[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
                cost, audit = cheapest_edits(np.minimum(codes, _MUST_GO), tables)
                gaps = 0 if first is None else last - first + 1 - turns
                yield (conv_id, gaps, *(int((faults == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)), int((~follows).sum()), cost, audit)

        yield from _batches(audited(), ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    coded = _coded(messages).sortWithinPartitions("conv_id", "place").select("conv_id", "turn", "code")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return coded.mapInArrow(audits, f"conv_id {_conv_type(messages)}, {counts}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Repaired messages from rows that hold, for each conversation, first its audit and then its messages."""
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        place, due = 0, "user"
        for letter in next(rows)[-1]:
            role, text = (due, "") if letter == INSERT else next(rows)[2:]
            if letter == DELETE:
                continue
            role = role if letter == KEEP else due
            due = "assistant" if role[0] == "u" else "user"
            place += 1
            yield conv_id, place, role, text


def _edited_parts(messages: DataFrame, audits: DataFrame) -> DataFrame:
    heads = audits.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = heads.unionByName(_coded(messages).select("conv_id", "place", "role", "text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    names = ["conv_id", "place", "role", "text"]
    return rows.mapInArrow(lambda batches: _batches(_edited(batches), names), f"conv_id {_conv_type(messages)}, place long, role string, text string")


def repaired_messages(messages: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of every conversation after its cheapest repair; ``place`` counts from 1.

    Inserted messages have empty text. Conversations of which nothing stays give no row. Texts stream through a task one
    batch at a time. For everything else see ``audit_conversations``.
    """
    return _edited_parts(messages, audit_conversations(messages))


def audits_with_hashes(messages: DataFrame) -> DataFrame:
    """The result of ``audit_conversations`` with ``repaired_sha256``, the hash of each repaired conversation.

    Hashed are its messages as ``role:text``, joined by line feeds, so that equal conversations can be found.
    """
    audits = audit_conversations(messages)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed() -> Iterator[tuple]:
            for conv_id, said in groupby(_rows(batches), itemgetter(0)):
                digest = hashlib.sha256()
                for _, place, role, text in said:
                    digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
                yield conv_id, digest.hexdigest()

        yield from _batches(hashed(), ["hashed_id", "digest"])

    # the parts hold whole conversations, so a sort within them is enough
    parts = _edited_parts(messages, audits).sortWithinPartitions("conv_id", "place")
    found = parts.mapInArrow(digests, f"hashed_id {_conv_type(messages)}, digest string")
    joined = audits.join(found, F.col("conv_id").eqNullSafe(F.col("hashed_id")), "left")
    nothing = hashlib.sha256().hexdigest()
    return joined.select(*audits.columns, F.coalesce("digest", F.lit(nothing)).alias("repaired_sha256"))
