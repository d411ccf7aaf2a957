"""Conversation repair against all edits tried one by one. The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from textsift.llm import conversations as cv

SOUND = re.compile(r"(s?(ua)+)?")


def plain_edits(rows):
    """Least cost, audit and repaired turns by trying every series of edits with up to two insertions in a row."""
    best = None
    seen, faults = set(), []
    for role, text in rows:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if blank else "duplicate" if (role, text) in seen else None
        cut = not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
        faults.append(fault or ("truncated" if cut else None))
        seen.add((role, text))

    def grow(at, turns, cost, audit):
        nonlocal best
        initials = "".join(r[:1] for r, _ in turns)
        if not re.fullmatch(r"s?(ua)*u?", initials) or best and cost > best[0]:
            return
        if at == len(rows) and SOUND.fullmatch(initials):
            best = min(best or (cost, audit, turns), (cost, audit, turns))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            grow(at + 1, turns, cost + 2, audit + "D")
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                grow(at + 1, [*turns, (role, text)], cost + extra, audit + "K")
                for new in ("user", "assistant"):
                    grow(at + 1, [*turns, (new, text)], cost + extra + 1, audit + "R")
        if audit[-2:] != "II":
            for new in ("user", "assistant"):
                grow(at, [*turns, (new, "")], cost + 5, audit + "I")

    grow(0, [], 0, "")
    return *best, faults


def expected(rows):
    """The result of a conversation of (turn, role, text)."""
    cost, audit, turns, faults = plain_edits([(r, t) for _, r, t in rows])
    numbers = {n for n, _, _ in rows if n is not None}
    initials = [r[:1] for _, r, _ in rows]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    }


def some_conversation(seed):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why", "", " \n", "So? "]
    rows, turn = [], None if draw.random() < 0.2 else 0
    for _ in range(draw.randint(1, 6)):
        rows.append((turn, draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(texts) if draw.random() < 0.7 else f"Made up {seed} {len(rows)}."))
        turn = (turn or 0) + draw.randint(1, 2)
        if draw.random() < 0.15:
            rows.append(rows[-1])
    return rows


def test_repair_equals_all_edits_tried(spark):
    chats = {k: some_conversation(k) for k in range(120)}
    rows = [(k, *turn, "x") for k, chat in chats.items() for turn in chat]
    random.Random(1).shuffle(rows)
    found = cv.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string"))
    found = {r.conv_id: r.asDict() for r in found.collect()}
    assert found == {k: {"conv_id": k, **expected(chat)} for k, chat in chats.items()}


@pytest.mark.parametrize("length", [0, 1, 2, 5, 24, 25, 26, 1000])
def test_checkpoints_change_no_edit(length, monkeypatch):
    draw = random.Random(length)
    turns = bytes(draw.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 10]) for _ in range(length))
    found = cv.cheapest_edits(turns)
    monkeypatch.setattr(cv, "isqrt", lambda n: n)  # a single checkpoint
    assert cv.cheapest_edits(turns) == found


def test_nulls_and_conversations_without_turns(spark):
    rows = [(None, None, None, None), (1, None, "user", "Hello."), (1, 3, "assistant", "Hello!")]
    ids = spark.createDataFrame([(None,), (1,), (2,)], "conv_id long")
    found = cv.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ids)
    found = {r.conv_id: r.asDict() for r in found.collect()}
    nothing = hashlib.sha256().hexdigest()
    assert found[None] == {"conv_id": None, **expected([(None, " ", " ")])}
    assert found[1] == {"conv_id": 1, **expected([r[1:] for r in rows[1:]])}
    assert found[2] == {"conv_id": 2} | dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0) | {"audit": "", "repaired_sha256": nothing}


def test_an_empty_table_gives_no_rows(spark):
    assert cv.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
