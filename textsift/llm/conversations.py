"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn, at least one pair, or no turns at all. Every turn is kept, given the
role of user or assistant, or deleted, and empty turns may be inserted; the cheapest
edits that give a sound conversation are made. Blank and repeated turns must go, and
keeping a cut-off one costs extra.

The edits are found by dynamic programming over the turns, last to first: the cost of
making the rest sound, for each state the conversation can be in. These vectors are
kept only at checkpoints, about as many as the square root of the number of turns.
Walking forward, the vectors between two checkpoints are worked out again, and of the
edits that are on a cheapest way the first in ASCII order is taken: D(elete),
I(nsert), K(eep), R(ole). So a conversation takes one byte a turn and little more; its
result holds a letter for each turn anyway. Texts are read once more afterwards, in
order, for the hash of the repaired conversation; no task keeps them.

Turns follow each other by ``turn``, nulls first; those with the same number by role
and then by a hash of the text. Null roles and texts count as a single blank. Rows
without a conv_id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import stored

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
_NEVER = 1 << 60
#: After no turn, a system, a user and an assistant turn: the state each kept role leads to.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"s": (_SYSTEM, None, None, None), "u": (_USER, _USER, None, _USER), "a": (None, None, _ASSISTANT, None)}
#: The state that a turn with the role expected next leads to.
_EXPECTED = _USER, _USER, _ASSISTANT, _USER
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: A turn as one byte: its role's initial (other ones: x), with what is wrong with it on top.
_INITIALS = "suax"
_MUST_GO, _IS_CUT_OFF = 4, 8
_WHITE = r"\x20\x09-\x0D"


def _choices(turn: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits of a turn in ASCII order: letter, cost to the end, and state after it."""
    found = [("D", DELETE + after[state], state)]
    if not turn & _MUST_GO:
        extra = CUT_OFF if turn & _IS_CUT_OFF else 0
        kept = _NEXT.get(_INITIALS[turn & 3], (None,) * 4)[state]
        if kept is not None:
            found.append(("K", extra + after[kept], kept))
        found.append(("R", RELABEL + extra + after[_EXPECTED[state]], _EXPECTED[state]))
    return found


def _costs(turn: int | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each state before ``turn`` (None: before the end), inserted turns included."""
    costs = after if turn is None else [min(c for _, c, _ in _choices(turn, s, after)) for s in range(4)]
    # Two insertions in a row lead back to where they began, so one step is enough.
    return tuple(min(costs[s], INSERT + costs[_EXPECTED[s]], 2 * INSERT + costs[_EXPECTED[_EXPECTED[s]]]) for s in range(4))


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Least cost and the ASCII-least edits of a conversation given as one byte per turn."""
    step = isqrt(len(turns)) + 1
    end = _costs(None, (0, _NEVER, _NEVER, 0))
    checkpoints, after = {}, end
    for k in range(len(turns) - 1, -1, -1):
        if (k + 1) % step == 0 or k == len(turns) - 1:
            checkpoints[k // step] = after
        after = _costs(turns[k], after)
    total, state, letters = after[_START], _START, []
    for block in range(len(checkpoints)):
        rows = turns[block * step : (block + 1) * step]
        vectors = [checkpoints[block]]
        for turn in reversed(rows):
            vectors.append(_costs(turn, vectors[-1]))
        for turn in rows:
            before, letter = vectors.pop(), "I"
            while letter == "I":
                inserted = _EXPECTED[state]
                edits = [*_choices(turn, state, vectors[-1]), ("I", INSERT + before[inserted], inserted)]
                letter, _, state = min(e for e in edits if e[1] == before[state])
                letters.append(letter)
    while state in (_SYSTEM, _USER):
        letters.append("I")
        state = _EXPECTED[state]
    return total, "".join(letters)


class _Repair:
    """A conversation's repaired turns, hashed as they come."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, _START
        self.digest, self.empty = hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def insert(self) -> None:
        """Write the turns that are inserted here."""
        while self.edits[self.at : self.at + 1] == "I":
            self.state = _EXPECTED[self.state]
            self._write(_ROLES[self.state], "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = _NEXT[role[0]][self.state]
            self._write(role, text)
        elif edit == "R":
            self.state = _EXPECTED[self.state]
            self._write(_ROLES[self.state], text)


def _order(role: Column, text: Column) -> Column:
    """Role and text in 128 bits behind the role, which tells turns apart and puts equal ones side by side."""
    return F.struct(role.alias("role"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit("text"), text, role).alias("h2"))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and edits of each conversation, whose turns follow each other."""
    names = "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    types = [pa.int64()] * 7 + [pa.string()]
    done: list[tuple] = []

    def finish() -> None:
        cost, audit = cheapest_edits(bytes(turns))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        done.append((conv_id, gaps, *faults, illegal, cost, audit))

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
        done.clear()
        return rows

    conv_id, turns = None, bytearray()
    faults, illegal, numbers, before, previous = [0, 0, 0], 0, None, None, ""
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "h1", "h2", "fault", "earlier")), strict=True):
            if row[0] != conv_id and turns:
                finish()
                turns = bytearray()
            if not turns:
                conv_id, faults, illegal, numbers, before, previous = row[0], [0, 0, 0], 0, None, None, ""
            _, number, role, h1, h2, fault, earlier = row
            if not fault & _MUST_GO and (earlier or (number, h1, h2) == before):
                fault = _MUST_GO
                faults[1] += 1
            elif fault:
                faults[0 if fault & _MUST_GO else 2] += 1
            illegal += bool(turns) and previous + role[:1] not in ("su", "ua", "au")
            if number is not None:
                low, last, distinct = numbers or (number, None, 0)
                numbers = low, number, distinct + (number != last)
            before, previous = (number, h1, h2), role[:1]
            turns.append("sua".find(role[:1] or "x") % 4 | fault)
        if len(done) > 1000:
            yield flush()
    if turns:
        finish()
    if done:
        yield flush()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """conv_id and repaired_sha256 from rows that hold a conversation's edits first and then its turns."""
    conv_id, repair, ids, hashes = None, None, [], []
    for batch in batches:
        for row_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if is_turn:
                repair.turn(role, text)
                continue
            if repair:
                repair.insert()
                ids.append(conv_id)
                hashes.append(repair.digest.hexdigest())
            conv_id, repair = row_id, _Repair(text)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], names=["conv_id", "repaired_sha256"])
        ids, hashes = [], []
    if repair:
        repair.insert()
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([repair.digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def repair_conversations(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation of ``conversations`` (conv_id, turn, role, text), and its repair.

    Returns a row per conv_id: ``gaps``, the turn numbers missing between its least and
    greatest; ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated``
    (the text doesn't end in ``.``, ``!`` or ``?``) turns, each turn counted for its
    first fault; ``illegal``, the neighbours whose roles may not follow each other;
    ``cost`` and ``audit``, the edits' initials in order; and ``repaired_sha256``, the
    hash of the repaired turns as lines ``role:text``. ``ids`` (conv_id, distinct) names
    the conversations to report, those without any turn included.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    keyed = rows.select("conv_id", "turn", "text", _order(F.col("role"), F.col("text")).alias("key")).select("conv_id", "turn", "text", "key.*")
    words, cut_off = F.col("text").rlike(f"[^{_WHITE}]"), ~F.col("text").rlike(rf"[.!?][{_WHITE}]*\z")
    fault = F.when(~words, _MUST_GO).when(cut_off, _IS_CUT_OFF).otherwise(0).alias("fault")
    turns = keyed.select("conv_id", "turn", "role", "h1", "h2", fault)
    place = F.struct(F.isnotnull("turn"), "turn")
    first = turns.groupBy("conv_id", "h1", "h2").agg(F.min(place).alias("first"))
    first = first.toDF("first_id", "first_h1", "first_h2", "first")
    same = F.col("conv_id").eqNullSafe(F.col("first_id")) & (F.col("h1") == F.col("first_h1")) & (F.col("h2") == F.col("first_h2"))
    turns = turns.join(first, same).select(*turns.columns, (place > F.col("first")).alias("earlier"))
    order = "conv_id", "turn", "role", "h1", "h2"
    audits = turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        _audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )
    audits = stored(audits, "conversation-edits")
    nothing = [F.lit(None).cast("long").alias(c) for c in ("turn", "h1", "h2")]
    edits = audits.select("conv_id", F.lit(False).alias("is_turn"), *nothing, F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(keyed.withColumn("is_turn", F.lit(True)))
    hashes = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "h1", "h2").mapInArrow(
        _hashed, "conv_id long, repaired_sha256 string"
    )
    repaired = audits.join(hashes.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    if ids is None:
        return repaired
    wanted = ids.select(F.col("conv_id").cast("long").alias("_id"))
    found = wanted.join(repaired, F.col("_id").eqNullSafe(F.col("conv_id")), "left").withColumn("conv_id", F.col("_id")).drop("_id")
    counts = [c for c in repaired.columns if c not in ("conv_id", "audit", "repaired_sha256")]
    return found.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
