"""Conversation repair: the cheapest edits that make every conversation well formed.

A well-formed conversation has turns of the roles user and assistant in
alternation, from a user to an assistant, after at most one system turn.  Turns
may be kept (free), given another role (1), deleted (2) or inserted without text
(5).  Blank and repeated turns must be deleted; a turn whose text is cut off costs
5 more unless it is deleted.

Which edits are cheapest depends only on each turn's role and fault, so equal
turns in a row form one run.  The cost of a run is a matrix over the four states
that a conversation can be in, and min-plus powers of it, kept by powers of two,
advance any run in a few steps.  Texts are needed only to write the result, and pass
once through a sorted stream without being held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import written

#: Characters of a text that order different turns of one number; its digest decides after them.
ORDER_CHARS = 64
ROLES = "sua"
#: States: nothing yet, after the system turn, after a user, after an assistant.
_NEXT = (2, 2, 3, 2)
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_NEVER = 1 << 60
_AT_END = (0, 10, 5, 0)
_END_INSERTS = ("", "II", "I", "")
_FINE, _CUT_OFF, _BLANK, _REPEATED = range(4)

Vector = tuple[int, int, int, int]


# ---------------------------------------------------------------- cheapest edits

def _options(symbol: int) -> list[list[tuple[str, int, int]]]:
    """Per state, the edits of one turn: (initial, cost, next state)."""
    role, fault = symbol // 4, symbol % 4
    options = [[("D", 2, state)] for state in range(4)]
    if fault in (_FINE, _CUT_OFF):
        more = 5 * (fault == _CUT_OFF)
        for state in range(4):
            kept = _KEPT[ROLES[role]].get(state) if role < len(ROLES) else None
            if kept is not None:
                options[state].append(("K", more, kept))
            options[state].append(("R", more + 1, _NEXT[state]))
    return options


_OPTIONS = [_options(symbol) for symbol in range(16)]


@lru_cache(None)
def _power(symbol: int, k: int) -> tuple[Vector, ...]:
    """Least cost between the states over 2**k equal turns, inserted turns included."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in range(4)) for b in range(4)) for a in range(4))
    rows = []
    for state in range(4):
        row, inserted = [_NEVER] * 4, 0
        for _ in range(4):
            for _, cost, to in _OPTIONS[symbol][state]:
                row[to] = min(row[to], inserted + cost)
            state, inserted = _NEXT[state], inserted + 5
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: int, turns: int, after: Vector) -> Vector:
    """Least cost to the end from each state before a run, given those after it."""
    k = 0
    while turns:
        if turns & 1:
            step = _power(symbol, k)
            after = tuple(min(row[to] + after[to] for to in range(4)) for row in step)
        turns, k = turns >> 1, k + 1
    return after


@lru_cache(1 << 16)
def _unrolled(symbol: int, turns: int, state: int, after: Vector) -> tuple[str, int]:
    """The first in order of the cheapest edits of a run, and the state after it.

    ``after`` is relative to its smallest entry, so the halves of a long run soon
    repeat and are taken from the cache.
    """
    if turns > 1:
        second = turns // 2
        first, state = _unrolled(symbol, turns - second, state, _relative(_before(symbol, second, after)))
        rest, state = _unrolled(symbol, second, state, after)
        return first + rest, state
    edits = ""
    while True:
        least = _before(symbol, 1, after)[state]
        choices = [(edit, to) for edit, cost, to in _OPTIONS[symbol][state] if cost + after[to] == least]
        if 5 + _before(symbol, 1, after)[_NEXT[state]] == least:
            choices.append(("I", _NEXT[state]))
        edit, state = min(choices)
        edits += edit
        if edit != "I":
            return edits, state


def _relative(costs: Vector) -> Vector:
    low = min(costs)
    return tuple(min(c - low, _NEVER) for c in costs)


@lru_cache(1 << 16)
def cheapest_edits(runs: tuple[tuple[int, int], ...]) -> tuple[int, str]:
    """(cost, initials of the edits) for runs of ``(symbol, turns)``, see :func:`symbol_sql`.

    K keeps, R gives another role, D deletes and I inserts a turn; of equally cheap
    edits those first in alphabetical order are taken.
    """
    after = [_AT_END]
    for symbol, turns in reversed(runs):
        after.append(_before(symbol, turns, after[-1]))
    cost, state, edits = after.pop()[0], 0, []
    for symbol, turns in runs:
        some, state = _unrolled(symbol, turns, state, _relative(after.pop()))
        edits.append(some)
    return cost, "".join(edits) + _END_INSERTS[state]


# ---------------------------------------------------------------- runs of equal turns

def symbol_sql(role: str, text: str) -> str:
    """A turn's role (by its first letter) and fault as one number; repeats are added later."""
    fault = f"CASE WHEN {text} RLIKE '^[\\\\x20\\\\x09-\\\\x0D]*\\\\z' THEN {_BLANK} WHEN {text} RLIKE '[.!?][\\\\x20\\\\x09-\\\\x0D]*\\\\z' THEN {_FINE} ELSE {_CUT_OFF} END"
    return f"CASE left({role}, 1) WHEN 's' THEN 0 WHEN 'u' THEN 4 WHEN 'a' THEN 8 ELSE 12 END + {fault}"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each conversation from sorted turns, one row per conversation and batch."""
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        conv, part, symbol, first, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("conv_id", "part", "symbol", "first", "copies"))
        blank, once = symbol % 4 == _BLANK, np.minimum(copies, first)
        codes = np.stack([symbol, np.where(blank, symbol, symbol // 4 * 4 + _REPEATED)], 1).ravel()
        sizes = np.stack([once, copies - once], 1).ravel()
        owner = np.repeat(conv, 2)
        some = sizes > 0
        codes, sizes, owner = codes[some], sizes[some], owner[some]
        starts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))) if len(codes) else np.zeros(0, np.int64)
        codes, owner = codes[starts], owner[starts]
        sizes = np.add.reduceat(sizes, starts) if len(starts) else sizes

        heads = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        bounds = np.append(np.searchsorted(owner, conv[heads]), len(owner)).astype(np.int32)
        turn = batch.column("turn").to_numpy(zero_copy_only=False).astype(np.float64) if batch.column("turn").null_count == batch.num_rows else batch.column("turn").fill_null(0).to_numpy()
        there = ~np.asarray(batch.column("turn").is_null()) & (copies > 0)
        lows, highs, counts = [], [], []
        for a, b in zip(heads, np.append(heads[1:], len(conv))):
            own = turn[a:b][there[a:b]]
            lows.append(int(own[0]) if len(own) else None)
            highs.append(int(own[-1]) if len(own) else None)
            counts.append(int(np.count_nonzero(own[1:] != own[:-1])) + 1 if len(own) else 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(conv[heads], pa.int64()), pa.array((part[heads].astype(np.int64) << 32) + number, pa.int64()),
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(codes.astype(np.int32))),
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(sizes.astype(np.int64))),
             pa.array(lows, pa.int64()), pa.array(highs, pa.int64()), pa.array(counts, pa.int64())],
            ["conv_id", "at", "codes", "sizes", "low", "high", "turns"],
        )


_MEASURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLAN = "conv_id long, " + ", ".join(f"{m} long" for m in _MEASURES) + ", audit string"


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures and edits of each conversation from all its runs."""
    for batch in batches:
        rows = []
        for conv, segments in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            runs: list[list[int]] = []
            low = high = None
            turns = 0
            for part in segments:
                for code, size in zip(part["codes"], part["sizes"]):
                    if runs and runs[-1][0] == code:
                        runs[-1][1] += size
                    else:
                        runs.append([code, size])
                if part["turns"]:
                    turns += part["turns"] - (part["low"] == high)
                    low, high = part["low"] if low is None else low, part["high"]
            faults = [0] * 4
            illegal = 0
            for at, (code, size) in enumerate(runs):
                faults[code % 4] += size
                illegal += size - 1
                if at:
                    illegal += (runs[at - 1][0] // 4, code // 4) not in ((0, 1), (1, 2), (2, 1))
            cost, edits = cheapest_edits(tuple(map(tuple, runs)))
            gaps = high - low + 1 - turns if turns else 0
            rows.append((conv, gaps, faults[_BLANK], faults[_REPEATED], faults[_CUT_OFF], illegal, cost, edits))
        columns = list(zip(*rows)) or [[]] * 8
        types = [pa.int64()] * 7 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *_MEASURES, "audit"])


def _turns(rows: DataFrame) -> DataFrame:
    """``rows`` with their nulls filled and their place within a turn of the same number."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return rows.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"), F.col("copies").cast("long").alias("copies"),
        F.substring(text, 1, ORDER_CHARS).alias("begin"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )


_ORDER = ["conv_id", "turn", "role", "begin", "digest"]


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Measures and cheapest edits per conversation; takes and ignores what :func:`repair_conversations` does.

    Equal turns are counted before they are shuffled, and turns are sorted over all
    tasks, so a long conversation is spread out.  What meets in one task are its runs,
    never longer than its string of edits.
    """
    facts = _turns(rows).selectExpr("*", f"{symbol_sql('role', 'text')} AS symbol")
    distinct = written(facts.groupBy(*_ORDER, "symbol").agg(F.sum("copies").alias("copies")), "turns")
    lowest = F.lit(-(1 << 63)).cast("long")
    since = (
        distinct.filter("copies > 0").groupBy("conv_id", "role", "digest")
        .agg(F.min(F.coalesce("turn", lowest)).alias("since"), F.count("*").alias("places")).filter("places > 1").drop("places")
    )
    marked = distinct.join(since, ["conv_id", "role", "digest"], "left").withColumn(
        "first", F.when(F.col("since").isNull() | (F.coalesce("turn", lowest) == F.col("since")), 1).otherwise(0).cast("long")
    )
    ranged = marked.select(*_ORDER, F.col("symbol").cast("long").alias("symbol"), "first", "copies")
    ordered = written(ranged, "marked").repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    numbered = ordered.select("conv_id", "turn", F.spark_partition_id().alias("part"), "symbol", "first", "copies")
    segments = numbered.mapInArrow(_runs, "conv_id long, at long, codes array<int>, sizes array<long>, low long, high long, turns long")
    together = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "codes", "sizes", "low", "high", "turns"))).alias("segments"))
    return together.mapInArrow(_planned, _PLAN)


# ---------------------------------------------------------------- writing the result

def _edited(plan: dict, turns: Iterator[tuple[str, str, int]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn that stays, in order."""
    edits, state = iter(plan["audit"]), 0

    def placed(edit: str, text: str) -> tuple[str, str, str]:
        nonlocal state
        state = _NEXT[state]
        return edit, "assistant" if state == 3 else "user", text

    for role, text, copies in turns:
        for _ in range(copies):
            while (edit := next(edits)) == "I":
                yield placed("I", "")
            if edit == "R":
                yield placed("R", text)
            elif edit == "K":
                state = _KEPT[role[0]][state]
                yield "K", role, text
    for edit in edits:
        yield placed(edit, "")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, int]]]]:
    """Each conversation's plan and, read on demand, its turns."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row:
        plan = row

        def turns():
            nonlocal row
            while (row := next(rows, None)) and row["audit"] is None:
                yield row["role"], row["text"], row["copies"]

        own = turns()
        yield plan, own
        for _ in own:
            pass


def _digests(batches):
    done: list[tuple] = []

    def batch():
        columns = list(zip(*done)) or [[]] * 9
        types = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *_MEASURES, "audit", "repaired_sha256"])

    for plan, turns in _conversations(batches):
        sha, between = hashlib.sha256(), b""
        for _, role, text in _edited(plan, turns):
            sha.update(between + f"{role}:{text}".encode())
            between = b"\n"
        done.append((plan["conv_id"], *(plan[m] for m in _MEASURES), plan["audit"], sha.hexdigest()))
        if len(done) >= 4096:
            yield batch()
            done.clear()
    yield batch()


def _lines(batches):
    done: list[tuple] = []

    def batch():
        columns = list(zip(*done)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "edit", "role", "text"])

    for plan, turns in _conversations(batches):
        for position, line in enumerate(_edited(plan, turns), 1):
            done.append((plan["conv_id"], position, *line))
            if len(done) >= 1024:
                yield batch()
                done.clear()
    yield batch()


def _streamed(rows: DataFrame) -> DataFrame:
    """Per conversation its plan followed by its turns, sorted within a partition."""
    columns = ["conv_id", "turn", "role", "text", "copies", "begin", "digest"]
    turns = _turns(rows).filter("copies > 0").select(*columns, *[F.lit(None).cast("long").alias(m) for m in _MEASURES], F.lit(None).cast("string").alias("audit"))
    both = turns.unionByName(written(plan_repairs(rows), "plans"), allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), *_ORDER[1:]]
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text", "copies", *_MEASURES, "audit")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, position, edit, role, text)``, one row per turn that stays.

    ``rows`` holds ``conv_id, turn, role, text, copies``; ``copies`` says how often a
    row occurs in succession, 0 only announcing its conversation.  Turns stand by
    number (null first), then by role and text.  A null role or text counts as one
    blank, rows without ``conv_id`` are left out, and other columns are ignored.
    ``edit`` is K for a kept turn, R for one with a new role and I for an inserted one.
    """
    return _streamed(rows).mapInArrow(_lines, "conv_id long, position long, edit string, role string, text string")


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and initials of its edits, and the repaired text's SHA-256.

    Takes the rows of :func:`repair_conversations`.  ``gaps`` counts missing turn
    numbers; ``blank``, ``duplicate`` and ``truncated`` the turns with these faults, each
    turn by its first; ``illegal`` neighbours whose roles may not follow each other.
    The text has a line ``role:text`` per turn.  A conversation without turns has
    zeros, no edits and the digest of an empty text.
    """
    return _streamed(rows).mapInArrow(_digests, _PLAN + ", repaired_sha256 string")
