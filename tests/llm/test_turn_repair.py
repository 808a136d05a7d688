"""Conversation repair against an exhaustive search over edits.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from reelkit.llm.turn_repair import cheapest_edits, repair_conversations, repair_report

BLANK = re.compile(r"[\x20\x09-\x0d]*\Z")


def searched(turns):
    """(cost, edits, lines) by a best-first search over every way to edit ``(role, text, fault)``."""
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, edits, at, form, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", form):
            return cost, edits, lines
        if not re.fullmatch("s?(ua)*u?", form) or edits.endswith("IIII"):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, edits + "I", at, form + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, form, lines))
            if fault in ("", "truncated"):
                more = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, form + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, form + other[0], (*lines, f"{other}:{text}")))


def fault(turn, earlier):
    role, text = turn
    if BLANK.match(text):
        return "blank"
    if turn in earlier:
        return "duplicate"
    return "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def test_report_equals_the_exhaustive_search(spark):
    r = random.Random(4)
    rows, expected = [], {}
    for conv in range(120):
        turns = []
        for number in sorted((r.choice([None, *range(12)]) for _ in range(r.randint(0, 7))), key=lambda n: (n is not None, n)):
            turns.append((number, r.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), r.choice(["a.", "b!", "c? \n", "cut", " ", "", "d."])))
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        rows += [(conv, *t, 1, "x") for t in turns] + [(conv, 99, "user", "lost.", 0, "x")]
        seen, judged = set(), []
        for _, role, text in turns:
            judged.append((role, text, fault((role, text), seen)))
            seen.add((role, text))
        cost, edits, lines = searched(judged)
        numbers = [t[0] for t in turns if t[0] is not None]
        initials = [t[1][:1] for t in turns]
        expected[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(sum(f == k for *_, f in judged) for k in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies int, audit string")
    found = {x.conv_id: tuple(x)[1:] for x in repair_report(df).collect()}
    assert found == expected
    assert repair_report(df.limit(0)).count() == 0


def test_long_runs_and_nulls(spark):
    # 100,000 equal turns of one conversation: all but the first are repeats.
    rows = [(1, 5, "user", "Hello.", 100_000), (1, 6, "assistant", None, 1), (1, 7, None, "Who?", 1), (None, 1, "user", "x.", 1), (2, None, None, None, 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies long")
    found = {x.conv_id: x for x in repair_report(df).collect()}
    assert set(found) == {1, 2}
    assert (found[1].duplicate, found[1].blank, found[1].illegal) == (99_999, 1, 99_999 + 1)
    assert found[1].audit == "K" + "D" * 100_000 + "R" and found[1].cost == 200_001
    assert (found[2].blank, found[2].cost, found[2].audit) == (1, 2, "D")
    assert [(x.conv_id, x.edit, x.role, x.text) for x in repair_conversations(df).sort("conv_id", "position").collect()] == [
        (1, "K", "user", "Hello."), (1, "R", "assistant", "Who?")]


@pytest.mark.parametrize("turns", [1, 2, 3, 17, 64])
def test_runs_cost_the_same_as_single_turns(turns):
    for symbol in range(16):
        cost, edits = cheapest_edits(((4, 1), (symbol, turns), (8, 1)))
        assert (cost, edits) == cheapest_edits(((4, 1), *[(symbol, 1)] * turns, (8, 1)))
