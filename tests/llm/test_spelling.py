"""Spelling variants against a comparison of all words.

All words are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelkit.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared(words, min_length=7):
    n = {w: k for w, k in Counter(words).items() if len(w) >= min_length and k >= 2}
    own = {}
    for w in n:
        others = [v for v in n if near(w, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        own[w] = (best if best and n[best] >= 10 * n[w] else None, len(others))
    rows = set()
    for w, (form, count) in own.items():
        root = w
        while own[root][0]:
            root = own[root][0]
        rows.add((w, form, root, n[w], count, n[form] if form else None))
    return rows


@pytest.mark.parametrize("task_words,step", [(150_000, 50_000), (300, 7)])
def test_variants_equal_the_comparison_of_all_words(spark, monkeypatch, task_words, step):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    monkeypatch.setattr(spelling, "STEP", step)
    r = random.Random(8)
    words = []
    for _ in range(60):
        word = "".join(r.choice("aab\u00e9z") for _ in range(r.randint(6, 13)))
        words += [word] * r.choice([1, 2, 30, 400])
        for _ in range(6):
            at = r.randrange(len(word))
            word = word[:at] + r.choice(["", "a", "z", "ba"]) + word[at + r.randint(0, 1) :]
            words += [word] * r.choice([1, 2, 3, 40])
    words += ["a" * k for k in range(5, 12) for _ in range(2 + 10 ** (k - 7) if 7 <= k < 11 else 2)]
    words += ["x" * 3000, "x" * 3001] * 2 + [None]
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    expected = compared([w for w in words if w])
    assert any(root != form for _, form, root, *_ in expected if form)
    assert {tuple(x) for x in spelling.spelling_variants(df).collect()} == expected
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "One-Two \u00c9COLE stra\u00dfe42x \u0141ab", "word " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = Counter(
        (i, "".join(c.lower() if c.isascii() else c for c in w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-z\u00C0-\u00FF]+", t or "") if len(w) >= 3
    )
    assert Counter(map(tuple, spelling.text_words(df, min_length=3).collect())) == expected
