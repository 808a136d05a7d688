"""Spelling variants: words that differ by one letter, and the form each stands for.

The words are held as a minimised acceptor: states that accept the same endings are
one state.  Composed with a transducer that inserts, deletes or replaces exactly one
letter, and with the acceptor again, it accepts exactly the pairs of near words, so
the pairs are read off the product and no word is compared with all others.

Two words that differ by one letter agree in their first or in their last half.
Words that share such a half form the language of one initial state, and initial
states are dealt to tasks.  A word has at most a few dozen near words per letter,
whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import written
from reelkit.llm.text_arrays import mix

#: Letters of words: ASCII and Latin-1.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
#: Words in the acceptor of one task, on average.
TASK_WORDS = 150_000
#: Edits followed at a time within a task.
STEP = 50_000

_U = np.uint64


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 1) -> DataFrame:
    """``(id_col, word)``: every run of letters of at least ``min_length``, with A to Z in lower case.

    Repeated words give repeated rows; null and empty texts give none.
    """
    runs = F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0)))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_col), runs.alias("word")).select(id_col, lower.alias("word"))


# ---------------------------------------------------------------- the acceptor

def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items repeated ``counts`` times: the item of each copy, and the copy's number."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Acceptor:
    """The minimised acceptor of sorted distinct words, each within the initial state ``group``.

    A word's number is its place in the list, which is also the sum of the numbers
    skipped by its letters, so a pair of paths tells its two words.  ``starts`` and
    ``starts_state`` list every beginning of a word: the first word with it and its state.
    """

    def __init__(self, letters: np.ndarray, offsets: np.ndarray, group: np.ndarray):
        lengths, n = np.diff(offsets), len(group)
        common = np.full(n, -1)
        open_ = np.flatnonzero(np.append(False, group[1:] == group[:-1]))
        depth = 0
        while len(open_):
            common[open_] = depth
            open_ = open_[(lengths[open_] > depth) & (lengths[open_ - 1] > depth)]
            open_ = open_[letters[offsets[open_] + depth] == letters[offsets[open_ - 1] + depth]]
            depth += 1
        # A node for each beginning, at the first word that has it.
        word, step = _spread(lengths - common)
        at = common[word] + 1 + step
        order = np.lexsort((word, at))
        word, at = word[order], at[order]
        level = np.searchsorted(at, np.arange(int(at[-1]) + 2)) if n else np.zeros(1, np.int64)
        final = lengths[word] == at
        letter = np.where(at > 0, letters[np.maximum(offsets[word] + at - 1, 0)] if len(letters) else 0, 0).astype(np.int64)
        parent = np.full(len(word), -1)
        sign = np.where(final, _U(0x9E3779B97F4A7C15), _U(1))
        for d in range(len(level) - 2, 0, -1):
            a, b, above = level[d], level[d + 1], level[d - 1]
            parent[a:b] = above + np.searchsorted(word[above:a], word[a:b], "right") - 1
            arcs = mix(mix(sign[a:b]) + letter[a:b].astype(_U) * _U(0xD6E8FEB86659FD93))
            heads = np.flatnonzero(np.append(True, parent[a + 1 : b] != parent[a : b - 1]))
            sign[parent[a:b][heads]] += np.add.reduceat(arcs, heads)
        _, first, state = np.unique(sign, return_index=True, return_inverse=True)
        self.starts, self.starts_state = word, state
        self.final = final[first]
        kept = np.zeros(len(word), bool)
        kept[first] = True
        arcs = np.flatnonzero((parent >= 0) & kept[parent]) if n else np.zeros(0, np.int64)
        arcs = arcs[np.lexsort((letter[arcs], state[parent[arcs]]))]
        self.source, self.letter, self.target = state[parent[arcs]], letter[arcs], state[arcs]
        self.skip = word[arcs] - word[parent[arcs]]
        self.first_arc = np.searchsorted(self.source, np.arange(len(first) + 1))
        self.key = self.source << 21 | self.letter

    def edits(self) -> Iterator[np.ndarray]:
        """The one-letter edits: rows (state, skipped and reached by one word, skipped and reached by the other)."""
        fan = np.diff(self.first_arc)
        for a in range(0, len(self.source), STEP):
            arc = np.arange(a, min(a + STEP, len(self.source)))
            source = self.source[arc]
            yield np.stack([source, self.skip[arc], self.target[arc], np.zeros_like(arc), source])
            own, other = _spread(self.first_arc[source] + fan[source] - arc - 1)
            one, two = arc[own], arc[own] + other + 1
            yield np.stack([self.source[one], self.skip[one], self.target[one], self.skip[two], self.target[two]])

    def near(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of two words that differ by one letter; a pair may come again."""
        order = np.argsort(self.starts_state, kind="stable")
        first = np.searchsorted(self.starts_state[order], np.arange(len(self.final) + 1))
        for open_ in self.edits():
            while open_.shape[1]:
                state, left, x, right, y = open_
                done = self.final[x] & self.final[y]
                own, copy = _spread((first[state[done] + 1] - first[state[done]]))
                base = self.starts[order[first[state[done]][own] + copy]]
                yield base + left[done][own], base + right[done][own]
                own, copy = _spread(self.first_arc[x + 1] - self.first_arc[x])
                arc = self.first_arc[x][own] + copy
                wanted = y[own] << 21 | self.letter[arc]
                other = np.minimum(np.searchsorted(self.key, wanted), max(len(self.key) - 1, 0))
                both = self.key[other] == wanted if len(wanted) else np.zeros(0, bool)
                own, arc, other = own[both], arc[both], other[both]
                open_ = np.stack([state[own], left[own] + self.skip[arc], self.target[arc], right[own] + self.skip[other], self.target[other]])


def _near_words(table: pa.Table) -> pa.Table:
    """Per word the number of its near words within the table's initial states, and the most frequent one."""
    table = table.take(pc.sort_indices(table, [("half", "ascending"), ("rest", "ascending")])).combine_chunks()
    rest, words = table.column("rest").combine_chunks(), table.column("word").combine_chunks()
    group = pc.rank(table.column("half"), tiebreaker="dense").to_numpy()
    longer, forward, n = (table.column(c).to_numpy() for c in ("longer", "forward", "n"))
    begin = table.column("begin").combine_chunks().dictionary_encode().indices.to_numpy()
    letters = np.frombuffer("".join(rest.to_pylist()).encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(rest).to_numpy())])
    pairs = [np.zeros(0, np.int64)]
    for a, b in Acceptor(letters, offsets, group).near():
        # Two longer words meet under their own length; words with one beginning under that.
        real = ~(longer[a] & longer[b]) & (forward[a] | (begin[a] != begin[b]))
        pairs.append(np.unique(np.minimum(a, b)[real] * len(words) + np.maximum(a, b)[real]))
    pairs = np.unique(np.concatenate(pairs))
    a, b = pairs // max(len(words), 1), pairs % max(len(words), 1)
    a, b = np.append(a, b), np.append(b, a)
    place = pc.rank(words, tiebreaker="dense").to_numpy()
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    heads = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else a
    return pa.table({
        "word": words.take(pa.array(a[heads])), "near": pa.array(np.diff(np.append(heads, len(a))), pa.int64()),
        "form": words.take(pa.array(b[heads])), "form_n": pa.array(n[b[heads]], pa.int64()),
    })


def _halves(words: DataFrame, min_length: int) -> DataFrame:
    """Each word within the initial states it shares with near words, by its own length and the one below.

    ``half`` names the initial state, ``rest`` is what its acceptor reads, and ``begin``
    tells whether two words that agree at the end also agree at the beginning.
    """
    lengths = F.array(F.col("length"), F.col("length") - 1)
    sized = words.withColumn("own", F.explode(lengths)).filter(F.col("own") >= min_length)
    cut = "CAST(own DIV 2 AS INT)"
    both = sized.selectExpr(
        "word", "n", "length > own AS longer", f"left(word, {cut}) AS begin",
        f"explode(array(struct(true AS forward, concat(own, '<', left(word, {cut})) AS half, substring(word, {cut} + 1) AS rest), "
        f"struct(false AS forward, concat(own, '>', right(word, own - {cut})) AS half, left(word, length - own + {cut}) AS rest))) AS side",
    )
    return both.select("word", "n", "longer", "begin", "side.*")


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The form that each word is a variant of: ``(word, form, root, n, n_near, form_n)``.

    ``words`` holds a row per occurrence.  Words of at least ``min_length`` letters and
    ``min_count`` occurrences count, each once.  Two are near when one inserted, deleted
    or replaced letter makes them equal.  A word's ``form`` is its most frequent near word
    (of equals the first in code-point order) if that is ``ratio`` times as frequent, else
    null; ``root`` follows forms to the last.  Null words are ignored, as are other columns.
    """
    if ratio <= 1 or min_length < 2:
        raise ValueError("ratio must be above 1, so that forms cannot lead back, and min_length at least 2")
    counted = words.select(F.col(word_col).cast("string").alias("word")).filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    known = written(counted.filter(F.col("n") >= min_count).withColumn("length", F.length("word")), "words")
    tasks = known.count() * 4 // TASK_WORDS + 1
    dealt = _halves(known, min_length).withColumn("task", F.pmod(F.xxhash64("half"), F.lit(tasks)))
    within = dealt.groupBy("task").applyInArrow(_near_words, "word string, near long, form string, form_n long")
    best = within.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    judged = known.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    forms = written(judged.select("word", "n", "n_near", F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")), "forms")

    # Each step doubles the forms that are followed; they grow by the ratio, so few steps are needed.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
