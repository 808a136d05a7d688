"""Benchmark decontamination: find test items that occur in documents with few edits.

An item of length L may differ from a passage by up to ``L * error_rate``
single-character edits.  Cut into one piece more than that budget, at least one
piece must occur unchanged (the pigeonhole principle), so documents are searched
for exact pieces only, and each hit is verified with the bit-parallel edit
distance of Myers around the place it points to.

Items are a query set held against all documents: they are taken in blocks of
bounded size, each block is sent to every task, and documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm import text_arrays as ta
from reelkit.llm.storage import documents, written

#: Characters of items sent to the tasks at a time.
BLOCK_CHARS = 8_000_000
#: Bytes of a piece that are looked up; shorter pieces are looked up whole.
PIECE_BYTES = 16

_RESULT = "doc_id long, item_id long, edits int, matched string"


def normalised(text: str | None) -> str:
    """Lower case, with each run of white space as one blank."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """(edits, end) of the passage of ``text`` nearest to ``item``, the first if several are.

    Myers' algorithm: each column of the edit table is held as two bit vectors
    of vertical differences, so a character of text costs a few operations on
    integers of ``len(item)`` bits.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus), plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal & full
        if score < best[0]:
            best = (score, end)
    return best


def _grams(data: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """For each of ``sizes``, the hash of so many bytes from each position on."""
    h, step, found = ta._BYTE_VALUES[data], 1, {}
    for size in sorted(sizes):
        while 2 * step <= size:
            h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:] if len(h) > step else h[:0]
            h ^= h >> np.uint64(29)
            step *= 2
        # Two overlapping hashes of a power of two cover any size between.
        more = size - step
        found[size] = h if not more else ta.mix(h[:-more] * np.uint64(0xD6E8FEB86659FD93) + h[more:]) if len(h) > more else h[:0]
    return found


class _Block:
    """The pieces of some items, looked up by the hash of their first bytes."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int(len(t) * error_rate)) for i, t in items]
        found: dict[int, list[tuple[int, int, int, bytes]]] = {}
        for at, (_, text, budget) in enumerate(self.items):
            # Pieces end between characters, so that one edit spoils one piece.
            cuts = [k * len(text) // (budget + 1) for k in range(budget + 2)]
            offset = 0
            for a, b in zip(cuts, cuts[1:]):
                piece = text[a:b].encode()
                if piece:
                    size = min(len(piece), PIECE_BYTES)
                    found.setdefault(size, []).append((int(_grams(np.frombuffer(piece[:size], np.uint8), [size])[size][0]), at, offset, piece))
                offset += len(piece)
        self.sizes = sorted(found)
        self.pieces = {}
        for size, pieces in found.items():
            pieces.sort(key=lambda x: x[0])
            keys = np.array([x[0] for x in pieces], np.uint64)
            seen = np.zeros(1 << 22, bool)
            seen[keys >> np.uint64(42)] = True
            self.pieces[size] = keys, pieces, seen

    def hits(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(position, item, offset in the item) of every piece found."""
        text = data.tobytes()
        for size, grams in _grams(data, self.sizes).items():
            keys, pieces, seen = self.pieces[size]
            at = np.flatnonzero(seen[grams >> np.uint64(42)])
            low, high = (np.searchsorted(keys, grams[at], side) for side in ("left", "right"))
            some = high > low
            for p, a, b in zip(at[some].tolist(), low[some].tolist(), high[some].tolist()):
                for _, item, offset, piece in pieces[a:b]:
                    if text.startswith(piece, p):
                        yield p, item, offset


def _search(block: _Block):
    def found(doc: int, data: bytes, hits: list[tuple[int, int, int]]):
        by_item: dict[int, set[int]] = {}
        for p, item, offset in hits:
            by_item.setdefault(item, set()).add(p - offset)
        for item, begins in by_item.items():
            item_id, text, budget = block.items[item]
            size, best, last = len(text.encode()), None, None
            room = budget * (1 if text.isascii() and data.isascii() else 4)  # bytes that the edits can take
            for begin in sorted(begins):
                if last is not None and begin - last <= room:
                    continue  # the window around the previous begin holds this one
                last = begin
                window = data[max(0, begin - room) : max(0, begin) + size + 2 * room].decode(errors="ignore")
                edits, end = best_match(text, window)
                if edits <= budget and (best is None or edits < best[0]):
                    best = (edits, window[max(0, end - len(text) - edits) : end])
                if best and best[0] == 0:
                    break
            if best:
                yield doc, item_id, *best

    def run(batches):
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            texts = [normalised(t).encode() for t in batch.column(1).to_pylist()]
            sizes = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
            for i, j in ta.chunks(sizes):
                hits: dict[int, list] = {}
                for p, item, offset in block.hits(np.frombuffer(b"\0".join(texts[i:j]), np.uint8)):
                    doc = int(np.searchsorted(sizes, sizes[i] + p, "right")) - 1
                    hits.setdefault(doc, []).append((p + int(sizes[i] - sizes[doc]), item, offset))
                for doc, own in hits.items():
                    rows += found(ids[doc], texts[doc], own)
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.string())],
                ["doc_id", "item_id", "edits", "matched"],
            )

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        text = normalised(text)
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", error_rate: float = 0.06,
) -> DataFrame:
    """One row for each document and item found in it: ``(doc_id, item_id, edits, matched)``.

    ``edits`` is the least edit distance found, ``matched`` the passage, both on
    text in lower case with single blanks.  An item of n characters may differ by
    ``n * error_rate`` edits, rounded down, so short ones must occur as they are.  Null
    and blank items are never found.  Null and empty documents hold nothing.  A repeated document row repeats its rows, and
    items of equal text are all reported.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    wanted = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("string")).filter(F.col(item_text_col).isNotNull())
    found = None
    for block in _blocks(wanted):
        part = texts.mapInArrow(_search(_Block(block, error_rate)), _RESULT)
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; rows with a null id are kept unchecked."""
    leaking = written(find_leaks(docs, items, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct(), "leaking")
    return docs.join(leaking, id_col, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits: up to 6% of the item's length."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
