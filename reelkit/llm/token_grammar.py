"""Token ids in shard files, compressed by a grammar that allows random access.

Documents are encoded in ascending id order; each shard holds the ids of a run of
documents.  Re-Pair compression repeatedly replaces the most frequent pairs of
neighbouring symbols by new symbols; the shard stores these rules and how many ids
each expands to, so any document, or any range of its ids, is decoded alone.

The tokenizer's own splitting rule cuts texts into pieces that are encoded
independently.  The same cuts are found here for many texts at a time, and the
tokenizer encodes each distinct piece once per worker.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm import text_arrays as ta
from reelkit.llm.storage import documents, open_store, written
from reelkit.sources.locations import run_folder

#: Appended to every document.
END_ID = 0
#: Ids per shard, about; bounds the memory of a task.
SHARD_IDS = 1 << 22
#: Compression passes over a shard, new symbols of each at most, and the least count of a pair.
PASSES, NEW_SYMBOLS, LEAST_COUNT = 5, 4096, 24
#: Distinct pieces a worker remembers before it starts afresh.
REMEMBERED = 3_000_000
#: First bytes of a shard file; its header has the numbers of documents, rules, symbols and the first new symbol.
MAGIC, HEADER = b"RPAIR001", "<8sQQQQ"

_LETTER, _NUMBER, _SPACE, _OTHER, _UNKNOWN = range(5)


def _kind(code: int) -> int:
    c = chr(code)
    if c.isspace() and not 0x1C <= code <= 0x1F:
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(c)[0], _OTHER)


_kinds = np.full(0x110000, _UNKNOWN, np.uint8)
_kinds[:128] = [_kind(c) for c in range(128)]


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 belongs to."""
    kinds = _kinds[np.minimum(data, 127)]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
        first, (b, c, d) = padded[lead], (padded[lead + k] & 0x3F for k in (1, 2, 3))
        codes = np.where(first < 0xE0, (first & 0x1F) << 6 | b, np.where(first < 0xF0, (first & 0x0F) << 12 | b << 6 | c, (first & 7) << 18 | b << 12 | c << 6 | d))
        own = _kinds[codes]
        if (own == _UNKNOWN).any():
            for code in set(codes[own == _UNKNOWN].tolist()):
                _kinds[code] = _kind(code)
            own = _kinds[codes]
        for k, least in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
            kinds[lead[first >= least] + k] = own[first >= least]
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces begin that byte-level BPE encodes on their own.

    A piece is a run of letters, of digits or of other signs, with one blank
    before it if there is one; or white space up to the next piece; or one of the
    English endings 's 't 're 've 'm 'll 'd.
    """
    size = len(data)
    kinds = _byte_kinds(data)
    edge = np.zeros(size + 4, bool)
    edge[offsets] = True
    starts = edge[:size].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    after = np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~edge[1:size]) + 1
    blank = data[after - 1] == 0x20
    starts[after[blank]] = False
    last = after - 1
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    starts[last] = True
    quotes = np.flatnonzero(starts & (data == 0x27))
    if len(quotes):
        padded = np.append(data, np.zeros(3, np.uint8))
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & ~edge[quotes + 1]
        long = np.isin(one.astype(np.int32) << 8 | two, [a << 8 | b for a, b in (b"re", b"ve", b"ll")]) & ~edge[quotes + 1] & ~edge[quotes + 2]
        starts[quotes[short | long] + 1] = False
        ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        ends = ends[ends < size]
        ends = ends[kinds[ends] == _LETTER]
        starts[ends] = True
    return np.flatnonzero(starts)


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``begin, begin + 1, ...`` of each range, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + counts, counts)


def _byte_letters() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return dict(zip(visible, visible)) | {b: 256 + k for k, b in enumerate(hidden)}


class _Encoder:
    """A tokenizer and the ids of the pieces it has met."""

    SLOTS = 21

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[int, int] = {}
        self.keys, self.at = np.zeros(1 << self.SLOTS, np.uint64), np.zeros(1 << self.SLOTS, np.int32)
        self.begins, self.counts, self.ids = np.zeros(1024, np.int64), np.zeros(1024, np.int32), np.zeros(4096, np.uint32)
        self.used = 0

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        new = [k for k, key in enumerate(keys.tolist()) if key not in self.numbers]
        if not new:
            return
        tokenize, content = self.tokenizer.model.tokenize, data.tobytes()
        pieces = (content[a:b].decode("latin-1").translate(self.letters) for a, b in zip(starts[new].tolist(), ends[new].tolist()))
        found = [[t.id for t in tokenize(piece)] for piece in pieces]
        known, sizes = len(self.numbers), np.array([len(x) for x in found])
        while known + len(new) > len(self.begins):
            self.begins, self.counts = np.resize(self.begins, 2 * len(self.begins)), np.resize(self.counts, 2 * len(self.counts))
        while self.used + sizes.sum() > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used : self.used + sizes.sum()] = [i for x in found for i in x]
        self.begins[known : known + len(new)] = self.used + np.cumsum(sizes) - sizes
        self.counts[known : known + len(new)] = sizes
        self.used += int(sizes.sum())
        self.numbers.update(zip(keys[new].tolist(), range(known, known + len(new))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each with the end id, and the number of ids of each text."""
        if any(s in data.tobytes() for s in self.special):
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
            found = [[*e.ids, END_ID] for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found])
        if len(self.numbers) > REMEMBERED:
            self.forget()
        starts = piece_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys = ta.span_hashes(data, starts, ends)
        slots = (keys >> np.uint64(64 - self.SLOTS)).astype(np.int64)
        numbers = self.at[slots]
        missed = np.flatnonzero(self.keys[slots] != keys)
        if len(missed):
            order = missed[np.argsort(keys[missed])]
            first = np.append(True, keys[order][1:] != keys[order][:-1])
            distinct = order[first]
            self._learn(data, keys[distinct], starts[distinct], ends[distinct])
            own = np.array([self.numbers[k] for k in keys[distinct].tolist()], np.int32)
            numbers[order] = own[np.cumsum(first) - 1]
            self.keys[slots[distinct]], self.at[slots[distinct]] = keys[distinct], own
        counts = self.counts[numbers].astype(np.int64)
        pieces = np.searchsorted(starts, offsets)
        sums = np.concatenate([[0], np.cumsum(counts)])[pieces]
        sizes = np.diff(sums) + 1
        ids = np.full(int(sizes.sum()), END_ID, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[np.cumsum(sizes) - 1] = False
        ids[inside] = self.ids[spread(self.begins[numbers], counts)]
        return ids, sizes


_encoders: dict[str, _Encoder] = {}


def compress(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, number of symbols of each document, rules) of a shard.

    Rule k replaces a pair of symbols by the symbol ``max(ids) + 1 + k``.  No pair
    crosses documents.  In each pass the most frequent pairs are replaced from left
    to right; of overlapping pairs the left one is.
    """
    symbols, rules = ids.astype(np.uint64), []
    fresh = int(ids.max()) + 1 if len(ids) else 1
    doc_end = np.zeros(len(ids), bool)
    doc_end[np.cumsum(sizes) - 1] = True
    for _ in range(PASSES):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        pairs[doc_end[:-1]] = np.uint64(2**64 - 1)
        ordered = np.sort(pairs[~doc_end[:-1]])
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
        counts = np.diff(np.append(begins, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        often = np.sort(often[np.argsort(-counts[often], kind="stable")[:NEW_SYMBOLS]])
        chosen = ordered[begins[often]]
        maybe = np.zeros(1 << 16, bool)
        maybe[ta.mix(chosen) >> np.uint64(48)] = True
        at = np.flatnonzero(maybe[(ta.mix(pairs) >> np.uint64(48)).astype(np.int64)])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        hit = chosen[rule] == pairs[at]
        at, rule = at[hit], rule[hit]
        run = np.append(True, np.diff(at) > 1)
        left = (at - at[run][np.cumsum(run) - 1]) % 2 == 0
        at, rule = at[left], rule[left]
        symbols[at] = (fresh + rule).astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        doc_end[at] |= doc_end[at + 1]
        symbols, doc_end = symbols[keep], doc_end[keep]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(2**32 - 1)], axis=1).astype(np.uint32))
        fresh += len(chosen)
    ends = np.flatnonzero(doc_end) + 1
    return symbols.astype(np.uint32), np.diff(ends, prepend=0), np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32)


class Shard:
    """A shard file: its documents, and their ids by random access."""

    def __init__(self, data: bytes):
        magic, docs, rules, symbols, self.first = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = struct.calcsize(HEADER)

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += part.nbytes
            return part

        self.doc_ids, self.is_null = take("<i8", docs), take("u1", docs).astype(bool)
        self.sizes, self.ends = take("<i8", docs), np.cumsum(take("<i8", docs))
        self.rules, self.lengths, self.symbols = take("<u4", 2 * rules).reshape(-1, 2), take("<i8", rules), take("<u4", symbols)

    @staticmethod
    def pack(doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> bytes:
        symbols, counts, rules = compress(ids, sizes)
        first = int(ids.max()) + 1 if len(ids) else 1
        lengths: list[int] = []
        for a, b in rules.tolist():
            lengths.append(sum(1 if s < first else lengths[s - first] for s in (a, b)))
        parts = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is None for d in doc_ids], "u1"), sizes.astype("<i8"), counts.astype("<i8"),
                 rules.astype("<u4"), np.array(lengths, "<i8"), symbols.astype("<u4")]
        return struct.pack(HEADER, MAGIC, len(doc_ids), len(rules), len(symbols), first) + b"".join(p.tobytes() for p in parts)

    def ids(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids ``start`` to ``stop`` of the document at a place of the shard."""
        symbols = self.symbols[self.ends[doc - 1] if doc else 0 : self.ends[doc]].astype(np.int64)
        stop = int(self.sizes[doc]) if stop is None else stop
        while True:
            new = symbols >= self.first
            ends = np.cumsum(np.where(new, self.lengths[np.where(new, symbols - self.first, 0)], 1) if new.any() else np.ones(len(symbols), np.int64))
            low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
            before = int(ends[low - 1]) if low else 0
            symbols, new, start, stop = symbols[low:high], new[low:high], start - before, stop - before
            if not new.any():
                return symbols[start:stop].astype("<u4")
            begins = np.cumsum(1 + new) - 1 - new
            wider = np.empty(len(symbols) + int(new.sum()), np.int64)
            wider[begins] = symbols
            pairs = self.rules[symbols[new] - self.first]
            wider[begins[new]], wider[begins[new] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = wider

    def all_ids(self) -> np.ndarray:
        """The ids of all documents, one after the other."""
        expanded: list[np.ndarray] = []
        for pair in self.rules.tolist():
            expanded.append(np.concatenate([np.array([s], "<u4") if s < self.first else expanded[s - self.first] for s in pair]))
        table = np.concatenate([np.arange(self.first, dtype="<u4"), *expanded])
        begins = np.concatenate([np.arange(self.first), self.first + np.cumsum(self.lengths) - self.lengths])
        counts = np.concatenate([np.ones(self.first, np.int64), self.lengths])
        return table[spread(begins[self.symbols], counts[self.symbols])]


def _write(tokenizer: str, folder: str):
    def run(batches):
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, _Encoder(tokenizer))
        store, base = open_store(folder)
        task = TaskContext.get().partitionId()
        doc_ids, parts, sizes, held, number = [], [], [], 0, 0

        def flush():
            nonlocal doc_ids, parts, sizes, held, number
            path = f"{base}/{task:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(path) as out:
                out.write(Shard.pack(doc_ids, np.concatenate(parts), np.concatenate(sizes)))
            row = pa.RecordBatch.from_pydict({"task": [task], "number": [number], "path": [path], "n_ids": [held]})
            doc_ids, parts, sizes, held, number = [], [], [], 0, number + 1
            return row.cast(pa.schema([("task", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("n_ids", pa.int64())]))

        for batch in batches:
            data, offsets = ta.utf8(batch.column(1))
            for i, j in ta.chunks(offsets):
                ids, counts = encoder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                doc_ids += batch.column(0)[i:j].to_pylist()
                parts.append(ids)
                sizes.append(counts)
                held += len(ids)
                if held >= SHARD_IDS:
                    yield flush()
        if doc_ids:
            yield flush()

    return run


def _read(folder: str):
    def run(batches):
        store, _ = open_store(folder)
        for batch in batches:
            for path, begin in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(path) as source:
                    shard = Shard(source.read())
                ids = shard.all_ids()
                ends = np.cumsum(shard.sizes)
                for i, j in ta.chunks(np.concatenate([[0], ends]), 1 << 20):
                    low = int(ends[i - 1]) if i else 0
                    bounds = np.concatenate([[0], ends[i:j] - low]) * 4
                    binary = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids[low : ends[j - 1]].tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.doc_ids[i:j], mask=shard.is_null[i:j]), pa.array(begin + ends[i:j] - shard.sizes[i:j]), binary], ["id", "start", "ids"]
                    )

    return run


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents into shard files under ``folder``; one row per file, in order.

    Columns: ``path``, ``start`` (ids in all files before it), ``n_ids``.  Documents are
    in ascending id order, null ids first, rows of one id by text; null texts are
    encoded as empty, so they hold the end id alone.  ``tokenizer`` is the path of a
    byte-level BPE file that every executor can read.  A task that is repeated writes
    new files; those of lost attempts are in no row.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    open_store(folder)[0].create_dir(open_store(folder)[1])
    files = written(ordered.mapInArrow(_write(tokenizer, folder), "task int, number int, path string, n_ids long"), "token-files")
    before = Window.partitionBy(F.lit(1)).orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """``(id, start, ids)`` of every document in the files; ``ids`` are little-endian unsigned 32-bit integers."""
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count() // 4)
    return files.select("path", "start").repartition(tasks, "path").mapInArrow(_read(folder), "id long, start long, ids binary")


def tokenize_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents' ids to a new folder, read them back and describe each document's.

    One row per document row: id, ``start``, ``n_tokens`` (with the end id), ``ids_crc32``.
    """
    folder = run_folder(docs.sparkSession, "tokens")
    found = read_tokens(write_tokens(docs, tokenizer, folder, id_col, text_col), folder)
    return found.select(F.col("id").alias(id_col), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from the shard files."""
    return tokenize_documents(documents(spark, folder), default_tokenizer())
