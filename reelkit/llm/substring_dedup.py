"""Removal of long passages that occur earlier in the corpus, by prefix doubling.

Equal strings are found by giving positions names: the name of the 2h bytes from
a position on is made from the names of two neighbouring h-byte strings.  Spark
sorts positions by name and keeps those whose name is not unique, at growing
lengths, until a name covers the whole length asked for.

Doubling over every byte position would move many times the corpus, so the first
round takes a sample that no repeated passage can avoid.  Among the short names
within each full-length window the smallest is chosen; windows with equal text
choose alike, and neighbouring windows mostly share their choice:

1. One row per run of windows with the same choice.  A choice that occurs once
   rules out its whole run.  Runs whose text is equal throughout are settled at once.
2. Where only parts of the runs may agree, at the edges of repeated passages,
   the first run of each kind is taken position by position at full length.
3. Each document drops what the settled runs and positions cover.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm import text_arrays as ta
from reelkit.llm.storage import documents, written

_PLACE = np.int64(31)  # bits of a position


class _Names:
    """Names of the strings of given lengths from every position of some bytes."""

    def __init__(self, data: np.ndarray, length: int):
        step, by_size = 1, {1: ta._BYTE_VALUES[data]}
        while step * 2 <= length:
            by_size[step * 2] = self._pair(by_size[step], step, step)
            step *= 2
        self.full = self._pair(by_size[step], length - step, step) if step < length else by_size[step]
        self.short_size = max(1, 1 << ((length // 3).bit_length() - 1) if length >= 3 else 1)
        self.short = by_size[self.short_size]

    @staticmethod
    def _pair(names: np.ndarray, offset: int, size: int) -> np.ndarray:
        if len(names) <= offset:
            return names[:0]
        pairs = names[: len(names) - offset] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + names[offset:]
        pairs ^= pairs >> np.uint64(32)
        return pairs * np.uint64(0xD6E8FEB86659FD93)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def _runs(length: int):
    """Per run of windows: choice, text of the run, document, place (first position, version, windows)."""
    mask = np.uint64((1 << int(_PLACE)) - 1)

    def run(batches):
        for batch in batches:
            data, offsets = ta.utf8(batch.column(2))
            ids, versions = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for i, j in ta.chunks(offsets):
                part, begins = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                names = _Names(part, length)
                if not len(names.full):
                    continue
                short = names.short
                keyed = (short & ~mask) | np.arange(len(short), dtype=np.uint64)
                chosen = (_smallest(keyed, length - names.short_size + 1) & mask).astype(np.int64)
                doc = np.repeat(np.arange(j - i), np.diff(begins))[: len(chosen)]
                whole = np.arange(len(chosen)) + length <= begins[doc + 1]
                first = whole.copy()
                first[1:] &= ~whole[:-1] | (chosen[1:] != chosen[:-1])
                last = whole.copy()
                last[:-1] &= ~whole[1:] | (chosen[1:] != chosen[:-1])
                low, high = np.flatnonzero(first), np.flatnonzero(last)
                count = high - low + 1
                text = ta.mix(names.full[low] + np.uint64(3) * ta.mix(names.full[high] + count.astype(np.uint64)))
                place = ((low - begins[doc[low]]) << 32) | (versions[i + doc[low]].astype(np.int64) << 16) | count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(short[chosen[low]].view(np.int64)), pa.array(text.view(np.int64)), pa.array(ids[i + doc[low]]), pa.array(place)],
                    ["choice", "run", "id", "place"],
                )

    return run


def _windows(length: int):
    """Per position of the given runs: name of its full-length string, document, place."""

    def run(batches):
        for batch in batches:
            data, offsets = ta.utf8(batch.column(2))
            ids, versions = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            places = batch.column(3)
            ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            flat = places.flatten().to_numpy(zero_copy_only=False)
            for i, j in ta.chunks(offsets):
                names = _Names(data[offsets[i] : offsets[j]], length).full
                own = flat[ends[i] : ends[j]]
                doc = np.repeat(np.arange(i, j), np.diff(ends[i : j + 1]))
                count = own & 0xFFFF
                total = int(count.sum())
                nth = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                at, doc = np.repeat(own >> 32, count) + nth, np.repeat(doc, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[at + offsets[doc] - offsets[i]].view(np.int64)), pa.array(ids[doc]),
                     pa.array((at << 32) | (versions[doc].astype(np.int64) << 16) | 1)],
                    ["name", "id", "place"],
                )

    return run


def _cut(length: int):
    """What is left of each document without the strings at the given places."""

    def run(batches):
        for batch in batches:
            data, offsets = ta.utf8(batch.column(1))
            places, rows = batch.column(2), []
            for i in range(batch.num_rows):
                text, removed, spans = data[offsets[i] : offsets[i + 1]], 0, 0
                if places[i].is_valid:
                    own = places[i].values.to_numpy(zero_copy_only=False)
                    low = own >> 32
                    depth = np.bincount(low, minlength=len(text) + 1) - np.bincount(low + (own & 0xFFFF) - 1 + length, minlength=len(text) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    removed, spans = int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0])
                    text = text[~gone]
                rows.append((int(offsets[i + 1] - offsets[i]), removed, spans, hashlib.sha256(text.tobytes()).hexdigest(), text.tobytes()))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that starts earlier.

    Earlier is a smaller id, or the same document and a smaller position.  All
    strings are judged on the input, and overlapping ones count.  One row per
    document row: id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` (lower-case hexadecimal), ``kept`` (the bytes left; a cut may
    fall within a character).  Null texts count as empty.  Rows repeating an id and
    a text are one document and do not remove each other; an id with several texts
    is several documents.  Rows with a null id are left out.  ``length`` is from 3 to 60,000.
    """
    # The version tells texts under one id apart.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter("id IS NOT NULL")
    texts = texts.select("id", F.pmod(F.xxhash64("text"), F.lit(1 << 15)).cast("int").alias("version"), "text")
    runs = texts.mapInArrow(_runs(length), "choice long, run long, id long, place long").repartition("choice")
    by_choice = Window.partitionBy("choice").orderBy("run", "id", "place")
    by_run = Window.partitionBy("choice", "run").orderBy("id", "place")
    ranked = runs.select(
        "*", F.first("run").over(by_choice).alias("first_run"), F.lead("run").over(by_choice).alias("next_run"),
        F.first(F.struct("id", "place")).over(by_run).alias("earliest"),
    )
    repeats = (F.col("id") != F.col("earliest.id")) | (F.col("place") != F.col("earliest.place"))
    several = (F.col("next_run").isNotNull() & (F.col("next_run") != F.col("run"))) | (F.col("next_run").isNull() & (F.col("first_run") != F.col("run")))
    open_run = F.when(several, F.col("earliest"))
    settled = written(
        ranked.select(F.when(repeats, F.struct("id", "place")).alias("repeat"), open_run.alias("open")).filter("repeat IS NOT NULL OR open IS NOT NULL"), "runs"
    )
    version = F.shiftright("place", 16).bitwiseAND(0xFFFF).cast("int").alias("version")
    unsettled = settled.filter("open IS NOT NULL").select("open.*").groupBy("id", version).agg(F.collect_list("place").alias("places"))
    windows = texts.join(unsettled, ["id", "version"]).select("id", "version", "text", "places").mapInArrow(_windows(length), "name long, id long, place long")
    order = Window.partitionBy("name").orderBy("id", "place")
    first = F.first(F.struct("id", "place")).over(order)
    later = windows.withColumn("earliest", first).filter((F.col("id") != F.col("earliest.id")) | (F.col("place") != F.col("earliest.place")))
    covered = written(settled.filter("repeat IS NOT NULL").select("repeat.*").union(later.select("id", "place")), "covered")
    places = covered.groupBy("id", version).agg(F.collect_list("place").alias("places"))
    return (
        texts.join(places, ["id", "version"], "left").select("id", "text", "places")
        .mapInArrow(_cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("id", id_col)
    )


def dedup_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without passages of 100 bytes or more that occur earlier."""
    return remove_repeated_passages(documents(spark, folder)).drop("kept")
