"""Similarity join of documents on word n-grams, by MinHash banding.

Two documents are linked when the Jaccard similarity of their sets of n-word
shingles reaches a threshold.  Signatures are cut into bands; documents that
agree on a band are candidates, and every candidate link is verified on the
full shingle sets, so no reported link is approximate.

The number of links may grow with the square of a group of similar documents,
so links are not listed one by one:

* documents with the same words in the same order are one text, represented by
  its smallest id, and only representatives are compared;
* in each bucket every text is first compared with one hub, the member that
  shares most buckets with others;
* texts that a hub already ties together need no further comparison; every
  pair of a bucket that still lies in different classes is compared in a
  second pass, so no link between classes is lost to the choice of hubs;
* all texts of a finished class are compared with each other in blocks, which
  give only the number of similar documents of each text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.sql import ident
from reelkit.llm import text_arrays as ta
from reelkit.llm.components import connected_components
from reelkit.llm.storage import documents, unused_name, written

#: Buckets up to this size are compared by a join of pairs, larger ones in blocks.
SMALL_BUCKET = 64
#: Texts on either side of a block.
BLOCK = 1024
#: 64-bit words of the bitmap that is sent to every task (at most 16 MB of data, whatever the input).
BITMAP_WORDS = 1 << 20


def choose_bands(threshold: float, recall: float, max_hashes: int = 64) -> tuple[int, int]:
    """(bands, rows) finding a pair at ``threshold`` with at least probability ``recall``.

    Longer bands give fewer false candidates; the longest that fits in
    ``max_hashes`` hash functions is taken.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            best = (max(bands, 1), rows)
    if best is None:
        raise ValueError("no banding reaches this recall; allow more hashes")
    return best


def _signatures(n: int, bands: int, rows: int):
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in batches:
            data, offsets = ta.utf8(batch.column(1))
            keys, values = np.zeros((batch.num_rows, 2), np.uint64), np.zeros((batch.num_rows, bands), np.uint64)
            some = np.zeros(batch.num_rows, bool)
            for i, j in ta.chunks(offsets):
                grams, first = ta.word_ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], n)
                has = np.flatnonzero(np.diff(first))
                if not len(has):
                    continue
                at, some[i + has] = first[has], True
                order = np.arange(len(grams), dtype=np.uint64) - np.repeat(at, np.diff(np.append(at, len(grams)))).astype(np.uint64)
                for k, seed in enumerate((0x632BE59BD9B4E019, 0xD6E8FEB86659FD93)):
                    keys[i + has, k] = np.add.reduceat(ta.mix(grams ^ (order * np.uint64(seed))), at)
                for b in range(bands):
                    band = np.full(len(has), b, np.uint64)
                    for factor in factors[b * rows : (b + 1) * rows]:
                        band = ta.mix(band * np.uint64(3) + np.minimum.reduceat(grams * factor, at))
                    values[i + has, b] = band
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)), pa.array(values[some].reshape(-1).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)), lists],
                ["id", "key1", "key2", "bands"],
            )

    return run


def _shingle_sets(n: int):
    def run(batches):
        for batch in batches:
            data, offsets = ta.utf8(batch.column(1))
            sets, sizes = [], []
            for i, j in ta.chunks(offsets):
                grams, first = ta.word_ngrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], n)
                for a, b in zip(first[:-1], first[1:]):
                    own = np.sort(grams[a:b])
                    own = own[np.append(True, own[1:] != own[:-1])] if len(own) else own
                    sets.append(own)
                    sizes.append(len(own))
            flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "grams"])

    return run


def _rows_with(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids`` (distinct), moving few others.

    A bitmap of hashed ids of fixed size drops most other rows where they are
    read; the join after it is exact.  A full bitmap only drops fewer.  The exact
    join is an inner one, since Spark would move a semi join ahead of the bitmap.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BITMAP_WORDS * 64))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    bitmap = ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    likely = texts.join(F.broadcast(bitmap), word == F.col("_word")).filter(F.getbit("_bits", bit) == 1)
    return likely.select(*texts.columns).join(ids, "id")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .filter(F.least(F.size("of_a"), F.size("of_b")) >= threshold * F.greatest(F.size("of_a"), F.size("of_b")))
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
        .filter(F.col("shared") / (F.col("sizes") - F.col("shared")) >= threshold)
        .select("a", "b")
    )


def _similar(grams: pa.ChunkedArray, probes: np.ndarray, others: np.ndarray, threshold: float, width: int = 4096) -> np.ndarray:
    """Whether each of the ``probes`` is similar to each of the ``others``, both given as rows of ``grams``."""
    grams = grams.combine_chunks()
    sizes = grams.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat, owner = grams.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    number = np.cumsum(np.append(False, flat[1:] != flat[:-1]))
    common = np.bincount(number)[number] > 1
    number, owner = number[common], owner[common]
    number = np.cumsum(np.append(False, number[1:] != number[:-1])) if len(number) else number
    total = int(number[-1]) + 1 if len(number) else 0
    width = min(width, total)
    shared = np.zeros((len(probes), len(others)), np.float32)
    for start in range(0, total, max(width, 1)):
        low, high = np.searchsorted(number, (start, start + width))
        has = np.zeros((len(sizes), width), np.float32)
        has[owner[low:high], number[low:high] - start] = 1
        shared += has[probes] @ has[others].T
    return shared >= threshold * (sizes[probes][:, None] + sizes[others][None, :] - shared.astype(np.float64))


def _linked_in_block(threshold: float):
    """Links between the probes and the other texts of a block: for each probe and class the smallest id."""

    def run(table: pa.Table) -> pa.Table:
        ids, classes, probe = (table.column(c).to_numpy() for c in ("id", "class", "probe"))
        probes, others = np.flatnonzero(probe), np.flatnonzero(~probe)
        similar = _similar(table.column("grams"), probes, others, threshold)
        similar &= classes[probes][:, None] != classes[others][None, :]
        links = {}
        for p, o in zip(*np.nonzero(similar)):
            a, b = int(ids[probes[p]]), int(ids[others[o]])
            key = (a, int(classes[others[o]]))
            links[key] = min(b, links.get(key, b))
        found = [(min(a, b), max(a, b)) for (a, _), b in links.items()]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return run


def _verified_in_blocks(mixed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between classes in large buckets: texts outside the main class against all others."""
    outside = F.col("class") != F.col("main")
    bucket = ["band", "value"]
    probes = mixed.filter(outside).groupBy(*bucket).agg(F.count("*").alias("probes"))
    sized = mixed.join(probes, bucket).withColumn("rows", F.ceil(F.col("probes") / BLOCK).cast("long")).withColumn("columns", F.ceil(F.col("size") / BLOCK).cast("long"))
    place = F.xxhash64("id")
    across = sized.filter(outside).select(
        *bucket, "id", "class", F.lit(True).alias("probe"), F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column")
    )
    down = sized.select(
        *bucket, "id", "class", F.lit(False).alias("probe"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), F.pmod(place, "columns").alias("column")
    )
    return across.union(down).join(sets, "id").groupBy(*bucket, "row", "column").applyInArrow(_linked_in_block(threshold), "a long, b long").distinct()


def _counted_in_block(threshold: float):
    """For each text of a block, the documents of similar texts: between its two parts, or within its only one."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, part, row, column = (table.column(c).to_numpy() for c in ("id", "copies", "part", "row", "column"))
        above, left = np.flatnonzero(part == column), np.flatnonzero(part == row)
        similar = _similar(table.column("grams"), left, above, threshold)
        near = np.zeros(len(ids), np.int64)
        if row[0] == column[0]:
            np.fill_diagonal(similar, False)
        else:
            near[above] = copies[left] @ similar
        near[left] = similar @ copies[above]
        return pa.table({"text_id": ids, "near": near})

    return run


def _similar_documents(classes: DataFrame, copies: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(text_id, near)``: how many documents have another text that is similar to this one.

    The two texts of a class of two are known to be similar.  A larger class is
    dealt into parts of about ``BLOCK`` texts, and every two parts meet in one block.
    """
    texts = written(classes.withColumnRenamed("node", "id").join(copies, "id"), "classes")
    totals = texts.groupBy("component").agg(F.count("*").alias("texts"), F.sum("copies").alias("documents"))
    sized = texts.join(totals, "component")
    parts = F.ceil(F.col("texts") / BLOCK).cast("long")
    dealt = sized.filter("texts > 2").select("id", "component", "copies", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("part"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "id", "component", "copies", "part", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column")
    )
    counted = blocks.join(sets, "id").groupBy("component", "row", "column").applyInArrow(_counted_in_block(threshold), "text_id long, near long")
    pairs = sized.filter("texts = 2").select(F.col("id").alias("text_id"), (F.col("documents") - F.col("copies")).alias("near"))
    return counted.union(pairs).groupBy("text_id").agg(F.sum("near").alias("near"))


def _classes(texts: DataFrame, n: int, threshold: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Classes of similar ``(id, text)``: signatures, members of equal texts, classes of linked texts, shingle sets."""
    bands, rows = choose_bands(threshold, recall)
    signed = written(texts.mapInArrow(_signatures(n, bands, rows), "id long, key1 long, key2 long, bands array<long>"), "signatures")
    worded = signed.filter(F.size("bands") > 0)
    copies = worded.groupBy("key1", "key2").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"))
    members = written(
        worded.join(copies, ["key1", "key2"])
        .select("id", "text_id", "copies", F.when(F.col("id") == F.col("text_id"), F.col("bands")).alias("bands")), "texts"
    )
    banded = members.filter("bands IS NOT NULL").select(F.col("id"), F.posexplode("bands").alias("band", "value")).distinct()
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = written(banded.join(shared, ["band", "value"]), "buckets")
    reach = buckets.groupBy("id").agg(F.sum("size").alias("reach"))
    ranked = buckets.join(reach, "id")
    hubs = ranked.groupBy("band", "value").agg(F.max(F.struct("reach", (-F.col("id")).alias("lowest"))).alias("top")).select("band", "value", (-F.col("top.lowest")).alias("hub"))
    tried = written(
        buckets.join(hubs, ["band", "value"]).filter("id <> hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), "pairs"
    )
    wanted = _rows_with(texts, buckets.select("id").distinct())
    sets = written(wanted.mapInArrow(_shingle_sets(n), "id long, grams array<long>").dropDuplicates(["id"]), "sets")
    links = written(_verified(tried, sets, threshold), "links")
    classes = connected_components(links)

    placed = written(
        buckets.join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("band", "value", "size", "id", F.coalesce("component", "id").alias("class")), "placed"
    )
    counted = placed.groupBy("band", "value", "class").agg(F.count("*").alias("size"))
    main = counted.groupBy("band", "value").agg(F.max(F.struct("size", "class")).alias("top"), F.count("*").alias("classes")).filter("classes > 1")
    mixed = written(placed.join(main.select("band", "value", F.col("top.class").alias("main")), ["band", "value"]), "mixed")
    small = mixed.filter(F.col("size") <= SMALL_BUCKET)
    apart = small.filter("class <> main").select("band", "value", F.col("id").alias("a"), F.col("class").alias("class_a"))
    rest = (
        apart.join(small, ["band", "value"])
        .filter((F.col("class") != F.col("class_a")) & ((F.col("class") == F.col("main")) | (F.col("a") < F.col("id"))))
        .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    in_blocks = _verified_in_blocks(mixed.filter(F.col("size") > SMALL_BUCKET), sets, threshold)
    further = written(_verified(rest, sets, threshold).union(in_blocks).distinct(), "links")
    if not further.isEmpty():
        links = written(links.union(further), "links")
        classes = connected_components(links)
    return signed, members, classes.withColumnRenamed("node", "text_id"), sets


def ngram_jaccard_join(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    n: int = 5, threshold: float = 0.8, recall: float = 0.999,
) -> DataFrame:
    """One row per distinct id: ``(id_col, class_id, n_links)``.

    ``class_id`` is the smallest id that the document is linked to, directly or
    through others; ``n_links`` counts all documents of the class that are similar
    to it, its exact copies among them, so it is 0 exactly for documents without any.
    Words are compared as written.  Texts of fewer than ``n`` words are one
    shingle; texts that are null or have no words link to nothing.  Rows with a
    null id are left out, and rows repeating an id count as one document,
    which belongs to the smallest class of its rows.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("id IS NOT NULL")
    signed, members, classes, sets = _classes(texts, n, threshold, recall)
    own = members.filter("bands IS NOT NULL").groupBy("id").agg(F.max("copies").alias("copies"))
    near = _similar_documents(classes.withColumnRenamed("text_id", "node"), own, sets, threshold)
    found = (
        members.join(near, "text_id", "left").join(classes, "text_id", "left")
        .select("id", F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    alone = signed.filter(F.size("bands") == 0).select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.union(alone).groupBy(F.col("id").alias(id_col)).agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))


def keep_one_per_class(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.999,
) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays.

    Rows without an id or with a repeated one count as following all others, in an order
    given by id and text; of those that repeat both, one stays.  Texts that are null or
    have no words are no near duplicates.  Columns of any name are kept as they are.
    """
    text, key = F.col(text_col).cast("string"), unused_name(docs, "key")
    own = F.col(id_col).cast("long")
    after_all = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(own, text), 2)
    keyed = docs.withColumn(key, F.coalesce(own, after_all))
    shared = written(docs.groupBy(own.alias(key)).agg(F.count("*").alias("n")).filter(f"n > 1 AND {ident(key)} IS NOT NULL").select(key), "shared")
    if not shared.isEmpty():
        keyed = keyed.join(shared, key, "left_anti").unionByName(keyed.join(shared, key, "left_semi").withColumn(key, after_all))
    signed, members, classes, _ = _classes(keyed.select(F.col(key).alias("id"), text.alias("text")), n, threshold, recall)
    found = members.join(classes, "text_id", "left").groupBy("id").agg(F.min(F.coalesce("component", "text_id")).alias("class_id"))
    alone = signed.filter(F.size("bands") == 0).select("id", F.col("id").alias("class_id"))
    kept = keyed.join(found.union(alone).filter("class_id = id").select(F.col("id").alias(key)).distinct(), key, "left_semi")
    repeated = written(signed.groupBy(F.col("id").alias(key)).agg(F.count("*").alias("n")).filter("n > 1").select(key), "repeated")
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").union(kept.join(repeated, key, "left_semi").dropDuplicates([key, text_col]))
    return kept.select(*docs.columns)


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document: five-word shingles, similarity 0.8 or more."""
    return ngram_jaccard_join(documents(spark, folder))
