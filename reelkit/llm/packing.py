"""Sharding by vector bin packing: bytes, tokens and rows balanced together.

Documents with equal texts form a group.  Each group is a vector of bytes,
tokens and rows, and goes to the shard whose remaining capacity has the largest
dot product with it, largest groups first.

Placing groups one by one is sequential, so it must not see all of them.  Groups
are gathered by hash into a fixed number of bundles, which are placed instead;
their number does not grow with the data.  A group too large for a bundle (there
can only be a bounded number of these) is placed as a whole.  Its rows are still
numbered in several bundles, dealt out by document id, so that no task gets them
all.  Only the bundles of a group too large for a shard are placed one by one, so
a text that makes up a third of all rows still spreads evenly.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.mixing import word_count
from reelkit.llm.storage import documents, written

#: Bundles per shard: more give finer balance.
BUNDLES_PER_SHARD = 256


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector, by the largest dot product with what is left of each shard's capacity.

    Vectors and capacities are measured in shares of the total, the capacity of
    each shard being an equal share; largest vectors go first, ties to the lower shard.
    """
    shares = vectors / np.maximum(vectors.sum(axis=0), 1)
    left = np.full((shards, vectors.shape[1]), 1 / shards)
    chosen = np.zeros(len(vectors), np.int32)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        shard = int(np.argmax(left @ shares[i]))
        chosen[i] = shard
        left[shard] -= shares[i]
    return chosen


def pack_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: ``(id, size, text_crc32, law, shard, slot, grown_shard)``.

    ``size`` is the bytes of the text plus 16 for its framing.  ``law`` is ``bytes``:
    the sizes of all shards are nearly equal.  Equal texts share a shard unless they
    exceed its capacity.  ``slot`` counts the rows of a shard
    from 0 without gaps.  ``grown_shard`` is always null, since this law places
    documents anew when the number of shards changes.  Null texts count as empty;
    repeated rows are placed separately.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = written(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            word_count(F.col(text_col)).alias("tokens"), F.xxhash64(text).alias("group"),
        ), "sizes",
    )
    bundles = shards * BUNDLES_PER_SHARD
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    measures = [F.sum("size"), F.sum("tokens"), F.count("*")]
    share = F.greatest(*[m / F.lit(float(max(t or 0, 1))) for m, t in zip(measures, total)])
    # Each measure has at most `bundles` groups above a bundle's share, so this list is bounded.
    large = rows.groupBy("group").agg(share.alias("share")).filter(F.col("share") * bundles > 1).collect()
    placed, first, whole = [], bundles, {}
    for group, part in sorted(map(tuple, large)):
        parts = math.ceil(part * bundles)
        placed.append((group, first, parts))
        if part * shards <= 1:
            whole |= dict.fromkeys(range(first, first + parts), first)
        first += parts
    groups = docs.sparkSession.createDataFrame(placed, "group long, first int, parts int")
    bundle = F.when(F.col("parts").isNull(), F.pmod("group", F.lit(bundles))).otherwise(F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")))
    bundled = written(rows.join(F.broadcast(groups), "group", "left").withColumn("bundle", bundle.cast("int")).drop("group", "first", "parts"), "bundles")
    sums = np.array(sorted(map(tuple, bundled.groupBy("bundle").agg(*measures).collect())), np.int64).reshape(-1, 4)
    _, unit = np.unique(np.array([whole.get(b, b) for b in sums[:, 0].tolist()], np.int64), return_inverse=True)
    vectors = np.zeros((unit.max(initial=-1) + 1, 3))
    np.add.at(vectors, unit, sums[:, 1:])
    chosen = place(vectors, shards)[unit]
    begins, filled = [], [0] * shards
    for shard, count in zip(chosen, sums[:, 3]):
        begins.append(filled[shard])
        filled[shard] += int(count)
    table = docs.sparkSession.createDataFrame(
        [(int(b), int(s), int(o)) for b, s, o in zip(sums[:, 0], chosen, begins)], "bundle int, shard int, begin long"
    )
    within = F.row_number().over(Window.partitionBy("bundle").orderBy("id", "text_crc32", "size")) - 1
    return (
        bundled.withColumn("within", within).join(F.broadcast(table), "bundle")
        .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                (F.col("begin") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return pack_documents(documents(spark, folder), 40)
