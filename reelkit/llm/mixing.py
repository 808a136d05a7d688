"""Mixing sources to target weights by repeating and thinning out documents.

The words of each source are summed, a target is set for it, and every document
is emitted ``floor(rate)`` times plus once more with a probability equal to the
fraction, where rate is the target over the source's size.  The extra copy is
decided by a hash of a seed and the document's id, so reruns agree and each
document is decided where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.storage import documents, written

WORDS = "[^\\x20\\x09-\\x0D]+"
#: No document is emitted more often than this.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes by them.  No target exceeds ``most`` times its source;
    what is cut off is shared among the others by weight until none is above.
    That ends at one level L with ``target = min(cap, weight * L)``.  Taking the
    sources by rising cap per weight, the level at which those before are capped
    and the rest give what is missing rises up to L and falls after it, so L is
    the highest.
    """
    one = F.lit(1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.partitionBy(one).orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("weight", weight.cast("double")).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    rising = Window.partitionBy(one).orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(one)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(
        rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        weighed.withColumn("level", level).withColumn("highest", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap"), F.col("highest") * F.col("weight")).alias("target"))
    )


def copies(rate: Column, id_col: str, seed: int, most: int = MOST_COPIES) -> Column:
    """How often a document is emitted at ``rate``, decided by its id alone."""
    bounded = F.least(rate, F.lit(float(most)))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(bounded) + (chance < bounded - F.floor(bounded)).cast("long")).cast("long")


def with_copies(docs: DataFrame, targets: DataFrame, id_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` with its source's size and target and the number of ``copies`` the mix takes."""
    rates = targets.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    return docs.join(rates, F.col(source_col).eqNullSafe(F.col("_source"))).withColumn("_copies", copies(rate, id_col, seed))


def mixing_plan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """One row per document row: its size in words and how many words of it the mix takes.

    Columns: id, ``size``, ``source_size``, ``target`` (words wanted of the whole
    source), ``taken`` (size times copies).  Null sources are a source of their own.
    Null and empty texts have size 0 and take nothing.  Repeated rows get equal
    decisions, as do all rows of a source without an id.  A source without words has target 0.
    """
    sized = written(docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    mixed = with_copies(sized, source_targets(sized), id_col, "source", seed)
    return mixed.select(
        id_col, "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("size") * F.col("_copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: each document row as often as ``mixing_plan`` takes it, with unchanged columns."""
    targets = written(source_targets(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))), "targets")
    # The documents' own columns travel as one, so none clashes with those added.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    mixed = with_copies(packed, targets, "id", "source", seed)
    repeated = mixed.filter("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return repeated.select("document.*")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mixing plan of all documents, sources weighing 1, 2, 3 in turn."""
    return mixing_plan(documents(spark, folder))
