"""Incremental loads of ratings: a resumable bulk append and a batch upsert
of the per-film rating counts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.plans.ratings import RATING_COLUMNS, rating_counts_by_year
from reelkit.sources.sinks import append_load
from reelkit.sources.tables import RATINGS_SCHEMA

RAW_RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]

# The stored per-film rating-count table.
COUNTS_SCHEMA = "movieId bigint, " + ", ".join(f"{c} bigint" for c in RATING_COLUMNS)


def bulk_ratings_load(ratings: DataFrame, target: str, load_id: str) -> tuple[int, DataFrame]:
    """Append the raw ratings unchanged to ``target`` as load ``load_id``.

    Runs as one parallel write.  Rerunning the same load after a stop
    replaces what it wrote before, so every row is appended exactly once;
    rows of other loads stay as they were.  The number of rows loaded is
    also recorded in ``<target>_loads``.  Returns the count and the rows
    this load appended.
    """
    spark = ratings.sparkSession
    rows = append_load(ratings.select(*RAW_RATING_COLUMNS), target, load_id)
    report = spark.createDataFrame([(load_id, rows)], "load_id string, rows bigint")
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(target + "_loads"))
    loaded = spark.read.schema(f"{RATINGS_SCHEMA}, load_id string").parquet(target).where(F.col("load_id") == load_id).select(*RAW_RATING_COLUMNS)
    return rows, loaded


# ---------------------------------------------------------------- counts upsert

def source_id(path: str) -> str:
    """A short name for the source at ``path``, fit for a folder."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def rating_counts_upsert(ratings: DataFrame, path: str, source: str) -> DataFrame:
    """Merge a source's ratings into the stored per-film counts at ``path``; return the stored table.

    The counts are stored by source and UTC year, and each such batch replaces
    what was stored of it.  So a batch that comes again changes nothing, ratings
    added to a source count once, and late ratings in a source of their own are
    added.  The stored table is the sum over all batches: a cell is NULL when it is
    NULL in every batch, and new films simply appear.  All years are counted in one
    aggregation and written together.  ``ratings`` must hold the source's years in
    full; a stored year that no longer occurs in it stays as it was.
    """
    counts = rating_counts_by_year(ratings)
    # A shuffle by year would leave a task per year; writing where the counts lie keeps all busy.
    (counts.withColumn("source", F.lit(source)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source", "year").parquet(path))
    return stored_counts(ratings.sparkSession, path)


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """The per-film counts kept by :func:`rating_counts_upsert`, all sources and years together."""
    batches = spark.read.schema(COUNTS_SCHEMA + ", source string, year int").parquet(path)
    return add_counts(batches)


def add_counts(counts: DataFrame) -> DataFrame:
    """Counts of several batches per film, cell by cell.

    ``sum`` ignores NULLs and is NULL only when every input is: NULL plus a count is
    that count, and NULL plus NULL stays NULL.
    """
    return counts.groupBy("movieId").agg(*[F.sum(c).cast("bigint").alias(c) for c in RATING_COLUMNS])
