"""Streaming ratings: typed ingestion and running per-film rating counts.

Both jobs read the ratings as a file stream and keep their progress in a
checkpoint, so a stopped job restarts where it stopped.  No watermark is
set: a rating counts whenever it arrives, however late its timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators.aggregate import pivot_count_aggs, pivot_count_cells
from reelkit.plans.ratings import RATING_COLUMNS, RATING_VALUES
from reelkit.sources.sinks import table_exists
from reelkit.sources.tables import RATINGS_SCHEMA


# Files taken into one micro-batch: a backlog is processed in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def read_ratings_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The ratings files under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def typed_ratings(stream: DataFrame) -> DataFrame:
    """Ratings with ``timestamp`` as a timestamp; no row is filtered."""
    return stream.select("userId", "movieId", "rating", F.timestamp_seconds("timestamp").alias("timestamp"))


def stream_ratings_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER):
    """Append the typed ratings stream to a Parquet sink, exactly once.

    The file sink records each committed micro-batch in its own log, and the
    checkpoint records the source offsets, so a restart neither repeats nor
    misses rows.  Processes what is available, then stops; returns the query.
    """
    stream = typed_ratings(read_ratings_stream(spark, source, max_files_per_trigger))
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def running_counts(stream: DataFrame) -> DataFrame:
    """Per-film counts of each rating value over everything seen so far."""
    rows = stream.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    agg = rows.groupBy("movieId").agg(*pivot_count_aggs(F.col("rating"), F.col("userId"), RATING_VALUES, "rating"))
    return agg.select("movieId", *pivot_count_cells(RATING_VALUES, "rating"))


#: Columns of the change table; declared, since a stream without rows writes no file to infer them from.
CHANGES_SCHEMA = "movieId bigint, " + ", ".join(f"{c} bigint" for c in RATING_COLUMNS) + ", batch_id bigint"


def _latest_snapshot(spark: SparkSession, changes: str) -> int | None:
    """Batch id of the newest compacted snapshot, from its small ledger."""
    ledger = changes + "_snapshots/ledger"
    if not table_exists(spark, ledger):
        return None
    return spark.read.parquet(ledger).agg(F.max("batch_id")).collect()[0][0]


def _fold(spark: SparkSession, changes: str, upto: int | None = None) -> DataFrame:
    """Latest counts per film: the newest snapshot plus the changes after it."""
    snap_id = _latest_snapshot(spark, changes)
    log = spark.read.schema(CHANGES_SCHEMA).parquet(changes)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    if snap_id is not None:
        snap = spark.read.parquet(f"{changes}_snapshots/batch_id={snap_id}").withColumn("batch_id", F.lit(snap_id).cast("bigint"))
        log = snap.unionByName(log.where(F.col("batch_id") > snap_id))
    latest = log.groupBy("movieId").agg(F.max_by(F.struct(*RATING_COLUMNS), "batch_id").alias("c"))
    return latest.select("movieId", *[F.col("c")[c].alias(c) for c in RATING_COLUMNS])


def _write_updates(changes: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            _fold(spark, changes, upto=batch_id).write.mode("overwrite").parquet(
                f"{changes}_snapshots/batch_id={batch_id}")
            entry = spark.createDataFrame([(batch_id,)], "batch_id bigint")
            entry.write.mode("append").parquet(changes + "_snapshots/ledger")
    return write


def stream_rating_counts(spark: SparkSession, source: str, changes: str, checkpoint: str,
                         max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, compact_every: int = 50):
    """Maintain per-film rating counts from the ratings stream.

    The aggregation state lives in the checkpoint.  Each micro-batch emits
    the films whose counts changed (update mode) into a change table
    partitioned by batch id; a replayed batch overwrites its own partition,
    so the output is exactly once.  Every ``compact_every`` batches the
    change table is folded into a snapshot, so reading the current counts
    touches one snapshot and the changes after it, not the whole history.
    Processes what is available, in micro-batches of at most
    ``max_files_per_trigger`` files, then stops.  The number of state
    partitions is fixed when the checkpoint is created, from
    ``spark.sql.shuffle.partitions``; size it for the film count first.
    """
    counts = running_counts(read_ratings_stream(spark, source, max_files_per_trigger))
    query = (counts.writeStream.outputMode("update").foreachBatch(_write_updates(changes, compact_every))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_counts(spark: SparkSession, changes: str) -> DataFrame:
    """The latest counts per film: newest snapshot plus the changes after it."""
    return _fold(spark, changes)
