"""Writes, loads and streams: replace, create-once, exactly-once restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelkit.plans import infobox as I
from reelkit.plans import loads as L
from reelkit.plans import movies as M
from reelkit.plans import ratings as R
from reelkit.sources import sinks
from reelkit.sources.tables import RATINGS_SCHEMA, read_sources
from reelkit.streaming import ratings as S

from .conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def odd(spark):
    return read_sources(spark, data_dir("odd"))


def test_film_etl_publishes_three_tables(spark, odd, out_dir):
    infobox, catalog, ratings = odd
    targets = {n: os.path.join(out_dir, n) for n in ("movies", "ratings", "movies_w_ratings")}
    M.film_etl(infobox, catalog, ratings, targets)
    movies = spark.read.parquet(targets["movies"])
    joined = spark.read.parquet(targets["movies_w_ratings"])
    assert movies.columns == M.MOVIE_COLUMNS
    assert joined.columns == M.MOVIE_COLUMNS + R.RATING_COLUMNS
    assert joined.count() == movies.count() == M.reconcile_sources(infobox, catalog).count()
    assert joined.where(" OR ".join(f"{c} IS NULL" for c in R.RATING_COLUMNS)).count() == 0
    assert_same_rows(rows_of(spark.read.parquet(targets["ratings"])), rows_of(R.rating_distribution(ratings)))
    first = rows_of(joined)
    M.film_etl(infobox, catalog, ratings, targets)
    assert_same_rows(rows_of(spark.read.parquet(targets["movies_w_ratings"])), first)


def test_film_etl_failure_keeps_earlier_tables(spark, odd, out_dir):
    infobox, catalog, ratings = odd
    targets = {n: os.path.join(out_dir, n) for n in ("movies", "ratings", "movies_w_ratings")}
    M.film_etl(infobox, catalog, ratings, targets)
    before = {n: spark.read.parquet(p).count() for n, p in targets.items()}
    broken = ratings.withColumn("rating", F.when(F.col("userId") > 0, F.raise_error(F.lit("bad input"))).otherwise(F.col("rating")))
    with pytest.raises(Exception):
        M.film_etl(infobox, catalog, broken, targets)
    assert {n: spark.read.parquet(p).count() for n, p in targets.items()} == before


def test_create_table_fails_when_present(spark, odd, out_dir):
    infobox, catalog, _ = odd
    target = os.path.join(out_dir, "movies")
    filtered = M.reconcile_sources_date_filtered(infobox, catalog)
    sinks.create_table(filtered, target)
    n = spark.read.parquet(target).count()
    with pytest.raises(Exception):
        sinks.create_table(filtered.limit(1), target)
    assert spark.read.parquet(target).count() == n


def test_date_filter_removes_exactly_the_conflicts(spark, odd):
    infobox, catalog, _ = odd
    full = M.reconcile_sources(infobox, catalog).count()
    filtered = M.reconcile_sources_date_filtered(infobox, catalog).count()
    assert full - filtered == M.release_date_conflicts(infobox, catalog).count()


def test_quarantine_and_valid_records_partition_the_input(spark, odd):
    infobox = odd[0]
    bad = I.quarantine_bad_records(infobox).count()
    valid = I.valid_records(infobox).count()
    assert bad + valid == infobox.count() and bad > 0


def test_bulk_load_is_exactly_once_after_restart(spark, odd, out_dir):
    ratings = odd[2]
    target = os.path.join(out_dir, "ratings")
    other = ratings.limit(10)
    sinks.append_load(other, target, "earlier")
    # A first attempt that stopped part-way: some of the load's rows landed.
    ratings.limit(500).withColumn("load_id", F.lit("L1")).write.mode("append").partitionBy("load_id").parquet(target)
    rows, loaded = L.bulk_ratings_load(ratings, target, "L1")
    assert rows == ratings.count()
    assert_same_rows(rows_of(loaded), rows_of(ratings))
    rows_again, _ = L.bulk_ratings_load(ratings, target, "L1")
    table = spark.read.parquet(target)
    assert table.where("load_id = 'L1'").count() == ratings.count()
    assert table.where("load_id = 'earlier'").count() == 10
    assert spark.read.parquet(target + "_loads").where("load_id = 'L1'").collect()[0]["rows"] == rows_again


def test_counts_upsert_equals_distribution_and_ignores_repeats(spark, odd, out_dir):
    ratings = odd[2]
    path = os.path.join(out_dir, "counts")
    expected = rows_of(R.rating_distribution(ratings))
    for _ in range(2):
        assert_same_rows(rows_of(L.rating_counts_upsert(ratings, path, "first")), expected)


def test_counts_of_a_grown_source_and_of_late_files(spark, odd, out_dir):
    path = os.path.join(out_dir, "counts")
    part = F.pmod(F.xxhash64("userId", "timestamp"), F.lit(3))
    # The source grows, then comes again; a late file with ratings of the same years follows, twice.
    for source, rows in [("a", part == 0), ("a", part <= 1), ("a", part <= 1), ("late", part == 2), ("late", part == 2)]:
        stored = L.rating_counts_upsert(odd[2].where(rows), path, source)
    assert_same_rows(rows_of(stored), rows_of(R.rating_distribution(odd[2])))


def test_replace_that_fails_keeps_the_table(spark, out_dir):
    target = os.path.join(out_dir, "table")
    sinks.replace_table(spark.range(3), target)
    broken = spark.range(5).withColumn("id", F.when(F.col("id") > 3, F.raise_error(F.lit("bad input")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception):
        sinks.replace_tables([(spark.range(9), target), (broken, os.path.join(out_dir, "other"))])
    assert spark.read.parquet(target).count() == 3
    sinks.replace_table(spark.range(4), target)
    assert spark.read.parquet(target).count() == 4


def test_loads_and_streams_of_no_rows(spark, out_dir):
    empty = spark.createDataFrame([], RATINGS_SCHEMA)
    assert L.bulk_ratings_load(empty, os.path.join(out_dir, "ratings"), "1")[0] == 0
    L.bulk_ratings_load(spark.createDataFrame([(1, 1, 1.0, 1)], RATINGS_SCHEMA), os.path.join(out_dir, "ratings"), "01")
    rows, loaded = L.bulk_ratings_load(empty, os.path.join(out_dir, "ratings"), "1")
    assert rows == 0 and loaded.count() == 0
    source = os.path.join(out_dir, "incoming")
    empty.write.parquet(source)
    S.stream_rating_counts(spark, source, os.path.join(out_dir, "changes"), os.path.join(out_dir, "ckpt"))
    assert S.current_counts(spark, os.path.join(out_dir, "changes")).count() == 0


def test_lasting_output_folder_resumes(spark, out_dir):
    from reelkit.plans import jobs
    from reelkit.sources.locations import OUTPUT_CONF
    spark.conf.set(OUTPUT_CONF, out_dir)
    try:
        folder = data_dir("sf0.001")
        first = rows_of(jobs.rating_counts_upsert(spark, folder))
        assert_same_rows(rows_of(jobs.rating_counts_upsert(spark, folder)), first)
        jobs.reconcile_sources_date_filtered(spark, folder)
        with pytest.raises(Exception):
            jobs.reconcile_sources_date_filtered(spark, folder)
    finally:
        spark.conf.unset(OUTPUT_CONF)


def _split_files(spark, ratings, folder, parts):
    tagged = ratings.withColumn("part", F.abs(F.xxhash64("userId", "movieId", "timestamp")) % parts)
    for p in range(parts):
        tagged.where(F.col("part") == p).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def test_stream_counts_survive_restart(spark, odd, out_dir):
    ratings = odd[2]
    staged = _split_files(spark, ratings, os.path.join(out_dir, "staged"), 4)
    source = os.path.join(out_dir, "incoming")
    os.makedirs(source)
    changes, checkpoint = os.path.join(out_dir, "changes"), os.path.join(out_dir, "ckpt")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        if i in (1, 3):
            S.stream_rating_counts(spark, source, changes, checkpoint, max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(changes + "_snapshots/batch_id=2")
    assert_same_rows(rows_of(S.current_counts(spark, changes)), rows_of(R.rating_distribution(ratings)))


def test_stream_ingest_is_exactly_once_across_restarts(spark, odd, out_dir):
    ratings = odd[2]
    staged = _split_files(spark, ratings, os.path.join(out_dir, "staged"), 3)
    source = os.path.join(out_dir, "incoming")
    os.makedirs(source)
    sink, checkpoint = os.path.join(out_dir, "sink"), os.path.join(out_dir, "ckpt")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(source, f"{i}-{name}"))
        S.stream_ratings_ingest(spark, source, sink, checkpoint)
        S.stream_ratings_ingest(spark, source, sink, checkpoint)
    out = spark.read.schema("userId bigint, movieId bigint, rating double, timestamp timestamp").parquet(sink)
    expected = ratings.select("userId", "movieId", "rating", F.timestamp_seconds("timestamp").alias("timestamp"))
    assert_same_rows(rows_of(out), rows_of(expected))
    assert RATINGS_SCHEMA.startswith("userId bigint")


def test_quarantine_job_with_no_bad_records(spark, out_dir):
    from reelkit.plans import jobs
    from reelkit.sources.tables import INFOBOX_SCHEMA
    folder = os.path.join(out_dir, "tables")
    good = spark.createDataFrame([(0, "f.json", '{"Director": "A", "imdb_link": "tt0000001"}')], INFOBOX_SCHEMA)
    good.write.parquet(os.path.join(folder, "infobox_records.parquet"))
    out = jobs.quarantine_bad_records(spark, folder)
    assert out.count() == 0 and out.columns == ["rec_id", "src_file", "body"]
