"""Film tables published together, from raw files and as new files arrive."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelkit.plans import jobs
from reelkit.plans import movies as M
from reelkit.plans import refresh as RF
from reelkit.plans.ratings import rating_distribution
from reelkit.sources.sinks import TableSet
from reelkit.sources.tables import read_sources, table_path

from .conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _deliveries(spark, folder):
    return [spark.read.parquet(table_path(folder, f"{name}_deliveries")) for name in ("infobox", "catalog", "rating")]


def _once(rows):
    """The rows that count: of each file those of its lowest arrival."""
    first = rows.groupBy("src_file").agg(F.min("arrival").alias("arrival"))
    return rows.join(first, ["src_file", "arrival"])


def test_refreshed_tables_equal_those_of_all_rows(spark, out_dir):
    first, later = read_sources(spark, data_dir("odd")), _deliveries(spark, data_dir("odd"))
    tables = TableSet(spark, out_dir)
    RF.publish_first_load(tables, *first)
    assert_same_rows(rows_of(tables.read("movies")), rows_of(M.reconcile_sources(*first[:2])))
    # Two arrivals first, then all the others, then everything again.
    assert RF.refresh_film_tables(tables, *(d.where("arrival <= 2") for d in later))
    assert RF.refresh_film_tables(tables, *later)
    versions = tables.versions()
    assert not RF.refresh_film_tables(tables, *later) and tables.versions() == versions
    infobox = _once(later[0]).withColumn("rec_id", F.col("arrival") * 10**9 + F.col("rec_id"))
    every = [a.unionByName(b.select(*a.columns)) for a, b in zip(first, (infobox, _once(later[1]), _once(later[2])))]
    movies, counts = M.reconcile_sources(*every[:2]), rating_distribution(every[2])
    assert_same_rows(rows_of(tables.read("movies")), rows_of(movies))
    assert_same_rows(rows_of(tables.read("ratings")), rows_of(counts))
    assert_same_rows(rows_of(tables.read("movies_w_ratings")), rows_of(M.movies_with_ratings(movies, counts)))


def test_a_failed_refresh_leaves_the_tables_in_step(spark, out_dir):
    first, later = read_sources(spark, data_dir("sf0.001")), _deliveries(spark, data_dir("sf0.001"))
    tables = TableSet(spark, out_dir)
    RF.publish_first_load(tables, *first)
    before = {name: tables.read(name).count() for name in ("movies", "ratings", "movies_w_ratings")}
    broken = later[2].withColumn("rating", F.when(F.col("userId") > 0, F.raise_error(F.lit("bad input")).cast("double")).otherwise(F.col("rating")))
    with pytest.raises(Exception):
        RF.refresh_film_tables(tables, *later[:2], broken)
    assert {name: tables.read(name).count() for name in before} == before
    assert RF.refresh_film_tables(tables, *later) and len(tables.versions()) == 2


def test_film_job_on_raw_files(spark, out_dir):
    infobox, catalog, ratings = read_sources(spark, data_dir("sf0.001"))
    bodies = [json.loads(r["body"]) for r in infobox.orderBy("rec_id").collect() if r["body"].endswith("}")]
    for name, part in (("a", bodies[:9]), ("b", bodies[9:])):
        with open(os.path.join(out_dir, f"{name}.json"), "w", encoding="utf-8") as f:
            json.dump(part, f)
    with open(os.path.join(out_dir, "c.json"), "w", encoding="utf-8") as f:
        f.write('[{"title": "cut sho')
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    catalog.orderBy("src_line").drop("src_line").write.options(**exact).csv(os.path.join(out_dir, "catalog"))
    ratings.select("timestamp", "rating", "movieId", "userId").write.options(**exact).csv(os.path.join(out_dir, "ratings"))
    found = jobs.film_etl_from_files(spark, os.path.join(out_dir, "*.json"), os.path.join(out_dir, "catalog"), os.path.join(out_dir, "ratings"))
    assert_same_rows(rows_of(found), rows_of(M.movies_with_ratings(M.reconcile_sources(infobox, catalog), rating_distribution(ratings))))
    with pytest.raises(ValueError):
        jobs.film_etl_from_files(spark, os.path.join(out_dir, "*.json"), os.path.join(out_dir, "ratings"), os.path.join(out_dir, "ratings"))
