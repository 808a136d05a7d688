"""Approximate answers against exact ones: each must stay within its bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelkit.plans import catalog as C
from reelkit.plans import ratings as R
from reelkit.sources.tables import CATALOG_COLUMNS, read_sources

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    return read_sources(spark, data_dir(request.param))


def test_distinct_raters_within_five_percent(tables):
    ratings = tables[2]
    exact = {r["movieId"]: r["n"] for r in ratings.where("movieId IS NOT NULL").groupBy("movieId").agg(
        F.count_distinct("userId").alias("n")).collect()}
    approx = {r["movieId"]: r["raters"] for r in R.approx_distinct_raters(ratings).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_column_cardinality_within_five_percent(tables):
    catalog = tables[1]
    exact = catalog.agg(*[F.count_distinct(F.col(c).cast("string")).alias(c) for c in CATALOG_COLUMNS]).collect()[0]
    approx = {r["column"]: r["distinct_values"] for r in C.approx_column_cardinality(catalog).collect()}
    assert list(approx) == CATALOG_COLUMNS
    for c in CATALOG_COLUMNS:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_quartiles_within_rank_bound(tables):
    ratings = tables[2]
    values = sorted(r["rating"] for r in ratings.where("rating IS NOT NULL").select("rating").collect())
    n = len(values)
    q = R.approx_rating_quartiles(ratings).collect()[0]
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        v = q[name]
        positions = [k for k, x in enumerate(values) if x == v]
        assert positions and min(abs(k - p * n) for k in positions) <= 0.01 * n
