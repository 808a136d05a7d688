"""Fields settled by measured quality, delivered files checked for new formats, and shared scans."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelkit.plans import infobox as I
from reelkit.plans import movies as M
from reelkit.plans.ratings import rating_histogram
from reelkit.sources.tables import read_sources

from .conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sources(request, spark):
    return read_sources(spark, data_dir(request.param))


def test_reconcile_by_quality(sources, scratch):
    infobox, catalog, _ = sources
    joined = [r.asDict() for r in M.joined_sources(infobox, catalog).collect()]
    columns = {
        "title": ("title_wiki", "title_kaggle", None),
        "release_date": ("release_date_wiki", "release_date_kaggle", lambda d: d.toordinal()),
        "runtime": ("running_time", "runtime", float),
        "budget": ("budget_wiki", "budget_kaggle", math.log),
        "revenue": ("box_office", "revenue", math.log),
    }

    def filled(field, value):
        if value is None or field == "release_date":
            return value is not None
        return bool(value.strip()) if field == "title" else value > 0

    def sound(field, column, measure):
        values = [r[column] for r in joined if filled(field, r[column])]
        if not measure or not values:
            return len(values)
        measured = np.array([measure(v) for v in values], float)
        low, high = np.percentile(measured, [25, 75])
        reach = 3 * (high - low)
        return int(((measured >= low - reach) & (measured <= high + reach)).sum())

    expected = []
    leads = {f: sound(f, w, m) > sound(f, k, m) for f, (w, k, m) in columns.items()}
    for r in joined:
        row = [r["imdb_id"], r["id"]]
        for field, (wiki, kaggle, _) in columns.items():
            order = (wiki, kaggle) if leads[field] else (kaggle, wiki)
            row.append(next((r[c] for c in order if filled(field, r[c])), None))
        expected.append(tuple(row))
    report = f"{scratch}/quality-{id(sources)}"
    table = M.reconcile_sources_by_quality(infobox, catalog, report)
    assert table.columns == M.MOVIE_COLUMNS
    assert_same_rows(rows_of(table.select("imdb_id", "kaggle_id", *columns)), expected)
    written = {r["field"]: r["leading"] == "wiki" for r in infobox.sparkSession.read.parquet(report).collect()}
    assert written == leads


def test_delivery_format_check(spark):
    # Made-up infoboxes: a first load that parses, then a file with another way to write amounts.
    film = '{"Director": "A", "imdb_link": "tt0000001", "Budget": "%s"}'
    first = spark.createDataFrame([(1, "a", film % "$5 million")], "rec_id long, src_file string, body string")
    later = spark.createDataFrame(
        [(1, 2, "b", film % "$5 million"), (1, 3, "b", film % "five"), (1, 4, "b", "{cut"), (2, 5, "c", '{"url": "x"}')],
        "arrival long, rec_id long, src_file string, body string",
    )
    found = {(r["arrival"], r["field"]): tuple(r)[3:] for r in I.delivery_format_check(first, later).collect()}
    assert len(found) == 8
    assert found[1, "budget"] == (1, 2, 2, 1, 0.5, 1.0, -0.5)
    assert found[1, "box_office"] == (1, 2, 0, 0, None, None, None)
    assert found[2, "budget"] == (0, 0, 0, 0, None, 1.0, None)


def _scans(df, column):
    """Scans of files with ``column`` in the plan that ran, leaving out the plans first drawn up."""
    df.collect()
    found, drawn_up = 0, None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if drawn_up is not None and depth > drawn_up:
            continue
        drawn_up = depth if "== Initial Plan ==" in line else None
        found += "FileScan" in line and column in line
    return found


def test_sources_are_read_once(sources):
    infobox, catalog, ratings = sources
    assert _scans(M.compare_runtime(infobox, catalog), "body") == 1
    assert _scans(rating_histogram(ratings), "rating") == 1
