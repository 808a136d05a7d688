"""Yearly counts, value shares, current ratings and the catalogue conversion report."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from reelkit.operators.sampling import sample_n
from reelkit.plans import catalog as C
from reelkit.plans import ratings as R
from reelkit.sources.tables import CATALOG_COLUMNS, read_sources

from .conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module")
def ratings(spark):
    return read_sources(spark, data_dir("odd"))[2]


def _year(seconds):
    return None if seconds is None else datetime.fromtimestamp(seconds, timezone.utc).year


def test_counts_by_year_add_up_to_the_distribution(ratings):
    total = defaultdict(lambda: [None] * len(R.RATING_COLUMNS))
    for row in R.rating_counts_by_year(ratings).collect():
        for i, c in enumerate(R.RATING_COLUMNS):
            if row[c] is not None:
                total[row["movieId"]][i] = (total[row["movieId"]][i] or 0) + row[c]
    assert_same_rows([(k, *v) for k, v in total.items()], rows_of(R.rating_distribution(ratings)))


def test_value_drift(ratings):
    rows = [(_year(r["timestamp"]), r["rating"]) for r in ratings.collect() if r["timestamp"] is not None and r["rating"] in R.RATING_VALUES]
    pairs, years = Counter(rows), Counter(y for y, _ in rows)
    expected = [(y, v, pairs[y, v], pairs[y, v] / n) for y, n in years.items() for v in R.RATING_VALUES]
    assert_same_rows(rows_of(R.rating_value_drift(ratings)), expected)


def test_current_ratings(ratings):
    given = defaultdict(set)
    for r in ratings.collect():
        if None not in (r["userId"], r["movieId"], r["rating"]):
            given[r["userId"], r["movieId"]].add((r["timestamp"] is not None, r["timestamp"] or 0, r["rating"]))
    expected = [(*k, max(v)[2], max(v)[1] if max(v)[0] else None, len(v)) for k, v in given.items()]
    assert_same_rows(rows_of(R.current_ratings(ratings)), expected)
    assert_same_rows(rows_of(R.current_ratings(ratings.union(ratings))), expected)


def test_conversion_report_counts_and_lists_what_fails(spark):
    texts = {"adult": "False", "id": "1", "budget": "12 ", "popularity": "1e3", "release_date": "2001-02-30", "vote_count": "9007199254740993", "runtime": "90.0\n"}
    rows = spark.createDataFrame([(1, *[texts.get(c) for c in CATALOG_COLUMNS if c != "src_line"])],
                                 "src_line bigint, " + ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS if c != "src_line"))
    report = {r["column"]: (r["strict"], r["present"], r["failed"]) for r in C.catalog_conversion_report(rows).collect()}
    assert report == {"budget": (True, 1, 1), "id": (True, 1, 0), "popularity": (True, 1, 0), "release_date": (True, 1, 1),
                      "revenue": (False, 0, 0), "runtime": (False, 1, 1), "vote_average": (False, 0, 0), "vote_count": (False, 1, 0)}
    assert {r["column"] for r in C.catalog_conversion_failures(rows).collect()} == {"budget", "release_date", "runtime"}
    with pytest.raises(ValueError):
        C.catalog_conversion_report(rows, fail_on_strict=True)
    clean = C.clean_catalog(rows).collect()[0]
    assert clean["vote_count"] == 9007199254740993 and clean["runtime"] is None


@pytest.mark.parametrize("column,texts", [
    ("budget", {"12": 12, "-7": -7, "+5": 5, " 12": None, "12\n": None, "1.0": None, "99999999999999999999": None}),
    ("popularity", {"1.5": 1.5, "1e3": 1000.0, "1.5d": None, ".5": None, "NaN": None, " 1": None, "": None}),
    ("release_date", {"2001-02-03": date(2001, 2, 3), "2001-2-3": None, " 2001-02-03": None, "2001-02-30": None}),
    ("vote_count", {"3": 3, "1e30": None}),
])
def test_catalogue_accepts_only_plain_values(spark, column, texts):
    rows = spark.createDataFrame([(i, "False", t) for i, t in enumerate(texts)], f"src_line bigint, adult string, {column} string")
    rows = rows.selectExpr("src_line", *[c if c in rows.columns else f"CAST(NULL AS STRING) AS {c}" for c in CATALOG_COLUMNS if c != "src_line"])
    assert [r[column] for r in C.clean_catalog(rows).orderBy("src_line").collect()] == list(texts.values())
    failed = {r["value"] for r in C.catalog_conversion_failures(rows).collect()}
    assert failed == {t for t, v in texts.items() if v is None and t}


def test_seeded_sample_ignores_partitions(spark):
    rows = spark.range(500).selectExpr("id % 100 AS a", "cast(id % 100 AS string) AS b")
    samples = [sorted(map(tuple, sample_n(rows.repartition(n), 20, seed=7).collect())) for n in (1, 5, 13)]
    assert samples[0] == samples[1] == samples[2] and len(samples[0]) == 20
