"""Hand-built rows for the edge cases of each operator."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from reelkit.functions import parsing as PS
from reelkit.operators import records as R
from reelkit.operators.aggregate import pivot_counts
from reelkit.operators.audits import blank_values, column_mismatches, domain_violations
from reelkit.operators.columns import drop_conflicting_rows, fill_sentinel
from reelkit.operators.dedup import keep_first
from reelkit.operators.joins import join_with_suffixes, left_join_counts
from reelkit.operators.profile import constant_columns, describe_numeric, histogram, value_counts
from reelkit.plans import infobox as I

from .conftest import rows_of


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"t {type_}")


def test_money_forms(spark):
    cases = [
        ("$21.5 million", 21.5e6, 21.5e6), ("US$2 billion", 2e9, 2e9), ("$3 millon", 3e6, 3e6),
        ("$ 1,234,567", 1234567.0, 1234567.0), ("$4 million (US)", 4e6, 4e6),
        ("$10–12 million", 12e6, 12e6), ("$10 million (1990-91)", None, None),
        ("$5 Million", None, 5e6), ("$60[2] million", None, 60e6), ("$1.234", 1.234, 1.234),
        ("$1,234 million", None, None), ("$1,234,567 million", 1234.0, 1234.0),
        ("$1.234.567", None, None), ("$500", None, None), ("£3 million", None, None), (None, None, None),
        ("$\xa02.9\xa0million", 2.9e6, 2.9e6),
    ]
    df = _one_column(spark, [c[0] for c in cases])
    got = df.select("t", PS.parse_box_office("t"), PS.parse_budget("t")).collect()
    assert [(r[0], r[1], r[2]) for r in got] == cases


def test_release_date_forms(spark):
    d = datetime.date
    cases = [
        ("July 11, 1990", d(1990, 7, 11)), ("1990-07-11", d(1990, 7, 11)), ("1990/07/11", d(1990, 7, 11)),
        ("July 1990", d(1990, 7, 1)), ("14 July 1990", d(1990, 7, 1)), ("1990", d(1990, 1, 1)),
        ("July 4, 1990", d(1990, 1, 1)), ("1990-07-04", d(1990, 1, 1)),
        ("1989 (festival) July 11, 1990", d(1989, 1, 1)), ("February 30, 1990", None),
        ("1990-13-20", None), ("TBA", None), (None, None), ("0000", None),
    ]
    df = _one_column(spark, [c[0] for c in cases])
    got = df.select("t", PS.parse_release_date("t")).collect()
    assert [(r[0], r[1]) for r in got] == cases


def test_running_time_forms(spark):
    cases = [
        ("102 minutes", 102.0), ("1 hour 30 minutes", 90.0), ("1h 30m", 90.0), ("2 hours", 120.0),
        ("1 hour, 30 minutes", 60.0), ("1.5 hours", 300.0), ("90–95 minutes", 95.0),
        ("90 Minutes", 0.0), ("unknown", 0.0), (None, 0.0),
    ]
    df = _one_column(spark, [c[0] for c in cases])
    got = df.select("t", PS.parse_running_time("t")).collect()
    assert [(r[0], r[1]) for r in got] == cases


def test_record_validity(spark):
    bodies = [
        '{"a": 1}', '  {"a": 1}\n', '{"a": 1', '[1, 2]', '"text"', '{"a": 1} x', "{'a': 1}",
        '{"a": 1, "a": 2}', '', 'null', '{"a": 1}{"b": 2}', '{"a": 1}}', '{}',
        '{"a": 1}] x}', '{"a": 1}} x]', '{"a": 1}, "b": 2}', '{"a": 1}, 2] x}', '\t{"a": [1, {"b": null}]}\r\n',
    ]
    valid = [True, True, False, False, False, False, False, True, False, False, False, False, True,
             False, False, False, False, True]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r["i"]: r["rec"] for r in R.parse_records(df).collect()}
    assert [got[i] is not None for i in range(len(bodies))] == valid
    assert json.loads(got[7]["a"].toJson()) == 2


def _records(spark, recs):
    rows = [(i, "f.json", json.dumps(r)) for i, r in enumerate(recs)]
    return spark.createDataFrame(rows, "rec_id bigint, src_file string, body string")


def test_film_filter_and_key(spark):
    recs = [
        {"Director": None, "imdb_link": "x/tt1234567/"},             # kept: a null director counts
        {"Directed by": "A", "imdb_link": "x/tt12345678/"},          # kept, id cut to seven digits
        {"Director": "A", "imdb_link": "x", "No. of episodes": None},  # series: dropped
        {"Director": "A"},                                            # no link: dropped
        {"director": "A", "imdb_link": "x/tt1234567/"},               # keys match exactly: dropped
        {"Director": "A", "imdb_link": ["x/tt7654321/"]},            # kept, a list link gives no id
    ]
    got = rows_of(I.film_records(_records(spark, recs)).select("rec_id", "imdb_id").orderBy("rec_id"))
    assert got == [(0, "tt1234567"), (1, "tt1234567"), (5, None)]


def test_synonym_priority(spark):
    recs = [
        {"Director": "D", "imdb_link": "tt0000001", "Written by": "A", "Screenplay by": "B"},
        {"Director": "D", "imdb_link": "tt0000002", "Written by": None, "Story by": "B"},
        {"Director": "D", "imdb_link": "tt0000003", "Released": "A", "Release Date": "B", "Release date": "C"},
        {"Director": "D", "imdb_link": "tt0000004", "Writer(s)": ["W1", "W2"], "Length": 95},
    ]
    out = I.merge_key_synonyms(_records(spark, recs)).orderBy("rec_id").collect()
    assert out[0]["writers"] == ["A"]
    assert out[1]["writers"] is None
    assert out[2]["release_date"] == ["A"]
    assert out[3]["writers"] == ["W1", "W2"] and out[3]["running_time"] == ["95"]


def test_alt_titles_fold(spark):
    recs = [
        {"Director": "D", "imdb_link": "tt0000001"},
        {"Director": "D", "imdb_link": "tt0000002", "French": "Le Film", "Russian": ["Фильм", "два"], "Hangul": None,
         "McCune–Reischauer": 7},
    ]
    out = I.fold_alt_titles(_records(spark, recs)).orderBy("rec_id").collect()
    assert out[0]["alt_titles"] is None
    assert out[1]["alt_titles"] == {"French": "Le Film", "Russian": "Фильм два", "Hangul": None, "McCune–Reischauer": "7"}


def test_keep_first_null_keys_and_skew(spark):
    rows = [(None, 5, "a"), (None, 3, "b"), ("k", 9, "c"), ("k", 1, "d")] + [("hot", i, f"h{i}") for i in range(100, 400)]
    df = spark.createDataFrame(rows, "key string, pos long, v string").repartition(7)
    got = sorted(rows_of(keep_first(df, ["key"], "pos", count_as="n")), key=str)
    assert got == sorted([(None, 3, "b", 2), ("k", 1, "d", 2), ("hot", 100, "h100", 300)], key=str)


def test_pivot_counts_null_cells(spark):
    rows = [(1, 1, 4.0), (None, 1, 4.0), (2, 1, 3.0), (None, 2, 5.0), (3, None, 4.0), (4, 3, None)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    got = {r["movieId"]: r for r in pivot_counts(df, "movieId", "rating", "userId", [3.0, 4.0, 5.0], "rating").collect()}
    assert set(got) == {1, 2}
    assert (got[1]["rating_3_0"], got[1]["rating_4_0"], got[1]["rating_5_0"]) == (1, 1, None)
    assert (got[2]["rating_3_0"], got[2]["rating_4_0"], got[2]["rating_5_0"]) == (None, None, 0)


def test_fill_sentinel(spark):
    df = spark.createDataFrame([(0.0, 7.0), (0.0, None), (None, 7.0), (5.0, 7.0)], "a double, b double")
    assert [r["a"] for r in fill_sentinel(df, "a", "b").collect()] == [7.0, None, None, 5.0]


def test_join_with_suffixes_repeats_and_nulls(spark):
    left = spark.createDataFrame([("x", "L"), (None, "N")], "k string, title string")
    right = spark.createDataFrame([("x", "R1"), ("x", "R2"), (None, "RN")], "k string, title string")
    got = sorted(rows_of(join_with_suffixes(left, right, "k", ("_wiki", "_kaggle"))))
    assert got == [("x", "L", "R1"), ("x", "L", "R2")]
    safe = join_with_suffixes(left, right, "k", ("_wiki", "_kaggle"), null_safe=True)
    assert safe.count() == 3


def test_left_join_counts_keeps_every_row(spark):
    movies = spark.createDataFrame([(1,), (1,), (2,), (None,)], "kaggle_id long")
    counts = spark.createDataFrame([(1, 5)], "movieId long, c long")
    got = sorted(rows_of(left_join_counts(movies, counts, "kaggle_id", "movieId")), key=str)
    assert got == sorted([(1, 5), (1, 5), (2, None), (None, None)], key=str)


def test_audits(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "b"), (None, None), ("", "x"), (" ", "y")], "p string, q string")
    assert column_mismatches(df, "p", "q").count() == 5
    assert sorted(r["q"] for r in blank_values(df, "p").collect() if r["q"]) == ["b", "x"]
    assert domain_violations(df, "p", ["a"]).count() == 4


def test_constant_columns(spark):
    df = spark.createDataFrame(
        [(None, 1, "x", ["a"]), (None, 1, None, ["a"])], "all_null string, same long, partly string, arr array<string>")
    assert sorted(r["column"] for r in constant_columns(df).collect()) == ["all_null", "arr", "same"]
    assert constant_columns(df.where("false")).count() == 0


def test_drop_conflicting_rows_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(datetime.date(2000, 1, 1), datetime.date(1960, 1, 1)), (None, datetime.date(1960, 1, 1)),
         (datetime.date(2000, 1, 1), datetime.date(1990, 1, 1))], "w date, k date")
    cond = (F.col("w") > F.lit("1996-01-01").cast("date")) & (F.col("k") < F.lit("1965-01-01").cast("date"))
    assert drop_conflicting_rows(df, cond).count() == 2


def test_value_counts_order(spark):
    df = _one_column(spark, ["b", "a", "b", None, "c", "a"])
    assert rows_of(value_counts(df, "t")) == [("a", 2), ("b", 2), ("c", 1)]
    assert len(rows_of(value_counts(df, "t", dropna=False))) == 4


def test_describe_and_histogram(spark):
    df = _one_column(spark, [1.0, 2.0, 3.0, 4.0, None], "double")
    d = describe_numeric(df, "t").collect()[0]
    assert (d["count"], d["mean"], d["min"], d["q25"], d["q50"], d["q75"], d["max"]) == (4, 2.5, 1.0, 1.75, 2.5, 3.25, 4.0)
    h = rows_of(histogram(df, "t", 10).orderBy("bin"))
    assert [r[3] for r in h] == [1, 0, 0, 1, 0, 0, 1, 0, 0, 1]
    same = rows_of(histogram(_one_column(spark, [2.0, 2.0], "double"), "t", 10).orderBy("bin"))
    assert same[0][1] == 1.5 and same[-1][2] == 2.5 and sum(r[3] for r in same) == 2
    assert histogram(_one_column(spark, [None], "double"), "t", 10).count() == 0


def test_pair_grid_matches_a_direct_count(spark):
    from reelkit.operators.profile import pair_grid
    pts = [(0.0, 10.0), (1.0, 10.0), (10.0, 20.0), (5.0, 15.0), (5.0, None), (2.5, 12.5)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = {(r["x_bin"], r["y_bin"]): r["count"] for r in pair_grid(df, "x", "y", 4).collect()}
    expected = {}
    for x, y in pts:
        if y is None:
            continue
        bx = min(int(4 * (x - 0.0) / 10.0) + 1, 4)
        by = min(int(4 * (y - 10.0) / 10.0) + 1, 4)
        expected[(bx, by)] = expected.get((bx, by), 0) + 1
    assert got == expected
    same = pair_grid(spark.createDataFrame([(3.0, 3.0)], "x double, y double"), "x", "y", 4).collect()[0]
    assert (same["x_lower"], same["x_upper"], same["count"]) == (3.0, 3.25, 1)


def test_generic_column_operators(spark):
    from reelkit.operators.aggregate import group_count
    from reelkit.operators.columns import (
        fill_nulls, filter_equals, kept_when_dense, project_rename, set_constant, sparse_column_counts,
    )
    from reelkit.operators.records import filter_by_keys, parse_records
    df = spark.createDataFrame(
        [("a", 1, None), ("b", None, None), ("a", 3, None), (None, 4, 2.0), ("a", 5, None)] * 2,
        "k string, `x.y` long, z double")
    counts = {r["column"]: (r["non_null"], r["rows"]) for r in sparse_column_counts(df).collect()}
    assert counts == {"k": (8, 10), "x.y": (8, 10), "z": (2, 10)}
    kept = {r["column"]: r["kept"] for r in sparse_column_counts(df).select(
        "column", kept_when_dense(F.col("non_null"), F.col("rows")).alias("kept")).collect()}
    assert kept == {"k": True, "x.y": True, "z": True}
    assert fill_nulls(df, ["x.y"], 0).where("`x.y` = 0").count() == 2
    assert filter_equals(df, "k", "a").count() == 6
    assert set(r["v"] for r in set_constant(df, "k", "v").select(F.col("k").alias("v")).collect()) == {"v"}
    assert project_rename(df, ["x.y", "k"], {"x.y": "x"}).columns == ["x", "k"]
    grouped = {(r["k"]): r["count"] for r in group_count(df, ["k"], "x.y").collect()}
    assert grouped == {"a": 6, "b": 0}
    recs = parse_records(spark.createDataFrame(
        [('{"Director": 1, "imdb_link": "x"}',), ('{"Directed by": null, "imdb_link": "x", "No. of episodes": 3}',),
         ('{"imdb_link": "x"}',)], "body string"))
    kept_rows = filter_by_keys(recs, any_of=["Director", "Directed by"], all_of=["imdb_link"], none_of=["No. of episodes"])
    assert kept_rows.count() == 1


def test_operators_accept_names_with_dots(spark):
    df = spark.createDataFrame([(1, 2, 3.5), (1, None, 3.5), (2, 4, 0.5), (1, 5, 3.5)], "`m.id` long, `u.id` long, `r.v` double")
    got = {r["m.id"]: r["c_3_5"] for r in pivot_counts(df, "m.id", "r.v", "u.id", [0.5, 3.5], "c").collect()}
    assert got == {1: 2, 2: None}
    first = keep_first(df, ["m.id"], "u.id").orderBy("`m.id`").collect()
    assert [(r["m.id"], r["u.id"]) for r in first] == [(1, 2), (2, 4)]
