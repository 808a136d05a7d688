"""Randomised checks: parsers against the Python versions on generated text,
and laws of the aggregation, join and write operators."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from reelkit.functions import parsing as PS
from reelkit.operators.aggregate import pivot_counts
from reelkit.operators.dedup import keep_first
from reelkit.operators.joins import left_join_counts
from reelkit.plans.ratings import RATING_VALUES
from reelkit.sources import sinks

from . import bruteforce as B

MONEY_TOKENS = ["$", "US$", "£", "1", "12", "123", "4.5", "0.7", ",", ".", "000", "234", " ", "\xa0", "million",
                "Million", "millon", "billion", "billon", "-", "–", "—", "[3]", "[12] ", "(US)", "(1990-91)", "est.", "a"]
DATE_TOKENS = ["January", "July", "july", "December", "Sept", " ", ",", "-", "/", ".", "1", "4", "11", "21", "31",
               "39", "07", "13", "1990", "2001", "0000", "(", ")", "TBA", "\n", "\xa0"]
TIME_TOKENS = ["1", "90", "102", "2", " ", "h", "hr", "hour", "hours", "Hours", "m", "min", "minutes", "Minutes",
               ",", ".", "5", "–", "-", "approx.", "\xa0", "30"]


def _texts(tokens, n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(tokens) for _ in range(rnd.randint(1, 9))) for _ in range(n)]


def _parse_all(spark, texts, column_fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return {r["i"]: r["v"] for r in df.select("i", column_fn("t").alias("v")).collect()}


def test_money_parse_matches_python_on_random_text(spark):
    texts = _texts(MONEY_TOKENS, 2000, 1)
    box = _parse_all(spark, texts, PS.parse_box_office)
    bud = _parse_all(spark, texts, PS.parse_budget)
    for i, t in enumerate(texts):
        assert box[i] == B.money(t, False), repr(t)
        assert bud[i] == B.money(t, True), repr(t)


def test_date_parse_matches_python_on_random_text(spark):
    texts = _texts(DATE_TOKENS, 2000, 2)
    got = _parse_all(spark, texts, PS.parse_release_date)
    for i, t in enumerate(texts):
        expected = B.release_date(t)
        if expected is not None and expected.year < 1:
            expected = None
        assert got[i] == expected, repr(t)


def test_running_time_parse_matches_python_on_random_text(spark):
    texts = _texts(TIME_TOKENS, 2000, 3)
    got = _parse_all(spark, texts, PS.parse_running_time)
    for i, t in enumerate(texts):
        assert got[i] == B.running_time(t), repr(t)


def _random_ratings(spark, n, seed):
    rnd = random.Random(seed)

    def maybe(v):
        return None if rnd.random() < 0.05 else v

    hot = 7
    rows = [(maybe(rnd.randint(1, 40)), maybe(hot if rnd.random() < 0.3 else rnd.randint(1, 60)),
             maybe(rnd.choice(RATING_VALUES))) for _ in range(n)]
    return spark.createDataFrame(rows, "userId long, movieId long, rating double"), rows


def test_pivot_cells_sum_to_complete_rows(spark):
    df, rows = _random_ratings(spark, 3000, 4)
    out = pivot_counts(df, "movieId", "rating", "userId", RATING_VALUES, "rating")
    total = out.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in out.columns[1:]).alias("s")).agg(F.sum("s")).collect()[0][0]
    assert total == sum(1 for u, m, r in rows if u is not None and m is not None and r is not None)


def test_keep_first_ignores_partitioning(spark):
    df, _ = _random_ratings(spark, 2000, 5)
    tagged = df.withColumn("pos", F.monotonically_increasing_id())
    expected = sorted(keep_first(tagged, ["movieId"], "pos").collect(), key=str)
    for n in (1, 3, 11):
        assert sorted(keep_first(tagged.repartition(n), ["movieId"], "pos").collect(), key=str) == expected


def test_left_join_keeps_left_rows(spark):
    df, rows = _random_ratings(spark, 1000, 6)
    counts = pivot_counts(df, "movieId", "rating", "userId", RATING_VALUES, "rating")
    left = df.select(F.col("movieId").alias("kaggle_id"))
    assert left_join_counts(left, counts, "kaggle_id", "movieId").count() == len(rows)


def test_replace_is_idempotent_and_loads_add_up(spark):
    df, rows = _random_ratings(spark, 500, 7)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = os.path.join(folder, "t")
    sinks.replace_table(df, target)
    sinks.replace_table(df, target)
    assert spark.read.parquet(target).count() == len(rows)
    loads = os.path.join(folder, "loads")
    a = sinks.append_load(df, loads, "a")
    b = sinks.append_load(df.limit(100), loads, "b")
    assert spark.read.parquet(loads).count() == a + b == len(rows) + 100


def test_record_parse_matches_python_json(spark):
    import json

    from reelkit.functions.json_values import json_type_sql
    from reelkit.operators.records import parse_records

    rnd = random.Random(8)
    keys = ["Director", "director", "Release Date", "Release date", "Productioncompany ", "McCune–Reischauer",
            "Русский", "a.b", "x y", "", "No. of episodes"]

    def value(depth=0):
        kind = rnd.choice(["s", "l", "i", "f", "n", "b", "o"] if depth < 2 else ["s", "i", "n"])
        return {"s": lambda: rnd.choice(["", "x", "é\xa0ü", "[1]", '"q"']), "l": lambda: [value(depth + 1) for _ in range(rnd.randint(0, 3))],
                "i": lambda: rnd.randint(-5, 10**12), "f": lambda: rnd.choice([1.5, -0.25, 1e20]), "n": lambda: None,
                "b": lambda: rnd.choice([True, False]), "o": lambda: {rnd.choice(keys): value(depth + 1)}}[kind]()

    bodies = []
    for _ in range(500):
        pairs = [(rnd.choice(keys), value()) for _ in range(rnd.randint(0, 6))]
        bodies.append("{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in pairs) + "}")
    df = parse_records(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string"))
    kinds = df.select("i", F.explode_outer("rec").alias("k", "v")).select("i", "k", F.expr(json_type_sql("v")).alias("t"))
    got = {}
    for r in kinds.collect():
        if r["k"] is not None:
            got.setdefault(r["i"], {})[r["k"]] = r["t"]

    def kind(v):
        return ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")

    for i, b in enumerate(bodies):
        expected = {k: kind(v) for k, v in json.loads(b).items()}
        assert got.get(i, {}) == expected, b
