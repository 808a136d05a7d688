"""Histories, source trust and unpacked attributes against plain computations on small made-up rows."""

from __future__ import annotations

import json
import random
import tempfile

import pytest

from reelkit.plans.attributes import catalog_attribute_links
from reelkit.plans.history import SPAN, film_change_history, ratings_with_history
from reelkit.plans.trust import settle_by_trust
from reelkit.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

RATINGS = "userId long, movieId long, rating double, timestamp long"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _plain_history(sound: set) -> set:
    def of(before):
        values = [x[2] for x in before]
        return len(values), sum(values) / len(values) if values else None

    expected = set()
    for row in sound:
        user, film, _, at = row
        earlier = [x for x in sound if x[3] < at]
        own = [(x[3], x[2]) for x in earlier if x[:2] == (user, film)]
        expected.add((*row, *of([x for x in earlier if x[1] == film]), *of([x for x in earlier if x[0] == user]), max(own)[1] if own else None))
    return expected


def test_ratings_with_history_equals_a_plain_count(spark):
    r = random.Random(5)
    times = [0, 1, SPAN - 1, SPAN, SPAN + 1, 3 * SPAN, 9 * SPAN]
    rows = [(r.randint(1, 3), r.randint(1, 3), r.choice([0.5, 3.0, 5.0]), r.choice(times)) for _ in range(60)]
    odd = [(None, 1, 3.0, 5), (1, None, 3.0, 5), (1, 1, None, 5), (1, 1, 3.0, None), (1, 1, 3.3, 0), (1, 1, float("nan"), 0)]
    sound = set(rows)
    found = [tuple(x) for x in ratings_with_history(spark.createDataFrame(rows + rows[:9] + odd, RATINGS)).collect()]
    assert len(found) == len(sound)
    assert set(found) == _plain_history(sound)


def test_ratings_with_history_of_large_and_small_films_and_users(spark):
    r = random.Random(6)
    large_or_small = lambda: r.choice([1, 2, r.randint(3, 300)])
    rows = [(large_or_small(), large_or_small(), r.choice([0.5, 3.0, 5.0]), r.randint(0, 5 * SPAN)) for _ in range(900)]
    rows += [(user, film, 4.0, at) for user, film, _, at in rows[:300]] + [(user, film, 2.0, at + SPAN) for user, film, _, at in rows[:300]]
    found = [tuple(x) for x in ratings_with_history(spark.createDataFrame(rows + rows[:99], RATINGS)).collect()]
    assert len(found) == len(set(rows))
    assert set(found) == _plain_history(set(rows))


def test_ratings_with_history_shuffles_ratings_once_to_films_and_once_to_users(spark):
    rows = [(i % 150, i * 7 % 151, 3.0, i * SPAN // 3) for i in range(300)]
    history = ratings_with_history(spark.createDataFrame(rows, RATINGS))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert {tuple(x) for x in history.collect()} == _plain_history(set(rows))
    assert ratings_with_history(spark.createDataFrame([], RATINGS)).collect() == []


def _film(film: str, **facts) -> str:
    return json.dumps({"Directed by": "A", "imdb_link": f"https://films.example/{film}/", **facts})


def test_film_change_history(spark, folder):
    raw = [(1, "a.json", _film("tt0000001", title="One", Starring=["B", "C"])), (2, "a.json", _film("tt0000002", title="Two")), (3, "a.json", "{")]
    later = [
        (9, "b.json", _film("tt0000001", title="One", Starring=["C", "B"]), 1),   # other order: a new version
        (10, "c.json", _film("tt0000001", title="One", Starring=["C", "B"]), 2),  # no change
        (11, "b.json", _film("tt0000001", title="Old"), 3),                       # the file was delivered before
        (8, "d.json", _film("tt0000001", Budget="$3 million", Starring=["C", "B"]), 4),
    ]
    history = film_change_history(
        spark.createDataFrame(raw, "rec_id long, src_file string, body string"),
        spark.createDataFrame(later, "rec_id long, src_file string, body string, arrival long"), folder + "/quarantine",
    )
    rows = history.select("imdb_id", "version", "rec_id", "title", "arrival", "until_arrival", "changed").sort("imdb_id", "version").collect()
    assert [tuple(r) for r in rows] == [
        ("tt0000001", 1, 1, "One", 0, 1, []),
        ("tt0000001", 2, 9, "One", 1, 4, ["starring"]),
        ("tt0000001", 3, 8, None, 4, None, ["title", "budget"]),
        ("tt0000002", 1, 2, "Two", 0, None, []),
    ]
    assert [r["rec_id"] for r in spark.read.parquet(folder + "/quarantine").collect()] == [3]


def _settled(claims: set) -> tuple[dict, dict]:
    """Judges every claim one by one, as the method is defined."""
    def agree(a: float, b: float) -> bool:
        return abs(a - b) <= 0.05 * max(a, b)

    trust = {(c[1], c[2], c[3]): 1.0 for c in claims}
    of = {}
    for c in claims:
        of.setdefault((c[0], c[3]), []).append(c)
    for _ in range(20):
        confidence = {}
        for group in of.values():
            every = sum(trust[c[1:4]] for c in group)
            for c in group:
                confidence[c] = sum(trust[o[1:4]] for o in group if agree(c[4], o[4])) / every
        for source in trust:
            values = [confidence[c] for c in claims if c[1:4] == source and len({o[1:4] for o in of[c[0], c[3]]}) > 1]
            trust[source] = sum(values) / len(values) if values else trust[source]
    best = {}
    for film, group in of.items():
        top = max(confidence[c] for c in group)
        _, value, c = min((c[1] != "catalog", c[4], c) for c in group if confidence[c] >= top - 1e-9)
        best[film] = (value, confidence[c], len(group))
    return best, trust


def test_settled_values_equal_the_plain_method(spark, folder):
    r = random.Random(3)
    sources = [("infobox", "a"), ("infobox", "b"), ("infobox", "c"), ("catalog", "a")]
    rows = [
        (f"tt{r.randint(1, 25)}", *r.choice(sources), r.choice(["runtime", "budget"]), r.choice([95.0, 100.0, 104.0, 120.0, 200.0])) for _ in range(200)
    ] + [("tt99", "infobox", "alone", "runtime", 7.0)]
    found = settle_by_trust(spark.createDataFrame(rows + rows[:20], "imdb_id string, kind string, source string, field string, value double"), folder + "/trust")
    best, trust = _settled(set(rows))
    found = {(x[0], x[1]): tuple(x[2:]) for x in found.collect()}
    assert found.keys() == best.keys()
    for film, (value, confidence, claims) in best.items():
        assert found[film] == (value, pytest.approx(confidence), claims)
    kept = {tuple(x[:3]): x[3] for x in spark.read.parquet(folder + "/trust").collect()}
    assert kept == pytest.approx(trust)
    assert kept["infobox", "alone", "runtime"] == 1.0


def test_a_source_with_errors_loses_to_two_that_agree(spark, folder):
    # The catalogue is wrong about most films; where only it and one infobox file disagree, the file wins.
    rows = [(f"tt{i}", k, s, "budget", v) for i in range(20) for k, s, v in [("catalog", "x", 50.0 + i), ("infobox", "a", 900.0 + i), ("infobox", "b", 900.0 + i)]]
    rows += [("tt99", "catalog", "x", "budget", 10.0), ("tt99", "infobox", "a", "budget", 80.0)]
    found = settle_by_trust(spark.createDataFrame(rows, "imdb_id string, kind string, source string, field string, value double"), folder + "/trust")
    assert found.where("imdb_id = 'tt99'").first()["value"] == 80.0


def test_no_claims_settle_nothing(spark, folder):
    none = spark.createDataFrame([], "imdb_id string, kind string, source string, field string, value double")
    assert settle_by_trust(none, folder + "/trust").count() == 0


def test_catalog_attribute_links(spark, folder):
    names = CATALOG_COLUMNS

    def row(line: int, **cells):
        return tuple({"src_line": line, "adult": "False", "id": str(line), **cells}.get(c) for c in names)

    rows = [
        row(1, genres="[{'id': 5, 'name': \"It's, [so]\"}, {'name': None, 'more': 1}]", belongs_to_collection="{'name': ' A\\'b ', 'id': 7}"),
        row(2, spoken_languages="[{'iso_639_1': 'fr', 'name': 'Fran\\xe7ais \\ud83d\\ude00 \\ud83d'}]", genres="[]", production_companies=""),
        row(3, genres="[{'id': 5}", production_countries="[{'iso_3166_1': 'US', 'name': 'x'}] y", belongs_to_collection="[]"),
        row(4, genres="[{'id': 5, 'name': 'Hidden'}]", adult="True"),
    ]
    links = catalog_attribute_links(spark.createDataFrame(rows, CATALOG_SCHEMA), folder + "/unreadable")
    assert sorted((tuple(r) for r in links.collect()), key=str) == sorted([
        (1, 1, "genres", 1, "5", "It's, [so]"), (1, 1, "genres", 2, None, None), (1, 1, "belongs_to_collection", 1, "7", " A'b "),
        (2, 2, "spoken_languages", 1, "fr", "Français 😀 �"),
    ], key=str)
    bad = {(r["src_line"], r["column"]) for r in spark.read.parquet(folder + "/unreadable").collect()}
    assert bad == {(3, "genres"), (3, "production_countries"), (3, "belongs_to_collection")}
