"""Source comparisons and reports over matched films, against Python versions."""

from __future__ import annotations

import datetime

import pytest

from reelkit.plans import movies as M
from reelkit.plans.ratings import RATING_VALUES
from reelkit.sources.tables import read_sources

from . import bruteforce as B
from .conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    return folder, read_sources(spark, folder), B.joined(folder)


def _pairs(rows, wiki, kaggle):
    return [(r["k"]["imdb_id"], r["k"]["id"], wiki(r), kaggle(r)) for r in rows]


def test_compare_tables(case):
    folder, (infobox, catalog, _), rows = case
    def z(v):
        return 0.0 if v is None else float(v)

    assert_same_rows(rows_of(M.compare_runtime(infobox, catalog)),
                     _pairs(rows, lambda r: z(r["w"]["running_time"]), lambda r: z(r["k"]["runtime"])))
    assert_same_rows(rows_of(M.compare_budget(infobox, catalog)),
                     _pairs(rows, lambda r: z(r["w"]["budget"]), lambda r: z(r["k"]["budget"])))
    under = [r for r in rows if r["w"]["box_office"] is not None and r["w"]["box_office"] < 1e9]
    assert_same_rows(rows_of(M.compare_revenue(infobox, catalog)),
                     _pairs(under, lambda r: r["w"]["box_office"], lambda r: z(r["k"]["revenue"])))
    assert_same_rows(rows_of(M.compare_release_dates(infobox, catalog)),
                     _pairs(rows, lambda r: r["w"]["release_date"], lambda r: r["k"]["release_date"]))
    assert_same_rows(rows_of(M.compare_production_companies(infobox, catalog)),
                     _pairs(rows, lambda r: r["w"]["production_companies"], lambda r: r["k"]["production_companies"]))


def test_title_reports(case):
    folder, (infobox, catalog, _), rows = case
    titles = [(r["k"]["imdb_id"], r["k"]["id"], r["w"]["title"], r["k"]["title"]) for r in rows]
    mismatched = [t for t in titles if t[2] is None or t[3] is None or t[2] != t[3]]
    blank = [t for t in titles if t[3] is None or t[3] == ""]
    assert_same_rows(rows_of(M.title_mismatches(infobox, catalog)), mismatched)
    assert_same_rows(rows_of(M.blank_titles(infobox, catalog)), blank)


def test_value_counts_over_matches(case):
    folder, (infobox, catalog, _), rows = case
    langs, origs = {}, {}
    for r in rows:
        key = (r["w"]["language_is_list"], None if r["w"]["language_value"] is None else tuple(r["w"]["language_value"]))
        langs[key] = langs.get(key, 0) + 1
        origs[r["k"]["original_language"]] = origs.get(r["k"]["original_language"], 0) + 1
    assert_same_rows(rows_of(M.language_value_counts(infobox, catalog)), [(*k, n) for k, n in langs.items()])
    assert_same_rows(rows_of(M.original_language_value_counts(infobox, catalog)), list(origs.items()))


def test_release_date_conflicts(case):
    folder, (infobox, catalog, _), rows = case
    after, before = datetime.date(1996, 1, 1), datetime.date(1965, 1, 1)
    expected = [
        (r["k"]["imdb_id"], r["k"]["id"], r["w"]["release_date"], r["k"]["release_date"], r["w"]["title"], r["k"]["title"])
        for r in rows
        if r["w"]["release_date"] is not None and r["k"]["release_date"] is not None
        and r["w"]["release_date"] > after and r["k"]["release_date"] < before
    ]
    assert_same_rows(rows_of(M.release_date_conflicts(infobox, catalog)), expected)


def test_source_overlap(case):
    folder, (infobox, catalog, _), rows = case
    wiki = {r["imdb_id"] for r in B.first_films(folder) if r["imdb_id"] is not None}
    cat = {k["imdb_id"] for k in B.clean_catalog(folder) if k["imdb_id"] not in (None, "", "0")}
    expected = [("wiki_only", len(wiki - cat)), ("catalog_only", len(cat - wiki)), ("both", len(wiki & cat))]
    assert_same_rows(rows_of(M.source_overlap(infobox, catalog)), expected)


def test_films_without_ratings(case):
    folder, (infobox, catalog, ratings), rows = case
    cells = B.rating_cells(folder)
    expected = []
    for m in B.reconcile(folder):
        c = cells.get(m[1], {})
        if all(c.get(v, 0) == 0 for v in RATING_VALUES):
            expected.append((m[0], m[1], m[2]))
    assert_same_rows(rows_of(M.films_without_ratings(infobox, catalog, ratings)), expected)


def test_movies_constant_columns(case):
    folder, (infobox, catalog, _), rows = case
    movies = B.reconcile(folder)
    extra = [(r["k"]["adult"], r["k"]["video"]) for r in rows]
    names = B.MOVIE_COLUMNS + ["adult", "video"]
    table = [m + e for m, e in zip(movies, extra)]
    expected = []
    if table:
        for i, name in enumerate(names):
            values = {tuple(v) if isinstance(v, list) else v for v in (row[i] for row in table)}
            if len(values) == 1:
                expected.append((name,))
    assert_same_rows(rows_of(M.movies_constant_columns(infobox, catalog)), expected)


def test_head_and_sample(case):
    folder, (infobox, catalog, _), rows = case
    all_rows = rows_of(M.reconcile_sources(infobox, catalog))
    head = rows_of(M.head_movies(infobox, catalog))
    keys = sorted((r[0], r[1]) for r in all_rows)[:5]
    assert [(r[0], r[1]) for r in head] == keys
    sample = rows_of(M.sample_movies(infobox, catalog, seed=7))
    assert len(sample) == min(5, len(all_rows))
    assert all(r in all_rows for r in sample)
    assert sample == rows_of(M.sample_movies(infobox, catalog, seed=7))


def test_choose_source_prefers_the_better_filled_side(case):
    folder, (infobox, catalog, _), rows = case
    out = {r["field"]: r for r in M.choose_source_automatically(infobox, catalog).collect()}
    assert set(out) == {"title", "runtime", "budget", "revenue", "release_date", "language", "production_companies"}
    for r in out.values():
        assert r["matched_rows"] == len(rows)
        assert r["chosen"] == ("wiki" if r["wiki_filled"] > r["kaggle_filled"] else "kaggle")
    runtime_wiki = sum(1 for r in rows if r["w"]["running_time"] not in (None, 0))
    assert out["runtime"]["wiki_filled"] == runtime_wiki
