"""The analysts' film tables against Python versions built from the cleaned sources."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from reelkit.plans import films as FT
from reelkit.plans import infobox as I
from reelkit.plans import movies as M
from reelkit.plans.catalog import clean_catalog
from reelkit.plans.ratings import RATING_COLUMNS, RATING_VALUES, rating_distribution
from reelkit.sources.tables import read_sources

from .conftest import assert_same_rows, data_dir, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sources(request, spark):
    return read_sources(spark, data_dir(request.param))


def test_complete_table_keeps_every_row(sources):
    infobox, catalog, _ = sources
    wiki = [r.asDict() for r in I.clean_infoboxes(infobox).collect()]
    titles = {r["rec_id"]: r["alt_titles"] for r in I.fold_alt_titles(infobox).collect()}
    films = [r.asDict() for r in clean_catalog(catalog).collect()]
    by_id = defaultdict(list)
    for f in films:
        by_id[f["imdb_id"]].append(f)
    pairs, used = [], set()
    for w in wiki:
        partners = by_id.get(w["imdb_id"], []) if w["imdb_id"] is not None else []
        used.update(id(f) for f in partners)
        pairs += [(w, f) for f in partners] or [(w, {})]
    pairs += [({}, f) for f in films if id(f) not in used]
    table = FT.complete_film_table(infobox, catalog)
    source = {"kaggle_id": "id"}

    def value(column, w, f):
        if column == "imdb_id":
            return w["imdb_id"] if w.get("imdb_id") is not None else f.get("imdb_id")
        if column == "alt_titles":
            return titles[w["rec_id"]] if w else None
        name = re.sub("_(wiki|kaggle)$", "", source.get(column, column))
        return (w if column.endswith("_wiki") or column in I.CLEAN_COLUMNS else f).get(name)

    assert_same_rows(rows_of(table), [tuple(value(c, w, f) for c in table.columns) for w, f in pairs])


def test_recovered_films(sources):
    infobox, catalog, _ = sources
    def key(title):
        return " ".join(title.lower().split()) if isinstance(title, str) else ""

    linked = {r["imdb_id"] for r in I.dedup_infoboxes(infobox).collect()}
    films = defaultdict(set)
    for f in clean_catalog(catalog).collect():
        if f["imdb_id"] not in (None, "", "0") and f["imdb_id"] not in linked and f["release_date"] and key(f["title"]):
            films[key(f["title"]), f["release_date"].year].add(f["imdb_id"])
    expected = []
    for r in infobox.collect():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or "No. of episodes" in body or not {"Director", "Directed by"} & set(body):
            continue
        link = body.get("imdb_link")
        if isinstance(link, str) and re.search("tt[0-9]{7}", link) or not isinstance(body.get("year"), (int, float)):
            continue
        found = films.get((key(body.get("title")), body["year"]), ())
        expected += [(r["rec_id"], i, body["title"], int(body["year"]), len(found)) for i in found]
    assert_same_rows(rows_of(FT.recover_unlinked_films(infobox, catalog)), expected)


def test_credit_track_record(sources):
    infobox, catalog, ratings = sources
    once = {}
    for r in M.movies_with_ratings(M.reconcile_sources(infobox, catalog), rating_distribution(ratings)).collect():
        rank = (r["kaggle_id"] is None, r["kaggle_id"] or 0, r["revenue"] is None, -(r["revenue"] or 0))
        if r["imdb_id"] not in once or rank < once[r["imdb_id"]][0]:
            once[r["imdb_id"]] = rank, r
    found = defaultdict(list)
    for _, r in once.values():
        for role in FT.CREDIT_ROLES:
            for name in {n.strip() for n in r[role] or [] if n and n.strip()}:
                found[role, name].append(r)
    expected = []
    for (role, name), films in found.items():
        earned = [r["revenue"] for r in films if (r["revenue"] or 0) > 0]
        n = sum(r[c] for r in films for c in RATING_COLUMNS)
        points = sum(r[c] * v for r in films for c, v in zip(RATING_COLUMNS, RATING_VALUES))
        expected.append((role, name, len(films), sum(earned) if earned else None, n, points / n if n else None))
    assert_same_rows(rows_of(FT.credit_track_record(infobox, catalog, ratings)), expected)
