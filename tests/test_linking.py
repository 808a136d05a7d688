"""Linking infoboxes to films by evidence, on made-up films whose titles are altered on purpose."""

from __future__ import annotations

import json
import random

from reelkit.plans.linking import link_films_by_evidence
from reelkit.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

INFOBOX = "rec_id long, src_file string, body string"


def _altered(r: random.Random, title: str) -> str:
    """The title in other case and spacing, with a letter changed or with a word more or less."""
    words = title.split()
    at = r.randrange(len(title))
    return r.choice([title.upper().replace(" ", "  "), title[:at] + "q" + title[at + 1:], " ".join(words[1:]), title + " Returns"])


def _films(r: random.Random, n: int) -> list[dict]:
    def word() -> str:
        return "".join(r.choice("bdfgklmnprstvz") + r.choice("aeiou") for _ in range(r.randint(2, 4))).title()

    films = [{"title": " ".join(word() for _ in range(3)), "year": r.randint(1960, 2015), "month": r.randint(1, 12), "day": r.randint(1, 28), "minutes": r.randint(70, 160)} for _ in range(n)]
    # A tenth are remakes: the title of another film in another year.
    return films + [{**f, "year": f["year"] + 20, "minutes": f["minutes"] + 9, "month": f["month"] % 12 + 1} for f in films[: n // 10]]


def test_altered_titles_find_their_films(spark):
    r = random.Random(11)
    films = _films(r, 300)
    catalog, boxes = [], []
    for i, f in enumerate(films):
        cells = {
            "src_line": i, "adult": "False", "id": str(i), "imdb_id": f"tt{i:07d}", "title": f["title"], "runtime": f"{f['minutes']}.0",
            "release_date": f"{f['year']}-{f['month']:02d}-{f['day']:02d}",
        }
        catalog.append(tuple(cells.get(c) for c in CATALOG_COLUMNS))
        body = {"Directed by": "A", "title": _altered(r, f["title"]), "year": f["year"], "Running time": f"{f['minutes']} minutes",
                "Release date": f"{f['year']}-{f['month']:02d}-{f['day']:02d}" if i % 3 else None}
        # Links say nothing about the film: some are missing and all others are wrong.
        boxes.append((i, "a.json", json.dumps(body if i % 2 else {**body, "imdb_link": "https://films.example/tt0000001/"})))
    stranger = {"Directed by": "A", "title": "Xyxyx Wywyw", "year": 1999, "Running time": "200 minutes"}
    boxes += [(9001, "a.json", json.dumps(stranger)), (9002, "a.json", json.dumps({"Directed by": "A"})), (9003, "a.json", "{")]
    infobox, films_table = spark.createDataFrame(boxes, INFOBOX), spark.createDataFrame(catalog, CATALOG_SCHEMA)

    found = {x["rec_id"]: x for x in link_films_by_evidence(infobox, films_table).collect()}
    right = sum(x["imdb_id"] == f"tt{i:07d}" for i, x in found.items())
    assert right >= 0.95 * len(found)
    assert right >= 0.9 * len(films)
    assert not found.keys() & {9001, 9002, 9003}
    assert all(0.5 <= x["probability"] <= 1 for x in found.values())
    assert {x["linked_id"] for x in found.values()} == {None, "tt0000001"}

    again = link_films_by_evidence(infobox, films_table.union(films_table)).collect()
    assert {x["rec_id"]: x["imdb_id"] for x in again} == {i: x["imdb_id"] for i, x in found.items()}


def test_no_films_link_nothing(spark):
    none = spark.createDataFrame([], CATALOG_SCHEMA)
    box = spark.createDataFrame([(1, "a.json", json.dumps({"Directed by": "A", "title": "B"}))], INFOBOX)
    assert link_films_by_evidence(box, none).count() == 0
