"""Shifted catalogue rows against an exhaustive search, and formats planted in infobox texts."""

from __future__ import annotations

import itertools
import json
import random
import tempfile

from reelkit.plans import repairs
from reelkit.plans.formats import discover_unknown_formats
from reelkit.sources.tables import CATALOG_SCHEMA


def searched(cells):
    """The best of all ways to place cells, by their stated order of merit."""
    ways = []
    for k in range(len(cells), -1, -1):
        for some in itertools.combinations(range(len(cells)), k):
            for columns in itertools.combinations(range(len(repairs.CELLS)), k):
                if all(cells[i][1] >> c & 1 for i, c in zip(some, columns)):
                    shifts = [c - cells[i][0] for i, c in zip(some, columns)]
                    ways.append((sum(abs(a - b) for a, b in zip(shifts, shifts[1:])), sum(map(abs, shifts)), columns, some))
        if ways:
            *_, columns, some = min(ways)
            return tuple(dict(zip(some, columns)).get(i, -1) for i in range(len(cells)))


def test_places_equal_the_exhaustive_search():
    r = random.Random(9)
    for _ in range(60):
        olds = sorted(r.sample(range(24), r.randint(0, 4)))
        cells = tuple((old, sum(1 << c for c in r.sample(range(24), r.randint(0, 6)))) for old in olds)
        assert repairs.best_places(cells) == searched(cells)


def test_shifted_rows_come_back_whole(spark):
    # A made-up row, then the same row with its cells pushed to the right by a stray separator.
    values = {"adult": "False", "budget": "10", "genres": "[]", "id": "7", "imdb_id": "tt0000007", "original_language": "en", "original_title": "A", "overview": "Text",
              "popularity": "1.5", "poster_path": "/p.jpg", "release_date": "2001-02-03", "revenue": "0.0", "runtime": "90.0", "status": "Released", "title": "A", "video": "False",
              "vote_average": "5.5", "vote_count": "3"}
    sound = [values.get(c) for c in repairs.CELLS]
    shifted = [" - stray"] + sound[:-1]
    rows = spark.createDataFrame([(1, *sound), (2, *shifted), (3, *[None] * 24)], CATALOG_SCHEMA)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/unplaced"
    found = {x.src_line: list(x)[1:] for x in repairs.repair_shifted_rows(rows, table).collect()}
    assert found[1] == sound and found[3] == [None] * 24
    assert found[2] == [*sound[:-1], None]
    assert [tuple(x) for x in spark.read.parquet(table).collect()] == [(2, "adult", " - stray")]


def test_a_planted_format_is_found(spark):
    def body(**keys):
        return json.dumps({"Director": "X", "imdb_link": "tt0000001", **keys})

    first = [(i, "a", body(**{"Box office": f"{i} crore  Rupees ({name})"})) for i, name in enumerate(["x"] * 3 + [f"Studio {c} Ltd" for c in "pqrs"] * 50)]
    first += [(900, "a", body(**{"Box office": "$5 million", "Budget": ["$1"], "Running time": 90})), (901, "a", "{"), (902, "a", body(**{"Box office": None}))]
    later = [(2, "b", 1, body(**{"Box office": "7 crore rupees (Zed)"})), (3, "b", 2, body(**{"Box office": "7 crore rupees (Zed)"}))]
    found = discover_unknown_formats(
        spark.createDataFrame(first, "rec_id long, src_file string, body string"), spark.createDataFrame(later, "arrival long, src_file string, rec_id long, body string"))
    rows = {(x.field, x.format): x for x in found.collect()}
    planted = rows["box_office", "0 crore rupees (*)"]
    assert (planted.texts, planted.files, planted.first_arrival) == (1, 1, 2)
    assert sum(x.texts for (field, _), x in rows.items() if field == "box_office") == 204
    assert rows["box_office", "0 crore rupees (studio p ltd)"].texts == 50
    assert abs(sum(x.share for (field, _), x in rows.items() if field == "box_office") - 1) < 1e-9
