"""Infobox and reconciliation jobs against row-by-row Python versions."""

from __future__ import annotations

import pytest

from reelkit.plans import infobox as I
from reelkit.plans import movies as M
from reelkit.sources.tables import read_sources

from . import bruteforce as B
from .conftest import assert_same_rows, data_dir, rows_of

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark):
    folder = data_dir(request.param)
    return folder, read_sources(spark, folder)


def test_parse_box_office(tables):
    folder, (infobox, _, _) = tables
    assert_same_rows(rows_of(I.parse_box_office(infobox)), B.parsed_field(folder, "Box office", lambda t: B.money(t, False)))


def test_parse_budget(tables):
    folder, (infobox, _, _) = tables
    assert_same_rows(rows_of(I.parse_budget(infobox)), B.parsed_field(folder, "Budget", lambda t: B.money(t, True)))


def test_parse_release_date(tables):
    folder, (infobox, _, _) = tables
    assert_same_rows(rows_of(I.parse_release_date(infobox)), B.parsed_field(folder, "Release date", B.release_date))


def test_parse_running_time(tables):
    folder, (infobox, _, _) = tables
    assert_same_rows(rows_of(I.parse_running_time(infobox)), B.parsed_field(folder, "Running time", B.running_time))


def test_merge_key_synonyms(tables):
    folder, (infobox, _, _) = tables
    expected = []
    for r in B.film_records(folder):
        row = [r["rec_id"]]
        for keys in I.SYNONYMS.values():
            present, value = B.resolve(r["rec"], keys)
            row.append(B.text_array(value) if present else None)
        expected.append(tuple(row))
    assert_same_rows(rows_of(I.merge_key_synonyms(infobox)), expected)


def test_fold_alt_titles(tables):
    folder, (infobox, _, _) = tables
    expected = []
    for r in B.film_records(folder):
        folded = {k: (None if v is None else B.flatten(v) if isinstance(v, (list, str)) else B.number_text(v))
                  for k, v in r["rec"].items() if k in I.ALT_TITLE_KEYS}
        expected.append((r["rec_id"], folded or None))
    assert_same_rows(rows_of(I.fold_alt_titles(infobox)), expected)


def test_synonym_conflicts(tables):
    folder, (infobox, _, _) = tables
    expected = []
    for r in B.film_records(folder):
        for target, keys in I.SYNONYMS.items():
            present = [k for k in keys if k in r["rec"]]
            if len(present) >= 2:
                values = [r["rec"][k] for k in present]
                differs = any(v != values[0] or type(v) is not type(values[0]) for v in values)
                expected.append((r["rec_id"], target, present, differs))
    assert_same_rows(rows_of(I.synonym_conflicts(infobox)), expected)


def test_non_string_values(tables):
    folder, (infobox, _, _) = tables
    counts = {}
    for r in B.first_films(folder):
        for k, v in B.merged(r["rec"]).items():
            c = counts.setdefault(k, [0, 0, 0])
            if isinstance(v, list):
                c[0] += 1
            elif isinstance(v, (dict, bool)):
                c[2] += 1
            elif isinstance(v, (int, float)):
                c[1] += 1
    expected = [(k, *c) for k, c in counts.items() if sum(c) > 0]
    assert_same_rows(rows_of(I.non_string_values(infobox)), expected)


def test_prune_sparse_columns(tables):
    folder, (infobox, _, _) = tables
    films = B.first_films(folder)
    n = len(films)
    counts = {}
    for r in films:
        for k, v in B.merged(r["rec"]).items():
            counts[k] = counts.get(k, 0) + (v is not None)
    counts["alt_titles"] = sum(1 for r in films if any(k in r["rec"] for k in I.ALT_TITLE_KEYS))
    counts["imdb_id"] = sum(1 for r in films if r["imdb_id"] is not None)
    expected = [(k, c, (n - c) < 0.9 * n) for k, c in counts.items()]
    assert_same_rows(rows_of(I.prune_sparse_columns(infobox)), expected)


def test_clean_infoboxes(tables):
    folder, (infobox, _, _) = tables
    expected = [tuple(r[c] for c in I.CLEAN_COLUMNS) for r in B.clean_infoboxes(folder)]
    assert_same_rows(rows_of(I.clean_infoboxes(infobox)), expected)


def test_reconcile_sources(tables):
    folder, (infobox, catalog, _) = tables
    assert_same_rows(rows_of(M.reconcile_sources(infobox, catalog)), B.reconcile(folder))


def _texts(folder, key, prepare=lambda t: t):
    return [(r[0], r[1], prepare(r[2])) for r in B.parsed_field(folder, key, lambda t: None) if r[2] is not None]


def test_money_coverage_and_unmatched(tables):
    import re
    folder, (infobox, _, _) = tables
    def a(t):
        return re.search(B.FORM_A, t, re.I)

    def b(t):
        return re.search(B.FORM_B, t, re.I)

    for key, job, unmatched, prepare in (
        ("Box office", I.box_office_pattern_coverage, I.box_office_unmatched, B.collapse),
        ("Budget", I.budget_pattern_coverage, I.budget_unmatched, lambda t: re.sub(r"\[\d+\]\s*", "", B.collapse(t))),
    ):
        texts = _texts(folder, key, prepare)
        n = len(texts)
        one = sum(1 for *_, t in texts if a(t))
        two = sum(1 for *_, t in texts if b(t))
        both = sum(1 for *_, t in texts if a(t) and b(t))
        neither = sum(1 for *_, t in texts if not a(t) and not b(t))
        expected = [(n, one, two, both, neither, (n - neither) / n if n else None)]
        assert_same_rows(rows_of(job(infobox)), expected)
        assert_same_rows(rows_of(unmatched(infobox)), [x for x in texts if not a(x[2]) and not b(x[2])])


def test_running_time_coverage_and_unmatched(tables):
    import re
    folder, (infobox, _, _) = tables
    texts = _texts(folder, "Running time")
    minutes = [bool(re.search(r"^\d*\s*m", t, re.I)) for *_, t in texts]
    extract = [bool(re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", t)) for *_, t in texts]
    n = len(texts)
    neither = sum(1 for m, e in zip(minutes, extract) if not m and not e)
    expected = [(n, sum(minutes), sum(extract), neither, (n - neither) / n if n else None)]
    assert_same_rows(rows_of(I.running_time_pattern_coverage(infobox)), expected)
    assert_same_rows(rows_of(I.running_time_unmatched(infobox)), [x for x, m in zip(texts, minutes) if not m])


def test_release_date_coverage(tables):
    import re
    folder, (infobox, _, _) = tables
    texts = [t for *_, t in _texts(folder, "Release date")]
    forms = [rf"{B.M}\s[123]\d,\s\d{{4}}", r"\d{4}.[01]\d.[123]\d", rf"{B.M}\s\d{{4}}", r"\d{4}"]
    flags = [[bool(re.search(f, t)) for f in forms] for t in texts]
    n = len(texts)
    anyf = sum(1 for f in flags if any(f))
    expected = [(n, *[sum(f[i] for f in flags) for i in range(4)], anyf, anyf / n if n else None)]
    assert_same_rows(rows_of(I.release_date_pattern_coverage(infobox)), expected)


def test_parse_failure_counts(tables):
    import re
    folder, (infobox, _, _) = tables
    expected = []
    for field, key, parse in (
        ("box_office", "Box office", lambda t: B.money(t, False) is not None),
        ("budget", "Budget", lambda t: B.money(t, True) is not None),
        ("release_date", "Release date", lambda t: B.release_date(t) is not None),
        ("running_time", "Running time", lambda t: t is not None and bool(re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", t))),
    ):
        rows = B.parsed_field(folder, key, lambda t: None)
        ok = sum(1 for r in rows if parse(r[2]))
        expected.append((field, len(rows), ok, len(rows) - ok))
    assert_same_rows(rows_of(I.parse_failure_counts(infobox)), expected)


def test_infobox_column_profile(tables):
    folder, (infobox, _, _) = tables
    clean = B.clean_infoboxes(folder)
    types = dict(imdb_id="string", rec_id="bigint", wikipedia_url="string", imdb_link="string", title="string",
                 box_office="double", budget="double", release_date="date", running_time="double")
    expected = [
        (i + 1, c, types.get(c, "array<string>"), sum(1 for r in clean if r[c] is not None))
        for i, c in enumerate(I.CLEAN_COLUMNS)
    ]
    assert_same_rows(rows_of(I.infobox_column_profile(infobox)), expected)


def test_records_to_table_keeps_every_key_and_value(tables):
    import json

    folder, (infobox, _, _) = tables
    wide = I.records_to_table(infobox)
    names = wide.columns[2:]
    keys = sorted({k for row in B.load(folder, "infobox_records") for k in (B.parse_body(row["body"]) or {})})
    assert len(names) == len(keys)
    by_id = {r["rec_id"]: r for r in wide.collect()}
    for row in B.load(folder, "infobox_records"):
        rec = B.parse_body(row["body"])
        if rec is None:
            assert row["rec_id"] not in by_id
            continue
        got = by_id[row["rec_id"]]
        for key, name in zip(keys, names):
            value = got[name]
            if key not in rec or rec[key] is None:
                assert value is None, (key, value)
            elif isinstance(rec[key], str):
                assert value == rec[key]
            else:
                assert json.loads(value) == rec[key]
