"""Row-by-row Python versions of the infobox and reconciliation rules.

Slow and single-machine on purpose: an independent statement of what the
Spark jobs compute, used only to check them on small tables.
"""

from __future__ import annotations

import datetime
import json
import re

import pyarrow.parquet as pq

from reelkit.plans.infobox import ALT_TITLE_KEYS, SYNONYMS

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]
M = "(?:" + "|".join(MONTHS) + ")"
FORM_A = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
FORM_B = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illi?on)"


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_body(body: str):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_film(rec: dict) -> bool:
    return ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec


def imdb_id(rec: dict):
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt\d{7}", link)
    return m.group(0) if m else None


def film_records(folder: str) -> list[dict]:
    out = []
    for row in load(folder, "infobox_records"):
        rec = parse_body(row["body"])
        if rec is not None and is_film(rec):
            out.append({"rec_id": row["rec_id"], "imdb_id": imdb_id(rec), "rec": rec, "body": row["body"]})
    return out


def first_films(folder: str) -> list[dict]:
    best = {}
    for r in film_records(folder):
        k = r["imdb_id"]
        if k not in best or r["rec_id"] < best[k]["rec_id"]:
            best[k] = r
    return list(best.values())


def resolve(rec: dict, keys):
    for k in keys:
        if k in rec:
            return True, rec[k]
    return False, None


def merged(rec: dict) -> dict:
    """The record with alternate titles removed and synonyms merged."""
    involved = {k for ks in SYNONYMS.values() for k in ks} | set(SYNONYMS)
    out = {k: v for k, v in rec.items() if k not in ALT_TITLE_KEYS and k not in involved}
    for target, keys in SYNONYMS.items():
        present, value = resolve(rec, keys)
        if present:
            out[target] = value
    return out


def number_text(v) -> str:
    return str(v).lower() if isinstance(v, bool) else str(v)


def text_array(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [None if e is None else (e if isinstance(e, str) else json.dumps(e) if isinstance(e, (dict, list)) else number_text(e)) for e in v]
    if isinstance(v, dict):
        return [json.dumps(v, separators=(",", ":"))]
    return [v if isinstance(v, str) else number_text(v)]


def flatten(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return " ".join(e for e in v if e is not None)
    return None


def collapse(text: str) -> str:
    return re.sub(r"\$.*[-—–](?![a-z])", "$", text)


def money(text, budget: bool):
    if text is None:
        return None
    t = collapse(text)
    flags = 0
    if budget:
        t = re.sub(r"\[\d+\]\s*", "", t)
        flags = re.IGNORECASE
    m = re.search(f"({FORM_A}|{FORM_B})", t, flags)
    if not m:
        return None
    s = m.group(1)
    scaled = re.match(r"\$\s*(\d+\.?\d*)\s*([mb])illi?on", s, re.IGNORECASE)
    if scaled:
        return float(scaled.group(1)) * (1e6 if scaled.group(2).lower() == "m" else 1e9)
    digits = re.sub(r"[\$,\s]", "", s)
    try:
        return float(digits)
    except ValueError:
        return None


def release_date(text):
    if text is None:
        return None
    pattern = (rf"({M})\s([123]\d),\s(\d{{4}})|(\d{{4}}).([01]\d).([123]\d)|({M})\s(\d{{4}})|(\d{{4}})")
    m = re.search(pattern, text)
    if not m:
        return None
    g = m.groups()
    if g[0]:
        y, mo, d = int(g[2]), MONTHS.index(g[0]) + 1, int(g[1])
    elif g[3]:
        y, mo, d = int(g[3]), int(g[4]), int(g[5])
    elif g[6]:
        y, mo, d = int(g[7]), MONTHS.index(g[6]) + 1, 1
    else:
        y, mo, d = int(g[8]), 1, 1
    try:
        return datetime.date(y, mo, d)
    except ValueError:
        return None


def running_time(text):
    if text is None:
        return 0.0
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", text)
    if not m:
        return 0.0
    h, mi, only = (float(x) if x else 0.0 for x in m.groups())
    return only if only != 0 else h * 60 + mi


def parsed_field(folder: str, key: str, parse) -> list[tuple]:
    rows = []
    for r in first_films(folder):
        rec = merged(r["rec"])
        if rec.get(key) is None:
            continue
        text = flatten(rec[key])
        rows.append((r["rec_id"], r["imdb_id"], text, parse(text)))
    return rows


ARRAYS = [("country", "Country"), ("distributor", "Distributor"), ("producers", "Producer(s)"),
          ("director", "Director"), ("starring", "Starring"), ("cinematography", "Cinematography"),
          ("editors", "Editor(s)"), ("writers", "Writer(s)"), ("composers", "Composer(s)"),
          ("based_on", "Based on"), ("language", "Language"), ("production_companies", "Production company(s)")]


def clean_infoboxes(folder: str) -> list[dict]:
    films = [(r, merged(r["rec"])) for r in first_films(folder)]
    n = len(films)
    keys = ["url", "imdb_link", "title", "Box office", "Budget", "Release date", "Running time"] + [k for _, k in ARRAYS]
    dense = {k: (n - sum(1 for _, m in films if m.get(k) is not None)) < 0.9 * n for k in keys}
    out = []
    for r, m in films:
        def keep(k, v):
            return v if dense[k] else None

        def s(k):
            return m[k] if isinstance(m.get(k), str) else None

        def p(k, f):
            return f(flatten(m[k])) if m.get(k) is not None else None

        row = {"imdb_id": r["imdb_id"], "rec_id": r["rec_id"],
               "wikipedia_url": keep("url", s("url")), "imdb_link": keep("imdb_link", s("imdb_link")),
               "title": keep("title", s("title")),
               "box_office": keep("Box office", p("Box office", lambda t: money(t, False))),
               "budget": keep("Budget", p("Budget", lambda t: money(t, True))),
               "release_date": keep("Release date", p("Release date", release_date)),
               "running_time": keep("Running time", p("Running time", running_time))}
        for c, k in ARRAYS:
            row[c] = keep(k, text_array(m.get(k)))
        out.append(row)
    return out


def plain_number(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def clean_catalog(folder: str) -> list[dict]:
    out = []
    for row in load(folder, "movie_catalog"):
        if row["adult"] != "False":
            continue
        r = dict(row)
        r["budget"] = int(row["budget"]) if row["budget"] is not None else None
        r["id"] = int(row["id"]) if row["id"] is not None else None
        r["popularity"] = float(row["popularity"]) if row["popularity"] is not None else None
        r["release_date"] = (datetime.date.fromisoformat(row["release_date"]) if row["release_date"] else None)
        for c in ("revenue", "runtime", "vote_average"):
            r[c] = plain_number(row[c])
        vc = plain_number(row["vote_count"])
        r["vote_count"] = int(vc) if vc is not None else None
        r["video"] = "True"
        out.append(r)
    return out


MOVIE_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]


def reconcile(folder: str) -> list[tuple]:
    wiki = {}
    for w in clean_infoboxes(folder):
        if w["imdb_id"] is not None:
            wiki[w["imdb_id"]] = w
    out = []
    for k in clean_catalog(folder):
        w = wiki.get(k["imdb_id"])
        if w is None:
            continue

        def prefer(kv, wv):
            return wv if kv == 0 else (float(kv) if kv is not None else None)

        row = dict(k)
        row.update({c: w[c] for c in ("wikipedia_url", "imdb_link", "country", "distributor", "producers",
                                      "director", "starring", "cinematography", "editors", "writers",
                                      "composers", "based_on")})
        row["imdb_id"] = k["imdb_id"]
        row["kaggle_id"] = k["id"]
        row["runtime"] = prefer(k["runtime"], w["running_time"])
        row["budget"] = prefer(k["budget"], w["budget"])
        row["revenue"] = prefer(k["revenue"], w["box_office"])
        out.append(tuple(row[c] for c in MOVIE_COLUMNS))
    return out


def joined(folder: str) -> list[dict]:
    """Matched (wiki, catalogue) pairs before fields are settled."""
    wiki = {}
    chosen = {r["imdb_id"]: r for r in first_films(folder)}
    for w in clean_infoboxes(folder):
        if w["imdb_id"] is None:
            continue
        lang = merged(chosen[w["imdb_id"]]["rec"]).get("Language")
        w = dict(w)
        w["language_is_list"] = None if lang is None else isinstance(lang, list)
        w["language_value"] = text_array(lang)
        wiki[w["imdb_id"]] = w
    out = []
    for k in clean_catalog(folder):
        w = wiki.get(k["imdb_id"])
        if w is not None:
            out.append({"w": w, "k": k})
    return out


def rating_cells(folder: str) -> dict:
    """Per film, rating value -> count of rows with a user (rows with the value)."""
    cells = {}
    for r in load(folder, "user_ratings"):
        if r["movieId"] is None or r["rating"] is None:
            continue
        c = cells.setdefault(r["movieId"], {})
        c[r["rating"]] = c.get(r["rating"], 0) + (r["userId"] is not None)
    return cells
