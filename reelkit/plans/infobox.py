"""Infobox jobs: raw JSON records to one typed row per film.

The flow is: parse bodies (setting aside those that are not JSON objects),
keep film records (a director key, an imdb link, no episode count), derive
the imdb id, keep the first record per id, fold alternate titles, merge
synonym keys, then parse money, dates and durations.  Deduplication runs
before the per-record merge; the choice of record does not depend on it,
and the merge then runs on fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions import parsing as PS
from reelkit.functions import patterns as P
from reelkit.functions.json_values import (
    flatten_text_sql, json_type_sql, string_only_sql, text_array_sql,
)
from reelkit.functions.sql import expr, lit
from reelkit.operators import records as R
from reelkit.operators.audits import count_non_strings, unmatched_rows
from reelkit.operators.columns import kept_when_dense
from reelkit.operators.dedup import keep_first
from reelkit.operators.profile import column_profile

# Alternate-title keys folded into one map (the dash in McCune–Reischauer
# is an en dash).
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
    "Hepburn", "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional",
    "Yiddish",
]

# Synonym keys per target key, highest priority first; the target's own key
# ranks last.  Two keys carry a trailing space.
SYNONYMS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}

# Output column of each synonym target.
SYNONYM_COLUMNS = {
    "Writer(s)": "writers", "Release date": "release_date", "Composer(s)": "composers",
    "Producer(s)": "producers", "Production company(s)": "production_companies",
    "Country": "country", "Director": "director", "Distributor": "distributor",
    "Editor(s)": "editors", "Running time": "running_time",
}

# Keys that make a record a film: any director key, the link, no episode count.
DIRECTOR_KEYS = ["Director", "Directed by"]
LINK_KEY = "imdb_link"
EPISODES_KEY = "No. of episodes"

# Array columns of the cleaned table and the merged key each comes from.
ARRAY_COLUMNS = [
    ("country", "Country"), ("distributor", "Distributor"), ("producers", "Producer(s)"),
    ("director", "Director"), ("starring", "Starring"), ("cinematography", "Cinematography"),
    ("editors", "Editor(s)"), ("writers", "Writer(s)"), ("composers", "Composer(s)"),
    ("based_on", "Based on"), ("language", "Language"),
    ("production_companies", "Production company(s)"),
]

# Text and parsed columns of the cleaned table and their keys.
TEXT_COLUMNS = [("wikipedia_url", "url"), ("imdb_link", "imdb_link"), ("title", "title")]
PARSED_COLUMNS = [
    ("box_office", "Box office"), ("budget", "Budget"),
    ("release_date", "Release date"), ("running_time", "Running time"),
]

CLEAN_COLUMNS = (
    ["imdb_id", "rec_id"] + [c for c, _ in TEXT_COLUMNS] + [c for c, _ in PARSED_COLUMNS]
    + [c for c, _ in ARRAY_COLUMNS]
)

# Share of NULLs at or above which a column counts as sparse.
SPARSE_NULL_SHARE = 0.9


# ---------------------------------------------------------------- records

def valid_records(raw: DataFrame) -> DataFrame:
    """Records whose body is one JSON object, with the parsed map ``rec``."""
    return R.parse_records(raw).where(F.col("rec").isNotNull())


def quarantine_bad_records(raw: DataFrame) -> DataFrame:
    """Rows whose body is not a single JSON object, unchanged."""
    return R.parse_records(raw).where(F.col("rec").isNull()).select("rec_id", "src_file", "body")


FILM_CONDITION = R.keys_condition_sql("rec", any_of=DIRECTOR_KEYS, all_of=[LINK_KEY], none_of=[EPISODES_KEY])

IMDB_ID_EXPR = PS.extract_imdb_id_sql(string_only_sql(f"rec[{lit(LINK_KEY)}]", json_type_sql(f"rec[{lit(LINK_KEY)}]")))


def film_records(raw: DataFrame) -> DataFrame:
    """Valid records describing films, with ``imdb_id`` (NULL when none).

    A record is a film when it has a director key and an imdb link and no
    episode count; keys count as present even with a JSON null value.
    Columns: rec_id, imdb_id, src_file, body, rec.
    """
    films = valid_records(raw).where(expr(FILM_CONDITION))
    return films.select("rec_id", expr(IMDB_ID_EXPR).alias("imdb_id"), "src_file", "body", "rec")


def dedup_infoboxes(raw: DataFrame) -> DataFrame:
    """One row per imdb id (NULL ids form one group): first rec_id and count."""
    films = film_records(raw)
    return films.groupBy("imdb_id").agg(
        F.min("rec_id").alias("rec_id"), F.count(F.lit(1)).alias("records")
    )


def first_films(raw: DataFrame) -> DataFrame:
    """The first film record per imdb id, keys as in the body.

    Columns: imdb_id, rec_id, rec.
    """
    films = film_records(raw).select("imdb_id", "rec_id", "rec")
    return keep_first(films, ["imdb_id"], order="rec_id")


def fold_and_merge(df: DataFrame) -> DataFrame:
    """Fold alternate titles into ``alt_titles`` and merge synonym keys in ``rec``."""
    folded = R.fold_keys_to_map(df, ALT_TITLE_KEYS, rec="rec", out="alt_titles")
    return R.merge_key_synonyms(folded, SYNONYMS, rec="rec")


def deduped_films(raw: DataFrame) -> DataFrame:
    """The first film record per imdb id, folded and merged.

    Columns: imdb_id, rec_id, rec (merged map), alt_titles.
    """
    return fold_and_merge(first_films(raw))


def merged_key_sql(key: str) -> str:
    """The value a merged key takes, read from the record as in the body.

    A synonym target resolves its keys by priority; other keys are read
    directly.  Equivalent to merging first, without building the map.
    """
    if key in SYNONYMS:
        return R.resolve_key_sql("rec", SYNONYMS[key])
    if key in ALT_TITLE_KEYS or any(key in ks for ks in SYNONYMS.values()):
        return "CAST(NULL AS variant)"
    return f"rec[{lit(key)}]"


def fold_alt_titles(raw: DataFrame) -> DataFrame:
    """Per film record, its alternate titles as one map, NULL when none."""
    return film_records(raw).select("rec_id", expr(R.fold_keys_sql("rec", ALT_TITLE_KEYS)).alias("alt_titles"))


def merge_key_synonyms(raw: DataFrame) -> DataFrame:
    """Per film record, the ten merged targets as text arrays."""
    films = film_records(raw)
    values = films.select("rec_id", *[
        expr(R.resolve_key_sql("rec", keys)).alias(f"v{i}") for i, keys in enumerate(SYNONYMS.values())
    ])
    return values.select("rec_id", *[
        expr(text_array_sql(f"v{i}", json_type_sql(f"v{i}"))).alias(SYNONYM_COLUMNS[t])
        for i, t in enumerate(SYNONYMS)
    ])


def synonym_conflicts(raw: DataFrame) -> DataFrame:
    """Film records carrying two or more keys of one target.

    ``keys`` lists the present keys in priority order (the first wins);
    ``differs`` is true when their JSON values are not all equal.
    """
    films = film_records(raw)
    targets = []
    for target, keys in SYNONYMS.items():
        entries = ", ".join(
            f"named_struct('k', {lit(k)}, 'p', {R.has_key_sql('rec', k)}, 'v', to_json(rec[{lit(k)}]))" for k in keys
        )
        targets.append(f"named_struct('target', {lit(target)}, 'present', filter(array({entries}), e -> e.p))")
    exploded = films.select("rec_id", expr(f"inline(array({', '.join(targets)}))"))
    conflicts = exploded.where(F.size("present") >= 2)
    return conflicts.select(
        "rec_id", "target",
        expr("transform(present, e -> e.k)").alias("keys"),
        expr("size(array_distinct(transform(present, e -> e.v))) > 1").alias("differs"),
    )


def truncated_imdb_ids(raw: DataFrame) -> DataFrame:
    """Film records whose link holds an id longer than seven digits."""
    films = film_records(raw)
    link_sql = string_only_sql(f"rec[{lit(LINK_KEY)}]", json_type_sql(f"rec[{lit(LINK_KEY)}]"))
    links = films.select("rec_id", expr(link_sql).alias("imdb_link"))
    pattern = r"(tt[0-9]{7})([0-9]*)"
    out = links.select(
        "rec_id", "imdb_link",
        F.regexp_extract("imdb_link", pattern, 1).alias("imdb_id"),
        F.regexp_extract("imdb_link", pattern, 2).alias("tail"),
    )
    return out.where((F.col("imdb_id") != "") & (F.col("tail") != "")).select(
        "rec_id", "imdb_link", "imdb_id", F.concat("imdb_id", "tail").alias("full_id")
    )


def duplicate_infobox_links(raw: DataFrame) -> DataFrame:
    """Imdb ids held by several film records: the kept record and the dropped ones."""
    films = film_records(raw).where(F.col("imdb_id").isNotNull())
    # Bodies are compared by their digests, so that none is shuffled.
    grouped = films.select("imdb_id", "rec_id", F.sha2("body", 256).alias("body")).groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("rec_id").alias("kept_rec_id"),
        F.sort_array(F.collect_list("rec_id")).alias("ids"),
        (F.min("body") == F.max("body")).alias("identical"),
    )
    dups = grouped.where(F.col("records") >= 2)
    return dups.select(
        "imdb_id", "records", "kept_rec_id",
        F.slice("ids", 2, F.size("ids")).alias("dropped_rec_ids"),
        "identical",
    )


def infobox_key_inventory(raw: DataFrame) -> DataFrame:
    """Every key of the valid records: records holding it, non-null values, lists."""
    return R.key_inventory(valid_records(raw))


def records_to_table(raw: DataFrame) -> DataFrame:
    """The valid records as a wide table, one column per key seen in any record."""
    return R.records_to_table(valid_records(raw), keep=["rec_id", "src_file"])


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Row counts at each cleaning stage: raw, valid, films, deduplicated."""
    parsed = R.parse_records(raw)
    staged = parsed.select(
        F.col("rec").isNotNull().alias("valid"),
        expr(f"rec IS NOT NULL AND coalesce({FILM_CONDITION}, false)").alias("film"),
        expr(IMDB_ID_EXPR).alias("imdb_id"),
    )
    counts = staged.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if("valid").alias("valid"),
        F.count_if("film").alias("films"),
        (F.count_distinct(F.when(F.col("film"), F.col("imdb_id")))
         + F.coalesce(F.max(F.when(F.col("film") & F.col("imdb_id").isNull(), 1).otherwise(0)), F.lit(0))).alias("deduplicated"),
    )
    stages = ["raw", "valid", "films", "deduplicated"]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages
    ])))


def _first_films_kinds(raw: DataFrame) -> DataFrame:
    """Of the first record per film, each merged key with the JSON type of its value: ``(key, kind)``.

    Only names and types are shuffled to choose the records.  Every record adds a
    row with a null key, and ``alt_titles`` and ``imdb_id`` count as keys.
    """
    merged = fold_and_merge(film_records(raw).select("imdb_id", "rec_id", "rec"))
    kinds = expr(
        "concat(transform(filter(map_entries(rec), e -> NOT e.key IN ('alt_titles', 'imdb_id')), "
        f"e -> named_struct('key', e.key, 'kind', {json_type_sql('e.value')})), "
        "array(named_struct('key', 'alt_titles', 'kind', if(alt_titles IS NULL, 'null', 'map')), "
        "named_struct('key', 'imdb_id', 'kind', if(imdb_id IS NULL, 'null', 'string')), "
        "named_struct('key', CAST(NULL AS STRING), 'kind', 'film')))"
    )
    chosen = keep_first(merged.select("imdb_id", "rec_id", kinds.alias("kinds")), ["imdb_id"], order="rec_id")
    return chosen.select(F.inline("kinds"))


def non_string_values(raw: DataFrame) -> DataFrame:
    """Per merged key of the chosen records, values that are not plain strings."""
    return count_non_strings(_first_films_kinds(raw).where("key IS NOT NULL AND kind <> 'map'"))


# ---------------------------------------------------------------- sparse columns

def prune_sparse_columns(raw: DataFrame) -> DataFrame:
    """Which columns of the deduplicated table are kept: fewer than 90% NULL.

    The table has one column per merged key of the chosen records, plus
    ``alt_titles`` and ``imdb_id``.
    """
    counts = _first_films_kinds(raw).groupBy("key").agg(F.count_if(F.col("kind") != "null").alias("non_null"))
    together = counts.agg(  # one entry per key
        F.max(F.when(F.col("key").isNull(), F.col("non_null"))).alias("films"), F.collect_list(F.struct("key", "non_null")).alias("keys"))
    return together.select("films", F.inline("keys")).where("key IS NOT NULL").select(
        F.col("key").alias("column"), "non_null",
        kept_when_dense(F.col("non_null"), F.col("films"), SPARSE_NULL_SHARE).alias("kept"),
    )


# ---------------------------------------------------------------- parsed fields

def _field_rows(raw: DataFrame, key: str) -> DataFrame:
    """Chosen records whose merged ``key`` holds a non-null value, with ``text``."""
    films = film_records(raw).select("imdb_id", "rec_id", expr(merged_key_sql(key)).alias("v"))
    values = keep_first(films, ["imdb_id"], order="rec_id").select("rec_id", "imdb_id", "v")
    kinds = values.select("*", expr(json_type_sql("v")).alias("t"))
    rows = kinds.where(F.col("t") != "null")
    return rows.select("rec_id", "imdb_id", expr(flatten_text_sql("v", "t")).alias("text"))


def parse_box_office(raw: DataFrame) -> DataFrame:
    """Chosen records with a non-null Box office: the text and its dollar amount."""
    return _field_rows(raw, "Box office").withColumn("value", PS.parse_box_office("text"))


def parse_budget(raw: DataFrame) -> DataFrame:
    """Chosen records with a non-null Budget: the text and its dollar amount."""
    return _field_rows(raw, "Budget").withColumn("value", PS.parse_budget("text"))


def parse_release_date(raw: DataFrame) -> DataFrame:
    """Chosen records with a non-null merged Release date: the text and its date."""
    return _field_rows(raw, "Release date").withColumn("value", PS.parse_release_date("text"))


def parse_running_time(raw: DataFrame) -> DataFrame:
    """Chosen records with a non-null merged Running time: the text and its minutes."""
    return _field_rows(raw, "Running time").withColumn("value", PS.parse_running_time("text"))


def _coverage(texts: DataFrame, flags: dict[str, str], neither: str | None, any_name: str | None) -> DataFrame:
    named = texts.select(*[expr(sql).alias(name) for name, sql in flags.items()])
    aggs = [F.count(F.lit(1)).alias("texts")] + [F.count_if(name).alias(name) for name in flags]
    if neither:
        aggs.append(F.count_if(expr(" AND ".join(f"NOT {n}" for n in flags if n != "both"))).alias(neither))
    if any_name:
        aggs.append(F.count_if(expr(" OR ".join(flags))).alias(any_name))
    agg = named.agg(*aggs)
    covered = (F.col("texts") - F.col(neither)) if neither else F.col(any_name)
    return agg.withColumn("coverage", F.when(F.col("texts") > 0, covered / F.col("texts")))


def _money_texts(raw: DataFrame, key: str, prepare) -> DataFrame:
    rows = _field_rows(raw, key).where(F.col("text").isNotNull())
    return rows.select("rec_id", "imdb_id", expr(prepare("text")).alias("t"))


def _money_flags() -> dict[str, str]:
    a = f"coalesce(t RLIKE {lit(P.ci(P.MONEY_FORM_A))}, false)"
    b = f"coalesce(t RLIKE {lit(P.ci(P.MONEY_FORM_B))}, false)"
    return {"form_one": a, "form_two": b, "both": f"({a}) AND ({b})"}


def box_office_pattern_coverage(raw: DataFrame) -> DataFrame:
    """How many box-office texts each money form recognises (case ignored)."""
    texts = _money_texts(raw, "Box office", PS.money_text_box_office_sql)
    return _coverage(texts, _money_flags(), "neither", None)


def budget_pattern_coverage(raw: DataFrame) -> DataFrame:
    """How many budget texts each money form recognises (case ignored)."""
    texts = _money_texts(raw, "Budget", PS.money_text_budget_sql)
    return _coverage(texts, _money_flags(), "neither", None)


def _money_unmatched(texts: DataFrame) -> DataFrame:
    rows = unmatched_rows(texts, "t", [P.ci(P.MONEY_FORM_A), P.ci(P.MONEY_FORM_B)])
    return rows.select("rec_id", "imdb_id", F.col("t").alias("text"))


def box_office_unmatched(raw: DataFrame) -> DataFrame:
    """Box-office texts that neither money form recognises, for pattern review."""
    return _money_unmatched(_money_texts(raw, "Box office", PS.money_text_box_office_sql))


def budget_unmatched(raw: DataFrame) -> DataFrame:
    """Budget texts that neither money form recognises, for pattern review."""
    return _money_unmatched(_money_texts(raw, "Budget", PS.money_text_budget_sql))


def _running_texts(raw: DataFrame) -> DataFrame:
    return _field_rows(raw, "Running time").where(F.col("text").isNotNull())


def running_time_pattern_coverage(raw: DataFrame) -> DataFrame:
    """How many running-time texts the minutes and duration forms recognise."""
    flags = {
        "minutes_form": f"coalesce(text RLIKE {lit(P.MINUTES_PREFIX)}, false)",
        "extract_form": PS.running_time_matched_sql("text"),
    }
    return _coverage(_running_texts(raw), flags, "neither", None)


def running_time_unmatched(raw: DataFrame) -> DataFrame:
    """Running-time texts that do not start with a minutes form."""
    return unmatched_rows(_running_texts(raw), "text", [P.MINUTES_PREFIX]).select("rec_id", "imdb_id", "text")


def release_date_pattern_coverage(raw: DataFrame) -> DataFrame:
    """How many release-date texts each of the four date forms recognises."""
    rows = _field_rows(raw, "Release date").where(F.col("text").isNotNull())
    forms = [P.DATE_FORM_1, P.DATE_FORM_2, P.DATE_FORM_3, P.DATE_FORM_4]
    flags = {f"form_{i + 1}": PS.release_date_form_sql("text", f) for i, f in enumerate(forms)}
    return _coverage(rows, flags, None, "any_form")


def parse_failure_counts(raw: DataFrame) -> DataFrame:
    """Per parsed field: values present, parsed, and failed to convert."""
    films = film_records(raw).select("imdb_id", "rec_id", *_parsed_values())
    flags = _parse_flags(keep_first(films, ["imdb_id"], order="rec_id"), [])
    return flags.agg(*_parse_counts()).select(_field_counts()).select(
        "field", "present", "parsed", (F.col("present") - F.col("parsed")).alias("failed")
    )


# SQL telling whether the text of each parsed field converts.
CONVERTS = [
    lambda text: f"{PS.parse_box_office_sql(text)} IS NOT NULL",
    lambda text: f"{PS.parse_budget_sql(text)} IS NOT NULL",
    lambda text: f"{PS.parse_release_date_sql(text)} IS NOT NULL",
    PS.running_time_matched_sql,
]


def unparsed_texts(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``field`` and ``text`` of every text of all film records that does not convert."""
    films = R.parse_records(raw).where(F.col("rec").isNotNull()).where(expr(FILM_CONDITION)).select(*keep, *_parsed_values())
    keys = range(len(PARSED_COLUMNS))
    kinds = films.select(*keep, *[F.col(f"v{i}") for i in keys], *[expr(json_type_sql(f"v{i}")).alias(f"t{i}") for i in keys])
    texts = kinds.select(*keep, *[expr(flatten_text_sql(f"v{i}", f"t{i}")).alias(f"x{i}") for i in keys])
    cells = [
        f"named_struct('field', {lit(field)}, 'text', x{i}, 'ok', {converts(f'x{i}')})" for i, ((field, _), converts) in enumerate(zip(PARSED_COLUMNS, CONVERTS))
    ]
    return texts.select(*keep, expr(f"inline(array({', '.join(cells)}))")).where("text IS NOT NULL AND NOT ok").drop("ok")


def _parsed_values() -> list[Column]:
    """The values of the four parsed fields, read from the record: v0 to v3."""
    return [expr(merged_key_sql(k)).alias(f"v{i}") for i, (_, k) in enumerate(PARSED_COLUMNS)]


def _parse_flags(values: DataFrame, keep: list[str]) -> DataFrame:
    """Per row, which parsed fields hold a value (p0 to p3) and which convert (o0 to o3)."""
    keys = range(len(PARSED_COLUMNS))
    kinds = values.select("*", *[expr(json_type_sql(f"v{i}")).alias(f"t{i}") for i in keys])
    texts = kinds.select(*keep, *[
        expr(f"t{i} != 'null'").alias(f"p{i}") for i in keys
    ], *[expr(flatten_text_sql(f"v{i}", f"t{i}")).alias(f"x{i}") for i in keys])
    ok = [converts("x" + str(i)) for i, converts in enumerate(CONVERTS)]
    return texts.select(*keep, *[F.col(f"p{i}") for i in keys], *[expr(f"p{i} AND ({ok[i]})").alias(f"o{i}") for i in keys])


def _parse_counts() -> list[Column]:
    return [F.count_if(f"{c}{i}").alias(f"{c}{i}") for c in "po" for i in range(len(PARSED_COLUMNS))]


def _field_counts() -> Column:
    """One row per parsed field from one row of counts: field, present, parsed."""
    return F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(f"p{i}").alias("present"), F.col(f"o{i}").alias("parsed"))
        for i, (field, _) in enumerate(PARSED_COLUMNS)
    ]))


def _parse_coverage(raw: DataFrame, by: list[str]) -> DataFrame:
    """Per group and parsed field, how many values of all film records convert."""
    film = f"rec IS NOT NULL AND coalesce({FILM_CONDITION}, false)"
    rows = R.parse_records(raw).select(*by, F.col("rec").isNull().alias("bad"), expr(film).alias("film"), *_parsed_values())
    flags = _parse_flags(rows, [*by, "bad", "film"])
    of_films = flags.select(*by, "bad", "film", *[
        (F.col("film") & F.col(f"{c}{i}")).alias(f"{c}{i}") for c in "po" for i in range(len(PARSED_COLUMNS))
    ])
    counts = of_films.groupBy(*by).agg(F.count_if("bad").alias("invalid"), F.count_if("film").alias("records"), *_parse_counts())
    return counts.select(*by, "invalid", "records", _field_counts()).withColumn(
        "coverage", F.when(F.col("present") > 0, F.col("parsed") / F.col("present"))
    )


def delivery_format_check(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivered file and parsed field, the share of values that convert, against the first load.

    Counts every film record, repeated ones included.  A fall in ``change`` shows
    that a source has begun to write the field in another way.
    """
    first = _parse_coverage(raw, []).select("field", F.col("coverage").alias("first_coverage"))
    files = _parse_coverage(deliveries, ["arrival", "src_file"])
    return files.join(first, "field", "left").select(
        "arrival", "src_file", "field", "invalid", "records", "present", "parsed", "coverage", "first_coverage",
        (F.col("coverage") - F.col("first_coverage")).alias("change"),
    )


# ---------------------------------------------------------------- the cleaned table

def _dense_flags(kinds: DataFrame, n_keys: int) -> Column:
    """One scalar subquery: per key slot, does it hold a value in more than a
    tenth of the rows.  Counts are computed once, in one aggregate."""
    stats = kinds.selectExpr("count(1) AS n", *[f"count_if(t{i} != 'null') AS c{i}" for i in range(n_keys)])
    flags = ", ".join(f"(n - c{i}) < {SPARSE_NULL_SHARE} * n" for i in range(n_keys))
    return stats.selectExpr(f"array({flags})").scalar()


def _value_keys() -> list[str]:
    """The merged keys that the cleaned table reads; a key's place is its slot."""
    return list(dict.fromkeys(
        [k for _, k in TEXT_COLUMNS] + [k for _, k in PARSED_COLUMNS] + [k for _, k in ARRAY_COLUMNS] + ["Language"]
    ))


def fill_counts(films: DataFrame) -> DataFrame:
    """One row: the number ``n`` of unpruned :func:`wiki_films` and, per slot, of those with a value."""
    return films.selectExpr("count(1) AS n", *[f"count_if(filled[{i}]) AS c{i}" for i in range(len(_value_keys()))])


def dense_columns(counts: DataFrame) -> list[str]:
    """The columns that pruning keeps, from :func:`fill_counts` of all films, in one row or several."""
    slot = {k: i for i, k in enumerate(_value_keys())}
    total = counts.agg(*[F.sum(c).alias(c) for c in counts.columns]).first()
    return [c for c, k in TEXT_COLUMNS + PARSED_COLUMNS + ARRAY_COLUMNS if total["n"] and total["n"] - total[f"c{slot[k]}"] < SPARSE_NULL_SHARE * total["n"]]


def wiki_films(raw: DataFrame, pruned: bool = True) -> DataFrame:
    """The cleaned infobox table plus alternate titles and the raw Language value's shape.

    Adds ``alt_titles`` (one map, never pruned), ``language_is_list`` and ``language_value`` (the Language value as
    in the body, never pruned), which the source comparisons read.  The
    projection is staged (values, then kinds, then texts, then parses) so
    each value is looked up, classified and flattened once; each stage is
    one SQL projection.

    Only the needed values are shuffled to find the first record of each film.
    The id is read from the chosen record instead of the grouping key: a join's
    filter on it then stays above the shuffle, which the count of dense columns
    can therefore share.

    With ``pruned=False`` sparse columns keep their values, and ``filled`` tells which
    slots of :func:`fill_counts` hold one.
    """
    films = film_records(raw).selectExpr(
        "imdb_id AS film", "imdb_id", "rec_id", f"{R.fold_keys_sql('rec', ALT_TITLE_KEYS)} AS alt_titles", *_values_sql(),
    )
    values = keep_first(films, ["film"], order="rec_id").drop("film")
    kinds = _with_kinds(values)
    n_keys = len(_value_keys())
    lang = _value_keys().index("Language")
    more = [
        f"CASE WHEN t{lang} = 'array' THEN true WHEN t{lang} != 'null' THEN false END AS language_is_list",
        f"{text_array_sql(f'v{lang}', f't{lang}')} AS language_value", "alt_titles",
    ]
    if not pruned:
        more.append("array(" + ", ".join(f"coalesce(t{i} != 'null', false)" for i in range(n_keys)) + ") AS filled")
    return _typed(kinds, _dense_flags(kinds, n_keys) if pruned else _all_dense(), more)


def _values_sql() -> list[str]:
    """The values that the cleaned table reads from a record, one column for each slot: v0, v1 and so on."""
    return [f"{merged_key_sql(k)} AS v{i}" for i, k in enumerate(_value_keys())]


def _with_kinds(values: DataFrame) -> DataFrame:
    return values.selectExpr("*", *[f"{json_type_sql(f'v{i}')} AS t{i}" for i in range(len(_value_keys()))])


def _all_dense() -> Column:
    return expr(f"array_repeat(true, {len(_value_keys())})")


def _typed(kinds: DataFrame, dense: Column, more: list[str]) -> DataFrame:
    """The columns of the cleaned table from values and their kinds, and ``more`` SQL columns."""
    slot = {k: i for i, k in enumerate(_value_keys())}
    parsed_slots = [slot[k] for _, k in PARSED_COLUMNS]
    texts = kinds.select("*", dense.alias("dense")).selectExpr("*", *[
        f"CASE WHEN t{i} != 'null' THEN {flatten_text_sql(f'v{i}', f't{i}')} END AS x{i}" for i in parsed_slots
    ])
    parsers = [PS.parse_box_office_sql, PS.parse_budget_sql, PS.parse_release_date_sql, PS.parse_running_time_sql]
    cols = ["imdb_id", "rec_id"]
    for c, k in TEXT_COLUMNS:
        i = slot[k]
        cols.append(f"CASE WHEN dense[{i}] THEN {string_only_sql(f'v{i}', f't{i}')} END AS {c}")
    for (c, k), parse in zip(PARSED_COLUMNS, parsers):
        i = slot[k]
        cols.append(f"CASE WHEN dense[{i}] AND t{i} != 'null' THEN {parse(f'x{i}')} END AS {c}")
    for c, k in ARRAY_COLUMNS:
        i = slot[k]
        cols.append(f"CASE WHEN dense[{i}] THEN {text_array_sql(f'v{i}', f't{i}')} END AS {c}")
    return texts.selectExpr(*cols, *more)


def clean_records(raw: DataFrame, keep: dict[str, str], condition: str = FILM_CONDITION) -> DataFrame:
    """Every record that meets ``condition`` with the columns of :func:`clean_infoboxes`, sparse ones included.

    ``keep`` names further columns and gives their SQL over the columns of ``raw`` and the record ``rec``.
    """
    films = valid_records(raw).where(expr(condition))
    values = films.selectExpr(f"{IMDB_ID_EXPR} AS imdb_id", "rec_id", *[f"{sql} AS {c}" for c, sql in keep.items()], *_values_sql())
    return _typed(_with_kinds(values), _all_dense(), list(keep))


def clean_infoboxes(raw: DataFrame) -> DataFrame:
    """One typed row per film: first record per imdb id, merged and parsed.

    A column whose key holds a value in at most a tenth of the rows is
    entirely NULL.
    """
    return wiki_films(raw).select(*CLEAN_COLUMNS)


def infobox_column_profile(raw: DataFrame) -> DataFrame:
    """Position, type and non-null count of each cleaned infobox column."""
    return column_profile(clean_infoboxes(raw), with_type=True)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the raw ``infobox_records`` view, stating what the record
# jobs above return; the tests compare the two.

_IS_OBJECT = "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"

_VALID_SQL = f"""
SELECT rec_id, src_file, body FROM infobox_records WHERE {_IS_OBJECT}
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT rec_id, src_file, body FROM infobox_records WHERE NOT ({_IS_OBJECT})
"""

FILM_RECORDS_SQL = f"""
WITH v AS ({_VALID_SQL}), f AS (SELECT rec_id, body, json_keys(body) AS k FROM v)
SELECT rec_id,
       CASE WHEN json_type(body, '$."imdb_link"') = 'VARCHAR'
            THEN nullif(regexp_extract(body ->> '$."imdb_link"', 'tt[0-9]{{7}}'), '') END AS imdb_id
FROM f
WHERE (list_contains(k, 'Director') OR list_contains(k, 'Directed by'))
  AND list_contains(k, 'imdb_link') AND NOT list_contains(k, 'No. of episodes')
"""

DEDUP_INFOBOXES_SQL = f"""
WITH fr AS ({FILM_RECORDS_SQL})
SELECT imdb_id, min(rec_id) AS rec_id, CAST(count(*) AS BIGINT) AS records FROM fr GROUP BY imdb_id
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM infobox_records
UNION ALL SELECT 'valid', CAST(count(*) AS BIGINT) FROM ({_VALID_SQL})
UNION ALL SELECT 'films', CAST(count(*) AS BIGINT) FROM ({FILM_RECORDS_SQL})
UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT) FROM ({DEDUP_INFOBOXES_SQL})
"""

INFOBOX_KEY_INVENTORY_SQL = f"""
WITH v AS ({_VALID_SQL}),
kv AS (SELECT body, unnest(json_keys(body)) AS key FROM v),
t AS (SELECT key, json_type(body, '$."' || key || '"') AS kind FROM kv)
SELECT key, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE kind != 'NULL') AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE kind = 'ARRAY') AS BIGINT) AS lists
FROM t GROUP BY key
"""

TRUNCATED_IMDB_IDS_SQL = f"""
WITH v AS ({_VALID_SQL}), f AS (SELECT rec_id, body, json_keys(body) AS k FROM v),
fr AS (SELECT rec_id, CASE WHEN json_type(body, '$."imdb_link"') = 'VARCHAR'
                           THEN body ->> '$."imdb_link"' END AS imdb_link
       FROM f WHERE (list_contains(k, 'Director') OR list_contains(k, 'Directed by'))
                AND list_contains(k, 'imdb_link') AND NOT list_contains(k, 'No. of episodes')),
x AS (SELECT rec_id, imdb_link, regexp_extract(imdb_link, '(tt[0-9]{{7}})([0-9]*)', 1) AS imdb_id,
             regexp_extract(imdb_link, '(tt[0-9]{{7}})([0-9]*)', 2) AS tail FROM fr)
SELECT rec_id, imdb_link, imdb_id, imdb_id || tail AS full_id FROM x WHERE imdb_id != '' AND tail != ''
"""

DUPLICATE_INFOBOX_LINKS_SQL = f"""
WITH fr AS ({FILM_RECORDS_SQL}), b AS (SELECT rec_id, body FROM infobox_records),
j AS (SELECT fr.imdb_id, fr.rec_id, b.body FROM fr JOIN b ON fr.rec_id = b.rec_id WHERE fr.imdb_id IS NOT NULL)
SELECT imdb_id, CAST(count(*) AS BIGINT) AS records, min(rec_id) AS kept_rec_id,
       list_sort(list(rec_id))[2:] AS dropped_rec_ids, count(DISTINCT body) = 1 AS identical
FROM j GROUP BY imdb_id HAVING count(*) >= 2
"""
