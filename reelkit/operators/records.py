"""Operators on records with open key sets, held as ``map<string, variant>``.

A map keeps what a struct cannot: whether a key is present at all (even
with a JSON null value), the exact case and spacing of keys, and whether a
value is a string or a list.  Expressions are written as SQL text, one
``F.expr`` per column, because they repeat per key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.json_values import flatten_scalar_text_sql, json_type_sql
from reelkit.functions.sql import expr, ident, let, lit

# Parsing an object that repeats a key keeps the last occurrence.
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_records_sql(body: str) -> str:
    """The body as a map when it holds exactly one JSON object, else NULL.

    A JSON parser stops after the first complete value, so the body is
    parsed inside two wrappers: as the only element of an array and as the
    value of a one-member object.  Text after the object breaks one of the
    two (a stray ``]`` the object form, a stray ``}`` or ``,`` the array
    form), so only a single object followed by white space passes both.
    Only an object casts to a map.
    """
    items = f"try_variant_get(try_parse_json(concat('[', {body}, ']')), '$', 'array<variant>')"
    member = f"try_parse_json(concat('{{\"k\": ', {body}, '}}'))"
    as_map = "try_variant_get(element_at(it, 1), '$', 'map<string,variant>')"
    return f"CASE WHEN {member} IS NOT NULL THEN {let(items, 'it', f'CASE WHEN size(it) = 1 THEN {as_map} END')} END"


def parse_records(df: DataFrame, body: str = "body", out: str = "rec") -> DataFrame:
    """Add ``out``: the body parsed as a JSON object, or NULL when it is not one.

    The body is valid when it holds exactly one JSON object, with only JSON
    white space around it.  Truncated text, invalid syntax, a value that is
    not an object, and text after the object are all invalid.  A repeated
    key keeps its last value.

    The map comes out of a one-element ``explode`` so that filters on it
    stay above the parse instead of being pushed down with a copy of it:
    each body is parsed exactly once.
    """
    df.sparkSession.conf.set(_DUPLICATE_KEYS_CONF, "true")
    parsed = F.explode(F.array(expr(parse_records_sql(ident(body)))))
    return df.select(*[F.col(ident(c)) for c in df.columns if c != out], parsed.alias(out))


def has_key_sql(rec: str, key: str) -> str:
    """True when the record holds ``key`` (JSON null values included)."""
    return f"map_contains_key({rec}, {lit(key)})"


def any_key_sql(rec: str, keys: Iterable[str]) -> str:
    """True when the record holds any of ``keys``."""
    return "(" + " OR ".join(has_key_sql(rec, k) for k in keys) + ")"


def resolve_key_sql(rec: str, keys: Sequence[str]) -> str:
    """Value of the first present key, even when it is JSON null; NULL when none."""
    whens = " ".join(f"WHEN {has_key_sql(rec, k)} THEN {rec}[{lit(k)}]" for k in keys)
    return f"CASE {whens} END"


def filter_by_keys(
    df: DataFrame,
    rec: str = "rec",
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep records having any key of ``any_of``, every key of ``all_of`` and
    no key of ``none_of``.  Keys match exactly."""
    return df.where(expr(keys_condition_sql(ident(rec), any_of, all_of, none_of)))


def keys_condition_sql(rec: str, any_of=(), all_of=(), none_of=()) -> str:
    """Any of ``any_of``, all of ``all_of`` and none of ``none_of`` present."""
    parts = []
    if any_of:
        parts.append(any_key_sql(rec, any_of))
    parts += [has_key_sql(rec, k) for k in all_of]
    parts += [f"NOT {has_key_sql(rec, k)}" for k in none_of]
    return " AND ".join(parts) or "true"


def _in_list(keys: Iterable[str]) -> str:
    return "(" + ", ".join(lit(k) for k in keys) + ")"


def fold_keys_sql(rec: str, keys: Sequence[str]) -> str:
    """The given keys as ``map<string,string>``, or NULL when none is present."""
    picked = f"map_filter({rec}, (k, v) -> k IN {_in_list(keys)})"
    values = f"transform_values({picked}, (k, v) -> {flatten_scalar_text_sql('v', json_type_sql('v'))})"
    return f"CASE WHEN size({picked}) > 0 THEN {values} END"


def drop_keys_sql(rec: str, keys: Iterable[str]) -> str:
    """The record without ``keys``."""
    return f"map_filter({rec}, (k, v) -> NOT k IN {_in_list(keys)})"


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], rec: str = "rec", out: str = "folded") -> DataFrame:
    """Move ``keys`` out of the record into one ``map<string,string>`` column.

    Values become text: a string as is, a list joined with single spaces, a
    number as its decimal text, JSON null as a NULL map value.  A record
    with none of the keys gets NULL, not an empty map.
    """
    r = ident(rec)
    return df.withColumn(out, expr(fold_keys_sql(r, keys))).withColumn(rec, expr(drop_keys_sql(r, keys)))


def merge_synonyms_sql(rec: str, synonyms: Mapping[str, Sequence[str]]) -> str:
    """The record with synonym keys renamed onto their targets by priority."""
    involved = sorted({k for ks in synonyms.values() for k in ks} | set(synonyms))
    entries = ", ".join(
        f"named_struct('key', {lit(t)}, 'value', {resolve_key_sql(rec, ks)}, 'p', {any_key_sql(rec, ks)})"
        for t, ks in synonyms.items()
    )
    added = (f"map_from_entries(transform(filter(array({entries}), e -> e.p), "
             f"e -> named_struct('key', e.key, 'value', e.value)))")
    return f"map_concat({drop_keys_sql(rec, involved)}, {added})"


def merge_key_synonyms(df: DataFrame, synonyms: Mapping[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """Rename synonym keys onto target keys by priority.

    ``synonyms`` maps each target key to its keys in priority order (the
    target's own key included, normally last).  The first present key wins,
    even with a JSON null value; values are replaced, never combined.  The
    source keys disappear and the target appears only when one of its keys
    was present.
    """
    return df.withColumn(rec, expr(merge_synonyms_sql(ident(rec), synonyms)))


def key_inventory(df: DataFrame, rec: str = "rec") -> DataFrame:
    """One row per distinct key: records holding it, non-null values, lists."""
    kv = df.select(F.explode(F.col(rec)).alias("key", "value"))
    kinds = kv.select("key", expr(json_type_sql("value")).alias("kind"))
    return kinds.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") != "null").alias("non_null"),
        F.count_if(F.col("kind") == "array").alias("lists"),
    )


def distinct_keys(df: DataFrame, rec: str = "rec") -> list[str]:
    """The keys present in any record, sorted.  Collects only the key set."""
    rows = df.select(F.explode(F.map_keys(F.col(rec))).alias("k")).distinct().orderBy("k").collect()
    return [r["k"] for r in rows]


def unique_column_names(keys: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Column names for keys; keys equal but for case get a ``#n`` suffix,
    because Spark resolves column names without regard to case."""
    seen = {t.lower() for t in taken}
    names = []
    for k in keys:
        name, n = k, 1
        while name.lower() in seen:
            n += 1
            name = f"{k}#{n}"
        seen.add(name.lower())
        names.append(name)
    return names


def records_to_table(df: DataFrame, rec: str = "rec", keep: Sequence[str] = (), keys: Sequence[str] | None = None) -> DataFrame:
    """One column per key seen in any record; absent keys become NULL.

    A string value stays text; any other value becomes its JSON text, so a
    list and a string remain distinguishable.  ``keep`` columns come first.
    """
    keys = distinct_keys(df, rec) if keys is None else list(keys)
    names = unique_column_names(keys, keep)
    r = ident(rec)
    cols: list[Column] = [F.col(c) for c in keep]
    for k, name in zip(keys, names):
        body = let(json_type_sql("rv"), "rt",
                   "CASE WHEN rt = 'string' THEN try_variant_get(rv, '$', 'string') "
                   "WHEN rt != 'null' THEN to_json(rv) END")
        cols.append(expr(let(f"{r}[{lit(k)}]", "rv", body)).alias(name))
    return df.select(*cols)
