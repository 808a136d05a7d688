"""Helpers for JSON values held as Spark VARIANT.

Infobox values are a string, a list, a number or JSON null per cell, so
records are kept as ``map<string, variant>`` until their keys are merged.
These helpers classify a value and turn it into text or a text array with
built-in expressions only.  Each ``*_sql`` function takes and returns SQL
expression text; ``v`` is a variant expression and ``t`` its kind from
:func:`json_type_sql` (computed once and reused).
"""

from __future__ import annotations


def json_type_sql(v: str) -> str:
    """Kind of a variant: null, string, array, object, boolean or number.

    SQL NULL (an absent key) gives NULL; JSON null gives 'null'.
    """
    return (
        f"CASE WHEN ({v}) IS NULL THEN NULL ELSE coalesce(map('VOID', 'null', 'STRING', 'string', "
        f"'ARRAY', 'array', 'OBJECT', 'object', 'BOOLEAN', 'boolean')"
        f"[substring_index(schema_of_variant({v}), '<', 1)], 'number') END"
    )


def string_only_sql(v: str, t: str) -> str:
    """The value when it is a JSON string, else NULL."""
    return f"CASE WHEN {t} = 'string' THEN try_variant_get({v}, '$', 'string') END"


def flatten_text_sql(v: str, t: str) -> str:
    """A string as is, a list joined with single spaces; other kinds give NULL."""
    return (
        f"CASE WHEN {t} = 'string' THEN try_variant_get({v}, '$', 'string') "
        f"WHEN {t} = 'array' THEN array_join(try_variant_get({v}, '$', 'array<string>'), ' ') END"
    )


def flatten_scalar_text_sql(v: str, t: str) -> str:
    """A list joined with single spaces; a string, number or boolean as text."""
    return (
        f"CASE WHEN {t} = 'array' THEN array_join(try_variant_get({v}, '$', 'array<string>'), ' ') "
        f"WHEN {t} IN ('string', 'number', 'boolean') THEN try_variant_get({v}, '$', 'string') END"
    )


def text_array_sql(v: str, t: str) -> str:
    """A string as a one-element array, a list's elements in order, a number
    as its decimal text; JSON null or absent gives NULL."""
    return (
        f"CASE WHEN {t} = 'array' THEN try_variant_get({v}, '$', 'array<string>') "
        f"WHEN {t} IN ('string', 'number', 'boolean') THEN array(try_variant_get({v}, '$', 'string')) "
        f"WHEN {t} = 'object' THEN array(to_json({v})) END"
    )
