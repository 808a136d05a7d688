"""The catalogue's serialized lists as rows: genres, collections, companies, countries and languages."""

from __future__ import annotations

import ast
import warnings
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.plans.catalog import clean_catalog
from reelkit.sources.sinks import Target, materialize, replace_table

# The key that holds the code of each attribute's entries.
CODE_KEYS = {
    "genres": "id", "belongs_to_collection": "id", "production_companies": "id",
    "production_countries": "iso_3166_1", "spoken_languages": "iso_639_1",
}

# The attribute that holds one entry instead of a list.
SINGLE = "belongs_to_collection"


def _text(value: object) -> str | None:
    """A value as text that UTF-8 can hold: halves of a character escaped apart are put together."""
    return None if value is None else str(value).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@lru_cache(1 << 14)
def read_entries(text: str, code_key: str, single: bool) -> list[tuple[str | None, str | None]] | None:
    """Code and name of every dictionary in a Python literal; None when the text is no such literal."""
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    entries = [value] if single else value
    if not isinstance(entries, list) or not all(isinstance(e, dict) for e in entries):
        return None
    return [(_text(e.get(code_key)), _text(e.get("name"))) for e in entries]


def _read(batches):
    """Adds the entries of each text; null marks a text that can't be read."""
    kind = pa.list_(pa.struct([("code", pa.string()), ("name", pa.string())]))
    for batch in batches:
        cells = zip(batch.column("text").to_pylist(), batch.column("attribute").to_pylist())
        found = [read_entries(text, CODE_KEYS[attribute], attribute == SINGLE) for text, attribute in cells]
        rows = [None if f is None else [{"code": c, "name": n} for c, n in f] for f in found]
        yield batch.append_column("entries", pa.array(rows, kind))


def catalog_attribute_links(catalog: DataFrame, unreadable: Target) -> DataFrame:
    """One row for each entry of each serialized column of the cleaned catalogue, in the order of the list.

    Texts that are not a whole literal of the expected form are listed in the table
    ``unreadable``: ``src_line``, ``column`` and ``value``.  Missing keys give NULL.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("text")) for c in CODE_KEYS])
    texts = clean_catalog(catalog).select("src_line", F.col("id").alias("kaggle_id"), F.inline(cells)).where("text <> ''")
    schema = "src_line long, kaggle_id long, attribute string, text string, entries array<struct<code string, name string>>"
    read = materialize(texts.mapInArrow(_read, schema))
    replace_table(read.where("entries IS NULL").select("src_line", F.col("attribute").alias("column"), F.col("text").alias("value")), unreadable)
    entries = read.select("src_line", "kaggle_id", "attribute", F.posexplode("entries").alias("place", "entry"))
    return entries.select("src_line", "kaggle_id", "attribute", (F.col("place") + 1).alias("position"), "entry.code", "entry.name")
