"""Discovery of formats that the infobox parsers do not know yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.sql import lit
from reelkit.plans.infobox import unparsed_texts

#: Words in at least this share of a field's unconverted texts belong to its formats.
COMMON_WORD = 0.01

_SPACE = lit(r"(?U)[\s\x1c-\x1f]+")
_WORD = r"\p{L}+"


def discover_unknown_formats(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The formats of infobox texts that do not convert, with how often and where they occur.

    In a format numbers read 0 and rare words ``*``, so texts that differ only in names
    and amounts share one: ``field, format, texts, share`` (of the field's unconverted
    texts), ``files``, ``first_arrival`` (0 for the first load) and an ``example``.  Every
    film record counts; of a file delivered several times only the first arrival does.
    """
    first = deliveries.groupBy("src_file").agg(F.min("arrival").alias("arrival"))
    later = deliveries.join(first, ["src_file", "arrival"]).select("arrival", "src_file", "body")
    records = raw.select(F.lit(0).cast("long").alias("arrival"), "src_file", "body").union(later)
    # Equal texts of a file are counted before they are shuffled.
    texts = unparsed_texts(records, ["arrival", "src_file"]).groupBy("field", "text", "src_file").agg(F.count("*").alias("n"), F.min("arrival").alias("arrival"))
    plain = f"lower(regexp_replace(regexp_replace(regexp_replace(text, {_SPACE}, ' '), '^ | $', ''), '[0-9]+', '0'))"
    texts = texts.withColumn("plain", F.expr(plain))

    totals = texts.groupBy("field").agg(F.sum("n").alias("total"))
    words = texts.select("field", "n", F.explode(F.array_distinct(F.expr(f"regexp_extract_all(plain, {lit(_WORD)}, 0)"))).alias("word"))
    common = words.groupBy("field", "word").agg(F.sum("n").alias("n")).join(totals, "field").where(F.col("n") >= COMMON_WORD * F.col("total"))
    known = totals.join(common.groupBy("field").agg(F.collect_list("word").alias("words")), "field", "left")  # a row for each field
    parts = f"regexp_extract_all(plain, {lit(_WORD + '|[^' + chr(92) + 'p{L}]+')}, 0)"
    named = f"transform({parts}, p -> CASE WHEN p RLIKE {lit('^' + _WORD)} AND NOT coalesce(array_contains(words, p), false) THEN '*' ELSE p END)"
    formats = texts.join(known, "field").withColumn("format", F.expr(f"regexp_replace(array_join({named}, ''), {lit(r'[*](?: *[*])+')}, '*')"))
    per_file = formats.groupBy("field", "format", "src_file").agg(
        F.sum("n").alias("n"), F.first("total").alias("total"), F.min("arrival").alias("arrival"), F.min("text").alias("example"))
    return per_file.groupBy("field", "format").agg(
        F.sum("n").alias("texts"), (F.sum("n") / F.first("total")).alias("share"), F.count("*").alias("files"),
        F.min("arrival").alias("first_arrival"), F.min("example").alias("example"))
