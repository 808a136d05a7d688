"""Quality rules: measures of a text's own wording, and lines repeated across documents.

A line that occurs in many documents of one host (menus, notices) says nothing
about any of them.  Lines are hashed after lower-casing and joining white space,
their documents are counted per host, lines above the limit are taken out, and
documents that keep too little are rejected.

Copies of one document must not condemn each other, so documents of a host with
equal texts count once, for the line as for the host.  A hot line is counted per
distinct text before it is counted itself, which spreads it over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.sql import ident, lit
from reelkit.llm.storage import documents, unused_name, written

SPACE = "[\\x20\\x09-\\x0D]+"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: A line is taken out if more than this share of its host's distinct documents have it ...
MAX_SHARE = 0.1
#: ... and at least this many of them.
MIN_DOCUMENTS = 10
#: A document is rejected if less than this share of its characters is left.
MIN_LEFT = 0.3
#: Words a document needs, and the share of them that may lie in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5


def _line_key(line: str) -> str:
    return f"xxhash64(lower(trim(regexp_replace({line}, {lit(SPACE)}, ' '))))"


def _measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per row: a key of its content, its measures, and its distinct lines as (hash, characters)."""
    text = f"coalesce({ident(text_col)}, '')"
    split = docs.selectExpr(
        f"{ident(id_col)} AS id", f"{ident(host_col)} AS host",
        f"xxhash64({ident(id_col)}, {ident(host_col)}, {ident(text_col)}) AS row_key", f"xxhash64({text}) AS text_key",
        f"array_remove(split({text}, {lit(SPACE)}), '') AS words",
        f"filter(split({text}, '\\n'), line -> line RLIKE {lit(NOT_SPACE)}) AS lines",
        f"regexp_count({text}, {lit(SYMBOLS)}) AS n_symbols",
    )
    windows = split.selectExpr(
        "*",
        """CASE WHEN size(words) > 3 THEN array_sort(transform(sequence(0, size(words) - 3),
             i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i))) END AS windows""",
        f"transform(lines, line -> struct({_line_key('line')} AS line, length(line) AS chars)) AS keyed",
    )
    twice = windows.selectExpr(
        "*",
        """array_sort(transform(filter(windows, (w, k) -> (k > 0 AND windows[k - 1].h = w.h)
             OR (k < size(windows) - 1 AND windows[k + 1].h = w.h)), w -> w.i)) AS repeated""",
    )
    return twice.selectExpr(
        "id", "host", "row_key", "text_key", "cast(size(words) AS long) AS n_words", "cast(length(array_join(words, '')) AS long) AS word_chars",
        "cast(n_symbols AS long) AS n_symbols", "cast(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines",
        """coalesce(aggregate(repeated, struct(0L AS n, -3 AS last),
             (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n), 0L) AS n_repeat_words""",
        "keyed",
    )


def _frequent_lines(measured: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """``(host, line)`` of the lines above the limits."""
    lines = measured.selectExpr("host", "text_key", "explode(array_distinct(transform(keyed, l -> l.line))) AS line")
    counted = lines.groupBy("host", "line", "text_key").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.count("*").alias("n"))
    texts = measured.groupBy("host", "text_key").agg(F.lit(1).alias("one"))
    hosts = texts.groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("documents"))
    return (
        counted.filter(F.col("n") >= min_documents).join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
        .filter(F.col("n") > max_share * F.col("documents")).select("host", "line")
    )


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    max_share: float = MAX_SHARE, min_documents: int = MIN_DOCUMENTS, min_left: float = MIN_LEFT,
) -> DataFrame:
    """One row per document row, with its measures and the verdict ``kept``.

    Columns: id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows that occur twice), ``base_failed``, ``kept``, then
    ``row_key`` and ``removed`` (hashes of the lines to take out, null if none).
    Null and empty texts have no words and fail.  A null host is a host of its own.
    Repeated rows get equal verdicts.
    """
    measured = written(_measured(docs, id_col, text_col, host_col), "measures")
    frequent = _frequent_lines(measured, max_share, min_documents).withColumnRenamed("host", "at").withColumnRenamed("line", "key")
    lines = measured.selectExpr("row_key", "host", "explode(keyed) AS l").selectExpr("row_key", "host", "l.line", "l.chars")
    removed = (
        lines.join(frequent, (F.col("line") == F.col("key")) & F.col("host").eqNullSafe(F.col("at")))
        .groupBy("row_key").agg(F.collect_set("line").alias("removed")).withColumnRenamed("row_key", "removed_key")
    )
    joined = measured.join(removed, F.col("row_key") == F.col("removed_key"), "left")
    base_failed = f"(n_words < {MIN_WORDS} OR n_repeat_words > {MAX_REPEATED} * n_words)"
    chars = "aggregate(keyed, 0L, (n, l) -> n + l.chars)"
    left = "aggregate(keyed, 0L, (n, l) -> n + CASE WHEN array_contains(removed, l.line) THEN 0 ELSE l.chars END)"
    return joined.selectExpr(
        f"id AS {ident(id_col)}", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", f"{base_failed} AS base_failed",
        f"NOT {base_failed} AND (removed IS NULL OR {left} >= {min_left} * {chars}) AS kept", "row_key", "removed",
    )


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", length_col: str = "n_chars") -> DataFrame:
    """The documents that pass, without the lines above the limits; ``length_col``, if there, follows the text."""
    key, removed = unused_name(docs, "_key"), unused_name(docs, "_removed")
    verdicts = (
        judge_documents(docs, id_col, text_col, host_col).filter("kept")
        .select(F.col("row_key").alias(key), F.col("removed").alias(removed)).dropDuplicates([key])
    )
    text = ident(text_col)
    cleaned = f"""CASE WHEN {removed} IS NULL THEN {text} ELSE
        array_join(filter(split({text}, '\\n'), line -> NOT array_contains({removed}, {_line_key('line')})), '\\n') END"""
    kept = docs.join(verdicts, F.expr(f"xxhash64({ident(id_col)}, {ident(host_col)}, {text})") == F.col(key)).withColumn(text_col, F.expr(cleaned))
    if length_col in docs.columns:
        kept = kept.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return kept.select(*[F.expr(ident(c)) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, each source being one host."""
    return judge_documents(documents(spark, folder)).drop("row_key", "removed")
