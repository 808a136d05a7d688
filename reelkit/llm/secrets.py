"""Secret scan: credentials of one part, and of parts that only mean something together.

Passwords in assignments, access keys with a known prefix and long hexadecimal
strings are reported wherever they stand.  Weaker candidates (a bare 40-character
key, a user or client name, an endpoint) occur in harmless text too; they are
reported only when a complementary part stands within reach in the same document.

The nearby parts are found by an interval join, written as a window over the
parts of a document within a range of positions.  Only parts are shuffled, never
texts, and a window of bounded width holds a bounded number of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.functions.sql import ident, lit
from reelkit.llm.storage import documents

#: Kind: (pattern, group whose length counts, its least length, a string every match has or '').
CERTAIN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, ""),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, "AKIA"),
    "hex": (r"[0-9a-f]{16,}", 0, 16, ""),
}
#: Candidates that need company.
WEAK = {
    "identifier": (r"""(?i)(?:access_key_id|client_id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", 0, 3, ""),
    "key": (r"(?<![A-Za-z0-9+/=_.-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_.-])", 0, 40, ""),
    "endpoint": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 8, "://"),
}
KINDS = [*CERTAIN, *WEAK]
#: What each weak kind needs nearby.
COMPLEMENTS = {"identifier": ("assign", "key"), "key": ("access", "identifier", "endpoint"), "endpoint": ("key", "assign")}
#: Characters within which parts belong together.
REACH = 400


def _matches(text: str, order: int, pattern: str, group: int, least: int, needle: str) -> str:
    """SQL array of the matches of one kind: number, characters since the last match, length, whether it is long enough.

    The pieces between matches give the distances, so positions need no search.
    """
    found = f"regexp_extract_all({text}, {lit(pattern)}, 0)"
    counted = f"regexp_extract_all({text}, {lit(pattern)}, {group})" if group else found
    there = f"contains({text}, {lit(needle)}) AND " if needle else ""
    return f"""CASE WHEN {there}{text} RLIKE {lit(pattern)} THEN transform(
        arrays_zip({found}, {counted}, slice(split({text}, {lit(pattern)}, -1), 1, size({found}))),
        (x, i) -> struct({order} AS kind, i AS i, length(x.`2`) AS gap, length(x.`0`) AS size, length(x.`1`) >= {least} AS valid))
        ELSE array() END"""


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """One row per document: ``(id, n_assign, n_access, n_hex, base_sha256, spans)``.

    ``spans`` lists every finding as ``kind:start:end`` in code points, by start and
    then kind; ``base_sha256`` is the SHA-256 of the same list of the certain kinds
    alone.  Weak candidates inside a certain finding are not repeated.  Null and
    empty texts have no findings.  Rows that repeat an id and a text are one document;
    one id with several texts gives a row for each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    arrays = ", ".join(_matches("text", k, *spec) for k, spec in enumerate((CERTAIN | WEAK).values()))
    parts = texts.selectExpr("id", "xxhash64(text) AS version", f"explode_outer(concat({arrays})) AS part").select(
        "id", "version", "part.*"
    )
    document = ["id", "version"]
    # The same document in several rows gives equal parts; one of each stays.
    parts = parts.repartition(*document).dropDuplicates([*document, "kind", "i"])
    so_far = Window.partitionBy(*document, "kind").orderBy("i")
    placed = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).withColumn("start", F.col("end") - F.col("size"))
    # A match that is too short takes its place but counts for nothing; its document stays.
    valid = placed.withColumn("kind", F.when(F.col("valid"), F.col("kind")))
    nearby = Window.partitionBy(*document).orderBy("start").rangeBetween(-reach, reach)
    before = Window.partitionBy(*document).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    certain = F.col("kind") < len(CERTAIN)
    linked = F.lit(False)
    for kind, needed in COMPLEMENTS.items():
        company = F.max(F.col("kind").isin([KINDS.index(k) for k in needed])).over(nearby)
        linked = linked | ((F.col("kind") == KINDS.index(kind)) & company)
    judged = valid.withColumn("linked", linked).withColumn("covered", F.coalesce(F.max(F.when(certain, F.col("end"))).over(before), F.lit(0)) > F.col("start"))
    reported = F.when(certain | (F.col("linked") & ~F.col("covered")), F.struct("start", "kind", "end"))
    names = "array(" + ", ".join(map(lit, KINDS)) + ")"
    text = f"transform({{}}, s -> concat({names}[s.kind], ':', s.start, ':', s.end))"
    found = judged.withColumn("span", reported).groupBy(*document).agg(F.sort_array(F.collect_list("span")).alias("spans"))
    counts = [f"cast(size(filter(spans, s -> s.kind = {k})) AS long) AS n_{name}" for k, name in enumerate(CERTAIN)]
    return found.selectExpr(
        f"id AS {ident(id_col)}", *counts,
        f"sha2(array_join({text.format(f'filter(spans, s -> s.kind < {len(CERTAIN)})')}, ','), 256) AS base_sha256",
        f"array_join({text.format('spans')}, ',') AS spans",
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The findings of every document."""
    return find_secrets(documents(spark, folder))
