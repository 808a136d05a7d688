"""Catalogue jobs: the raw catalogue to typed non-adult rows, and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.parsing import cast_lenient, cast_whole, parse_day
from reelkit.functions.patterns import DAY, PLAIN_NUMBER, WHOLE_NUMBER
from reelkit.functions.sql import lit
from reelkit.operators.audits import domain_violations
from reelkit.operators.profile import approx_cardinality, column_profile, value_counts
from reelkit.sources.tables import CATALOG_COLUMNS

# The value of ``adult`` that marks a regular (non-adult) film row.
NOT_ADULT = "False"

# Text written into ``video`` for every cleaned row.
VIDEO_VALUE = "True"


def non_adult_rows(catalog: DataFrame) -> DataFrame:
    """Rows whose ``adult`` is exactly False; this also removes corrupt rows."""
    return catalog.where(F.col("adult") == NOT_ADULT)


def clean_catalog(catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-adult catalogue rows with typed numeric and date columns, and the further columns ``keep``.

    The filter comes first: it is what removes shifted, corrupt rows.  The
    casts never fail a job; text that is not exactly a number or a date, with
    nothing around it, gives NULL.
    """
    rows = non_adult_rows(catalog)
    typed = {
        "budget": cast_whole("budget"),
        "id": cast_whole("id"),
        "popularity": cast_lenient("popularity"),
        "release_date": parse_day("release_date"),
        "revenue": cast_lenient("revenue"),
        "runtime": cast_lenient("runtime"),
        "video": F.lit(VIDEO_VALUE),
        "vote_average": cast_lenient("vote_average"),
        "vote_count": cast_lenient("vote_count", "bigint"),
    }
    return rows.select(*[typed.get(c, F.col(c)).alias(c) for c in CATALOG_COLUMNS], *keep)


def _conversions() -> dict[str, tuple[bool, str]]:
    """Typed column: whether a failed value may stop the film job, and SQL telling if its text converts."""
    whole = "({c} RLIKE " + lit(WHOLE_NUMBER) + " AND try_cast({c} AS bigint) IS NOT NULL)"
    number = "({c} RLIKE " + lit(PLAIN_NUMBER) + ")"
    day = "({c} RLIKE " + lit(DAY).replace("{", "{{").replace("}", "}}") + " AND try_to_date({c}, 'yyyy-MM-dd') IS NOT NULL)"
    count = f"({whole} OR ({number} AND NOT {{c}} RLIKE {lit(WHOLE_NUMBER)} AND try_cast(try_cast({{c}} AS double) AS bigint) = try_cast({{c}} AS double)))"
    kinds = {"budget": (True, whole), "id": (True, whole), "popularity": (True, number), "release_date": (True, day),
             "revenue": (False, number), "runtime": (False, number), "vote_average": (False, number), "vote_count": (False, count)}
    return {c: (strict, sql.replace("{c}", f"`{c}`").replace("{{", "{").replace("}}", "}")) for c, (strict, sql) in kinds.items()}


def catalog_conversion_failures(catalog: DataFrame) -> DataFrame:
    """Every non-adult catalogue value that does not fit its column's type: ``(src_line, column, strict, value)``."""
    cells = [F.struct(F.lit(c).alias("column"), F.lit(strict).alias("strict"), F.col(c).alias("value"), F.expr(sql).alias("fits"))
             for c, (strict, sql) in _conversions().items()]
    rows = non_adult_rows(catalog).select("src_line", F.inline(F.array(*cells)))
    return rows.where("value <> '' AND NOT coalesce(fits, false)").drop("fits")


def catalog_conversion_report(catalog: DataFrame, fail_on_strict: bool = False) -> DataFrame:
    """Per typed column of :func:`clean_catalog`: texts present, converted and failed.

    With ``fail_on_strict`` the report raises an error when a column that the
    film job depends on holds text that does not convert.
    """
    aggs = []
    for c, (_, sql) in _conversions().items():
        there = F.col(c) != ""
        aggs += [F.count(F.when(there, 1)).alias(f"{c}_present"), F.count(F.when(there & F.expr(sql), 1)).alias(f"{c}_converted")]
    counts = non_adult_rows(catalog).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(strict).alias("strict"), F.col(f"{c}_present").alias("present"),
                     F.col(f"{c}_converted").alias("converted"), (F.col(f"{c}_present") - F.col(f"{c}_converted")).alias("failed"))
            for c, (strict, _) in _conversions().items()]
    report = counts.select(F.inline(F.array(*rows)))
    if fail_on_strict:
        failed = [r["column"] for r in report.where("strict AND failed > 0").collect()]
        if failed:
            raise ValueError(f"text that does not convert in {', '.join(failed)}")
    return report


def adult_domain_violations(catalog: DataFrame) -> DataFrame:
    """Rows whose ``adult`` is neither True nor False (NULL included)."""
    return domain_violations(catalog, "adult", ["True", "False"])


def adult_value_counts(catalog: DataFrame) -> DataFrame:
    """Frequencies of the raw ``adult`` text, most frequent first; NULL forms no group."""
    return value_counts(catalog, "adult")


def video_value_counts(catalog: DataFrame) -> DataFrame:
    """Frequencies of ``video`` as stored, among non-adult rows."""
    return value_counts(non_adult_rows(catalog), "video")


def catalog_column_profile(catalog: DataFrame) -> DataFrame:
    """Every raw catalogue column: position, non-null and non-blank counts."""
    return column_profile(catalog, with_blank=True)


def approx_column_cardinality(catalog: DataFrame) -> DataFrame:
    """Distinct non-null values of every raw catalogue column, within 5%."""
    return approx_cardinality(catalog)


def duplicate_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Ids on two or more cleaned rows: their count, whether the rows are
    identical apart from ``src_line``, and their ``src_line`` values."""
    clean = clean_catalog(catalog).where(F.col("id").isNotNull())
    # Rows are compared by a digest of theirs, so that no row is shuffled whole.
    rest = F.to_json(F.struct(*[c for c in CATALOG_COLUMNS if c != "src_line"]), {"ignoreNullFields": "false"})
    grouped = clean.select("id", "src_line", F.sha2(rest, 256).alias("__row")).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("__row").alias("__lo"),
        F.max("__row").alias("__hi"),
        F.sort_array(F.collect_list("src_line")).alias("src_lines"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "id", "rows", (F.col("__lo") == F.col("__hi")).alias("identical"), "src_lines"
    )


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Distinct non-null imdb ids of the cleaned catalogue ('' and '0' are no id)."""
    ids = clean_catalog(catalog).select("imdb_id")
    return ids.where(F.col("imdb_id").isNotNull() & ~F.col("imdb_id").isin("", "0")).distinct()


# ---------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the raw tables, stating what the jobs above return.

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _clean_column_sql(c: str) -> str:
    typed = {
        "budget": "CASE WHEN regexp_full_match(budget, '[+-]?[0-9]+') THEN TRY_CAST(budget AS BIGINT) END",
        "id": "CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END",
        "release_date": "CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                        "THEN CAST(TRY_STRPTIME(release_date, '%Y-%m-%d') AS DATE) END",
        "video": "'True'",
    }
    for name, to in (("popularity", "DOUBLE"), ("revenue", "DOUBLE"), ("runtime", "DOUBLE"), ("vote_average", "DOUBLE"), ("vote_count", "BIGINT")):
        typed[name] = (f"CASE WHEN regexp_full_match({name}, '{_NUMBER}') "
                       f"THEN TRY_CAST(TRY_CAST({name} AS DOUBLE) AS {to}) END")
    return f"{typed.get(c, c)} AS {c}"


CLEAN_CATALOG_SQL = (
    "SELECT " + ", ".join(_clean_column_sql(c) for c in CATALOG_COLUMNS)
    + " FROM movie_catalog WHERE adult = 'False'"
)

ADULT_DOMAIN_VIOLATIONS_SQL = """
SELECT * FROM movie_catalog WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

ADULT_VALUE_COUNTS_SQL = """
SELECT adult, CAST(count(*) AS BIGINT) AS count FROM movie_catalog
WHERE adult IS NOT NULL GROUP BY adult ORDER BY count DESC, adult
"""

VIDEO_VALUE_COUNTS_SQL = """
SELECT video, CAST(count(*) AS BIGINT) AS count FROM movie_catalog
WHERE adult = 'False' AND video IS NOT NULL GROUP BY video ORDER BY count DESC, video
"""

CATALOG_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match(CAST({c} AS VARCHAR), "
    f"'[\\s\\p{{Z}}\\x{{1c}}-\\x{{1f}}\\x{{85}}]*')) AS BIGINT) AS non_blank FROM movie_catalog"
    for i, c in enumerate(CATALOG_COLUMNS)
)

DUPLICATE_CATALOG_IDS_SQL = f"""
WITH c AS ({CLEAN_CATALOG_SQL})
SELECT id, CAST(count(*) AS BIGINT) AS rows,
       count(DISTINCT ({", ".join(x for x in CATALOG_COLUMNS if x != "src_line")})) = 1 AS identical,
       list_sort(list(src_line)) AS src_lines
FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""
