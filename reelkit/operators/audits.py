"""Data-quality audits: each returns the offending rows or a count table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.columns import q


def domain_violations(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Rows whose value is outside ``allowed``; NULL counts as outside."""
    return df.where(~F.coalesce(q(column).isin(list(allowed)), F.lit(False)))


def column_mismatches(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two columns differ; a NULL on either or both sides differs."""
    return df.where(F.coalesce(q(a) != q(b), F.lit(True)))


def blank_values(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL or the empty string."""
    return df.where(F.coalesce(q(column), F.lit("")) == "")


def unmatched_rows(df: DataFrame, text: str, patterns: Sequence[str]) -> DataFrame:
    """Non-null rows whose text matches none of the patterns."""
    t = q(text)
    cond = t.isNotNull()
    for p in patterns:
        cond = cond & ~t.rlike(p)
    return df.where(cond)


def count_non_strings(kinds: DataFrame) -> DataFrame:
    """Per ``key``, how many values of ``(key, kind)`` are neither strings nor JSON null.

    Columns: ``key``, ``lists``, ``numbers``, ``other`` (objects, booleans);
    only keys with at least one such value.
    """
    kind = F.col("kind")
    out = kinds.groupBy("key").agg(
        F.count_if(kind == "array").alias("lists"),
        F.count_if(kind == "number").alias("numbers"),
        F.count_if(kind.isin("object", "boolean")).alias("other"),
    )
    return out.where((F.col("lists") + F.col("numbers") + F.col("other")) > 0)
