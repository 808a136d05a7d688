"""Column-level operators: pruning, filling, casting, projecting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column by exact name, quoted so dots and spaces are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def sparse_column_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-null count of each column and the row count, in one aggregate.

    Returns one row per column: ``column``, ``non_null``, ``rows``.
    """
    columns = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    stack = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(columns)
    ]))
    return agg.select(stack, F.col("__rows").alias("rows"))


def kept_when_dense(non_null: Column, rows: Column, max_null_share: float = 0.9) -> Column:
    """True when a column's nulls are below ``max_null_share`` of the rows."""
    return (rows - non_null) < F.lit(max_null_share) * rows


def fill_sentinel(df: DataFrame, preferred: str, fallback: str, sentinel=0, drop_fallback: bool = True) -> DataFrame:
    """Where ``preferred`` equals ``sentinel`` take ``fallback``; NULL stays NULL.

    Unlike ``coalesce``, a missing preferred value is not filled.
    """
    out = df.withColumn(preferred, F.when(q(preferred) == sentinel, q(fallback)).otherwise(q(preferred)))
    return out.drop(fallback) if drop_fallback else out


def fill_nulls(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace NULL with ``value`` in the given columns."""
    return df.select(*[
        F.coalesce(q(c), F.lit(value)).alias(c) if c in columns else q(c) for c in df.columns
    ])


def set_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Overwrite a column with a constant."""
    return df.withColumn(column, F.lit(value))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows where the column equals ``value``; NULL and other values go."""
    return df.where(q(column) == value)


def project_rename(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Select columns in order, renaming some."""
    renames = renames or {}
    return df.select(*[q(c).alias(renames.get(c, c)) for c in columns])


def drop_conflicting_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))
