"""Grouped counts and pivots with a declared set of pivot values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.columns import q


def pivot_column_name(prefix: str, value: float) -> str:
    """Column name of a pivot value: ``rating_3_5`` for 3.5."""
    return f"{prefix}_{value:.1f}".replace(".", "_")


def pivot_count_aggs(pivot: Column, counted: Column, values: Sequence[float], prefix: str) -> list[Column]:
    """Aggregates for conditional counts: two per value (rows, counted)."""
    aggs = []
    for i, v in enumerate(values):
        hit = pivot == F.lit(v)
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"__rows{i}"))
        aggs.append(F.count(F.when(hit, counted)).alias(f"__cnt{i}"))
    return aggs


def pivot_count_cells(values: Sequence[float], prefix: str) -> list[Column]:
    """Cells after :func:`pivot_count_aggs`: the count, NULL for unseen values."""
    return [
        F.when(F.col(f"__rows{i}") > 0, F.col(f"__cnt{i}")).alias(pivot_column_name(prefix, v))
        for i, v in enumerate(values)
    ]


def pivot_counts(
    df: DataFrame,
    key: str,
    pivot: str,
    counted: str,
    values: Sequence[float],
    prefix: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Count non-null ``counted`` per ``key`` and ``pivot`` value, one column per value.

    Rows with a NULL key or pivot are ignored.  A cell is 0 when the
    (key, value) group exists but holds no non-null ``counted``, and NULL
    when the group does not exist.  The declared values make this one
    aggregation with map-side combining, a single shuffle on ``key``.
    """
    keys = [*extra_keys, key]
    rows = df.where(q(key).isNotNull() & q(pivot).isNotNull())
    agg = rows.groupBy(*[q(k).alias(k) for k in keys]).agg(*pivot_count_aggs(q(pivot), q(counted), values, prefix))
    return agg.select(*[q(k) for k in keys], *pivot_count_cells(values, prefix))


def group_count(df: DataFrame, keys: Sequence[str], counted: str, out: str = "count") -> DataFrame:
    """Count non-null ``counted`` per group; rows with a NULL key are dropped."""
    rows = df.dropna(subset=list(keys))
    return rows.groupBy(*[q(k).alias(k) for k in keys]).agg(F.count(q(counted)).alias(out))
