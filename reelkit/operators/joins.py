"""Equi-joins that keep both sides' clashing columns apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: Sequence[str] = ("_left", "_right"),
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``key``; columns present on both sides get the suffixes.

    NULL keys never match unless ``null_safe``.  The join strategy is left
    to the optimizer: adaptive execution broadcasts a side whose measured
    size is under the broadcast threshold and otherwise sort-merges, and
    splits skewed partitions.
    """
    lcols, rcols = left.columns, right.columns
    clash = (set(lcols) & set(rcols)) - {key}

    def q(c: str) -> str:
        return "`" + c.replace("`", "``") + "`"

    lsel = [f"{q(c)} AS {q(c + suffixes[0])}" if c in clash else q(c) for c in lcols]
    rsel = [f"{q(c)} AS {q(c + suffixes[1])}" if c in clash else q(c) for c in rcols if c != key]
    l = left.selectExpr(*lsel).alias("__l")
    r = right.selectExpr(f"{q(key)} AS __rkey", *rsel).alias("__r")
    cond = F.col(f"__l.{key}").eqNullSafe(F.col("__r.__rkey")) if null_safe else F.col(f"__l.{key}") == F.col("__r.__rkey")
    return l.join(r, cond, how).drop("__rkey")


def left_join_counts(left: DataFrame, counts: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join a per-key table (one row per key) onto ``left``; drops the right key.

    Keeps every left row once, so the row count equals the left's.
    """
    r = counts.withColumnRenamed(right_key, "__rkey")
    return left.join(r, left[left_key] == r["__rkey"], "left").drop("__rkey")
