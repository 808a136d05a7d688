"""Deduplication that keeps the first row per key in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.operators.columns import q


def keep_first(df: DataFrame, keys: Sequence[str], order: str, count_as: str | None = None) -> DataFrame:
    """One row per key (NULL keys form one group): the row with the lowest ``order``.

    Runs as one aggregation with ``min_by``, which combines map-side, so a
    key holding a large share of the rows is reduced in every input task
    before the shuffle instead of being sorted in one task.  ``count_as``
    adds the number of rows in each group.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[q(c).alias(c) for c in others])
    aggs = [F.min_by(row, q(order)).alias("__first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*[q(k).alias(k) for k in keys]).agg(*aggs)
    cols = [q(k) for k in keys] + [F.col("__first")[c].alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
