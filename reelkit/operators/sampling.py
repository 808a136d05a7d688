"""First rows and random samples; the limit is the feature here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.columns import q


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` ascending (a top-k, no full sort)."""
    return df.orderBy(*[q(c).asc_nulls_first() for c in order_by]).limit(n)


def sample_n(df: DataFrame, n: int = 5, seed: int | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly without replacement (all rows if fewer).

    Every row gets a uniform key and the ``n`` smallest keys win; Spark keeps a
    top-``n`` per task, so no full sort happens.  With a seed the key is a hash
    of the seed, the row's values and its number among equal rows, so the same
    seed and rows give the same sample however they are partitioned.
    """
    if seed is None:
        return df.withColumn("__key", F.rand()).orderBy("__key").limit(n).drop("__key")
    keyed = df.withColumn("__row", F.xxhash64(F.to_json(F.struct(*[q(c) for c in df.columns]))))
    nth = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return keyed.withColumn("__key", F.xxhash64(F.lit(seed), "__row", nth)).orderBy("__key").limit(n).drop("__key", "__row")
