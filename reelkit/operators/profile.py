"""Profiling operators: frequencies, column profiles, summaries, bins.

Each returns a small DataFrame computed in one or two passes with partial
(map-side) aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.parsing import is_blank_sql
from reelkit.operators.columns import q


def value_counts(df: DataFrame, column: str, dropna: bool = True, sort: bool = True) -> DataFrame:
    """Frequency table: ``column`` and ``count``, most frequent first.

    Values compare exactly; lists compare by their elements in order.  NULL
    forms its own group unless ``dropna``.
    """
    rows = df.where(q(column).isNotNull()) if dropna else df
    out = rows.groupBy(q(column).alias(column)).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.col("count").desc(), q(column).asc_nulls_first()) if sort else out


def _stack(rows: list) -> F.Column:
    return F.inline(F.array(*rows))


def column_profile(
    df: DataFrame,
    with_type: bool = False,
    with_blank: bool = False,
) -> DataFrame:
    """One row per column: ``position`` (1-based), ``column``, optional
    ``data_type``, ``non_null`` and optional ``non_blank`` (non-null text that
    is not empty after trimming white space, Unicode spaces included)."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(q(f.name)).alias(f"n{i}"))
        if with_blank:
            if isinstance(f.dataType, T.StringType):
                name = "`" + f.name.replace("`", "``") + "`"
                aggs.append(F.count_if(F.expr(f"{name} IS NOT NULL AND NOT ({is_blank_sql(name)})")).alias(f"b{i}"))
            else:
                aggs.append(F.count(q(f.name)).alias(f"b{i}"))
    agg = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        parts = [F.lit(i + 1).alias("position"), F.lit(f.name).alias("column")]
        if with_type:
            parts.append(F.lit(f.dataType.simpleString()).alias("data_type"))
        parts.append(F.col(f"n{i}").alias("non_null"))
        if with_blank:
            parts.append(F.col(f"b{i}").alias("non_blank"))
        rows.append(F.struct(*parts))
    return agg.select(_stack(rows))


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max.

    Quartiles are exact and interpolated linearly at position p * (n - 1).
    The exact percentile keeps one counter per distinct value, which suits
    columns with a bounded set of values such as ratings.
    """
    v = q(column)
    rows = df.where(v.isNotNull())
    quartiles = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = rows.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"),
        quartiles.alias("__q"),
        F.max(v).cast("double").alias("max"),
    )
    return agg.select(
        "count", "mean", "std", "min",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"),
        "max",
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], names: Sequence[str],
                     relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles, each within ``relative_error`` of the true rank.

    Uses a mergeable quantile sketch, so memory does not grow with the data.
    """
    accuracy = int(round(1.0 / relative_error))
    v = q(column)
    agg = df.where(v.isNotNull()).agg(
        F.percentile_approx(v, list(probabilities), accuracy).alias("__q")
    )
    return agg.select(*[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, empty bins included.

    When all values are equal the range is widened by 0.5 on each side.  The
    maximum falls in the last bin.  No rows when there are no values.

    The column is first reduced to one row per distinct value with its
    count (combined map-side, the only pass over the input); the bounds are
    a scalar subquery over that reduced table and the bins sum its counts.
    Both need the count, so that they share one shuffle.
    """
    spark = df.sparkSession
    v = q(column).cast("double")
    values = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
    bounds = values.selectExpr(
        "array(CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END, "
        "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END)"
    ).scalar()
    framed = values.select("v", "n", bounds.alias("b"))
    lo, hi = F.col("b")[0], F.col("b")[1]
    bin_of = F.least(F.floor(F.lit(float(bins)) * (F.col("v") - lo) / (hi - lo)) + 1, F.lit(bins))
    counts = framed.groupBy(bin_of.cast("int").alias("bin")).agg(
        F.sum("n").alias("count"), F.first("b").alias("b")
    )
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    joined = frame.join(counts, "bin", "left").select("bin", "count", bounds.alias("b")).where(F.col("b")[0].isNotNull())
    return joined.select(
        "bin",
        (lo + (F.col("bin") - 1) * (hi - lo) / bins).alias("lower"),
        (lo + F.col("bin") * (hi - lo) / bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding exactly one distinct value, NULL counting as a value.

    A column entirely NULL is constant; one value plus NULLs is not.  No
    rows for an empty table.  One aggregate: count, min and max per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    comparable = []
    for i, f in enumerate(df.schema.fields):
        c = q(f.name)
        if isinstance(f.dataType, (T.MapType, T.VariantType)):
            c = F.to_json(c)
        comparable.append(c)
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields):
        n = F.col(f"n{i}")
        const = (F.col("__rows") > 0) & (
            (n == 0) | ((n == F.col("__rows")) & F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")))
        )
        rows.append(F.struct(F.lit(f.name).alias("column"), const.alias("constant")))
    return agg.select(_stack(rows)).where("constant").select("column")


#: Log2 of the registers of a distinct-count sketch; the error is about 1%, small counts are nearly exact.
SKETCH_BITS = 14


def distinct_estimate(value: Column) -> Column:
    """Estimated number of distinct non-null values, from sketches merged across tasks."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))), F.lit(0)).cast("double")


def approx_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct non-null values per column, values compared as text; one scan."""
    columns = list(columns or df.columns)
    counts = df.agg(*[distinct_estimate(q(c).cast("string")).alias(f"n{i}") for i, c in enumerate(columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("distinct_values")) for i, c in enumerate(columns)
    ])))


def pair_grid(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Counts of (x, y) pairs on a ``bins`` by ``bins`` grid of equal-width cells.

    Each axis runs from its minimum to its maximum (widened by 0.5 on each
    side when they are equal), the maximum falling in the last cell; rows
    with a NULL on either axis are left out.  Only non-empty cells appear.
    The table replaces a scatter plot: its size is bounded by ``bins``²
    whatever the number of pairs.
    """
    v = df.select(q(x).cast("double").alias("x"), q(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    stats = v.agg(F.min("x").alias("xl"), F.max("x").alias("xh"), F.min("y").alias("yl"), F.max("y").alias("yh"))
    bounds = stats.select(F.array(
        F.when(F.col("xl") == F.col("xh"), F.col("xl") - 0.5).otherwise(F.col("xl")),
        F.when(F.col("xl") == F.col("xh"), F.col("xh") + 0.5).otherwise(F.col("xh")),
        F.when(F.col("yl") == F.col("yh"), F.col("yl") - 0.5).otherwise(F.col("yl")),
        F.when(F.col("yl") == F.col("yh"), F.col("yh") + 0.5).otherwise(F.col("yh")),
    )).scalar()
    framed = v.select("x", "y", bounds.alias("b"))

    def cell(c: str, lo: int, hi: int):
        b = F.col("b")
        return F.least(F.floor(F.lit(float(bins)) * (F.col(c) - b[lo]) / (b[hi] - b[lo])) + 1, F.lit(bins)).cast("int")

    counts = framed.groupBy(cell("x", 0, 1).alias("x_bin"), cell("y", 2, 3).alias("y_bin")).agg(
        F.count(F.lit(1)).alias("count"), F.first("b").alias("b")
    )
    b = F.col("b")

    def edge(i: str, lo: int, hi: int, k: int):
        return b[lo] + (F.col(i) - 1 + k) * (b[hi] - b[lo]) / bins

    return counts.select(
        "x_bin", "y_bin",
        edge("x_bin", 0, 1, 0).alias("x_lower"), edge("x_bin", 0, 1, 1).alias("x_upper"),
        edge("y_bin", 2, 3, 0).alias("y_lower"), edge("y_bin", 2, 3, 1).alias("y_upper"),
        "count",
    )
